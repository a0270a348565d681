"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node with the smallest node it can reach: columns ``node``, ``component``.

    Every round a node takes the smallest label among its own and its neighbours', then the label of
    that label's node, so the distance covered about doubles each time. Each round is written to the
    checkpoint folder, which cuts the lineage; only the number of changed labels reaches the driver.
    Links with a NULL end are ignored; repeated links and links to oneself are allowed.
    """
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node IS NOT NULL AND other IS NOT NULL")
    both = pairs.union(pairs.select("other", "node")).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")).checkpoint()
    while True:
        seen = both.join(labels.select(F.col("node").alias("other"), F.col("component").alias("near")), "other")
        nearest = (seen.select("node", F.col("near").alias("component"), F.lit(None).cast("bigint").alias("was"))
                   .union(labels.select("node", "component", F.col("component").alias("was")))
                   .groupBy("node").agg(F.min("component").alias("component"), F.max("was").alias("was")))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = (nearest.join(jump, "component", "left")
                 .select("node", F.least("component", "further").alias("component"), "was").checkpoint())
        labels = moved.select("node", "component")
        if moved.where("component <> was").isEmpty():
            return labels
