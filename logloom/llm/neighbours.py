"""Each document beside the next one in descending order of id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.tables import written

SPAN = 512  # ids in one run of neighbouring documents


def with_next(documents: DataFrame) -> DataFrame:
    """``documents`` (``doc_id``, ``text``, ``fingerprint``) with ``next_text`` and ``next_fingerprint``: those of the
    next document in descending order of id; after the last comes the first.

    Ids are cut into spans, and neighbours meet within a span. The first document of each span is also
    sent to the span before it, so no task sees more than a span's texts."""
    rows = documents.withColumn("span", F.floor(F.col("doc_id") / SPAN))
    firsts = written(rows.groupBy("span").agg(F.max("doc_id").alias("first")), "spans")
    # the span that a first document follows: the next higher one, or the lowest for the very first document.
    # Spans are ordered in ranges; only the lowest span of each range is passed on to the range below it
    ranges = written(firsts.repartitionByRange("span").withColumn("range", F.spark_partition_id()), "span-ranges")
    all_ranges = Window.partitionBy()
    above = (ranges.groupBy("range").agg(F.min("span").alias("lowest"))
             .select("range", F.coalesce(F.lead("lowest").over(Window.orderBy("range")), F.min("lowest").over(all_ranges)).alias("above")))
    follows = F.coalesce(F.lead("span").over(Window.partitionBy("range").orderBy("span")), F.col("above"))
    guests = written(ranges.join(above, "range").select("first", follows.alias("host")), "neighbours")
    visiting = (documents.join(guests, F.col("doc_id") == F.col("first")).select(*documents.columns, F.col("host").alias("span"), F.lit(1).alias("guest")))
    within = Window.partitionBy("span").orderBy("guest", F.desc("doc_id"))
    both = rows.select(*documents.columns, "span", F.lit(0).alias("guest")).union(visiting)
    return (both.select("*", F.lead("text").over(within).alias("next_text"), F.lead("fingerprint").over(within).alias("next_fingerprint"))
            .where("guest = 0"))
