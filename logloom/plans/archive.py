"""Rankings over an archive of ratings that keeps growing.

The archive is kept as one small table of counts and sums per item for each delivery of rating files. Counts
and sums can be added up, so a new delivery never means reading older ratings again, and means stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.keyed import SnapshotTable
from logloom.operators.records import RATING_LINES, parse_ratings
from logloom.operators.words import ranked
from logloom.plans.ratings import MIN_COUNT, TOP_K
from logloom.session import scratch_path
from logloom.sources.paths import list_subfolders
from logloom.sources.tables import read_lines

TOTALS = "item_id string, n bigint, total decimal(38,10), rough double"


class RatingTotals:
    """Counts and sums of ratings per item, one folder per delivery under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def deliveries(self) -> list[str]:
        """Names of the completely added deliveries."""
        return sorted(name.removeprefix("delivery=") for name, done in list_subfolders(self.spark, self.root) if done)

    def add(self, name: str, ratings: DataFrame) -> None:
        """Add the ratings of a delivery. Adding the same delivery again replaces its part."""
        value = F.col("rating").try_cast("decimal(30,10)")
        # a rating too large for a decimal leaves only the rough sum
        exact = F.when(F.count(value) == F.count("*"), F.try_sum(value))
        totals = ratings.groupBy("item_id").agg(F.count("*").alias("n"), exact.alias("total"), F.sum("rating").alias("rough"))
        totals.write.mode("overwrite").parquet(f"{self.root}/delivery={name}")

    def read(self, deliveries: list[str]) -> DataFrame:
        """``item_id``, number of ratings ``n`` and mean ``avg``, rounded half up to two places, over some deliveries."""
        if not deliveries:
            parts = self.spark.createDataFrame([], TOTALS)
        else:
            parts = self.spark.read.schema(TOTALS).parquet(*[f"{self.root}/delivery={name}" for name in deliveries])
        exact = F.when(F.count("total") == F.count("*"), F.try_sum("total")) / F.sum("n").cast("decimal(20,0)")
        mean = F.coalesce(F.round(exact, 2).cast("double"), F.round(F.sum("rough") / F.sum("n"), 2))
        return parts.groupBy("item_id").agg(F.sum("n").alias("n"), mean.alias("avg"))


def top_items(totals: DataFrame, k: int = TOP_K, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``k`` items with the highest mean among those rated more than ``min_count`` times, numbered by ``rank``."""
    return ranked(totals.where(F.col("n") > min_count), [F.desc("avg"), F.desc("n"), F.asc("item_id")], k)


def movers(before: DataFrame, after: DataFrame, k: int = TOP_K, min_count: int = MIN_COUNT) -> DataFrame:
    """Items among the ``k`` best in either of two sets of totals, with rank, mean and count in both. The rank is
    NULL where an item isn't among the best; an item without ratings has count 0 and no mean."""
    def side(totals: DataFrame, name: str, items: DataFrame) -> DataFrame:
        numbers = totals.join(F.broadcast(items), "item_id", "left_semi").select("item_id", F.col("n").alias(f"n_{name}"), F.col("avg").alias(f"avg_{name}"))
        return numbers.join(best[name].select("item_id", F.col("rank").alias(f"rank_{name}")), "item_id", "left")

    best = {"before": top_items(before, k, min_count), "after": top_items(after, k, min_count)}
    items = best["before"].select("item_id").union(best["after"].select("item_id")).distinct()  # at most 2 k rows
    count: dict[str, Column] = {f"n_{name}": F.coalesce(f"n_{name}", F.lit(0)) for name in best}
    return (side(before, "before", items).join(side(after, "after", items), "item_id", "full_outer").withColumns(count)
            .select("item_id", "rank_before", "rank_after", "avg_before", "avg_after", "n_before", "n_after"))


def top_rated_movers_job(spark: SparkSession, source_dir: str, root: str | None = None, k: int = TOP_K, min_count: int = MIN_COUNT) -> DataFrame:
    """Add the new rating files to the archive and report how the best-rated items changed.

    The ratings of earlier years are read only if the archive at ``root`` doesn't have them yet. The new top
    items are saved as the current snapshot of ``<root>/top``; earlier ones stay until they are removed."""
    root = root or scratch_path(spark, "rating-archive")
    archive = RatingTotals(spark, f"{root}/totals")
    for name, table in (("earlier", "rating_archive"), ("new", "rating_lines")):
        if name == "new" or name not in archive.deliveries():
            archive.add(name, parse_ratings(read_lines(spark, source_dir, table, schema=RATING_LINES)))
    before, after = (archive.read(names) for names in (["earlier"], ["earlier", "new"]))
    SnapshotTable(spark, f"{root}/top").commit(top_items(after, k, min_count))
    return movers(before, after, k, min_count)


TOP_RATED_MOVERS_JOB_SQL = r"""
WITH lines AS (SELECT 0 AS part, src_file, value FROM rating_archive UNION ALL SELECT 1, src_file, value FROM rating_lines),
fields AS (
  SELECT part, CASE WHEN src_file = 'ratings.tsv'
                    THEN string_split(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\t+$', ''), chr(9))
                    ELSE string_split(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(::)+$', ''), '::') END AS f
  FROM lines),
ratings AS (
  SELECT part, f[2] AS item_id, CAST(f[3] AS DECIMAL(30,10)) AS rating FROM fields
  WHERE len(f) = 4 AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[3] AS DOUBLE))
    AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL),
sets AS (SELECT 'before' AS side, item_id, rating FROM ratings WHERE part = 0 UNION ALL SELECT 'after', item_id, rating FROM ratings),
items AS (SELECT side, item_id, count(*) AS n, CAST(round(sum(rating) / count(*), 2) AS DOUBLE) AS mean FROM sets GROUP BY ALL),
best AS (SELECT side, item_id, row_number() OVER (PARTITION BY side ORDER BY mean DESC, n DESC, item_id) AS rank FROM items WHERE n > 2000),
top AS (SELECT * FROM best WHERE rank <= 10),
named AS (SELECT DISTINCT item_id FROM top)
SELECT item_id, CAST(tb.rank AS INTEGER) AS rank_before, CAST(ta.rank AS INTEGER) AS rank_after, b.mean AS avg_before, a.mean AS avg_after,
       coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after
FROM named LEFT JOIN (SELECT * FROM top WHERE side = 'before') tb USING (item_id) LEFT JOIN (SELECT * FROM top WHERE side = 'after') ta USING (item_id)
LEFT JOIN (SELECT * FROM items WHERE side = 'before') b USING (item_id) LEFT JOIN (SELECT * FROM items WHERE side = 'after') a USING (item_id)"""
