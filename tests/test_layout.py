"""Partitioning behaviour that matters at scale: hot keys spread out."""

from pyspark.sql import functions as F

from logloom.operators.layout import checkpoint_table, tag_partition
from logloom.operators.relational import sides_subtract


def test_hot_user_is_expanded_by_many_tasks(spark):
    # one user holds a third of the records
    hot = spark.range(0, 30_000).select(F.lit("crawler").alias("user_id"), F.lit(0).alias("side"))
    rest = spark.range(0, 60_000).select((F.col("id") % 5000).cast("string").alias("user_id"),
                                        (F.col("id") % 2).cast("int").alias("side"))
    df = hot.unionByName(rest)
    # chunks of 1,000 rows: the same split as 100,000-row chunks on a log a hundred times larger
    out = sides_subtract(df, ["user_id"], F.col("side") == 0, F.col("side") == 1, chunk=1000)
    per_part = dict(tag_partition(out.where(F.col("user_id") == "crawler")).groupBy("partition_id").count()
                    .collect())
    assert sum(per_part.values()) == 30_000
    assert len(per_part) > 1 and max(per_part.values()) <= 30_000 * 0.6


def test_checkpoint_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(0, 100).withColumn("sq", F.col("id") * F.col("id"))
    saved = checkpoint_table(df.where("id % 3 = 0"))
    plan = saved._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" not in plan
    assert saved.count() == 34 and saved.agg(F.sum("sq")).first()[0] == sum(i * i for i in range(0, 100, 3))
