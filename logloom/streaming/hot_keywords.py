"""The most searched keywords of each day, kept up to date while search messages arrive.

The stream counts searches per day and keyword. A batch hands over only the counts that it changed; they
are added to a table filed by batch and day, and the days concerned are ranked anew from that table. A day's
ranking also shows each keyword's count of the day before, so a change renews the next day's ranking too.
Every folder belongs to one batch and is replaced if the batch is repeated after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.times import epoch_millis_text
from logloom.operators.records import parse_search_events
from logloom.streaming.jobs import BatchFn, read_batches, run

TOP_K = 10
_COUNTS = "day bigint, keyword string, n bigint"
_RANKED = "day bigint, rank int, keyword string, n bigint, n_before bigint"


def daily_counts(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Searches per UTC day (in days since 1970) and keyword; searches without a time are left out. With
    ``watermark``, counts of days older than that are dropped from the state and late searches ignored."""
    events = parse_search_events(messages).where("event_time IS NOT NULL")
    if watermark:
        events = events.withWatermark("event_time", watermark)
    return (events.groupBy(F.window("event_time", "1 day").alias("day"), "keyword").agg(F.count("*").alias("n"))
            .select(F.floor(F.unix_seconds("day.start") / 86400).alias("day"), "keyword", "n"))


def rank_days(counts: DataFrame, days: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` keywords with the highest ``n`` of each of ``days``, equal ones in order of keyword, beside
    their count of the day before."""
    order = Window.partitionBy("day").orderBy(F.desc("n"), "keyword")
    top = counts.join(days, "day", "left_semi").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    before = counts.select((F.col("day") + 1).alias("day"), "keyword", F.col("n").alias("n_before"))
    return top.join(before, ["day", "keyword"], "left").select("day", "rank", "keyword", "n", F.coalesce("n_before", F.lit(0)).alias("n_before"))


def ranking_writer(out_path: str, k: int = TOP_K) -> BatchFn:
    """foreachBatch function: file the changed counts of a batch and publish the rankings that they change."""
    def publish(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        filed = f"{out_path}/counts/batch_id={batch_id}"
        changed.write.mode("overwrite").partitionBy("day").parquet(filed)
        days = spark.read.schema(_COUNTS).parquet(filed).select("day").distinct()
        touched = days.union(days.select(F.col("day") + 1)).distinct()
        needed = touched.union(touched.select(F.col("day") - 1)).distinct()
        # counts only grow, so the highest is the latest
        counts = (read_batches(spark, f"{out_path}/counts", _COUNTS, "parquet").join(needed, "day", "left_semi")
                  .groupBy("day", "keyword").agg(F.max("n").alias("n")))
        rank_days(counts, touched, k).write.mode("overwrite").parquet(f"{out_path}/top/batch_id={batch_id}")
    return publish


def start_hot_keywords(messages: DataFrame, checkpoint: str, out_path: str, k: int = TOP_K, watermark: str | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Publish the daily rankings of a stream of search messages under ``out_path``."""
    return run(daily_counts(messages, watermark).writeStream.outputMode("update").foreachBatch(ranking_writer(out_path, k)), checkpoint, trigger)


def read_hot_keywords(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest ranking of every day: ``day_start`` (``yyyy/MM/dd HH:mm:ss``), ``rank``, ``keyword``, ``n`` and
    ``n_before``. It has a few rows per day."""
    rows = read_batches(spark, f"{out_path}/top", _RANKED, "parquet")
    newest = rows.withColumn("newest", F.max("batch_id").over(Window.partitionBy("day"))).where("batch_id = newest")
    return newest.select(epoch_millis_text(F.col("day") * 86_400_000, "yyyy/MM/dd HH:mm:ss").alias("day_start"), "rank", "keyword", "n", "n_before")
