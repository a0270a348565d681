"""Summaries of visits (sessions), kept up to date while search messages arrive.

A message may be sent again, in another topic partition or much later, and its search must count once. So must a
keyword that a visit searches several times. Both are settled by one removal of repeats: every search goes in twice,
once with its time and once without, and what is left are the distinct searches and the distinct keywords of a visit.
The summary itself is then a handful of values for each visit, even for one that never ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.records import parse_search_events
from logloom.streaming.jobs import batch_folder_writer, read_latest_values, run

VISIT = ("session_id string, started timestamp, ended timestamp, searches bigint, keywords bigint, "
         "first_keyword string, last_keyword string")


def visit_summaries(messages: DataFrame) -> DataFrame:
    """One row per ``session_id``: first and last search time, number of searches and of distinct keywords, and the
    keywords of the first and last search (of several at once, the first and last by code point). Messages equal in
    session, time and keyword are one search; those without a valid time are left out.

    Works on tables and on streams. A stream remembers every search, so that no repeat counts, however late."""
    searches = parse_search_events(messages).where("event_time IS NOT NULL")
    untimed = F.lit(None).cast("timestamp")
    distinct = searches.select("session_id", "keyword", F.explode(F.array("event_time", untimed)).alias("at")).dropDuplicates()
    order = F.when(F.col("at").isNotNull(), F.struct("at", "keyword"))
    return distinct.groupBy("session_id").agg(
        F.min("at").alias("started"), F.max("at").alias("ended"), F.count("at").alias("searches"), F.count_if(F.col("at").isNull()).alias("keywords"),
        F.min(order)["keyword"].alias("first_keyword"), F.max(order)["keyword"].alias("last_keyword"))


def start_visit_summaries(messages: DataFrame, checkpoint: str, out_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the summaries that each batch changed to a folder of its own under ``out_path``."""
    writer = visit_summaries(messages).writeStream.outputMode("update").foreachBatch(batch_folder_writer(out_path, "parquet"))
    return run(writer, checkpoint, trigger)


def read_visit_summaries(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest summary of every visit."""
    return read_latest_values(spark, out_path, VISIT, ["session_id"], "parquet")
