"""What users search for next, from the order of their searches in the click log.

A user's records are put in order minute by minute, and then the minutes are linked by their first and last
queries. So no task sorts all records of one user, however many a crawler makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators.records import LOG_LINES, parse_click_log
from logloom.plans.clicklog import CLICK_RECORDS_SQL
from logloom.sources.tables import read_lines

MINUTE_CHARS = 5  # ``HH:mm``


def query_steps(records: DataFrame) -> DataFrame:
    """A row ``user_id, query_words, next_query`` wherever a user's query differs from that of the same user's record
    before it, by ``query_time`` as text and then ``line_id``."""
    place = F.struct("query_time", "line_id")
    timed = records.select("user_id", "query_words", "query_time", "line_id", F.substring("query_time", 1, MINUTE_CHARS).alias("minute"))
    within = Window.partitionBy("user_id", "minute").orderBy("query_time", "line_id")
    inside = timed.select("user_id", F.lag("query_words").over(within).alias("query_words"), F.col("query_words").alias("next_query"))
    # one row per user and minute; a prefix of the time sorts like the time
    ends = timed.groupBy("user_id", "minute").agg(F.min_by("query_words", place).alias("first"), F.max_by("query_words", place).alias("last"))
    between = ends.select("user_id", F.lag("last").over(Window.partitionBy("user_id").orderBy("minute")).alias("query_words"), F.col("first").alias("next_query"))
    return inside.union(between).where("query_words <> next_query")


def next_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per query and the different query that followed it: how many ``users`` took that step and how often (``n``).
    Serves to suggest follow-up searches and to find queries that didn't help."""
    steps = query_steps(parse_click_log(read_lines(spark, source_dir, "query_log", schema=LOG_LINES)))
    per_user = steps.groupBy("query_words", "next_query", "user_id").agg(F.count("*").alias("n"))
    return per_user.groupBy("query_words", "next_query").agg(F.count("*").alias("users"), F.sum("n").alias("n"))


NEXT_QUERIES_SQL = "WITH " + CLICK_RECORDS_SQL + """,
steps AS (
  SELECT user_id, lag(query_words) OVER (PARTITION BY user_id ORDER BY query_time, line_id) AS query_words, query_words AS next_query
  FROM click_records)
SELECT query_words, next_query, count(DISTINCT user_id) AS users, count(*) AS n
FROM steps WHERE query_words <> next_query GROUP BY ALL"""
