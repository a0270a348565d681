"""Public activity events (JSON Lines): extracted fields and per-type counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.records import activity_fields
from logloom.sources.tables import read_lines


def activity_json_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """``line_id, id, type, actor_url`` as text; all NULL for a malformed line."""
    return activity_fields(read_lines(spark, source_dir, "activity_json")) \
        .select("line_id", "id", "type", "actor_url")


def activity_counts_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and distinct actor logins per event type. One type holds about half of the events;
    the distinct count is a two-level aggregation (type, login) then type, both combining map-side."""
    a = activity_fields(read_lines(spark, source_dir, "activity_json")).where(F.col("type").isNotNull())
    return a.groupBy("type").agg(F.count("*").alias("events"), F.count_distinct("actor_login").alias("actors"))


ACTIVITY_JSON_FIELDS_SQL = """
SELECT line_id,
       CASE WHEN json_type(j) = 'OBJECT' THEN j->>'id' END AS id,
       CASE WHEN json_type(j) = 'OBJECT' THEN j->>'type' END AS type,
       CASE WHEN json_type(j) = 'OBJECT' THEN j->'actor'->>'url' END AS actor_url
FROM (SELECT line_id, TRY_CAST(value AS JSON) AS j FROM activity_json)"""

ACTIVITY_COUNTS_BY_TYPE_SQL = """
SELECT j->>'type' AS type, count(*) AS events, count(DISTINCT j->'actor'->>'login') AS actors
FROM (SELECT TRY_CAST(value AS JSON) AS j FROM activity_json)
WHERE json_type(j) = 'OBJECT' AND j->>'type' IS NOT NULL GROUP BY 1"""
