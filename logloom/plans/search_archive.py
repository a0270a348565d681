"""An archive of searches by day of search, each search once, however often its message was sent.

Each UTC day has files of its own, so one day can be read alone, and late or resent messages rewrite only the day
of their search. Beside the searches, a day keeps the topic positions of all messages that went into it. A message
handed over again is known by its position and changes nothing, while a copy at a new position is counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.operators.buckets import BucketTable
from logloom.operators.records import parse_search_events
from logloom.plans.searches import EVENTS_SQL
from logloom.session import scratch_path
from logloom.sources.tables import read_lines

POSITION = ["topic_partition", "topic_offset"]
SEARCH = ["session_id", "ip", "datetime", "keyword"]
# ``copies`` is 0 in the rows that only note the position of a message
_ROW = ("topic_partition int, topic_offset bigint, ingest_ts timestamp, day date, session_id string, ip string, "
        "datetime string, event_time timestamp, keyword string, copies bigint")
_UNDATED = -(1 << 31)


def _table(spark: SparkSession, root: str) -> BucketTable:
    return BucketTable(spark, root, StructType.fromDDL(_ROW), ["day"], number=F.coalesce(F.unix_date("day"), F.lit(_UNDATED)))


def _merged(current: DataFrame, added: DataFrame) -> DataFrame:
    """The rows of some days after adding messages: each search at the position where it arrived first."""
    noted = current.where("copies = 0")
    new = added.join(noted.select(*POSITION), POSITION, "left_anti").select(*added.columns)
    first = F.min(F.struct("ingest_ts", *POSITION)).alias("first")
    searches = (current.where("copies > 0").union(new).groupBy("day", "event_time", *SEARCH).agg(first, F.sum("copies").alias("copies"))
                .select("first.*", "day", "event_time", *SEARCH, "copies"))
    notes = new.select(*POSITION, "day", F.lit(0).cast("bigint").alias("copies"))
    return searches.unionByName(noted).unionByName(notes, allowMissingColumns=True)


def archive_searches(spark: SparkSession, messages: DataFrame, root: str) -> None:
    """Add the well-formed searches among topic messages to the archive at ``root``. Messages equal in session, address,
    time and keyword are copies of one search. Searches without a valid time are filed together, without a day."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / 86_400_000_000).cast("int"))
    rows = parse_search_events(messages).withColumns({"day": day, "copies": F.lit(1).cast("bigint")}).dropDuplicates(POSITION)
    _table(spark, root).change(rows, _merged)


def _searches(rows: DataFrame) -> DataFrame:
    return rows.where("copies > 0").select(*POSITION, "day", "session_id", "ip", "event_time", "keyword", "copies")


def archived_searches(spark: SparkSession, root: str) -> DataFrame:
    """All searches of the archive, each with the position of its first message and its number of messages."""
    return _searches(_table(spark, root).read())


def searches_of_day(spark: SparkSession, root: str, day: dt.date | None) -> DataFrame:
    """The searches of one day, from that day's files only; with None, those without a valid time."""
    return _searches(_table(spark, root).lookup(day))


def archive_searches_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Add the search topic to the archive at ``root`` (a new one by default) and return the whole archive."""
    root = root or scratch_path(spark, "search-archive")
    archive_searches(spark, read_lines(spark, source_dir, "search_messages"), root)
    return archived_searches(spark, root)


ARCHIVE_SEARCHES_JOB_SQL = "WITH " + EVENTS_SQL + """,
copies AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, ip, dt, keyword ORDER BY ingest_ts, topic_partition, topic_offset) AS place,
         count(*) OVER (PARTITION BY session_id, ip, dt, keyword) AS copies
  FROM events)
SELECT topic_partition, topic_offset, CAST(event_time AS DATE) AS day, session_id, ip, event_time, keyword, copies FROM copies WHERE place = 1"""
