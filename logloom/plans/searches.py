"""Search events from the topic: typed events, region enrichment and per-region reports.

Addresses are matched to IPv4 ranges by a prefix equi-join (:mod:`logloom.operators.geo`), never
a nested loop. One keyword holds about 5% of the events; the aggregations combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.network import ipv4_to_long
from logloom.operators.geo import enrich_ip_region, region_ranges
from logloom.operators.records import parse_search_events
from logloom.sources.tables import read_lines, read_table


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_search_events(read_lines(spark, source_dir, "search_messages"))


def enriched_events(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Events with ``ip_num``, ``province`` and ``city`` (NULL when unmatched)."""
    return enrich_ip_region(events.withColumn("ip_num", ipv4_to_long(F.col("ip"))), region_ranges(ranges))


def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return enriched_events(_events(spark, source_dir), read_table(spark, source_dir, "ip_regions"))


def parse_search_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed search events: session, address, UTC event time and keyword."""
    return _events(spark, source_dir).select("topic_partition", "topic_offset", "session_id", "ip",
                                             "event_time", "keyword")


def enrich_ip_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search events with the province and city of the range holding their address."""
    return _enriched(spark, source_dir).select("topic_partition", "topic_offset", "session_id", "ip", "ip_num",
                                               "keyword", "province", "city")


def keyword_counts_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Searches per province and keyword (unmatched addresses form a NULL province)."""
    return _enriched(spark, source_dir).groupBy("province", "keyword").agg(F.count("*").alias("n"))


def sessions_per_province_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sessions and searches per province and UTC day of event time."""
    e = _enriched(spark, source_dir).where(F.col("event_time").isNotNull())
    # UTC calendar day of the instant, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / 86_400_000_000).cast("int"))
    return (e.groupBy("province", day.alias("day"))
            .agg(F.count_distinct("session_id").alias("sessions"), F.count("*").alias("searches")))


def approx_distinct_sessions_by_province(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sessions per province."""
    return (_enriched(spark, source_dir).groupBy("province")
            .agg(F.approx_count_distinct("session_id", rsd).alias("sessions")))


# --------------------------------------------------------------------------- the same results in DuckDB SQL

EVENTS_SQL = r"""
event_fields AS (
  SELECT topic_partition, topic_offset, ingest_ts,
         string_split(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',+$', ''), ',') AS a
  FROM search_messages WHERE value IS NOT NULL),
events AS (
  SELECT topic_partition, topic_offset, ingest_ts, a[1] AS session_id, a[2] AS ip, a[3] AS dt, a[4] AS keyword,
         CASE WHEN regexp_full_match(a[3], '[0-9]{17}') THEN try_strptime(a[3], '%Y%m%d%H%M%S%g')
              WHEN regexp_full_match(a[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{5}')
              THEN try_strptime(a[3], '%Y-%m-%d %H:%M:%S%g') END AS event_time,
         CASE WHEN regexp_full_match(a[2], '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
               AND list_bool_and(list_transform(string_split(a[2], '.'), lambda x: TRY_CAST(x AS INTEGER) BETWEEN 0 AND 255))
              THEN list_reduce(list_transform(string_split(a[2], '.'), lambda x: CAST(x AS BIGINT)), lambda acc, x: acc * 256 + x)
         END AS ip_num
  FROM event_fields WHERE len(a) = 4),
regions AS (SELECT ip_start, ip_end, string_split(region, '|')[3] AS province, string_split(region, '|')[4] AS city FROM ip_regions),
enriched AS (
  SELECT e.*, r.province, r.city FROM events e LEFT JOIN regions r ON e.ip_num BETWEEN r.ip_start AND r.ip_end)
"""

PARSE_SEARCH_MESSAGES_SQL = "WITH " + EVENTS_SQL + """
SELECT topic_partition, topic_offset, session_id, ip, event_time, keyword FROM events"""

ENRICH_IP_REGION_JOB_SQL = "WITH " + EVENTS_SQL + """
SELECT topic_partition, topic_offset, session_id, ip, ip_num, keyword, province, city FROM enriched"""

KEYWORD_COUNTS_BY_PROVINCE_SQL = "WITH " + EVENTS_SQL + """
SELECT province, keyword, count(*) AS n FROM enriched GROUP BY ALL"""

SESSIONS_PER_PROVINCE_DAY_SQL = "WITH " + EVENTS_SQL + """
SELECT province, CAST(event_time AS DATE) AS day, count(DISTINCT session_id) AS sessions, count(*) AS searches
FROM enriched WHERE event_time IS NOT NULL GROUP BY ALL"""


# --------------------------------------------------------------------------- topic health

def late_search_share(spark: SparkSession, source_dir: str, lateness: str = "1 hour") -> DataFrame:
    """Per UTC day of arrival: well-formed events with an event time, how many arrived more than
    ``lateness`` after their event time, and that share. Shows producer lag, and how much a
    watermark of that size would drop."""
    e = _events(spark, source_dir).where(F.col("event_time").isNotNull())
    late = F.col("ingest_ts") > F.col("event_time") + F.expr(f"INTERVAL {lateness}")
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("ingest_ts").cast("timestamp")) / 86_400_000_000)
                                .cast("int"))
    return (e.groupBy(day.alias("day"))
            .agg(F.count("*").alias("events"), F.count_if(late).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("events")))


def retried_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic partition: messages with a value, distinct values, and retries (messages whose
    exact value already appeared at an earlier offset of the same partition)."""
    msgs = read_lines(spark, source_dir, "search_messages") \
        .where(F.col("value").isNotNull())
    per_value = msgs.groupBy("topic_partition", "value").agg(F.count("*").alias("copies"))
    return (per_value.groupBy("topic_partition")
            .agg(F.sum("copies").cast("bigint").alias("messages"), F.count("*").alias("distinct_values"))
            .withColumn("retries", F.col("messages") - F.col("distinct_values")))


LATE_SEARCH_SHARE_SQL = "WITH " + EVENTS_SQL + """
SELECT CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE ingest_ts > event_time + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (WHERE ingest_ts > event_time + INTERVAL 1 HOUR) / count(*) AS late_share
FROM events WHERE event_time IS NOT NULL GROUP BY 1"""

RETRIED_MESSAGES_SQL = """
SELECT topic_partition, count(*) AS messages, count(DISTINCT value) AS distinct_values,
       count(*) - count(DISTINCT value) AS retries
FROM search_messages WHERE value IS NOT NULL GROUP BY topic_partition"""


def keyword_sessions_funnel(spark: SparkSession, source_dir: str, minutes: int = 5) -> DataFrame:
    """Per keyword: sessions that searched it, and those that made another search (for any keyword) within
    ``minutes`` after it. Many repeated searches point to poor results.

    Times are cut into slots of that length. A later search within reach lies in the same slot or, no
    further than ``minutes`` away, in the next; so the first and last time of each session's slots decide,
    and no session's searches are sorted or gathered in one task."""
    reach = minutes * 60_000_000
    at = F.unix_micros("event_time")
    searches = (parse_search_events(read_lines(spark, source_dir, "visit_messages")).where(F.col("event_time").isNotNull())
                .select("session_id", "keyword", at.alias("at"), F.floor(at / reach).cast("bigint").alias("slot")))
    # with the join's filters and all columns used on both of its sides, Spark parses and shuffles the searches once
    per_keyword = (searches.where("session_id IS NOT NULL AND slot IS NOT NULL").groupBy("session_id", "slot", "keyword")
                   .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    # each slot also tells the one before it when its first search was
    per_slot = (per_keyword.select("session_id", "slot", "first", "last", F.explode(F.array(F.lit(0), F.lit(1))).alias("back"))
                .groupBy("session_id", (F.col("slot") - F.col("back")).alias("slot"))
                .agg(F.max(F.when(F.col("back") == 0, F.col("last"))).alias("slot_last"),
                     F.min(F.when(F.col("back") == 1, F.col("first"))).alias("next_first")))
    again = (F.col("slot_last") > F.col("first")) | F.coalesce(F.col("next_first") <= F.col("last") + reach, F.lit(False))
    return (per_keyword.join(per_slot, ["session_id", "slot"])
            .groupBy("keyword", "session_id").agg(F.max(again).alias("again"))
            .groupBy("keyword").agg(F.count("*").alias("sessions"), F.count_if("again").alias("searched_again")))


KEYWORD_SESSIONS_FUNNEL_SQL = "WITH " + EVENTS_SQL.replace("FROM search_messages", "FROM visit_messages") + """,
s AS (SELECT DISTINCT session_id, keyword, event_time FROM events WHERE event_time IS NOT NULL)
SELECT keyword, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (WHERE EXISTS (
         SELECT 1 FROM s o WHERE o.session_id = s.session_id AND o.event_time > s.event_time
                             AND o.event_time <= s.event_time + INTERVAL 5 MINUTE)) AS searched_again
FROM s GROUP BY keyword"""
