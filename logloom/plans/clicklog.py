"""Search click-log reports: keywords, clicks per user and query, traffic by hour, user sets.

The log is one raw line per row (``HH:mm:ss  user  [query]  rank click  url``). Every report reads
the valid records from :func:`logloom.operators.records.parse_click_log`.

Skew: one crawler user holds about a tenth of the lines and query popularity is Zipf-like. All
groupings here are hash aggregations with a map-side partial step, so a hot user or query adds one
row per partition to the shuffle; keyword segmentation runs once per distinct query, not per record.
"""

from __future__ import annotations

import hashlib
import hmac
from dataclasses import dataclass
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logloom.operators.layout import cached, checkpoint_table, repartition_rows, tag_partition
from logloom.operators.records import LOG_LINES, click_log_fields, hour_of, minute_of, parse_click_log
from logloom.operators.relational import sides_intersect, sides_subtract, sides_union_all, sides_union_distinct
from logloom.operators.segment import keyword_occurrences, segment_text
from logloom.operators.udfs import explode_udf, map_partitions
from logloom.operators.words import ranked
from logloom.session import scratch_path
from logloom.sources.tables import read_lines, read_table

MORNING_HOURS = [f"{h:02d}" for h in range(0, 12)]
AFTERNOON_HOURS = [f"{h:02d}" for h in range(12, 24)]


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_click_log(read_lines(spark, source_dir, "query_log", schema=LOG_LINES))


# --------------------------------------------------------------------------- DataFrame operators

def keyword_counts_of(records: DataFrame, lexicon: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Keyword occurrences over click records: ``*keys, keyword, n``. Records are first reduced to
    distinct (keys, query) with a count, so each distinct query is segmented once."""
    texts = records.groupBy(*keys, "query_words").agg(F.count("*").alias("weight"))
    return keyword_occurrences(texts, lexicon, "query_words", "weight", keys)


def top_keywords_of(records: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keywords: ``rank, keyword, n``, ties by keyword."""
    return ranked(keyword_counts_of(records, lexicon), [F.desc("n"), F.asc("keyword")], k)


def user_query_clicks_of(records: DataFrame) -> DataFrame:
    """Click records per (user, query): ``user_id, query_words, clicks``."""
    return records.groupBy("user_id", "query_words").agg(F.count("*").alias("clicks"))


def click_stats_of(records: DataFrame, scale: int | None = 2) -> DataFrame:
    """Max, min and mean of records per (user, query). The mean is exact (decimal) before rounding
    half up, so a mean of exactly x.xx5 always rounds up."""
    c = user_query_clicks_of(records)
    mean = F.sum("clicks").cast("decimal(20,0)") / F.count("*").cast("decimal(20,0)")
    avg = F.round(mean, scale) if scale is not None else mean
    return c.agg(F.max("clicks").alias("max_clicks"), F.min("clicks").alias("min_clicks"),
                 avg.cast("double").alias("avg_clicks"))


def searches_by_time_of(records: DataFrame, unit: str = "hour") -> DataFrame:
    """Records (not distinct users) per hour of day, or per minute of the hour."""
    if unit == "hour":
        return records.groupBy(hour_of().alias("hour")).agg(F.count("*").alias("n"))
    if unit == "minute":
        return records.groupBy(minute_of().alias("minute")).agg(F.count("*").alias("n"))
    raise ValueError(f"unit must be 'hour' or 'minute', not {unit!r}")


# --------------------------------------------------------------------------- jobs

def parse_query_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed click records; malformed lines dropped."""
    return _records(spark, source_dir)


def keyword_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences of every keyword, Han queries segmented with the lexicon."""
    return keyword_counts_of(_records(spark, source_dir), read_table(spark, source_dir, "lexicon"))


def top_keywords(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent search keywords, numbered."""
    return top_keywords_of(_records(spark, source_dir), read_table(spark, source_dir, "lexicon"), k)


def keyword_counts_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyword occurrences per hour of day, to follow search trends through the day."""
    recs = _records(spark, source_dir).withColumn("hour", hour_of())
    return keyword_counts_of(recs, read_table(spark, source_dir, "lexicon"), ("hour",)) \
        .select("hour", "keyword", "n")


def user_query_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click records per user and query."""
    return user_query_clicks_of(_records(spark, source_dir))


def top_user_queries(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The user and query pairs with the most click records, numbered."""
    return ranked(user_query_clicks_of(_records(spark, source_dir)),
                  [F.desc("clicks"), F.asc("user_id"), F.asc("query_words")], k)


def click_stats(spark: SparkSession, source_dir: str, scale: int | None = 2) -> DataFrame:
    """Maximum, minimum and mean click records per user and query."""
    return click_stats_of(_records(spark, source_dir), scale)


def searches_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search records per hour of day (records, not distinct users)."""
    return searches_by_time_of(_records(spark, source_dir), "hour")


def searches_by_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search records per minute of the hour, summed over all hours."""
    return searches_by_time_of(_records(spark, source_dir), "minute")


def top_hours(spark: SparkSession, source_dir: str, k: int = 24) -> DataFrame:
    """Hours of day ranked by search volume."""
    return ranked(searches_by_time_of(_records(spark, source_dir), "hour"), [F.desc("n"), F.asc("hour")], k)


def count_log_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid records and all input lines, in one pass."""
    fields = click_log_fields(read_lines(spark, source_dir, "query_log", schema=LOG_LINES))
    return fields.agg(F.count_if("valid").alias("n_records"), F.count("*").alias("n_lines"))


def distinct_log_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct click record once (lines differing only in padding or brackets collapse)."""
    return _records(spark, source_dir).select("query_time", "user_id", "query_words", "result_rank",
                                              "click_rank", "click_url").distinct()


def top_users_by_searches(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Users with most records and their share of all records (a crawler stands out)."""
    from logloom.session import checkpoint_root

    checkpoint_root(spark)
    # Per-user counts are saved once to the checkpoint folder (far smaller than the log); the
    # ranking and the total both read that copy, so the log is scanned once.
    per_user = checkpoint_table(_records(spark, source_dir).groupBy("user_id").agg(F.count("*").alias("n")))
    total = per_user.agg(F.sum("n")).scalar()
    top = ranked(per_user, [F.desc("n"), F.asc("user_id")], k)
    return top.withColumn("share", F.col("n") / total)


def click_rank_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click records per result rank and click order, to see where users click."""
    return _records(spark, source_dir).groupBy("result_rank", "click_rank").agg(F.count("*").alias("n"))


def _halves(spark: SparkSession, source_dir: str):
    recs = _records(spark, source_dir)
    h = hour_of()
    return recs, ["user_id"], h.isin(MORNING_HOURS), h.isin(AFTERNOON_HOURS)


def union_all_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Morning users followed by afternoon users, one row per record (one scan, no shuffle)."""
    return sides_union_all(*_halves(spark, source_dir))


def union_distinct_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who searched in the morning or the afternoon, each once."""
    return sides_union_distinct(*_halves(spark, source_dir))


def users_in_both_halves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with records in both halves of the day: one aggregation of per-user side counts."""
    return sides_intersect(*_halves(spark, source_dir))


def users_only_morning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Morning records of users never seen in the afternoon, one row per record.

    Per-user morning and afternoon counts come from one scan and one aggregation (a crawler with
    a large share of records is combined map-side); users with no afternoon record are expanded
    back to one row per morning record in bounded chunks spread over all partitions.
    """
    return sides_subtract(*_halves(spark, source_dir))


def approx_distinct_users_by_hour(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per hour (relative standard deviation ``rsd``)."""
    return (_records(spark, source_dir).groupBy(hour_of().alias("hour"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def approx_click_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of records per (user, query); rank error at most N/accuracy."""
    c = user_query_clicks_of(_records(spark, source_dir))
    q = F.percentile_approx("clicks", [0.5, 0.9, 0.99], accuracy)
    return c.agg(q.alias("q")).select(F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                                      F.col("q")[2].alias("p99"))


def repartition_log(spark: SparkSession, source_dir: str, n: int = 8) -> DataFrame:
    """The parsed log in ``n`` partitions; rows unchanged."""
    return repartition_rows(_records(spark, source_dir), n)


def checkpoint_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed log saved to the checkpoint folder; the result reads the saved copy."""
    from logloom.session import checkpoint_root

    checkpoint_root(spark)
    return checkpoint_table(_records(spark, source_dir))


def tag_log_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parsed log with each row's partition number."""
    return tag_partition(_records(spark, source_dir))


@dataclass
class SearchLogReport:
    """Results of the whole click-log job. Each is bounded (top k, one row, 24 hours)."""

    top_keywords: list
    top_user_queries: list
    click_stats: list
    hours_ranked: list


def search_log_report_of(records: DataFrame, lexicon: DataFrame, k: int = 10) -> SearchLogReport:
    """Parse once, keep the parsed log cached for all reports, release it at the end."""
    with cached(records) as log:
        report = SearchLogReport(
            top_keywords=top_keywords_of(log, lexicon, k).collect(),
            top_user_queries=ranked(user_query_clicks_of(log),
                                    [F.desc("clicks"), F.asc("user_id"), F.asc("query_words")], k).collect(),
            click_stats=click_stats_of(log).collect(),
            hours_ranked=ranked(searches_by_time_of(log, "hour"), [F.desc("n"), F.asc("hour")], 24).collect(),
        )
    return report


def search_log_report(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Run the whole click-log job and return its keyword report (``rank, keyword, n``)."""
    report = search_log_report_of(_records(spark, source_dir), read_table(spark, source_dir, "lexicon"), k)
    return spark.createDataFrame(report.top_keywords, "rank int, keyword string, n bigint")


# --------------------------------------------------------------------------- the same results in DuckDB SQL

CLICK_RECORDS_SQL = r"""
click_fields AS (
  SELECT line_id,
         regexp_split_to_array(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                               '[ \t\n\x0B\f\r]+') AS a
  FROM query_log),
click_records AS (
  SELECT line_id, a[1] AS query_time, a[2] AS user_id,
         replace(replace(a[3], '[', ''), ']', '') AS query_words,
         TRY_CAST(a[4] AS INTEGER) AS result_rank, TRY_CAST(a[5] AS INTEGER) AS click_rank,
         a[6] AS click_url, substr(a[1], 1, 2) AS hour
  FROM click_fields
  WHERE len(a) = 6
    AND regexp_full_match(a[4], '[+-]?[0-9]+') AND TRY_CAST(a[4] AS INTEGER) IS NOT NULL
    AND regexp_full_match(a[5], '[+-]?[0-9]+') AND TRY_CAST(a[5] AS INTEGER) IS NOT NULL)
"""

PARSE_QUERY_LOG_SQL = "WITH " + CLICK_RECORDS_SQL + """
SELECT line_id, query_time, user_id, query_words, result_rank, click_rank, click_url FROM click_records"""

# Greedy longest-match segmentation of every distinct Han run, walked by a recursive CTE.
KEYWORD_SEGMENTS_SQL = r"""
lex AS (SELECT DISTINCT word FROM lexicon WHERE length(word) > 0),
query_weights AS (SELECT {keys} query_words, count(*) AS w FROM click_records GROUP BY ALL),
runs AS (
  SELECT {keys} unnest(regexp_extract_all(regexp_replace(query_words, '(\p{{Han}}+)', ' \1 ', 'g'),
                                           '\p{{Han}}+|[\p{{L}}\p{{Nd}}]+')) AS run, w
  FROM query_weights),
han_runs AS (SELECT DISTINCT run FROM runs WHERE regexp_matches(run, '^\p{{Han}}')),
positions AS (SELECT run, unnest(range(1, length(run) + 1)) AS pos FROM han_runs),
candidates AS (
  SELECT run, pos, unnest(range(2, least(length(run) - pos + 1, (SELECT max(length(word)) FROM lex)) + 1)) AS len
  FROM positions),
best AS (
  SELECT c.run, c.pos, max(c.len) AS len
  FROM candidates c JOIN lex ON lex.word = substr(c.run, c.pos, c.len) GROUP BY ALL),
walk(run, pos, len) AS (
  SELECT h.run, 1, coalesce(b.len, 1) FROM han_runs h LEFT JOIN best b ON b.run = h.run AND b.pos = 1
  UNION ALL
  SELECT w.run, w.pos + w.len, coalesce(b.len, 1)
  FROM walk w LEFT JOIN best b ON b.run = w.run AND b.pos = w.pos + w.len
  WHERE w.pos + w.len <= length(w.run)),
run_words AS (SELECT run, substr(run, pos, len) AS keyword FROM walk),
keyword_rows AS (
  SELECT {keys} rw.keyword, r.w FROM runs r JOIN run_words rw USING (run)
  UNION ALL
  SELECT {keys} run AS keyword, w FROM runs WHERE NOT regexp_matches(run, '^\p{{Han}}'))
"""

KEYWORD_COUNTS_SQL = "WITH RECURSIVE " + CLICK_RECORDS_SQL + "," + KEYWORD_SEGMENTS_SQL.format(keys="") + """
SELECT keyword, CAST(sum(w) AS BIGINT) AS n FROM keyword_rows GROUP BY keyword"""

TOP_KEYWORDS_SQL = "WITH RECURSIVE " + CLICK_RECORDS_SQL + "," + KEYWORD_SEGMENTS_SQL.format(keys="") + """,
counts AS (SELECT keyword, CAST(sum(w) AS BIGINT) AS n FROM keyword_rows GROUP BY keyword)
SELECT CAST(row_number() OVER (ORDER BY n DESC, keyword) AS INTEGER) AS rank, keyword, n
FROM counts ORDER BY n DESC, keyword LIMIT 10"""

SEARCH_LOG_REPORT_SQL = TOP_KEYWORDS_SQL

KEYWORD_COUNTS_BY_HOUR_SQL = "WITH RECURSIVE " + CLICK_RECORDS_SQL + "," \
    + KEYWORD_SEGMENTS_SQL.format(keys="hour,") + """
SELECT hour, keyword, CAST(sum(w) AS BIGINT) AS n FROM keyword_rows GROUP BY hour, keyword"""

USER_QUERY_CLICKS_SQL = "WITH " + CLICK_RECORDS_SQL + """
SELECT user_id, query_words, count(*) AS clicks FROM click_records GROUP BY user_id, query_words"""

TOP_USER_QUERIES_SQL = "WITH " + CLICK_RECORDS_SQL + """,
c AS (SELECT user_id, query_words, count(*) AS clicks FROM click_records GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, user_id, query_words) AS INTEGER) AS rank,
       user_id, query_words, clicks
FROM c ORDER BY clicks DESC, user_id, query_words LIMIT 10"""

CLICK_STATS_SQL = "WITH " + CLICK_RECORDS_SQL + """,
c AS (SELECT user_id, query_words, count(*) AS clicks FROM click_records GROUP BY ALL)
SELECT max(clicks) AS max_clicks, min(clicks) AS min_clicks,
       CAST(round(CAST(sum(clicks) AS DECIMAL(38,10)) / count(*), 2) AS DOUBLE) AS avg_clicks
FROM c"""

SEARCHES_BY_HOUR_SQL = "WITH " + CLICK_RECORDS_SQL + """
SELECT hour, count(*) AS n FROM click_records GROUP BY hour"""

SEARCHES_BY_MINUTE_SQL = "WITH " + CLICK_RECORDS_SQL + """
SELECT substr(query_time, 4, 2) AS minute, count(*) AS n FROM click_records GROUP BY 1"""

TOP_HOURS_SQL = "WITH " + CLICK_RECORDS_SQL + """,
c AS (SELECT hour, count(*) AS n FROM click_records GROUP BY hour)
SELECT CAST(row_number() OVER (ORDER BY n DESC, hour) AS INTEGER) AS rank, hour, n
FROM c ORDER BY n DESC, hour LIMIT 24"""

COUNT_LOG_RECORDS_SQL = "WITH " + CLICK_RECORDS_SQL + """
SELECT (SELECT count(*) FROM click_records) AS n_records, (SELECT count(*) FROM query_log) AS n_lines"""

DISTINCT_LOG_RECORDS_SQL = "WITH " + CLICK_RECORDS_SQL + """
SELECT DISTINCT query_time, user_id, query_words, result_rank, click_rank, click_url FROM click_records"""

TOP_USERS_BY_SEARCHES_SQL = "WITH " + CLICK_RECORDS_SQL + """,
c AS (SELECT user_id, count(*) AS n FROM click_records GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n,
       n / (SELECT count(*) FROM click_records) AS share
FROM c ORDER BY n DESC, user_id LIMIT 10"""

CLICK_RANK_DISTRIBUTION_SQL = "WITH " + CLICK_RECORDS_SQL + """
SELECT result_rank, click_rank, count(*) AS n FROM click_records GROUP BY ALL"""

_HALVES = """,
morning AS (SELECT user_id FROM click_records WHERE hour IN ('00','01','02','03','04','05','06','07','08','09','10','11')),
afternoon AS (SELECT user_id FROM click_records WHERE hour IN ('12','13','14','15','16','17','18','19','20','21','22','23'))
"""

UNION_ALL_USERS_SQL = "WITH " + CLICK_RECORDS_SQL + _HALVES + """
SELECT user_id FROM morning UNION ALL SELECT user_id FROM afternoon"""

UNION_DISTINCT_USERS_SQL = "WITH " + CLICK_RECORDS_SQL + _HALVES + """
SELECT user_id FROM morning UNION SELECT user_id FROM afternoon"""

USERS_IN_BOTH_HALVES_SQL = "WITH " + CLICK_RECORDS_SQL + _HALVES + """
SELECT user_id FROM morning INTERSECT SELECT user_id FROM afternoon"""

USERS_ONLY_MORNING_SQL = "WITH " + CLICK_RECORDS_SQL + _HALVES + """
SELECT user_id FROM morning WHERE user_id NOT IN (SELECT user_id FROM afternoon)"""

REPARTITION_LOG_SQL = PARSE_QUERY_LOG_SQL
CHECKPOINT_LOG_SQL = PARSE_QUERY_LOG_SQL


def foreach_log_sink(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run a side effect once per partition of the parsed log: each partition writes its row count
    to a file named by the partition number (a retried task rewrites the same file). Returns the
    per-partition counts read back from those files."""
    from logloom.operators.layout import foreach_sink

    target = out_dir or scratch_path(spark, "foreach-sink")

    def write_count(rows) -> None:
        import json

        from pyarrow import fs as pafs
        from pyspark import TaskContext

        n = sum(1 for _ in rows)
        part = TaskContext.get().partitionId()
        if target.startswith("file:"):
            filesystem, base = pafs.LocalFileSystem(), target[len("file:"):]
        else:
            filesystem, base = pafs.FileSystem.from_uri(target) if "://" in target else (pafs.LocalFileSystem(), target)
        filesystem.create_dir(base, recursive=True)
        with filesystem.open_output_stream(f"{base}/part-{part:05d}.json") as out:
            out.write(json.dumps({"partition_id": part, "rows": n}).encode())

    foreach_sink(_records(spark, source_dir).select("line_id"), write_count, per="partition")
    return spark.read.schema("partition_id int, rows bigint").json(target)


def click_url_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click records and distinct users per host of the clicked URL (the text before the first
    ``/``, lower-cased), to see which sites searches lead to."""
    host = F.lower(F.substring_index(F.regexp_replace("click_url", r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), "/", 1))
    return (_records(spark, source_dir).groupBy(host.alias("host"))
            .agg(F.count("*").alias("clicks"), F.count_distinct("user_id").alias("users")))


CLICK_URL_HOSTS_SQL = "WITH " + CLICK_RECORDS_SQL + r"""
SELECT lower(split_part(regexp_replace(click_url, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '/', 1)) AS host,
       count(*) AS clicks, count(DISTINCT user_id) AS users
FROM click_records GROUP BY 1"""


def top_result_per_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most clicked URL of every query (on a tie the smallest) and its share of the query's clicks:
    a share near 1 marks a query with one clear answer. A hot query is combined before both shuffles."""
    per_url = _records(spark, source_dir).groupBy("query_words", "click_url").agg(F.count("*").alias("clicks"))
    best = F.min(F.struct((-F.col("clicks")).alias("minus_clicks"), "click_url")).alias("best")
    return (per_url.groupBy("query_words").agg(best, F.sum("clicks").alias("all_clicks"))
            .select("query_words", "best.click_url", (-F.col("best.minus_clicks")).alias("clicks"),
                    (-F.col("best.minus_clicks") / F.col("all_clicks")).alias("share")))


TOP_RESULT_PER_QUERY_SQL = "WITH " + CLICK_RECORDS_SQL + """,
c AS (SELECT query_words, click_url, count(*) AS clicks FROM click_records GROUP BY ALL)
SELECT query_words, click_url, clicks, clicks / sum(clicks) OVER (PARTITION BY query_words) AS share
FROM c QUALIFY row_number() OVER (PARTITION BY query_words ORDER BY clicks DESC, click_url) = 1"""


def _pairs(keywords) -> list[dict[str, str]]:
    """Each two different keywords of a query once, the smaller by code point first."""
    return [{"a": a, "b": b} for a, b in combinations(sorted(set(keywords)), 2)]


def keyword_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keywords searched together in one query and the number of such records, as a base for search
    suggestions. Each distinct query is cut and paired once and carries its record count."""
    queries = _records(spark, source_dir).groupBy("query_words").agg(F.count("*").alias("records"))
    keywords = segment_text(queries, read_table(spark, source_dir, "lexicon"), "query_words")
    pairs = explode_udf(keywords.where(F.size("keywords") > 1), _pairs, "keywords", "pair", ("text",),
                        StructType([StructField("a", StringType()), StructField("b", StringType())]))
    return (pairs.join(queries, pairs["text"] == queries["query_words"])
            .groupBy(F.col("pair.a").alias("keyword_a"), F.col("pair.b").alias("keyword_b"))
            .agg(F.sum("records").alias("n")))


KEYWORD_PAIRS_SQL = "WITH RECURSIVE " + CLICK_RECORDS_SQL + "," + KEYWORD_SEGMENTS_SQL.format(keys="") + r""",
query_runs AS (
  SELECT query_words, w, unnest(regexp_extract_all(regexp_replace(query_words, '(\p{Han}+)', ' \1 ', 'g'),
                                                   '\p{Han}+|[\p{L}\p{Nd}]+')) AS run
  FROM query_weights),
query_keywords AS (
  SELECT DISTINCT query_words, w, coalesce(rw.keyword, run) AS keyword FROM query_runs LEFT JOIN run_words rw USING (run))
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, CAST(sum(a.w) AS BIGINT) AS n
FROM query_keywords a JOIN query_keywords b ON a.query_words = b.query_words AND a.keyword < b.keyword GROUP BY ALL"""


def share_click_log_job(spark: SparkSession, source_dir: str, secret: str = "share-key", out_dir: str | None = None) -> DataFrame:
    """Write the click log with users replaced by keyed pseudonyms (HMAC-SHA-256 of the user ID in hex),
    so that it can be shared and users still told apart; returns the written copy. Whoever lacks
    ``secret`` can't test guessed IDs against the codes."""
    columns = ["line_id", "query_time", "user_id", "query_words", "result_rank", "click_rank", "click_url"]
    schema = ("line_id bigint, query_time string, user_code string, query_words string, "
              "result_rank int, click_rank int, click_url string")

    def encode(batch: pd.DataFrame, keyed: hmac.HMAC) -> pd.DataFrame:
        def code(user: str) -> str:
            one = keyed.copy()
            one.update(user.encode())
            return one.hexdigest()
        return batch.assign(user_id=batch["user_id"].map(code)).rename(columns={"user_id": "user_code"})

    shared = map_partitions(_records(spark, source_dir).select(*columns), encode, schema,
                            setup=lambda: hmac.new(secret.encode(), digestmod=hashlib.sha256))
    target = out_dir or scratch_path(spark, "shared-click-log")
    shared.write.parquet(target)
    return spark.read.parquet(target)
