"""Raw lines that break their declared layout, set aside with the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logloom.functions.numbers import decimal_number, strict_int, strict_long
from logloom.functions.text import split_fields, strip_trailing, trim_control
from logloom.operators.records import computed_once
from logloom.session import scratch_path
from logloom.sources.tables import read_lines


def checked_lines(lines: DataFrame, source: str, part: Column, position: str, fields: Column, n_fields: int,
                  numbers_ok: Column) -> DataFrame:
    """Every line as ``source, part, position, reason, value``; ``reason`` is NULL for a good line.

    ``fields`` splits a line; ``numbers_ok`` tests the split fields, named ``f``."""
    split = computed_once(lines.select(part.cast("int").alias("part"), F.col(position).alias("position"), "value", fields.alias("split")),
                          F.col("split"), "f", ["part", "position", "value"])
    reason = (F.when(F.col("value").isNull(), "null")
              .when((F.size("f") == 1) & (F.get("f", 0) == ""), "empty")
              .when(F.size("f") != n_fields, "fields")
              .when(~numbers_ok, "value"))
    return split.select(F.lit(source).alias("source"), "part", "position", reason.alias("reason"), "value")


def quarantine_raw_lines(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check click-log, rating and search-topic lines; write the bad ones to ``<out_dir>/lines`` and the
    number of good and bad lines of each input to ``<out_dir>/counts``. Returns the bad lines.

    Reasons, the first that holds: ``null``; ``empty`` (nothing but spaces and separators); ``fields``
    (wrong number of fields); ``value`` (a number does not parse)."""
    def field(i: int) -> Column:
        return F.get("f", i)

    text = trim_control("value")
    rating_fields = F.when(F.col("src_file") == "ratings.tsv", F.split(strip_trailing(text, "\t"), "\t")) \
        .otherwise(F.split(strip_trailing(text, "::"), "::"))
    inputs = {
        "query_log": (F.lit(0), "line_id", split_fields("value"), 6,
                      strict_int(field(3)).isNotNull() & strict_int(field(4)).isNotNull()),
        "rating_lines": (F.lit(0), "line_id", rating_fields, 4,
                         decimal_number(field(2)).isNotNull() & strict_long(field(3)).isNotNull()),
        "search_messages": (F.col("topic_partition"), "topic_offset", F.split(strip_trailing(text, ","), ","), 4, F.lit(True)),
    }
    target = out_dir or scratch_path(spark, "quarantine")
    counts = {}
    bad = []
    for source, layout in inputs.items():
        counts[source] = Observation()
        checked = checked_lines(read_lines(spark, source_dir, source), source, *layout)
        bad.append(checked.observe(counts[source], F.count_if(F.col("reason").isNull()).alias("good"),
                                   F.count("reason").alias("bad")).where(F.col("reason").isNotNull()))
    bad[0].unionAll(bad[1]).unionAll(bad[2]).write.parquet(f"{target}/lines")
    report = [(source, seen.get["good"], seen.get["bad"]) for source, seen in counts.items()]
    spark.createDataFrame(report, "source string, good bigint, bad bigint").write.parquet(f"{target}/counts")
    return spark.read.parquet(f"{target}/lines")


QUARANTINE_RAW_LINES_SQL = r"""
WITH trimmed AS (
  SELECT 'query_log' AS source, 0 AS part, line_id AS position, value, '[ \t\n\x0B\f\r]+' AS sep FROM query_log
  UNION ALL
  SELECT 'rating_lines', 0, line_id, value, CASE WHEN src_file = 'ratings.tsv' THEN '\t' ELSE '::' END FROM rating_lines
  UNION ALL
  SELECT 'search_messages', topic_partition, topic_offset, value, ',' FROM search_messages),
split AS (
  SELECT *, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t,
         CASE sep WHEN '::' THEN string_split(regexp_replace(t, '(::)+$', ''), '::')
                  WHEN ',' THEN string_split(regexp_replace(t, ',+$', ''), ',')
                  WHEN '\t' THEN string_split(t, chr(9)) ELSE regexp_split_to_array(t, '[ \t\n\x0B\f\r]+') END AS f
  FROM trimmed),
reasons AS (
  SELECT source, part, position, value,
         CASE WHEN value IS NULL THEN 'null'
              WHEN f = [''] THEN 'empty'
              WHEN len(f) <> CASE source WHEN 'query_log' THEN 6 ELSE 4 END THEN 'fields'
              WHEN source = 'query_log' AND NOT coalesce(
                regexp_full_match(f[4], '[+-]?[0-9]+') AND regexp_full_match(f[5], '[+-]?[0-9]+')
                AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL, false) THEN 'value'
              WHEN source = 'rating_lines' AND NOT coalesce(
                regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[3] AS DOUBLE))
                AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL, false) THEN 'value' END AS reason
  FROM split)
SELECT source, part, position, reason, value FROM reasons WHERE reason IS NOT NULL"""
