"""An index of clicked URLs by search keyword, kept in a wide-column table.

Each keyword is a row, each URL a column, and the cell tells how many click records had both. Further logs are
added to it; only the buckets of the keywords in them are written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.records import parse_click_log
from logloom.operators.segment import segment_text
from logloom.plans.clicklog import CLICK_RECORDS_SQL, KEYWORD_SEGMENTS_SQL
from logloom.session import scratch_path
from logloom.sources.cells import CELL_KEY, cell_table, cells_of, scan_cells
from logloom.sources.tables import read_lines, read_table

FAMILY = "info"


def keyword_urls(records: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Click records per keyword of their query and clicked URL: ``keyword, click_url, n``. A record counts once
    per keyword. Each distinct query is cut once."""
    clicks = records.groupBy("query_words", "click_url").agg(F.count("*").alias("n"))
    keywords = (segment_text(records.select("query_words"), lexicon)
                .select(F.col("text").alias("query_words"), F.explode(F.array_distinct("keywords")).alias("keyword")))
    return clicks.join(keywords, "query_words").groupBy("keyword", "click_url").agg(F.sum("n").alias("n"))


def _added_up(current: DataFrame, added: DataFrame) -> DataFrame:
    number = F.decode("value", "UTF-8").cast("bigint")
    return current.union(added).groupBy(*CELL_KEY).agg(F.encode(F.sum(number).cast("string"), "UTF-8").alias("value"))


def add_to_index(spark: SparkSession, records: DataFrame, lexicon: DataFrame, root: str) -> None:
    """Add the records of a further log to the index at ``root``; its counts are added to those there."""
    text = lambda column: F.encode(column, "UTF-8")
    cells = keyword_urls(records, lexicon).select(text("keyword").alias("row_key"), text(F.lit(FAMILY)).alias("family"),
                                                  text("click_url").alias("qualifier"), text(F.col("n").cast("string")).alias("value"))
    cell_table(spark, root).change(cells, _added_up)


def urls_of_keyword(spark: SparkSession, root: str, keyword: str) -> DataFrame:
    """The URLs clicked after searches for ``keyword`` and how often: ``click_url, n``."""
    return cells_of(spark, root, keyword).select(F.col("qualifier").alias("click_url"), F.col("value").cast("bigint").alias("n"))


def keyword_url_index_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Add the click log to the index at ``root`` (a new one by default) and return all cells."""
    root = root or scratch_path(spark, "url-index")
    add_to_index(spark, parse_click_log(read_lines(spark, source_dir, "query_log")), read_table(spark, source_dir, "lexicon"), root)
    return scan_cells(spark, root)


KEYWORD_URL_INDEX_JOB_SQL = "WITH RECURSIVE " + CLICK_RECORDS_SQL + "," + KEYWORD_SEGMENTS_SQL.format(keys="") + r""",
query_runs AS (
  SELECT query_words, unnest(regexp_extract_all(regexp_replace(query_words, '(\p{Han}+)', ' \1 ', 'g'), '\p{Han}+|[\p{L}\p{Nd}]+')) AS run
  FROM query_weights),
query_keywords AS (SELECT DISTINCT query_words, coalesce(rw.keyword, run) AS keyword FROM query_runs LEFT JOIN run_words rw USING (run))
SELECT keyword AS row_key, 'info' AS family, click_url AS qualifier, CAST(count(*) AS VARCHAR) AS value
FROM click_records JOIN query_keywords USING (query_words) GROUP BY keyword, click_url"""
