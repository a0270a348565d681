"""Word counting over text lines, with an optional stop list.

Tokens come from :func:`logloom.functions.text.tokens`: trimmed lines split on whitespace runs,
empty tokens never emitted, tokens compared exactly (case, punctuation and Unicode kept).
Counting is a hash aggregation with a map-side partial count, so a very frequent token costs
one row per partition in the shuffle, not one per occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logloom.functions.text import tokens

# The default stop symbols dropped by the filtered word count.
DEFAULT_STOP_SYMBOLS = (",", ".", "!", "#", "$", "%")


def explode_tokens(lines: DataFrame, col: str = "value", out: str = "word", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per whitespace token of ``col`` (``flatMap``)."""
    return lines.select(*keep, F.explode(tokens(col)).alias(out))


def word_count(lines: DataFrame, col: str = "value", count_name: str = "n") -> DataFrame:
    """Occurrences of each token: ``word, n``."""
    return explode_tokens(lines, col).groupBy("word").agg(F.count("*").alias(count_name))


def stop_table(spark: SparkSession, stop: tuple[str, ...] | list[str] = DEFAULT_STOP_SYMBOLS) -> DataFrame:
    """The stop list as a one-column table, to be broadcast to every task once."""
    return spark.createDataFrame([(s,) for s in dict.fromkeys(stop)], "word string")


def drop_stop_tokens(token_rows: DataFrame, stop: DataFrame) -> DataFrame:
    """Drop tokens exactly equal to a stop entry; ``word!`` stays. Spark broadcasts
    a stop list that it estimates small."""
    return token_rows.join(stop.select("word").distinct(), "word", "left_anti")


def word_count_filtered(lines: DataFrame, stop: DataFrame, col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Word count without the stop tokens, and the kept/dropped occurrence counts.

    Both come from one aggregation: the token counts are grouped once, each group is marked as a
    stop token or not, and the dropped total is the sum over marked groups. Being an aggregate,
    the count is exact even when a task is retried (an accumulator would count twice).
    Returns ``(counts[word, n], totals[kept, dropped])``; both read the same cached grouping when
    the caller persists ``counts_all`` (see :func:`stop_token_split`).
    """
    marked = stop_token_split(lines, stop, col)
    counts = marked.where(~F.col("is_stop")).select("word", "n")
    totals = marked.agg(
        F.coalesce(F.sum(F.when(~F.col("is_stop"), F.col("n"))), F.lit(0)).cast("bigint").alias("kept"),
        F.coalesce(F.sum(F.when(F.col("is_stop"), F.col("n"))), F.lit(0)).cast("bigint").alias("dropped"))
    return counts, totals


@dataclass
class FilteredCounts:
    """Word counts without stop tokens, with the kept and dropped occurrence totals."""

    counts: DataFrame
    kept: int
    dropped: int


def filtered_word_count_once(lines: DataFrame, stop: DataFrame, col: str = "value") -> FilteredCounts:
    """Word counts without stop tokens and both totals from a single pass over the lines: the
    marked grouping is saved once to the checkpoint folder, the totals are aggregated from that
    copy and the counts are read from it. Being aggregates, the totals stay exact when tasks are
    retried."""
    from logloom.operators.layout import checkpoint_table
    from logloom.session import checkpoint_root

    checkpoint_root(lines.sparkSession)
    marked = checkpoint_table(stop_token_split(lines, stop, col))
    totals = marked.agg(
        F.coalesce(F.sum(F.when(~F.col("is_stop"), F.col("n"))), F.lit(0)).alias("kept"),
        F.coalesce(F.sum(F.when(F.col("is_stop"), F.col("n"))), F.lit(0)).alias("dropped")).first()
    return FilteredCounts(marked.where(~F.col("is_stop")).select("word", "n"), int(totals.kept), int(totals.dropped))


def stop_token_split(lines: DataFrame, stop: DataFrame, col: str = "value") -> DataFrame:
    """Token counts with an ``is_stop`` mark: ``word, n, is_stop``."""
    counts = word_count(lines, col)
    marks = stop.select("word").distinct().withColumn("is_stop", F.lit(True))
    return (counts.join(marks, "word", "left")
            .select("word", "n", F.coalesce("is_stop", F.lit(False)).alias("is_stop")))


def count_stop_tokens(lines: DataFrame, stop: DataFrame, col: str = "value") -> DataFrame:
    """One row: ``kept, dropped`` token occurrences under the stop filter."""
    return word_count_filtered(lines, stop, col)[1]


def ranked(df: DataFrame, order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """Top ``k`` rows by ``order`` (which must be a total order), numbered 1..k.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each partition keeps its best k and
    only those meet in one task, so no global sort happens. The numbering window then runs
    over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), *df.columns)


def top_words(lines: DataFrame, k: int = 10, col: str = "value") -> DataFrame:
    """Most frequent tokens: ``rank, word, total``; ties broken by word."""
    counts = word_count(lines, col, "total")
    return ranked(counts, [F.desc("total"), F.asc("word")], k)
