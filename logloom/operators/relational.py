"""Joins, set operations and bag helpers over DataFrames.

``subtract_rows`` is a bag minus a set: it keeps the duplicates of the left side
(``[3,3,6,6] - [3] = [6,6]``), which neither ``subtract`` (distinct) nor ``exceptAll`` (multiset)
gives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name used for an unmatched department in the left join with a default.
UNKNOWN_NAME = "未知"


def join_inner(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner equi-join: only rows with a match on both sides."""
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on: str | list[str],
              defaults: dict[str, object] | None = None) -> DataFrame:
    """Left outer equi-join; right-side columns of unmatched rows take ``defaults`` where given.

    A match marker decides, so a right row whose value equals the default, or is NULL, keeps it.
    """
    keys = [on] if isinstance(on, str) else list(on)
    marked = right.withColumn("_matched", F.lit(True))
    joined = left.join(marked, keys, "left")
    cols: list[Column] = []
    for c in joined.columns:
        if c == "_matched":
            continue
        if defaults and c in defaults:
            cols.append(F.when(F.col("_matched").isNull(), F.lit(defaults[c])).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    return a.unionByName(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows found in either input, each once."""
    return a.unionByName(b).distinct()


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both."""
    return a.intersect(b)


def _null_safe_keys(a: DataFrame, b: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in cols])


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` with no equal row in ``b`` (NULLs equal), keeping ``a``'s duplicates.

    The right side is reduced to distinct rows first, so the anti join probes a set.
    """
    b = b.distinct()
    return a.join(b, _null_safe_keys(a, b, a.columns), "left_anti")


def expand_counts(counts: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Turn ``(..., count)`` rows back into ``count`` copies of each row, without the count column.

    A key holding a large share of the data is not expanded in one task: each row is first split
    into chunks of at most ``chunk`` copies, the chunks are spread round-robin over a fixed number
    of partitions (a repartition by number, which adaptive execution does not merge), and only
    then expanded.
    """
    cols = [c for c in counts.columns if c != count_col]
    n = F.col(count_col)
    chunks = counts.where(n > 0).select(*cols, n.alias("_n"),
                           F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("bigint"))).alias("_c"))
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_n") - F.col("_c") * chunk)
    spread = chunks.select(*cols, size.alias("_k"))
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (spread.repartition(partitions)
            .select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("_k").cast("int"))).alias("_one"))
            .drop("_one"))


# --------------------------------------------------------------------------- set operations on two sides of one table

def side_counts(df: DataFrame, cols: list[str], in_a: Column, in_b: Column) -> DataFrame:
    """For two subsets A and B of one table given by predicates: per distinct ``cols`` value, the
    number of rows in A (``n_a``) and in B (``n_b``). One scan and one aggregation (combined
    map-side), instead of scanning the table once per side and joining."""
    return (df.where(in_a | in_b).groupBy(*cols)
            .agg(F.count_if(in_a).alias("n_a"), F.count_if(in_b).alias("n_b")))


def sides_union_all(df: DataFrame, cols: list[str], in_a: Column, in_b: Column) -> DataFrame:
    """A's rows followed by B's rows as one bag (a row in both appears twice): one scan, no shuffle."""
    sides = F.filter(F.array(F.when(in_a, F.lit(1)), F.when(in_b, F.lit(2))), lambda s: s.isNotNull())
    return df.select(*cols, F.explode(sides).alias("_side")).drop("_side")


def sides_union_distinct(df: DataFrame, cols: list[str], in_a: Column, in_b: Column) -> DataFrame:
    """Distinct values found on either side (one scan, one aggregation)."""
    return df.where(in_a | in_b).select(*cols).distinct()


def sides_intersect(df: DataFrame, cols: list[str], in_a: Column, in_b: Column) -> DataFrame:
    """Distinct values present on both sides."""
    return side_counts(df, cols, in_a, in_b).where((F.col("n_a") > 0) & (F.col("n_b") > 0)).select(*cols)


def sides_subtract(df: DataFrame, cols: list[str], in_a: Column, in_b: Column, chunk: int = 100_000) -> DataFrame:
    """A's rows whose value never occurs in B, keeping A's duplicates (expanded back from counts
    in chunks of at most ``chunk`` rows, see :func:`expand_counts`)."""
    only_a = side_counts(df, cols, in_a, in_b).where((F.col("n_a") > 0) & (F.col("n_b") == 0))
    return expand_counts(only_a.select(*cols, "n_a"), "n_a", chunk)
