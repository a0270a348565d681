"""Partitioning, caching, lineage and per-row side effects."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def repartition_rows(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Change the partition count; rows are unchanged. ``shuffle=False`` can only lower it (``coalesce``)."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def tag_partition(df: DataFrame, name: str = "partition_id") -> DataFrame:
    """Add each row's partition index."""
    return df.withColumn(name, F.spark_partition_id())


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder (reliable, shared storage) and return a
    DataFrame read from that copy, with the lineage cut. Never a local checkpoint: a lost executor
    must not lose the data."""
    return df.checkpoint(eager=True)


class cached:
    """Context manager that persists a DataFrame (memory, spilling to disk) for several reports and
    releases it afterwards::

        with cached(parsed) as log:
            a = report_a(log).collect()
            b = report_b(log).collect()
    """

    def __init__(self, df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
        self.df = df
        self.level = level

    def __enter__(self) -> DataFrame:
        return self.df.persist(self.level)

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


def foreach_sink(df: DataFrame, fn: Callable[[Iterable[Row]], None] | Callable[[Row], None],
                 per: str = "partition") -> None:
    """Run a side effect for every partition (``fn(rows)``) or every row (``fn(row)``).

    The function runs in the tasks; a retried task runs it again, so it should be idempotent
    (for example, write to a location named by the partition).
    """
    if per == "partition":
        df.foreachPartition(fn)
    elif per == "row":
        df.foreach(fn)
    else:
        raise ValueError(f"per must be 'partition' or 'row', not {per!r}")
