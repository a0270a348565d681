"""Keyed tables in buckets, by hash or by day, of which a change rewrites only those that it touches.

Each bucket's rows lie in a folder of their own, and a small list says which folder is current for each bucket.
A change writes new folders for the buckets it touches and then commits a new list; all other buckets keep
their files. Readers see the old list or the new one, never a mixture. One writer at a time is assumed.
Folders that no list names any more stay until they are removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.operators.keyed import SnapshotTable, upsert_by_key
from logloom.sources.paths import list_subfolders

BUCKETS = 64
_LIST = "bucket int, path string, buckets int"


class BucketTable:
    """A table under ``root`` whose rows are placed by a hash of the columns ``placed_by``, or by ``number``, an INT
    expression over them, which gives each of its values a bucket of its own.

    ``buckets`` counts for a new table only; an existing one keeps its number."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, placed_by: list[str], buckets: int = BUCKETS,
                 number: Column | None = None):
        self.spark, self.root, self.schema, self.placed_by, self._number = spark, root.rstrip("/"), schema, placed_by, number
        self._lists = SnapshotTable(spark, f"{self.root}/lists")
        known = self._lists.read(_LIST).select("buckets").first()
        self.buckets = known.buckets if known else buckets

    def folders(self) -> dict[int, str]:
        """The current folder of each bucket that has rows; at most one row per bucket is read."""
        return {r.bucket: r.path for r in self._lists.read(_LIST).collect()}

    def _bucket(self) -> Column:
        if self._number is not None:
            return self._number
        return F.pmod(F.xxhash64(*self.placed_by), F.lit(self.buckets)).cast("int")

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """All rows."""
        return self._load(list(self.folders().values()))

    def lookup(self, *values: object) -> DataFrame:
        """The rows with these values of ``placed_by``, from the one bucket that can hold them."""
        fields = T.StructType([self.schema[c] for c in self.placed_by])
        bucket = self.spark.createDataFrame([values], fields).select(self._bucket()).first()[0]
        rows = self._load([path for number, path in self.folders().items() if number == bucket])
        for column, value in zip(self.placed_by, values, strict=True):
            rows = rows.where(F.col(column).eqNullSafe(F.lit(value)))
        return rows

    def change(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the rows of every bucket that ``rows`` touches by ``combine(current, rows)`` of that bucket.
        ``combine`` must keep each row's ``placed_by``. ``rows`` is computed once."""
        target = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.select(*self.schema.names).withColumn("bucket", self._bucket()).write.partitionBy("bucket").parquet(f"{target}/added")
        folders = self.folders()
        touched = self._numbers(f"{target}/added")
        if not touched:
            return
        current = self._load([folders[b] for b in touched if b in folders])
        added = self.spark.read.schema(self.schema).parquet(*[f"{target}/added/bucket={b}" for b in touched])
        # parts of a large bucket are split by size, small ones are put together
        merged = combine(current, added).select(*self.schema.names).withColumn("bucket", self._bucket()).hint("rebalance", F.col("bucket"))
        merged.write.partitionBy("bucket").parquet(f"{target}/merged")
        kept = {b: path for b, path in folders.items() if b not in touched}
        new = {b: f"{target}/merged/bucket={b}" for b in self._numbers(f"{target}/merged")}
        self._lists.commit(self.spark.createDataFrame([(b, path, self.buckets) for b, path in (kept | new).items()], _LIST).coalesce(1))

    def upsert(self, rows: DataFrame, key: list[str]) -> None:
        """Add new keys and replace the rows of known ones. ``key`` includes ``placed_by``."""
        self.change(rows, lambda current, added: upsert_by_key(current, added, key))

    def _numbers(self, path: str) -> list[int]:
        return [int(name.removeprefix("bucket=")) for name, _ in list_subfolders(self.spark, path) if name.startswith("bucket=")]
