"""Wide-column cell tables: one row per cell ``(row_key, family, qualifier, value)``.

Values are stored as UTF-8 bytes, as a wide-column store keeps them. The default store is a parquet table in
hash buckets of the row key (:class:`logloom.operators.buckets.BucketTable`): writing a cell again replaces
it, so the latest write wins, a write leaves other buckets' files as they are, and one row key can be looked
up without a scan. A store with its own
Spark connector can be read through ``scan_cells(..., fmt=..., options=...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.operators.buckets import BucketTable

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_SCHEMA = T.StructType([T.StructField("row_key", T.BinaryType()), T.StructField("family", T.BinaryType()),
                            T.StructField("qualifier", T.BinaryType()), T.StructField("value", T.BinaryType())])


def to_cells(df: DataFrame, row_key: str, family: str = "info") -> DataFrame:
    """Every non-key column of every row becomes one cell; values are stored as text."""
    others = [c for c in df.columns if c != row_key]
    as_text = df.select(F.col(row_key).cast("string").alias("row_key"),
                        *[F.col(c).cast("string").alias(c) for c in others])
    long = as_text.unpivot("row_key", others, "qualifier", "value")
    return long.select(F.encode("row_key", "UTF-8").alias("row_key"), F.encode(F.lit(family), "UTF-8").alias("family"),
                       F.encode("qualifier", "UTF-8").alias("qualifier"), F.encode("value", "UTF-8").alias("value"))


def cell_table(spark: SparkSession, root: str) -> BucketTable:
    """The cell table at ``root``, which need not exist yet."""
    return BucketTable(spark, root, CELL_SCHEMA, ["row_key"])


def decoded(cells: DataFrame) -> DataFrame:
    """Cells as text: ``row_key, family, qualifier, value``."""
    return cells.select(*[F.decode(F.col(c), "UTF-8").alias(c) for c in CELL_SCHEMA.names])


def write_cells(spark: SparkSession, df: DataFrame, root: str, row_key: str, family: str = "info") -> None:
    """Put the cells of ``df`` into the cell table at ``root``; an existing cell is replaced."""
    cell_table(spark, root).upsert(to_cells(df, row_key, family), CELL_KEY)


def cells_of(spark: SparkSession, root: str, row_key: str) -> DataFrame:
    """The cells of one row key as text; only its bucket is read."""
    return decoded(cell_table(spark, root).lookup(row_key.encode()))


def scan_cells(spark: SparkSession, root: str, fmt: str | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Full scan decoded to text: ``row_key, family, qualifier, value``."""
    if fmt is None:
        raw = cell_table(spark, root).read()
    else:
        raw = spark.read.format(fmt).options(**(options or {})).load(root)
    return decoded(raw)
