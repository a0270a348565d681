"""Named parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``; column pruning and filters reach the parquet scan.
    With ``schema`` the columns and types are declared rather than taken from the files."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a raw-line table for parsing, with a declared ``schema`` when given, partitioned as it is stored."""
    return read_table(spark, folder, name, schema)
