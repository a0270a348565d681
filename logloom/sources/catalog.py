"""Tables in the session catalog (a Hive metastore when the session enables Hive support)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_to_catalog(df: DataFrame, database: str, table: str, mode: str = "errorifexists",
                    path: str | None = None) -> str:
    """Save ``df`` as ``database.table`` (creating the database if needed); returns the name.

    With ``path`` the table's files live there (an external table), otherwise in the warehouse.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    writer = df.write.mode(mode)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return name


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by its (qualified) name."""
    return spark.table(name)


def scan_catalog_sql(spark: SparkSession, name: str) -> DataFrame:
    """Read the same table through SQL."""
    return spark.sql(f"SELECT * FROM {name}")
