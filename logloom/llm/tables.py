"""Small derived tables kept in the checkpoint folder, and bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again. Unlike after ``checkpoint()``,
    Spark then knows its size, and broadcasts it in joins only if it is small."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StepTables:
    """Tables that one job writes for its own later steps, for jobs whose steps would together fill the disks.

    The shuffle files of a step are removed when it ends, and its table by ``remove``."""

    def __init__(self) -> None:
        self._made: dict[str, tuple[SparkSession, str]] = {}

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written and read again, as by :func:`written`. A job uses each ``name`` once."""
        spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        path, before = scratch_path(df.sparkSession, name), spark.conf.get(setting)
        spark.conf.set(setting, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            spark.conf.set(setting, before)
        self._made[name] = spark, path
        return spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Remove tables that this object has written and that nothing will read any more."""
        for spark, path in (self._made.pop(name) for name in names):
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def sample_of(df: DataFrame, rows: int, key: Column, seed: int = 1) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all of them if there are fewer."""
    share = min(1.0, rows / max(1, df.count()))
    steps = 1 << 50  # fine enough for any number of rows
    return df.where(F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(steps)) < int(share * steps))


def training_part(key: Column) -> Column:
    """Whether a document may be learned from: its id's CRC-32 modulo 4 is not 2."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 4 != 2


def with_values(rows: DataFrame, values: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with the columns that ``values`` has for their ``key`` (a ``bigint``); NULL where it has none.

    ``count`` is the column of ``values`` that says how many rows have the key. Keys of over a thousandth of
    all rows, of which there are fewer than a thousand, are looked up in a broadcast table; all other rows are
    joined by key. So no task gets all rows of a common key."""
    total = values.agg(F.sum(count)).first()[0] or 0
    names = [c for c in values.columns if c not in (key, count)]
    found = F.struct(*names)
    common = F.col(count) * 1000 > total
    rows = rows.join(F.broadcast(values.where(common).select(key, found.alias("_common"))), key, "left")
    rest = values.where(~common).select(F.col(key).alias("_key"), found.alias("_rare"))
    at = F.when(F.col("_common").isNull(), F.col(key)).otherwise(F.xxhash64(*[c for c in rows.columns if c != "_common"]))
    joined = rows.withColumn("_at", at).join(rest, F.col("_at") == F.col("_key"), "left")
    value = F.coalesce("_common", "_rare")
    return joined.select(*[c for c in rows.columns if c != "_common"], *[value[c].alias(c) for c in names])
