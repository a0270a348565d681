"""Streaming sources. Each yields the columns the jobs read (``value`` text plus metadata)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stream_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a topic; values decoded as text with ``topic_partition``, ``topic_offset`` and
    ``ingest_ts``. Offsets are tracked in the query's checkpoint, so ``starting`` only applies to a
    query's first run. Needs the Kafka connector package on the classpath."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
                                F.col("timestamp").alias("ingest_ts"), F.col("value").cast("string").alias("value"))


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket (``value``, ``arrival_ts``); not fault-tolerant, for trials only."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load()
            .select("value", F.col("timestamp").alias("arrival_ts")))


def stream_files(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Files appearing in a folder, read as a stream in arrival order."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stream_union(*streams: DataFrame) -> DataFrame:
    """Merge streams of one schema (matched by column name)."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
