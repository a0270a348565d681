"""Folder listing through Hadoop's FileSystem, so local, HDFS and object-store paths behave alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def list_subfolders(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """``(name, has_success_marker)`` for each subfolder of ``path``; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            out.append((status.getPath().getName(), bool(fs.exists(marker))))
    return out
