"""File sources and sinks, and the cell table, as round trips in fresh folders."""

import os
import tempfile

import pytest
from logloom.sources.cells import scan_cells, write_cells


def fresh():
    return tempfile.mkdtemp(prefix="files-")


def test_cells_latest_write_wins(spark):
    root = fresh()
    write_cells(spark, spark.createDataFrame([("spark", 11), ("hive", 6)], "word string, count long"), root, "word")
    write_cells(spark, spark.createDataFrame([("spark", 12)], "word string, count long"), root, "word")
    got = sorted(map(tuple, scan_cells(spark, root).collect()))
    assert got == [("hive", "info", "count", "6"), ("spark", "info", "count", "12")]


def test_catalog_save_never_replaces_a_table(spark):
    from logloom.sources.catalog import save_to_catalog, scan_catalog_sql, scan_catalog_table

    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "empno long, ename string")
    name = save_to_catalog(df, "logloom_test", "t_" + os.path.basename(fresh()).replace("-", "_"), path=fresh() + "/t")
    assert sorted(map(tuple, scan_catalog_table(spark, name).collect()), key=str) == \
        sorted(map(tuple, scan_catalog_sql(spark, name).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    with pytest.raises(Exception):
        save_to_catalog(df, "logloom_test", name.split(".")[1].strip("`"))
