"""Tables in hash buckets: a change leaves the files of other buckets in place."""

import os
import tempfile

from pyspark.sql import functions as F

from logloom.operators.buckets import BucketTable
from logloom.plans.url_index import add_to_index, urls_of_keyword
from logloom.sources.cells import scan_cells

SCHEMA = "key string, value bigint"


def table(spark, root, buckets=8):
    return BucketTable(spark, root, spark.createDataFrame([], SCHEMA).schema, ["key"], buckets)


def test_a_change_touches_only_its_buckets(spark):
    root = tempfile.mkdtemp(prefix="buckets-")
    assert table(spark, root).read().collect() == []
    table(spark, root).upsert(spark.range(200).select(F.concat(F.lit("k"), "id").alias("key"), F.col("id").alias("value")), ["key"])
    before = table(spark, root).folders()
    assert len(before) == 8
    files = {path: sorted(os.listdir(path.removeprefix("file:"))) for path in before.values()}
    again = table(spark, root, buckets=3)  # the number of an existing table stays
    again.upsert(spark.createDataFrame([("k7", -7)], SCHEMA), ["key"])
    again.upsert(spark.createDataFrame([], SCHEMA), ["key"])
    after = table(spark, root).folders()
    assert sum(before[b] != after[b] for b in before) == 1
    assert all(sorted(os.listdir(path.removeprefix("file:"))) == names for path, names in files.items())
    assert {r.key: r.value for r in table(spark, root).read().collect()} == {f"k{i}": i if i != 7 else -7 for i in range(200)}


def test_lookup_reads_one_bucket(spark):
    root = tempfile.mkdtemp(prefix="buckets-")
    table(spark, root).upsert(spark.range(100).select(F.col("id").cast("string").alias("key"), F.col("id").alias("value")).union(
        spark.createDataFrame([(None, 5)], SCHEMA)), ["key"])
    for key, value in (("42", 42), (None, 5)):
        found = table(spark, root).lookup(key)
        assert [r.value for r in found.collect()] == [value]
        assert len({os.path.dirname(f) for f in found.inputFiles()}) == 1
    assert table(spark, root).lookup("none").collect() == []


def test_an_index_built_in_deliveries_equals_one_built_at_once(spark):
    lexicon = spark.createDataFrame([("安全",), ("卫士",), ("360",)], "word string")
    clicks = spark.createDataFrame([("360安全卫士", "a.cn"), ("360安全卫士", "a.cn"), ("安全 安全", "b.cn"), ("卫士", "a.cn"), ("+", "c.cn"), ("安全", "a.cn")],
                                   "query_words string, click_url string").withColumn("part", F.monotonically_increasing_id() % 2).cache()
    whole, parts = (tempfile.mkdtemp(prefix="index-") for _ in range(2))
    add_to_index(spark, clicks, lexicon, whole)
    for part in (0, 1):
        add_to_index(spark, clicks.where(F.col("part") == part), lexicon, parts)
    cells = [sorted(map(tuple, scan_cells(spark, root).collect())) for root in (whole, parts)]
    assert cells[0] == cells[1] and ("安全", "info", "a.cn", "3") in cells[0] and ("安全", "info", "b.cn", "1") in cells[0]
    assert sorted(map(tuple, urls_of_keyword(spark, parts, "安全").collect())) == [("a.cn", 3), ("b.cn", 1)]
