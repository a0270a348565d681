"""User functions, SQL over views, per-partition transforms and the generic delimited parser."""

import pandas as pd
from pyspark.sql import types as T

from logloom.functions.times import epoch_millis_text
from logloom.operators.records import parse_delimited
from logloom.operators.udfs import explode_udf, map_partitions, register_function, run_sql, string_udf


def test_string_udf_and_sql_registration(spark):
    df = spark.createDataFrame([(1, "Straße Ab"), (2, None), (3, " 张三 ")], "empno long, ename string")
    lower = string_udf(str.lower)
    assert [r[0] for r in df.orderBy("empno").select(lower("ename")).collect()] == ["straße ab", None, " 张三 "]
    register_function(spark, "upper_text", str.upper)
    got = run_sql(spark, "SELECT empno, upper_text(ename) AS u FROM emp ORDER BY empno", emp=df).collect()
    assert [r.u for r in got] == ["STRASSE AB", None, " 张三 "]


def test_explode_udf(spark):
    df = spark.createDataFrame([("a+b",), (None,), ("c",)], "q string")
    got = sorted(r.item for r in explode_udf(df, lambda s: s.split("+"), "q").collect())
    assert got == ["a", "b", "c"]


def test_map_partitions_sets_up_once_per_partition(spark):
    df = spark.range(0, 100, numPartitions=4)

    def setup():
        return {"offset": 1000}

    def fn(batch: pd.DataFrame, state) -> pd.DataFrame:
        return pd.DataFrame({"id": batch["id"] + state["offset"]})

    out = map_partitions(df, fn, T.StructType([T.StructField("id", T.LongType())]), setup)
    assert sorted(r.id for r in out.collect()) == list(range(1000, 1100))


def test_parse_delimited_drops_bad_lines(spark):
    lines = spark.createDataFrame([(0, "1001 zhangsan male"), (1, "1003\tlisi  male"), (2, "x lisi male"),
                                   (3, "1003 xiaohong"), (4, " 1003 xiaohong female\r")], "line_id long, value string")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("gender", T.StringType())])
    got = sorted(tuple(r) for r in parse_delimited(lines, r"\s+", schema).collect())
    assert got == [(0, 1001, "zhangsan", "male"), (1, 1003, "lisi", "male"), (4, 1003, "xiaohong", "female")]


def test_epoch_millis_formats(spark):
    df = spark.createDataFrame([(1624290510895,)], "ms long")
    row = df.select(epoch_millis_text(df.ms, "yyyyMMddHHmmssSSS").alias("a"),
                    epoch_millis_text(df.ms, "yyyy/MM/dd HH:mm:ss").alias("b")).first()
    assert (row.a, row.b) == ("20210621154830895", "2021/06/21 15:48:30")


def test_separators_that_end_a_line_add_no_fields(spark):
    lines = spark.createDataFrame([(1, "a,1,,"), (2, "b,,"), (3, ",2"), (4, "c,3,x"), (5, None), (6, ",,")], "line_id int, value string")
    got = parse_delimited(lines, ",", T.StructType.fromDDL("name string, n int")).collect()
    assert sorted(map(tuple, got)) == [(1, "a", 1), (3, "", 2)]


def test_epoch_text_is_utc_in_any_session(spark):
    df = spark.createDataFrame([(0,), (9_000_000_000_000_000_000,), (None,)], "ms bigint")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert [r[0] for r in df.select(epoch_millis_text(df.ms)).collect()] == ["1970-01-01 00:00:00", None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
