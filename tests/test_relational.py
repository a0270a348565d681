"""Joins, set operations, bag expansion and folds."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.operators.relational import (UNKNOWN_NAME, expand_counts, intersect_rows, join_inner, join_left,
                                          sides_intersect, sides_subtract, sides_union_all, sides_union_distinct,
                                          subtract_rows, union_all, union_distinct)


def ints(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "x int")


def test_joins_on_small_tables(spark):
    emp = spark.createDataFrame([(1001, "zhangsan"), (1002, "lisi"), (1003, "wangwu"), (1004, "zhaoliu")],
                                "deptno int, ename string")
    dept = spark.createDataFrame([(1001, "sales"), (1002, "tech")], "deptno int, dname string")
    assert join_inner(emp, dept, "deptno").count() == 2
    left = {r.ename: r.dname for r in join_left(emp, dept, "deptno", {"dname": UNKNOWN_NAME}).collect()}
    assert left == {"zhangsan": "sales", "lisi": "tech", "wangwu": UNKNOWN_NAME, "zhaoliu": UNKNOWN_NAME}


def test_left_join_default_keeps_matched_null(spark):
    emp = spark.createDataFrame([(1, "a"), (2, "b")], "deptno int, ename string")
    dept = spark.createDataFrame([(1, None)], "deptno int, dname string")
    got = {r.ename: r.dname for r in join_left(emp, dept, "deptno", {"dname": "?"}).collect()}
    assert got == {"a": None, "b": "?"}


def test_set_operations_on_small_lists(spark):
    a, b = ints(spark, [3, 6, 9]), ints(spark, [2, 1, 3])
    assert union_all(a, b).count() == 6
    assert union_distinct(a, b).count() == 5
    assert [r.x for r in intersect_rows(a, b).collect()] == [3]
    assert sorted(r.x for r in subtract_rows(a, b).collect()) == [6, 9]


def test_subtract_keeps_left_duplicates(spark):
    rows = subtract_rows(ints(spark, [3, 3, 6, 6, None, None]), ints(spark, [3])).collect()
    got = sorted((r.x for r in rows), key=lambda v: (v is None, v or 0))
    assert got == [6, 6, None, None]
    assert subtract_rows(ints(spark, [None]), ints(spark, [None])).count() == 0


def test_fold_sums(spark):
    df = ints(spark, list(range(1, 11))).repartition(2)
    assert df.agg(F.coalesce(F.sum("x"), F.lit(0))).first()[0] == 55
    assert ints(spark, []).agg(F.coalesce(F.sum("x"), F.lit(0))).first()[0] == 0


def test_expand_counts_splits_large_counts(spark):
    df = spark.createDataFrame([("hot", 25), ("cold", 1), ("none", 0), ("neg", -3), ("null", None)],
                               "k string, n long")
    out = expand_counts(df, "n", chunk=4)
    assert out.columns == ["k"]
    assert dict(out.groupBy("k").count().collect()) == {"hot": 25, "cold": 1}


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3", "u4"]), st.integers(0, 2)), max_size=25))
def test_one_scan_set_operations_equal_two_table_ones(spark, rows):
    df = spark.createDataFrame(rows, "user_id string, side int")
    in_a, in_b = F.col("side") == 0, F.col("side") == 1
    a, b = df.where(in_a).select("user_id"), df.where(in_b).select("user_id")

    def bag(d):
        return sorted(r[0] for r in d.collect())

    assert bag(sides_union_all(df, ["user_id"], in_a, in_b)) == bag(union_all(a, b))
    assert bag(sides_union_distinct(df, ["user_id"], in_a, in_b)) == bag(union_distinct(a, b))
    assert bag(sides_intersect(df, ["user_id"], in_a, in_b)) == bag(intersect_rows(a, b))
    assert bag(sides_subtract(df, ["user_id"], in_a, in_b)) == bag(subtract_rows(a, b))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.integers(0, 2)), max_size=20))
def test_one_scan_set_operations_with_overlapping_sides(spark, rows):
    df = spark.createDataFrame(rows, "user_id string, side int")
    in_a, in_b = F.col("side") <= 1, F.col("side") >= 1
    a, b = df.where(in_a).select("user_id"), df.where(in_b).select("user_id")

    def bag(d):
        return sorted(r[0] for r in d.collect())

    assert bag(sides_union_all(df, ["user_id"], in_a, in_b)) == bag(union_all(a, b))
    assert bag(sides_intersect(df, ["user_id"], in_a, in_b)) == bag(intersect_rows(a, b))
    assert bag(sides_subtract(df, ["user_id"], in_a, in_b)) == bag(subtract_rows(a, b))
