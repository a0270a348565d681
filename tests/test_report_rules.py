"""Report rules on small literal inputs: thresholds, rounding, tie order and failure modes."""

import pytest
from pyspark.sql import types as T

from logloom.operators.records import parse_delimited
from logloom.plans.clicklog import click_stats_of


def ratings(spark, rows):
    return spark.createDataFrame(rows, "item_id string, rating double")


def test_click_stats_rounding(spark):
    def log(counts):
        rows = [(f"u{i}", f"q{i}") for i, c in enumerate(counts) for _ in range(c)]
        return spark.createDataFrame(rows, "user_id string, query_words string")

    assert tuple(click_stats_of(log([1, 1, 1, 2, 2, 2, 2, 1])).first()) == (2, 1, 1.5)
    # mean 13 / 8 = 1.625 rounds half up to 1.63
    assert tuple(click_stats_of(log([1, 1, 2, 2, 2, 2, 2, 1])).first()) == (2, 1, 1.63)
    assert click_stats_of(log([1, 1, 2, 2, 2, 2, 2, 1]), scale=None).first().avg_clicks == 1.625


def test_parse_fail_mode_raises_on_bad_number(spark):
    lines = spark.createDataFrame([(0, "1 a"), (1, "x b")], "line_id long, value string")
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("s", T.StringType())])
    assert [r.n for r in parse_delimited(lines, r"\s+", schema).collect()] == [1]
    with pytest.raises(Exception):
        parse_delimited(lines, r"\s+", schema, on_error="fail").collect()
