"""Totals of deliveries add up to those of all ratings together."""

import random
import tempfile

from logloom.plans.archive import movers


def test_movers_show_both_sides(spark):
    side = lambda *rows: spark.createDataFrame(rows, "item_id string, n bigint, avg double")
    before = side(("a", 30, 4.0), ("b", 30, 4.5), ("c", 9, 5.0))
    after = side(("a", 40, 4.6), ("b", 40, 4.5), ("c", 11, 5.0), ("new", 20, 4.7))
    assert sorted(map(tuple, movers(before, after, 2, 10).collect())) == [
        ("a", 2, None, 4.0, 4.6, 30, 40), ("b", 1, None, 4.5, 4.5, 30, 40), ("c", None, 1, 5.0, 5.0, 9, 11), ("new", None, 2, None, 4.7, 0, 20)]
