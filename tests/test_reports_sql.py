"""Every report over the parquet tables equals its DuckDB statement (``<NAME>_SQL`` beside it)."""

import pytest

from logloom.plans import  clicklog, searches
from tests.compare import data_dir, duck, rows_of_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_approximate_distinct_counts_within_tolerance(spark):
    folder = data_dir("sf0.01")
    approx = dict(clicklog.approx_distinct_users_by_hour(spark, folder).collect())
    exact = dict(rows_of_sql(duck(folder), "WITH " + clicklog.CLICK_RECORDS_SQL
                             + "SELECT hour, count(DISTINCT user_id) FROM click_records GROUP BY hour"))
    assert approx.keys() == exact.keys()
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact)
    approx = {r[0]: r[1] for r in searches.approx_distinct_sessions_by_province(spark, folder).collect()}
    exact = dict(rows_of_sql(duck(folder), "WITH " + searches.EVENTS_SQL
                             + "SELECT province, count(DISTINCT session_id) FROM enriched GROUP BY province"))
    assert approx.keys() == exact.keys()
    assert all(abs(approx[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_approximate_quantiles_within_rank_error(spark):
    import math

    folder = data_dir("sf0.01")
    got = clicklog.approx_click_quantiles(spark, folder).first()
    counts = sorted(r[0] for r in rows_of_sql(duck(folder), "WITH " + clicklog.CLICK_RECORDS_SQL
                                                + "SELECT count(*) FROM click_records GROUP BY user_id, query_words"))
    n = len(counts)
    for q, value in zip((0.5, 0.9, 0.99), got):
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        target = math.ceil(q * n)
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_partition_tags_and_side_effect_cover_every_row(spark):
    folder = data_dir("sf0.01")
    n = clicklog.parse_query_log(spark, folder).count()
    tagged = clicklog.tag_log_partitions(spark, folder)
    assert tagged.count() == n and tagged.where("partition_id IS NULL").count() == 0
    per_part = clicklog.foreach_log_sink(spark, folder)
    assert per_part.agg({"rows": "sum"}).first()[0] == n
    assert clicklog.repartition_log(spark, folder).rdd.getNumPartitions() == 8
