"""The search archive over several deliveries. Messages are made up for the test."""

import datetime as dt
import os
import tempfile

from logloom.plans.search_archive import archive_searches, archived_searches, searches_of_day

MESSAGES = "topic_partition int, topic_offset bigint, ingest_ts timestamp, value string"


def message(partition, offset, arrived, value):
    return partition, offset, dt.datetime(2026, 3, 5, 0, 0, arrived, tzinfo=dt.timezone.utc), value


FIRST, OTHER_DAY, UNDATED = "s,1.1.1.1,20260301235959999,a", "s,1.1.1.1,2026-03-02 00:00:00000,a", "s,1.1.1.1,never,a"


def contents(df):
    return {(r.topic_partition, r.topic_offset, str(r.day), r.copies) for r in df.collect()}


def files(df):
    return {os.path.dirname(f) for f in df.inputFiles()}


def test_copies_count_once_per_position_and_rewrite_only_their_day(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    start = [message(1, 5, 9, FIRST), message(0, 1, 9, FIRST + ",,"), message(0, 2, 1, OTHER_DAY), message(0, 3, 1, UNDATED),
             message(0, 4, 1, None), message(0, 6, 1, "s,1.1.1.1,20260301000000000")]
    archive_searches(spark, spark.createDataFrame(start, MESSAGES), root)
    want = {(0, 1, "2026-03-01", 2), (0, 2, "2026-03-02", 1), (0, 3, "None", 1)}
    assert contents(archived_searches(spark, root)) == want

    archive_searches(spark, spark.createDataFrame(start[:3], MESSAGES), root)  # handed over again
    assert contents(archived_searches(spark, root)) == want

    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), None]
    before = [files(searches_of_day(spark, root, day)) for day in days]
    archive_searches(spark, spark.createDataFrame([message(3, 9, 8, FIRST), start[0]], MESSAGES), root)  # an earlier copy arrives late
    after = [files(searches_of_day(spark, root, day)) for day in days]
    assert [a == b for a, b in zip(before, after)] == [False, True, True]
    assert all(len(folders) == 1 for folders in after)
    assert contents(searches_of_day(spark, root, days[0])) == {(3, 9, "2026-03-01", 3)}
    assert contents(archived_searches(spark, root)) == want - {(0, 1, "2026-03-01", 2)} | {(3, 9, "2026-03-01", 3)}
    assert searches_of_day(spark, root, dt.date(2020, 1, 1)).collect() == []


def test_an_empty_delivery_leaves_an_empty_archive(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    archive_searches(spark, spark.createDataFrame([], MESSAGES), root)
    assert archived_searches(spark, root).collect() == []
