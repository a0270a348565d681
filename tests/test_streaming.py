"""Streaming jobs over folders of files: several micro-batches, restarts from the checkpoint.

Messages, sessions and addresses are made up for the test.
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from logloom.streaming import jobs
from logloom.streaming.sources import stream_files

UTC = dt.timezone.utc
EVENT_SCHEMA = "topic_partition int, topic_offset bigint, ingest_ts timestamp, value string"


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="stream-"), name)


def add_batch(spark, folder, rows):
    """Write one file of messages; each becomes its own micro-batch."""
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def message(offset, second, keyword):
    t = dt.datetime(2021, 6, 21, 0, 0, second, tzinfo=UTC)
    return (0, offset, t, f"s{offset},1.2.3.4,{t.strftime('%Y%m%d%H%M%S')}000,{keyword}")


# Invented batches of (epoch second within the minute, keyword).
BATCHES = [[(1, "a"), (3, "a"), (3, "b")], [(21, "a")], [(41, "c")], [(2, "a")]]


def feed(spark, folder, batches, start=0):
    offset = start
    for batch in batches:
        add_batch(spark, folder, [message(offset + i, s, k) for i, (s, k) in enumerate(batch)])
        offset += len(batch)
    return offset


def stream(spark, folder):
    return stream_files(spark, folder, EVENT_SCHEMA, max_files_per_trigger=1)


def test_running_totals_survive_restart(spark):
    src, ckpt, out = fresh("src"), fresh("ckpt"), fresh("out")
    n = feed(spark, src, BATCHES[:2])
    jobs.start_running_totals(stream(spark, src), ckpt, out).awaitTermination()
    assert dict(jobs.read_latest_batch(spark, out, "keyword string, total bigint").collect()) == {"a": 3, "b": 1}
    feed(spark, src, BATCHES[2:], n)
    jobs.start_running_totals(stream(spark, src), ckpt, out).awaitTermination()
    final = dict(jobs.read_latest_batch(spark, out, "keyword string, total bigint").collect())
    assert final == {"a": 4, "b": 1, "c": 1}


def test_sliding_windows_complete_and_watermarked(spark):
    src = fresh("src")
    feed(spark, src, BATCHES)
    ckpt, out = fresh("ckpt"), fresh("out")
    jobs.start_window_counts(stream(spark, src), ckpt, out).awaitTermination()
    rows = jobs.read_latest_values(spark, out, jobs.WINDOW_COUNT_SCHEMA, ["window_start", "window_end", "keyword"])
    first = {r.keyword: r.n for r in rows.where(F.second("window_start") == 0).collect()}
    assert first == {"a": 3, "b": 1}
    ckpt, out = fresh("ckpt"), fresh("out")
    jobs.start_window_counts(stream(spark, src), ckpt, out, watermark="2 seconds").awaitTermination()
    emitted = jobs.read_appended(spark, out, jobs.WINDOW_COUNT_SCHEMA)
    first = {r.keyword: r.n for r in emitted.where(F.second("window_start") == 0).collect()}
    assert first == {"a": 2, "b": 1}
    assert emitted.where("keyword = 'c'").count() == 0


def test_per_batch_counts_are_not_accumulated(spark):
    src, ckpt, out = fresh("src"), fresh("ckpt"), fresh("out")
    t0 = dt.datetime(2026, 3, 2, 8, 0, 1, tzinfo=UTC)
    rows1 = [("a a b", t0), ("a", t0 + dt.timedelta(seconds=6))]
    rows2 = [("a", t0 + dt.timedelta(seconds=7)), (None, t0), ("   ", t0)]
    schema = "value string, arrival_ts timestamp"
    spark.createDataFrame(rows1, schema).coalesce(1).write.mode("append").parquet(src)
    lines = stream_files(spark, src, schema, max_files_per_trigger=1)
    jobs.start_batch_word_count(lines, ckpt, "arrival_ts", out_path=out).awaitTermination()
    spark.createDataFrame(rows2, schema).coalesce(1).write.mode("append").parquet(src)
    jobs.start_batch_word_count(lines, ckpt, "arrival_ts", out_path=out).awaitTermination()
    got = {(r.batch_start.second, r.word): r.n for r in jobs.read_interval_counts(spark, out).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (5, "a"): 2}
    assert sorted(os.listdir(out)) == ["batch_id=0", "batch_id=1"]


def test_region_lines_and_merged_word_count(spark):
    src, ckpt, out = fresh("src"), fresh("ckpt"), fresh("out")
    add_batch(spark, src, [(0, 1, None, "s,121.76.107.140,20210621154830895,k\r\nw"), (0, 2, None, "x,bad,1,kw"),
                           (0, 3, None, "too,few")])
    ranges = spark.createDataFrame([(2035023872, 2035154943, "中国|0|P|C|isp")],
                                   "ip_start bigint, ip_end bigint, region string")
    jobs.start_region_etl(stream(spark, src), ranges, ckpt, out).awaitTermination()
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == ["s,121.76.107.140,20210621154830895,k  w,P,C", "x,bad,1,kw,,"]

    a, b, ckpt, out = fresh("a"), fresh("b"), fresh("ckpt"), fresh("out")
    spark.createDataFrame([("x y",), ("x",)], "value string").write.parquet(a)
    spark.createDataFrame([("y",), (None,)], "value string").write.parquet(b)
    merged = jobs.merged_word_count(stream_files(spark, a, "value string"), stream_files(spark, b, "value string"))
    jobs.run_to_end(merged.writeStream.outputMode("complete").foreachBatch(jobs.batch_folder_writer(out)), ckpt)
    assert dict(jobs.read_latest_batch(spark, out, "word string, n bigint").collect()) == {"x": 2, "y": 2}


def test_region_etl_restart_writes_each_message_once(spark):
    src, ckpt, out = fresh("src"), fresh("ckpt"), fresh("out")
    ranges = spark.createDataFrame([(0, 4294967295, "c|a|P|C|i")], "ip_start bigint, ip_end bigint, region string")
    add_batch(spark, src, [message(0, 1, "a"), message(1, 2, "b")])
    jobs.start_region_etl(stream(spark, src), ranges, ckpt, out).awaitTermination()
    jobs.start_region_etl(stream(spark, src), ranges, ckpt, out).awaitTermination()   # nothing new
    add_batch(spark, src, [message(2, 3, "c")])
    jobs.start_region_etl(stream(spark, src), ranges, ckpt, out).awaitTermination()
    got = spark.read.text(out).collect()
    assert sorted(r.value.split(",")[0] for r in got) == ["s0", "s1", "s2"]
    assert all(r.value.endswith(",P,C") for r in got)
    assert sorted(os.listdir(out)) == ["batch_id=0", "batch_id=1"]


def test_a_batch_writes_only_the_windows_it_changed(spark):
    src, ckpt, out = fresh("src"), fresh("ckpt"), fresh("out")
    add_batch(spark, src, [message(0, 1, "a"), message(1, 21, "b")])
    add_batch(spark, src, [(0, 9, None, "too,few")])
    add_batch(spark, src, [message(2, 41, "c")])
    jobs.start_window_counts(stream(spark, src), ckpt, out).awaitTermination()
    rows = jobs.read_batches(spark, out, jobs.WINDOW_COUNT_SCHEMA).collect()
    assert sorted((r.batch_id, r.keyword) for r in rows) == [(0, "a"), (0, "a"), (0, "b"), (0, "b"), (2, "c"), (2, "c")]
    assert sorted(os.listdir(out)) == ["batch_id=0", "batch_id=2"]
