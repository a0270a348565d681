"""Daily rankings over a stream, with restarts and repeated batches. Messages are made up for the test."""

import datetime as dt
import random
from collections import Counter

from logloom.streaming.hot_keywords import daily_counts, ranking_writer, read_hot_keywords, start_hot_keywords
from tests.test_streaming import add_batch, fresh, stream


def messages(rng, n):
    """Searches of four days around New Year, some without a valid time."""
    rows = []
    for i in range(n):
        day = dt.datetime(2025, 12, 30) + dt.timedelta(days=rng.randrange(4), seconds=rng.choice([0, 86399, 40000]))
        time = day.strftime("%Y%m%d%H%M%S") + "999" if rng.random() < 0.95 else "never"
        rows.append((0, i, None, f"s,1.1.1.1,{time},{rng.choice('AabcdeéÉ词')}"))
    return rows


def plain(rows, k):
    counts = Counter((r[3].split(",")[2][:8], r[3].split(",")[3]) for r in rows if "never" not in r[3])
    out = set()
    for day in {d for d, _ in counts}:
        date = dt.datetime.strptime(day, "%Y%m%d")
        before = (date - dt.timedelta(days=1)).strftime("%Y%m%d")
        top = sorted((-n, key) for (d, key), n in counts.items() if d == day)[:k]
        out |= {(date.strftime("%Y/%m/%d %H:%M:%S"), rank, key, -n, counts[before, key]) for rank, (n, key) in enumerate(top, 1)}
    return out


def test_rankings_survive_restarts_and_repeated_batches(spark):
    rng = random.Random(8)
    source, checkpoint, out = fresh("src"), fresh("ckpt"), fresh("out")
    assert read_hot_keywords(spark, out).collect() == []
    seen = []
    for size in (60, 1, 40):
        batch = messages(rng, size)
        add_batch(spark, source, batch)
        seen += batch
        start_hot_keywords(stream(spark, source), checkpoint, out, k=4).awaitTermination()
        got = read_hot_keywords(spark, out)
        assert sorted(map(tuple, got.collect())) == sorted(plain(seen, 4))
    # the last batch is handed over once more, as after a failure before its commit
    whole = daily_counts(spark.createDataFrame(seen, "topic_partition int, topic_offset bigint, ingest_ts timestamp, value string"))
    ranking_writer(out, 4)(whole, 2)
    assert sorted(map(tuple, read_hot_keywords(spark, out).collect())) == sorted(plain(seen, 4))
