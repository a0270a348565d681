"""Visit summaries over a stream that repeats and delays messages. Messages are made up for the test."""

import datetime as dt
import random

from logloom.streaming.jobs import read_batches
from logloom.streaming.visits import VISIT, read_visit_summaries, start_visit_summaries, visit_summaries
from tests.test_streaming import EVENT_SCHEMA, add_batch, fresh, stream


def plain(rows):
    visits = {}
    for *_, value in rows:
        session, _, time, keyword = value.split(",")
        if time != "never" and keyword:  # a comma at the end adds no field
            visits.setdefault(session, set()).add((time, keyword))
    return {(s, min(v)[0], max(v)[0], len(v), len({k for _, k in v}), min(v)[1], max(v)[1]) for s, v in visits.items()}


def found(df):
    text = lambda t: t.strftime("%Y%m%d%H%M%S%f")[:17]
    return {(r.session_id, text(r.started), text(r.ended), *r[3:]) for r in df.collect()}


def test_summaries_survive_restarts_repeats_and_any_order(spark):
    rng = random.Random(3)
    times = [(dt.datetime(2026, 3, 1, 23, 59, 58) + dt.timedelta(seconds=s)).strftime("%Y%m%d%H%M%S") + "007" for s in range(5)] + ["never"]
    rows = [(rng.randrange(3), i, None, f"{rng.choice('stuS')},1.1.1.1,{rng.choice(times)},{rng.choice(['a', 'A', '', '词'])}") for i in range(60)]
    source, checkpoint, out = fresh("src"), fresh("ckpt"), fresh("out")
    assert read_visit_summaries(spark, out).collect() == []
    done = 0
    for size in (20, 1, 39):
        add_batch(spark, source, rows[done:done + size])
        done += size
        start_visit_summaries(stream(spark, source), checkpoint, out).awaitTermination()
        assert found(read_visit_summaries(spark, out)) == plain(rows[:done])
    add_batch(spark, source, [(2, 99, None, "new,1.1.1.1," + times[0] + ",a"), *rows[:10]])  # a new visit beside repeats
    start_visit_summaries(stream(spark, source), checkpoint, out).awaitTermination()
    last = read_batches(spark, out, VISIT, "parquet").where("batch_id = 3")
    assert [r.session_id for r in last.collect()] == ["new"]
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), EVENT_SCHEMA)
    assert found(visit_summaries(shuffled)) == plain(rows)
