"""Fingerprints against plain sets of shingles; neighbouring documents without one task that orders them all."""

import random

from pyspark.sql import functions as F

from logloom.llm import neighbours
from logloom.llm.fingerprints import containment, distinct_shingles, fingerprint, merge_fingerprints, resemblance
from logloom.llm.neighbours import with_next
from logloom.llm.tables import written


def test_sparse_ids_meet_their_neighbours_in_ranges(spark, monkeypatch):
    ids = random.Random(9).sample(range(-10**12, 10**12), 3000)
    documents = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string").withColumn("fingerprint", F.array(F.col("doc_id")))
    order = sorted(ids, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    ranges = []
    monkeypatch.setattr(neighbours, "written", lambda df, name: ranges.append(written(df, name)) or ranges[-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few ids would become one range
    try:
        got = {r.doc_id: int(r.next_text) for r in with_next(documents).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == after
    in_ranges = next(df for df in ranges if "range" in df.columns)
    assert in_ranges.groupBy("range").count().agg(F.max("count")).first()[0] < len(ids) / 2


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_come_near_plain_sets(spark):
    rng = random.Random(3)  # made-up texts that share a part
    word = lambda: f"w{rng.randrange(10**6)}"
    rows = [("", None), ("a b", "A  b"), ("a b", "c"), (None, "a")]
    for shared, left, right in [(50, 10, 5), (2000, 500, 0), (900, 900, 900), (0, 700, 300), (3000, 20, 4000)]:
        common = [word() for _ in range(shared)]
        rows.append((" ".join(common + [word() for _ in range(left)]), " ".join(common + [word() for _ in range(right)])))
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, a string, b string").select("*", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
    got = frame.select("i", resemblance(F.col("x"), F.col("y")).alias("r"), containment(F.col("x"), F.col("y")).alias("c"), distinct_shingles(F.col("x")).alias("n")).collect()
    for row in got:
        a, b = map(shingles, rows[row.i])
        exact = len(a | b) <= 128
        assert abs(row.r - (len(a & b) / len(a | b) if a | b else 1.0)) <= (1e-9 if exact else 0.15)
        assert abs(row.c - (len(a & b) / len(a) if a else 0.0)) <= (1e-9 if exact else 0.25)
        assert abs(row.n - len(a)) <= 0.3 * len(a) * (len(a) >= 128)


def test_fingerprints_of_parts_merge_into_that_of_the_whole(spark):
    rng = random.Random(5)
    parts = [(i % 3, " ".join(f"w{rng.randrange(400)}" for _ in range(60))) for i in range(30)] + [(7, None), (None, "a b c")]
    frame = spark.createDataFrame(parts, "key int, text string").withColumn("fingerprint", fingerprint(F.col("text")))
    merged = {r.key: r.fingerprint for r in merge_fingerprints(frame, "key").collect()}
    for key in (0, 1, 2, 7, None):
        hashes = {h for r in frame.where(F.col("key").eqNullSafe(F.lit(key))).collect() for h in r.fingerprint}
        assert merged[key] == sorted(hashes)[:128]
