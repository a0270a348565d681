"""Steps from query to query against a plain walk over each user's records. Users and queries are made up for the test."""

import random
from collections import Counter

from logloom.plans.followups import query_steps


def test_steps_cross_minutes_and_ties_go_by_line(spark):
    rng = random.Random(5)
    times = ["00:00:59", "00:01:00", "00:01:01", "9:59:59", "23:59:59", "", "x"]
    rows = [(line, rng.choice(times), rng.choice(["7", "07", "crawler"]), rng.choice(["a", "A", "", "词"])) for line in range(300)]
    want = Counter()
    for user in {r[2] for r in rows}:
        own = [r[3] for r in sorted((r for r in rows if r[2] == user), key=lambda r: (r[1], r[0]))]
        want.update((user, a, b) for a, b in zip(own, own[1:]) if a != b)
    records = spark.createDataFrame(rows, "line_id bigint, query_time string, user_id string, query_words string").repartition(5)
    assert Counter(map(tuple, query_steps(records).collect())) == want
    assert query_steps(records.limit(0)).collect() == []
