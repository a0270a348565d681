"""Sessions that search again soon, per keyword. Messages are made up for the test."""

import datetime as dt
import random

from logloom.plans.searches import keyword_sessions_funnel
from tests.test_streaming import EVENT_SCHEMA, fresh


def test_sessions_that_search_again_and_one_pass_over_the_messages(spark):
    rng = random.Random(7)
    start = dt.datetime(2026, 3, 1, 23, 50)
    searches = [(rng.choice(["s", "t", "u", "S", ""]), start + dt.timedelta(seconds=30 * rng.randrange(400)), rng.choice(["a", "A", "b", "词"])) for _ in range(60)]
    searches += [("edge", start, "five"), ("edge", start + dt.timedelta(minutes=5), "last"), ("late", start, "six"), ("late", start + dt.timedelta(minutes=5, seconds=1), "last"),
                 *[("retry", start, "same")] * 2, ("both", start, "x"), ("both", start, "y")]
    values = [f"{s},1.1.1.1,{t:%Y%m%d%H%M%S}000,{k}" for s, t, k in searches]
    odd = [None, "", "s,1.1.1.1,never,a", "s,1.1.1.1", *values[:5]]
    folder = fresh("visits")
    spark.createDataFrame([(0, i, None, v) for i, v in enumerate([*values, *odd])], EVENT_SCHEMA).write.parquet(f"{folder}/visit_messages.parquet")

    again = {(s, k) for s, t, k in searches if any(s == o and t < u <= t + dt.timedelta(minutes=5) for o, u, _ in searches)}
    sessions = {(s, k) for s, _, k in searches}
    count = lambda pairs, keyword: sum(k == keyword for _, k in pairs)
    found = keyword_sessions_funnel(spark, folder)
    assert sorted(map(tuple, found.collect())) == sorted((k, count(sessions, k), count(again, k)) for k in {k for _, k in sessions})
    final_plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and final_plan.count("Join") == 1
