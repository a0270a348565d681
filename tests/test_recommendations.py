"""Recommendations on made-up ratings of users with two opposite tastes."""

import random

import numpy as np
from pyspark.sql import functions as F

from logloom.plans import recommendations
from logloom.plans.recommendations import numbered, recommend_items

SCHEMA = "user_id string, item_id string, rating double, ts bigint, line_id bigint"


def ratings():
    rng = random.Random(1)
    rows = []
    for user in range(40):
        for item in rng.sample(range(60), rng.choice([3, 12, 30])):
            rows.append((f"u{user}", f"i{item}", 5.0 - 4.0 * ((user + item) % 2), 5, len(rows)))
    rows += [("all", f"i{item}", 3.0, 5, 2000 + item) for item in range(56)]
    return rows


def test_every_user_gets_new_items_of_their_taste(spark):
    rows = ratings()
    # earlier ratings that were changed later, by time and by line
    changed = [(u, i, 6.0 - r, 4, 9999 + n) for n, (u, i, r, _, _) in enumerate(rows[:50])] + [(*rows[60][:2], 3.0, 5, -1)]
    got = recommend_items(spark.createDataFrame(rows + changed, SCHEMA)).collect()
    rated = {(r[0], r[1]) for r in rows}
    by_user = {}
    for r in sorted(got, key=lambda r: r.rank):
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == {r[0] for r in rows}
    for user, offers in by_user.items():
        assert [r.rank for r in offers] == list(range(1, 1 + (4 if user == "all" else 10)))
        assert not {(user, r.item_id) for r in offers} & rated
        assert all(a.predicted >= b.predicted for a, b in zip(offers, offers[1:]))
    fits = [(int(r.user_id[1:]) + int(r.item_id[1:])) % 2 == 0 for r in got if r.user_id != "all"]
    assert np.mean(fits) > 0.9
    assert len({(r.rmse, r.rmse_mean) for r in got}) == 1
    assert got[0].rmse < 0.7 * got[0].rmse_mean


def test_offers_equal_the_full_product(spark):
    rows = spark.createDataFrame([(u, i, float((u * i) % 5)) for u in range(9) for i in range(20) if (u + i) % 3], "user int, item int, rating double")
    model = recommendations.fit(rows, 2.0)
    users, items = ({r.id: np.array(r.features) for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    seen = {(r.user, r.item) for r in rows.collect()}
    for r in recommendations.recommend(rows, model, 2.0, 3).collect():
        left = sorted((2.0 + float(users[r.user] @ items[i]) for i in items if (r.user, i) not in seen), reverse=True)
        assert np.isclose(left[r["rank"] - 1], r.predicted, atol=1e-5)


def test_numbers_have_no_gaps_and_empty_input_no_rows(spark):
    ids = spark.range(0, 1000, 1, 7).select(F.concat(F.lit("x"), F.col("id") % 300).alias("name"))
    assert sorted(r.number for r in numbered(ids, "name", "number").collect()) == list(range(300))
    assert recommend_items(spark.createDataFrame([], SCHEMA)).collect() == []
    assert recommend_items(spark.createDataFrame([("u", "i", 1.0, 1, 1)], SCHEMA)).collect() == []
