"""Hard negatives against a plain statement of their definition."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import hard_negatives as mined
from logloom.llm.hard_negatives import hard_negatives, packed_products

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain(rows, every):
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows
             if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = set()
    for a in (i for i in whole if i % every == 0):
        ranked = sorted((i for i in whole if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in ranked if whole[i][0] == whole[a][0]][:5]:
            fits = [n for n in ranked if whole[n][0] != whole[a][0] and 50 * score(a, p) <= 100 * score(a, n) <= 95 * score(a, p)]
            out |= {(a, p, rank, n, score(a, p), score(a, n)) for rank, n in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("tile", [(2048, 4096), (7, 30)])
def test_equals_plain_search(spark, monkeypatch, tile):
    monkeypatch.setattr(mined, "TILE_ANCHORS", tile[0])
    monkeypatch.setattr(mined, "TILE_ROWS", tile[1])
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, -0.1, 0.0, 0.25, 0.3]) for _ in range(6)], rng.choice([0, 0, 1, 2])) for i in range(160)]
    rows += [(500, None, 1), (505, [0.1, None], 1), (510, [float("nan")] * 6, 0), (515, [float("inf")] * 6, 0), (520, rows[0][1], None),
             (525, [], 2), (530, [0.3, 0.3], 0), (535, [0.3] * 6, 7)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) > 200
    assert set(got) == plain(rows, 5)


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.75, 0.0], 2)]
    frame = lambda r: spark.createDataFrame(r, SCHEMA).withColumn("rank", F.lit("x")).withColumn("id", F.lit(1)).withColumn("anchor", F.lit(1))
    once, twice = (sorted(map(tuple, hard_negatives(frame(r), F.col("vec_id") == 0).collect())) for r in (rows, rows * 2))
    assert once == twice == [(0, 1, 1, 2, 256 * 256, 192 * 256)]
    assert hard_negatives(frame(rows), F.col("vec_id") == 9).collect() == []
    assert hard_negatives(frame(rows).where("vec_id > 5"), F.lit(True)).collect() == []


@pytest.mark.parametrize("size", [1, 100, 10**4, 2**20, 2**28, 2**31])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-size, size, (n, 2), endpoint=True) for n in (3, 10))
    assert (packed_products(a, b) == a.astype(object) @ b.astype(object).T).all()
