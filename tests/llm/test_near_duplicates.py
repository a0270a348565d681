"""Near duplicates against a comparison of all pairs. All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from logloom.llm import near_duplicates as near
from logloom.llm.near_duplicates import near_duplicates


def shingles(text):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = {i: i for i in sets}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return {(i, len(sets[i]), label[i], label[i] == i) for i in sets}


def templated(rng, n, own):
    """Texts of 200 words that share all but ``own`` words at their end."""
    words = lambda k: [f"{rng.getrandbits(40):x}" for _ in range(k)]
    head = words(200 - own)
    return [" ".join(head + words(own)) for _ in range(n)]


def compared(spark, monkeypatch, texts):
    """Groups found, and how many texts the comparison of a bucket's members received."""
    received = spark.sparkContext.accumulator(0)
    block = near._compare_block

    def counting(percent):
        run = block(percent)
        return lambda table: received.add(len(table)) or run(table)

    monkeypatch.setattr(near, "_compare_block", counting)
    rows = list(enumerate(texts))
    got = {tuple(r) for r in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    monkeypatch.undo()
    assert got == plain(rows)
    return received.value


def test_templated_texts_are_not_all_compared(spark, monkeypatch):
    rng = random.Random(4)
    few, many = (compared(spark, monkeypatch, templated(rng, n, 50)) for n in (100, 200))  # likeness 0.6
    assert many <= 2 * few + 20


@pytest.mark.parametrize("own", [24, 30, 36])
def test_families_near_the_threshold(spark, monkeypatch, own):
    rng = random.Random(own)
    texts = []
    for text in templated(rng, 25, own):
        words = text.split()
        texts.append(text)
        for cut in (3, 25, 60):
            texts.append(" ".join(words[: rng.randrange(120, 190)] + words[190:] + [f"{rng.getrandbits(40):x}" for _ in range(rng.randrange(cut))]))
    rng.shuffle(texts)
    compared(spark, monkeypatch, texts + ["", None, "a b", "A  b", " \t"])


def test_the_filter_keeps_every_text_with_a_link(spark):
    rng = random.Random(7)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(base[: rng.randrange(40, 121)] + [f"x{rng.randrange(500)}" for _ in range(rng.randrange(20))])) for i in range(60)]
    members = spark.createDataFrame([(i, i, True) for i, _ in rows], "id bigint, component bigint, odd boolean")
    kept = {r.id for r in near._possibly_linked(members, spark.createDataFrame(rows, "id bigint, text string"), 75).collect()}
    sets = [shingles(t) for _, t in rows]
    assert kept >= {a for a in range(60) for b in range(60) if a != b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}


def test_empty_table_and_clashing_columns(spark):
    frame = spark.createDataFrame([(1, "a b", 0), (2, "a b", 0), (None, "a b", 0)], "doc_id int, text string, component_id int").withColumn("keys", F.lit(1))
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(frame).collect()) == [(0, None, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(frame.limit(0)).collect() == []
