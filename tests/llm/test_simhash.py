"""SimHash groups against a plain all-pairs statement of their definition."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from logloom.llm import simhash
from logloom.llm.simhash import simhash_groups


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(rows, distance=3):
    """Smallest id reachable, by comparing all pairs again and again."""
    prints = [(doc, plain_fingerprint(text)) for doc, text in rows]
    label = {doc: doc for doc, _ in prints}
    while True:
        lower = {a: min(label[b] for b, q in prints for c, p in prints if c == a and ((p ^ q).bit_count() <= distance or a == b)) for a in label}
        if lower == label:
            return {(doc, f"{p:016x}", label[doc]) for doc, p in prints}
        label = lower


def made_up_texts():
    """Invented texts: originals, copies of them and texts with a few words changed."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = []
    for _ in range(12):
        words = [word() for _ in range(rng.choice([40, 150, 400]))]
        for _ in range(6):
            changed = list(words)
            for _ in range(rng.choice([0, 1, 1, 3])):
                changed[rng.randrange(len(changed))] = word()
            rows.append(" ".join(changed))
    return rows


def test_groups_equal_all_pairs(spark):
    texts = [*made_up_texts(), None, "", " \t\r\n", "One", "one", "two words", "ÄRGER ärger   x", "\x1c a b", "a\x0bb\x0cc d"]
    rows = [(7 * i - 40, t) for i, t in enumerate(texts)]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == plain_groups(rows)
    assert len({r.component_id for r in got}) < len(rows) - 20


@pytest.mark.parametrize("tile", [2, 5])
def test_crowded_blocks_are_compared_in_tiles(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(tile)
    centres = [rng.getrandbits(64) for _ in range(3)]
    prints = sorted({rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(90)})
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash._links(spark.createDataFrame(signed, "first bigint, fingerprint bigint"), 3, 6)
    label = {i: i for i, _ in signed}
    pairs = [(r.a, r.b) for r in links.collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 * len(prints) for a, b in pairs)
    near = [(a, b) for a in label for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert spread(label, pairs) == spread(label, near)


def spread(label, pairs):
    label = dict(label)
    for _ in label:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_long_texts_are_read_in_slabs(monkeypatch):
    text = " ".join(made_up_texts())
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "SLAB_BYTES", 7)
    assert simhash.fingerprint(text.encode()) == whole == plain_fingerprint(text) - (plain_fingerprint(text) >> 63 << 64)


def test_odd_rows(spark):
    rows = [(None, "a b c d", 1), (5, "a b c d", 2), (5, "w x y z q", 3), (9, "w x y z q", 4), (9, "w x y z q", 4), (12, None, 5)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, component_id int")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash_groups(documents).collect())
    assert got == [(0, None), (5, 5), (5, 5), (9, 5), (9, 5), (12, 12)]
    assert simhash_groups(documents.where(F.lit(False))).collect() == []
