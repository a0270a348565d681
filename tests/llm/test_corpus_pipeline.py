"""The corpus pipeline over a small table made up for the test: what each stage drops, and odd rows."""

import random

import pytest

import corpus_pipeline

# made-up vocabulary, insult and benchmark item
WORDS = [a + b for a in "ba ko mi tu re sa lo ne".split() for b in "ran del vik sum tor pen gal".split()]
INSULT = "grumblefoo"
# the names after the text are also used inside the operators
SCHEMA = ("doc_id bigint, text string, source string, lang string, n_chars bigint, score double, toxic double, wanted string, bad string, "
          "size string, place string, id string, class_id bigint, shingle string, taken string")


def text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    item = text(rng, 30)
    rows = [(i, text(rng, rng.randrange(30, 80))) for i in range(400)]
    rows += [(1000 + i, "### ".join(text(rng, 30).upper().split())) for i in range(80)]
    rows += [(2000 + i, f"{text(rng, 30)} {INSULT} {text(rng, 5)}") for i in range(80)]
    rows += [(3000, rows[0][1]), (3001, rows[1][1] + " more"), (3002, text(rng, 20) + " " + item), (None, text(rng, 40)), (3003, text(rng, 20_000))]
    rows += [(3004, text(rng, 40))] * 2 + [(3005, None), (3006, "")]
    out = str(tmp_path_factory.mktemp("corpus"))
    marks = ["a", 1, 0.5, 0.25, "w", "b", "s", "p", "i", 7, "h", "t"]
    spark.createDataFrame([(i, t, None if (i or 0) % 7 == 0 else f"s{(i or 0) % 3}", *marks) for i, t in rows], SCHEMA).write.parquet(f"{out}/documents.parquet")
    labels = [(i, int(i < 1000 or 2000 <= i), int(2000 <= i < 3000)) for i, _ in rows if i is not None and i < 3000] + [(None, 1, 1), (5, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_stages_drop_what_they_are_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    by_name = dict(corpus_pipeline.STAGES)
    left = lambda name: by_name[name](spark, docs, folder)
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    every = ids(docs)
    for name in list(by_name)[:-1]:
        kept = left(name)
        assert kept.columns == docs.columns
        # columns that are not the stage's own stay as they were
        assert kept.exceptAll(docs).isEmpty()
    good = ids(left("quality"))
    assert not good & set(range(1000, 1080)) and len(good & set(range(400))) > 360
    assert every - ids(left("toxicity")) == set(range(2000, 2080))
    assert {3000, 3001} <= every - ids(left("near duplicates")) and None in ids(left("near duplicates"))
    assert every - ids(left("benchmark leaks")) == {3002}
    mixed = left("source mix")
    assert set(mixed.columns) == set(docs.columns) and mixed.where("taken > 0").count() == mixed.count()
    assert mixed.where("doc_id = 3004").count() <= 2


def test_whole_pipeline_and_empty_tables(spark, folder):
    rows = corpus_pipeline.run(spark, folder)
    assert 200 < rows.count() and not {r.doc_id for r in rows.collect()} & {3000, 3001, 3002, *range(1000, 1080), *range(2000, 2080)}
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
