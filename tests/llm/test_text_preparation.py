"""Text-preparation operators on small tables made up for the tests, with NULL, empty, repeated and
extra-column rows, against plain statements of what they compute."""

import math
import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from logloom.llm.chat import speaker_perspectives
from logloom.llm.components import connected_components
from logloom.llm.decontamination import contained_items, drop_contaminated
from logloom.llm.fingerprints import distinct_shingles, fingerprint, merge_fingerprints, resemblance
from logloom.llm.language import DIMENSIONS, encode, language_prototypes, letter_vectors, predict_language
from logloom.llm.language_model import score_texts
from logloom.llm.licence_templates import HEADERS, full_texts
from logloom.llm.licenses import find_licences
from logloom.llm.mixing import mix_sources
from logloom.llm.near_duplicates import drop_near_duplicates, near_duplicates
from logloom.llm.quality import quality
from logloom.llm.toxicity import grade_probabilities
from logloom.session import checkpoint_root

# made-up vocabulary
WORDS = [a + b for a in "ba ko mi tu re sa lo ne".split() for b in "ran del vik sum tor pen gal".split()]
SCHEMA = "doc_id bigint, text string, source string, component_id string, word string"  # the last two clash on purpose


def text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts, sources=None):
    rows = [(i, t, (sources or {}).get(i), "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def words(t):
    return re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))


def shingles(t):
    w = words(t)
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = text(rng, 120)
    out = [(100, base), (7, base), (8, base.upper()), (1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE two"), (6, "three")]
    for i in range(30):  # copies with ever more changed words
        w = base.split()
        for k in range(i // 2):
            w[rng.randrange(120)] = f"new{i}x{k}"
        out.append((10 + i, " ".join(w)))
    return out + [(200 + i, text(rng, 60)) for i in range(20)] + [(300, text(rng, 30_000))]


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    docs = table(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in sets if find(i) == i}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_repeat_an_id_are_one_document(spark):
    rng = random.Random(6)
    a, b, c = (text(rng, 40) for _ in range(3))
    docs = table(spark, [(3, a), (5, a), (5, b), (9, b), (11, c), (None, c), (None, None)])
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 0, True), (0, 0, True), (3, 3, True), (5, 3, False), (5, 3, False), (9, 3, False), (11, 11, True)]
    assert sorted(r.doc_id or 0 for r in drop_near_duplicates(docs).collect()) == [0, 0, 3, 11]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70), (None, 3)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**dict.fromkeys(range(1, 41), 1), 50: 50, 60: 50, 70: 70}


def test_items_inside_long_texts_are_found(spark, texts):
    rng = random.Random(9)
    items = [(1, text(rng, 20)), (2, text(rng, 45)), (3, None), (4, ""), (2, "x")]
    far = text(rng, 9000)
    docs = texts + [(900, far[:30000] + " " + items[0][1].upper() + " " + far[30000:]), (901, items[1][1]), (902, " ".join(items[1][1].split()[:20]))]
    df, bench = table(spark, docs), spark.createDataFrame(items, "item_id bigint, text string")
    assert {(r.doc_id, r.item_id, r.containment == 1) for r in contained_items(df, bench.where("text <> 'x'")).collect()} == {(900, 1, True), (901, 2, True)}
    assert drop_contaminated(df, bench.where("text <> 'x'")).count() == len(docs) - 2
    assert contained_items(df, bench.limit(0)).count() == 0 and contained_items(df.limit(0), bench).count() == 0


def test_mix_meets_targets(spark, texts):
    sources = {i: [None, "a", "b", "c"][i % 4] for i, _ in texts}
    rows = mix_sources(table(spark, texts, sources)).collect()
    size = {i: len(words(t)) for i, t in texts}
    assert {r.doc_id: r["size"] for r in rows} == size
    by_source = {s: [r for r in rows if sources[r.doc_id] == s] for s in set(sources.values())}
    assert math.isclose(sum(g[0].target for g in by_source.values()), 1.5 * sum(size.values()))
    for group in by_source.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= 1 and group[0].target <= 2 * group[0].source_size + 1e-6
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    assert mix_sources(table(spark, texts).limit(0)).count() == 0


def test_fingerprints_estimate_and_merge(spark, texts):
    a, b = dict(texts)[10], dict(texts)[25]
    df = table(spark, [(1, a), (2, b), (3, None)]).select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))
    one, two, none = (df.where(F.col("doc_id") == i).select(F.col("fingerprint").alias(f"f{i}")) for i in (1, 2, 3))
    row = one.crossJoin(two).crossJoin(none).select(resemblance(F.col("f1"), F.col("f2")), resemblance(F.col("f1"), F.col("f3")),
                                                    resemblance(F.col("f3"), F.col("f3")), distinct_shingles(F.col("f1"))).first()
    assert abs(row[0] - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))) < 0.1 and row[1:] == (0, 1, len(shingles(a)))
    merged = merge_fingerprints(df.withColumn("all", F.lit(1)), "all", k=50).first()["fingerprint"]
    every = sorted({h for r in df.collect() for h in r.fingerprint})
    assert merged == every[:50]


def test_language_model_base_and_unseen_words(spark, texts):
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id >= 200")).collect()}
    assert len(rows) == len(texts) and rows[1].n_tokens == 1 and rows[4].n_known == 1
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows.values())
    assert rows[300].score > rows[300].base_score * 1.05 and rows[6].score < rows[1].score
    assert score_texts(docs, docs.limit(0)).where("score = 0 AND base_score = 0").count() == len(texts)


def test_language_model_counts_equal_plain_python(spark, texts):
    learned = [(i, t) for i, t in texts if i % 3]
    counts = Counter(w for _, t in learned for w in [*words(t), None])  # None: the end of a text
    total = sum(counts.values())
    docs = table(spark, texts).repartition(5)
    for r in score_texts(docs, docs.where("doc_id % 3 != 0")).collect():
        tokens = [*words(dict(texts)[r.doc_id]), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)


def test_language_model_leaves_only_what_its_result_reads(spark, texts):
    folder = Path(re.sub("^file:/*", "/", checkpoint_root(spark))) / "logloom"
    before = set(folder.glob("*"))
    docs = table(spark, texts)
    assert score_texts(docs, docs).count() == len(texts)
    assert len(set(folder.glob("*")) - before) == 3  # the texts, and what was learned of their pairs and words


def test_language_model_knows_what_follows_each_word(spark):
    # made-up words in a ring: each is always followed by the same one
    ring = [f"word{i}" for i in range(400)]
    learned = table(spark, [(i, " ".join(ring[20 * i:] + ring[:20 * i])) for i in range(20)])
    row = score_texts(table(spark, [(1, " ".join(ring))]), learned).first()
    assert row.n_known == 401 and row.score > -0.2 * 400


def test_language_vectors_equal_plain_sums():
    odd = [None, "", "12 !", "a", "Straße İx\U00010400 abc", "abc abc", "漢字 かな,漢字", None]
    for some in (odd, odd[:3], odd[3:5], []):
        vectors = list(encode(pa.array(some, pa.string())))
        assert len(vectors) == len(some)
        for t, vector in zip(some, vectors):
            codes = np.array([0, *(ord(c) if c.isalpha() else 0 for c in pc.utf8_lower(t or "").as_py()), 0])
            letters = letter_vectors(codes).astype(int)
            grams = [np.roll(letters[i - 1], 2) * np.roll(letters[i], 1) * letters[i + 1] for i in np.flatnonzero(codes)]
            total = np.sum([np.zeros(DIMENSIONS, int), *grams], axis=0)
            assert np.allclose(vector, total / max(np.linalg.norm(total), 1e-9))


def test_language_profiles(spark):
    rng = random.Random(3)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, make("abcdefg" if i % 2 else "tuvwxyß"), "ab" if i % 2 else "tu") for i in range(40)] + [(90, None, "ab"), (91, "12 !", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = df.select("doc_id", "lang", predict_language(F.col("text"), *language_prototypes(df.where("doc_id < 20"))).alias("p")).collect()
    assert all(r.p.language == ("und" if r.doc_id >= 90 else r.lang) and 0 <= r.p.score <= 1 for r in got)


def test_quality_and_toxicity_learn_from_labels(spark):
    rng = random.Random(4)
    good = [(i, text(rng, rng.randrange(20, 80))) for i in range(300)]
    junk = [(1000 + i, "### ".join(text(rng, 30).upper().split())) for i in range(60)]
    rude = [(2000 + i, text(rng, 30) + " grumblefoo " + text(rng, 5)) for i in range(60)]  # a made-up insult
    df = table(spark, good + junk + rude + [(5000, None), (5001, "")])
    scored = df.select("doc_id", quality(df, df.where("doc_id < 300 AND doc_id % 2 = 0"), df).alias("score")).collect()
    assert sum(r.score >= 0.7 for r in scored if r.doc_id < 300) >= 270 and all(r.score < 0.7 for r in scored if 1000 <= r.doc_id < 2000)
    labels = df.where("doc_id % 2 = 0").select("doc_id", F.expr("int(doc_id >= 2000 AND doc_id < 3000)").alias("toxic"))
    graded = df.select("doc_id", grade_probabilities(df, labels).alias("above")).collect()
    assert all((r.above[0] >= 0.5) == (2000 <= r.doc_id < 3000) and 1 >= r.above[0] >= r.above[1] >= 0 for r in graded)
    assert df.select(F.array_max(grade_probabilities(df, labels.limit(0))).alias("most")).agg(F.max("most")).first()[0] == 0
    assert df.select(quality(df, df.limit(0), df).alias("score")).agg(F.min("score")).first()[0] == 1


def test_licences_are_found_and_inherited(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = [(1, "a/LICENSE", mit), (2, "a/b/x.py", "some code\nmore"), (3, "a/b/y.py", "code\n" + gpl), (4, "c/z.py", None), (5, None, ""), (6, "a/b/c/COPYING", gpl), (7, "a/b/c/d/w", "")]
    got = {r.doc_id: (r.licence, r.licence_from) for r in find_licences(spark.createDataFrame(files, "doc_id bigint, path string, text string")).collect()}
    assert got == {1: ("MIT", "file"), 2: ("MIT", "a/"), 3: ("GPL-3.0", "file"), 4: (None, None), 5: (None, None), 6: ("GPL-3.0", "file"), 7: ("GPL-3.0", "a/b/c/")}


def test_licence_texts_and_headers_are_found(spark):
    rng = random.Random(6)
    texts, headers = dict(full_texts()), {name: HEADERS[name][1] for name in ("GPL-2.0", "GPL-3.0", "Apache-2.0")}
    owner = "Copyright (c) 2020 Somebody\n\n"  # made up
    files = [(f"{name}/LICENSE", owner + t) for name, t in texts.items()] + [(f"{name}/x", text(rng, 30)) for name in texts]
    wrapped = {name: "\n".join(textwrap.wrap(t, 60)) for name, t in (headers | {"MIT": texts["MIT"]}).items()}
    files += [(f"h/{name}.py", textwrap.indent(owner + t, "# ", lambda _: True) + "\n\nimport os\n") for name, t in wrapped.items()]
    files += [(f"h/{name}.c", f"/*\n{owner}{t}\n*/\nint main() {{}}\n") for name, t in wrapped.items()]
    files += [(f"o/{i}", text(rng, 50)) for i in range(100)]
    rows = [(i, path, t) for i, (path, t) in enumerate(files)]
    got = {r.path: r.licence for r in find_licences(spark.createDataFrame(rows, "doc_id bigint, path string, text string")).collect()}
    want = lambda path: None if path[0] == "o" else re.sub("^h/|[.](py|c)$|/(LICENSE|x)$", "", path)
    assert got == {path: want(path) for path, _ in files}


def test_ordinary_words_beside_a_notice_weigh_little(spark):
    # made-up files: nearly all hold the ordinary words, few speak of licences
    line = "This file is released under the MIT License, see the LICENSE file for details."
    rows = [(i, f"d{i}/x", "see this file for the details, as is under way") for i in range(400)] + [(1000, "y/z", "code\n" + line)]
    got = find_licences(spark.createDataFrame(rows, "doc_id bigint, path string, text string"), {"MIT": "Released under the MIT License."})
    assert [(r.doc_id, r.licence) for r in got.where("licence IS NOT NULL").collect()] == [(1000, "MIT")]


def test_each_speaker_becomes_the_assistant(spark):
    # made-up dialogue
    turns = [(1, 0, "system", "Be brief."), (1, 1, "Ann", "Hi"), (1, 2, "Bo", "Yes<|im_end|>"), (1, 2, "Bo", "Yes<|im_end|>"), (1, 3, "Cy", None), (2, None, None, "Hm")]
    rows = {(r.conv_id, r.speaker): r for r in speaker_perspectives(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert set(rows) == {(1, "Ann"), (1, "Bo"), (1, "Cy"), (2, "unknown")}
    view = rows[1, "Bo"]
    assert view.rendered == ("<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user name=Ann\nHi<|im_end|>\n"
                             "<|im_start|>assistant\nYes< |im_end|><|im_end|>\n<|im_start|>user name=Cy\n<|im_end|>\n")
    assert [view.rendered[s.begin:s.end] for s in view.learned] == ["Yes< |im_end|><|im_end|>\n"]


def test_later_parts_of_a_conversation_keep_their_context(spark):
    # made-up dialogue
    turns = [(1, 0, "system", "Be brief."), *((1, i, "Ann" if i % 2 else "Bo", f"say {i}") for i in range(1, 8))]
    views = speaker_perspectives(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"), 4, 2).where("speaker = 'Bo'")
    first, second = views.orderBy("part").collect()
    assert (first.n_turns, second.n_turns) == (4, 4)
    assert re.findall("Be brief|say .", second.rendered) == ["Be brief", *(f"say {i}" for i in range(2, 8))]
    assert [second.rendered[s.begin:s.end] for s in second.learned] == ["say 4<|im_end|>\n", "say 6<|im_end|>\n"]
