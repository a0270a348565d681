"""Score texts with a hierarchical Pitman-Yor language model.

Words are customers of Chinese restaurants. There is one restaurant for each previous word, and all of
them share one parent restaurant, which shares a uniform base over the vocabulary. A table of a word's
restaurant is a customer of the parent. The seating is sampled by Gibbs sweeps: with the totals of all
restaurants fixed, all customers get up and are seated again, first in the restaurants of the previous
words, then in the parent; then the totals are summed anew. The numbers of tables are averaged over the
seatings of a sweep.

Repeated pairs, restaurants and words are Spark tables, joined by previous word and by word, so nothing
that grows with the vocabulary is held by one task. A pair seen once always has one table; only
repeated pairs are seated again. Texts are kept in blocks. A block counts its distinct pairs first and
sends them packed, as arrays for each cell of a grid of previous words and words; to score its texts, it
asks the same cells for what they have learned. So the many pairs never become rows.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from logloom.llm.tables import StepTables
from logloom.llm.words import mix, text_chunks, word_hashes
from logloom.sources.tables import read_table

STRENGTH = 1.0
SWEEPS, SEATINGS = 2, 3
BLOCK_TOKENS = 400_000  # of texts that are counted together before the shuffle
CELL_TOKENS = 1_000_000  # about as many tokens' pairs meet in one task
_END = np.uint64(0x7E57AB1E5EA7ED00)
_BLOCK = ["block", "n_tokens", "ids", "sizes", "learned", "scored", "names", "tokens"]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive texts: their distinct words, and the texts as numbers of these words, each with an end."""
    for batch in batches:
        begin, parts = 0, []
        for _, last, data, offsets in text_chunks(batch.column("text")):
            words, at = word_hashes(data, offsets)
            parts.append((np.insert(words, at[1:], _END), np.diff(at).astype(np.int32)))
            if last < batch.num_rows and sum(len(w) for w, _ in parts) < BLOCK_TOKENS:
                continue
            names, tokens = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
            common = np.argsort(-np.bincount(tokens), kind="stable")  # small numbers for frequent words, which compress well
            names, tokens = names[common], np.argsort(common)[tokens]
            rows = batch.slice(begin, last - begin)
            flags = [rows.column(c).cast(pa.uint8()).to_numpy().tobytes() for c in ("learned", "scored")]
            yield pa.record_batch([pa.array([uuid.uuid4().int >> 65]), pa.array([len(tokens)]), pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                                   *(pa.array([x]) for x in (np.concatenate([n for _, n in parts]).tobytes(), *flags, names.tobytes(),
                                                             tokens.astype(np.uint16 if len(names) <= 1 << 16 else np.uint32).tobytes()))], _BLOCK)
            begin, parts = last, []


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(batch.num_rows))


def _pairs(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block, its distinct pairs (numbers of the previous word and of the word), the pair of each token,
    and how often each pair occurs in texts to learn from. A text follows the end of the one before it."""
    names = np.frombuffer(block["names"], np.int64)
    tokens = np.frombuffer(block["tokens"], f"u{len(block['tokens']) // block['n_tokens']}").astype(np.int64)
    pairs, place = np.unique(np.roll(tokens, 1) * len(names) + tokens, return_inverse=True)
    learned = np.repeat(np.frombuffer(block["learned"], np.uint8), np.frombuffer(block["sizes"], np.int32) + 1)
    return names, *np.divmod(pairs, len(names)), place, np.bincount(place, learned, len(pairs)).astype(np.int32)


def _key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before.view(np.uint64) * np.uint64(0xA24BAED4963EE407) + word.view(np.uint64))


def _dealt(cell: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that brings rows of a cell together, and each cell's place in it."""
    order = np.argsort(cell, kind="stable")
    cells, first = np.unique(cell[order], return_index=True)
    return order, [(int(c), slice(a, b)) for c, a, b in zip(cells, first, [*first, len(cell)][1:], strict=True)]


def _learned_pairs(side: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs to learn, packed by cell: a cell has a share of the previous words and a share of the words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            names, before, word, _, n = _pairs(block)
            before, word, n = names[before[n > 0]], names[word[n > 0]], n[n > 0]
            order, cells = _dealt(before % side * side + word % side)
            before, word, n = before[order], word[order], n[order]
            rows = []
            for cell, at in cells:
                first = np.flatnonzero(np.diff(before[at], prepend=~before[at][0]))
                rows.append((cell, before[at][first].tobytes(), np.diff(first, append=at.stop - at.start).astype(np.int32).tobytes(), word[at].tobytes(), n[at].tobytes()))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["cell", "before", "runs", "word", "n"])
    return run


def _counted(packed: pa.Table) -> pa.Table:
    """Counts of a cell: each repeated pair, and each previous word and word alone with its number of tokens and of
    distinct pairs. The row without either has the numbers of pairs seen once and twice."""
    before = np.repeat(_joined(packed["before"], np.int64), _joined(packed["runs"], np.int32))
    word, n = _joined(packed["word"], np.int64), _joined(packed["n"], np.int32).astype(np.int64)
    key = _key(before, word)
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=~key[order[0]]))
    n, before, word = np.add.reduceat(n[order], first), before[order[first]], word[order[first]]
    many = n > 1
    parts = [(pa.array(before[many]), pa.array(word[many]), n[many], np.ones(many.sum(), np.int64))]
    for k, column in enumerate((before, word)):
        values, place = np.unique(column, return_inverse=True)
        pair = [pa.nulls(len(values), pa.int64())] * 2
        pair[k] = pa.array(values)
        parts.append((*pair, np.bincount(place, n).astype(np.int64), np.bincount(place)))
    parts.append((pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), np.array([(n == 1).sum()]), np.array([(n == 2).sum()])))
    return pa.concat_tables([pa.table([pa.array(c) for c in p], ["before", "word", "n", "pairs"]) for p in parts])


def _seat(rng: np.random.Generator, customers: np.ndarray, pull: np.ndarray, discount: float) -> np.ndarray:
    """Tables that the customers of each word take, seated one after another; from the ninth on in groups
    of an eighth of those seated. ``pull`` is the weight of a new table."""
    tables = np.minimum(customers, 1)
    open_rows, seated = np.flatnonzero(customers > 1), np.ones(len(customers), np.int64)
    while len(open_rows):
        there = seated[open_rows]
        group = np.minimum(customers[open_rows] - there, np.maximum(1, there // 8))
        new = pull[open_rows]
        tables[open_rows] += rng.binomial(group, new / (new + there - discount * tables[open_rows]))
        seated[open_rows] = there + group
        open_rows = open_rows[seated[open_rows] < customers[open_rows]]
    return tables


def _seated(steps: StepTables, rows: DataFrame, discount: float, seed: int, name: str) -> DataFrame:
    """``rows`` with the tables that ``n`` customers take, given the weight ``pull`` of a new table: those of
    the last seating (``tables``) and the average of several (``mean``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, pull = batch.column("n").to_numpy(), batch.column("pull").to_numpy()
            rng = np.random.default_rng([seed, int(batch.column("word").to_numpy().view(np.uint64).sum())])
            seatings = [_seat(rng, n, pull, discount) for _ in range(SEATINGS)]
            yield pa.record_batch([*batch.select(kept).columns, pa.array(seatings[-1].astype(np.int64)), pa.array(np.mean(seatings, axis=0))],
                                  [*kept, "tables", "mean"])
    kept = [c for c in rows.columns if c != "pull"]
    schema = StructType([rows.schema[c] for c in kept]).add("tables", LongType()).add("mean", DoubleType())
    return steps.written(rows.mapInArrow(run, schema), name)


def learn(steps: StepTables, blocks: DataFrame, side: int) -> tuple[DataFrame, DataFrame, float, float, int, int]:
    """Fit the model to the texts of ``blocks`` that are marked as learned.

    Returns the repeated pairs (``before``, ``word``, customers less discounts ``own``), the words (``word``, training
    count ``total``, probability ``parent`` in the parent restaurant, and of the word's own restaurant ``room`` and the
    weight ``fresh`` of a new table), what a pair seen once has as ``own``, the probability of an unseen word, and the
    sizes of the vocabulary and of the training texts in tokens."""
    counts = steps.written(blocks.select("n_tokens", "sizes", "learned", "names", "tokens")
                     .mapInArrow(_learned_pairs(side), "cell bigint, before binary, runs binary, word binary, n binary")
                     .groupBy("cell").applyInArrow(_counted, "before bigint, word bigint, n bigint, pairs bigint"), "pair-counts")
    by_word = steps.written(counts.where("before IS NULL AND word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("total"), F.sum("pairs").alias("n")), "words")
    by_before = steps.written(counts.where("before IS NOT NULL AND word IS NULL").groupBy("before")
                        .agg(F.sum("n").alias("customers"), F.sum("pairs").cast("double").alias("mean")), "restaurants")
    pairs_seen = counts.where("before IS NULL AND word IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("pairs"), F.lit(0))).first()
    vocabulary, tokens, *words_seen = by_word.agg(F.count("*"), F.coalesce(F.sum("total"), F.lit(0)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount, above = (min(0.95, max(0.05, one / max(1, one + 2 * two))) for one, two in (pairs_seen, words_seen))

    repeated, words, restaurants, parent_tables = counts.where("before IS NOT NULL AND word IS NOT NULL"), by_word, by_before, vocabulary
    for sweep in range(SWEEPS + 1):
        served = _seated(steps, words.withColumn("pull", F.lit((STRENGTH + above * parent_tables) / (vocabulary + 1))), above, 2 * sweep, f"parent-{sweep}")
        customers, parent_tables = served.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("mean"), F.lit(0.0))).first()
        unseen = (STRENGTH + above * parent_tables) / (vocabulary + 1) / (STRENGTH + customers)
        parents = served.select("word", "total", ((F.col("n") - above * F.col("mean")) / (STRENGTH + customers) + unseen).alias("parent"))
        rooms = restaurants.select("before", (STRENGTH + F.col("customers")).alias("room"), (STRENGTH + discount * F.col("mean")).alias("fresh"))
        if sweep < SWEEPS:
            seated = _seated(steps, repeated.join(parents, "word").join(rooms, "before")
                             .select("before", "word", "n", (F.col("fresh") * F.col("parent")).alias("pull")), discount, 2 * sweep + 1, f"pairs-{sweep}")
            more = lambda key, column: seated.groupBy(key).agg(F.sum(F.col(column) - 1).alias("more"))
            words = by_word.join(more("word", "tables"), "word", "left").select("word", "total", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"))
            restaurants = steps.written(by_before.join(more("before", "mean"), "before", "left")
                                        .select("before", "customers", (F.col("mean") + F.coalesce("more", F.lit(0.0))).alias("mean")), f"restaurants-{sweep}")
            steps.remove(f"parent-{sweep}", *([f"pairs-{sweep - 1}", f"restaurants-{sweep - 1}"] if sweep else []))
    steps.remove("pair-counts", "words", "restaurants")
    own = seated.select("before", "word", (F.col("n") - discount * F.col("mean")).alias("own"))
    return own, parents.join(rooms.withColumnRenamed("before", "word"), "word", "left"), 1 - discount, unseen, vocabulary, tokens


def _questions(side: int, pairs: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs or the words that each block asks for, packed by cell; ``known`` marks pairs of learned texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            if pairs:
                names, before, word, _, n = _pairs(block)
                before, word = names[before], names[word]
                keys, known, cell = _key(before, word), n > 0, before % side * side + word % side
            else:
                keys = np.frombuffer(block["names"], np.int64)
                known, cell = np.zeros(0, bool), keys % side ** 2
            order, cells = _dealt(cell)
            keys, known = keys[order], known[order] if pairs else known
            rows = [(c, block["block"], keys[at].tobytes(), np.packbits(known[at]).tobytes()) for c, at in cells]
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["cell", "block", "keys", "known"])
    return run


def _answers(pairs: bool, once: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each packed question of a cell the values of its keys, in its order; 0 for what was not learned, and
    ``once`` for pairs that only one token to learn from has."""
    def run(asked: pa.Table, learned: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        word = learned["word"].to_numpy()
        keys = _key(learned["before"].to_numpy(), word) if pairs else word
        order = np.argsort(keys)
        keys = keys[order]
        values = [learned[c].to_numpy()[order].astype(np.float32 if c != "total" else np.int64) for c in (("own",) if pairs else ("total", "parent", "fresh", "room"))]
        asks = [np.frombuffer(r["keys"], np.uint64 if pairs else np.int64) for r in rows]
        if pairs:
            known = [np.unpackbits(np.frombuffer(r["known"], np.uint8), count=len(k)).astype(bool) for r, k in zip(rows, asks, strict=True)]
            seen = np.sort(np.concatenate([np.zeros(0, np.uint64), *(k[x] for k, x in zip(asks, known, strict=True))]))
        out = []
        for i, (row, ask) in enumerate(zip(rows, asks, strict=True)):
            at = np.searchsorted(keys, ask)
            at[at == len(keys)] = 0
            hit = keys[at] == ask if len(keys) else np.zeros(len(ask), bool)
            found = []
            for column in values:
                value = np.zeros(len(ask), column.dtype)
                value[hit] = column[at[hit]]
                found.append(value)
            if pairs:
                new = np.flatnonzero(~known[i])
                known[i][new] = np.searchsorted(seen, ask[new], "right") > np.searchsorted(seen, ask[new])
                found[0][known[i] & ~hit] = once
            out.append({"pairs": pairs, "block": row["block"], "cell": row["cell"], "found": b"".join(v.tobytes() for v in found)})
        return pa.Table.from_pylist(out, pa.schema([("pairs", pa.bool_()), ("block", pa.int64()), ("cell", pa.int64()), ("found", pa.binary())]))
    return run


def _scores(side: int, unseen: float, size: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sums of each text of a block, given the answers to its questions. ``size`` divides the counts of the base."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        names, before, word, place, _ = _pairs(block)
        found = sorted(answers.to_pylist(), key=lambda a: a["cell"])
        own = np.empty(len(before))
        own[_dealt(names[before] % side * side + names[word] % side)[0]] = np.frombuffer(b"".join(a["found"] for a in found if a["pairs"]), np.float32)
        record = np.dtype([("total", np.int64), ("parent", np.float32), ("fresh", np.float32), ("room", np.float32)])
        values = {c: np.empty(len(names)) for c in record.names}
        order, start = _dealt(names % side ** 2)[0], 0
        for a in (a for a in found if not a["pairs"]):
            n, offset = len(a["found"]) // record.itemsize, 0
            for c in record.names:
                values[c][order[start: start + n]] = np.frombuffer(a["found"], record[c], n, offset)
                offset += n * record[c].itemsize
            start += n
        known, empty = values["total"] > 0, values["room"] == 0
        parent = np.where(known, values["parent"], unseen)
        chance = (own + np.where(empty, 1, values["fresh"])[before] * parent[word]) / np.where(empty, 1, values["room"])[before]
        sizes = np.frombuffer(block["sizes"], np.int32) + 1
        first, word = np.cumsum(sizes) - sizes, word[place]
        sums = [np.add.reduceat(x, first) for x in (known[word].astype(np.int64), np.log10((values["total"] + 0.1) / size)[word], np.log10(chance)[place])]
        out = pa.table([pa.array(block["ids"], pa.int64()), pa.array(sizes.astype(np.int64)), *map(pa.array, sums)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])
        return out.filter(pa.array(np.frombuffer(block["scored"], np.uint8) == 1))
    return run


def _scored(texts: DataFrame) -> DataFrame:
    """Scores of the ``texts`` (``doc_id``, ``text``) marked ``scored``, by a model of those marked ``learned``."""
    spark, steps = texts.sparkSession, StepTables()
    blocks = steps.written(texts.mapInArrow(_blocks, "block bigint, n_tokens bigint, ids array<bigint>, sizes binary, learned binary, scored binary, names binary, tokens binary"), "text-blocks")
    n = blocks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    side = math.ceil(math.sqrt(max(n / CELL_TOKENS, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    own, words, once, unseen, vocabulary, tokens = learn(steps, blocks, side)
    columns = ["block", "n_tokens", "sizes", "learned", "names", "tokens"]

    def answers(pairs: bool, learned: DataFrame) -> DataFrame:
        asked = blocks.select(columns if pairs else ["block", "names"]).mapInArrow(_questions(side, pairs), "cell bigint, block bigint, keys binary, known binary")
        return steps.written(asked.groupBy("cell").cogroup(learned.groupBy("cell"))
                       .applyInArrow(_answers(pairs, once), "pairs boolean, block bigint, cell bigint, found binary"), "pair-answers" if pairs else "word-answers")

    found = (answers(True, own.withColumn("cell", F.pmod("before", F.lit(side)) * side + F.pmod("word", F.lit(side))))
             .union(answers(False, words.na.fill(0.0).withColumn("cell", F.pmod("word", F.lit(side * side))))))
    steps.remove(f"pairs-{SWEEPS - 1}", f"restaurants-{SWEEPS - 1}", f"parent-{SWEEPS}")
    return (blocks.groupBy("block").cogroup(found.groupBy("block"))
            .applyInArrow(_scores(side, unseen, tokens + 0.1 * (vocabulary + 1)), "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
            .groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
            .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
                    F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity")))


def score_texts(documents: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts of ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (a unigram model with 0.1 added to every count), ``score`` and
    ``perplexity``. A NULL text counts as empty: it has only its end. Rows that share an id, or have none, are
    scored together. Without training texts both scores are 0.
    """
    marked = lambda rows, key, learned: rows.select(key.cast("bigint").alias("doc_id"), F.col(text_column).alias("text"), F.lit(learned).alias("learned"), F.lit(not learned).alias("scored"))
    return _scored(marked(documents, F.col(id_column), False).union(marked(training, F.lit(None), True)))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all texts of ``documents``; a tenth of them, marked ``held_out``, is not learned from."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    return _scored(documents.select(F.col("doc_id").cast("bigint"), "text", (~held_out).alias("learned"), F.lit(True).alias("scored"))).withColumn("held_out", held_out)
