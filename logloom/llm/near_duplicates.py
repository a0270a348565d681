"""Near-duplicate documents by MinHash with two permutations, confirmed on full shingle sets.

One permutation scatters a text's shingles over the 64-bit numbers; a second one, read after a
circular shift by k, gives the k-th coordinate of the signature (circulant MinHash). Signatures are
cut into bands; documents that agree on a band are candidates. With 40 bands of 5 coordinates a pair
at the default threshold of 0.75 is missed with a probability of about 2 in 100,000, and a more
similar pair less often.

Texts with the same shingle set are one class from the start. Classes that share a bucket are each
compared with the bucket's smallest class, its head. Those that this leaves in another component than
their head are then compared with the members below that head, in blocks of bounded size that give
back links only. Texts made from one template without being duplicates would all meet there; so only texts
that share one of their rarest shingles take part, as all pairs above the threshold do. So copies never make all pairs, and yet every candidate pair is either confirmed,
refused, or already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.components import connected_components
from logloom.llm.tables import written
from logloom.llm.words import mix, shingles_of, text_chunks, word_hashes
from logloom.sources.tables import read_table

BANDS, BAND_ROWS = 40, 5
SIMILARITY_PERCENT = 75
BLOCK = 256  # documents on either side of one block of comparisons


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` circulant MinHash coordinates of a non-empty array of shingle hashes."""
    place = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    shifts = np.arange(size, dtype=np.uint64)[:, None]
    lowest = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(place), 256):
        np.minimum(lowest, mix(place[first: first + 256] + shifts).min(axis=1), out=lowest)
    return lowest


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band; texts share a key when they agree on all coordinates of the band."""
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signature(shingles, bands * rows).reshape(bands, rows).T:
        key = mix(key + column)
    return key


def _sketches(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                hashes, at = word_hashes(data, offsets)
                size = np.zeros(last - first, np.int64)
                code = np.zeros((2, last - first), np.uint64)
                keys = []
                for row in range(last - first):
                    shingles = shingles_of(hashes[at[row]: at[row + 1]])
                    size[row] = len(shingles)
                    if len(shingles):
                        code[0, row], code[1, row] = mix(shingles).sum(), mix(~shingles).sum()
                        keys.append(band_keys(shingles, bands, rows))
                ends = np.concatenate([[0], np.cumsum(size > 0) * bands]).astype(np.int32)
                flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
                yield pa.record_batch([batch.column(0).slice(first, last - first), pa.array(size),
                                       pa.array(code[0].view(np.int64)), pa.array(code[1].view(np.int64)),
                                       pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))],
                                      ["id", "n_shingles", "set_a", "set_b", "keys"])
    return run


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    for first, last, data, offsets in text_chunks(column):
        hashes, at = word_hashes(data, offsets)
        for row in range(last - first):
            yield shingles_of(hashes[at[row]: at[row + 1]])


def _similar(shared: np.ndarray, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    return (100 + percent) * shared >= percent * (x + y)


def _compare_with_heads(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            for row, (x, y) in enumerate(zip(_shingle_sets(batch.column(2)), _shingle_sets(batch.column(3)))):
                linked[row] = _similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(linked)], ["head", "id", "linked"])
    return run


def _compare_block(percent: int):
    """Links between the odd rows and all rows of one block, at most one from a row to each component."""
    def run(block: pa.Table) -> pa.Table:
        ids, components, odd = (block.column(c).to_numpy() for c in ("id", "component", "odd"))
        sets = list(_shingle_sets(block.column("text").combine_chunks()))
        size = np.array([len(s) for s in sets])
        members = np.flatnonzero(~odd)
        owner = np.repeat(members, size[members])
        shingles = np.concatenate([sets[m] for m in members]) if len(members) else np.zeros(0, np.uint64)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        links = []
        for row in np.flatnonzero(odd):
            low, high = (np.searchsorted(shingles, sets[row], side) for side in ("left", "right"))
            found = high - low
            at = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
            shared = np.bincount(owner[at], minlength=len(ids))
            near = np.flatnonzero(_similar(shared, size, size[row], percent) & ~odd & (components != components[row]))
            links += [(ids[row], ids[near[k]]) for k in np.unique(components[near], return_index=True)[1]]
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})
    return run


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, shingles in enumerate(_shingle_sets(batch.column("text"))):
            repeated = pa.array(np.zeros(len(shingles), np.int64))
            yield pa.record_batch([*(batch.column(c).slice(row, 1).take(repeated) for c in ("id", "component", "odd")),
                                   pa.array(np.full(len(shingles), len(shingles))), pa.array(shingles.view(np.int64))],
                                  ["id", "component", "odd", "n", "shingle"])


def _possibly_linked(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Ids of ``members`` that may have a link to another component.

    Let every text list its shingles from rare to frequent. Two texts above the threshold then share one that
    is among the first ``n - 2 p n / (100 + p) + 1`` of the shorter text and the first ``n - p n / 100 + 1`` of the
    longer one (prefix filter). Members whose rare shingles nobody else has are left out without losing a link."""
    once = members.groupBy("id", "component").agg(F.max("odd").alias("odd")).join(texts, "id")
    rows = written(once.mapInArrow(_shingle_rows, "id bigint, component bigint, odd boolean, n bigint, shingle bigint"), "shingles")
    frequent = rows.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    order = F.row_number().over(Window.partitionBy("id").orderBy(F.coalesce("texts", F.lit(1)), "shingle"))
    shorter = F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent)) + 1
    longer = F.col("n") - F.ceil(percent * F.col("n") / 100) + 1
    rare = written(rows.join(frequent, "shingle", "left").withColumn("place", order).where(F.col("place") <= longer)
                   .select("id", "component", "odd", "shingle", (F.col("place") <= shorter).alias("short")), "rare-shingles")
    meeting = (rare.groupBy("shingle").agg(F.max("short").alias("short"), F.max("odd").alias("odd"), F.min("component").alias("a"), F.max("component").alias("b"))
               .where("short AND odd AND a < b"))
    return rare.join(meeting, "shingle", "left_semi").select("id").distinct()


def _links_between_components(heads: DataFrame, labels: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links that the comparison with the heads missed: members in another component than their head,
    against the members below it."""
    labelled = (heads.select("head", "id").join(labels.toDF("id", "component"), "id", "left")
                .join(labels.toDF("head", "head_component"), "head", "left")
                .select("head", "id", F.coalesce("component", "id").alias("component"),
                        F.coalesce("head_component", "head").alias("head_component")))
    odd = F.col("component") != F.col("head_component")
    mixed = labelled.groupBy("head").agg(F.max(odd).alias("odd"), F.count("*").alias("n")).where("odd AND n > 1").select("head")
    labelled = written(labelled.join(mixed, "head", "left_semi"), "mixed-buckets")
    linked = _possibly_linked(labelled.select("id", "component", odd.alias("odd")), texts, percent)
    labelled = labelled.join(linked, "id", "left_semi")
    blocks = (labelled.groupBy("head").agg(F.count_if(odd).alias("n_odd"), F.count("*").alias("n"))
              .where("n_odd > 0 AND n > 1")
              .select("head", F.ceil(F.col("n_odd") / BLOCK).alias("odd_blocks"), F.ceil(F.col("n") / BLOCK).alias("blocks")))
    members = labelled.join(blocks, "head").withColumn("hash", F.xxhash64("id")).join(texts, "id")
    across = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    rows = (members.where(odd)
            .select("head", F.pmod("hash", "odd_blocks").alias("i"), across("blocks").alias("j"), "id", "component", F.lit(True).alias("odd"), "text")
            .union(members.select("head", across("odd_blocks").alias("i"), F.pmod("hash", "blocks").alias("j"), "id", "component",
                                  F.lit(False).alias("odd"), "text")))
    return rows.groupBy("head", "i", "j").applyInArrow(_compare_block(percent), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = SIMILARITY_PERCENT, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """Group documents whose shingle sets have ``100 * intersection >= percent * union``.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (it is that document).

    A NULL or wordless text has no shingles and is linked with nothing. Rows that repeat an id are one
    document. A row without an id links nothing, has no component and is kept. Other columns of
    ``documents`` are ignored; an empty table gives an empty result.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    sketches = texts.mapInArrow(_sketches(bands, rows), "id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
                                                        "keys array<bigint>").checkpoint()
    sets = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    classes = sets.groupBy("set_a", "set_b").agg(F.min("id").alias("class_id"))
    members = (sketches.where("n_shingles > 0").join(classes, ["set_a", "set_b"], "left").select("id", "n_shingles", "class_id")
               .union(sketches.where("n_shingles = 0").select("id", "n_shingles", "id")).checkpoint())

    # buckets: classes that share a band, each beside the smallest class of its bucket
    ids = members.where("id = class_id AND n_shingles > 0").select("id").distinct()
    entries = sets.select("id", "keys").join(ids, "id", "left_semi").select("id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    buckets = entries.join(shared.select("key", "first"), "key").select("id", "first").distinct().checkpoint()

    wanted = buckets.select("id").distinct()
    candidates = texts.join(wanted, "id", "left_semi").checkpoint()
    pairs = buckets.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    heads = (pairs.join(candidates.toDF("a", "text_a"), "a").join(candidates.toDF("b", "text_b"), "b")
             .select("a", "b", "text_a", "text_b")
             .mapInArrow(_compare_with_heads(percent), "head bigint, id bigint, linked boolean").checkpoint())
    links = heads.where("linked").select(F.col("head").alias("a"), F.col("id").alias("b"))
    # rows that repeat an id are one document, which links the classes of its texts
    repeated = members.groupBy("id").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("least < most")
    links = links.union(members.join(repeated, "id", "left_semi").select("id", "class_id").distinct()).checkpoint()
    labels = connected_components(links)
    more = _links_between_components(heads, labels, candidates, percent).checkpoint()
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    return (members.join(labels.toDF("class_id", "component"), "class_id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "class_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``documents`` with one document of each group of near duplicates, the one with the smallest id."""
    dropped = near_duplicates(documents, id_column, **options).where("NOT kept").select(F.col("doc_id").alias(id_column))
    return documents.join(dropped, id_column, "left_anti").select(*documents.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
