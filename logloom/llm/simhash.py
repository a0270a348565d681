"""Near-duplicate documents by SimHash, with close fingerprints found through shared blocks.

A text's fingerprint has 64 bits; a bit is set if over half of the text's three-word shingles have it set
in their hash, so texts that differ in a few places differ in a few bits. Fingerprints are split into
blocks. Bits that differ spoil at most one block each, so two fingerprints at the allowed distance agree on
all the others: with six blocks and three bits they share at least one of the twenty choices of three
blocks. Fingerprints that share such a choice are compared bit by bit. Three blocks hold 32 bits, so
chance meetings stay rare even among billions of texts.

Copies are one fingerprint from the start. Where many different fingerprints share their blocks, they are
compared in tiles of bounded size, and each tile gives back at most one link for each of its members.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logloom.llm.components import connected_components
from logloom.llm.tables import with_values, written
from logloom.sources.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
DISTANCE = 3  # differing bits of linked fingerprints
BLOCKS = 6
TILE = 512  # fingerprints on either side of one comparison
SLAB_BYTES = 1 << 20
_GAP = re.compile(rb"[\x20\x09-\x0D]")


def _shingle_hashes(text: bytes, n: int) -> Iterator[np.ndarray]:
    """XXH64 hashes of the shingles of ``text``, a slab of it at a time. Fewer than ``n`` words are one shingle."""
    words: list[bytes] = []
    begin, whole = 0, True
    while begin < len(text):
        gap = _GAP.search(text, begin + SLAB_BYTES)
        end = gap.start() if gap else len(text)
        words += text[begin:end].lower().split()
        begin = end
        if len(words) >= n:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(n)), strict=False))
            yield np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], np.uint64)
            words, whole = words[len(words) - n + 1:], False
    if whole and words:
        yield np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)


def fingerprint(text: bytes, n: int = SHINGLE_WORDS) -> int:
    """The SimHash of UTF-8 ``text`` as a signed 64-bit number; 0 if it has no words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(text, n):
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        prints = np.fromiter((fingerprint(t.as_py() or b"") for t in texts), np.int64, len(texts))
        yield pa.record_batch([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])


def _shared_blocks(distance: int, blocks: int) -> Column:
    """The bits of ``fingerprint`` in each choice of blocks that ``distance`` differing bits can leave alone."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                     for k, mask in enumerate(signed)])


def _smallest_reachable(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the first one that it reaches over links within the array."""
    bits = prints.view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits) <= distance
    label = np.arange(len(prints))
    while True:
        lower = np.where(near, label, len(prints)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def _links_in_tiles(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            at = members.offsets.to_numpy()
            ids, prints = (members.values.field(name).to_numpy() for name in ("first", "fingerprint"))
            first = np.arange(len(ids))
            for low, high in zip(at[:-1], at[1:], strict=False):
                first[low:high] = low + _smallest_reachable(prints[low:high], distance)
            linked = np.flatnonzero(first != np.arange(len(ids)))
            yield pa.record_batch([pa.array(ids[linked]), pa.array(ids[first[linked]])], ["a", "b"])
    return run


def _links(classes: DataFrame, distance: int, blocks: int) -> DataFrame:
    """Links between the ``first`` documents of fingerprints at most ``distance`` bits apart. Links that follow
    from the others may be missing."""
    entries = classes.select("first", "fingerprint", F.explode(_shared_blocks(distance, blocks)).alias("shared")).select("first", "fingerprint", "shared.*")
    crowded = entries.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    others = F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)
    pairs = F.when(F.col("tiles") == 1, F.array(F.struct(F.lit(0).cast("bigint").alias("i"), F.lit(0).cast("bigint").alias("j")))).otherwise(
        F.transform(F.filter(others, lambda t: t != F.col("tile")),
                    lambda t: F.struct(F.least("tile", t).alias("i"), F.greatest("tile", t).alias("j"))))
    tiles = (entries.join(crowded, ["choice", "bits"]).withColumn("tiles", F.ceil(F.col("n") / TILE)).withColumn("tile", tile)
             .select("first", "fingerprint", "choice", "bits", F.explode(pairs).alias("pair"))
             .repartition("choice", "bits", "pair")
             .groupBy("choice", "bits", "pair").agg(F.sort_array(F.collect_list(F.struct("first", "fingerprint"))).alias("members")))
    return tiles.select("members").mapInArrow(_links_in_tiles(distance), "a bigint, b bigint").distinct()


def simhash_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   distance: int = DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``distance`` bits (fewer than ``blocks``).

    Returns one row per row of ``documents``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id`` (the smallest id reachable over links, itself included).

    A NULL or wordless text has fingerprint zero and is linked like any other. Rows that repeat an id are one
    document, which links its texts. A row without an id links nothing and has no component. Other columns
    are ignored; an empty table gives an empty result.
    """
    prints = written(documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column))
                     .mapInArrow(_fingerprints, "doc_id bigint, fingerprint bigint"), "simhash")
    known = prints.where("doc_id IS NOT NULL")
    classes = written(known.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "simhash-classes")
    repeated = known.groupBy("doc_id").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most")).where("least <> most")
    same_id = (known.join(repeated.select("doc_id"), "doc_id", "left_semi").distinct().join(classes, "fingerprint")
               .select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    labels = connected_components(_links(classes, distance, blocks).union(same_id))
    grouped = (classes.join(labels.withColumnRenamed("node", "first"), "first", "left")
               .select("fingerprint", "n", F.coalesce("component", "first").alias("component_id")))
    return (with_values(prints, grouped, "fingerprint", "n")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate groups of the table ``documents``."""
    return simhash_groups(read_table(spark, folder, "documents"))
