"""Hard negatives for contrastive training, scored exactly with packed integers.

For an anchor vector, the best-scoring vectors of its own label are its positives. Hard negatives are
vectors of other labels that score nearly as high as a positive, but not so high that they are probably
mislabelled positives.

Vectors are scaled to integers, so scores are exact and don't depend on the order of additions. The
candidates of a tile are packed (Kronecker substitution): each component gets a bias that makes it
non-negative, and the same component of several candidates goes into separate fields of one wide integer.
One multiplication by an anchor's component then serves all of them, and the sums are read from the fields.

Anchors are compared with all vectors, in tiles of bounded size. A tile gives back only its best few rows
for each anchor, which are then ranked over all tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.tables import written

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
LOW_PERCENT, HIGH_PERCENT = 50, 95  # negatives score between these parts of the positive's score
TILE_ANCHORS, TILE_ROWS, STEP = 2048, 4096, 128


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, one row of results for each anchor.

    Fields are as wide as the largest possible sum needs. Sums of over 64 bits are formed in Python's
    unbounded integers."""
    bias = int(np.abs(rows).max(initial=0))
    most = int(np.abs(anchors).sum(axis=1).max(initial=0)) * 2 * bias
    width = (2 * most + 1).bit_length()
    fields, kind, number = (64 // width, np.uint64, np.uint64) if width <= 64 else (1, object, int)
    biased = np.zeros((-len(rows) % fields + len(rows), rows.shape[1]), kind)
    biased[: len(rows)] = (rows + bias).astype(kind)
    shifts = [number(width * k) for k in range(fields)]
    packed = sum(part << shift for part, shift in zip(np.split(biased, fields), shifts, strict=True)).T.copy()
    # anchors keep their sign: a negative sum wraps around or borrows, and ``most`` in every field lifts it again
    sums = np.full((len(anchors), packed.shape[1]), sum(most << width * k for k in range(fields)), kind)
    for component, wide in zip(anchors.astype(kind).T, packed, strict=True):
        sums += component[:, None] * wide
    field = np.concatenate([sums >> shift & number((1 << width) - 1) for shift in shifts], axis=1)[:, : len(rows)]
    exact = field - (anchors.sum(axis=1).astype(kind) * number(bias) + number(most))[:, None]
    return exact.view(np.int64) if kind is np.uint64 else exact


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    at = vectors.offsets.to_numpy()
    lengths = np.diff(at)
    out = np.zeros((len(vectors), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = vectors.values.to_numpy()[at[0]: at[-1]]
    return out


def _tile(table: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]:
    """Anchors and rows of a tile, rows in order of id, with their vectors."""
    parts = table.filter(table["anchor"]), table.filter(pa.compute.invert(table["anchor"])).sort_by("id")
    vectors = [part["vector"].combine_chunks() for part in parts]
    size = max((int(np.diff(v.offsets.to_numpy()).max(initial=0)) for v in vectors), default=0)
    return *parts, *(_matrix(v, size) for v in vectors)


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, of equal ones the first."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    return kept[np.argsort(-scores[kept], kind="stable")[:count]]


def _best_of_label(count: int):
    def run(table: pa.Table) -> pa.Table:
        anchors, rows, a, r = _tile(table)
        anchor_ids, ids, own, labels = (part[c].to_numpy() for c in ("id", "label") for part in (anchors, rows))
        found = [np.zeros((0, 3), np.int64)]
        for label in np.unique(own):
            of_label = np.flatnonzero(labels == label)
            for chosen in np.split(at := np.flatnonzero(own == label), range(STEP, len(at), STEP)):
                for anchor, scores in zip(anchor_ids[chosen], packed_products(a[chosen], r[of_label]), strict=True):
                    others = ids[of_label] != anchor
                    best = _first(scores[others], count)
                    found.append(np.column_stack([np.full(len(best), anchor), ids[of_label][others][best], scores[others][best]]))
        return pa.table(np.concatenate(found).astype(np.int64).T.tolist(), ["anchor_id", "positive_id", "positive_score"])
    return run


def _below_positives(count: int, low_percent: int, high_percent: int):
    """For every positive, the tile's first rows of other labels within its range of scores."""
    def run(table: pa.Table) -> pa.Table:
        anchors, rows, a, r = _tile(table)
        ids, labels, own = rows["id"].to_numpy(), rows["label"].to_numpy(), anchors["label"].to_numpy()
        positives = anchors["positives"].to_pylist()
        found: list[tuple[int, int, int, int, int]] = []
        for begin in range(0, len(a), STEP):
            for k, scores in enumerate(packed_products(a[begin: begin + STEP], r), begin):
                least = min(-(-low_percent * p["score"] // 100) for p in positives[k])
                near = np.flatnonzero((scores >= least) & (labels != own[k]))
                near = near[np.argsort(-scores[near], kind="stable")]
                lowered = -scores[near]
                for p in positives[k]:
                    at = np.searchsorted(lowered, -(high_percent * p["score"] // 100))
                    found += [(anchors["id"][k].as_py(), p["id"], p["score"], int(ids[n]), int(scores[n]))
                              for n in near[at: at + count] if 100 * int(scores[n]) >= low_percent * p["score"]]
        columns = list(zip(*found, strict=True)) or [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns],
                        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return run


def _in_tiles(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int):
    """All anchors beside all rows, grouped in tiles."""
    down, across = -(-n_anchors // TILE_ANCHORS) or 1, -(-n_rows // TILE_ROWS) or 1
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    return (anchors.select("*", F.lit(True).alias("anchor"), place(down).alias("i"), every(across).alias("j"))
            .unionByName(rows.select("*", F.lit(False).alias("anchor"), every(down).alias("i"), place(across).alias("j")), allowMissingColumns=True)
            .groupBy("i", "j"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT,
                   scale: int = SCALE) -> DataFrame:
    """Hard negatives for every positive of every anchor (a row for which ``is_anchor`` holds).

    A component ``x`` counts as the integer ``floor(scale * x)``, and a score is the integer inner product.
    An anchor's positives are the ``positives`` other rows of its label with the highest scores. For each of
    them this returns the ``negatives`` highest-scoring rows of other labels whose score lies between
    ``low_percent`` and ``high_percent`` of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Equal scores come in order of id. A positive
    with a negative score has none.

    Rows take no part if their id, label, vector or any component is NULL or a component isn't finite. Of rows
    that repeat an id only the least one counts. Shorter vectors are filled up with zeros. Scores must fit
    into 64 bits. Other columns are ignored; without anchors the result is empty.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = written(vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite)
                   .select(F.col(id_column).cast("bigint").alias("id"), F.struct(F.col(label_column).cast("bigint").alias("label"), whole.alias("vector"),
                                                                              F.coalesce(is_anchor, F.lit(False)).alias("chosen")).alias("row"))
                   .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "integer-vectors")
    anchors, rows = rows.where("chosen").drop("chosen"), rows.drop("chosen")
    n_anchors, n_rows = anchors.count(), rows.count()

    best = (_in_tiles(anchors, rows, n_anchors, n_rows)
            .applyInArrow(_best_of_label(positives), "anchor_id bigint, positive_id bigint, positive_score bigint"))
    of_anchor = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (best.withColumn("rank", F.row_number().over(of_anchor)).where(F.col("rank") <= positives)
              .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")))
    served = written(anchors.join(chosen, "id"), "anchors")

    close = (_in_tiles(served, rows, n_anchors, n_rows)
             .applyInArrow(_below_positives(negatives, low_percent, high_percent),
                           "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"))
    of_positive = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (close.withColumn("rank", F.row_number().over(of_positive)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
