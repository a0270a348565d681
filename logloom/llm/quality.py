"""Text quality by positive-unlabelled learning.

Only good examples are trusted; the rest of the web text is unlabelled and mixes good and bad. A linear
model over measures of style minimises the non-negative unbiased risk: the loss of the positives as
such, plus the loss of the unlabelled text as negatives less the part that its hidden positives cause,
which is never allowed below zero. The share of hidden positives is estimated from the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from logloom.llm.tables import sample_of, training_part, written
from logloom.llm.words import text_chunks, word_hashes
from logloom.sources.tables import read_table

SAMPLE_ROWS = 10_000  # at most about so many positives, and as many unlabelled texts, are used to fit
KEEP_SCORE = 0.7


def _byte_classes() -> np.ndarray:
    """a-z, A-Z, digits, blanks, other controls and non-ASCII bytes are a class each; so is every symbol."""
    kind = np.full(256, 5)
    kind[:32] = 4
    kind[[9, 32]] = 3
    symbols = [c for c in range(33, 127) if not chr(c).isalnum()]
    kind[symbols] = 6 + np.arange(len(symbols))
    kind[48:58], kind[65:91], kind[97:123] = 2, 1, 0
    return kind


BYTE_CLASS = _byte_classes()
N_CLASSES = int(BYTE_CLASS.max()) + 1


def style(texts: pa.Array) -> np.ndarray:
    """Measures of each whole text: shares of byte classes, length, and how much its words repeat."""
    parts = [np.zeros((0, N_CLASSES + 5))]
    for first, last, data, offsets in text_chunks(texts):
        n = last - first
        length = np.diff(offsets)
        row = np.repeat(np.arange(n), length)
        share = np.bincount(row * N_CLASSES + BYTE_CLASS[data], minlength=n * N_CLASSES).reshape(n, N_CLASSES) / np.maximum(length, 1)[:, None]
        hashes, at = word_hashes(data, offsets)
        words = np.diff(at)
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(at[:-1], at[1:])])
        again = np.concatenate([[0], np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]]))])
        size = np.log1p(words)
        fresh = distinct / np.maximum(words, 1)
        parts.append(np.column_stack([np.sqrt(share), size, fresh, fresh * size, (again[at[1:]] - again[at[:-1]]) / np.maximum(words, 1),
                                      np.minimum(length / np.maximum(words, 1), 30)]))
    return np.concatenate(parts)


@F.arrow_udf(ArrayType(DoubleType()))
def _style_column(texts: pa.Array) -> pa.Array:
    return pa.array(list(style(texts)), pa.list_(pa.float64()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _descend(gradient, size: int, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Minimise by Adam from zero."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled rows.

    A classifier of positives against unlabelled rows is fitted on half of the rows. On the other half,
    the unlabelled rows above any score are at least the hidden positives above it, so the smallest ratio
    of both shares, with an allowance for chance, bounds the prior from above."""
    p, u = positive[::2], unlabelled[::2]
    w = _descend(lambda w: -((1 - _sigmoid(p @ w)) @ p) / len(p) + (_sigmoid(u @ w) @ u) / len(u) + 1e-3 * w, p.shape[1])
    p, u = np.sort(positive[1::2] @ w), np.sort(unlabelled[1::2] @ w)
    if not len(p) or not len(u):
        return 0.5
    above = lambda scores: 1 - np.searchsorted(scores, p) / len(scores)
    slack = np.sqrt(np.log(10) / 2) * (1 / np.sqrt(len(p)) + 1 / np.sqrt(len(u)))
    share_p, share_u = above(p), above(u)
    best = np.argmin((share_u + slack) / np.maximum(share_p, 1e-9))
    return float(np.clip(share_u[best] / share_p[best], 0.05, 0.95))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights of a logistic model that minimise the non-negative positive-unlabelled risk."""
    def gradient(w: np.ndarray) -> np.ndarray:
        p, u = _sigmoid(positive @ w), _sigmoid(unlabelled @ w)
        negative_risk = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        as_negative = u @ unlabelled / len(u) - prior * (p @ positive) / len(p)
        if negative_risk < 0:
            return -as_negative
        return -prior * ((1 - p) @ positive) / len(p) + as_negative + 1e-4 * w
    return _descend(gradient, positive.shape[1])


def quality(documents: DataFrame, good: DataFrame, unlabelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            sample_rows: int = SAMPLE_ROWS) -> Column:
    """The probability that a text of ``documents`` is good (0 to 1), as a column expression.

    ``good`` names trusted documents by ``doc_id`` and ``unlabelled`` those of the web text to learn
    from; both must be rows of ``documents``. About ``sample_rows`` of each are used to fit, and every
    whole text is scored. Rows that repeat an id are learned from once. NULL texts score as empty ones.
    If there are no trusted or no unlabelled rows, every score is 1. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def measures(ids: DataFrame, name: str) -> np.ndarray:
        chosen = written(sample_of(ids.where("doc_id IS NOT NULL"), sample_rows, F.col("doc_id")), name)
        rows = (texts.join(chosen, "doc_id", "left_semi").select("doc_id", _style_column(F.col("text")).alias("x"))
                .groupBy("doc_id").agg(F.min("x").alias("x")).orderBy(F.xxhash64("doc_id"), "doc_id").select("x").toPandas()["x"])
        return np.array(rows.tolist(), float).reshape(-1, N_CLASSES + 5)

    p, u = measures(good.select("doc_id"), "good"), measures(unlabelled.select("doc_id"), "unlabelled")
    if not len(p) or not len(u):
        return F.lit(1.0)
    centre, spread = u.mean(axis=0), u.std(axis=0) + 1e-3
    scaled = lambda x: np.column_stack([np.clip((x - centre) / spread, -8, 8), np.ones(len(x))])
    weights = fit_positive_unlabelled(scaled(p), scaled(u), estimate_prior(scaled(p), scaled(u)))

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_sigmoid(scaled(style(texts)) @ weights))

    return score(F.col(text_column))


def _learned(documents: DataFrame, labels: DataFrame) -> Column:
    training = training_part(F.col("doc_id"))
    return quality(documents, labels.where(training & (F.col("quality") == 1)).select("doc_id").distinct(),
                   documents.where(training).select("doc_id").distinct())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from the good rows of ``labels``. ``held_out`` marks
    documents that were not learned from; ``predicted`` is 1 from a score of 0.7."""
    documents = read_table(spark, folder, "documents")
    return (documents.select("doc_id", (~training_part(F.col("doc_id"))).alias("held_out"),
                             _learned(documents, read_table(spark, folder, "labels")).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those of poor quality."""
    return documents.where(_learned(documents, labels) >= KEEP_SCORE)
