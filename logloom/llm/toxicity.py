"""Severity of toxic text by cumulative-link ordinal regression over sparse text features.

Severity has ordered grades. For each threshold between grades the model gives the probability that a
text lies above it, ``sigmoid(w * x - b_k)``: the weights ``w`` are shared and only the cut points
``b_k`` differ. The expected severity is the sum of these probabilities. Features are the presence of
words and of word beginnings, so inflected forms count too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from logloom.llm.tables import sample_of, written
from logloom.llm.words import mix, text_chunks, word_hashes
from logloom.sources.tables import read_table

SAMPLE_ROWS = 4_000  # at most about so many toxic texts, and three times as many clean ones, are used to fit
FEATURES = 1_200
BEGINNINGS = (5, 7)  # bytes
REJECT_PROBABILITY = 0.5


def features_of(texts: pa.Array, known: np.ndarray | None = None) -> list[np.ndarray]:
    """Distinct features of each whole text, as hashes; only those in the sorted array ``known`` if given."""
    found = []
    for first, last, data, offsets in text_chunks(texts):
        rows, features = [], []
        for kind, length in enumerate((None, *BEGINNINGS)):
            hashes, at = word_hashes(data, offsets, length)
            hashes = mix(hashes + np.uint64(kind))
            row = np.repeat(np.arange(last - first), np.diff(at))
            if known is not None:
                place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
                hashes, row = hashes[hit], row[hit]
            rows.append(row)
            features.append(hashes)
        row, feature = np.concatenate(rows), np.concatenate(features)
        order = np.lexsort((feature, row))
        row, feature = row[order], feature[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (feature[1:] != feature[:-1])
        found += np.split(feature[new], np.searchsorted(row[new], np.arange(1, last - first)))
    return found


def fit_ordinal(x: np.ndarray, grade: np.ndarray, weight: np.ndarray, grades: int, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ascending cut points that maximise the likelihood of ``grade`` (0 to ``grades - 1``).

    The last cut points are the first plus positive steps, which keeps them in order."""
    above = grade[:, None] > np.arange(grades - 1)
    weight = weight / weight.sum()
    w, cut = np.zeros(x.shape[1]), np.linspace(1.0, 2.0, grades - 1)
    sums = [np.zeros(len(w)), np.zeros(len(cut))]
    for _ in range(steps):
        # likelihood of a grade is the difference of two neighbouring probabilities
        p = 1 / (1 + np.exp(-np.clip((x @ w.astype(x.dtype))[:, None] - cut, -40, 40)))
        upper = np.column_stack([np.ones(len(x)), p])[np.arange(len(x)), grade]
        lower = np.column_stack([p, np.zeros(len(x))])[np.arange(len(x)), grade]
        chance = np.maximum(upper - lower, 1e-9)
        slope = p * (1 - p)
        at = np.zeros_like(p)
        rows = np.arange(len(x))
        inner = grade > 0
        at[rows[inner], grade[inner] - 1] += (slope[rows[inner], grade[inner] - 1] / chance[inner])
        inner = grade < grades - 1
        at[rows[inner], grade[inner]] -= (slope[rows[inner], grade[inner]] / chance[inner])
        at *= weight[:, None]
        for k, (value, g) in enumerate(((w, x.T @ at.sum(axis=1).astype(x.dtype) - 1e-5 * w), (cut, -at.sum(axis=0)))):
            sums[k] += g * g
            value += 0.3 * g / (np.sqrt(sums[k]) + 1e-9)
        cut = np.maximum.accumulate(cut + np.arange(len(cut)) * 1e-6)
    return w, cut


def grade_probabilities(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        sample_rows: int = SAMPLE_ROWS) -> Column:
    """For a text of ``documents``, the probabilities that its grade is above 0 and above 1, as an array column.
    The first is that of being toxic; their sum is the expected severity.

    ``labels`` marks documents by ``doc_id`` as ``toxic`` 1 or 0. Toxic ones are graded 2 if they hold more
    telling features than the median toxic text, else 1. A bounded sample of labelled texts is used to
    fit; every whole text is scored. Rows that repeat an id are learned from once. NULL and empty texts have
    no features. If no text is labelled toxic, or none clean, all probabilities are 0. Other columns are ignored.
    """
    labels = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .select("doc_id", (F.col("toxic") > 0).alias("bad")).distinct())
    size = {bad: labels.where(F.col("bad") == bad).count() for bad in (True, False)}
    chosen = written(sample_of(labels.where("bad"), sample_rows, F.col("doc_id"))
                     .union(sample_of(labels.where("NOT bad"), 3 * sample_rows, F.col("doc_id"))), "labelled")
    sample = written(documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).join(chosen, "doc_id")
                     .groupBy("doc_id", "bad").agg(F.min("text").alias("text")), "labelled-texts")
    drawn = {bad: max(1, sample.where(F.col("bad") == bad).count()) for bad in (True, False)}

    def feature_column(known: np.ndarray | None):
        return F.arrow_udf(lambda texts: pa.array([f.view(np.int64) for f in features_of(texts, known)], pa.list_(pa.int64())),
                           ArrayType(LongType()))(F.col("text"))

    # features that are several times as frequent in toxic texts as in clean ones
    telling = (F.col("in_bad") / drawn[True]) / ((F.col("in_clean") + 1) / drawn[False])
    known = (sample.select("bad", F.explode_outer(feature_column(None)).alias("feature")).where("feature IS NOT NULL")
             .groupBy("feature").agg(F.count_if("bad").alias("in_bad"), F.count_if(~F.col("bad")).alias("in_clean"))
             .where((F.col("in_bad") >= 3) & (telling >= 4))
             .orderBy(F.desc(F.col("in_bad") * F.log(telling)), "feature").limit(FEATURES).select("feature").toPandas())
    known = np.sort(known["feature"].to_numpy(np.int64).view(np.uint64))
    rows = sample.select("bad", feature_column(known).alias("features")).toPandas()
    bad = rows["bad"].to_numpy(bool)
    if not len(known) or bad.all():
        return F.array(F.lit(0.0), F.lit(0.0))

    x = np.zeros((len(rows), len(known)), np.float32)
    for row, features in enumerate(rows["features"]):
        x[row, np.searchsorted(known, np.asarray(features, np.int64).view(np.uint64))] = 1
    held = x.sum(axis=1)
    grade = np.where(bad, 1 + (held > np.median(held[bad])), 0)
    weights, cuts = fit_ordinal(x, grade, np.where(bad, size[True] / drawn[True], size[False] / drawn[False]), 3)

    @F.arrow_udf(ArrayType(DoubleType()))
    def above(texts: pa.Array) -> pa.Array:
        total = np.array([weights[np.searchsorted(known, f)].sum() for f in features_of(texts, known)])
        return pa.array(list(1 / (1 + np.exp(-np.clip(total[:, None] - cuts, -40, 40)))), pa.list_(pa.float64()))

    return above(F.col(text_column))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every text of ``documents``, learned from ``labels``; ``rejected`` marks toxic ones."""
    documents = read_table(spark, folder, "documents")
    return (documents.select("doc_id", grade_probabilities(documents, read_table(spark, folder, "labels")).alias("above"))
            .select("doc_id", (F.get("above", F.lit(0)) + F.get("above", F.lit(1))).alias("severity"), F.get("above", F.lit(0)).alias("toxic"))
            .withColumn("rejected", F.col("toxic") >= REJECT_PROBABILITY))


def civil_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without toxic ones."""
    return documents.where(F.get(grade_probabilities(documents, labels), F.lit(0)) < REJECT_PROBABILITY)
