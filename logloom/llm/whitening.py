"""Whiten embeddings: centre them, turn them to their principal directions and scale each to variance one.

Sums and the covariance are formed by all tasks and added up by Spark. Only the covariance matrix, whose
size is that of a vector squared, reaches the driver, which finds the leading directions. The projection is
sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from logloom.llm.eigen import leading_eigenvectors

COMPONENTS = 32


class Whitening(NamedTuple):
    """What was learned from ``n`` vectors: the sum of each dimension, unit directions (one a row) with their
    variances, falling, and the variance of all dimensions together."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def finite_vector(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(values) != len(column) * size:
        raise ValueError(f"all vectors must have {size} entries")
    return values.reshape(len(column), size)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of each dimension; exact if the entries are integers."""
    entry = vectors.schema[0].dataType.elementType
    kind = "bigint" if entry.typeName() in ("byte", "short", "integer", "long") else "double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                column = batch.column(0)
                total = _matrix(column, len(column[0])).sum(axis=0, dtype=np.int64 if kind == "bigint" else float)
                yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), len(column)))], ["place", "total", "n"])

    rows = (vectors.mapInArrow(run, f"place bigint, total {kind}, n bigint")
            .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").collect())
    if len({r.n for r in rows}) > 1:
        raise ValueError("all vectors must have the same number of entries")
    return (rows[0].n if rows else 0), np.array([r.total for r in rows])


def covariance(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sums and covariance matrix (divisor ``n``) of the only column of ``vectors``. Vectors
    are centred before they are multiplied, so a large common offset costs no precision."""
    n, sums = _sums(vectors)
    mean, size = sums / max(n, 1), len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column(0), size) - mean
            total += centred.T @ centred
        yield pa.record_batch([pa.array(np.arange(size)), pa.array(list(total), pa.list_(pa.float64()))], ["place", "products"])

    def add(rows: pa.Table) -> pa.Table:
        total = _matrix(rows["products"].combine_chunks(), size).sum(axis=0)
        return pa.table([rows["place"][:1], pa.array([total], pa.list_(pa.float64()))], ["place", "products"])

    schema = "place bigint, products array<double>"
    rows = vectors.mapInArrow(run, schema).groupBy("place").applyInArrow(add, schema).orderBy("place").collect() if n else []
    return n, sums, np.array([r.products for r in rows]).reshape(size, size) / max(n, 1)


def fit_whitening(vectors: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn from all vectors of ``vectors`` whose entries are all finite; they must have the same length.

    There are as many directions as dimensions if those are fewer than ``components``; none for an empty table."""
    vector = F.col(vector_column)
    n, sums, matrix = covariance(vectors.where(finite_vector(vector)).select(vector))
    values, directions = leading_eigenvectors(matrix, components)
    return Whitening(n, sums, directions, np.maximum(values, 0), float(np.trace(matrix)))


def whiten(vectors: DataFrame, fitted: Whitening, vector_column: str = "embedding", output: str = "whitened") -> DataFrame:
    """``vectors`` with the column ``output``: the whitened vector as ``array<double>``.

    Rows whose vector is NULL or has an entry that isn't finite are left out. An earlier column named
    ``output`` is replaced. A direction in which the learned vectors didn't differ gives 0."""
    rows = vectors.where(finite_vector(F.col(vector_column))).drop(output)
    mean = fitted.sums / max(fitted.n, 1)
    varies = fitted.variances > len(mean) * np.finfo(float).eps * max(fitted.total_variance, np.finfo(float).tiny)
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, fitted.variances, 1)), 0)
    projection = vectors.sparkSession.sparkContext.broadcast((mean, fitted.directions.T * scale))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, turned = projection.value
        for batch in batches:
            projected = (_matrix(batch.column(vector_column), len(centre)) - centre) @ turned
            yield batch.append_column(output, pa.array(list(projected), pa.list_(pa.float64())))

    schema = StructType([*rows.schema.fields]).add(output, ArrayType(DoubleType()))
    return rows.mapInArrow(run, schema)
