"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of an n-gram binds (multiplies) the vectors of
its letters, each permuted by a rotation that tells its position. A text's vector bundles (sums) those
of its n-grams, a language's prototype bundles its training texts, and a text gets the language whose
prototype has the largest cosine with it. Everything but letters counts as the edge of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from logloom.llm.tables import training_part
from logloom.llm.words import mix, text_chunks
from logloom.sources.tables import read_table

DIMENSIONS, GRAM = 1024, 3
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """A fixed random vector of +1 and -1 for each code point; 0 stands for the edge of a word."""
    bits = mix(codes.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def encode(texts: pa.Array) -> Iterator[np.ndarray]:
    """The unit vector of each whole text; all zeros if it has no letters."""
    for _, _, data, offsets in text_chunks(pc.utf8_lower(texts.fill_null(""))):
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]  # code points before each text
        codes = np.where(_letters()[codes], codes, 0)
        alphabet = np.unique(np.append(codes, 0))
        number = np.zeros(alphabet[-1] + 1, np.int64)  # of each letter; looked up, since np.unique would sort all characters to tell it
        number[alphabet] = np.arange(len(alphabet))
        index, base = number[codes], len(alphabet)
        vectors = [np.roll(letter_vectors(alphabet), GRAM - 1 - k, axis=1) for k in range(GRAM)]
        counted = []
        for a, b in zip(begins[:-1], begins[1:]):
            text = np.concatenate([[0], index[a:b], [0]])
            inner = text[1:-1] > 0
            counted.append(np.unique(((text[:-2] * base + text[1:-1]) * base + text[2:])[inner], return_counts=True))
        every = np.unique(np.concatenate([keys for keys, _ in counted]))
        grams = (vectors[0][every // base ** 2] * vectors[1][every // base % base] * vectors[2][every % base]).astype(np.float32)
        for keys, counts in counted:
            vector = counts.astype(np.float32) @ grams[np.searchsorted(every, keys)]
            yield vector / max(float(np.linalg.norm(vector)), 1e-9)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, vector in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
            sums[language] = sums.get(language, 0) + vector.astype(np.float64)
    for language, vector in sums.items():
        yield pa.record_batch([pa.array([language] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(vector)],
                              ["language", "dimension", "total"])


def language_prototypes(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of ``documents`` in order, and their unit prototype vectors, from all their texts.
    Rows without a language are ignored."""
    rows = (documents.where(F.col(language_column).isNotNull()).select(language_column, text_column)
            .mapInArrow(_bundle, "language string, dimension int, total double")
            .groupBy("language", "dimension").agg(F.sum("total").alias("total")).orderBy("language", "dimension").toPandas())
    vectors = rows["total"].to_numpy(float).reshape(-1, DIMENSIONS)
    return rows["language"].to_list()[::DIMENSIONS], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def predict_language(text: Column, languages: list[str], prototypes: np.ndarray) -> Column:
    """``struct(language, score)`` of a text; the score is the cosine with the prototype, from 0 to 1.
    Texts that are NULL or have no letters, and all texts if no language is known, get ``und`` and 0."""
    @F.arrow_udf(StructType([StructField("language", StringType()), StructField("score", DoubleType())]))
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for vector in encode(texts):
            cosine = prototypes @ vector
            known = len(languages) > 0 and bool(vector.any())
            names.append(languages[int(np.argmax(cosine))] if known else UNKNOWN)
            scores.append(float(np.clip(cosine.max(), 0, 1)) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])
    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of ``documents``. ``held_out`` marks those that were not learned from."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    training = training_part(F.col("doc_id"))
    found = predict_language(F.col("text"), *language_prototypes(documents.where(training)))
    return (documents.select("doc_id", (~training).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")))
