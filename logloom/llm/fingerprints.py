"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint is the ``k`` smallest distinct hashes of a text's five-word shingles. The smallest hashes
of a union are among those of its parts, so fingerprints of parts merge into that of the whole. They
estimate how many distinct shingles a text has, the resemblance of two texts (shared part of their
union) and how much of one is contained in another. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.words import bound, shingle_hashes

SIZE = 128
_RANGE = 2.0 ** 64


def fingerprint(text: Column, k: int = SIZE) -> Column:
    """The ``k`` smallest distinct shingle hashes of ``text``, ascending; empty for NULL or wordless texts.
    A text with fewer shingles keeps them all, and estimates about it are exact."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text))), F.lit(1), F.lit(k))


def as_text(sketch: Column) -> Column:
    """A fingerprint as text: its hashes as 16 hexadecimal digits each."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def distinct_shingles(sketch: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``k``, else from the largest hash kept."""
    share = (F.element_at(sketch, F.greatest(F.size(sketch), F.lit(1))).cast("double") + _RANGE / 2) / _RANGE
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the union of two shingle sets that both have, 0 to 1. Two texts without
    shingles are alike (1); one with and one without are not (0)."""
    union = F.slice(F.array_sort(F.array_union(a, b)), F.lit(1), F.lit(k))
    shared = bound(union, lambda u: F.size(F.array_intersect(F.array_intersect(a, b), u)) / F.greatest(F.size(u), F.lit(1)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared)


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1; 0 if ``a`` has none."""
    likeness = resemblance(a, b, k)
    shared = likeness / (1 + likeness) * (distinct_shingles(a, k) + distinct_shingles(b, k))
    return F.when(F.size(a) == 0, 0.0).otherwise(F.least(shared / distinct_shingles(a, k), F.lit(1.0)))


def merge_fingerprints(parts: DataFrame, key: str, sketch: str = "fingerprint", k: int = SIZE) -> DataFrame:
    """One fingerprint per ``key`` from those of its parts. Repeated hashes go before the shuffle where they
    meet, and only the ``k`` smallest of each key leave a task, so a key may have any number of parts."""
    hashes = parts.select(key, F.explode_outer(sketch).alias("hash")).distinct()
    order = F.row_number().over(Window.partitionBy(key).orderBy(F.col("hash").asc_nulls_last()))
    return (hashes.withColumn("rank", order).where(F.col("rank") <= k)
            .groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias(sketch)))


def fingerprint_edits(documents: DataFrame, k: int = SIZE) -> DataFrame:
    """Fingerprints of texts, of their edited forms and of the texts that follow them, compared.

    Takes ``doc_id``, ``text``, ``edited`` (text) and ``next_fingerprint``, with ``fingerprint`` that of the
    text; returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints as text, ``near_edited`` and
    ``near_next``. NULL texts count as empty."""
    rows = documents.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
                            F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                            F.col("fingerprint").alias("own"), F.col("next_fingerprint").alias("next"),
                            F.explode_outer(F.array(fingerprint(F.col("edited"), k))).alias("edit"))
    own, edit, following = F.col("own"), F.col("edit"), F.col("next")
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"), as_text(edit).alias("edited_fingerprint"),
                       resemblance(own, edit, k).alias("near_edited"), resemblance(own, following, k).alias("near_next"))
