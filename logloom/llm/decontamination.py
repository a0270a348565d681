"""Find documents that contain benchmark items, by MinHash containment search partitioned by size.

An item is short and a document may be long, so their resemblance says little; what counts is the
share of the item's five-word shingles that the document contains. Items are partitioned by their
number of shingles (powers of two). An item's sketch is its smallest shingle hashes, so many that a
document with the required share must hold at least one of them. A document's sketch for a partition
is every shingle hash up to the partition's largest sketch hash: it grows with the document, so a
passage is not diluted by the text around it. A document that meets a sketch is a candidate for that
sketch's partition, and is compared with the full shingle sets of the items there and no others.

All steps are DataFrame operations. The sketches are written to the checkpoint folder, so Spark knows
their size and broadcasts them if they are small, or else joins by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.tables import written
from logloom.llm.words import shingle_hashes
from logloom.sources.tables import read_table

CONTAINMENT_PERCENT = 75


def _shingles(texts: DataFrame, up_to: Column | None = None) -> DataFrame:
    """``shingle``, one row per position, of shingle hashes not above ``up_to``, beside all columns but ``text``."""
    hashes = shingle_hashes(F.col("text"))
    if up_to is not None:
        hashes = F.filter(hashes, lambda shingle: shingle <= up_to)
    return texts.select(*[c for c in texts.columns if c != "text"], F.explode_outer(hashes).alias("shingle")).where("shingle IS NOT NULL")


def contained_items(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text",
                    percent: int = CONTAINMENT_PERCENT) -> DataFrame:
    """Pairs of a document and an item of whose distinct shingles it contains ``percent`` or more.

    Returns ``doc_id``, ``item_id``, ``item_shingles``, ``shared`` and ``containment``, one row per pair.
    A text of one to four words is one shingle, so such an item is only found in an equal text; NULL and
    wordless texts match nothing. Rows that repeat an id are one
    document, or one item, with the shingles of all of them; rows without an id are ignored. Other
    columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    item_texts = items.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text")).where("id IS NOT NULL")
    sets = written(_shingles(item_texts).distinct().groupBy(F.col("id").alias("item_id")).agg(F.sort_array(F.collect_list("shingle")).alias("sorted"))
                   .withColumn("item_shingles", F.size("sorted").cast("bigint"))
                   .withColumn("partition", F.floor(F.log2("item_shingles"))), "item-sets")
    missing = F.floor(F.col("item_shingles") * (100 - percent) / 100)
    sketches = written(sets.select("partition", F.explode(F.slice("sorted", F.lit(1), (missing + 1).cast("int"))).alias("shingle")).distinct(), "item-sketches")
    full = written(sets.select("partition", "item_id", "item_shingles", F.explode("sorted").alias("shingle")), "item-shingles")
    cut = sketches.agg(F.max("shingle")).first()[0]

    rows = _shingles(texts, up_to=F.lit(cut).cast("bigint"))
    # at most one partition for each power of two
    candidates = written(rows.join(sketches, "shingle").groupBy("id").agg(F.collect_set("partition").alias("partitions")), "candidates")
    found = (_shingles(texts.join(candidates, "id")).join(full, "shingle").where(F.array_contains("partitions", F.col("partition")))
             .groupBy("id", "item_id", "item_shingles").agg(F.count_distinct("shingle").alias("shared")))
    return (found.where(F.col("shared") * 100 >= F.col("item_shingles") * percent)
            .select(F.col("id").alias("doc_id"), "item_id", "item_shingles", "shared",
                    (F.col("shared") / F.col("item_shingles")).alias("containment")))


def drop_contaminated(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``documents`` without those that contain an item."""
    found = contained_items(documents, items, id_column, **options).select(F.col("doc_id").alias(id_column)).distinct()
    return documents.join(found, id_column, "left_anti").select(*documents.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the table ``documents`` that contain items of the table ``benchmark``."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
