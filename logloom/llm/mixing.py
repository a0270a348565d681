"""Mix document sources to target weights with hash-threshold histograms.

Each source has a budget of words. Documents are placed on a line by a hash of their id, and a source
takes what lies below a threshold. The threshold is found without sorting: a histogram of words by
source and hash bucket shows the bucket where the budget runs out, and only that bucket is divided
again. Larger budgets have larger thresholds, so a smaller mix is contained in a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.tables import written
from logloom.llm.words import word_count
from logloom.sources.tables import read_table

LEVEL_BITS, LEVELS = 10, 3
WEIGHTS, SHARE_PERCENT, MOST_COPIES = (3, 1, 2), 150, 2


def source_targets(sizes: DataFrame, weights: Sequence[int], share_percent: int, most_copies: int) -> DataFrame:
    """Word targets of sources: ``source``, ``source_size``, ``target``.

    ``share_percent`` of all words are shared by weight. A source gets at most ``most_copies`` times its
    own words; what is left over goes to the others by weight. Sources take the weights in turn, in
    order of code points, NULL last.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights))
    full = (sizes.withColumn("weight", turn).withColumn("most", F.col("source_size") * most_copies)
            .withColumn("fills_at", F.col("most") / F.col("weight")))
    # with sources in the order in which they fill up, the words a unit of weight gets if all earlier ones are full
    before = Window.orderBy("fills_at", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) * share_percent / 100 - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    # that level rises up to the source that no longer fills up, and falls after it
    reached = F.max("level").over(every)
    return (full.withColumn("level", level).withColumn("reached", reached)
            .select("source", "source_size", F.least(F.col("reached") * F.col("weight"), "most").cast("double").alias("target")))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: how often it is taken whole, the place up to which it is taken once more, and
    the words still due from the place itself, with the words that lie there."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = (targets.withColumn("whole", whole).withColumn("due", F.col("target") - F.col("whole") * F.col("source_size"))
             .withColumn("place", F.lit(0).cast("bigint")).withColumn("there", F.col("source_size")))
    for level in range(LEVELS):
        shift = LEVEL_BITS * (LEVELS - level)
        cells = (sized.join(state.select(F.col("source").alias("s"), F.col("place").alias("p")),
                            F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("at", shift) == F.shiftright("p", shift)))
                 .groupBy("s", F.shiftright("at", shift - LEVEL_BITS).alias("cell")).agg(F.sum("size").alias("words")))
        upto = F.coalesce(F.sum("words").over(Window.partitionBy("s").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        cells = cells.withColumn("before", upto)
        state = written(state.drop("place", "there")
                        .join(cells, F.col("source").eqNullSafe(F.col("s")) & (F.col("before") <= F.col("due")) & (F.col("due") < F.col("before") + F.col("words")))
                        .select("source", "source_size", "target", "whole", (F.col("due") - F.col("before")).alias("due"),
                                F.shiftleft("cell", shift - LEVEL_BITS).alias("place"), F.col("words").alias("there")), "thresholds")
    return state


def _plan(sized: DataFrame, weights: Sequence[int], share_percent: int, most_copies: int) -> DataFrame:
    """One row per source with its target and thresholds."""
    targets = written(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share_percent, most_copies), "targets")
    limits = _thresholds(sized, targets).select(F.col("source").alias("s"), "whole", "due", "place", "there")
    return written(targets.withColumnRenamed("source", "of").join(limits, F.col("of").eqNullSafe(F.col("s")), "left").drop("s"), "mix-plan")


def _place(id_column: str, text_column: str, source_column: str) -> list[Column]:
    """A document's source, its words, and its place on the line."""
    return [F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
            F.shiftrightunsigned(F.xxhash64(id_column), 64 - LEVEL_BITS * LEVELS).alias("at")]


def _taken(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """``placed`` beside the plan of its source, with ``taken``."""
    once_more = (F.when(F.col("at") < F.col("place"), F.col("size"))
                 .when(F.col("at") == F.col("place"), F.floor(F.col("size") * F.col("due") / F.col("there"))).otherwise(0))
    return (placed.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("taken", F.coalesce(F.col("whole") * F.col("size") + once_more, F.lit(0)).cast("bigint")))


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: Sequence[int] = WEIGHTS, share_percent: int = SHARE_PERCENT, most_copies: int = MOST_COPIES) -> DataFrame:
    """How many words of each document a mix takes: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    ``size`` counts words; NULL and empty texts have none and give none. ``taken`` counts repeats and is at
    most ``most_copies`` times ``size``. The one document at a source's threshold is taken in part, so
    that the source meets its target; documents that share an id, or have none, share that part. The
    choice depends on ids only, so a rerun agrees. Targets are as in :func:`source_targets`. Other columns
    are ignored; an empty table gives an empty result.
    """
    sized = documents.select(F.col(id_column).alias("doc_id"), *_place(id_column, text_column, source_column)).checkpoint()
    return _taken(sized, _plan(sized, weights, share_percent, most_copies)).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                    weights: Sequence[int] = WEIGHTS, share_percent: int = SHARE_PERCENT, most_copies: int = MOST_COPIES) -> DataFrame:
    """The documents of the mix with all their columns, and ``taken``, the words each gives (repeats
    counted); a column of that name is replaced. Each row counts for itself, also if its id is repeated
    or NULL."""
    place = _place(id_column, text_column, source_column)
    plan = _plan(documents.select(*place).checkpoint(), weights, share_percent, most_copies)
    whole = documents.select(F.struct(*[c for c in documents.columns if c != "taken"]).alias("document"), *place)
    return _taken(whole, plan).where("taken > 0").select("document.*", "taken")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The default mix of the sources of the table ``documents``."""
    return mix_sources(read_table(spark, folder, "documents"))
