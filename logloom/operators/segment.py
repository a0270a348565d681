"""Keyword segmentation of search queries with a word list, as a Spark job.

A query splits into maximal runs of Han characters and maximal runs of other letters and digits;
any other character (``+``, punctuation, spaces) only separates. Non-Han runs are keywords as they
are. A Han run is cut left to right: at each position the longest lexicon word starting there is
taken, or a single character when none does.

How it runs, for a log of any size, as one straight plan (no self-join, so the log is scanned once):

1. The caller aggregates its records to distinct texts with a weight (a count), so a popular
   query is handled once however often it was searched.
2. Runs are extracted with ``regexp_extract_all`` and the weights summed per distinct run (and
   per grouping key, if any).
3. For every run, each (position, length) piece up to the longest lexicon word is matched against
   the lexicon by an equi-join: a broadcast hash join when Spark's size estimate of the word list
   allows, a shuffle join otherwise.
4. The matches of one run are gathered (at most one query's positions times the longest word,
   never more) and walked greedily by an ``aggregate`` higher-order function in the JVM.
5. The cut words carry their run's weight into the final sum per keyword.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximal Han runs, or maximal runs of letters/digits that are not Han (Java regex syntax).
KEYWORD_RUN = r"\p{IsHan}+|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"
HAN_START = r"^\p{IsHan}"

# One greedy walk over a run's matches, sorted by position with the longest first: the first match at
# the position reached is cut, and all others up to its end are passed over.
_GREEDY_WALK = """
aggregate(
  matches,
  named_struct('nxt', 1, 'words', cast(array() as array<string>)),
  (acc, m) -> if(m.pos = acc.nxt,
                 named_struct('nxt', m.pos - m.minus_len, 'words', array_append(acc.words, m.piece)),
                 acc),
  acc -> acc.words)
"""


def lexicon_words(lexicon: DataFrame, col: str = "word") -> DataFrame:
    """Distinct non-empty words of a word list (a word listed twice acts once)."""
    return lexicon.select(F.col(col).alias("word")).where(F.length("word") > 0).distinct()


def cut_runs(runs: DataFrame, lexicon: DataFrame, carry: list[str]) -> DataFrame:
    """Cut each row's ``run``: ``*carry, words array<string>``. A Han run is cut by greedy longest
    match against the lexicon; any other run is one piece. ``carry`` columns must identify the row
    together with ``run``; keep them short, since every piece carries them. The run itself travels
    as a digest only."""
    words = lexicon_words(lexicon)
    # Longest word as a scalar subquery: computed once when the query runs, not while planning.
    longest = F.coalesce(words.agg(F.max(F.length("word"))).scalar(), F.lit(1))
    sized = runs.select(*carry, "run", F.length("run").alias("_n"), longest.alias("_longest"))

    def piece(pos: Column, length: Column) -> Column:
        return F.struct(pos.alias("pos"), (-length).alias("minus_len"), F.substring(F.col("run"), pos, length).alias("piece"))

    han_pieces = F.flatten(F.transform(F.sequence(F.lit(1), "_n"), lambda pos: F.transform(
        F.sequence(F.lit(1), F.least(F.col("_longest"), F.col("_n") - pos + 1)), lambda length: piece(pos, length))))
    is_han = F.col("run").rlike(HAN_START)
    pieces = sized.select(*carry, F.md5("run").alias("_run"), is_han.alias("_han"),
                          F.inline(F.when(is_han, han_pieces).otherwise(F.array(piece(F.lit(1), F.col("_n"))))))
    # Length-1 pieces always qualify; a non-Han run is one piece, its whole length.
    marked = words.select(F.col("word").alias("piece"), F.lit(True).alias("_in_lexicon"))
    kept = (pieces.join(marked, "piece", "left")
            .where((F.col("minus_len") == -1) | ~F.col("_han") | F.col("_in_lexicon").isNotNull()))
    matches = F.sort_array(F.collect_list(F.struct("pos", "minus_len", "piece"))).alias("matches")
    return kept.groupBy(*carry, "_run").agg(matches).select(*carry, F.expr(_GREEDY_WALK).alias("words"))


def _runs_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(KEYWORD_RUN), 0)


def keyword_occurrences(texts: DataFrame, lexicon: DataFrame, text_col: str = "query_words",
                        weight_col: str = "weight", keys: tuple[str, ...] = ()) -> DataFrame:
    """Keyword occurrence counts ``*keys, keyword, n`` for texts weighted by ``weight_col``.

    ``texts`` should already be aggregated to distinct ``(*keys, text)`` with a count weight.
    """
    runs = (texts.select(*keys, F.col(weight_col).alias("_w"), F.explode(_runs_of(F.col(text_col))).alias("run"))
            .groupBy(*keys, "run").agg(F.sum("_w").alias("_w")))
    return (cut_runs(runs, lexicon, [*keys, "_w"]).select(*keys, F.explode("words").alias("keyword"), "_w")
            .groupBy(*keys, "keyword").agg(F.sum("_w").cast("bigint").alias("n")))


def segment_text(texts: DataFrame, lexicon: DataFrame, text_col: str = "query_words") -> DataFrame:
    """Keywords of each distinct text, in order: ``text, keywords array<string>`` (empty when a text
    has none). For inspection and tests; the counting path is :func:`keyword_occurrences`."""
    distinct = texts.select(F.col(text_col).alias("text")).distinct().withColumn("_text", F.md5("text"))
    runs = distinct.select("_text", F.posexplode(_runs_of(F.col("text"))).alias("run_no", "run"))
    in_order = F.array_sort(F.collect_list(F.struct("run_no", "words")))
    keywords = (cut_runs(runs, lexicon, ["_text", "run_no"]).groupBy("_text")
                .agg(F.flatten(F.transform(in_order, lambda s: s["words"])).alias("keywords")))
    return distinct.join(keywords, "_text", "left").select(
        "text", F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"))
