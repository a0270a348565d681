"""Word counts, the stop filter and keyword segmentation on literal inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.operators.segment import keyword_occurrences, segment_text
from logloom.operators.words import (count_stop_tokens, filtered_word_count_once, stop_table, top_words, word_count,
                                    word_count_filtered)


def text(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_word_count_three_lines(spark):
    df = text(spark, ["hadoop scala hive spark scala sql sql", "hadoop scala spark hdfs hive spark",
                      "spark hdfs spark hdfs scala hive spark"])
    assert dict(word_count(df).collect()) == {"spark": 6, "scala": 4, "hdfs": 3, "hive": 3, "hadoop": 2, "sql": 2}


def test_blank_null_tabs_case_and_punctuation(spark):
    df = text(spark, ["", "   ", None, "\tSpark spark  spark!", "spark\t\tSpark"])
    assert dict(word_count(df).collect()) == {"Spark": 2, "spark": 2, "spark!": 1}


def test_stop_symbols_dropped_and_counted(spark):
    words = ["spark"] * 11 + ["hive"] * 6 + ["mapreduce"] * 4 + ["hadoop"] * 3 + ["sql"] * 2 + ["hdfs"] * 2 \
        + ["!"] * 4 + ["#"] * 2 + [","] + ["%"]
    df = text(spark, [" ".join(words[i:i + 5]) for i in range(0, len(words), 5)] + ["spark! ? &"])
    counts, totals = word_count_filtered(df, stop_table(spark))
    got = dict(counts.collect())
    assert "!" not in got and got["spark!"] == 1 and got["?"] == 1 and got["&"] == 1
    assert tuple(totals.first()) == (31, 8)
    assert tuple(count_stop_tokens(df, stop_table(spark)).first()) == (31, 8)
    once = filtered_word_count_once(df, stop_table(spark))
    assert (once.kept, once.dropped) == (31, 8) and dict(once.counts.collect()) == got


def test_top_words_ties_by_word(spark):
    df = text(spark, ["b a c", "c b", "d"])
    assert [tuple(r) for r in top_words(df, 3).collect()] == [(1, "b", 2), (2, "c", 2), (3, "a", 1)]


def test_segmentation_with_lexicon(spark):
    lex = spark.createDataFrame([("安全",), ("卫士",), ("安全",)], "word string")
    texts = spark.createDataFrame([("360安全卫士", 2), ("abc中DEF+x", 1)], "query_words string, weight long")
    seg = {r.text: r.keywords for r in segment_text(texts, lex).collect()}
    assert seg == {"360安全卫士": ["360", "安全", "卫士"], "abc中DEF+x": ["abc", "中", "DEF", "x"]}
    counts = dict(keyword_occurrences(texts, lex).collect())
    assert counts == {"360": 2, "安全": 2, "卫士": 2, "abc": 1, "中": 1, "DEF": 1, "x": 1}


def test_segmentation_takes_longest_match_greedily(spark):
    lex = spark.createDataFrame([("ab",), ("abc",), ("cd",), ("d",)],
                                "word string").selectExpr("translate(word, 'abcd', '甲乙丙丁') AS word")
    texts = spark.createDataFrame([("甲乙丙丁",)], "query_words string")
    # longest at position 1 is 甲乙丙, then 丁; not 甲乙 + 丙丁
    assert segment_text(texts, lex).first().keywords == ["甲乙丙", "丁"]


def greedy(text, lexicon):
    """Plain-Python statement of the keyword rule, for comparison."""
    import re

    out = []
    for run in re.findall(r"[一-鿿]+|[A-Za-z0-9]+", text):
        if not re.match(r"[一-鿿]", run):
            out.append(run)
            continue
        i = 0
        while i < len(run):
            best = max((w for w in lexicon if run.startswith(w, i)), key=len, default=run[i])
            out.append(best)
            i += len(best)
    return out


HAN = "安全卫士中国人民"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=HAN + "ab+ ", min_size=1, max_size=12), min_size=1, max_size=8),
       st.lists(st.text(alphabet=HAN, min_size=1, max_size=4), max_size=8))
def test_segmentation_equals_greedy_statement(spark, texts, words):
    lex = spark.createDataFrame([(w,) for w in words], "word string")
    df = spark.createDataFrame([(t,) for t in texts], "query_words string")
    got = {r.text: r.keywords for r in segment_text(df, lex).collect()}
    assert got == {t: greedy(t, set(words)) for t in set(texts)}
