"""Record extraction on small hand-made lines, including malformed ones."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.operators.records import (device_entries, device_first_entry, parse_click_log, parse_order_json,
                                       parse_ratings, parse_search_events, activity_fields)


def lines(spark, values, extra=None):
    rows = [(i, v) + tuple(extra[i] if extra else ()) for i, v in enumerate(values)]
    schema = "line_id bigint, value string" + (", src_file string" if extra else "")
    return spark.createDataFrame(rows, schema)


def test_click_log_line_and_malformed_lines(spark):
    # Recorded sample lines beside some that are corrupted on purpose.
    values = [
        "00:00:00\t2982199073774412\t[360安全卫士]\t8 3\tdownload.it.com.cn/softweb/software/",
        "13:45:59\t0123\t[a+b]\t1 1\tu.example/x",            # leading zero kept
        "  13:45:59\t0123\t[a+b]\t1 1\tu.example/x\r",       # trimmed copy of the line above
        "00:00:01\t1\t[two words]\t1 1\tu",                   # query with a space: 7 fields
        "00:00:01\t1\t[q]\t- 1\tu",                           # non-numeric rank
        "00:00:01\t1\t[q]\t99999999999 1\tu",                 # rank over INT
        "00:00:01\t1\t[q]\t1 1",                              # truncated
        "",
        None,
    ]
    out = parse_click_log(lines(spark, values)).orderBy("line_id").collect()
    assert [r.line_id for r in out] == [0, 1, 2]
    first = out[0]
    assert (first.query_time, first.user_id, first.query_words, first.result_rank, first.click_rank) == \
        ("00:00:00", "2982199073774412", "360安全卫士", 8, 3)
    assert out[1].user_id == "0123" and out[1].query_words == "a+b"
    assert out[1][1:] == out[2][1:]


def test_ratings_both_layouts(spark):
    values = ["196::242::3::881250949", "userId\titemId\trating\ttimestamp", "196\t242\t3.5\t881250949",
              "1::2::4.5::100 ", "1::2::3", "1::2::four::100", "1::2::3..5::100", "1::2::::100", "1::2::5::100::"]
    files = [("ratings.dat",), ("ratings.tsv",), ("ratings.tsv",), ("ratings.dat",), ("ratings.dat",),
             ("ratings.dat",), ("ratings.dat",), ("ratings.dat",), ("ratings.dat",)]
    out = parse_ratings(lines(spark, values, files)).orderBy("line_id").collect()
    assert [(r.line_id, r.user_id, r.item_id, r.rating, r.ts) for r in out] == [
        (0, "196", "242", 3.0, 881250949), (2, "196", "242", 3.5, 881250949), (3, "1", "2", 4.5, 100),
        (8, "1", "2", 5.0, 100)]


def test_search_events_formats_and_field_rule(spark):
    # Recorded sample messages beside some that are malformed on purpose.
    values = ["a1e44ac71488fccd,121.76.107.140,20210621154830895,weather",
              "ba2e1b8d1ed77c96,0.1.112.106,2021-06-22 20:34:28697,football",
              "s,1.2.3.4,20211321154830895,bad month",         # impossible date: NULL time, row kept
              "s,1.2.3.4,20210621154830895,",                  # empty keyword: dropped
              "s,1.2.3.4,20210621154830895,a,b",               # inner comma: dropped
              "s,1.2.3.4,20210621154830895,a，b",              # full-width comma stays
              " s,1.2.3.4,20210621154830895,kw,\n",            # trailing comma and newline removed
              None]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                               "topic_partition int, topic_offset bigint, value string")
    out = parse_search_events(df).orderBy("topic_offset").collect()
    assert [r.topic_offset for r in out] == [0, 1, 2, 5, 6]
    assert str(out[0].event_time.replace(tzinfo=None)) in ("2021-06-21 15:48:30.895000", "2021-06-21 15:48:30.895")
    assert out[1].event_time is not None and out[1].event_time.microsecond == 697000
    assert out[2].event_time is None
    assert out[3].keyword == "a，b" and out[4].keyword == "kw"


def test_device_log_flag_orders_counters(spark):
    values = ["d1|1051,010#u1,3,7#u2,4,9", "d2|0051#u3,3,7", "d3|2051#u4,1,1", "d4|1x#u5,NA,1#u6,5,6",
              "d5|1#", "nopipe", "", "d6|1#u7,1,2#"]
    df = lines(spark, values)
    first = {r.line_id: tuple(r)[1:] for r in device_first_entry(df).collect()}
    assert first == {0: ("1", "u1", 3, 7), 1: ("0", "u3", 7, 3), 7: ("1", "u7", 1, 2)}
    entries = sorted(tuple(r) for r in device_entries(df).collect())
    assert entries == [(0, 1, "1", "u1", 3, 7), (0, 2, "1", "u2", 4, 9), (1, 1, "0", "u3", 7, 3),
                       (3, 2, "1", "u6", 5, 6), (7, 1, "1", "u7", 1, 2)]


def test_order_json_rows(spark):
    # Recorded sample orders; the third line is cut off on purpose.
    values = ['{"areaName":"北京","category":"平板电脑","id":1,"money":"1450","timestamp":"2019-05-08T01:03.00Z"}',
              '{"areaName":null,"category":"手机","id":2,"money":1450,"timestamp":"2019-05-08T01:01.00Z","x":1}',
              '{"areaName":"上海","category":"电脑","id":4,"mo',
              '[1,2]']
    out = parse_order_json(lines(spark, values)).orderBy("line_id").collect()
    assert [r.line_id for r in out] == [0, 1]
    assert out[0].money == "1450" and out[1].money == "1450" and out[1].areaName is None
    assert out[0].order_ts.minute == 3 and out[0].order_ts.second == 0 and out[1].order_ts.minute == 1


def test_activity_fields_nested_and_malformed(spark):
    # Events and URLs are made up for the test; the last line is cut off on purpose.
    values = ['{"id":"7","type":"PushEvent","actor":{"login":"a","url":"https://x/a"}}',
              '{"id":8,"type":"ForkEvent","actor":null}', '{"id":"9","type":"WatchEvent"}', '{"id":"1",']
    out = {r.line_id: (r.id, r.type, r.actor_url) for r in activity_fields(lines(spark, values)).collect()}
    assert out == {0: ("7", "PushEvent", "https://x/a"), 1: ("8", "ForkEvent", None), 2: ("9", "WatchEvent", None),
                   3: (None, None, None)}


# ---------------------------------------------------------------- generated lines against the stated rules

WS = st.sampled_from([" ", "\t", "  ", "\t ", "\r", "\x0b"])
RANK = st.sampled_from(["1", "8", "-", "x", "+3", "-2", "2147483648", "007", ""])
WORD = st.sampled_from(["[360安全卫士]", "[a+b]", "[two words]", "query", "[", "]]", "1"])


def click_rule(line):
    """The click-log rule in plain Python."""
    if line is None:
        return None
    f = re.split(r"[ \t\n\x0b\f\r]+", line.strip("".join(chr(c) for c in range(33))))
    if len(f) != 6:
        return None
    ranks = []
    for r in f[3:5]:
        if not re.fullmatch(r"[+-]?[0-9]+", r) or not -2**31 <= int(r) < 2**31:
            return None
        ranks.append(int(r))
    return (f[0], f[1], f[2].replace("[", "").replace("]", ""), ranks[0], ranks[1], f[5])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["", " ", "\t"]), WORD, WS, RANK, WS, RANK,
                          st.sampled_from(["", "\t", " \r"])), min_size=1, max_size=25))
def test_click_parser_equals_rule(spark, parts):
    values = [f"{lead}13:45:59\tu1\t{q}{w1}{r1}{w2}{r2}\tsite/x{tail}" for lead, q, w1, r1, w2, r2, tail in parts]
    got = {r.line_id: tuple(r)[1:] for r in parse_click_log(lines(spark, values)).collect()}
    want = {i: click_rule(v) for i, v in enumerate(values) if click_rule(v) is not None}
    assert got == want


NUM = st.sampled_from(["3", "4.5", ".5", "3.", "1e1", "four", "3..5", "", "n/a", "-1", "inf", "NaN"])
TS = st.sampled_from(["1546302873", "1546302873 ", "x", "", "99999999999999999999", "-5"])


def rating_rule(src, line):
    sep = "\t" if src == "ratings.tsv" else "::"
    body = line.strip("".join(chr(c) for c in range(33)))
    while body.endswith(sep):
        body = body[: -len(sep)]
    f = body.split(sep)
    if len(f) != 4:
        return None
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", f[2]):
        return None
    if not re.fullmatch(r"[+-]?[0-9]+", f[3]) or not -2**63 <= int(f[3]) < 2**63:
        return None
    return (f[0], f[1], float(f[2]), int(f[3]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["ratings.dat", "ratings.tsv"]), NUM, TS,
                          st.sampled_from(["", "::", "\t", " "])), min_size=1, max_size=25))
def test_rating_parser_equals_rule(spark, parts):
    rows = []
    for src, num, ts, tail in parts:
        sep = "\t" if src == "ratings.tsv" else "::"
        rows.append((src, sep.join(["7", "42", num, ts]) + tail))
    df = spark.createDataFrame([(i, v, s) for i, (s, v) in enumerate(rows)], "line_id bigint, value string, src_file string")
    got = {r.line_id: (r.user_id, r.item_id, r.rating, r.ts) for r in parse_ratings(df).collect()}
    want = {i: rating_rule(s, v) for i, (s, v) in enumerate(rows) if rating_rule(s, v) is not None}
    assert got == want
