"""Range enrichment by IPv4 address: boundaries, malformed input and the join's plan.

All addresses and region names are made up for the test.
"""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.functions.network import ipv4_to_long
from logloom.operators.geo import enrich_ip_region, region_ranges

# 121.76.0.0 to 121.77.255.255
LO, HI = 2035023872, 2035154943


def ranges(spark):
    return region_ranges(spark.createDataFrame(
        [(LO, HI, "中国|0|province A|city A|isp"), (HI + 2, HI + 2, "0|0|one|0|0"),
         (3_000_000_000, 3_000_100_000, "0|0|high|city H|0")], "ip_start bigint, ip_end bigint, region string"))


def to_ip(n):
    return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))


def test_ipv4_parsing(spark):
    df = spark.createDataFrame([("121.76.107.140",), ("255.255.255.255",), ("1.2.3",), ("1.2.3.256",), ("",),
                                (None,), ("a.b.c.d",), ("01.2.3.4",)], "ip string")
    got = [r[0] for r in df.select(ipv4_to_long(F.col("ip"))).collect()]
    assert got == [2035051404, 4294967295, None, None, None, None, None, 16909060]


def test_boundaries_and_unmatched(spark):
    ips = [LO, HI, LO - 1, HI + 1, HI + 2, HI + 3, 3_000_000_000, 3_000_100_000]
    events = spark.createDataFrame([(i, to_ip(n)) for i, n in enumerate(ips)] + [(99, "bad")], "k int, ip string")
    out = enrich_ip_region(events.withColumn("ip_num", ipv4_to_long(F.col("ip"))), ranges(spark))
    got = {r.k: r.province for r in out.collect()}
    assert got == {0: "province A", 1: "province A", 2: None, 3: None, 4: "one", 5: None, 6: "high", 7: "high",
                   99: None}


def test_range_join_is_an_equi_join(spark):
    events = spark.createDataFrame([(1, 5)], "k int, ip_num bigint")
    plan = lambda **how: enrich_ip_region(events, ranges(spark), **how)._jdf.queryExecution().executedPlan().toString()
    for text, join in ((plan(), "SortMergeJoin"), (plan(broadcast=True), "BroadcastHashJoin")):
        assert join in text and "NestedLoop" not in text and "Cartesian" not in text


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 2**32 - 1).map(to_ip),
                          st.text(alphabet="0123456789.", max_size=16)), min_size=1, max_size=30))
def test_ipv4_parsing_equals_python(spark, texts):
    import ipaddress

    def expected(t):
        parts = t.split(".")
        if len(parts) != 4 or not all(p.isdigit() and int(p) <= 255 for p in parts):
            return None
        return int(ipaddress.IPv4Address(".".join(str(int(p)) for p in parts)))

    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    assert [r[0] for r in df.select(ipv4_to_long(F.col("ip"))).collect()] == [expected(t) for t in texts]
