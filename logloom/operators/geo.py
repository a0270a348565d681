"""Region enrichment: attach the IPv4 range that holds an address, as an equi-join.

A bare ``between`` join has no equality to hash on and plans as a nested loop. Instead, every
range is listed under each /16 prefix (top 16 bits) it overlaps, and an address joins on its own
prefix plus the bounds check. Because ranges never overlap, the listed table has at most
``ranges + 65,536`` rows whatever the range sizes, which bounds its size by the range table and
lets it be broadcast when that is small; larger tables fall back to a shuffle join on the prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def region_ranges(ranges: DataFrame) -> DataFrame:
    """``ip_start, ip_end, region`` -> ``ip_start, ip_end, province, city`` (fields 3 and 4 of the
    ``country|area|province|city|isp`` text, kept as written)."""
    parts = F.split("region", r"\|")
    return ranges.select("ip_start", "ip_end",
                         F.get(parts, 2).alias("province"), F.get(parts, 3).alias("city"))


def listed_by_prefix(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 prefix it overlaps)."""
    return ranges.withColumn(
        "_prefix", F.explode(F.sequence(F.shiftright("ip_start", 16), F.shiftright("ip_end", 16))))


def enrich_ip_region(events: DataFrame, ranges: DataFrame, ip_num_col: str = "ip_num",
                     broadcast: bool = False) -> DataFrame:
    """Left-join each event to the range holding ``ip_num_col``; adds every non-bound column of
    ``ranges`` (NULL when no range matches or the address is NULL). Events are never dropped.

    Spark broadcasts the ranges if it estimates them small; ``broadcast=True`` asks for it in any case.
    """
    extra = [c for c in ranges.columns if c not in ("ip_start", "ip_end")]
    listed = listed_by_prefix(ranges).select(
        F.col("_prefix"), F.col("ip_start").alias("_lo"), F.col("ip_end").alias("_hi"), *extra)
    if broadcast:
        listed = F.broadcast(listed)
    ip = F.col(ip_num_col)
    cond = (F.shiftright(ip, 16) == listed["_prefix"]) & (ip >= listed["_lo"]) & (ip <= listed["_hi"])
    return events.join(listed, cond, "left").drop("_prefix", "_lo", "_hi")
