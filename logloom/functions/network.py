"""IPv4 text to a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)\z"


def ipv4_to_long(c: Column) -> Column:
    """``a.b.c.d`` with each part a decimal number 0-255 -> a*2^24 + b*2^16 + c*2^8 + d as BIGINT.

    Anything else (empty, three parts, a part over 255, letters) is NULL. BIGINT keeps addresses
    above 2^31 positive.
    """
    parts = [F.regexp_extract(c, _DOTTED, i).try_cast("int") for i in range(1, 5)]
    in_range = F.lit(True)
    for p in parts:
        in_range = in_range & p.between(0, 255)
    value = (parts[0].cast("bigint") * 16777216 + parts[1].cast("bigint") * 65536
             + parts[2].cast("bigint") * 256 + parts[3].cast("bigint"))
    return F.when(c.rlike(_DOTTED) & in_range, value)
