"""Strict number parsing: a value either is a well-formed number of the target type or is NULL.

Spark's cast is lenient (it trims, truncates ``3.0`` to ``3``) and, with ANSI on, throws on bad
input. These helpers accept only the written forms, then ``try_cast`` for the range check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strict_int(c: Column) -> Column:
    """Decimal integer text that fits INT, else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def strict_long(c: Column) -> Column:
    """Decimal integer text that fits BIGINT, else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def decimal_number(c: Column) -> Column:
    """Finite decimal number text as DOUBLE, else NULL."""
    value = F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def without_exponent(number: Column) -> Column:
    """The text of a DOUBLE (``1.5E-7``, ``-20.0``) in plain decimal (``0.00000015``, ``-20``)."""
    sign = F.when(F.startswith(number, F.lit("-")), "-").otherwise("")
    exponent = F.regexp_extract(number, r"E(-?[0-9]+)\z", 1).try_cast("int")
    digits = F.rtrim(F.regexp_replace(number, r"^-|\.|E.*", ""), F.lit("0"))
    whole = F.rpad(digits, exponent + 1, "0")
    moved = (F.when(exponent < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits))
             .when(F.length(digits) > exponent + 1, F.concat(whole, F.lit("."), F.substring(digits, exponent + 2, F.length(digits))))
             .otherwise(whole))
    return F.when(exponent.isNull(), F.regexp_replace(number, r"\.0\z", "")).otherwise(F.concat(sign, moved))


def unsigned_digits_int(c: Column) -> Column:
    """Digits only (no sign, no spaces) as BIGINT, else NULL."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def strict_cast(c: Column, to: T.DataType) -> Column:
    """Text as type ``to``, or NULL when it is not written as a value of that type."""
    if isinstance(to, T.StringType):
        return c
    strict = {T.IntegerType: strict_int, T.LongType: strict_long, T.DoubleType: decimal_number}.get(type(to))
    return strict(c) if strict else c.try_cast(to)
