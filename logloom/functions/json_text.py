"""Members of JSON objects held as text: one object per value, numbers in plain decimal."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from logloom.functions.numbers import without_exponent

_REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def last_value_counts(spark: SparkSession) -> Iterator[None]:
    """Within this block, selecting :func:`json_object` accepts objects that repeat a name and takes the last
    value. Spark fixes that choice when a column is selected; the session's own setting comes back afterwards."""
    before = spark.conf.get(_REPEATED_NAMES, None)
    spark.conf.set(_REPEATED_NAMES, "true")
    try:
        yield
    finally:
        spark.conf.unset(_REPEATED_NAMES) if before is None else spark.conf.set(_REPEATED_NAMES, before)


def json_object(value: Column) -> Column:
    """``value`` as VARIANT when it is exactly one JSON object, else NULL.

    Parsed inside brackets, so that text after the object or a second object makes it NULL; a plain
    parse would take the first object and ignore the rest. An object that repeats a name is NULL too,
    unless the column is selected within :func:`last_value_counts`."""
    inside = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    alone = F.try_variant_get(inside, "$[1]", "variant").isNull()
    return F.when(value.rlike(r"^\s*\{") & alone, F.try_variant_get(inside, "$[0]", "variant"))


def member_kind(parsed: Column, path: str) -> Column:
    """Type of a member: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``VOID`` for null, ..."""
    return F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))


def member_text(parsed: Column, path: str) -> Column:
    """A member as text: strings unchanged, numbers in decimal without exponent, NULL when missing or null."""
    text = F.try_variant_get(parsed, path, "string")
    # only numbers written with an exponent, or longer than 38 digits, are held as DOUBLE
    return F.when(member_kind(parsed, path) == "DOUBLE", without_exponent(text)).otherwise(text)


def member_integer(parsed: Column, path: str) -> Column:
    """A JSON number without its fraction, or a string of decimal digits, as BIGINT; else NULL."""
    text = F.try_variant_get(parsed, path, "string")
    kind = member_kind(parsed, path)
    return (F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(parsed, path, "bigint"))
            .when((kind == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")))
