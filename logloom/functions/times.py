"""Timestamps written without a zone, read as UTC independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _utc(year: Column, month: Column, day: Column, hour: Column, minute: Column, seconds: Column) -> Column:
    return F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC"))


def event_time(c: Column) -> Column:
    """Search-event time: ``yyyyMMddHHmmssSSS`` or ``yyyy-MM-dd HH:mm:ss`` directly followed by
    three millisecond digits. Anything else, or an impossible date or time (a second 60 too), is NULL."""
    compact = c.rlike(r"^[0-9]{12}[0-5][0-9]{4}\z")
    dashed = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]{4}\z")

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    def seconds(start: int) -> Column:
        whole = F.substring(c, start, 2).cast("decimal(8,3)")
        millis = F.substring(c, start + 2, 3).cast("decimal(8,3)") / F.lit(1000)
        return (whole + millis).cast("decimal(8,3)")

    return (
        F.when(compact, _utc(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), seconds(13)))
        .when(dashed, _utc(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds(18)))
    )


def order_time(c: Column) -> Column:
    """Order time written ``yyyy-MM-dd'T'HH:mm.ss'Z'`` (minutes, a dot, seconds), UTC; else NULL."""
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\.[0-5][0-9]Z\z")

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    return F.when(ok, _utc(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                           F.substring(c, 18, 2).cast("decimal(8,3)")))


def epoch_millis_text(c: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format epoch milliseconds with a date pattern, in UTC. Times outside the years 1 to 9999 are NULL."""
    known = F.when(c.between(-62_135_596_800_000, 253_402_300_799_999), c)
    return F.date_format(F.to_utc_timestamp(F.timestamp_millis(known), F.current_timezone()), pattern)
