"""Record extraction: raw text lines to typed rows, built only from column expressions.

Every parser keeps the source line's key and drops (never fails on) a malformed line, the way the
reports need it: a bad number is NULL (``try_cast``), a missing field is NULL (``get``), and the
field-count check decides what is kept. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.functions.json_text import json_object, last_value_counts, member_integer, member_text
from logloom.functions.numbers import decimal_number, strict_cast, strict_int, strict_long
from logloom.functions.text import split_fields, strip_trailing, trim_control
from logloom.functions.times import event_time, order_time

# Raw-line tables as stored, and the typed records the parsers return.
LOG_LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])
RATING_LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("src_file", T.StringType()),
                             T.StructField("value", T.StringType())])
CLICK_RECORD = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("query_time", T.StringType()),
    T.StructField("user_id", T.StringType()), T.StructField("query_words", T.StringType()),
    T.StructField("result_rank", T.IntegerType()), T.StructField("click_rank", T.IntegerType()),
    T.StructField("click_url", T.StringType())])
RATING_RECORD = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()), T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType())])


def computed_once(df: DataFrame, expr: Column, name: str, keep: tuple[str, ...] | list[str]) -> DataFrame:
    """Select ``keep`` plus ``expr`` as ``name``, evaluated exactly once per row.

    A plain projection would be inlined by the optimizer into any filter pushed below it, and
    filters get no common-subexpression elimination: a validity check reading five fields of a
    split line would split it five more times. A one-element ``explode`` is a boundary filters
    are not pushed through, so the split (or JSON parse) happens once.
    """
    return df.select(*keep, F.explode(F.array(expr)).alias(name))


def json_objects(lines: DataFrame, keep: tuple[str, ...] | list[str]) -> DataFrame:
    """Select ``keep`` plus ``j``: ``value`` parsed, NULL unless it is one complete JSON object. If an object
    repeats a name, its last value counts."""
    with last_value_counts(lines.sparkSession):
        return computed_once(lines, json_object(F.col("value")), "j", keep)


def parse_delimited(lines: DataFrame, pattern: str, schema: T.StructType, value_col: str = "value",
                    keep: tuple[str, ...] = ("line_id",), on_error: str = "drop") -> DataFrame:
    """Trim each line, split it on ``pattern``, keep lines with exactly ``len(schema)`` fields and
    cast field *i* to the type of schema field *i*. Separators that end a line add no fields. Lines with
    a field that does not convert are dropped (``on_error="drop"``) or fail the job (``on_error="fail"``,
    plain ANSI cast)."""
    fields = F.split(F.regexp_replace(trim_control(value_col), rf"(?:{pattern})+\z", ""), pattern)
    n = len(schema.fields)
    typed = []
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        value = raw.cast(field.dataType) if on_error == "fail" else strict_cast(raw, field.dataType)
        typed.append(value.alias(field.name))
    out = (computed_once(lines, fields, "_f", keep)
           .where(F.size("_f") == n)
           .select(*keep, *typed))
    if on_error == "drop":
        for field in schema.fields:
            out = out.where(F.col(field.name).isNotNull())
    return out


# --------------------------------------------------------------------------- click log

def click_log_fields(lines: DataFrame) -> DataFrame:
    """All lines of the click log with their six parsed fields and a ``valid`` flag.

    A line is valid when, trimmed of characters up to U+0020 and split on whitespace runs, it has
    exactly six fields and fields 4 and 5 are INT numbers. The query keeps its text but loses
    every ``[`` and ``]``. A query with a space makes seven fields, so such lines are invalid.
    """
    return (computed_once(lines, split_fields("value"), "_f", ["line_id"])
            .select("line_id",
                    F.get("_f", 0).alias("query_time"),
                    F.get("_f", 1).alias("user_id"),
                    F.translate(F.get("_f", 2), "[]", "").alias("query_words"),
                    strict_int(F.get("_f", 3)).alias("result_rank"),
                    strict_int(F.get("_f", 4)).alias("click_rank"),
                    F.get("_f", 5).alias("click_url"),
                    F.size("_f").alias("_n"))
            .withColumn("valid", (F.col("_n") == 6) & F.col("result_rank").isNotNull()
                        & F.col("click_rank").isNotNull())
            .drop("_n"))


def parse_click_log(lines: DataFrame) -> DataFrame:
    """Valid click records, typed as :data:`CLICK_RECORD`."""
    return click_log_fields(lines).where("valid").drop("valid").to(CLICK_RECORD)


def hour_of(query_time: Column | str = "query_time") -> Column:
    """Hour of day: the first two characters of ``HH:mm:ss``."""
    return F.substring(query_time, 1, 2)


def minute_of(query_time: Column | str = "query_time") -> Column:
    """Minute of the hour: characters 4 and 5 of ``HH:mm:ss``."""
    return F.substring(query_time, 4, 2)


# --------------------------------------------------------------------------- ratings

def _rating_fields(lines: DataFrame) -> DataFrame:
    """Split on ``::`` for ``ratings.dat`` and on tab for ``ratings.tsv``, after trimming and
    removing trailing separators (``a::b::`` has two fields)."""
    trimmed = trim_control("value")
    tsv = F.col("src_file") == "ratings.tsv"
    fields = F.when(tsv, F.split(strip_trailing(trimmed, "\t"), "\t")) \
        .otherwise(F.split(strip_trailing(trimmed, "::"), "::"))
    return computed_once(lines, fields, "_f", ["line_id"])


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Typed ratings from ``ratings.dat`` (``::``) and ``ratings.tsv`` (tab) lines.

    Keeps lines with four fields, a finite numeric rating and an integer time, so the TSV header and
    bad ratings go. Columns: ``line_id, user_id, item_id, rating, ts``.
    """
    f = _rating_fields(lines)
    out = f.select("line_id",
                   F.get("_f", 0).alias("user_id"),
                   F.get("_f", 1).alias("item_id"),
                   decimal_number(F.get("_f", 2)).alias("rating"),
                   strict_long(F.get("_f", 3)).alias("ts"),
                   F.size("_f").alias("_n"))
    return out.where((F.col("_n") == 4) & F.col("rating").isNotNull() & F.col("ts").isNotNull()).drop("_n") \
        .to(RATING_RECORD)


# --------------------------------------------------------------------------- search events

def search_event_fields(messages: DataFrame) -> DataFrame:
    """Split topic messages ``session,ip,datetime,keyword`` into fields; keeps every non-NULL
    message with a ``valid`` flag (exactly four fields after trimming and removing trailing commas)."""
    body = strip_trailing(trim_control("value"), ",")
    keep = [c for c in ("topic_partition", "topic_offset", "ingest_ts") if c in messages.columns]
    f = computed_once(messages.where(F.col("value").isNotNull()), F.split(body, ","), "_f", keep)
    return f.select(*keep,
                    F.get("_f", 0).alias("session_id"),
                    F.get("_f", 1).alias("ip"),
                    F.get("_f", 2).alias("datetime"),
                    F.get("_f", 3).alias("keyword"),
                    (F.size("_f") == 4).alias("valid"))


def parse_search_events(messages: DataFrame) -> DataFrame:
    """Well-formed search events with their UTC ``event_time`` (NULL when unparseable; the row stays)."""
    return (search_event_fields(messages).where("valid").drop("valid")
            .withColumn("event_time", event_time(F.col("datetime"))))


# --------------------------------------------------------------------------- device log

def _device_parts(lines: DataFrame) -> DataFrame:
    """``<device>|<flag>...#<url>,<a>,<b>#...`` -> id_type and the list of ``#`` pieces after the first."""
    second = F.get(F.split("value", r"\|"), 1)
    pieces = F.split(F.regexp_replace(second, r"#+\z", ""), "#")
    return (computed_once(lines, pieces, "_p", ["line_id"])
            .where(F.col("_p").isNotNull() & (F.length(F.get("_p", 0)) > 0))
            .select("line_id", F.substring(F.get("_p", 0), 1, 1).alias("id_type"),
                    F.slice("_p", 2, F.greatest(F.size("_p") - 1, F.lit(0))).alias("entries"))
            .where(F.col("id_type").isin("0", "1")))


def _entry_columns(e: Column, id_type: Column) -> list[Column]:
    """Columns of one ``url,a,b`` entry already split on commas; ``_ok`` marks a good entry."""
    c1 = F.when(F.get(e, 1).rlike(r"^[0-9]+\z"), F.get(e, 1).try_cast("int"))
    c2 = F.when(F.get(e, 2).rlike(r"^[0-9]+\z"), F.get(e, 2).try_cast("int"))
    ok = (F.size(e) == 3) & c1.isNotNull() & c2.isNotNull()
    return [F.get(e, 0).alias("url_id"),
            F.when(id_type == "1", c1).otherwise(c2).alias("count_a"),
            F.when(id_type == "1", c2).otherwise(c1).alias("count_b"),
            F.coalesce(ok, F.lit(False)).alias("_ok")]


def device_first_entry(lines: DataFrame) -> DataFrame:
    """Flag and first URL entry of each device record; flag ``1`` keeps the counter order, ``0``
    swaps it. Lines without a well-formed first entry are dropped."""
    parts = computed_once(_device_parts(lines), F.split(F.get("entries", 0), ","), "_e", ["line_id", "id_type"])
    return (parts.select("line_id", "id_type", *_entry_columns(F.col("_e"), F.col("id_type")))
            .where("_ok").drop("_ok"))


def device_entries(lines: DataFrame) -> DataFrame:
    """Every URL entry of each device record as its own row, with ``entry_no`` from 1. A bad entry
    is skipped alone; a line with a bad flag is dropped whole."""
    exploded = _device_parts(lines).select("line_id", "id_type", F.posexplode("entries").alias("_pos", "_entry"))
    split = computed_once(exploded, F.split("_entry", ","), "_e", ["line_id", "_pos", "id_type"])
    return (split.select("line_id", (F.col("_pos") + 1).cast("int").alias("entry_no"), "id_type",
                         *_entry_columns(F.col("_e"), F.col("id_type")))
            .where("_ok").drop("_ok"))


# --------------------------------------------------------------------------- JSON lines

def order_fields(lines: DataFrame) -> DataFrame:
    """Shop orders as :func:`parse_order_json` returns them, plus ``amount``: money as BIGINT when it is
    a JSON number or a string of digits."""
    order = F.col("j")
    return (json_objects(lines, ["line_id"])
            .where(order.isNotNull())
            .select("line_id",
                    strict_long(member_text(order, "$.id")).alias("id"),
                    *[member_text(order, f"$.{c}").alias(c) for c in ("areaName", "category", "money", "timestamp")],
                    member_integer(order, "$.money").alias("amount"))
            .withColumn("order_ts", order_time(F.col("timestamp"))))


def parse_order_json(lines: DataFrame) -> DataFrame:
    """Shop orders from JSON Lines: ``line_id, id, areaName, category, money, timestamp, order_ts``.

    Lines that are not one complete JSON object are dropped; ``id`` is BIGINT (NULL when it is not
    an integer); ``money`` is text, a JSON number in decimal without exponent."""
    return order_fields(lines).drop("amount")


def activity_fields(lines: DataFrame) -> DataFrame:
    """``line_id, id, type, actor_url, actor_login`` from activity JSON lines, one row per line;
    all NULL for a line that is not one complete JSON object."""
    event = F.col("j")
    members = {"id": "$.id", "type": "$.type", "actor_url": "$.actor.url", "actor_login": "$.actor.login"}
    return (json_objects(lines, ["line_id"])
            .select("line_id", *[member_text(event, path).alias(name) for name, path in members.items()]))
