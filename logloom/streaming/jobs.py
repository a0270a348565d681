"""Streaming jobs over search events and text lines.

Sinks write through ``foreachBatch`` into one folder per micro-batch named ``batch_id=N``: a
retried batch overwrites its own folder, an empty batch writes nothing, and the checkpoint
records which batches are committed, so output is exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.network import ipv4_to_long
from logloom.functions.text import tokens
from logloom.operators.geo import enrich_ip_region, region_ranges
from logloom.operators.records import parse_search_events
from logloom.sources.jdbc import append_batch
from logloom.sources.paths import list_subfolders

BatchFn = Callable[[DataFrame, int], None]


def run(writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query with its checkpoint. ``trigger`` defaults to processing everything available
    and stopping (``{"availableNow": True}``); pass ``{"processingTime": "5 seconds"}`` to run
    continuously on a fixed interval."""
    trigger = trigger or {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_to_end(writer, checkpoint: str) -> None:
    """Process all available input, then stop; errors in the query are raised here."""
    query = run(writer, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_folder_writer(out_path: str, fmt: str = "json") -> BatchFn:
    """foreachBatch function: write each non-empty batch to ``out_path/batch_id=N`` (overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # The emptiness check and the write read the same computed batch.
        batch.persist()
        try:
            if not batch.isEmpty():
                batch.write.mode("overwrite").format(fmt).save(f"{out_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def database_writer(url: str, table: str, stream: str, properties: dict[str, str] | None = None) -> BatchFn:
    """foreachBatch function: append each non-empty batch to a database table, once even if the batch is
    repeated. ``stream`` names the query; a query with a new checkpoint needs a new name."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                append_batch(batch.sparkSession, batch, url, table, stream, batch_id, properties)
        finally:
            batch.unpersist()

    return write


def written_batches(spark: SparkSession, out_path: str) -> list[int]:
    """Numbers of the completely written batch folders under ``out_path``; none if it doesn't exist."""
    return sorted(int(name.split("=", 1)[1]) for name, done in list_subfolders(spark, out_path) if name.startswith("batch_id=") and done)


def read_batches(spark: SparkSession, out_path: str, schema: str, fmt: str = "json") -> DataFrame:
    """All rows of all batch folders with their ``batch_id``; an empty table if nothing was written yet."""
    whole = f"{schema}, batch_id bigint"
    if not written_batches(spark, out_path):
        return spark.createDataFrame([], whole)
    return spark.read.schema(whole).format(fmt).load(out_path)


def read_latest_values(spark: SparkSession, out_path: str, schema: str, keys: list[str], fmt: str = "json") -> DataFrame:
    """The newest row of every key, from a query in ``update`` mode, whose batches hold changed keys only."""
    rows = read_batches(spark, out_path, schema, fmt)
    names = [c for c in rows.columns if c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in names if c not in keys]), "batch_id").alias("row"))
    return latest.select(*keys, "row.*").select(*names)


# --------------------------------------------------------------------------- per-batch word count

def interval_word_counts(lines: DataFrame, time_col: str, interval: str = "5 seconds",
                         value_col: str = "value") -> DataFrame:
    """Word counts per fixed ``interval`` of ``time_col`` (aligned to the epoch), each interval
    counted alone: ``batch_start, batch_end, word, n``. Works on a batch DataFrame, so it runs
    inside ``foreachBatch`` on one micro-batch at a time."""
    w = F.window(time_col, interval)
    return (lines.select(w.alias("_w"), F.explode(tokens(value_col)).alias("word"))
            .groupBy(F.col("_w.start").alias("batch_start"), F.col("_w.end").alias("batch_end"), "word")
            .agg(F.count("*").alias("n")))


def interval_count_lines(counts: DataFrame) -> DataFrame:
    """Interval counts as text lines: start and end in epoch microseconds, word and count, between tabs
    (a word holds no tab)."""
    return counts.select(F.concat_ws("\t", F.unix_micros("batch_start"), F.unix_micros("batch_end"), "word", "n").alias("value"))


def start_batch_word_count(lines: DataFrame, checkpoint: str, time_col: str, interval: str = "5 seconds",
                           sink: BatchFn | None = None, out_path: str | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Count the words of each micro-batch alone (nothing accumulates across batches) and hand the
    non-empty results to ``sink`` (default: a text folder per batch under ``out_path``, see
    :func:`interval_count_lines`)."""
    if sink is None:
        if out_path is None:
            raise ValueError("give a sink or an out_path")
        write = batch_folder_writer(out_path, "text")

        def sink(counts: DataFrame, batch_id: int) -> None:
            write(interval_count_lines(counts), batch_id)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sink(interval_word_counts(batch, time_col, interval), batch_id)

    return run(lines.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def print_batch(batch: DataFrame, batch_id: int, n: int = 20) -> None:
    """A console sink for trials: prints a batch's first rows."""
    print(f"-------- batch {batch_id}")
    batch.show(n, truncate=False)


def read_interval_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Sum the per-batch outputs into one row per (interval, word). An interval whose lines were
    split across two micro-batches is added up here."""
    field = F.split("value", "\t")
    parts = read_batches(spark, out_path, "value string", "text").select(
        F.timestamp_micros(field[0].cast("bigint")).alias("batch_start"), F.timestamp_micros(field[1].cast("bigint")).alias("batch_end"),
        field[2].alias("word"), field[3].cast("bigint").alias("n"))
    return parts.groupBy("batch_start", "batch_end", "word").agg(F.sum("n").cast("bigint").alias("n"))


# --------------------------------------------------------------------------- keyword state

def valid_events(messages: DataFrame) -> DataFrame:
    """Well-formed search events (see :func:`logloom.operators.records.parse_search_events`)."""
    return parse_search_events(messages)


def running_keyword_totals(messages: DataFrame) -> DataFrame:
    """Count per keyword since the start (a streaming aggregation kept in checkpointed state)."""
    return valid_events(messages).groupBy("keyword").agg(F.count("*").alias("total"))


def start_running_totals(messages: DataFrame, checkpoint: str, out_path: str, output_mode: str = "complete",
                         trigger: dict | None = None) -> StreamingQuery:
    """Running totals; ``complete`` emits every keyword each batch (the state holds one row per
    keyword and never expires). For very many keywords prefer ``update``, which emits only
    changed keys."""
    writer = running_keyword_totals(messages).writeStream.outputMode(output_mode) \
        .foreachBatch(batch_folder_writer(out_path))
    return run(writer, checkpoint, trigger)


def read_latest_batch(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """The output of the newest committed batch folder (the latest complete result); only that
    folder is read, however many batches came before."""
    batches = written_batches(spark, out_path)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(f"{out_path}/batch_id={max(batches)}")


def keyword_window_counts(messages: DataFrame, size: str = "4 seconds", slide: str = "2 seconds",
                          watermark: str | None = None) -> DataFrame:
    """Keyword counts per sliding event-time window (``window_start, window_end, keyword, n``).
    Events without an event time are left out. With ``watermark``, state for windows older than
    the watermark is dropped and late events are ignored."""
    events = valid_events(messages).where(F.col("event_time").isNotNull())
    if watermark:
        events = events.withWatermark("event_time", watermark)
    w = F.window("event_time", size, slide)
    return (events.groupBy(w.alias("_w"), "keyword").agg(F.count("*").alias("n"))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "keyword", "n"))


def start_window_counts(messages: DataFrame, checkpoint: str, out_path: str, size: str = "4 seconds",
                        slide: str = "2 seconds", watermark: str | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Without a watermark, each batch writes the windows that it changed and no row is dropped as late
    (:func:`read_latest_values` gives the current counts). With one, each window is written once, after the
    watermark has passed it."""
    counts = keyword_window_counts(messages, size, slide, watermark)
    mode = "append" if watermark else "update"
    writer = counts.writeStream.outputMode(mode).foreachBatch(batch_folder_writer(out_path))
    return run(writer, checkpoint, trigger)


WINDOW_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, keyword string, n bigint"


def read_appended(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """All rows emitted by an append-mode query (the ``batch_id`` folder column left out)."""
    return read_batches(spark, out_path, schema).drop("batch_id")


# --------------------------------------------------------------------------- word count over merged streams

def merged_word_count(*streams: DataFrame) -> DataFrame:
    """Running word count over streams of one schema merged into one."""
    from logloom.streaming.sources import stream_union

    merged = stream_union(*[s.select("value") for s in streams])
    return merged.select(F.explode(tokens("value")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


# --------------------------------------------------------------------------- region ETL

def region_lines(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Well-formed messages as ``session,ip,datetime,keyword,province,city`` lines in the column ``value``
    (empty text when the address matches no range; a space for each line break). The static range table goes through the checked
    broadcast of :func:`logloom.operators.geo.enrich_ip_region`, so each task builds the lookup
    once for all its rows."""
    events = (valid_events(messages).select("session_id", "ip", "datetime", "keyword")
              .withColumn("_ip", ipv4_to_long(F.col("ip"))))
    joined = enrich_ip_region(events, region_ranges(ranges), ip_num_col="_ip")
    line = F.concat_ws(",", "session_id", "ip", "datetime", "keyword",
                       F.coalesce("province", F.lit("")), F.coalesce("city", F.lit("")))
    return joined.select(F.translate(line, "\r\n", "  ").alias("value"))


def start_region_etl(messages: DataFrame, ranges: DataFrame, checkpoint: str, out_path: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write each non-empty batch of region lines to its own text folder."""
    writer = region_lines(messages, ranges).writeStream.foreachBatch(batch_folder_writer(out_path, "text"))
    return run(writer, checkpoint, trigger)
