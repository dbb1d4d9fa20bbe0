"""Streaming word counts over the message topic.

Recent words.  Each micro-batch counts words per 20-second arrival window
(aligned to the Unix epoch) and upserts, per word, the count of the last
window it occurred in.  A word that stops occurring keeps its last count.
Counting by arrival window rather than by micro-batch makes a replay of the
topic give the same table however the stream is cut.

Running totals, sliding windows and event-time windows keep their counts in
Spark's state store (stateful aggregation in update mode); every batch
upserts the counts that changed into a table.
"""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devicewire.functions.json import allow_repeated_keys, field_text, field_value, json_kind
from devicewire.functions.text import split_words
from devicewire.functions.time import parse_stored_time, publish_day
from devicewire.operators.messages import earliest_per_key, keyed_messages, with_message
from devicewire.operators.words import last_window_counts, message_text, text_window_counts
from devicewire.schemas import DEFAULT_BUCKETS
from devicewire.sinks import seen, tables
from devicewire.sinks.topic import write_batch_once
from devicewire.sources.tables import spread
from devicewire.streaming.runner import start

log = logging.getLogger(__name__)

# How long a redelivered copy of a record is remembered in stateful queries.
DEFAULT_DEDUP_DELAY = "1 hour"


def _log_missing(field: str, rows: Iterable[Row]) -> None:
    """Log every record that lacks ``field``, where it is processed."""
    for r in rows:
        log.warning("no %s in record %s of partition %s: %s", field, r.offset, r.partition, r.value)


class RecentWordsTarget:
    """Where one field's recent counts go: its count table and missing report.

    ``buckets`` is the hash-bucket count of the table; data words are as many
    as distinct readings, so their table may need more buckets than event
    words to keep each rewrite small.
    """

    def __init__(self, field: str, table: str, report: str | None = None, buckets: int = DEFAULT_BUCKETS):
        self.field = field
        self.table = table
        self.report = report
        self.buckets = buckets


def apply_recent_batch(
    spark: SparkSession,
    records: DataFrame,
    batch_id: int,
    targets: list[RecentWordsTarget],
    *,
    window: str = "20 seconds",
    preview_rows: int = 20,
    run: str | None = None,
    memory: str | None = None,
) -> None:
    """Count one batch's words per arrival window and upsert every target.

    The batch is parsed once: the distinct records' texts of all target
    fields are cached and counted per field.  Records lacking a field (not a
    JSON object, or no such key) go to that field's report, written once per
    batch id.
    """
    allow_repeated_keys(spark)  # the batch is cached by its own session and merged in this one
    fields = [t.field for t in targets]
    parsed = with_message(spread(records).select("partition", "offset", "timestamp", "value"))
    obj = F.col("_obj")
    value = {f: field_value(obj, f) for f in fields}
    present = {f: obj.isNotNull() & value[f].isNotNull() for f in fields}
    texts = [
        F.when(json_kind(value[f]) == "string", F.try_variant_get(value[f], "$", "string")).alias(f)
        for f in fields
    ]
    flags = [present[f].alias(f"_has_{f}") for f in fields]
    missing_any = F.lit(False)
    for f in fields:
        missing_any = missing_any | ~present[f]
    narrow = parsed.select(
        "partition", "offset", "timestamp", *texts, *flags, F.when(missing_any, F.col("_text")).alias("value")
    )
    unique = narrow.dropDuplicates(["partition", "offset"])
    batch = (seen.new_records(spark, unique, memory, batch_id, positions=records) if memory else unique).persist()
    try:
        for t in targets:
            missing = batch.where(~F.col(f"_has_{t.field}")).select("partition", "offset", "value")
            new = write_batch_once(missing, t.report, batch_id, run) if t.report else True
            if preview_rows and new:
                missing.foreachPartition(partial(_log_missing, t.field))
            counts = text_window_counts(batch.where(F.col(t.field).isNotNull()), t.field, "word", window)
            last = last_window_counts(counts, "word").withColumnRenamed("last_window_start", "window_start")
            if preview_rows:
                tables.preview(last.orderBy(F.col("count").desc(), "word"), preview_rows, f"{t.field} words")
            touched = tables.merge_window_counts(spark, last, t.table, batch_id, t.buckets, run)
            log.info("recent %s words: batch %d rewrote %d bucket(s)", t.field, batch_id, touched)
        if memory:
            seen.remember(spark, batch.select("partition", "offset"), memory, batch_id)
    finally:
        batch.unpersist()


def recent_words_stream(
    spark: SparkSession,
    records: DataFrame,
    targets: list[RecentWordsTarget],
    checkpoint: str,
    *,
    interval: str | None = "20 seconds",
    window: str = "20 seconds",
    preview_rows: int = 20,
    memory: str | None = None,
) -> StreamingQuery:
    """Start the recent-words job for one or more fields of one topic read.

    Give ``memory`` (a folder) when the source may deliver a record again in a
    later batch.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_recent_batch(spark, batch, batch_id, targets, window=window, preview_rows=preview_rows, memory=memory)

    return start(records.writeStream.foreachBatch(each_batch), checkpoint, interval=interval)


def _deduplicated_on_arrival(records: DataFrame, delay: str) -> DataFrame:
    """Drop copies delivered within ``delay`` of processing time of each other.

    The watermark is on the batch's processing time, which Spark keeps for a
    replayed batch, so it only bounds how long record ids are remembered: no
    record is ever dropped as late, however out of order the source is.
    """
    seen = records.withColumn("_seen", F.current_timestamp())
    return seen.withWatermark("_seen", delay).dropDuplicatesWithinWatermark(["partition", "offset"])


def running_word_counts(records: DataFrame, field: str, *, dedup_delay: str = DEFAULT_DEDUP_DELAY) -> DataFrame:
    """Streaming ``word, count``: all-time occurrences, kept as stream state."""
    texts = message_text(_deduplicated_on_arrival(records, dedup_delay), field, deduplicate=False)
    words = texts.select(F.explode(split_words(F.col("text"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_totals_stream(
    spark: SparkSession,
    records: DataFrame,
    field: str,
    table: str,
    checkpoint: str,
    *,
    interval: str | None = "20 seconds",
    dedup_delay: str = DEFAULT_DEDUP_DELAY,
) -> StreamingQuery:
    """Start a running all-time word count of ``field``, upserted into ``table``."""
    counts = running_word_counts(records, field, dedup_delay=dedup_delay)

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        tables.replace_counts(spark, changed, table, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(each_batch)
    return start(writer, checkpoint, interval=interval)


def sliding_word_counts(
    records: DataFrame,
    field: str,
    *,
    duration: str = "60 seconds",
    slide: str = "20 seconds",
    dedup_delay: str = DEFAULT_DEDUP_DELAY,
) -> DataFrame:
    """Streaming ``window_start, word, count`` over overlapping arrival windows.

    No record is too late, however out of order the source is, so the state
    holds the words of every window.
    """
    texts = message_text(_deduplicated_on_arrival(records, dedup_delay), field, deduplicate=False)
    words = texts.select(
        "timestamp", F.explode(split_words(F.col("text"))).alias("word")
    )
    return (
        words.groupBy(F.window("timestamp", duration, slide).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), "word", "count")
    )


def window_table_stream(
    spark: SparkSession,
    counts: DataFrame,
    keys: list[str],
    table: str,
    checkpoint: str,
    *,
    interval: str | None = "20 seconds",
) -> StreamingQuery:
    """Upsert the changed rows of a windowed streaming aggregate into ``table``.

    The table is partitioned by the day of ``window_start``.
    """

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        rows = changed.withColumn("day", F.to_date("window_start"))
        tables.upsert_keyed(spark, rows, table, keys, "day")

    writer = counts.writeStream.outputMode("update").foreachBatch(each_batch)
    return start(writer, checkpoint, interval=interval)


def event_time_counts(
    records: DataFrame,
    *,
    window: str = "5 minutes",
    lateness: str = "10 minutes",
) -> DataFrame:
    """Streaming messages per event name and publish-time window.

    A message whose publish time lies more than ``lateness`` behind the
    latest publish time seen in earlier batches is too late: its window may
    already be final, so Spark drops it.  Redelivered copies are dropped
    under the same watermark.
    """
    parsed = with_message(records.select("partition", "offset", "timestamp", "value"))
    published = field_value(F.col("_obj"), "published_at")
    timed = parsed.select(
        "partition",
        "offset",
        parse_stored_time(
            F.when(json_kind(published) == "string", F.try_variant_get(published, "$", "string"))
        ).alias("published"),
        field_text(F.col("_obj"), F.col("_text"), "event").alias("event"),
    )
    watermarked = timed.where(F.col("published").isNotNull()).withWatermark("published", lateness)
    unique = watermarked.dropDuplicatesWithinWatermark(["partition", "offset"])
    return (
        unique.groupBy(F.window("published", window).alias("w"), "event")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "event",
            "messages",
        )
    )


def first_arrivals(records: DataFrame) -> DataFrame:
    """Streaming earliest message per event key, kept as stream state.

    ``min`` over a struct led by the topic position keeps the first message
    whatever the order within a batch; the state holds one row per key.
    """
    return earliest_per_key(keyed_messages(records, deduplicate=False))


def first_arrivals_stream(
    spark: SparkSession, records: DataFrame, table: str, checkpoint: str, *, interval: str | None = "5 seconds"
) -> StreamingQuery:
    """Start the first-arrival dedup job, upserting changed keys into ``table``."""
    first = first_arrivals(records)

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        rows = changed.withColumn("day", publish_day(F.col("published_at")))
        tables.upsert_keyed(spark, rows, table, ["coreid", "published_at"], "day")

    writer = first.writeStream.outputMode("update").foreachBatch(each_batch)
    return start(writer, checkpoint, interval=interval)

