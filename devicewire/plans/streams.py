"""Streaming queries, run over a stored topic dump until it is consumed.

Each query seeds its tables in a fresh folder under the session's shared
work folder, runs its streaming job to the end of the available input and
returns the table the job produced.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicewire.operators.words import word_count
from devicewire.plans.tables import prior_counts
from devicewire.schemas import DEFAULT_BUCKETS, EVENT_COLUMNS, TOPIC_RECORDS
from devicewire.session import new_run_dir, use_utc
from devicewire.sinks import tables
from devicewire.sinks.layout import write_partitioned
from devicewire.sinks.topic import write_file_topic
from devicewire.sources import read_sse_captures, read_stored_events, read_topic, read_topic_stream, read_word_count_state
from devicewire.sources.topic import DEFAULT_EVENTS_PER_BATCH, read_feed_table_stream, read_topic_table_stream
from devicewire.streaming import ingest, word_counts
from devicewire.streaming.backfill import backfill
from devicewire.streaming.feed import normalize_stream, paced_intake
from devicewire.streaming.system import System

# Default cap on topic records taken per ingest batch.
DEFAULT_RECORDS_PER_BATCH = 1000


def _ingest_into_seeded_table(spark: SparkSession, data_dir: str, job: str, buckets: int = 1) -> tuple[str, str]:
    """A run folder and its event table, with each day in ``buckets`` parts: one is enough for small days."""
    run = new_run_dir(spark, job)
    table = f"{run}/event_table"
    tables.seed_event_table(read_stored_events(spark, data_dir), table, buckets)
    return run, table


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table after the streaming ingest has applied every message."""
    run, table = _ingest_into_seeded_table(spark, data_dir, "ingest_events")
    query = ingest.ingest_stream(
        spark, read_topic_table_stream(spark, data_dir), table, f"{run}/checkpoint", interval=None, preview_rows=0
    )
    query.awaitTermination()
    return tables.read_event_table(spark, table)


def stream_restart_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest stopped after its first batch and restarted from its checkpoint.

    The topic is published in two parts.  The first run consumes the first
    part and stops; that batch is then applied once more, as after a crash
    before its commit; the second run restarts from the checkpoint and
    consumes the rest.
    """
    run, table = _ingest_into_seeded_table(spark, data_dir, "stream_restart_ingest")
    topic, checkpoint = f"{run}/topic", f"{run}/checkpoint"
    records = read_topic(spark, data_dir)
    cut = records.select(F.percentile_approx("offset", 0.5).alias("cut")).first()["cut"]
    first = records.where(F.col("offset") <= cut)
    write_file_topic(first, topic)
    ingest.ingest_stream(spark, read_topic_stream(spark, topic), table, checkpoint, interval=None, preview_rows=0).awaitTermination()
    ingest.apply_batch(spark, first, table, preview_rows=0)
    write_file_topic(records.where(F.col("offset") > cut), topic)
    ingest.ingest_stream(spark, read_topic_stream(spark, topic), table, checkpoint, interval=None, preview_rows=0).awaitTermination()
    return tables.read_event_table(spark, table)


def _capped_ingest(spark: SparkSession, data_dir: str, job: str) -> str:
    """Run the ingest with at most 1,000 topic records per batch; returns the event table.

    The topic is published in files of at most 1,000 records and the stream
    takes one file per batch.  Batches are appended, so their time does not
    grow with the table, and folded in at the end.
    """
    run, table = _ingest_into_seeded_table(spark, data_dir, job)
    topic = f"{run}/topic"
    write_file_topic(read_topic(spark, data_dir), topic, records_per_file=DEFAULT_RECORDS_PER_BATCH)
    stream = read_topic_stream(spark, topic, max_files_per_batch=1)
    ingest.ingest_stream(
        spark, stream, table, f"{run}/checkpoint", interval=None, preview_rows=0, append=True
    ).awaitTermination()
    tables.fold_appended(spark, table)
    return table


def rate_limited_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table after an ingest capped at 1,000 topic records per batch.

    Capping intake keeps every batch within its interval however far behind
    the job is; the final table equals the uncapped ingest's.
    """
    return tables.read_event_table(spark, _capped_ingest(spark, data_dir, "rate_limited_ingest"))


def rate_limited_ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch of the capped ingest: the records it took and the number of days it updated."""
    return tables.appended_batches(spark, _capped_ingest(spark, data_dir, "rate_limited_ingest_batches"))


def feed_to_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed to event table: normalize, publish, then ingest, both streamed."""
    use_utc(spark)
    run, table = _ingest_into_seeded_table(spark, data_dir, "feed_to_event_table")
    topic = f"{run}/topic"
    normalize_stream(
        spark,
        read_feed_table_stream(spark, data_dir),
        f"{run}/normalize_checkpoint",
        topic=topic,
        quarantine=f"{run}/quarantine",
    ).awaitTermination()
    ingest.ingest_stream(
        spark, read_topic_stream(spark, topic), table, f"{run}/ingest_checkpoint", interval=None, preview_rows=0
    ).awaitTermination()
    return tables.read_event_table(spark, table)


def event_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the ingest of the topic inserts into the event table and updates there.

    Applied to the table as it stood before, these rows give the table after.
    """
    run, table = _ingest_into_seeded_table(spark, data_dir, "event_table_changes")
    changes = f"{run}/changes"
    ingest.ingest_stream(
        spark, read_topic_table_stream(spark, data_dir), table, f"{run}/checkpoint", interval=None, preview_rows=0, changes=changes
    ).awaitTermination()
    return tables.net_changes(spark, changes)


def ingest_by_day_and_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table after the ingest, with the part of each row and whether the ingest rewrote it."""
    run, table = _ingest_into_seeded_table(spark, data_dir, "ingest_by_day_and_bucket", DEFAULT_BUCKETS)
    parts = f"{run}/parts"
    ingest.ingest_stream(
        spark, read_topic_table_stream(spark, data_dir), table, f"{run}/checkpoint", interval=None, preview_rows=0, parts=parts
    ).awaitTermination()
    rewritten = spark.read.parquet(parts).selectExpr("day of_day", "bucket of_bucket", "true rewritten").distinct()
    here = F.col("day").eqNullSafe(F.col("of_day")) & (F.col("bucket") == F.col("of_bucket"))
    return tables.read_event_store(spark, table).join(rewritten, here, "left").select(
        *EVENT_COLUMNS, "day", "bucket", F.coalesce("rewritten", F.lit(False)).alias("rewritten")
    )


def backfill_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table with the events of captured text that it lacked; stored rows stay as they are."""
    use_utc(spark)
    run, table = _ingest_into_seeded_table(spark, data_dir, "backfill_event_table")
    backfill(spark, read_sse_captures(spark, data_dir), table, f"{run}/quarantine")
    return tables.read_event_table(spark, table)


def paced_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each published batch of 1,000 accepted events took from the feed."""
    use_utc(spark)
    run = new_run_dir(spark, "paced_feed_publish")
    normalize_stream(
        spark, read_feed_table_stream(spark, data_dir), f"{run}/checkpoint", topic=f"{run}/topic",
        per_file=DEFAULT_EVENTS_PER_BATCH, paced_log=f"{run}/intake",
    ).awaitTermination()
    return paced_intake(spark, f"{run}/intake")


def feed_to_count_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four word-count tables after the whole system has taken in the feed."""
    use_utc(spark)
    run, table = _ingest_into_seeded_table(spark, data_dir, "feed_to_count_tables", DEFAULT_BUCKETS)
    state = read_word_count_state(spark, data_dir)
    system = System(run, event_table=table)
    for name, path in system.count_tables.items():
        tables.seed_count_table(prior_counts(state, name, "word"), path)
    system.take_in(spark, read_feed_table_stream(spark, data_dir), preview_rows=0)
    parts = [
        tables.read_counts(spark, path).select(F.lit(name).alias("counts_table"), "word", "count")
        for name, path in system.count_tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _recent_words(spark: SparkSession, data_dir: str, job: str, fields: dict[str, str]) -> dict[str, str]:
    """Run the recent-words job for ``fields`` (field -> count table name)."""
    run = new_run_dir(spark, job)
    state = read_word_count_state(spark, data_dir)
    targets = []
    for field, name in fields.items():
        path = f"{run}/{name}"
        tables.seed_count_table(prior_counts(state, name, "word"), path)
        targets.append(word_counts.RecentWordsTarget(field, path, f"{run}/missing_{field}"))
    word_counts.recent_words_stream(
        spark, read_topic_table_stream(spark, data_dir), targets, f"{run}/checkpoint", interval=None, preview_rows=0
    ).awaitTermination()
    return {name: f"{run}/{name}" for name in fields.values()}


def recent_event_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent event-words table after every 20-second batch was upserted."""
    paths = _recent_words(spark, data_dir, "recent_event_words", {"event": "recent_event_words"})
    return tables.read_counts(spark, paths["recent_event_words"], "event_word")


def recent_data_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent data-words table after every 20-second batch was upserted."""
    paths = _recent_words(spark, data_dir, "recent_data_words", {"data": "recent_data_words"})
    return tables.read_counts(spark, paths["recent_data_words"], "data_word")


def recent_words_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both recent-words tables maintained from one read of the topic."""
    names = {"event": "recent_event_words", "data": "recent_data_words"}
    paths = _recent_words(spark, data_dir, "recent_words_both", names)
    parts = [
        tables.read_counts(spark, paths[name]).select(F.lit(name).alias("counts_table"), "word", "count")
        for name in names.values()
    ]
    return parts[0].unionByName(parts[1])


def stale_recent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent event words with the window their count comes from (null: prior)."""
    paths = _recent_words(spark, data_dir, "stale_recent_words", {"event": "recent_event_words"})
    store = tables.read_count_store(spark, paths["recent_event_words"])
    return store.select(F.col("word").alias("event_word"), "count", "last_window_start")


def streamed_total_event_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running all-time event-word counts kept as stream state."""
    run = new_run_dir(spark, "streamed_total_event_words")
    table = f"{run}/counts"
    empty = spark.createDataFrame([], "word string, count bigint")
    tables.seed_count_table(empty, table)
    word_counts.running_totals_stream(
        spark, read_topic_table_stream(spark, data_dir), "event", table, f"{run}/checkpoint", interval=None
    ).awaitTermination()
    return tables.read_counts(spark, table, "event_word")


def streaming_first_arrival_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first message of every event key, kept as stream state."""
    run = new_run_dir(spark, "streaming_first_arrival_dedup")
    table = f"{run}/first"
    word_counts.first_arrivals_stream(
        spark, read_topic_table_stream(spark, data_dir), table, f"{run}/checkpoint", interval=None
    ).awaitTermination()
    first = spark.read.parquet(table)
    return first.select("partition", "offset", "coreid", "published_at", "data", "event", "ttl")


def sliding_event_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-word counts over one-minute arrival windows every 20 seconds."""
    run = new_run_dir(spark, "sliding_event_words")
    table = f"{run}/windows"
    counts = word_counts.sliding_word_counts(read_topic_table_stream(spark, data_dir), "event")
    word_counts.window_table_stream(
        spark, counts, ["window_start", "word"], table, f"{run}/checkpoint", interval=None
    ).awaitTermination()
    return spark.read.parquet(table).select("window_start", F.col("word").alias("event_word"), "count")


def event_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per event name and 5-minute publish-time window, late ones dropped.

    The topic is replayed one arrival day at a time, as a job catching up
    once a day would read it: each day is published to a file topic and the
    stream resumes from its checkpoint, so the watermark (latest publish
    time seen, less 10 minutes) carries over and drops messages that arrive
    after their window was final.  Arrival days are a calendar's worth of
    values, so only they reach the driver.
    """
    use_utc(spark)
    run = new_run_dir(spark, "event_time_window_counts")
    topic, table = f"{run}/topic", f"{run}/windows"
    # One pass over the topic splits it by day; each step then reads its own part.
    write_partitioned(read_topic(spark, data_dir).withColumn("day", F.to_date("timestamp")), f"{run}/by_day", "day")
    by_day = spark.read.parquet(f"{run}/by_day")
    for day in sorted(r[0] for r in by_day.select("day").distinct().collect()):
        write_file_topic(by_day.where(F.col("day") == F.lit(day)).select(*TOPIC_RECORDS.fieldNames()), topic)
        counts = word_counts.event_time_counts(read_topic_stream(spark, topic))
        word_counts.window_table_stream(
            spark, counts, ["window_start", "event"], table, f"{run}/checkpoint", interval=None
        ).awaitTermination()
    return spark.read.parquet(table).select("window_start", "window_end", "event", "messages")


def refresh_totals_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, then recount both all-time word tables from the result."""
    run, table = _ingest_into_seeded_table(spark, data_dir, "refresh_totals_after_ingest")
    ingest.ingest_stream(
        spark, read_topic_table_stream(spark, data_dir), table, f"{run}/checkpoint", interval=None, preview_rows=0
    ).awaitTermination()
    events = tables.read_event_table(spark, table).select(*EVENT_COLUMNS)
    state = read_word_count_state(spark, data_dir)
    parts = []
    for name, field in (("total_event_words", "event"), ("total_data_words", "data")):
        path = f"{run}/{name}"
        tables.seed_count_table(prior_counts(state, name, "word"), path)
        tables.replace_counts(spark, word_count(events, field, "word"), path, batch_id=0)
        parts.append(tables.read_counts(spark, path).select(F.lit(name).alias("counts_table"), "word", "count"))
    return parts[0].unionByName(parts[1])
