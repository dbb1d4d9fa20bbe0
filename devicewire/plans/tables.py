"""Queries over the stored event table and the word-count tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicewire.functions.time import parse_stored_time, publish_day
from devicewire.operators import devices, readings, sketches, words
from devicewire.operators.messages import encode
from devicewire.operators.upsert import upsert_counts
from devicewire.schemas import DEFAULT_BUCKETS, EVENT_COLUMNS, EVENT_KEY
from devicewire.session import use_utc
from devicewire.sinks.layout import with_bucket
from devicewire.sources import read_stored_events, read_word_count_state


def prior_counts(state: DataFrame, table: str, word: str) -> DataFrame:
    """Rows of one count table from the word-count state, as ``<word>, count``."""
    return state.where(F.col("counts_table") == table).select(F.col("word").alias(word), "count")


def recount_words(stored: DataFrame, state: DataFrame, field: str, table: str, word: str) -> DataFrame:
    """All-time word counts of ``field`` upserted into the prior counts."""
    fresh = words.word_count(stored, field, word)
    return upsert_counts(prior_counts(state, table, word), fresh, [word])


def total_event_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time event-word counts upserted into the totals table."""
    stored = read_stored_events(spark, data_dir)
    state = read_word_count_state(spark, data_dir)
    return recount_words(stored, state, "event", "total_event_words", "event_word")


def total_data_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time data-word counts upserted into the totals table."""
    stored = read_stored_events(spark, data_dir)
    state = read_word_count_state(spark, data_dir)
    return recount_words(stored, state, "data", "total_data_words", "data_word")


def recount_both(stored: DataFrame, state: DataFrame) -> DataFrame:
    """Both totals tables recounted from one read of the event table."""
    fresh = words.both_word_counts(stored, {"total_event_words": "event", "total_data_words": "data"})
    prior = state.where(F.col("counts_table").isin("total_event_words", "total_data_words"))
    return upsert_counts(prior, fresh, ["counts_table", "word"])


def total_words_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both all-time word tables from a single read of the event table."""
    return recount_both(read_stored_events(spark, data_dir), read_word_count_state(spark, data_dir))


def tokenize_event_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored event name split into words with their positions."""
    stored = read_stored_events(spark, data_dir)
    return words.tokenize(stored, "event", keep=("coreid", "published_at"))


def top_event_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent event words of the stored table."""
    counts = words.word_count(read_stored_events(spark, data_dir), "event", "event_word")
    top = words.ranked(counts, [F.col("count").desc(), F.col("event_word").asc()], 10)
    return top.select("rank", "event_word", "count")


def top_data_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent non-empty data words per hour of publish time."""
    use_utc(spark)
    stored = read_stored_events(spark, data_dir).select("published_at", "data")
    hourly = stored.select(
        F.date_trunc("hour", parse_stored_time(F.col("published_at"))).alias("hour"), "data"
    )
    w = words.words(hourly, "data", "data_word", keep=("hour",)).where(F.col("data_word") != "")
    counts = w.groupBy("hour", "data_word").agg(F.count(F.lit(1)).alias("count"))
    top = words.top_per_group(counts, ["hour"], [F.col("count").desc(), F.col("data_word").asc()], 5)
    return top.select("hour", "rank", "data_word", "count")


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows encoded as flat JSON messages for the topic."""
    return encode(read_stored_events(spark, data_dir), keep=EVENT_KEY)


def numeric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and mean of numeric readings per device and event name."""
    return readings.per_device_event(read_stored_events(spark, data_dir))


def daily_time_weighted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of each device's readings per event name, weighted by how long each held."""
    use_utc(spark)
    return readings.daily_time_weighted(read_stored_events(spark, data_dir))


def hourly_reading_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup of numeric readings per event name."""
    use_utc(spark)
    return readings.hourly_rollup(read_stored_events(spark, data_dir))


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric readings beyond three deviations of their device-event mean."""
    return readings.outliers(read_stored_events(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of numeric readings per event."""
    return readings.approx_quantiles(read_stored_events(spark, data_dir))


def device_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods over an hour in which a device published nothing."""
    return devices.silence_gaps(read_stored_events(spark, data_dir))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's events grouped into sessions split by 30 silent minutes."""
    return devices.sessions(read_stored_events(spark, data_dir))


def approx_daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per day, in bounded memory."""
    return sketches.approx_daily_active(read_stored_events(spark, data_dir))


def approx_distinct_data_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct data words of the event table."""
    return sketches.approx_distinct_words(read_stored_events(spark, data_dir), "data")


def heavy_hitter_data_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data words that make up at least 0.1% of all data-word occurrences."""
    return sketches.heavy_hitters(read_stored_events(spark, data_dir), "data", "data_word")


def bucketed_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table with the hash bucket of its coreid (16 buckets)."""
    return with_bucket(read_stored_events(spark, data_dir), "coreid", DEFAULT_BUCKETS)


def event_table_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table with the day of its publish time."""
    stored = read_stored_events(spark, data_dir)
    return stored.select(*EVENT_COLUMNS, publish_day(F.col("published_at")).alias("day"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty rows of the event table in key order."""
    return devices.preview(read_stored_events(spark, data_dir), 20)


def device_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's events, event names and first and last publish time."""
    return devices.event_counts(read_stored_events(spark, data_dir))


def device_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading of every device for every event name."""
    return devices.latest_reading(read_stored_events(spark, data_dir))


def event_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events and devices per event name."""
    return devices.event_name_counts(read_stored_events(spark, data_dir))


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per hour of publish time and event name."""
    use_utc(spark)
    return devices.hourly_event_counts(read_stored_events(spark, data_dir))


def ttl_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per ttl value."""
    return devices.ttl_counts(read_stored_events(spark, data_dir))


def daily_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices by the day they were first seen."""
    return devices.daily_new(read_stored_events(spark, data_dir))


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices that published on each day."""
    return devices.daily_active(read_stored_events(spark, data_dir))


def event_data_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each event name carries each data value."""
    return devices.event_data_counts(read_stored_events(spark, data_dir))


def device_share_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty devices with most stored events and their share."""
    return devices.top_devices(read_stored_events(spark, data_dir), 20)
