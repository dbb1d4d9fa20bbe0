"""Queries over the message topic, read as a batch of records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicewire.operators import messages as msg
from devicewire.operators import words
from devicewire.operators.history import event_history
from devicewire.session import new_run_dir, use_utc
from devicewire.sources import read_stored_events, read_topic, spread


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records decoded into typed message rows."""
    return msg.decode(spread(read_topic(spark, data_dir)))


def infer_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the schema that fits every message, and how many there are."""
    return msg.inferred_schema(spread(read_topic(spark, data_dir)))


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each top-level field occurs in messages, by JSON kind."""
    return msg.field_profile(spread(read_topic(spark, data_dir)))


def missing_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that lack the event field or are not JSON objects."""
    return msg.records_missing_field(spread(read_topic(spark, data_dir)), "event")


def latest_message_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest message per event key, without any stored table."""
    records = spread(read_topic(spark, data_dir))
    return msg.latest_per_key(msg.keyed_messages(records, deduplicate=False))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that arrived more than five minutes after publishing."""
    return msg.late(spread(read_topic(spark, data_dir)))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: messages, late messages and the largest lag."""
    use_utc(spark)
    return msg.lag_profile(spread(read_topic(spark, data_dir)))


def key_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event keys sent by several messages, and whether they are stored."""
    return msg.key_collisions(spread(read_topic(spark, data_dir)), read_stored_events(spark, data_dir))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records delivered more than once."""
    return msg.repeated_records(read_topic(spark, data_dir).select(*msg.RECORD_ID))


def arrival_rate_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per 5-second arrival interval, to size ingest batches."""
    return msg.arrival_rate(read_topic(spark, data_dir))


def tumbling_event_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-word counts per 20-second arrival window, as a replayable history."""
    return words.window_word_counts(spread(read_topic(spark, data_dir)), "event", "event_word")


def tumbling_data_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-word counts per 20-second arrival window, as a replayable history."""
    return words.window_word_counts(spread(read_topic(spark, data_dir)), "data", "data_word")


def word_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-word counts of the stored table against counts over all messages."""
    stored = words.word_count(read_stored_events(spark, data_dir), "event", "event_word")
    streamed = words.message_word_counts(spread(read_topic(spark, data_dir)), "event", "event_word")
    joined = stored.withColumnRenamed("count", "stored_count").join(
        streamed.withColumnRenamed("count", "streamed_count"), "event_word", "full_outer"
    )
    s = F.coalesce(F.col("stored_count"), F.lit(0))
    t = F.coalesce(F.col("streamed_count"), F.lit(0))
    return joined.select(
        "event_word",
        s.alias("stored_count"),
        t.alias("streamed_count"),
        (t - s).alias("difference"),
    )



def trending_data_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten data words of each arrival hour whose share of all words rose most."""
    use_utc(spark)
    return words.trending(read_topic(spark, data_dir), "data", "data_word")


def event_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that each row of the event table has had, with the time it held.

    The history is written as a table before it is returned.
    """
    path = f"{new_run_dir(spark, 'event_table_history')}/history"
    event_history(read_stored_events(spark, data_dir), msg.keyed_messages(read_topic(spark, data_dir))).write.parquet(path)
    return spark.read.parquet(path)
