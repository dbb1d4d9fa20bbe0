"""Queries over the raw feed and captured event text."""

from pyspark.sql import DataFrame, SparkSession

from devicewire.operators import feed as ops
from devicewire.operators import measurements
from devicewire.session import new_run_dir, use_utc
from devicewire.sources import frames_of_captures, read_feed, read_sse_captures, spread


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated flat messages of the feed: the feed-to-topic job's output."""
    use_utc(spark)
    return ops.normalize(spread(read_feed(spark, data_dir)))


def normalize_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that fail validation, with the first reason that applies."""
    use_utc(spark)
    return ops.rejected_rows(ops.validate(spread(read_feed(spark, data_dir))))


def normalize_feed_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed normalization that keeps non-ASCII text instead of rejecting it."""
    use_utc(spark)
    return ops.normalize(spread(read_feed(spark, data_dir)), ascii_only=False)


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty feed row with its reject reason, null when accepted."""
    use_utc(spark)
    return ops.validate(spread(read_feed(spark, data_dir).select("seq", "event", "body"))).select(
        "seq", "reject_reason"
    )


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows per validation outcome, for monitoring feed quality."""
    use_utc(spark)
    return ops.outcome_counts(spread(read_feed(spark, data_dir).select("seq", "event", "body")))


def drop_empty_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without keep-alive events that carry no body."""
    return ops.drop_empty(read_feed(spark, data_dir))


def flatten_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body fields as text next to the event name, before validation."""
    return ops.flatten_envelope(spread(read_feed(spark, data_dir).select("seq", "event", "body")))


def normalize_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw publish time of the feed and its normalized text."""
    return ops.published_time_map(spread(read_feed(spark, data_dir).select("body")))


def coerce_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed event's ttl as an integer by the feed rule, or null."""
    return ops.ttl_values(spread(read_feed(spark, data_dir).select("seq", "body")))


def duplicate_feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events captured more than once, with their number of copies."""
    return ops.repeated_seqs(read_feed(spark, data_dir).select("seq"))


def sse_frame_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured server-sent-event text split into frames of name and body."""
    return frames_of_captures(spread(read_sse_captures(spark, data_dir).select("capture_id", "text")))


def normalize_sse_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames of captured text, validated and normalized like the feed."""
    use_utc(spark)
    frames = sse_frame_scan(spark, data_dir)
    return ops.accepted_messages(ops.validate(frames), keep=("capture_id", "frame"))


def sse_capture_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture frames that fail validation, with the first reason that applies.

    The quarantine side of :func:`normalize_sse_captures`: frames with an
    empty body are skipped, every other frame is either accepted there or
    listed here.
    """
    use_utc(spark)
    frames = sse_frame_scan(spark, data_dir)
    return ops.rejected_rows(ops.validate(frames), keep=("capture_id", "frame", "event", "body"))



def feed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurements inside the readings of accepted feed rows, written as a table."""
    use_utc(spark)
    validated = ops.validate(spread(read_feed(spark, data_dir).select("seq", "event", "body")))
    path = f"{new_run_dir(spark, 'feed_measurements')}/measurements"
    measurements.feed_measurements(validated.where("reject_reason is null")).write.parquet(path)
    return spark.read.parquet(path)
