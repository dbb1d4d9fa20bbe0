"""Per-device activity over the stored event table.

Silence gaps and sessions are found between short time buckets, each summed up
in one row before the shuffle.  A device that sends a large share of all events
thus costs a row per bucket, while the result equals an ordered scan of its rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicewire.functions.time import parse_stored_time, publish_day
from devicewire.operators.words import ranked

def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as DOUBLE with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def with_time(stored: DataFrame) -> DataFrame:
    """Add ``t``, the publish time read as a UTC TIMESTAMP."""
    return stored.withColumn("t", parse_stored_time(F.col("published_at")))


def active_spans(stored: DataFrame, seconds: float) -> DataFrame:
    """Each device's rows summed up by time buckets of ``seconds``.

    Columns ``coreid, first, last, events`` and ``before``, the device's last time
    in an earlier bucket.  Rows of one bucket are never more than ``seconds``
    apart, so no longer silence lies inside one.
    """
    timed = with_time(stored.select("coreid", "published_at")).where(F.col("t").isNotNull())
    bucket = F.floor(F.unix_micros("t") / F.lit(seconds * 1_000_000)).alias("bucket")
    spans = timed.groupBy("coreid", bucket).agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("events")
    )
    return spans.withColumn("before", F.lag("last").over(Window.partitionBy("coreid").orderBy("bucket")))


def silence_gaps(stored: DataFrame, min_seconds: float = 3600.0) -> DataFrame:
    """Consecutive publish times of a device more than ``min_seconds`` apart."""
    gap = seconds_between(F.col("first"), F.col("before"))
    return active_spans(stored, min_seconds).where(gap > min_seconds).select(
        "coreid", F.col("before").alias("gap_start"), F.col("first").alias("gap_end"), gap.alias("gap_seconds")
    )


def sessions(stored: DataFrame, gap_seconds: float = 1800.0) -> DataFrame:
    """Sessions of each device: runs of events with no gap above ``gap_seconds``.

    Columns ``coreid, session_start, session_end, events``.
    """
    gap = seconds_between(F.col("first"), F.col("before"))
    starts = F.when(F.col("before").isNull() | (gap > gap_seconds), 1).otherwise(0)
    number = F.sum(starts).over(Window.partitionBy("coreid").orderBy("bucket"))
    return (
        active_spans(stored, gap_seconds)
        .withColumn("session", number)
        .groupBy("coreid", "session")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"))
        .drop("session")
    )


def event_counts(stored: DataFrame) -> DataFrame:
    """Per device: events, distinct event names, first and last publish time."""
    return stored.groupBy("coreid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event").alias("event_names"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    )


def latest_reading(stored: DataFrame) -> DataFrame:
    """Per (device, event name): the latest publish time with its data and ttl."""
    latest = F.max(F.struct("published_at", "data", "ttl")).alias("m")
    return (
        stored.where(F.col("event").isNotNull())
        .groupBy("coreid", "event")
        .agg(latest)
        .select("coreid", "event", "m.published_at", "m.data", "m.ttl")
    )


def event_name_counts(stored: DataFrame) -> DataFrame:
    """Per event name (null is one group): rows and distinct devices."""
    return stored.groupBy("event").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("coreid").alias("devices")
    )


def hourly_event_counts(stored: DataFrame) -> DataFrame:
    """Rows per hour of publish time (UTC) and event name."""
    hour = F.date_trunc("hour", parse_stored_time(F.col("published_at"))).alias("hour")
    return stored.groupBy(hour, "event").agg(F.count(F.lit(1)).alias("rows"))


def ttl_counts(stored: DataFrame) -> DataFrame:
    """Rows per ttl value, null as one group."""
    return stored.groupBy("ttl").agg(F.count(F.lit(1)).alias("rows"))


def daily_active(stored: DataFrame) -> DataFrame:
    """Distinct devices per day of publish time."""
    return stored.groupBy(publish_day(F.col("published_at")).alias("day")).agg(
        F.count_distinct("coreid").alias("devices")
    )


def daily_new(stored: DataFrame) -> DataFrame:
    """Devices per day of their first publish time."""
    first = stored.groupBy("coreid").agg(F.min("published_at").alias("first"))
    return first.groupBy(publish_day(F.col("first")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_devices")
    )


def event_data_counts(stored: DataFrame) -> DataFrame:
    """Rows per (event, data) pair, nulls as their own values."""
    return stored.groupBy("event", "data").agg(F.count(F.lit(1)).alias("rows"))


def top_devices(stored: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` devices with most rows and their share of all rows.

    The table size is a scalar subquery, so no value passes through the
    driver.
    """
    per_device = stored.groupBy("coreid").agg(F.count(F.lit(1)).alias("rows"))
    total = stored.select(F.count(F.lit(1))).scalar()
    top = ranked(per_device, [F.col("rows").desc(), F.col("coreid").asc()], k)
    return top.select(
        "rank", "coreid", "rows", (F.col("rows") / total.cast("double")).alias("share")
    )


def preview(stored: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order (code-point order of the text)."""
    return stored.orderBy("coreid", "published_at").limit(n)
