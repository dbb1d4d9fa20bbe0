"""Statistics over numeric readings.

A reading is numeric when ``data`` is an optional minus sign, digits and an
optional dot with digits, nothing else; its value is that decimal as DOUBLE.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicewire.functions.time import parse_stored_time

# Text of a numeric reading.
NUMERIC_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def numeric(stored: DataFrame) -> DataFrame:
    """Rows with a non-null event and a numeric reading, plus ``value``."""
    return stored.where(
        F.col("event").isNotNull() & F.col("data").rlike(NUMERIC_PATTERN)
    ).withColumn("value", F.col("data").try_cast("double"))


def _stats(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )


def per_device_event(stored: DataFrame) -> DataFrame:
    """Count, min, max and mean of numeric readings per (coreid, event)."""
    return _stats(numeric(stored.select("coreid", "event", "data")), "coreid", "event")


def hourly_rollup(stored: DataFrame) -> DataFrame:
    """Count, min, max and mean of numeric readings per (event, hour)."""
    df = numeric(stored.select("event", "data", "published_at"))
    hour = F.date_trunc("hour", parse_stored_time(F.col("published_at"))).alias("hour")
    return _stats(df, "event", hour)


def outliers(stored: DataFrame, sigmas: float = 3.0, min_readings: int = 10) -> DataFrame:
    """Readings more than ``sigmas`` population deviations from their mean.

    Groups are (coreid, event) with at least ``min_readings`` readings and a
    positive deviation.  The statistics are a map-side-combined aggregation
    joined back on the group key, so a very large group is never held by one
    window task; adaptive execution splits a skewed join partition.
    """
    readings = numeric(stored.select("coreid", "published_at", "event", "data"))
    stats = (
        readings.groupBy("coreid", "event")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("stddev"),
        )
        .where((F.col("n") >= min_readings) & (F.col("stddev") > 0))
    )
    joined = readings.join(stats, ["coreid", "event"])
    return joined.where(F.abs(F.col("value") - F.col("mean")) > sigmas * F.col("stddev")).select(
        "coreid", "published_at", "event", "value", "mean", "stddev"
    )


def approx_quantiles(stored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count plus approximate median and 95th percentile per event.

    ``percentile_approx`` keeps a bounded summary per group; with the default
    accuracy its rank error is at most 1/10000 of the group size.
    """
    df = numeric(stored.select("event", "data"))
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return df.groupBy("event").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "event", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


_DAY = 86_400_000_000  # microseconds


def daily_time_weighted(stored: DataFrame) -> DataFrame:
    """Daily mean of each device's readings per event name, weighted by how long each held.

    A reading holds until the next one of its device and event name; the last
    holds for no time.  Returns ``coreid, event, day, held_seconds, mean_value``
    for days with held time.

    Readings are first added up within hours.  Only the last reading of an hour
    reaches on to the next hour with readings, so a device that sends most of
    all rows is one row an hour when its hours are put in order.
    """
    t, hour = F.col("t"), ["coreid", "event", "hour"]
    timed = numeric(stored.select("coreid", "event", "data", "published_at")).select(
        "coreid", "event", F.unix_micros(parse_stored_time(F.col("published_at"))).alias("t"), "value"
    ).where(t.isNotNull()).withColumn("hour", F.floor(t / 3_600_000_000))
    held = F.lead("t").over(Window.partitionBy(*hour).orderBy("t", "value")) - t
    hours = timed.withColumn("held", F.coalesce(held, F.lit(0))).groupBy(*hour).agg(
        F.min("t").alias("first"), F.max(F.struct("t", "value")).alias("last"), F.sum(F.col("value") * F.col("held")).alias("area")
    )
    following = F.lead("first").over(Window.partitionBy("coreid", "event").orderBy("hour"))
    hours = hours.select("coreid", "event", "first", "last", "area", F.coalesce(following, "last.t").alias("until"))
    day = lambda c: F.floor(F.col(c) / _DAY)
    within = hours.select("coreid", "event", day("first").alias("day"), (F.col("last.t") - F.col("first")).alias("held"), "area")
    across = hours.select("coreid", "event", "last", "until", F.explode(F.sequence(day("last.t"), day("until"))).alias("day"))
    part = F.least("until", (F.col("day") + 1) * _DAY) - F.greatest("last.t", F.col("day") * _DAY)
    across = across.select("coreid", "event", "day", part.alias("held"), (part * F.col("last.value")).alias("area"))
    return (
        within.unionAll(across).groupBy("coreid", "event", "day").agg(F.sum("held").alias("held"), F.sum("area").alias("area"))
        .where("held > 0")
        .select(
            "coreid", "event", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
            (F.col("held") / 1e6).alias("held_seconds"), (F.col("area") / F.col("held")).alias("mean_value"),
        )
    )
