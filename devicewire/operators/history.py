"""Every version that the rows of the event table have had."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicewire.schemas import EVENT_COLUMNS, EVENT_KEY


def event_history(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Versions of each event row: those of ``stored``, then those that ``messages`` start.

    ``messages`` are decoded and have a complete key.  A message replaces the
    row of its key from its arrival on, the last one of equal arrival times; one
    that changes nothing starts no version.  Returns the key, ``version`` (from
    1), ``data, event, ttl``, ``valid_from`` (null for stored rows) and
    ``valid_to`` (null while a version holds).
    """
    values = F.struct("data", "event", "ttl")
    last = F.max(F.struct("partition", "offset", "data", "event", "ttl")).alias("m")
    arrived = messages.groupBy(*EVENT_KEY, "timestamp").agg(last).select(
        *EVENT_KEY, F.col("timestamp").alias("valid_from"), F.struct("m.data", "m.event", "m.ttl").alias("values")
    )
    before = stored.select(*EVENT_COLUMNS).select(*EVENT_KEY, F.lit(None).cast("timestamp").alias("valid_from"), values.alias("values"))
    by_key = Window.partitionBy(*EVENT_KEY).orderBy("valid_from")
    every = before.unionAll(arrived).withColumn("earlier", F.lag("values").over(by_key))
    versions = every.where(F.col("earlier").isNull() | ~F.col("earlier").eqNullSafe(F.col("values")))
    return versions.select(
        *EVENT_KEY, F.row_number().over(by_key).cast("bigint").alias("version"), "values.*",
        "valid_from", F.lead("valid_from").over(by_key).alias("valid_to"),
    )
