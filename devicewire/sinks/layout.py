"""Physical layouts of the stored tables.

The stored tables are spread over hash buckets of their first key column
(16 by default).  On files that becomes a partition column, so a write that
touches a few buckets rewrites only those.  The event table may instead be
laid out by day of publish time: ``published_at`` is part of its key, so an
update never moves a row between days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicewire.functions.time import publish_day


def bucket_of(column: str, buckets: int) -> F.Column:
    """Hash bucket ``0 .. buckets-1`` of ``column`` (xxHash64)."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def with_bucket(df: DataFrame, column: str, buckets: int, name: str = "bucket") -> DataFrame:
    """``df`` with its hash bucket of ``column`` as ``name``."""
    return df.withColumn(name, bucket_of(column, buckets))


def with_day(df: DataFrame, name: str = "day") -> DataFrame:
    """``df`` with the DATE of its ``published_at`` as ``name``."""
    return df.withColumn(name, publish_day(F.col("published_at")))


def write_partitioned(df: DataFrame, path: str, partition: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet split into one folder per ``partition`` value.

    The rows are rebalanced on the partition column first: adaptive execution
    splits a value that holds a large share of the rows over several write
    tasks and packs small values together, so files are neither tiny nor
    huge.
    """
    (
        df.hint("rebalance", partition)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
