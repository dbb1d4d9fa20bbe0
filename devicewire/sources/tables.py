"""Batch readers of the stored Parquet tables, always with declared schemas.

Each table lives at ``<data_dir>/<name>.parquet``.  A declared schema skips
inference, and Spark prunes the scan to the columns a query uses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devicewire import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


#: An input in at least so many partitions is read as it comes, on any cluster.
FEW = 8


def spread(df: DataFrame) -> DataFrame:
    """A scan ``df`` of fewer than ``FEW`` partitions, spread over the cluster's cores.

    A small file stored as one Parquet row group cannot be split, and parsing
    it would keep every core but one idle, so it is hash-partitioned on all
    its columns first: deterministic on task retry, and unlike round-robin it
    needs no sort of the rows before the shuffle.  That moves a few splits at
    most; larger inputs are never shuffled.  Use before CPU-heavy per-row work
    such as JSON parsing, and on scans only: a plan with a shuffle would run
    to count its partitions.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(cores, FEW):
        return df
    return df.repartition(cores, *[F.col(c) for c in df.columns])


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with ``schema``."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed: ``seq, received_at, event, body``."""
    return read_table(spark, data_dir, "feed_events", schemas.FEED_EVENTS)


def read_sse_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured server-sent-event text, one row per capture file."""
    return read_table(spark, data_dir, "sse_captures", schemas.SSE_CAPTURES)


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dump of the message topic, as a batch of consumer records."""
    return read_table(spark, data_dir, "topic_messages", schemas.TOPIC_RECORDS)


def read_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed event table as it stands before new messages are applied."""
    return read_table(spark, data_dir, "stored_events", schemas.EVENT_TABLE)


def read_word_count_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior contents of the four word-count tables, tagged by table."""
    return read_table(spark, data_dir, "word_count_state", schemas.WORD_COUNT_STATE)
