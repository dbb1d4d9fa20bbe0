"""The message topic as a stream.

With a Kafka broker the topic is read with Spark's Kafka source; without one
the topic is a folder of Parquet files holding Kafka's record layout
(``partition, offset, timestamp, key, value``), read with the file source.
Both give the same columns, so every job downstream is source-agnostic.
"""

from pyspark.sql import DataFrame, SparkSession

from devicewire import schemas
from devicewire.session import ensure_folder, is_folder


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka_servers: str | None = None,
    topic: str | None = None,
    max_records_per_batch: int | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming DataFrame of topic records.

    Give ``kafka_servers`` and ``topic`` for a broker, or ``path`` for a file
    topic.  ``max_records_per_batch`` caps Kafka intake per trigger; a file
    topic is capped by ``max_files_per_batch`` (its writer bounds the records
    per file, see :func:`devicewire.sinks.topic.write_file_topic`).
    """
    if kafka_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if max_records_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_batch))
        return reader.load().select(*schemas.TOPIC_RECORDS.fieldNames())
    if path is None:
        raise ValueError("give a file topic path or a Kafka broker and topic")
    # A consumer may start before the producer wrote anything.
    ensure_folder(spark, path)
    reader = spark.readStream.schema(schemas.TOPIC_RECORDS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """The stored table ``<data_dir>/<name>.parquet`` read as a stream.

    A table stored as a folder of part files is streamed as that folder.
    The file source reads only folders, so a table stored as one file is
    streamed from its parent folder with a file-name filter.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def read_topic_table_stream(spark: SparkSession, data_dir: str, name: str = "topic_messages") -> DataFrame:
    """A stored topic dump read as a stream of topic records."""
    return read_table_stream(spark, data_dir, name, schemas.TOPIC_RECORDS)


def read_feed_table_stream(spark: SparkSession, data_dir: str, name: str = "feed_events") -> DataFrame:
    """A stored feed capture read as a stream of raw feed events."""
    return read_table_stream(spark, data_dir, name, schemas.FEED_EVENTS)


# Default cap on raw feed events taken per batch.
DEFAULT_EVENTS_PER_BATCH = 1000


def read_feed_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka_servers: str | None = None,
    topic: str | None = None,
    max_events_per_batch: int = DEFAULT_EVENTS_PER_BATCH,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming raw feed ``seq, received_at, event, body``.

    From Kafka, each record of ``topic`` is one feed event (the key holds the
    event name, the value its body; the offset is ``seq``) and intake is
    capped at ``max_events_per_batch``.  From a folder of captured feed files,
    intake is capped at ``max_files_per_batch`` files.
    """
    if kafka_servers:
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", str(max_events_per_batch))
            .load()
        )
        return raw.selectExpr(
            "offset AS seq",
            "timestamp AS received_at",
            "CAST(key AS STRING) AS event",
            "CAST(value AS STRING) AS body",
        )
    reader = spark.readStream.schema(schemas.FEED_EVENTS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(path)
