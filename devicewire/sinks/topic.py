"""Writing messages to the topic.

With a broker, rows are published with Spark's Kafka sink (``value`` only,
so messages are keyless).  Without one, the topic is a folder of Parquet
files in Kafka's record layout; each call appends the next files, ordered
by offset, so a file-stream reader takes them in publishing order.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicewire.schemas import TOPIC_RECORDS


def as_records(messages: DataFrame, partition: str, offset: str, timestamp: str) -> DataFrame:
    """Topic records of rows holding a JSON ``value`` and their position."""
    return messages.select(
        F.col(partition).cast("int").alias("partition"),
        F.col(offset).cast("bigint").alias("offset"),
        F.col(timestamp).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )


def write_file_topic(records: DataFrame, path: str, records_per_file: int | None = None) -> None:
    """Append topic records to the file topic at ``path``.

    A topic log holds each (partition, offset) once, so redelivered copies
    are dropped; every file is sorted by (partition, offset).
    ``records_per_file`` bounds the file size and thereby the records a
    reader takes per file.  Files of one call share a modification time, so
    a file-stream reader takes them in no particular order; jobs reading a
    file topic must not depend on order within one call (the ingest and the
    count merges do not).
    """
    recs = records.select(*TOPIC_RECORDS.fieldNames()).dropDuplicates(["partition", "offset"])
    out = recs.sortWithinPartitions("partition", "offset").write.mode("append")
    if records_per_file:
        out = out.option("maxRecordsPerFile", records_per_file)
    out.parquet(path)


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a completed write left its success marker in ``folder``."""
    try:
        spark.read.text(f"{folder}/_SUCCESS")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True


def stream_id(spark: SparkSession) -> str:
    """Id of the streaming query whose batch is being handled, empty outside of one.

    It lives in the checkpoint: a restart keeps it, a new checkpoint has a new
    one, and batch numbers are unique only together with it.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def write_batch_once(
    df: DataFrame, path: str, batch_id: int, run: str | None = None, *, part: str | None = None, split_by: str | None = None
) -> bool:
    """Write one batch's rows to ``path/run=<run>/batch=<id>`` exactly once.

    ``run`` tells apart the runs that number batches from 0; by default it is
    the id of the streaming query, or ``once`` outside of one.
    A batch replayed after a failure finds its folder committed and writes
    nothing, so readers never see its rows twice; a write cut off before its
    commit left no marker and is redone.  This relies on the committer's
    ``_SUCCESS`` marker, which Hadoop writes by default
    (``mapreduce.fileoutputcommitter.marksuccessfuljobs``).  ``part`` names a
    part of the batch that is written alone, ``split_by`` a column that gets a
    folder for each value.  Returns whether it wrote.
    """
    run = run or stream_id(df.sparkSession) or "once"
    folder = "/".join([path, f"run={run}", f"batch={batch_id}", *([part] if part else [])])
    if committed(df.sparkSession, folder):
        return False
    out = df.write.partitionBy(split_by) if split_by else df.write
    out.mode("overwrite").parquet(folder)
    return True


def write_kafka_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish the ``value`` column of ``messages`` as keyless Kafka messages."""
    (
        messages.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
