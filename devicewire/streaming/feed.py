"""The feed-to-topic job: validate raw feed events and publish messages.

Each micro-batch of the feed is validated once (cached); rejected rows go to
a quarantine table with their reason, accepted rows are published to the
topic as flat keyless JSON messages.  On a file topic messages are numbered in
capture order (``seq``) and carry the time their event arrived, so the capture
order decides which message of a key is later.  Every batch writes one folder
named by its stream and batch id, and a replayed batch writes nothing, so
downstream readers see each message once.

Publishing can be paced as the feed's own producer does it: a paced batch ends
with its 1,000th accepted event, however the feed is cut into files.
"""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devicewire.operators import feed as ops
from devicewire.operators.messages import encode
from devicewire.sinks import positions
from devicewire.sinks.topic import as_records, stream_id, write_batch_once, write_kafka_topic
from devicewire.sources.sse import frames_of_lines
from devicewire.sources.tables import spread
from devicewire.streaming.runner import start

log = logging.getLogger(__name__)


def _echo_rows(rows) -> None:
    for row in rows:
        print(row.value)


def publish_messages(
    spark: SparkSession, messages: DataFrame, topic: str, batch_id: int, order: tuple[str, ...], timestamp: str,
    run: str | None = None, per_file: int | None = None, pause: float = 0,
) -> int:
    """Append one batch of rows with a JSON ``value`` to a file topic, once.

    Messages are numbered in the given order after those of the writer's
    earlier batches (see :mod:`devicewire.sinks.positions`).  With ``per_file``
    the offsets are cut into files of so many messages, so that a reader taking
    one file at a time gets no more; ``pause`` seconds pass after each full one.
    Returns the first offset.
    """
    run = run or stream_id(spark) or "once"
    ordered = positions.in_order(messages, *order).persist()
    try:
        counts = positions.task_counts(ordered)
        total = sum(counts)
        partition, first = positions.reserve(spark, topic, run, batch_id, total)
        numbered = positions.with_place(ordered, counts).withColumn("p", F.lit(partition)).withColumn("o", F.col("place") + first)
        records = as_records(numbered, "p", "o", timestamp)
        piece = F.expr(f"offset div {per_file}") if per_file else F.lit(0)
        if not pause or not per_file:
            pieces = records.withColumn("piece", piece)
            # A piece that two tasks share is brought together, so that it is one file.
            pieces = pieces.repartition("piece") if per_file else pieces
            write_batch_once(pieces, topic, batch_id, run, split_by="piece")
            return first
        for k in range(first // per_file, -(-(first + total) // per_file)):
            wrote = write_batch_once(records.where(piece == k), topic, batch_id, run, part=f"piece={k}")
            if wrote and first + total >= (k + 1) * per_file:
                time.sleep(pause)
        return first
    finally:
        ordered.unpersist()


def publish_batch(
    spark: SparkSession,
    feed: DataFrame,
    batch_id: int,
    *,
    topic: str | None,
    quarantine: str | None,
    kafka_servers: str | None = None,
    kafka_topic: str | None = None,
    ascii_only: bool = True,
    echo: bool = False,
    run: str | None = None,
    per_file: int | None = None,
    pause: float = 0,
    paced_log: str | None = None,
) -> None:
    """Validate one batch of feed rows, quarantine rejects, publish the rest.

    Every accepted row is published, also when rows repeat.  ``run`` names a run
    outside of a stream (see :func:`devicewire.sinks.topic.write_batch_once`).
    On a file topic ``per_file`` messages make a paced batch (see
    :func:`publish_messages`), and ``paced_log`` keeps what each took in.
    """
    rows = feed.select("seq", "received_at", "event", "body")
    # Cache the verdicts, keeping bodies only where a reject needs them; the paced log counts empty bodies too.
    verdicts = ops.validate(rows, ascii_only=ascii_only, skip_empty=not paced_log)
    validated = verdicts.withColumn(
        "body", F.when(F.col("reject_reason").isNotNull(), F.col("body"))
    ).persist()
    try:
        if quarantine:
            write_batch_once(ops.drop_empty(ops.rejected_rows(validated)), quarantine, batch_id, run)
        accepted = ops.accepted_messages(validated, keep=("seq", "received_at"))
        messages = encode(accepted, keep=("seq", "received_at"))
        if echo:
            messages.foreachPartition(_echo_rows)
        if kafka_servers:
            write_kafka_topic(messages, kafka_servers, kafka_topic)
            return
        first = publish_messages(spark, messages, topic, batch_id, ("seq", "received_at"), "received_at", run, per_file, pause)
        if paced_log:
            empty = F.coalesce(F.length("body"), F.lit(0)) == 0
            outcome = F.when(F.col("reject_reason").isNull(), "accepted").when(empty, "skipped").otherwise("rejected")
            log_paced_intake(validated.select("seq", outcome.alias("outcome")), first, per_file, paced_log, batch_id, run)
    finally:
        validated.unpersist()


def log_paced_intake(rows: DataFrame, published: int, per_batch: int, log: str, batch_id: int, run: str | None) -> None:
    """Add what each paced batch takes of the feed rows ``seq, outcome`` to table ``log``.

    A paced batch ends with its last accepted row; ``published`` rows were
    accepted before these.  A batch that two stream batches fill has two rows:
    see :func:`paced_intake`.
    """
    ordered = positions.in_order(rows, "seq").persist()
    try:
        numbered = positions.with_count_before(ordered, F.col("outcome") == "accepted")
        batch = F.expr(f"(before + {published}) div {per_batch} + 1").alias("paced_batch")
        each = [F.count_if(F.col("outcome") == o).alias(o) for o in ("accepted", "rejected", "skipped")]
        write_batch_once(
            numbered.groupBy(batch).agg(*each, F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")), log, batch_id, run
        )
    finally:
        ordered.unpersist()


def paced_intake(spark: SparkSession, log: str) -> DataFrame:
    """One row per paced batch: ``batch, accepted, rejected, skipped, first_seq, last_seq``."""
    counts = [F.sum(c).alias(c) for c in ("accepted", "rejected", "skipped")]
    return spark.read.parquet(log).groupBy(F.col("paced_batch").alias("batch")).agg(*counts, F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"))


def normalize_stream(
    spark: SparkSession,
    feed: DataFrame,
    checkpoint: str,
    *,
    topic: str | None = None,
    quarantine: str | None = None,
    kafka_servers: str | None = None,
    kafka_topic: str | None = None,
    interval: str | None = None,
    ascii_only: bool = True,
    echo: bool = False,
    per_file: int | None = None,
    pause: float = 0,
    paced_log: str | None = None,
) -> StreamingQuery:
    """Start the feed-to-topic job over a streaming feed DataFrame.

    See :func:`publish_batch` for pacing.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        publish_batch(
            spark,
            spread(batch.select("seq", "received_at", "event", "body")),
            batch_id,
            topic=topic,
            quarantine=quarantine,
            kafka_servers=kafka_servers,
            kafka_topic=kafka_topic,
            ascii_only=ascii_only,
            echo=echo,
            per_file=per_file,
            pause=pause,
            paced_log=paced_log,
        )
        log.info("feed batch %d published", batch_id)

    return start(feed.writeStream.foreachBatch(each_batch), checkpoint, interval=interval)


def frames_as_feed(frames: DataFrame) -> DataFrame:
    """Capture frames (``capture_id, captured_at, frame, event, body``) as feed rows ``seq, received_at, event, body``.

    A frame arrives at its capture time; ``seq`` follows the order of capture
    time, capture and frame within one publishing batch.
    """
    ordered = positions.in_order(frames, "captured_at", "capture_id", "frame")
    return ordered.select(F.col("_id").alias("seq"), F.col("captured_at").alias("received_at"), "event", "body")


def captures_stream(
    spark: SparkSession,
    lines: DataFrame,
    checkpoint: str,
    *,
    topic: str | None = None,
    quarantine: str | None = None,
    kafka_servers: str | None = None,
    kafka_topic: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start framing, validating and publishing capture files as they land.

    ``lines`` streams :func:`devicewire.sources.read_capture_lines`.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        publish_batch(
            spark,
            frames_as_feed(frames_of_lines(batch, keep=("captured_at",))),
            batch_id,
            topic=topic,
            quarantine=quarantine,
            kafka_servers=kafka_servers,
            kafka_topic=kafka_topic,
        )

    return start(lines.writeStream.foreachBatch(each_batch), checkpoint, interval=interval)
