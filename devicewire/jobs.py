"""Command-line entry points of the pipeline jobs.

Every job takes its settings as arguments, builds (or reuses) a Spark
session and runs.  Streaming jobs run until stopped, one micro-batch per
``--interval``; ``--once`` processes what is available and exits.

    python -m devicewire.jobs normalize-feed --feed DIR --topic DIR --quarantine DIR --checkpoint DIR
    python -m devicewire.jobs ingest --topic DIR --table DIR --checkpoint DIR
    python -m devicewire.jobs backfill --captures FILE --table DIR --quarantine DIR
    python -m devicewire.jobs take-in --feed DIR --root DIR
    python -m devicewire.jobs recent-words --field event --topic DIR --table DIR --checkpoint DIR
    python -m devicewire.jobs total-words --field event --events DIR --table DIR
    python -m devicewire.jobs publish --events DIR --topic DIR
    python -m devicewire.jobs normalize-captures --captures FILE --topic DIR --quarantine DIR
    python -m devicewire.jobs preview --events DIR
    python -m devicewire.jobs layout --input FILE --output DIR --by bucket
"""

import argparse
import logging
import sys
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicewire import schemas
from devicewire.operators import devices
from devicewire.operators.messages import encode
from devicewire.operators.words import word_count
from devicewire.session import use_utc
from devicewire.sinks import tables
from devicewire.sinks.layout import with_bucket, with_day, write_partitioned
from devicewire.sinks.topic import committed, write_kafka_topic
from devicewire.sources import frames_of_captures, read_capture_lines, read_topic_stream, spread
from devicewire.sources.topic import DEFAULT_EVENTS_PER_BATCH, read_feed_stream
from devicewire.streaming import ingest, word_counts
from devicewire.streaming.backfill import backfill
from devicewire.streaming.feed import captures_stream, frames_as_feed, normalize_stream, publish_batch, publish_messages
from devicewire.streaming.system import System

log = logging.getLogger("devicewire.jobs")


def _session(app: str) -> SparkSession:
    spark = SparkSession.builder.appName(app).getOrCreate()
    use_utc(spark)
    return spark


def _topic(spark: SparkSession, args) -> DataFrame:
    return read_topic_stream(
        spark,
        args.topic,
        kafka_servers=args.kafka_servers,
        topic=args.kafka_topic,
        max_records_per_batch=args.max_records_per_batch,
        max_files_per_batch=args.max_files_per_batch,
    )


def _run(query, once: bool) -> None:
    if once:
        query.awaitTermination()
    else:
        try:
            query.awaitTermination()
        except KeyboardInterrupt:
            query.stop()


def normalize_feed(args) -> None:
    """Validate the raw feed and publish accepted events to the topic."""
    spark = _session("normalize-feed")
    feed = read_feed_stream(
        spark,
        args.feed,
        kafka_servers=args.feed_kafka_servers,
        topic=args.feed_topic,
        max_events_per_batch=args.max_events_per_batch,
        max_files_per_batch=args.max_files_per_batch,
    )
    query = normalize_stream(
        spark,
        feed,
        args.checkpoint,
        topic=args.topic,
        quarantine=args.quarantine,
        kafka_servers=args.kafka_servers,
        kafka_topic=args.kafka_topic,
        interval=None if args.once else args.interval,
        ascii_only=not args.allow_unicode,
        echo=args.echo,
        per_file=args.max_events_per_batch,
        pause=args.pause,
    )
    _run(query, args.once)


def ingest_events(args) -> None:
    """Upsert topic messages into the keyed event table every interval."""
    spark = _session("ingest-events")
    if args.seed and not args.catalog_table and not committed(spark, args.table):
        tables.seed_event_table(spark.read.schema(schemas.EVENT_TABLE).parquet(args.seed), args.table, args.buckets)
    query = ingest.ingest_stream(
        spark,
        _topic(spark, args),
        args.table,
        args.checkpoint,
        interval=None if args.once else args.interval,
        preview_rows=args.preview_rows,
        catalog_table=args.catalog_table,
        changes=args.changes,
    )
    _run(query, args.once)


def backfill_events(args) -> None:
    """Add events of captured text that the event table lacks; stored rows stay."""
    spark = _session("backfill")
    captures = spark.read.schema(schemas.SSE_CAPTURES).parquet(args.captures)
    backfill(spark, captures, args.table, args.quarantine, args.preview_rows)


def take_in(args) -> None:
    """Keep the topic, the event table and all four count tables up to date with the feed."""
    spark = _session("take-in")
    system = System(args.root)
    if args.seed and not committed(spark, system.events):
        tables.seed_event_table(spark.read.schema(schemas.EVENT_TABLE).parquet(args.seed), system.events)
    while True:
        feed = read_feed_stream(spark, args.feed, max_files_per_batch=args.max_files_per_batch)
        system.take_in(spark, feed, events_per_batch=args.max_events_per_batch, preview_rows=args.preview_rows)
        if args.once:
            return
        time.sleep(args.interval)


def recent_words(args) -> None:
    """Upsert each 20-second batch's word counts of the given fields."""
    spark = _session("recent-words")
    if len(args.field) != len(args.table):
        raise SystemExit("give one --table per --field")
    targets = []
    for field, table in zip(args.field, args.table):
        report = f"{args.report}/{field}" if args.report else None
        targets.append(word_counts.RecentWordsTarget(field, table, report, args.buckets))
    query = word_counts.recent_words_stream(
        spark,
        _topic(spark, args),
        targets,
        args.checkpoint,
        interval=None if args.once else args.interval,
        preview_rows=args.preview_rows,
        memory=args.memory or f"{args.checkpoint.rstrip('/')}-seen",
    )
    _run(query, args.once)


def total_words(args) -> None:
    """Recount all-time words of one field of the event table and upsert them."""
    spark = _session("total-words")
    events = tables.read_event_table(spark, args.events).select(args.field)
    word = f"{args.field}_word"
    counts = word_count(events, args.field, word)
    if args.preview_rows:
        tables.preview(counts.orderBy(F.col("count").desc(), word), args.preview_rows, f"total {args.field} words")
    tables.replace_counts(spark, counts.withColumnRenamed(word, "word"), args.table, batch_id=0)


def publish(args) -> None:
    """Publish stored event rows to the topic as flat keyless JSON messages."""
    spark = _session("publish")
    rows = tables.read_event_table(spark, args.events).withColumn("ts", F.current_timestamp())
    messages = encode(rows, keep=("coreid", "published_at", "ts"))
    if args.kafka_servers:
        write_kafka_topic(messages, args.kafka_servers, args.kafka_topic)
    else:
        publish_messages(spark, messages, args.topic, 0, ("published_at", "coreid"), "ts", run=uuid.uuid4().hex)


def normalize_captures(args) -> None:
    """Frame captured SSE text, quarantine rejected frames, publish the rest."""
    spark = _session("normalize-captures")
    if args.stream:
        lines = read_capture_lines(spark, args.captures, streaming=True)
        query = captures_stream(
            spark, lines, args.checkpoint, topic=args.topic, quarantine=args.quarantine,
            kafka_servers=args.kafka_servers, kafka_topic=args.kafka_topic,
            interval=None if args.once else args.interval,
        )
        _run(query, args.once)
        return
    captures = spread(spark.read.schema(schemas.SSE_CAPTURES).parquet(args.captures))
    frames = frames_of_captures(captures, keep=("captured_at",))
    publish_batch(spark, frames_as_feed(frames), 0, run=uuid.uuid4().hex, topic=args.topic, quarantine=args.quarantine,
                  kafka_servers=args.kafka_servers, kafka_topic=args.kafka_topic)


def preview_table(args) -> None:
    """Show the first rows of the event table in key order."""
    spark = _session("preview")
    rows = devices.preview(tables.read_event_table(spark, args.events), args.rows)
    rows.show(args.rows, truncate=False)


def layout(args) -> None:
    """Rewrite a stored table split by hash bucket of its key or by day."""
    spark = _session("layout")
    df = spark.read.parquet(args.input)
    if args.by == "bucket":
        write_partitioned(with_bucket(df, args.key, args.buckets), args.output, "bucket")
    else:
        write_partitioned(with_day(df), args.output, "day")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="devicewire.jobs", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)

    def stream_options(s, interval):
        s.add_argument("--checkpoint", required=True, help="shared folder for the stream checkpoint")
        s.add_argument("--interval", default=interval, help="micro-batch interval")
        s.add_argument("--once", action="store_true", help="process what is available, then stop")

    def topic_options(s):
        s.add_argument("--topic", help="file topic folder")
        s.add_argument("--kafka-servers", help="Kafka bootstrap servers instead of a file topic")
        s.add_argument("--kafka-topic", default="device-events")
        s.add_argument("--max-records-per-batch", type=int, default=None, help="Kafka intake cap per batch")
        s.add_argument("--max-files-per-batch", type=int, default=None, help="file topic intake cap per batch")
        s.add_argument("--preview-rows", type=int, default=20)

    s = sub.add_parser("normalize-feed", help=normalize_feed.__doc__)
    s.add_argument("--feed", help="folder of captured feed files (seq, received_at, event, body)")
    s.add_argument("--feed-kafka-servers", help="read raw events from Kafka (key: name, value: body)")
    s.add_argument("--feed-topic", default="device-feed")
    s.add_argument("--max-events-per-batch", type=int, default=DEFAULT_EVENTS_PER_BATCH,
                   help="accepted events in each published batch, and intake cap per batch for a Kafka feed")
    s.add_argument("--pause", type=float, default=0, help="seconds to wait after each full batch")
    s.add_argument("--topic", help="file topic folder to publish to")
    s.add_argument("--kafka-servers")
    s.add_argument("--kafka-topic", default="device-events")
    s.add_argument("--quarantine", help="folder for rejected rows and their reasons")
    s.add_argument("--max-files-per-batch", type=int, default=1, help="intake cap per batch for a file feed")
    s.add_argument("--allow-unicode", action="store_true", help="keep non-ASCII text instead of rejecting it")
    s.add_argument("--echo", action="store_true", help="print every published message")
    stream_options(s, "5 seconds")
    s.set_defaults(run=normalize_feed)

    s = sub.add_parser("ingest", help=ingest_events.__doc__)
    s.add_argument("--table", required=True, help="event table folder, or a catalog table name with --catalog-table")
    s.add_argument("--catalog-table", action="store_true", help="upsert with MERGE into a Delta or Iceberg table")
    s.add_argument("--seed", help="Parquet rows to load first if there is no event table yet")
    s.add_argument("--buckets", type=int, default=schemas.DEFAULT_BUCKETS, help="parts that each day of a seeded table has")
    s.add_argument("--changes", help="folder for a log of the rows that change")
    topic_options(s)
    stream_options(s, "5 seconds")
    s.set_defaults(run=ingest_events)

    s = sub.add_parser("backfill", help=backfill_events.__doc__)
    s.add_argument("--captures", required=True, help="capture table (capture_id, source, captured_at, text)")
    s.add_argument("--table", required=True, help="event table folder")
    s.add_argument("--quarantine", help="folder for rejected frames and their reasons")
    s.add_argument("--preview-rows", type=int, default=20)
    s.set_defaults(run=backfill_events)

    s = sub.add_parser("take-in", help=take_in.__doc__)
    s.add_argument("--feed", required=True, help="folder of captured feed files (seq, received_at, event, body)")
    s.add_argument("--root", required=True, help="folder for the topic, all tables and checkpoints")
    s.add_argument("--seed", help="Parquet rows to load first if there is no event table yet")
    s.add_argument("--max-files-per-batch", type=int, default=None)
    s.add_argument("--max-events-per-batch", type=int, default=None, help="cap on events that a batch takes from the topic")
    s.add_argument("--preview-rows", type=int, default=20)
    s.add_argument("--interval", type=float, default=20, help="seconds between rounds")
    s.add_argument("--once", action="store_true", help="take in what there is, then stop")
    s.set_defaults(run=take_in)

    s = sub.add_parser("recent-words", help=recent_words.__doc__)
    s.add_argument("--field", action="append", required=True, choices=["event", "data"])
    s.add_argument("--table", action="append", required=True, help="count table folder, one per --field")
    s.add_argument("--report", help="folder for records lacking the field")
    s.add_argument("--memory", help="folder that notes the records taken in (default: beside the checkpoint)")
    s.add_argument("--buckets", type=int, default=schemas.DEFAULT_BUCKETS, help="hash buckets of a new count table")
    topic_options(s)
    stream_options(s, "20 seconds")
    s.set_defaults(run=recent_words)

    s = sub.add_parser("total-words", help=total_words.__doc__)
    s.add_argument("--field", required=True, choices=["event", "data"])
    s.add_argument("--events", required=True, help="event table folder")
    s.add_argument("--table", required=True, help="count table folder")
    s.add_argument("--preview-rows", type=int, default=20)
    s.set_defaults(run=total_words)

    s = sub.add_parser("publish", help=publish.__doc__)
    s.add_argument("--events", required=True, help="event table folder")
    s.add_argument("--topic", help="file topic folder")
    s.add_argument("--kafka-servers")
    s.add_argument("--kafka-topic", default="device-events")
    s.set_defaults(run=publish)

    s = sub.add_parser("normalize-captures", help=normalize_captures.__doc__)
    s.add_argument("--captures", required=True,
                   help="capture table (capture_id, source, captured_at, text), or with --stream a folder of .sse files")
    s.add_argument("--stream", action="store_true", help="process capture files as they land")
    s.add_argument("--checkpoint", help="stream checkpoint folder (with --stream)")
    s.add_argument("--interval", default="20 seconds")
    s.add_argument("--once", action="store_true")
    s.add_argument("--topic", help="file topic folder")
    s.add_argument("--quarantine", help="folder for rejected frames and their reasons")
    s.add_argument("--kafka-servers")
    s.add_argument("--kafka-topic", default="device-events")
    s.set_defaults(run=normalize_captures)

    s = sub.add_parser("preview", help=preview_table.__doc__)
    s.add_argument("--events", required=True, help="event table folder")
    s.add_argument("--rows", type=int, default=20)
    s.set_defaults(run=preview_table)

    s = sub.add_parser("layout", help=layout.__doc__)
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--by", choices=["bucket", "day"], default="bucket")
    s.add_argument("--key", default="coreid")
    s.add_argument("--buckets", type=int, default=schemas.DEFAULT_BUCKETS)
    s.set_defaults(run=layout)
    return p


def main(argv: list[str] | None = None) -> None:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    args = _parser().parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main(sys.argv[1:])
