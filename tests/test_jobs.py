"""The command-line jobs, run end to end on small folders."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from devicewire import jobs
from devicewire.plans import feed as feed_plans
from devicewire.sinks import tables
from devicewire.sources import read_feed


def test_feed_to_counts_from_the_command_line(spark, small_dir):
    run = tempfile.mkdtemp(prefix="devicewire-cli-")
    feed_dir = f"{run}/feed"
    read_feed(spark, small_dir).write.parquet(feed_dir)
    jobs.main([
        "normalize-feed", "--feed", feed_dir, "--topic", f"{run}/topic", "--quarantine", f"{run}/quarantine",
        "--checkpoint", f"{run}/cp1", "--once",
    ])
    jobs.main([
        "ingest", "--topic", f"{run}/topic", "--table", f"{run}/events", "--seed", f"{small_dir}/stored_events.parquet",
        "--checkpoint", f"{run}/cp2", "--once", "--preview-rows", "5",
    ])
    jobs.main(["total-words", "--field", "event", "--events", f"{run}/events", "--table", f"{run}/totals"])
    jobs.main([
        "recent-words", "--field", "event", "--table", f"{run}/recent", "--field", "data", "--table", f"{run}/recent_data",
        "--topic", f"{run}/topic", "--report", f"{run}/missing", "--checkpoint", f"{run}/cp3", "--once",
    ])
    accepted = feed_plans.normalize_feed(spark, small_dir)
    published = spark.read.parquet(f"{run}/topic")
    assert published.count() == accepted.count()  # rows that repeat are published each time
    rejects = spark.read.parquet(f"{run}/quarantine")
    assert rejects.count() == feed_plans.normalize_feed_rejects(spark, small_dir).count()
    events = tables.read_event_table(spark, f"{run}/events")
    counts = {r.word: r["count"] for r in tables.read_counts(spark, f"{run}/totals").collect()}
    expected = Counter(w for r in events.collect() if r.event is not None for w in r.event.split(" "))
    assert counts == dict(expected)
    assert tables.read_counts(spark, f"{run}/recent").count() > 0


def test_layout_job(spark, small_dir):
    run = tempfile.mkdtemp(prefix="devicewire-layout-")
    jobs.main(["layout", "--input", f"{small_dir}/stored_events.parquet", "--output", f"{run}/by_bucket"])
    jobs.main(["layout", "--input", f"{small_dir}/stored_events.parquet", "--output", f"{run}/by_day", "--by", "day"])
    buckets = [d for d in os.listdir(f"{run}/by_bucket") if d.startswith("bucket=")]
    assert 0 < len(buckets) <= 16
    by_bucket = spark.read.parquet(f"{run}/by_bucket")
    spread = by_bucket.groupBy("coreid").agg(F.count_distinct("bucket").alias("n"))
    assert spread.where("n > 1").count() == 0
    assert spark.read.parquet(f"{run}/by_day").count() == spark.read.parquet(f"{small_dir}/stored_events.parquet").count()


def test_publish_and_capture_jobs(spark, small_dir):
    import json

    run = tempfile.mkdtemp(prefix="devicewire-publish-")
    tables.seed_event_table(spark.read.parquet(f"{small_dir}/stored_events.parquet"), f"{run}/events")
    jobs.main(["publish", "--events", f"{run}/events", "--topic", f"{run}/topic"])
    stored = {tuple(r) for r in spark.read.parquet(f"{small_dir}/stored_events.parquet").collect()}
    published = spark.read.parquet(f"{run}/topic").collect()
    decoded = {
        tuple(json.loads(bytes(r.value).decode())[k] for k in ("coreid", "published_at", "data", "event", "ttl"))
        for r in published
    }
    assert decoded == stored and len(published) == len(stored)

    jobs.main([
        "normalize-captures", "--captures", f"{small_dir}/sse_captures.parquet",
        "--topic", f"{run}/capture_topic", "--quarantine", f"{run}/capture_rejects",
    ])
    accepted = feed_plans.normalize_sse_captures(spark, small_dir).count()
    assert spark.read.parquet(f"{run}/capture_topic").count() == accepted
    assert spark.read.parquet(f"{run}/capture_rejects").count() > 0


def test_capture_files_streamed_from_the_command_line(spark, odd_dir):
    import os

    run = tempfile.mkdtemp(prefix="devicewire-capture-stream-")
    os.makedirs(f"{run}/captures")
    rows = spark.read.parquet(f"{odd_dir}/sse_captures.parquet").select("capture_id", "text").limit(6).collect()
    for r in rows:
        with open(f"{run}/captures/{r.capture_id}.sse", "w", encoding="utf-8", newline="") as f:
            f.write(r.text)
    jobs.main([
        "normalize-captures", "--stream", "--captures", f"{run}/captures", "--topic", f"{run}/topic",
        "--quarantine", f"{run}/rejects", "--checkpoint", f"{run}/cp", "--once",
    ])
    published = spark.read.parquet(f"{run}/topic").count()
    rejected = spark.read.parquet(f"{run}/rejects").count()
    from tests import row_rules as ref

    frames = [(e, b) for r in rows for e, b in ref.sse_frames(r.text) if b]
    outcomes = [ref.validate(e, b)[0] for e, b in frames]
    assert published == sum(1 for o in outcomes if o is None)
    assert rejected == sum(1 for o in outcomes if o is not None)


def test_preview_command(spark, small_dir, capsys):
    run = tempfile.mkdtemp(prefix="devicewire-preview-")
    tables.seed_event_table(spark.read.parquet(f"{small_dir}/stored_events.parquet"), f"{run}/events")
    jobs.main(["preview", "--events", f"{run}/events", "--rows", "5"])
    first = sorted((r.coreid, r.published_at) for r in spark.read.parquet(f"{small_dir}/stored_events.parquet").collect())[0]
    assert first[0] in capsys.readouterr().out
