"""Positions of messages, parts of the event table, changes and backfills.  All events are made up for the tests."""

import datetime
import json
import tempfile

from pyspark.sql import Row

from devicewire import jobs
from devicewire.plans import feed as feed_plans
from devicewire.plans import streams, topic
from devicewire.sinks import tables
from devicewire.sources.topic import read_topic_stream
from devicewire.streaming import word_counts
from devicewire.streaming.feed import publish_batch
from devicewire.streaming.system import System

AT = datetime.datetime(2026, 5, 4)
FEED = "seq long, received_at timestamp, event string, body string"


def _body(coreid, second, data="1"):
    return json.dumps({"data": data, "ttl": "60", "published_at": f"2026-05-04T12:00:{second:02}.0Z", "coreid": coreid})


def _feed(spark, rows):
    return spark.createDataFrame([(seq, AT, event, body) for seq, event, body in rows], FEED)


def _recent_words(spark, topic, run):
    target = [word_counts.RecentWordsTarget("event", f"{run}/counts")]
    stream = read_topic_stream(spark, topic)
    word_counts.recent_words_stream(spark, stream, target, f"{run}/cp", interval=None, preview_rows=0).awaitTermination()
    return {r.word: r["count"] for r in tables.read_counts(spark, f"{run}/counts").collect()}


def test_every_message_has_its_own_position(spark):
    """Two writers, a repeated row, and equal positions of two feed partitions all count."""
    run = tempfile.mkdtemp(prefix="devicewire-positions-")
    topic = f"{run}/topic"
    rows = [(5, "a", _body("d1", 1)), (5, "a", _body("d1", 1)), (5, "b", _body("d2", 1)), (6, "c", "no json")]
    for name, batch in (("one", 0), ("one", 1), ("two", 0), ("two", 0)):
        publish_batch(spark, _feed(spark, rows), batch, topic=topic, quarantine=None, run=name)
    places = {}
    for r in spark.read.parquet(topic).collect():
        places.setdefault(r.partition, []).append(r.offset)
    assert sorted(map(sorted, places.values())) == [[0, 1, 2], [0, 1, 2, 3, 4, 5]]
    assert _recent_words(spark, topic, run) == {"a": 6, "b": 3}


def test_paced_batches_end_where_they_should(spark):
    run = tempfile.mkdtemp(prefix="devicewire-paced-")
    rows = [(i, "e", _body("d", i % 60) if i % 3 else "" if i % 2 else "{}") for i in range(40)]
    for batch, part in enumerate((rows[:7], rows[7:8], rows[8:])):
        publish_batch(
            spark, _feed(spark, part), batch, topic=f"{run}/topic", quarantine=None, run="r", per_file=5,
            pause=0.01 if batch else 0, paced_log=f"{run}/log",
        )
    expected, now = [], [0, 0, 0, []]
    for seq, _, body in rows:
        now[0 if len(body) > 2 else 1 if body else 2] += 1
        now[3].append(seq)
        if now[0] == 5:
            expected.append(now)
            now = [0, 0, 0, []]
    expected.append(now)
    from devicewire.streaming.feed import paced_intake

    found = paced_intake(spark, f"{run}/log").orderBy("batch").collect()
    assert [tuple(r) for r in found] == [(i + 1, *e[:3], e[3][0], e[3][-1]) for i, e in enumerate(expected) if e[3]]
    pieces = spark.read.parquet(f"{run}/topic").groupBy("piece").count().collect()
    assert max(r["count"] for r in pieces) == 5 and len(pieces) == -(-26 // 5)


def test_parts_without_messages_stay(spark, odd_dir):
    """Rows, parts and what was rewritten, for messages whose keys are known from the plain ingest's log."""
    rows = streams.ingest_by_day_and_bucket(spark, odd_dir).collect()
    assert {tuple(r)[:5] for r in rows} == {tuple(r) for r in streams.ingest_events(spark, odd_dir).collect()}
    bucket = {r.coreid: r.bucket for r in rows}
    assert all(bucket[r.coreid] == r.bucket and 0 <= r.bucket < 16 for r in rows)
    assert all(str(r.day) == r.published_at[:10] for r in rows if r.day)
    touched = {(r.published_at[:10], bucket[r.coreid]) for r in topic.latest_message_per_key(spark, odd_dir).collect()}
    assert all(r.rewritten == ((r.published_at[:10], r.bucket) in touched) for r in rows if r.day)
    assert {r.rewritten for r in rows} == {True, False}


def test_every_record_without_the_field_is_logged(caplog):
    rows = [Row(partition=0, offset=i, value="{}") for i in range(50)]
    word_counts._log_missing("event", rows)
    assert len(caplog.records) == 50 and "record 49 of partition 0" in caplog.text


def test_changes_lead_from_the_old_table_to_the_new(spark, odd_dir):
    stored = {(r.coreid, r.published_at): tuple(r)[2:] for r in spark.read.parquet(f"{odd_dir}/stored_events.parquet").collect()}
    for r in streams.event_table_changes(spark, odd_dir).collect():
        key = r.coreid, r.published_at
        assert (r.change == "update") == (key in stored) and stored.get(key, (None,) * 3) == (r.old_data, r.old_event, r.old_ttl)
        stored[key] = r.new_data, r.new_event, r.new_ttl
    assert stored == {(r.coreid, r.published_at): tuple(r)[2:] for r in streams.ingest_events(spark, odd_dir).collect()}


def test_backfill_adds_only_what_is_missing(spark, small_dir):
    stored = {(r.coreid, r.published_at): tuple(r)[2:] for r in spark.read.parquet(f"{small_dir}/stored_events.parquet").collect()}
    captures = {r.capture_id: r.captured_at for r in spark.read.parquet(f"{small_dir}/sse_captures.parquet").collect()}
    expected = {}
    frames = feed_plans.normalize_sse_captures(spark, small_dir).collect()
    for r in sorted(frames, key=lambda r: (captures[r.capture_id], r.capture_id, r.frame)):
        expected[r.coreid, r.published_at] = r.data, r.event, r.ttl
    expected |= stored
    run = tempfile.mkdtemp(prefix="devicewire-backfill-")
    tables.seed_event_table(spark.read.parquet(f"{small_dir}/stored_events.parquet"), f"{run}/events")
    for _ in range(2):
        jobs.main(["backfill", "--captures", f"{small_dir}/sse_captures.parquet", "--table", f"{run}/events", "--quarantine", f"{run}/rejects"])
        rows = tables.read_event_table(spark, f"{run}/events").collect()
        assert len(rows) == len(expected)
        assert {(r.coreid, r.published_at): (r.data, r.event, r.ttl) for r in rows} == expected
    assert spark.read.parquet(f"{run}/rejects").count() == 2 * feed_plans.sse_capture_rejects(spark, small_dir).count()


def test_the_whole_system_in_two_rounds(spark):
    run = tempfile.mkdtemp(prefix="devicewire-system-")
    for i, rows in enumerate([[(1, "a b", _body("d1", 1, "x"))], [(2, "b", _body("d1", 1, "y y")), (3, "b", _body("d2", 1, "y"))]]):
        _feed(spark, rows).write.mode("append").parquet(f"{run}/feed")
        jobs.main(["take-in", "--feed", f"{run}/feed", "--root", f"{run}/system", "--once", *(["--max-events-per-batch", "1"] if i else [])])
    counts = {
        name: {r.word: r["count"] for r in tables.read_counts(spark, path).collect()}
        for name, path in System(f"{run}/system").count_tables.items()
    }
    assert counts == {
        "recent_event_words": {"a": 1, "b": 3}, "recent_data_words": {"x": 1, "y": 3},
        # The second event replaced the first in the event table; words that are gone keep their last count.
        "total_event_words": {"a": 1, "b": 2}, "total_data_words": {"x": 1, "y": 3},
    }


def test_a_seed_that_broke_off_is_loaded_again(spark, small_dir, tmp_path):
    table = tmp_path / "events"
    (table / "day=2026-05-04").mkdir(parents=True)
    (tmp_path / "topic").mkdir()
    jobs.main(["ingest", "--topic", f"{tmp_path}/topic", "--table", str(table), "--seed", f"{small_dir}/stored_events.parquet",
               "--checkpoint", f"{tmp_path}/cp", "--once", "--buckets", "2"])
    assert tables.read_event_table(spark, str(table)).count() == spark.read.parquet(f"{small_dir}/stored_events.parquet").count()
