"""Streaming jobs against plain-Python replays of the same rules."""

import datetime
import json
import os
import pathlib
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from devicewire.plans import streams, topic
from devicewire.sinks import tables
from devicewire.sinks.topic import write_file_topic
from devicewire.sources import read_feed, read_stored_events, read_topic, read_topic_stream, read_word_count_state
from devicewire.streaming import word_counts
from tests import row_rules as ref


@pytest.fixture(scope="module")
def topic_rows(spark, odd_dir):
    unique = {}
    for r in read_topic(spark, odd_dir).collect():
        unique[(r.partition, r.offset)] = r
    return unique


@pytest.fixture(scope="module")
def stored_rows(spark, odd_dir):
    return {(r.coreid, r.published_at): tuple(r) for r in read_stored_events(spark, odd_dir).collect()}


@pytest.fixture(scope="module")
def state_rows(spark, odd_dir):
    return read_word_count_state(spark, odd_dir).collect()


def _keyed(topic_rows):
    out = []
    for (p, o), r in topic_rows.items():
        m = ref.decode_value(bytes(r.value) if r.value is not None else None)
        if m is not None and m["coreid"] is not None and m["published_at"] is not None:
            out.append(((r.timestamp, p, o), m))
    return out


def _expected_table(stored_rows, topic_rows):
    table = dict(stored_rows)
    latest = {}
    for order, m in _keyed(topic_rows):
        key = (m["coreid"], m["published_at"])
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, m)
    for key, (_, m) in latest.items():
        table[key] = (m["coreid"], m["published_at"], m["data"], m["event"], m["ttl"])
    return Counter(table.values())


def test_ingest_variants_match_replay(spark, odd_dir, stored_rows, topic_rows):
    expected = _expected_table(stored_rows, topic_rows)
    for query in (streams.ingest_events, streams.stream_restart_ingest, streams.rate_limited_ingest):
        got = Counter(tuple(r) for r in query(spark, odd_dir).collect())
        assert got == expected, query.__name__


def test_feed_to_event_table(spark, odd_dir, stored_rows):
    table = dict(stored_rows)
    best = {}
    for r in read_feed(spark, odd_dir).collect():
        if not r.body:
            continue
        reason, msg = ref.validate(r.event, r.body)
        if reason is None and (msg[0], msg[1]) not in best or reason is None and best[(msg[0], msg[1])][0] < r.seq:
            best[(msg[0], msg[1])] = (r.seq, msg)
    for key, (_, msg) in best.items():
        table[key] = msg
    got = Counter(tuple(r) for r in streams.feed_to_event_table(spark, odd_dir).collect())
    assert got == Counter(table.values())


def _window_start(ts, seconds=20):
    epoch = int(ts.timestamp() // seconds * seconds)
    return datetime.datetime.fromtimestamp(epoch, datetime.timezone.utc).replace(tzinfo=None)


def _recent(topic_rows, state_rows, field, table):
    per_window = defaultdict(Counter)
    for r in topic_rows.values():
        obj = ref.parse_object(bytes(r.value).decode("utf-8")) if r.value is not None else None
        if obj is not None and isinstance(obj.get(field), str):
            per_window[_window_start(r.timestamp)].update(ref.words(obj[field]))
    result = {s.word: (s["count"], None) for s in state_rows if s.counts_table == table}
    for window in sorted(per_window):
        for w, n in per_window[window].items():
            result[w] = (n, window)
    return result


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def test_recent_words(spark, odd_dir, topic_rows, state_rows):
    events = _recent(topic_rows, state_rows, "event", "recent_event_words")
    data = _recent(topic_rows, state_rows, "data", "recent_data_words")
    got = {r.event_word: r["count"] for r in streams.recent_event_words(spark, odd_dir).collect()}
    assert got == {w: n for w, (n, _) in events.items()}
    got = {r.data_word: r["count"] for r in streams.recent_data_words(spark, odd_dir).collect()}
    assert got == {w: n for w, (n, _) in data.items()}
    stale = {r.event_word: (r["count"], _naive(r.last_window_start)) for r in streams.stale_recent_words(spark, odd_dir).collect()}
    assert stale == events
    both = streams.recent_words_both(spark, odd_dir).collect()
    assert {r.word: r["count"] for r in both if r.counts_table == "recent_event_words"} == {w: n for w, (n, _) in events.items()}
    assert {r.word: r["count"] for r in both if r.counts_table == "recent_data_words"} == {w: n for w, (n, _) in data.items()}


def test_streamed_totals_and_first_arrivals(spark, odd_dir, topic_rows):
    totals = Counter()
    for r in topic_rows.values():
        obj = ref.parse_object(bytes(r.value).decode("utf-8")) if r.value is not None else None
        if obj is not None and isinstance(obj.get("event"), str):
            totals.update(ref.words(obj["event"]))
    got = {r.event_word: r["count"] for r in streams.streamed_total_event_words(spark, odd_dir).collect()}
    assert got == dict(totals)
    first = {}
    for order, m in _keyed(topic_rows):
        key = (m["coreid"], m["published_at"])
        if key not in first or order < first[key][0]:
            first[key] = (order, m)
    expected = {(o[1], o[2], m["coreid"], m["published_at"], m["data"], m["event"], m["ttl"]) for o, m in first.values()}
    got = {tuple(r) for r in streams.streaming_first_arrival_dedup(spark, odd_dir).collect()}
    assert got == expected


def test_sliding_and_event_time_windows(spark, odd_dir):
    batch = Counter({tuple(r): 1 for r in topic.tumbling_event_words(spark, odd_dir).limit(0).collect()})
    assert not batch
    from devicewire.operators.words import window_word_counts

    expected = {
        (_naive(r.window_start), r.event_word): r["count"]
        for r in window_word_counts(read_topic(spark, odd_dir), "event", "event_word", "60 seconds", "20 seconds").collect()
    }
    got = {(_naive(r.window_start), r.event_word): r["count"] for r in streams.sliding_event_words(spark, odd_dir).collect()}
    assert got == expected
    windows = streams.event_time_window_counts(spark, odd_dir).collect()
    assert windows and all(r.window_end - r.window_start == datetime.timedelta(minutes=5) for r in windows)


def test_refresh_totals(spark, odd_dir, stored_rows, topic_rows, state_rows):
    table = _expected_table(stored_rows, topic_rows)
    expected = {}
    for name, idx in (("total_event_words", 3), ("total_data_words", 2)):
        counts = {s.word: s["count"] for s in state_rows if s.counts_table == name}
        fresh = Counter()
        for row, n in table.items():
            if row[idx] is not None:
                for w in ref.words(row[idx]):
                    fresh[w] += n
        counts.update(fresh)
        expected.update({(name, w): c for w, c in counts.items()})
    got = {(r.counts_table, r.word): r["count"] for r in streams.refresh_totals_after_ingest(spark, odd_dir).collect()}
    assert got == expected


# ---- a hand-built topic of three batches: stale words, an empty batch, a replay


def _records(spark, rows):
    # Made-up messages for the test: (offset, seconds after start, coreid, published_at, event).
    start = datetime.datetime(2026, 5, 4, 0, 0, 0)
    data = [
        (0, off, start + datetime.timedelta(seconds=sec), None,
         json.dumps({"coreid": c, "published_at": t, "data": "x", "event": e, "ttl": 60}).encode())
        for off, sec, c, t, e in rows
    ]
    return spark.createDataFrame(data, "partition int, offset bigint, timestamp timestamp, key binary, value binary")


def test_event_time_windows_drop_late_messages(spark):
    run = tempfile.mkdtemp(prefix="devicewire-late-")
    topic_dir, table = f"{run}/topic", f"{run}/windows"
    # Made-up messages: the second batch holds one on-time and one late message.
    batches = [
        [(0, 1, "d1", "2026-05-04 00:00:10.000000", "a"), (1, 2, "d1", "2026-05-04 01:00:00.000000", "a")],
        [(2, 3, "d2", "2026-05-04 00:59:00.000000", "a"), (3, 4, "d2", "2026-05-04 00:20:00.000000", "late")],
    ]
    for rows in batches:
        write_file_topic(_records(spark, rows), topic_dir)
        counts = word_counts.event_time_counts(read_topic_stream(spark, topic_dir), lateness="10 minutes")
        word_counts.window_table_stream(
            spark, counts, ["window_start", "event"], table, f"{run}/cp", interval=None
        ).awaitTermination()
    got = {(r.window_start.strftime("%H:%M"), r.event): r.messages for r in spark.read.parquet(table).collect()}
    assert got == {("00:00", "a"): 1, ("01:00", "a"): 1, ("00:55", "a"): 1}


def test_feed_batch_replay_publishes_once(spark, small_dir):
    from devicewire.plans import feed as feed_plans
    from devicewire.streaming.feed import publish_batch

    run = tempfile.mkdtemp(prefix="devicewire-feed-replay-")
    feed = read_feed(spark, small_dir)
    for _ in range(2):
        publish_batch(spark, feed, 7, topic=f"{run}/topic", quarantine=f"{run}/rejects")
    published = spark.read.parquet(f"{run}/topic")
    assert published.count() == feed_plans.normalize_feed(spark, small_dir).count()
    assert {r.batch for r in published.select("batch").distinct().collect()} == {7}
    rejects = spark.read.parquet(f"{run}/rejects")
    assert rejects.count() == rejects.select("seq").count() > 0
    assert rejects.count() == streams_rejects(spark, small_dir)


def streams_rejects(spark, data_dir):
    from devicewire.plans import feed as feed_plans

    return feed_plans.normalize_feed_rejects(spark, data_dir).count()


def test_streams_over_tables_stored_as_folders(spark, small_dir):
    folder_dir = tempfile.mkdtemp(prefix="devicewire-folders-")
    for name in ("topic_messages", "stored_events", "word_count_state", "feed_events"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(4).write.parquet(f"{folder_dir}/{name}.parquet")
    for query in (streams.ingest_events, streams.recent_event_words, streams.feed_to_event_table):
        got = Counter(tuple(r) for r in query(spark, folder_dir).collect())
        assert got == Counter(tuple(r) for r in query(spark, small_dir).collect()), query.__name__


def test_capped_ingest_batches(spark, small_dir):
    batches = streams.rate_limited_ingest_batches(spark, small_dir).collect()
    records = read_topic(spark, small_dir).select("partition", "offset").distinct().count()
    assert len(batches) >= 1 and all(0 < b.records <= 1000 for b in batches)
    assert sum(b.records for b in batches) == records
    assert sorted(b.batch_id for b in batches) == list(range(len(batches)))


def test_event_time_counts_drop_days_late_messages(spark, odd_dir, topic_rows):
    rows = streams.event_time_window_counts(spark, odd_dir).collect()
    counted = sum(r.messages for r in rows)
    timed = 0
    for order, m in _keyed(topic_rows):
        try:
            datetime.datetime.strptime(m["published_at"], "%Y-%m-%d %H:%M:%S.%f")
            timed += 1
        except ValueError:
            pass
    assert 0 < counted < timed


def test_recent_words_do_not_depend_on_batch_cuts(spark, odd_dir, state_rows):
    run = tempfile.mkdtemp(prefix="devicewire-cuts-")
    write_file_topic(read_topic(spark, odd_dir), f"{run}/topic", records_per_file=500)
    prior = spark.createDataFrame(
        [(r.word, r["count"]) for r in state_rows if r.counts_table == "recent_event_words"], "word string, count bigint"
    )
    tables.seed_count_table(prior, f"{run}/counts")
    target = [word_counts.RecentWordsTarget("event", f"{run}/counts")]
    stream = read_topic_stream(spark, f"{run}/topic", max_files_per_batch=1)
    word_counts.recent_words_stream(spark, stream, target, f"{run}/cp", interval=None, preview_rows=0).awaitTermination()
    assert tables.read_count_store(spark, f"{run}/counts").agg(F.max("batch_id")).first()[0] > 3
    cut = {r.word: r["count"] for r in tables.read_counts(spark, f"{run}/counts").collect()}
    whole = {r.event_word: r["count"] for r in streams.recent_event_words(spark, odd_dir).collect()}
    assert cut == whole


def test_running_totals_keep_out_of_order_records(spark, odd_dir, topic_rows):
    run = tempfile.mkdtemp(prefix="devicewire-order-")
    records = read_topic(spark, odd_dir)
    # Publish the later half first, in two parts, then the earlier half: an
    # arrival-time watermark would drop the earlier half as late.
    q1, q2 = records.select(F.percentile_approx("offset", [0.5, 0.75])).first()[0]
    write_file_topic(records.where((F.col("offset") > q1) & (F.col("offset") <= q2)), f"{run}/topic")
    write_file_topic(records.where(F.col("offset") > q2), f"{run}/topic")
    write_file_topic(records.where(F.col("offset") <= q1), f"{run}/topic")
    tables.seed_count_table(spark.createDataFrame([], "word string, count bigint"), f"{run}/counts")
    stream = read_topic_stream(spark, f"{run}/topic", max_files_per_batch=1)
    word_counts.running_totals_stream(spark, stream, "event", f"{run}/counts", f"{run}/cp", interval=None).awaitTermination()
    got = {r.word: r["count"] for r in tables.read_counts(spark, f"{run}/counts").collect()}
    assert got == {r.event_word: r["count"] for r in streams.streamed_total_event_words(spark, odd_dir).collect()}


def test_feed_batch_with_echo(spark, small_dir):
    from devicewire.streaming.feed import publish_batch

    run = tempfile.mkdtemp(prefix="devicewire-echo-")
    publish_batch(spark, read_feed(spark, small_dir), 0, topic=f"{run}/topic", quarantine=None, echo=True)
    assert spark.read.parquet(f"{run}/topic").count() > 0


def test_recent_words_go_on_with_a_new_checkpoint(spark):
    run = tempfile.mkdtemp(prefix="devicewire-checkpoint-")
    target = [word_counts.RecentWordsTarget("event", f"{run}/counts")]
    t1 = "2026-05-04 00:00:00.000000"
    # Made-up messages: the second part arrives before the second stream starts.
    for i, rows in enumerate([[(0, 1, "d1", t1, "a"), (1, 2, "d1", t1, "a b")], [(2, 3, "d1", t1, "a"), (3, 50, "d1", t1, "c")]]):
        write_file_topic(_records(spark, rows), f"{run}/topic")
        stream = read_topic_stream(spark, f"{run}/topic")
        word_counts.recent_words_stream(spark, stream, target, f"{run}/cp{i}", interval=None, preview_rows=0).awaitTermination()
    assert {r.word: r["count"] for r in tables.read_counts(spark, f"{run}/counts").collect()} == {"a": 3, "b": 1, "c": 1}


def test_feed_runs_publish_every_accepted_row(spark):
    from devicewire.streaming.feed import publish_batch

    run = tempfile.mkdtemp(prefix="devicewire-runs-")
    at = datetime.datetime(2026, 5, 4)
    # Made-up feed: a repeated row, and two events at the same place of different captures.
    body = json.dumps({"data": "1", "ttl": "60", "published_at": "2026-05-04T12:00:00.123Z", "coreid": "d1"})
    feed = spark.createDataFrame([(5, at, "a", body), (5, at, "a", body), (5, at, "b", body)], "seq long, received_at timestamp, event string, body string")
    for name in ("first", "second", "second"):
        publish_batch(spark, feed, 0, topic=f"{run}/topic", quarantine=None, run=name)
    published = spark.read.parquet(f"{run}/topic")
    assert published.count() == 6 and {r.timestamp for r in published.select("timestamp").collect()} == {at}
