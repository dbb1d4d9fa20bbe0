"""Word splitting and counting."""

import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from devicewire.functions import split_words
from devicewire.operators import words as ops
from devicewire.plans import tables, topic
from devicewire.sources import read_stored_events, read_topic, read_word_count_state
from tests import row_rules as ref

SPLITS = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a ", ["", "a", ""]),
    ("", [""]),
    ("A a.", ["A", "a."]),
    ("a\tb\nc", ["a\tb\nc"]),
    (None, None),
]


def test_split_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in SPLITS], "t string")
    got = [r.w for r in df.select(split_words(F.col("t")).alias("w")).collect()]
    assert got == [w for _, w in SPLITS]


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    return read_stored_events(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def state(spark, odd_dir):
    return read_word_count_state(spark, odd_dir).collect()


def _totals(stored, state, field, table):
    counts = Counter(w for r in stored if getattr(r, field) is not None for w in ref.words(getattr(r, field)))
    prior = {r.word: r["count"] for r in state if r.counts_table == table}
    prior.update(counts)
    return prior


def test_total_words(spark, odd_dir, stored, state):
    got = {r.event_word: r["count"] for r in tables.total_event_words(spark, odd_dir).collect()}
    assert got == _totals(stored, state, "event", "total_event_words")
    got = {r.data_word: r["count"] for r in tables.total_data_words(spark, odd_dir).collect()}
    assert got == _totals(stored, state, "data", "total_data_words")
    both = tables.total_words_both(spark, odd_dir).collect()
    assert {r.word: r["count"] for r in both if r.counts_table == "total_event_words"} == _totals(
        stored, state, "event", "total_event_words"
    )
    assert {r.word: r["count"] for r in both if r.counts_table == "total_data_words"} == _totals(
        stored, state, "data", "total_data_words"
    )


def test_tokenize_round_trip(spark, odd_dir, stored):
    rows = tables.tokenize_event_words(spark, odd_dir).collect()
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r.coreid, r.published_at)].append((r.position, r.word))
    for r in stored:
        if r.event is None:
            assert (r.coreid, r.published_at) not in by_key
            continue
        parts = sorted(by_key[(r.coreid, r.published_at)])
        assert [p for p, _ in parts] == list(range(len(parts)))
        assert " ".join(w for _, w in parts) == r.event


def test_top_words(spark, odd_dir, stored):
    counts = Counter(w for r in stored if r.event is not None for w in ref.words(r.event))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.event_word, r["count"]) for r in tables.top_event_words(spark, odd_dir).orderBy("rank").collect()]
    assert got == [(i + 1, w, n) for i, (w, n) in enumerate(ranked)]


def test_top_data_words_per_hour(spark, odd_dir, stored):
    per_hour = defaultdict(Counter)
    for r in stored:
        if r.data is None:
            continue
        hour = datetime.datetime.strptime(r.published_at[:13], "%Y-%m-%d %H")
        per_hour[hour].update(w for w in ref.words(r.data) if w != "")
    expected = set()
    for hour, counts in per_hour.items():
        for i, (w, n) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]):
            expected.add((hour, i + 1, w, n))
    got = {(r.hour, r.rank, r.data_word, r["count"]) for r in tables.top_data_words_per_hour(spark, odd_dir).collect()}
    assert got == expected


def _window_counts(spark, odd_dir, field, seconds, slide=None):
    unique = {(r.partition, r.offset): r for r in read_topic(spark, odd_dir).collect()}
    counts = Counter()
    for r in unique.values():
        msg = ref.decode_value(bytes(r.value) if r.value is not None else None)
        obj = ref.parse_object(bytes(r.value).decode("utf-8")) if r.value is not None else None
        if obj is None or not isinstance(obj.get(field), str):
            continue
        epoch = r.timestamp.timestamp()
        step = slide or seconds
        start = int(epoch // step) * step
        starts = [s for s in range(start - seconds + step, start + step, step) if s <= epoch < s + seconds]
        for s in starts:
            for w in ref.words(obj[field]):
                counts[(s, w)] += 1
        assert msg is not None
    return counts


def test_tumbling_and_sliding_windows(spark, odd_dir):
    expected = _window_counts(spark, odd_dir, "event", 20)
    got = Counter({(int(r.window_start.timestamp()), r.event_word): r["count"] for r in topic.tumbling_event_words(spark, odd_dir).collect()})
    assert got == expected
    expected = _window_counts(spark, odd_dir, "data", 20)
    got = Counter({(int(r.window_start.timestamp()), r.data_word): r["count"] for r in topic.tumbling_data_words(spark, odd_dir).collect()})
    assert got == expected
    sliding = ops.window_word_counts(read_topic(spark, odd_dir), "event", "event_word", "60 seconds", "20 seconds")
    got = Counter({(int(r.window_start.timestamp()), r.event_word): r["count"] for r in sliding.collect()})
    assert got == _window_counts(spark, odd_dir, "event", 60, 20)


def test_reconciliation(spark, odd_dir, stored):
    unique = {(r.partition, r.offset): r for r in read_topic(spark, odd_dir).collect()}
    streamed = Counter()
    for r in unique.values():
        obj = ref.parse_object(bytes(r.value).decode("utf-8")) if r.value is not None else None
        if obj is not None and isinstance(obj.get("event"), str):
            streamed.update(ref.words(obj["event"]))
    stored_counts = Counter(w for r in stored if r.event is not None for w in ref.words(r.event))
    got = {r.event_word: (r.stored_count, r.streamed_count, r.difference) for r in topic.word_count_reconciliation(spark, odd_dir).collect()}
    words = set(streamed) | set(stored_counts)
    assert got == {w: (stored_counts[w], streamed[w], streamed[w] - stored_counts[w]) for w in words}


def test_messages_without_a_text_event_give_no_words(spark):
    from devicewire.operators.messages import records_missing_field

    # Made-up topic values for the test, including broken JSON.
    values = ['{}', '{bad', '{"event": null}', '{"event": 5}', '{"event": {"a": "b c"}}', '{"event": "x  y"}']
    records = spark.createDataFrame(
        [(0, i, None, None, v.encode()) for i, v in enumerate(values)],
        "partition int, offset bigint, timestamp timestamp, key binary, value binary",
    ).withColumn("timestamp", F.current_timestamp())
    counts = {r.w: r["count"] for r in ops.message_word_counts(records, "event", "w").collect()}
    assert counts == {"x": 1, "": 1, "y": 1}
    reported = {r.value for r in records_missing_field(records, "event").collect()}
    assert reported == {"{}", "{bad"}
