"""Physical-plan properties the jobs rely on for speed at scale."""

import datetime
import re
import tempfile

import pytest

from devicewire.plans import feed, tables, topic
from devicewire.sinks import tables as stored
from devicewire.sinks.topic import write_file_topic
from devicewire.sources import read_topic_stream
from devicewire.streaming import feed as feed_stream
from devicewire.streaming import word_counts

PARSING_QUERIES = [
    (feed, "normalize_feed"),
    (feed, "normalize_feed_rejects"),
    (feed, "normalize_feed_unicode"),
    (feed, "validate_feed"),
    (feed, "reject_reason_counts"),
    (feed, "flatten_envelope"),
    (feed, "normalize_timestamp"),
    (feed, "coerce_ttl"),
    (feed, "normalize_sse_captures"),
    (topic, "decode_messages"),
    (topic, "latest_message_per_key"),
    (topic, "message_field_profile"),
    (topic, "missing_field_report"),
    (topic, "late_messages"),
    (topic, "arrival_lag_profile"),
    (topic, "key_collision_report"),
    (topic, "tumbling_event_words"),
    (topic, "tumbling_data_words"),
    (topic, "word_count_reconciliation"),
    (topic, "infer_message_schema"),
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module, name", PARSING_QUERIES)
def test_each_value_is_parsed_once(spark, small_dir, module, name):
    plan = _plan(getattr(module, name)(spark, small_dir))
    assert plan.count("parseJson") == 1
    assert not any("Filter" in line and "parseJson" in line for line in plan.split("\n"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name, column", [("total_event_words", "event"), ("total_data_words", "data")])
def test_totals_read_one_column_and_shuffle_once(spark, small_dir, name, column):
    df = getattr(tables, name)(spark, small_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    executed = _plan(df)
    assert f"ReadSchema: struct<{column}:string>" in executed
    word = f"{column}_word"
    assert len(re.findall(rf"hashpartitioning\({word}#\d+", executed)) <= 2
    assert "partial_count" in plan


def test_no_python_in_table_queries(spark, small_dir):
    for name in ("device_sessions", "device_silence_gaps", "reading_outliers", "top_data_words_per_hour",
                 "approx_daily_active_devices", "heavy_hitter_data_words", "device_share_top"):
        plan = _plan(getattr(tables, name)(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_only_inputs_of_few_partitions_are_spread(spark):
    from devicewire.sources import spread

    cores = spark.sparkContext.defaultParallelism
    many, few = spark.range(100, numPartitions=8), spark.range(100, numPartitions=1)
    assert spread(many) is many
    assert spread(few).rdd.getNumPartitions() == cores and spread(few).count() == 100


@pytest.fixture
def rewrites(monkeypatch):
    """The plans of all writes to keyed tables."""
    plans, write = [], stored.overwrite_partitions
    monkeypatch.setattr(stored, "overwrite_partitions", lambda df, *a: plans.append(_plan(df)) or write(df, *a))
    return plans


@pytest.fixture
def odd_topic(spark):
    """A topic of made-up records: a repeated one, one without a value, no JSON, a null event, and a key that comes twice."""
    run = tempfile.mkdtemp(prefix="devicewire-odd-topic-")
    key = '"coreid": "d", "published_at": "2026-05-04 00:00:00.000000", "ttl": 1, "data": "x"'
    values = [f'{{{key}, "event": "a b"}}', None, "no json", f'{{{key}, "event": null}}', f'{{{key}, "event": "c", "event": "b"}}']
    rows = [(0, i, datetime.datetime(2026, 5, 4), None, v and v.encode()) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows + rows[:1], "partition int, offset bigint, timestamp timestamp, key binary, value binary")
    write_file_topic(records, f"{run}/topic")
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")  # as in a new session
    return run


def test_recent_words_are_merged_from_the_cached_batch(spark, odd_topic, rewrites):
    targets = [word_counts.RecentWordsTarget(f, f"{odd_topic}/{f}", f"{odd_topic}/missing_{f}") for f in ("event", "data")]
    word_counts.recent_words_stream(
        spark, read_topic_stream(spark, f"{odd_topic}/topic"), targets, f"{odd_topic}/checkpoint", interval=None, preview_rows=0,
        memory=f"{odd_topic}/seen",
    ).awaitTermination()
    assert len(rewrites) == 3 and all("InMemoryTableScan" in p for p in rewrites)
    counts = {f: {r.word: r["count"] for r in stored.read_counts(spark, f"{odd_topic}/{f}").collect()} for f in ("event", "data")}
    assert counts == {"event": {"a": 1, "b": 2}, "data": {"x": 3}}
    assert {r.offset for r in spark.read.parquet(f"{odd_topic}/missing_event").collect()} == {1, 2}


def test_the_paced_log_does_not_read_the_feed_again(spark, monkeypatch):
    run, at = tempfile.mkdtemp(prefix="devicewire-paced-log-"), datetime.datetime(2026, 5, 4)
    # Made-up feed: a repeated row, rejects, empty and absent bodies, and a row without a place.
    good = '{"data": "1", "ttl": 60, "published_at": "2026-05-04T12:00:00.123Z", "coreid": "d1"}'
    rows = [(1, good), (1, good), (2, ""), (3, None), (4, "{}"), (5, " "), (6, good), (None, "")]
    feed_rows = spark.createDataFrame([(s, at, "e", b) for s, b in rows], "seq long, received_at timestamp, event string, body string")
    feed_rows.write.parquet(f"{run}/feed")
    plans, log = [], feed_stream.log_paced_intake
    monkeypatch.setattr(feed_stream, "log_paced_intake", lambda df, *a: plans.append(_plan(df)) or log(df, *a))
    feed_stream.publish_batch(
        spark, spark.read.parquet(f"{run}/feed"), 0, topic=f"{run}/topic", quarantine=f"{run}/rejects", run="r", per_file=2, paced_log=f"{run}/log"
    )
    assert [p.count("FileScan") for p in plans] == [1]
    found = feed_stream.paced_intake(spark, f"{run}/log").orderBy("batch").collect()
    assert [tuple(r) for r in found] == [(1, 2, 0, 1, 1, 1), (2, 1, 2, 2, 2, 6)]
    assert {(r.seq, r.body) for r in spark.read.parquet(f"{run}/rejects").collect()} == {(4, "{}"), (5, " ")}
    assert spark.read.parquet(f"{run}/topic").count() == 3
