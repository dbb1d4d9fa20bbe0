"""Measurements in readings, strict JSON and remembered records.  All readings are made up for the tests."""

import datetime
import json
import re
import tempfile

from pyspark.sql import functions as F

from devicewire.functions.json import parse_object
from devicewire.operators.measurements import feed_measurements
from devicewire.operators.messages import decode
from devicewire.plans import feed as feed_plans
from devicewire.plans import tables as table_plans
from devicewire.sinks import tables
from devicewire.streaming import word_counts

NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"


def _expected(text):
    """``name -> (value, unit)`` of one reading, by the rules as they are written down."""
    try:
        parsed = json.loads(text)
    except ValueError:
        parsed = None
    if isinstance(parsed, dict):
        numbers = {k: (float(v), None) for k, v in parsed.items() if isinstance(v, (int, float)) and not isinstance(v, bool)}
    elif m := re.fullmatch(rf" *({NUMBER}) *([A-Za-z%/]*) *", text):
        numbers = {"": (float(m[1]), m[2] or None)}
    else:
        numbers = {}
        for part in text.split(","):
            name, _, value = part.partition("=")
            if name.strip(" ") and re.fullmatch(NUMBER, value.strip(" ")):
                numbers[name.strip(" ")] = float(value.strip(" ")), None
    return {k: v for k, v in numbers.items() if abs(v[0]) < float("inf")}


def test_measurements_of_every_form(spark):
    texts = ["21.5", " -3 C ", "5 %", "km/h 3", "t=20, rh = 45.5 ,x, =3, a=b, t=21", "a b = 1", "a==1", '{"t": 20.5, "n": null, "s": "5", "b": true, "o": {"x": 1}}',
             '{"a": 1}, 2', "{}", "", "1e5", "9" * 400, "t=" + "9" * 400, "1\n", "\t1", "x=1,y=2=3,z= 4", "temp°=3", '{"big": 12345678901234567890123, "e": 1.5e3}']
    rows = [(i, json.dumps({"data": t}), "d", "p", "e") for i, t in enumerate(texts)]
    feed = spark.createDataFrame(rows + rows[:3], "seq long, body string, coreid string, published_at string, event string")
    found = {i: {} for i in range(len(texts))}
    for r in feed_measurements(feed).collect():
        assert r.name not in found[r.seq] and (r.coreid, r.published_at, r.event) == ("d", "p", "e")
        found[r.seq][r.name] = r.value, r.unit
    assert found == {i: _expected(t) for i, t in enumerate(texts)}


def test_feed_measurements_of_the_feed(spark, odd_dir):
    bodies = {r.seq: r.body for r in spark.read.parquet(f"{odd_dir}/feed_events.parquet").collect()}
    accepted = {r.seq: r for r in feed_plans.normalize_feed(spark, odd_dir).collect()}
    expected = {(s, n, *v) for s in accepted for n, v in _expected(json.loads(bodies[s])["data"]).items()}
    rows = feed_plans.feed_measurements(spark, odd_dir).collect()
    assert len(rows) == len(expected) and {(r.seq, r.name, r.value, r.unit) for r in rows} == expected


def test_held_time_of_a_busy_device_adds_up(spark):
    """One device has most of the rows; another is silent for days."""
    start = datetime.datetime(2026, 5, 4, 23, 58)
    rows = [("busy", start + datetime.timedelta(seconds=7 * i), str(i % 9)) for i in range(3000)]
    rows += [("slow", start, "2"), ("slow", start + datetime.timedelta(days=3), "4"), ("once", start, "1")]
    stored = spark.createDataFrame([(c, t.strftime("%Y-%m-%d %H:%M:%S.%f"), v, "e", 1) for c, t, v in rows],
                                   "coreid string, published_at string, data string, event string, ttl long")
    path = tempfile.mkdtemp(prefix="devicewire-held-")
    stored.write.parquet(f"{path}/stored_events.parquet")
    found = table_plans.daily_time_weighted_readings(spark, path).collect()
    held = {}
    for r in found:
        held[r.coreid] = held.get(r.coreid, 0) + r.held_seconds
    assert held == {"busy": 7 * 2999, "slow": 3 * 86400}
    assert [r.mean_value for r in sorted(found, key=lambda r: r.day) if r.coreid == "slow"] == [2.0] * 4


def test_only_whole_objects_and_numbers_as_written(spark):
    texts = ['{"a":1}', '{"a":1},0]', '{"a":1}]', '{"a":1},5', " {} ", "[1]", "5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_object(F.col("t")).isNotNull().alias("ok"))
    assert [r.t for r in rows.collect() if r.ok] == ['{"a":1}', " {} "]
    value = b'{"coreid": -1e400, "published_at": "p", "data": 1e400, "event": "1e400", "ttl": 1}'
    record = spark.createDataFrame([(0, 0, datetime.datetime(2026, 5, 4), bytearray(value))], "partition int, offset long, timestamp timestamp, value binary")
    (r,) = decode(record).collect()
    assert (r.coreid, r.data, r.event) == ("-1e400", "1e400", "1e400")


def test_a_copy_in_a_later_batch_does_not_count(spark):
    run = tempfile.mkdtemp(prefix="devicewire-seen-")
    at = datetime.datetime(2026, 5, 4)
    message = lambda event: bytearray(json.dumps({"event": event}).encode())
    record = lambda partition, offset, event: (partition, offset, at, None, message(event))
    batches = [
        [record(0, 0, "a"), record(0, 1, "a"), record(1, 1, "a"), record(0, 100_000, "b")],
        [record(0, 1, "a"), record(0, 2, "a"), record(0, 100_000, "b"), record(1, 40_000_000, "b")],
        [record(0, i, "a") for i in range(3)] + [record(1, 0, "c")],
    ]
    target = [word_counts.RecentWordsTarget("event", f"{run}/counts")]
    for batch_id in (0, 1, 1, 2):  # the second batch is repeated, as after a failure
        rows = spark.createDataFrame(batches[batch_id], "partition int, offset bigint, timestamp timestamp, key binary, value binary")
        word_counts.apply_recent_batch(spark, rows, batch_id, target, preview_rows=0, run="r", memory=f"{run}/seen")
    assert {r.word: r["count"] for r in tables.read_counts(spark, f"{run}/counts").collect()} == {"a": 4, "b": 2, "c": 1}
