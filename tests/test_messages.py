"""Topic decoding, profiling and reports against the row-by-row rules."""

import datetime
from collections import Counter, defaultdict

import pytest

from devicewire.plans import topic as plans
from devicewire.sources import read_stored_events, read_topic
from tests import row_rules as ref


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    rows = read_topic(spark, odd_dir).collect()
    unique = {}
    for r in rows:
        unique[(r.partition, r.offset)] = r
    return rows, unique


def _messages(unique):
    out = {}
    for key, r in unique.items():
        msg = ref.decode_value(bytes(r.value) if r.value is not None else None)
        if msg is not None:
            out[key] = (r, msg)
    return out


def test_decode_matches_rules(spark, odd_dir, records):
    _, unique = records
    expected = {
        key: (r.timestamp, m["coreid"], m["published_at"], m["data"], m["event"], m["ttl"])
        for key, (r, m) in _messages(unique).items()
    }
    got = {
        (r.partition, r.offset): (r.timestamp, r.coreid, r.published_at, r.data, r.event, r.ttl)
        for r in plans.decode_messages(spark, odd_dir).collect()
    }
    assert got == expected


def test_latest_message_per_key(spark, odd_dir, records):
    _, unique = records
    latest = {}
    for (p, o), (r, m) in _messages(unique).items():
        if m["coreid"] is None or m["published_at"] is None:
            continue
        key = (m["coreid"], m["published_at"])
        order = (r.timestamp, p, o)
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, (m["data"], m["event"], m["ttl"], p, o))
    got = {
        (r.coreid, r.published_at): (r.data, r.event, r.ttl, r.partition, r.offset)
        for r in plans.latest_message_per_key(spark, odd_dir).collect()
    }
    assert got == {k: v for k, (_, v) in latest.items()}


def test_field_profile(spark, odd_dir, records):
    _, unique = records
    expected = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in unique.values():
        obj = ref.parse_object(bytes(r.value).decode("utf-8")) if r.value is not None else None
        if obj is None:
            continue
        for field, value in obj.items():
            k = ref.kind(value)
            slot = {"null": 1, "string": 2, "integer": 3, "number": 3}.get(k, 4)
            expected[field][0] += 1
            expected[field][slot] += 1
    got = {
        r.field: [r.messages, r.null_values, r.string_values, r.number_values, r.other_values]
        for r in plans.message_field_profile(spark, odd_dir).collect()
    }
    assert got == dict(expected)


def test_missing_field_report(spark, odd_dir, records):
    _, unique = records
    expected = set()
    for (p, o), r in unique.items():
        text = bytes(r.value).decode("utf-8") if r.value is not None else None
        obj = ref.parse_object(text)
        if obj is None or "event" not in obj:
            expected.add((p, o, text))
    got = {tuple(r) for r in plans.missing_field_report(spark, odd_dir).collect()}
    assert got == expected


def test_redelivered_and_arrival_rate(spark, odd_dir, records):
    rows, unique = records
    copies = Counter((r.partition, r.offset) for r in rows)
    got = {(r.partition, r.offset): r.copies for r in plans.redelivered_records(spark, odd_dir).collect()}
    assert got == {k: n for k, n in copies.items() if n > 1}
    per_interval = Counter()
    for r in unique.values():
        seconds = int(r.timestamp.timestamp()) // 5 * 5
        per_interval[datetime.datetime.fromtimestamp(seconds, datetime.timezone.utc).replace(tzinfo=None)] += 1
    got = {
        r.interval_start.replace(tzinfo=None) if r.interval_start.tzinfo else r.interval_start: r.records
        for r in plans.arrival_rate_per_interval(spark, odd_dir).collect()
    }
    assert sum(got.values()) == len(unique)
    assert len(got) == len(per_interval)


def test_late_messages_and_lag_profile(spark, odd_dir, records):
    _, unique = records
    expected = {}
    for (p, o), r in unique.items():
        obj = ref.parse_object(bytes(r.value).decode("utf-8")) if r.value is not None else None
        if obj is None or not isinstance(obj.get("coreid"), str) or not isinstance(obj.get("published_at"), str):
            continue
        try:
            pub = datetime.datetime.strptime(obj["published_at"], "%Y-%m-%d %H:%M:%S.%f")
        except ValueError:
            continue
        arrived = r.timestamp.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        lag = (arrived - pub).total_seconds()
        if lag > 300:
            expected[(p, o)] = lag
    got = {(r.partition, r.offset): r.lag_seconds for r in plans.late_messages(spark, odd_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)
    profile = plans.arrival_lag_profile(spark, odd_dir).collect()
    assert sum(r.late_messages for r in profile) == len(expected)


def test_key_collisions(spark, odd_dir, records):
    _, unique = records
    by_key = defaultdict(list)
    for (r, m) in _messages(unique).values():
        if m["coreid"] is not None and m["published_at"] is not None:
            by_key[(m["coreid"], m["published_at"])].append((m["data"], m["event"], m["ttl"]))
    stored = {(r.coreid, r.published_at) for r in read_stored_events(spark, odd_dir).collect()}
    expected = {
        k: (len(v), len(set(v)), k in stored) for k, v in by_key.items() if len(v) >= 2
    }
    got = {
        (r.coreid, r.published_at): (r.messages, r.variants, r.in_stored)
        for r in plans.key_collision_report(spark, odd_dir).collect()
    }
    assert got == expected
