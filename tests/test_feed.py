"""Feed validation and normalization against the row-by-row rules."""

import json
from collections import Counter

import pytest

from devicewire.operators import feed as ops
from devicewire.plans import feed as plans
from tests import row_rules as ref

BASE = {
    "data": "21,5 C",
    "ttl": "60",
    "published_at": "2016-09-01T12:00:00.123Z",
    "coreid": "d1",
}
ABSENT = object()

# Made-up bodies for the test, one field changed at a time, and the expected
# outcome: the field's normalized value when kept, else the reject reason.
CASES = [
    ("data", "", "keep", ""),
    ("data", "a, b,c", "keep", "a bc"),
    ("data", ABSENT, "reject", "missing_field"),
    ("data", None, "reject", "missing_field"),
    ("data", 5, "reject", "data_not_string"),
    ("data", {"a": 1}, "reject", "data_not_string"),
    ("data", "21°C", "reject", "non_ascii"),
    ("coreid", 123, "keep", "123"),
    ("coreid", ABSENT, "reject", "missing_field"),
    ("coreid", None, "reject", "missing_field"),
    ("published_at", "2016-9-1T2:3:4.5Z", "keep", "2016-09-01 02:03:04.500000"),
    ("published_at", "2016-09-01t12:00:00.123456z", "keep", "2016-09-01 12:00:00.123456"),
    ("published_at", "2016-03-13T02:30:00.0Z", "keep", "2016-03-13 02:30:00.000000"),
    ("published_at", "2016-09-01T12:00:00Z", "reject", "bad_timestamp"),
    ("published_at", "2016-09-01T12:00:00.1234567Z", "reject", "bad_timestamp"),
    ("published_at", "2016-09-01T12:00:00.1+00:00", "reject", "bad_timestamp"),
    ("published_at", "2016-02-30T12:00:00.1Z", "reject", "bad_timestamp"),
    ("published_at", "1899-09-01T12:00:00.1Z", "reject", "bad_timestamp"),
    ("published_at", "2016-009-01T12:00:00.1Z", "reject", "bad_timestamp"),
    ("published_at", "+12016-09-01T12:00:00.1Z", "reject", "bad_timestamp"),
    ("published_at", "2016-09-01T12:00:00.1Z\n", "reject", "bad_timestamp"),
    ("published_at", "2016-09-01T24:00:00.1Z", "reject", "bad_timestamp"),
    ("published_at", "2016-09-01T23:59:60.1Z", "reject", "bad_timestamp"),
    ("published_at", 20160901, "reject", "bad_timestamp"),
    ("ttl", 60, "keep", 60),
    ("ttl", 60.9, "keep", 60),
    ("ttl", -60.9, "keep", -60),
    ("ttl", True, "keep", 1),
    ("ttl", False, "keep", 0),
    ("ttl", "+3600", "keep", 3600),
    ("ttl", "60.5", "reject", "bad_ttl"),
    ("ttl", "", "reject", "bad_ttl"),
    ("ttl", "60\n", "reject", "bad_ttl"),
    ("ttl", [60], "reject", "bad_ttl"),
    ("ttl", 2**64, "reject", "bad_ttl"),
    ("ttl", None, "reject", "missing_field"),
]
OUTPUT_COLUMN = {"data": "data", "coreid": "coreid", "published_at": "published_at", "ttl": "ttl"}


def _body(field, value):
    body = dict(BASE)
    if value is ABSENT:
        del body[field]
    else:
        body[field] = value
    return json.dumps(body)


def _feed(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp, event string, body string")


def test_hand_written_cases(spark):
    rows = [(i, None, "temp, room", _body(f, v)) for i, (f, v, _, _) in enumerate(CASES)]
    got = {r.seq: r for r in ops.validate(_feed(spark, rows)).collect()}
    for i, (field, value, outcome, expected) in enumerate(CASES):
        row = got[i]
        if outcome == "keep":
            assert row.reject_reason is None, (field, value, row.reject_reason)
            assert getattr(row, OUTPUT_COLUMN[field]) == expected, (field, value)
        else:
            assert row.reject_reason == expected, (field, value, row.reject_reason)


def test_base_record_normalizes(spark):
    out = ops.normalize(_feed(spark, [(1, None, "temp, room", json.dumps(BASE))])).collect()
    assert [tuple(r) for r in out] == [(1, "d1", "2016-09-01 12:00:00.123000", "215 C", "temp, room", 60)]


def test_edge_bodies(spark):
    # Made-up bodies for the test: white space, trailing text, arrays, quotes.
    rows = [
        (1, None, "a", ""),
        (2, None, "a", "   "),
        (3, None, "a", '{"data":"x","ttl":1,"published_at":"2016-09-01T12:00:00.1Z","coreid":"c"} trailing'),
        (4, None, "a", "[1, 2]"),
        (5, None, 'say "hi"', '{"data":"x","ttl":1,"published_at":"2016-09-01T12:00:00.1Z","coreid":"c"}'),
        (6, None, "café", '{"data":"x","ttl":1,"published_at":"2016-09-01T12:00:00.1Z","coreid":"c"}'),
        (7, None, "a", '{"data":"x","ttl":1,"published_at":"2016-09-01T12:00:00.1Z","coreid":{"b":1,"a":[1, 2]}}'),
    ]
    got = {r.seq: r for r in ops.validate(_feed(spark, rows)).collect()}
    assert 1 not in got
    assert got[2].reject_reason == "bad_json"
    assert got[3].reject_reason == "bad_json"
    assert got[4].reject_reason == "bad_json"
    assert got[5].reject_reason is None and got[5].event == 'say "hi"'
    assert got[6].reject_reason == "non_ascii"
    assert got[7].reject_reason is None and got[7].coreid == '{"b":1,"a":[1,2]}'
    unicode = {r.seq: r for r in ops.validate(_feed(spark, rows), ascii_only=False).collect()}
    assert unicode[6].reject_reason is None and unicode[6].event == "café"


@pytest.fixture(scope="module")
def odd_feed(spark, odd_dir):
    return [tuple(r) for r in plans.read_feed(spark, odd_dir).select("seq", "event", "body").collect()]


def _expected(odd_feed, ascii_only=True):
    accepted, rejected = [], []
    for seq, event, body in odd_feed:
        if not body:
            continue
        reason, msg = ref.validate(event, body, ascii_only)
        if reason is None:
            accepted.append((seq, *msg))
        else:
            rejected.append((seq, event, body, reason))
    return Counter(accepted), Counter(rejected)


def test_normalize_feed_matches_rules(spark, odd_dir, odd_feed):
    accepted, _ = _expected(odd_feed)
    got = Counter(tuple(r) for r in plans.normalize_feed(spark, odd_dir).collect())
    assert got == accepted


def test_normalize_feed_unicode_matches_rules(spark, odd_dir, odd_feed):
    accepted, _ = _expected(odd_feed, ascii_only=False)
    got = Counter(tuple(r) for r in plans.normalize_feed_unicode(spark, odd_dir).collect())
    assert got == accepted
    strict = Counter(tuple(r) for r in plans.normalize_feed(spark, odd_dir).collect())
    assert not strict - got


def test_rejects_and_outcomes_partition_the_feed(spark, odd_dir, odd_feed):
    _, rejected = _expected(odd_feed)
    got = Counter(tuple(r) for r in plans.normalize_feed_rejects(spark, odd_dir).collect())
    assert got == rejected
    counts = {r.outcome: r.rows for r in plans.reject_reason_counts(spark, odd_dir).collect()}
    assert sum(counts.values()) == len(odd_feed)
    assert counts["skipped_empty"] == sum(1 for _, _, b in odd_feed if not b)
    for reason in ops.REJECT_REASONS:
        assert counts.get(reason, 0) == sum(n for k, n in rejected.items() if k[3] == reason)


def test_flatten_envelope_matches_rules(spark, odd_dir, odd_feed):
    expected = Counter()
    for seq, event, body in odd_feed:
        obj = ref.parse_object(body) if body else None
        if obj is not None:
            expected[(seq, event, *(ref.text_of(obj, f) for f in ("data", "published_at", "ttl", "coreid")))] += 1
    got = Counter(tuple(r) for r in plans.flatten_envelope(spark, odd_dir).collect())
    assert got == expected


def test_timestamp_and_ttl_maps(spark, odd_dir, odd_feed):
    raw_times, ttls = set(), Counter()
    for seq, _, body in odd_feed:
        obj = ref.parse_object(body) if body else None
        if obj is None:
            continue
        if isinstance(obj.get("published_at"), str):
            raw_times.add(obj["published_at"])
        if obj.get("ttl") is not None:
            ttls[(seq, ref.coerce_ttl(obj["ttl"]))] += 1
    got_times = {r.raw_published_at: r.published_at for r in plans.normalize_timestamp(spark, odd_dir).collect()}
    assert got_times == {t: ref.normalize_time(t) for t in raw_times}
    assert Counter(tuple(r) for r in plans.coerce_ttl(spark, odd_dir).collect()) == ttls


def test_drop_empty_and_duplicates(spark, odd_dir, odd_feed):
    kept = plans.drop_empty_bodies(spark, odd_dir)
    assert kept.count() == sum(1 for _, _, b in odd_feed if b)
    seqs = Counter(s for s, _, _ in odd_feed)
    got = {r.seq: r.copies for r in plans.duplicate_feed_frames(spark, odd_dir).collect()}
    assert got == {s: n for s, n in seqs.items() if n > 1}


def test_validate_feed_has_no_parse_in_filter(spark, odd_dir):
    plan = plans.normalize_feed(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    filters = [line for line in plan.split("\n") if "Filter" in line]
    assert all("parseJson" not in line for line in filters)
