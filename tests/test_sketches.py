"""Estimates against exact answers and their allowed error."""

import math
from collections import Counter, defaultdict

import pytest

from devicewire.plans import tables
from devicewire.sources import read_stored_events
from tests import row_rules as ref


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, odd_dir):
    import os

    data_dir = os.path.join(os.path.dirname(odd_dir), request.param)
    return data_dir, read_stored_events(spark, data_dir).collect()


def test_daily_active_devices(spark, case):
    data_dir, rows = case
    exact = defaultdict(set)
    for r in rows:
        exact[r.published_at[:10]].add(r.coreid)
    got = {str(r.day): r.devices for r in tables.approx_daily_active_devices(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for day, devices in exact.items():
        n = len(devices)
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_distinct_data_words(spark, case):
    data_dir, rows = case
    exact = {w for r in rows if r.data is not None for w in ref.words(r.data)}
    got = tables.approx_distinct_data_words(spark, data_dir).first().distinct_words
    assert abs(got - len(exact)) <= 0.05 * len(exact)


def test_reading_quantiles(spark, case):
    data_dir, rows = case
    import re

    values = defaultdict(list)
    for r in rows:
        if r.event is not None and r.data is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", r.data):
            values[r.event].append(float(r.data))
    got = {r.event: r for r in tables.approx_reading_quantiles(spark, data_dir).collect()}
    assert got.keys() == values.keys()
    for event, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[event].readings == n
        for q, est in ((0.5, got[event].p50), (0.95, got[event].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (event, q, est)
            assert min(abs(rank - target) for rank in ranks) <= max(0.01 * n, 0)


def test_heavy_hitters(spark, case):
    data_dir, rows = case
    counts = Counter(w for r in rows if r.data is not None for w in ref.words(r.data))
    total = sum(counts.values())
    got = {r.data_word: r["count"] for r in tables.heavy_hitter_data_words(spark, data_dir).collect()}
    for word, n in counts.items():
        if n >= 0.001 * total:
            assert word in got
    for word, est in got.items():
        assert counts[word] >= 0.0008 * total
        assert counts[word] - 0.0002 * total <= est <= counts[word]
