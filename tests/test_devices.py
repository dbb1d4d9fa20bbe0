"""Bucketed sessionization against a plain sort-and-scan of each device."""

import datetime
import random
from collections import defaultdict

from devicewire.operators import devices

START = datetime.datetime(2026, 5, 4, 0, 0, 0)
# Gaps chosen around the session (1800 s) and silence (3600 s) thresholds,
# plus long gaps that leave empty hours between rows.
GAPS = [0.001, 1, 59, 1799.999, 1800, 1800.001, 3599, 3600, 3600.001, 5000, 7201, 36000]


def _rows(seed):
    rng = random.Random(seed)
    rows = []
    for device in range(5):
        t = START + datetime.timedelta(seconds=rng.uniform(0, 7200))
        # One device sends most rows, as a hot device would.
        for _ in range(rng.randint(1, 6) if device else 300):
            rows.append((f"dev{device}", t.strftime("%Y-%m-%d %H:%M:%S.%f")))
            t += datetime.timedelta(seconds=rng.choice(GAPS))
    return rows


def _scan(rows, gap, kind):
    by_device = defaultdict(list)
    for coreid, text in rows:
        by_device[coreid].append(datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f"))
    out = set()
    for coreid, times in by_device.items():
        times.sort()
        if kind == "gaps":
            for a, b in zip(times, times[1:]):
                if (b - a).total_seconds() > gap:
                    out.add((coreid, a, b))
        else:
            start, last, n = times[0], times[0], 1
            for t in times[1:]:
                if (t - last).total_seconds() > gap:
                    out.add((coreid, start, last, n))
                    start, n = t, 0
                last, n = t, n + 1
            out.add((coreid, start, last, n))
    return out


def test_sessions_and_gaps_match_a_scan(spark):
    for seed in range(3):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, "coreid string, published_at string")
        got = {
            (r.coreid, r.session_start.replace(tzinfo=None), r.session_end.replace(tzinfo=None), r.events)
            for r in devices.sessions(df).collect()
        }
        assert got == _scan(rows, 1800, "sessions")
        got = {
            (r.coreid, r.gap_start.replace(tzinfo=None), r.gap_end.replace(tzinfo=None))
            for r in devices.silence_gaps(df).collect()
        }
        assert got == _scan(rows, 3600, "gaps")
