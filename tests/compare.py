"""Order-insensitive comparison of Spark and DuckDB results."""

import datetime
import decimal
import math
from collections import Counter


def normalize(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows_of(records):
    return Counter(tuple(normalize(v) for v in r) for r in records)


def diff(got, expected, limit=5):
    """A short description of how two row multisets differ ('' when equal)."""
    missing = expected - got
    extra = got - expected
    if not missing and not extra:
        return ""
    return f"missing {len(missing)}: {list(missing)[:limit]}; extra {len(extra)}: {list(extra)[:limit]}"
