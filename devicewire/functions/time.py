"""Publish-time expressions.

Feed times look like ``2016-09-01T12:00:00.123Z``.  The accepted form, read
case-insensitively, is a four-digit year of at least 1900, one- or two-digit
month, day, hour, minute and second, one to six fraction digits and a literal
``Z``; the date and time must exist.  Accepted times are rewritten as
``yyyy-MM-dd HH:mm:ss.ffffff`` without any zone conversion.  The rewrite is
built from the parsed fields, so the session time zone never shifts a time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The accepted shape of a feed publish time, after upper-casing.
FEED_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}Z\z"
)

# Format of stored publish times (UTC).
STORED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _time_parts(upper: Column) -> Column:
    """Fields of an upper-cased feed time: six integers, then the fraction."""
    return F.split(upper, "[-T:.Z]", -1)


def _normalized_from_parts(upper: Column, parts: Column) -> Column:
    field = [F.try_element_at(parts, F.lit(i + 1)) for i in range(7)]
    year, month, day, hour, minute, second = (f.try_cast("int") for f in field[:6])
    valid = (
        upper.rlike(FEED_TIME_PATTERN)
        & (year >= 1900)
        & (hour <= 23)
        & (minute <= 59)
        & (second <= 59)
        & F.try_make_timestamp_ntz(year, month, day, hour, minute, second).isNotNull()
    )
    # The pattern fixed every field to one or two digits (four for the
    # year), so padding the text gives the canonical form directly.
    two = [F.lpad(f, 2, "0") for f in field[1:6]]
    text = F.concat(
        field[0], F.lit("-"), two[0], F.lit("-"), two[1], F.lit(" "),
        two[2], F.lit(":"), two[3], F.lit(":"), two[4], F.lit("."), F.rpad(field[6], 6, "0"),
    )
    return F.when(valid, text)


def normalize_timestamp(raw: Column) -> Column:
    """Rewrite a feed publish time as ``yyyy-MM-dd HH:mm:ss.ffffff``.

    Null when ``raw`` does not follow :data:`FEED_TIME_PATTERN`, names a day
    or time that does not exist, or lies before 1900.  Inside larger
    expressions prefer :func:`with_normalized_time`, which computes the
    field split once.
    """
    upper = F.upper(raw)
    return _normalized_from_parts(upper, _time_parts(upper))


def with_normalized_time(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add column ``out``: :func:`normalize_timestamp` of column ``raw``.

    The upper-cased text and its fields are separate projections, so the
    optimizer keeps one evaluation of each instead of inlining them into
    every use; that keeps the generated code small and fast.
    """
    staged = df.withColumn("_time_upper", F.upper(F.col(raw)))
    staged = staged.withColumn("_time_parts", _time_parts(F.col("_time_upper")))
    return staged.withColumn(
        out, _normalized_from_parts(F.col("_time_upper"), F.col("_time_parts"))
    ).drop("_time_upper", "_time_parts")


def parse_stored_time(text: Column) -> Column:
    """TIMESTAMP of a stored publish time ``yyyy-MM-dd HH:mm:ss.ffffff`` (UTC).

    The literal zone suffix makes the instant independent of the session time
    zone; text of any other shape gives null.
    """
    # The format also reads shorter fractions; its other fields have one width.
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(STORED_TIME_FORMAT + "X"))
    return F.when(F.length(text) == len(STORED_TIME_FORMAT), parsed)


def publish_day(text: Column) -> Column:
    """DATE in the first ten characters of a stored publish time."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
