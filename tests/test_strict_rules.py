"""Small rows, made up for these tests, at the edges of the JSON, time and table rules."""

import pytest
from pyspark.sql import functions as F

from devicewire.functions.json import with_parsed_object
from devicewire.functions.time import parse_stored_time, publish_day
from devicewire.operators.devices import sessions, silence_gaps
from devicewire.operators.messages import inferred_schema
from devicewire.session import new_run_dir
from devicewire.sinks import tables


@pytest.mark.parametrize(
    "text, parsed",
    [
        ('{"a":1}', '{"a":1}'),
        (' {"a":1, "a":2}\n', '{"a":2}'),
        ("{}", "{}"),
        ('{"a":1} {"b":2}', None),
        ('{"a":1},{"b":2}', None),
        ('{"a":1},0', None),
        ('{"a":1}}', None),
        ('{"a":1}],[0', None),
        ('[{"a":1}]', None),
        ("null", None),
        ("", None),
    ],
)
def test_only_a_single_json_object_is_one(spark, text, parsed):
    rows = with_parsed_object(spark.createDataFrame([(text,)], "t string"), F.col("t"))
    assert rows.select(F.col("_obj").cast("string")).first()[0] == parsed


def test_stored_times_have_six_fraction_digits(spark):
    times = spark.createDataFrame([("2026-05-04 12:00:00.123",), ("2026-05-04 12:00:00.123000",)], "t string")
    assert [r[0] for r in times.select(parse_stored_time(F.col("t")).isNotNull()).collect()] == [False, True]


def test_inferred_schema_can_be_read_as_a_schema(spark):
    value = b'{"a": 1, "b": [{"c": "x"}], "d": {"e": true}}'
    records = spark.createDataFrame([(0, 1, value)], "partition int, offset long, value binary")
    found = inferred_schema(records).first()["schema"]
    read = spark.createDataFrame([(value.decode(),)], "v string").select(F.from_json("v", found).alias("v")).first()["v"]
    assert (read.a, read.b[0].c, read.d.e) == (1, "x", True)


def test_another_bucket_count_is_refused(spark):
    path = f"{new_run_dir(spark, 'buckets')}/counts"
    counts = spark.createDataFrame([("on", 3), ("off", 2)], "word string, count long")
    tables.replace_counts(spark, counts, path, 0, buckets=4)
    with pytest.raises(ValueError, match="has 4 buckets, not 8"):
        tables.replace_counts(spark, counts, path, 1, buckets=8)
    tables.replace_counts(spark, counts, path, 1, buckets=4)
    assert tables.read_counts(spark, path).count() == 2


def test_rows_without_a_publish_day_stay(spark):
    path = f"{new_run_dir(spark, 'empty-time')}/rows"
    for device in ("a", "b"):
        row = spark.createDataFrame([(device, "")], "coreid string, published_at string")
        row = row.withColumn("day", publish_day(F.col("published_at")))
        tables.upsert_keyed(spark, row, path, ["coreid", "published_at"], "day")
    assert spark.read.parquet(path).count() == 2


def test_silence_of_exactly_the_limit_joins_a_session(spark):
    times = ["12:00:00.000000", "12:30:00.000000", "12:30:00.000000", "13:00:00.000001", "15:00:00.000000"]
    rows = spark.createDataFrame([("d", f"2026-05-04 {t}") for t in times], "coreid string, published_at string")
    found = sessions(rows).orderBy("session_start").collect()
    assert [r.events for r in found] == [3, 1, 1]
    assert [r.gap_seconds for r in silence_gaps(rows).collect()] == [7199.999999]
