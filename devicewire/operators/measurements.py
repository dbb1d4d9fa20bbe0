"""Measurements inside free-text readings.

A reading may be one number with a unit (``21.5 C``), a list of named numbers
(``t=20, rh=45``) or a JSON object.  A number is an optional minus sign, digits
and an optional dot with digits; JSON objects may spell numbers in any way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicewire.functions.json import json_kind, parse_object

_NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?)"
_SINGLE = rf"^ *{_NUMBER} *([A-Za-z%/]*) *\z"
_NAMED = rf"^ *([^=]*[^= ]) *= *{_NUMBER} *\z"
_ENTRY = "array<struct<name: string, value: double, unit: string>>"


def _entry(name: Column, value: Column, unit: Column | None = None) -> Column:
    unit = F.lit(None).cast("string") if unit is None else unit
    return F.struct(name.alias("name"), value.try_cast("double").alias("value"), unit.alias("unit"))


def measurements_of(text: Column, parsed: Column) -> Column:
    """Array of ``name, value, unit`` in ``text``; ``parsed`` is its JSON object, if it is one."""
    fields = F.filter(
        F.map_entries(F.try_variant_get(parsed, "$", "map<string,variant>")), lambda e: json_kind(e["value"]).isin("integer", "number")
    )
    from_object = F.transform(fields, lambda e: _entry(e["key"], F.try_variant_get(e["value"], "$", "double")))
    unit = F.regexp_extract(text, _SINGLE, 2)
    single = F.array(_entry(F.lit(""), F.regexp_extract(text, _SINGLE, 1), F.when(unit != "", unit)))
    parts = F.filter(F.split(text, ",", -1), lambda p: p.rlike(_NAMED))
    named = F.transform(parts, lambda p: _entry(F.ltrim(F.regexp_extract(p, _NAMED, 1)), F.regexp_extract(p, _NAMED, 2)))
    return F.when(parsed.isNotNull(), from_object).when(text.rlike(_SINGLE), single).otherwise(named).cast(_ENTRY)


def feed_measurements(accepted: DataFrame) -> DataFrame:
    """One row per measurement of accepted feed rows (``seq, body, coreid, published_at, event``).

    Rows of equal ``seq`` count once, and of a name that a reading repeats the
    last number; one aggregation does both.  Numbers beyond DOUBLE are left out.
    """
    keep = ("coreid", "published_at", "event")
    text = accepted.select("seq", *keep, F.inline(F.array(F.struct(F.try_variant_get(parse_object(F.col("body")), "$.data", "string").alias("text")))))
    parsed = text.select("*", F.inline(F.array(F.struct(parse_object(F.col("text")).alias("parsed")))))
    found = parsed.select("seq", *keep, F.posexplode(measurements_of(F.col("text"), F.col("parsed"))).alias("at", "m"))
    last = found.groupBy("seq", "m.name").agg(F.max(F.struct("at", "m.value", "m.unit", *keep)).alias("last"))
    rows = last.select("seq", *[f"last.{c}" for c in keep], "name", "last.value", "last.unit")
    return rows.where(F.abs("value") <= 1.7976931348623157e308)
