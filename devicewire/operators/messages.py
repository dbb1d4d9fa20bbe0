"""Decoding and profiling of message-topic records.

A topic record is ``partition, offset, timestamp, key, value``.  A record
delivered twice appears as identical rows with the same partition and
offset; it is one record.  A record whose value, read as UTF-8, is a JSON
object is a message with fields ``coreid, published_at, data, event, ttl``:
a JSON string gives its text, a number, boolean, object or array its compact
JSON text, null or absent gives null, and ``ttl`` is kept only when it is a
JSON integer within 64 bits.  "Later" means greater
``(timestamp, partition, offset)``, the topic's arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicewire.functions.json import field_text, field_value, json_kind, with_parsed_object
from devicewire.functions.time import parse_stored_time
from devicewire.functions.ttl import integer_ttl
from devicewire.schemas import EVENT_KEY, MESSAGE_FIELDS

RECORD_ID = ("partition", "offset")
ARRIVAL_ORDER = ("timestamp", "partition", "offset")
TEXT_FIELDS = ("coreid", "published_at", "data", "event")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset): redelivered copies are identical."""
    return records.dropDuplicates(list(RECORD_ID))


def with_message(records: DataFrame) -> DataFrame:
    """Add ``_text`` (value as UTF-8) and ``_obj`` (the parsed object or null).

    Each value is parsed exactly once, whatever filters follow.
    """
    return with_parsed_object(records, F.col("value").cast("string"))


def message_fields(obj: Column, text: Column) -> list[Column]:
    """The five message columns of a parsed message object."""
    cols = [field_text(obj, text, f).alias(f) for f in TEXT_FIELDS]
    cols.append(integer_ttl(field_value(obj, "ttl")).alias("ttl"))
    return cols


def decode(records: DataFrame, *, deduplicate: bool = True) -> DataFrame:
    """Typed messages: ``partition, offset, timestamp`` and the five fields.

    Records whose value is empty, not JSON, or JSON but not an object give no
    row.  Values are parsed where they are read and redelivered copies are
    removed afterwards, so the shuffle carries decoded fields rather than raw
    JSON; ``deduplicate=False`` skips that step when copies cannot matter.
    """
    parsed = with_message(records.select(*ARRIVAL_ORDER, "value"))
    messages = parsed.where(F.col("_obj").isNotNull()).select(
        "partition", "offset", "timestamp", *message_fields(F.col("_obj"), F.col("_text"))
    )
    return messages.dropDuplicates(list(RECORD_ID)) if deduplicate else messages


def every_message(records: DataFrame) -> DataFrame:
    """One row per record as :func:`decode` has it; the fields are null where the record is no message."""
    parsed = with_message(records.select(*ARRIVAL_ORDER, "value"))
    return parsed.select(*ARRIVAL_ORDER, *message_fields(F.col("_obj"), F.col("_text")))


def keyed_messages(records: DataFrame, *, deduplicate: bool = True) -> DataFrame:
    """Decoded messages whose key ``(coreid, published_at)`` is complete."""
    return decode(records, deduplicate=deduplicate).where(
        F.col("coreid").isNotNull() & F.col("published_at").isNotNull()
    )


def latest_messages(messages: DataFrame) -> DataFrame:
    """The latest message per event key, with its full topic position.

    ``max`` over a struct led by the arrival order picks the latest message;
    it aggregates map-side, so a key sent very often still shuffles little.
    """
    latest = F.max(F.struct(*ARRIVAL_ORDER, "data", "event", "ttl")).alias("m")
    return messages.groupBy(*EVENT_KEY).agg(latest).select(*EVENT_KEY, "m.*")


def latest_per_key(messages: DataFrame) -> DataFrame:
    """The latest message per event key, with its partition and offset.

    Redelivered copies need not be removed first: they cannot change a max.
    """
    return latest_messages(messages).select(
        *EVENT_KEY, "data", "event", "ttl", "partition", "offset"
    )


def earliest_per_key(messages: DataFrame) -> DataFrame:
    """The earliest message per event key, with its partition and offset."""
    first = F.min(F.struct(*ARRIVAL_ORDER, "data", "event", "ttl")).alias("m")
    return messages.groupBy(*EVENT_KEY).agg(first).select(
        "m.partition", "m.offset", *EVENT_KEY, "m.data", "m.event", "m.ttl"
    )


def field_profile(records: DataFrame) -> DataFrame:
    """Per top-level field of the messages: how often it occurs, by JSON kind.

    Columns ``field, messages, null_values, string_values, number_values,
    other_values``; the four kind counts sum to ``messages``.  Each record is
    reduced to its (field, kind) pairs where it is read, so only those pairs
    reach the shuffle that removes redelivered copies.
    """
    parsed = with_message(records.select("partition", "offset", "value"))
    entries = F.map_entries(F.try_variant_get("_obj", "$", "map<string,variant>"))
    kinds = F.transform(entries, lambda e: F.struct(e["key"].alias("field"), json_kind(e["value"]).alias("kind")))
    per_record = parsed.where(F.col("_obj").isNotNull()).select("partition", "offset", kinds.alias("kinds"))
    fields = per_record.dropDuplicates(list(RECORD_ID)).select(F.explode("kinds").alias("k")).select("k.*")
    kind = F.col("kind")

    def kind_count(cond: Column, name: str) -> Column:
        return F.count(F.when(cond, 1)).alias(name)

    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        kind_count(kind == "null", "null_values"),
        kind_count(kind == "string", "string_values"),
        kind_count(kind.isin("integer", "number"), "number_values"),
        kind_count(kind.isin("boolean", "object", "array"), "other_values"),
    )


def records_missing_field(records: DataFrame, field: str = "event", *, deduplicate: bool = True) -> DataFrame:
    """Records that are not JSON objects or lack top-level key ``field``.

    A key holding null or a non-string is present and is not reported.
    Columns ``partition, offset, value`` with the value as text.  Values are
    parsed where they are read; only reported records reach the shuffle that
    removes redelivered copies.
    """
    parsed = with_message(records.select("partition", "offset", "value"))
    missing = F.col("_obj").isNull() | field_value(F.col("_obj"), field).isNull()
    reported = parsed.where(missing).select("partition", "offset", F.col("_text").alias("value"))
    return reported.dropDuplicates(list(RECORD_ID)) if deduplicate else reported


def encode(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """JSON text of each row's message as ``value`` (exactly five keys)."""
    value = F.to_json(
        F.struct(*[F.col(c) for c in MESSAGE_FIELDS]), {"ignoreNullFields": "false"}
    )
    return rows.select(*keep, value.alias("value"))


def repeated_records(records: DataFrame) -> DataFrame:
    """``partition, offset, copies`` for records delivered more than once."""
    return (
        records.groupBy(*RECORD_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def timed_messages(records: DataFrame) -> DataFrame:
    """Messages with string coreid and a readable published_at, plus lag.

    Adds ``published`` (the publish TIMESTAMP) and ``lag_seconds``, arrival
    minus publish time in seconds.  Values are parsed where they are read and
    redelivered copies are removed from the narrow rows afterwards.
    """
    parsed = with_message(records.select(*ARRIVAL_ORDER, "value"))
    obj = F.col("_obj")
    coreid_v = field_value(obj, "coreid")
    published_v = field_value(obj, "published_at")
    pub_text = F.try_variant_get(published_v, "$", "string")
    msgs = parsed.where(
        obj.isNotNull()
        & (json_kind(coreid_v) == "string")
        & (json_kind(published_v) == "string")
    ).select(
        *ARRIVAL_ORDER,
        F.try_variant_get(coreid_v, "$", "string").alias("coreid"),
        pub_text.alias("published_at"),
        parse_stored_time(pub_text).alias("published"),
    )
    lag = (F.unix_micros("timestamp") - F.unix_micros("published")) / F.lit(1_000_000.0)
    timed = msgs.where(F.col("published").isNotNull()).withColumn("lag_seconds", lag)
    return timed.dropDuplicates(list(RECORD_ID))


def late(records: DataFrame, threshold_seconds: float = 300.0) -> DataFrame:
    """Messages that arrived more than ``threshold_seconds`` after publishing."""
    return timed_messages(records).where(F.col("lag_seconds") > threshold_seconds).select(
        "partition", "offset", "coreid", "published_at", "timestamp", "lag_seconds"
    )


def lag_profile(records: DataFrame, threshold_seconds: float = 300.0) -> DataFrame:
    """Per arrival hour: messages, late messages and the largest lag."""
    msgs = timed_messages(records)
    return msgs.groupBy(F.date_trunc("hour", "timestamp").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lag_seconds") > threshold_seconds, 1)).alias("late_messages"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )


def key_collisions(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Event keys carried by two or more messages, and whether they are stored.

    ``variants`` counts distinct ``(data, event, ttl)`` triples, nulls equal.
    The messages and the stored keys go through one union and two
    aggregations: first per key and variant (which also marks stored keys),
    then per key.  Both aggregate map-side, so the topic is parsed once,
    neither input is joined, and a key sent very often still shuffles
    little.
    """
    msgs = keyed_messages(records).select(*EVENT_KEY, "data", "event", "ttl", F.lit(True).alias("_msg"))
    keys = stored.select(
        *EVENT_KEY,
        F.lit(None).cast("string").alias("data"),
        F.lit(None).cast("string").alias("event"),
        F.lit(None).cast("bigint").alias("ttl"),
        F.lit(False).alias("_msg"),
    )
    per_variant = msgs.unionByName(keys).groupBy(*EVENT_KEY, "_msg", "data", "event", "ttl").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_key = per_variant.groupBy(*EVENT_KEY).agg(
        F.sum(F.when(F.col("_msg"), F.col("n"))).alias("messages"),
        F.count(F.when(F.col("_msg"), 1)).alias("variants"),
        F.max(~F.col("_msg")).alias("in_stored"),
    )
    return per_key.where(F.col("messages") >= 2).select(*EVENT_KEY, "messages", "variants", "in_stored")


def arrival_rate(records: DataFrame, interval: str = "5 seconds") -> DataFrame:
    """Records per arrival interval aligned to the Unix epoch."""
    recs = distinct_records(records.select(*ARRIVAL_ORDER))
    return recs.groupBy(F.window("timestamp", interval).start.alias("interval_start")).agg(
        F.count(F.lit(1)).alias("records")
    )


def inferred_schema(records: DataFrame) -> DataFrame:
    """The schema that fits every message, inferred from the data.

    ``schema_of_variant_agg`` merges per-partition schemas, so inference is
    one distributed aggregation; copies of a record cannot change the
    schema, so only the counts look at distinct record ids.  Columns
    ``schema`` (Spark type syntax), ``messages`` and ``records``.
    """
    parsed = with_message(records.select("partition", "offset", "value"))
    record = F.struct(*RECORD_ID)
    # VARIANT says OBJECT where Spark's types say STRUCT.
    schema = F.regexp_replace(F.schema_of_variant_agg(F.col("_obj")), "(^|<|: )OBJECT<", "$1STRUCT<")
    return parsed.agg(
        schema.alias("schema"),
        F.count_distinct(F.when(F.col("_obj").isNotNull(), record)).alias("messages"),
        F.count_distinct(record).alias("records"),
    )
