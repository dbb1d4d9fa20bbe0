"""Validation and normalization of the raw device feed.

A feed row is ``seq, received_at, event, body``: an event name and the JSON
body the device published.  The body should be an object with ``data``,
``published_at``, ``ttl`` and ``coreid``.  Accepted rows become flat
messages; rejected rows carry the first reason that applies, in this order:

``bad_json``         the body is not a JSON object
``missing_field``    data, published_at, ttl or coreid is absent or null
``data_not_string``  data is not a JSON string
``non_ascii``        event, data or coreid holds a non-ASCII character
``bad_timestamp``    published_at is not a string in the feed time format
``bad_ttl``          ttl cannot be read as a 64-bit integer

Rows with an empty body are keep-alives: they are skipped, not rejected.
Every step is a column expression, so validation is one narrow stage with no
shuffle, whether the feed is a batch or a stream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicewire.functions.json import field_text, field_value, json_kind, with_parsed_object
from devicewire.functions.text import is_ascii, strip_commas
from devicewire.functions.time import with_normalized_time
from devicewire.functions.ttl import coerce_ttl

# Body fields a valid envelope must carry.
ENVELOPE_FIELDS = ("data", "published_at", "ttl", "coreid")

# Reject reasons in the order they are tested.
REJECT_REASONS = (
    "bad_json",
    "missing_field",
    "data_not_string",
    "non_ascii",
    "bad_timestamp",
    "bad_ttl",
)
SKIPPED_EMPTY = "skipped_empty"
ACCEPTED = "accepted"

MESSAGE_COLUMNS = ("coreid", "published_at", "data", "event", "ttl")


def drop_empty(feed: DataFrame, body: str = "body") -> DataFrame:
    """Rows whose body has at least one character (keep-alives removed)."""
    return feed.where(F.length(body) > 0)


def _coreid_text(value: Column, kind: Column, body: Column) -> Column:
    """A string as is, a number as its integer text, else its JSON text."""
    integer_text = F.coalesce(
        F.try_variant_get(value, "$", "bigint").cast("string"),
        F.try_variant_get(value, "$", "decimal(38,0)").cast("string"),
    )
    return (
        F.when(kind == "string", F.try_variant_get(value, "$", "string"))
        .when(kind.isin("integer", "number"), integer_text)
        .when(kind.isNull() | (kind == "null"), F.lit(None).cast("string"))
        .otherwise(F.get_json_object(body, "$.coreid"))
    )


def with_envelope(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the parsed body ``_obj`` and each envelope field's VARIANT and kind.

    Columns ``_obj``, ``_<field>_v`` and ``_<field>_k`` feed the rules below;
    :func:`validate` drops them again.
    """
    out = with_parsed_object(df, F.col(body), text_name="_body_text")
    out = out.withColumns({f"_{f}_v": field_value(F.col("_obj"), f) for f in ENVELOPE_FIELDS})
    return out.withColumns({f"_{f}_k": json_kind(F.col(f"_{f}_v")) for f in ENVELOPE_FIELDS})


def validate(
    feed: DataFrame,
    *,
    ascii_only: bool = True,
    skip_empty: bool = True,
    event: str = "event",
    body: str = "body",
) -> DataFrame:
    """Tag each non-empty row with ``reject_reason`` and its normalized fields.

    Keeps the input columns and adds ``reject_reason`` (null when accepted)
    and the message columns ``coreid, published_at, data, ttl`` plus
    ``event`` unchanged; the message columns are only meaningful for accepted
    rows.  ``ascii_only=False`` keeps non-ASCII text instead of rejecting it;
    ``skip_empty=False`` keeps empty bodies (tagged ``bad_json``).
    """
    env = with_envelope(drop_empty(feed, body) if skip_empty else feed, body)
    body_col = F.col(body)
    data_text = F.when(F.col("_data_k") == "string", F.try_variant_get("_data_v", "$", "string"))
    coreid_text = _coreid_text(F.col("_coreid_v"), F.col("_coreid_k"), body_col)
    raw_time = F.when(
        F.col("_published_at_k") == "string",
        F.try_variant_get("_published_at_v", "$", "string"),
    )
    ttl = coerce_ttl(F.col("_ttl_v"), F.col("_ttl_k"))
    env = with_normalized_time(env.withColumn("_published_raw", raw_time), "_published_raw", "_published_t")
    missing = F.lit(False)
    for f in ENVELOPE_FIELDS:
        missing = missing | F.col(f"_{f}_k").isNull() | (F.col(f"_{f}_k") == "null")
    non_ascii = ~(is_ascii(F.col(event)) & is_ascii(F.col("_data_t")) & is_ascii(F.col("_coreid_t")))
    reason = (
        F.when(F.col("_obj").isNull(), "bad_json")
        .when(missing, "missing_field")
        .when(F.col("_data_k") != "string", "data_not_string")
        .when(non_ascii if ascii_only else F.lit(False), "non_ascii")
        .when(F.col("_published_t").isNull(), "bad_timestamp")
        .when(F.col("_ttl_t").isNull(), "bad_ttl")
    )
    tagged = env.withColumns({"_data_t": data_text, "_coreid_t": coreid_text, "_ttl_t": ttl})
    result = F.struct(
        reason.alias("reject_reason"),
        F.col("_coreid_t").alias("coreid"),
        F.col("_published_t").alias("published_at"),
        strip_commas(F.col("_data_t")).alias("data"),
        F.col("_ttl_t").alias("ttl"),
    )
    # The verdict comes out of a one-row generator.  A filter on it then stays
    # above the generator instead of being pushed below with the whole rule
    # chain (field lookups, time and ttl rules) inlined once per reference, so
    # every rule runs once per row and the generated code stays small.
    inputs = [c for c in feed.columns if c not in MESSAGE_COLUMNS or c == event]
    return tagged.select(*inputs, F.inline(F.array(result)))


def accepted_messages(validated: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Accepted rows of :func:`validate` as ``keep`` columns plus the message."""
    return validated.where(F.col("reject_reason").isNull()).select(*keep, *MESSAGE_COLUMNS)


def rejected_rows(validated: DataFrame, keep: tuple[str, ...] = ("seq", "event", "body")) -> DataFrame:
    """Rejected rows of :func:`validate` with their ``reject_reason``."""
    return validated.where(F.col("reject_reason").isNotNull()).select(*keep, "reject_reason")


def normalize(feed: DataFrame, *, ascii_only: bool = True) -> DataFrame:
    """Accepted feed rows as ``seq, coreid, published_at, data, event, ttl``."""
    return accepted_messages(validate(feed, ascii_only=ascii_only))


def outcome_counts(feed: DataFrame) -> DataFrame:
    """Rows per validation outcome: ``skipped_empty``, ``accepted`` or a reason.

    One pass and one small aggregation; the counts sum to the input size.
    """
    tagged = validate(feed.select("seq", "event", "body"), skip_empty=False)
    outcome = (
        F.when(F.coalesce(F.length("body"), F.lit(0)) == 0, F.lit(SKIPPED_EMPTY))
        .otherwise(F.coalesce("reject_reason", F.lit(ACCEPTED)))
    )
    return (
        tagged.select(outcome.alias("outcome"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def flatten_envelope(feed: DataFrame) -> DataFrame:
    """The four body fields as text next to the event name, before validation.

    One row per row whose body is a JSON object: ``seq, event, data,
    published_at, ttl, coreid``.  Strings keep their text; numbers, booleans,
    objects and arrays give their compact JSON text; null or absent gives null.
    """
    env = with_envelope(feed.select("seq", "event", "body"))
    return env.where(F.col("_obj").isNotNull()).select(
        "seq",
        "event",
        *[
            field_text(F.col("_obj"), F.col("body"), f, F.col(f"_{f}_k")).alias(f)
            for f in ("data", "published_at", "ttl", "coreid")
        ],
    )


def published_time_map(feed: DataFrame) -> DataFrame:
    """Each distinct raw publish time (a JSON string) and its normalized text."""
    env = with_envelope(feed.select("body"))
    raw = env.where(F.col("_published_at_k") == "string").select(
        F.try_variant_get("_published_at_v", "$", "string").alias("raw_published_at")
    )
    return with_normalized_time(raw.distinct(), "raw_published_at", "published_at")


def ttl_values(feed: DataFrame) -> DataFrame:
    """``seq, ttl`` for rows whose body object has a non-null ttl field."""
    env = with_envelope(feed.select("seq", "body"))
    present = F.col("_ttl_k").isNotNull() & (F.col("_ttl_k") != "null")
    return env.where(F.col("_obj").isNotNull() & present).select(
        "seq", coerce_ttl(F.col("_ttl_v"), F.col("_ttl_k")).alias("ttl")
    )


def repeated_seqs(feed: DataFrame) -> DataFrame:
    """``seq, copies`` for every seq captured more than once."""
    return (
        feed.groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )

