"""Time-to-live expressions.

Feed events carry ``ttl`` loosely typed.  The feed rule accepts a JSON
integer, any other number truncated toward zero, ``true``/``false`` as 1/0,
or a string of ASCII digits with an optional sign; the result must fit in 64
bits.  Topic messages are stricter: only a JSON integer within 64 bits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from devicewire.functions.json import json_kind

# A ttl given as text: digits with an optional sign, nothing else.
TTL_TEXT_PATTERN = r"^[+-]?[0-9]+\z"


def coerce_ttl(value: Column, kind: Column | None = None) -> Column:
    """BIGINT of a feed ttl VARIANT by the feed rule, else null."""
    kind = json_kind(value) if kind is None else kind
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(
            kind.isin("integer", "number", "boolean"),
            F.try_variant_get(value, "$", "bigint"),
        )
        .when(
            (kind == "string") & as_text.rlike(TTL_TEXT_PATTERN),
            as_text.try_cast("bigint"),
        )
    )


def integer_ttl(value: Column, kind: Column | None = None) -> Column:
    """BIGINT of a message ttl VARIANT when it is a JSON integer, else null."""
    kind = json_kind(value) if kind is None else kind
    return F.when(kind == "integer", F.try_variant_get(value, "$", "bigint"))
