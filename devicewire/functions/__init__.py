"""Column expressions, JVM-side only.

Most are pure ``Column -> Column`` functions; ``with_parsed_object`` and
``with_normalized_time`` add their result to a DataFrame so the optimizer
evaluates the expensive part once per row.
"""

from devicewire.functions.json import (
    field_kind,
    field_text,
    field_value,
    json_kind,
    parse_object,
    with_parsed_object,
)
from devicewire.functions.text import is_ascii, split_words, strip_commas
from devicewire.functions.time import (
    normalize_timestamp,
    parse_stored_time,
    publish_day,
    with_normalized_time,
)
from devicewire.functions.ttl import coerce_ttl, integer_ttl

__all__ = [
    "coerce_ttl",
    "field_kind",
    "field_text",
    "field_value",
    "integer_ttl",
    "is_ascii",
    "json_kind",
    "normalize_timestamp",
    "parse_object",
    "parse_stored_time",
    "publish_day",
    "split_words",
    "strip_commas",
    "with_normalized_time",
    "with_parsed_object",
]
