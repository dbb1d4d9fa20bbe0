"""Reading top-level fields of JSON objects held as text.

Spark's VARIANT parser (``try_parse_json``) gives every field's JSON kind
without a declared schema, which is what validation needs: a reading that is
the number ``5`` must be told apart from the string ``"5"``.  VARIANT keeps
object keys sorted, so the text of a non-string value (``{"t": 20, "msg": "x"}``)
is taken from the original JSON with ``get_json_object``, which keeps key order
but shortens numbers (``20.10`` reads ``20.1``).  That second parse only runs for
the rare non-string values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON kind of each type name schema_of_variant gives for parsed JSON.
KIND_NAMES = (
    ("VOID", "null"),
    ("STRING", "string"),
    ("BIGINT", "integer"),
    ("INT", "integer"),
    ("SMALLINT", "integer"),
    ("TINYINT", "integer"),
    ("DECIMAL", "number"),
    ("DOUBLE", "number"),
    ("FLOAT", "number"),
    ("BOOLEAN", "boolean"),
    ("OBJECT", "object"),
    ("ARRAY", "array"),
)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the objects that session ``spark`` parses repeat a key; the last value counts.

    The setting is a part of every plan that parses JSON.  A stream handles its
    batches in a session of its own, so set this in the session that uses a
    cached batch too: otherwise Spark doesn't find the cache and parses again.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_in_array(text: Column) -> Column:
    """VARIANT of the array ``[text, hash of text]``.

    The parser ignores what follows a complete value.  Inside an array any such
    rest either breaks the array or moves the hash from the second place.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _only_object(array: Column, text: Column) -> Column:
    """The first element of :func:`_parse_in_array` if it is an object and only the hash follows."""
    one = F.try_variant_get(array, "$[1]", "string").eqNullSafe(F.xxhash64(text).cast("string"))
    first = F.try_variant_get(array, "$[0]", "variant")
    return F.when(one & F.schema_of_variant(first).startswith("OBJECT"), first)


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is one JSON object and nothing else, else null."""
    return _only_object(_parse_in_array(text), text)


def with_parsed_object(df: DataFrame, text: Column, text_name: str = "_text", obj_name: str = "_obj") -> DataFrame:
    """``df`` plus ``text`` and its parsed object (:func:`parse_object`).

    Both come out of a one-row generator.  A later filter on anything
    derived from the object then stays above the generator; without it the
    optimizer pushes the filter into the scan and inlines the parse into the
    filter once per reference, parsing every value several times.  Of a key
    that an object repeats, the last value counts.
    """
    allow_repeated_keys(df.sparkSession)
    parsed = F.struct(text.alias(text_name), _parse_in_array(text).alias("_array"))
    parsed = df.select("*", F.inline(F.array(parsed)))
    return parsed.select("*", F.inline(F.array(F.struct(_only_object(F.col("_array"), F.col(text_name)).alias(obj_name))))).drop("_array")


def field_value(obj: Column, name: str) -> Column:
    """The VARIANT value of top-level field ``name``; null when absent."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def json_kind(value: Column) -> Column:
    """JSON kind of a VARIANT value.

    One of ``null``, ``string``, ``integer`` (an integer within 64 bits),
    ``number`` (any other number), ``boolean``, ``object`` or ``array``; SQL
    null when the value itself is absent.  The kind is read off the head of
    ``schema_of_variant`` with one lookup, so the parse feeding it is
    referenced once.
    """
    head = F.substring_index(F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1)
    names = F.create_map(*[F.lit(x) for pair in KIND_NAMES for x in pair])
    return F.try_element_at(names, head)


def field_kind(obj: Column, name: str) -> Column:
    """JSON kind of top-level field ``name`` of a parsed object."""
    return json_kind(field_value(obj, name))


def field_text(obj: Column, text: Column, name: str, kind: Column | None = None) -> Column:
    """Text of top-level field ``name``.

    A JSON string gives its text unchanged; a number, boolean, object or array
    gives its compact JSON text as written (key order kept); null or an absent
    field gives null.  ``text`` is the JSON the object was parsed from and
    ``kind`` may pass an already computed :func:`field_kind`.
    """
    kind = field_kind(obj, name) if kind is None else kind
    shortened = F.get_json_object(text, f"$.{name}")  # a number beyond DOUBLE reads Infinity there
    return (
        F.when(kind == "string", F.try_variant_get(obj, f"$.{name}", "string"))
        .when(kind.isNull() | (kind == "null"), F.lit(None).cast("string"))
        .when(shortened == '"Infinity"', F.regexp_extract(text, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1))
        .when(shortened == '"-Infinity"', F.regexp_extract(text, rf'"{name}"\s*:\s*(-[0-9][0-9.eE+-]*)', 1))
        .otherwise(shortened)
    )
