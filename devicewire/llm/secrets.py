"""Credentials in texts, with the parts that belong together linked.

Plain patterns find passwords in assignments, access identifiers and long hex
strings wherever they stand.  Some parts are too weak to report alone: a secret
key is any 40 characters, an endpoint any address, an identifier any client or
account number.  They are reported only when a part of another kind stands near
them in the same text, which an interval join over the places of all parts
decides.
"""

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicewire.llm.staging import Staging

#: An assigned value counts from 6 characters, an access identifier from 20, a hex string from 24.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Weak parts: a secret key of 40 mixed characters, the address of a service, and identifiers:
#: those with the prefix of a provider, with a name before them, or before the password in an address.
_KEY = re.compile(r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])")
_ENDPOINT = re.compile(r"\b[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]{4,}")
_IDENTIFIER = re.compile(
    r"""\b(?:ASIA|AROA|AIDA|AKID|LTAI|GOOG)[A-Za-z0-9]{12,}|"""
    r"""(?i:access|client|account|app|tenant|key)[_-]?(?i:id)["']?\x20*[:=]\x20*["']?(?!AKIA)[A-Za-z0-9._-]{6,}""",
    re.A,
)
_USER = re.compile(r"""(?<=://)[^\s/:@"'<>]+(?=:[^\s/@"'<>]+@)""")
#: Code points between two parts that belong together.
SCOPE = 400

_PARTS = "row long, doc_id long, text_key long, base array<struct<start: int, kind: int, stop: int>>, weak array<struct<start: int, kind: int, stop: int>>"
KINDS = ["assign", "access", "hex", "key", "endpoint", "identifier"]


def _base(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _weak(text: str) -> list[tuple[int, int, int]]:
    keys = (m for m in _KEY.finditer(text) if re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]))
    found = [(m.start(), 3, m.end()) for m in keys] + [(m.start(), 5, m.end()) for m in _IDENTIFIER.finditer(text)]
    if "://" in text:
        found += [(m.start(), 4, m.end()) for m in _ENDPOINT.finditer(text)]
        found += [(m.start(), 5, m.end()) for m in _USER.finditer(text)]
    return found


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())]))
    as_rows = lambda spans: [dict(zip(("start", "kind", "stop"), s)) for s in spans]
    for batch in batches:
        base, weak = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            base.append(as_rows(_base(text)))
            weak.append(as_rows(_weak(text)))
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, ["row", "doc_id", "text_key"]), pa.array(base, kind), pa.array(weak, kind)],
            ["row", "doc_id", "text_key", "base", "weak"],
        )


def _linked(parts: DataFrame) -> DataFrame:
    """``row, linked``: the weak parts that lie within ``SCOPE`` of a part of another kind.

    Parts that overlap are one string seen twice, such as a key in an
    assignment, unless one is an identifier, as in an address with a login.
    """
    held = parts.where(F.size("weak") > 0)
    spans = lambda column: held.select("row", F.explode(column).alias("s")).select("row", "s.*")
    block = lambda c: F.floor(F.col(c) / SCOPE)
    others = (
        spans(F.concat("base", "weak"))
        .select("row", F.col("start").alias("from"), F.col("stop").alias("to"), F.col("kind").alias("other"))
        .withColumn("block", F.explode(F.sequence(block("from") - 1, block("to") + 1)))
    )
    near = (F.col("start") <= F.col("to") + SCOPE) & (F.col("stop") >= F.col("from") - SCOPE)
    apart = (F.col("start") >= F.col("to")) | (F.col("stop") <= F.col("from"))
    named = F.col("kind").isin(1, 5) | F.col("other").isin(1, 5)
    weak = spans("weak").withColumn("block", F.explode(F.sequence(block("start"), block("stop"))))
    return (
        weak.join(others, ["row", "block"])
        .where((F.col("kind") != F.col("other")) & near & (apart | named))
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "kind", "stop")).alias("linked"))
    )


def _listing(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    text = F.transform(
        F.sort_array(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])
    )
    return F.array_join(text, ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text of ``docs``, one row per row.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, found,
    text_key``.
    Spans are ``kind:start:end`` in code points, by start and then kind, joined
    by commas; ``base_sha256`` digests those of the plain patterns, ``spans``
    lists these and the linked weak parts (``key``, ``endpoint``,
    ``identifier``), ``found`` has them as an array, ``text_key`` is the xxhash64
    of the text.  A null text counts as empty and has none.  Repeated rows are
    searched each; no rows give no rows.
    """
    stage = Staging(docs.sparkSession, "secrets")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    parts = stage.table(rows.mapInArrow(_find, _PARTS), "parts")
    all_spans = F.concat("base", F.coalesce("linked", F.expr("cast(array() as array<struct<start: int, kind: int, stop: int>>)")))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return parts.join(_linked(parts), "row", "left").select(
        "doc_id",
        number(0).alias("n_assign"),
        number(1).alias("n_access"),
        number(2).alias("n_hex"),
        F.sha2(_listing(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _listing(all_spans).alias("spans"),
        F.sort_array(all_spans).alias("found"),
        "text_key",
    )


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the spans in the last column, which goes."""
    for batch in batches:
        texts, place = [], batch.schema.get_field_index("text")
        for text, spans in zip(batch.column(place).to_pylist(), batch.columns[-1].to_pylist()):
            out, at = [], 0
            for s in spans or []:
                if s["start"] >= at:
                    out += [text[at : s["start"]], f"[{KINDS[s['kind']]}]"]
                at = max(at, s["stop"])
            texts.append("".join([*out, text[at:]]) if spans else text)
        columns = [*batch.columns[:place], pa.array(texts, pa.string()), *batch.columns[place + 1 : -1]]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every found secret replaced by its kind in brackets.

    Overlapping secrets become one.  A column ``n_chars`` follows the new text.
    A null text stays null, repeated rows stay repeated, and no rows give none.
    """
    found = find_secrets(docs).where(F.size("found") > 0).select(
        F.col("doc_id").alias("id"), "text_key", F.col("found").alias("secrets in text")
    ).dropDuplicates(["id", "text_key"])
    same = docs["doc_id"].eqNullSafe(found["id"]) & (F.xxhash64(docs["text"]) == found["text_key"])
    masked = docs.join(found, same, "left").select(*[docs[c] for c in docs.columns], found["secrets in text"]).mapInArrow(_mask, docs.schema)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
