"""Personal data in texts: plain patterns first, then what stands where they stand.

Addresses, phone numbers, network addresses and card numbers have a form of
their own.  Other identifiers, such as a member number, are only known by the
words around them.  These are learned from the plain finds:

1. Every plain find and every other string with a digit or an @ is an instance.
   The two words before it, and the words on both sides, are its patterns.
2. A pattern is trusted when enough of its instances are known and few are not.
   What a trusted pattern holds becomes known to the degree that the pattern is
   trusted, which may lift further patterns.
3. Instances of the patterns trusted in the end are reported as ``other``.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicewire.llm.staging import Staging

KINDS = ["email", "ip", "card", "phone", "other"]
#: Known instances a pattern needs, their least share of all its instances, and rounds of learning.
SUPPORT, TRUST, ROUNDS = 5, 0.8, 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_STRING = re.compile(r"[A-Za-z0-9_+@/:.-]+")
_NUMBER = re.compile(r"[0-9]+")
#: Length of strings that may be identifiers, and how far their surroundings reach.
_SHORTEST, _LONGEST, _AROUND = 5, 64, 48

_SPAN = "struct<kind: int, start: int, stop: int>"
_PARTS = f"row long, doc_id long, base array<{_SPAN}>, seen array<struct<start: int, stop: int, known: boolean, instance: string, patterns: array<string>>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, @ and a dotted domain, in linear time."""
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, last


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def plain_finds(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, stop`` of everything that its form gives away, by kind and start."""
    found = [(0, *span) for span in _emails(text)] if "@" in text else []
    parts = lambda m: [p.lstrip("0") or "0" for p in m[0].split(".")]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p) <= 255 for p in parts(m))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _strings(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Other strings with a digit or an @, outside the spans ``taken`` (in order)."""
    at, after, i = 0, 0, 0
    while sign := _SIGN.search(text, at):
        start = sign.start()
        while i < len(taken) and taken[i][1] <= start:
            after, i = max(after, taken[i][1]), i + 1
        if i < len(taken) and taken[i][0] <= start:
            at = taken[i][1]
            continue
        at = _STRING.match(text, start).end()
        while start > after and start > sign.start() - _LONGEST and _STRING.match(text[start - 1]):
            start -= 1
        stop = start + len(text[start : min(at, start + _LONGEST + 1)].rstrip(".:/-"))
        if _SHORTEST <= stop - start <= _LONGEST and (i == len(taken) or stop <= taken[i][0]):
            yield start, stop


def _patterns(text: str, start: int, stop: int) -> list[str]:
    words = lambda part: [_NUMBER.sub("0", w.lower()) for w in part.split()]
    before = words(text[max(0, start - _AROUND) : start])[-2:]
    after = words(text[stop : stop + _AROUND])[:1]
    found = [" ".join([*before, "_"])] if len(before) == 2 else []
    return found + ([" ".join([before[-1], "_", after[0]])] if before and after else [])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
    seen_kind = pa.struct([
        ("start", pa.int32()), ("stop", pa.int32()), ("known", pa.bool_()),
        ("instance", pa.string()), ("patterns", pa.list_(pa.string())),
    ])
    for batch in batches:
        base, seen = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = plain_finds(text)
            taken = sorted((a, b) for _, a, b in found)
            places = [(a, b, True) for a, b in taken] + [(a, b, False) for a, b in _strings(text, taken)]
            base.append([{"kind": k, "start": a, "stop": b} for k, a, b in found])
            seen.append([
                {"start": a, "stop": b, "known": known, "instance": text[a:b], "patterns": _patterns(text, a, b)}
                for a, b, known in places
            ])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(base, pa.list_(span)), pa.array(seen, pa.list_(seen_kind))],
            ["row", "doc_id", "base", "seen"],
        )


def _trusted(seen: DataFrame, stage: Staging) -> DataFrame | None:
    """``pattern, trust`` of the patterns that mostly hold known instances; None without any."""
    edges = seen.select(F.explode("patterns").alias("pattern"), "instance", "known").groupBy("pattern", "instance")
    edges = stage.table(edges.agg(F.max(F.col("known").cast("double")).alias("known")), "edges-0")
    for turn in range(ROUNDS):
        trust = F.sum("known") / F.count(F.lit(1))
        patterns = edges.groupBy("pattern").agg(trust.alias("trust"), F.sum("known").alias("support"))
        patterns = stage.table(patterns.where((F.col("support") >= SUPPORT) & (F.col("trust") >= TRUST)), f"patterns-{turn}")
        if patterns.isEmpty():
            return None
        if turn < ROUNDS - 1:
            learned = edges.join(patterns, "pattern").where("known < trust").groupBy("instance").agg(F.max("trust").alias("learned"))
            learned = stage.table(learned, f"instances-{turn}")
            if learned.isEmpty():
                break
            known = F.greatest("known", F.coalesce("learned", F.lit(0.0)))
            edges = edges.join(learned, "instance", "left").select("pattern", "instance", known.alias("known"))
            edges = stage.table(edges, f"edges-{turn + 1}")
    return patterns.select("pattern", "trust")


def _listing(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    text = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"]))
    return F.array_join(text, ",")


def find_personal(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs``, one row per row.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans,
    found``.  Spans are ``kind:start:end`` in code points, by kind and then
    start, joined by commas; ``base_sha256`` digests those of the plain
    patterns, ``spans`` lists these and what the learned patterns add
    (``other``), ``found`` has all as an array.  A null text counts as empty
    and has none.  Repeated rows are searched each, but say no more about a
    pattern than one.  No rows give no rows; other columns are ignored.
    """
    stage = Staging(docs.sparkSession, "personal")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = stage.table(rows.mapInArrow(_find, _PARTS), "parts")
    seen = parts.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    patterns = _trusted(seen, stage)
    if patterns is None:
        every = parts.withColumn("found", F.col("base"))
    else:
        added = (
            seen.where("not known")
            .select("row", "start", "stop", F.explode("patterns").alias("pattern"))
            .join(patterns, "pattern")
            .groupBy("row")
            .agg(F.collect_set(F.struct(F.lit(len(KINDS) - 1).alias("kind"), "start", "stop")).alias("added"))
        )
        whole = F.concat("base", F.coalesce("added", F.expr(f"cast(array() as array<{_SPAN}>)")))
        every = parts.join(stage.table(added, "added"), "row", "left").withColumn("found", F.sort_array(whole))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return every.select(
        "doc_id",
        *[number(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])],
        F.sha2(_listing(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _listing(F.col("found")).alias("spans"),
        "found",
    )
