"""Exact copies, found by comparing recipes of content-defined chunks.

Each text is cut where its own bytes say so, so equal passages give equal
chunks wherever they stand.  A chunk is known by its SHA-256 digest and length
and gets an identifier: the place where it occurs first.  Texts are equal when
their ordered identifiers are.  Only digests and identifiers are shuffled; each
text is read once and never moved.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicewire.llm.staging import Staging
from devicewire.llm.words import mix, text_blocks

SHORTEST, LONGEST = 2048, 65536
#: A cut needs these bits of the rolling sum to be zero: one place in 4,096.
_CUT_BITS = np.uint64(0xFFF << 40)
_GEAR = mix(np.arange(1, 257, dtype=np.uint64))

_CUTS = "row long, doc_id long, text_sha256 string, chunks array<struct<digest: binary, size: int>>"


def chunk_ends(data: bytes) -> list[int]:
    """End offsets of the chunks of ``data``; empty data is one empty chunk.

    A cut depends on the 64 bytes before it.  Chunks hold ``SHORTEST`` to
    ``LONGEST`` bytes; the last may be shorter.
    """
    ends, at, block = [], 0, 1 << 20
    for low in range(0, len(data) if len(data) > SHORTEST else 0, block):
        left = max(0, low - 63)
        sums = _GEAR[np.frombuffer(data, np.uint8, min(len(data), low + block) - left, left)]
        for k in range(6):  # sums over 2, 4, ... 64 bytes
            step = 1 << k
            sums[step:] = sums[step:] + (sums[:-step] << np.uint64(step))
        for cut in (np.flatnonzero(sums & _CUT_BITS == 0) + left + 1).tolist():
            while cut - at > LONGEST:
                at += LONGEST
                ends.append(at)
            if cut > low and cut - at >= SHORTEST:
                ends.append(cut)
                at = cut
    while len(data) - at > LONGEST:
        at += LONGEST
        ends.append(at)
    if at < len(data) or not data:
        ends.append(len(data))
    return ends


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, chunks = [], []
        for _, texts in text_blocks(batch.column("text")):
            for text in texts.cast(pa.large_binary()).to_pylist():
                digests.append(hashlib.sha256(text).hexdigest())
                ends = chunk_ends(text)
                chunks.append([
                    {"digest": hashlib.sha256(text[a:b]).digest(), "size": b - a}
                    for a, b in zip([0, *ends], ends)
                ])
        kind = pa.list_(pa.struct([("digest", pa.binary()), ("size", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(digests, pa.string()), pa.array(chunks, kind)],
            ["row", "doc_id", "text_sha256", "chunks"],
        )


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which of its equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal texts
    the row with the largest doc_id stays (a null doc_id is smaller than any);
    if that doc_id occurs twice in a group, one of its rows is kept.  A null
    text counts as empty.  No rows give no rows.
    """
    stage = Staging(docs.sparkSession, "exact-copies")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text")
    )
    cut = stage.table(rows.mapInArrow(_cut, _CUTS), "chunks")
    chunks = cut.select("row", F.posexplode("chunks").alias("place", "chunk")).select("row", "place", "chunk.*")
    # Aggregates are written before they are joined back, so that a join can split a chunk or text that very many rows have.
    identifiers = stage.table(chunks.groupBy("digest", "size").agg(F.min(F.struct("row", "place")).alias("chunk")), "identifiers")
    recipes = (
        chunks.join(identifiers, ["digest", "size"])
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("place", "chunk"))).alias("parts"))
        .select("row", F.transform("parts", lambda p: p["chunk"]).alias("recipe"))
    )
    known = stage.table(cut.drop("chunks").join(recipes, "row"), "recipes")
    stage.drop("chunks", "identifiers")
    groups = known.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    groups = stage.table(groups, "groups")
    return known.join(groups, "recipe").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text a kept row has.

    Rows are matched by doc_id and text digest, so a repeated row stays
    repeated; a row without a doc_id goes if its text has a copy with one.
    """
    kept = exact_copies(docs).where("kept").select(F.col("doc_id").alias("id"), "text_sha256")
    same = docs["doc_id"].eqNullSafe(kept["id"]) & (
        F.sha2(F.coalesce(docs["text"], F.lit("")).cast("binary"), 256) == kept["text_sha256"]
    )
    return docs.join(kept, same, "left_semi")
