"""Removing passages that repeat, with a compacted De Bruijn graph.

Every run of ``WINDOW`` words is an edge of the graph.  Consecutive edges around
the same word group, the one with the smallest hash in each, form a path.  Equal
passages thus cut into equal paths wherever they stand, and a path is one row
instead of one per edge.

* A path whose word group occurs in no other path does not branch.  All its
  occurrences but the first are repeats, edge by edge.
* Where paths branch, their edges are compared one by one.

Every repeat knows its source, the first place of its path or edge.  Repeats that
follow each other both in their text and at their source are compacted into one
long span.  Spans are then verified: the words at the source and in the text must
have the same SHA-256 digest, or nothing is removed.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicewire.llm.staging import Staging
from devicewire.llm.words import Words, find_words, mix, text_blocks, windows

WINDOW, ANCHOR = 20, 6
#: Spans are cut where their source passes a multiple of this many words, so that
#: the passages of a source to be read are bounded by its length, not by its copies.
PASSAGE = 128

_PATHS = "doc_id long, text_key long, anchor long, path long, start int, edges int"
_EDGES = "doc_id long, text_key long, edge long, check long, start int"
_PASSAGES = "doc_id long, text_key long, start int, words int, source_id long, source_key long, source_start int"
_DIGESTS = "source_id long, source_key long, source_start int, words int, digest binary"
_KEPT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _edges(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of a block, their text, and their start in it."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    every = windows(words.hashes, WINDOW)
    inside = np.flatnonzero(text[: len(every)] == text[WINDOW - 1 :]) if len(every) else np.empty(0, np.int64)
    return every, inside, text


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_blocks(batch.column("text")):
            words = find_words(texts)
            every, inside, text = _edges(words)
            if not len(inside):
                continue
            low, span = windows(words.hashes, ANCHOR), 1
            goal, at_word = WINDOW - ANCHOR + 1, np.arange(len(low))
            while span < goal:  # the smallest group hash in each window and its first place, by doubling
                step = min(span, goal - span)
                left = low[:-step] <= low[step:]
                at_word = np.where(left, at_word[:-step], at_word[step:])
                low = np.where(left, low[:-step], low[step:])
                span += step
            anchor, of, at_word = low[inside], text[inside], at_word[inside]
            new = np.ones(len(inside), bool)
            new[1:] = (at_word[1:] != at_word[:-1]) | (of[1:] != of[:-1])
            first = np.flatnonzero(new)
            path = np.add.reduceat(mix(every[inside] + np.uint64(1)) * _position(new, first), first)
            edges = np.diff(np.append(first, len(inside)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(at, len(texts)).take(pa.array(of[first])),
                    batch.column("text_key").slice(at, len(texts)).take(pa.array(of[first])),
                    pa.array(anchor[first].view(np.int64)),
                    pa.array(path.view(np.int64)),
                    pa.array((inside[first] - words.first[of[first]]).astype(np.int32)),
                    pa.array(edges.astype(np.int32)),
                ],
                ["doc_id", "text_key", "anchor", "path", "start", "edges"],
            )


def _position(new: np.ndarray, first: np.ndarray) -> np.ndarray:
    """An odd number for each edge's place in its path, so that order counts."""
    place = np.arange(len(new)) - np.repeat(first, np.diff(np.append(first, len(new))))
    return (2 * place + 1).astype(np.uint64)


def _open_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every edge of the paths listed in ``spans``."""
    for batch in batches:
        for at, texts in text_blocks(batch.column("text")):
            words = find_words(texts)
            every, _, _ = _edges(words)
            check = windows(mix(words.hashes), WINDOW)
            spans = batch.column("spans").slice(at, len(texts)).to_pylist()
            text, start = [], []
            for i, listed in enumerate(spans):
                for s in listed:
                    start.append(np.arange(s["start"], s["start"] + s["edges"]))
                    text.append(np.full(s["edges"], i))
            text, start = np.concatenate(text), np.concatenate(start)
            place = words.first[text] + start
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(at, len(texts)).take(pa.array(text)),
                    batch.column("text_key").slice(at, len(texts)).take(pa.array(text)),
                    pa.array(every[place].view(np.int64)),
                    pa.array(check[place].view(np.int64)),
                    pa.array(start.astype(np.int32)),
                ],
                ["doc_id", "text_key", "edge", "check", "start"],
            )


def _parts(batches: Iterator[pa.RecordBatch], most: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """The texts of ``batches`` in runs that list about ``most`` spans, so that their number does not decide the memory used."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column("spans")), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def _compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Long spans from the repeats of each text, cut into passages of their source."""
    for batch in _parts(batches):
        listed = batch.column("spans")
        of = np.repeat(np.arange(len(batch)), listed.value_lengths().to_numpy())
        start, edges, source, key, source_start = (c.to_numpy().astype(np.int64) for c in listed.flatten().flatten())
        order = np.lexsort((start, start - source_start, key, source, of))
        of, start, edges, source, key, source_start = (c[order] for c in (of, start, edges, source, key, source_start))
        lean, end = start - source_start, start + edges
        new = np.ones(len(of), bool)
        new[1:] = start[1:] > end[:-1]
        for c in (of, source, key, lean):
            new[1:] |= c[1:] != c[:-1]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(of)) - 1

        begin = source_start[first]
        stop = end[last] - lean[first] + WINDOW - 1
        passages = (stop - 1) // PASSAGE - begin // PASSAGE + 1
        span = np.repeat(np.arange(len(first)), passages)
        at = np.arange(len(span)) - np.repeat(np.cumsum(passages) - passages, passages) + begin[span] // PASSAGE
        a, b = np.maximum(at * PASSAGE, begin[span]), np.minimum((at + 1) * PASSAGE, stop[span])
        span = first[span]
        text = pa.array(of[span])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(text),
                batch.column("text_key").take(text),
                pa.array((a + lean[span]).astype(np.int32)),
                pa.array((b - a).astype(np.int32)),
                pa.array(source[span]),
                pa.array(key[span]),
                pa.array(a.astype(np.int32)),
            ],
            ["doc_id", "text_key", "start", "words", "source_id", "source_key", "source_start"],
        )


def _digest(words: list[bytes], start: int, n: int) -> bytes:
    return hashlib.sha256(b" ".join(words[start : start + n])).digest()


def _read_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the passages listed in ``spans``."""
    for batch in _parts(batches):
        of, rows = [], []
        for i, (text, listed) in enumerate(zip(batch.column("text"), batch.column("spans").to_pylist())):
            words = text.as_py().encode().split()
            of.extend([i] * len(listed))
            rows.extend((s["source_start"], s["words"], _digest(words, s["source_start"], s["words"])) for s in listed)
        if rows:
            start, n, digest = zip(*rows)
            of = pa.array(of)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(of), batch.column("text_key").take(of),
                    pa.array(start, pa.int32()), pa.array(n, pa.int32()), pa.array(digest),
                ],
                ["source_id", "source_key", "source_start", "words", "digest"],
            )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        spans = batch.column("spans").to_pylist()
        rows = []
        for text, listed in zip(batch.column("text"), spans):
            words = (text.as_py() or "").encode().split()
            gone = bytearray(len(words))
            for s in listed or []:
                start, n = s["start"], s["words"]
                if _digest(words, start, n) == s["digest"]:
                    gone[start : start + n] = b"\1" * n
            kept = [w for w, g in zip(words, gone) if not g] if listed else words
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, zip(*rows))], ["doc_id", "n_words", "n_removed", "kept_sha256"]
            )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every row of ``docs``.

    A word goes if it lies in a run of ``WINDOW`` words that also starts
    earlier: in a smaller doc_id, or before in the same text.  Runs are judged
    on the input.  ``kept_sha256`` digests the kept words joined by one space.
    A null text has no words.  Rows without a doc_id keep all their words, and
    rows that repeat a doc_id and its text count as one place.
    """
    stage = Staging(docs.sparkSession, "repeats")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    paths = stage.table(rows.where("doc_id is not null").mapInArrow(_paths, _PATHS), "paths")

    # Word groups that occur more than once; those of a single path do not branch.
    groups = paths.groupBy("anchor").agg(
        F.min(F.struct("doc_id", "start", "text_key")).alias("first"),
        F.max(F.struct("doc_id", "start", "text_key")).alias("last"),
        (F.min(F.struct("path", "edges")) != F.max(F.struct("path", "edges"))).alias("branches"),
    ).where("first <> last")
    # Written first, so that the join can split a group that very many paths have.
    groups = stage.table(groups, "groups")
    joined = stage.table(
        paths.join(groups, "anchor")
        .where("branches or doc_id <> first.doc_id or start <> first.start")
        .select("doc_id", "text_key", "start", "edges", "branches", "first"),
        "joined",
    )
    stage.drop("paths", "groups")
    place = ["doc_id", "text_key"]
    open_paths = joined.where("branches").select(*place, "start", "edges").distinct()
    open_paths = open_paths.groupBy(*place).agg(F.collect_list(F.struct("start", "edges")).alias("spans"))
    edges = stage.table(
        rows.join(open_paths, place).select(*place, "text", "spans").mapInArrow(_open_edges, _EDGES), "edges"
    )
    first = edges.groupBy("edge", "check").agg(
        F.min(F.struct("doc_id", "start", "text_key")).alias("first"), F.max(F.struct("doc_id", "start")).alias("last")
    ).where("first.doc_id <> last.doc_id or first.start <> last.start").select("edge", "check", "first")
    first = stage.table(first, "first")
    later = (
        edges.join(first, ["edge", "check"])
        .where("doc_id <> first.doc_id or start <> first.start")
        .select(*place, "start", F.lit(1).alias("edges"), "first")
    )
    repeats = joined.where("not branches").select(*place, "start", "edges", "first").unionAll(later)
    source = F.struct("start", "edges", "first.doc_id", "first.text_key", F.col("first.start").alias("source_start"))
    passages = repeats.groupBy(*place).agg(F.collect_list(source).alias("spans")).mapInArrow(_compact, _PASSAGES)
    passages = stage.table(passages, "passages")
    stage.drop("edges", "first", "joined")

    at_source = ["source_id", "source_key", "source_start", "words"]
    wanted = passages.select(*at_source).distinct().groupBy(F.col("source_id").alias("doc_id"), F.col("source_key").alias("text_key"))
    wanted = wanted.agg(F.collect_list(F.struct("source_start", "words")).alias("spans"))
    digests = stage.table(
        rows.join(wanted, place).select(*place, "text", "spans").mapInArrow(_read_sources, _DIGESTS).distinct(), "digests"
    )
    spans = F.collect_list(F.struct("start", "words", "digest")).alias("spans")
    repeats = stage.table(passages.join(digests, at_source).groupBy(*place).agg(spans), "repeats")
    stage.drop("passages", "digests")
    return rows.join(repeats, place, "left").select("doc_id", "text", "spans").mapInArrow(_remove, _KEPT)
