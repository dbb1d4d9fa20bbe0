"""Language of a text by n-gram filters that answer for all languages at once.

Each language has a Bloom filter of its frequent character n-grams.  The
filters are bit-sliced: one place holds a bit for every language, so a lookup
returns the set of languages that contain an n-gram.  A text's hits per
language, less the share that the filter's false positives explain, decide.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicewire.llm.staging import Staging
from devicewire.llm.words import mix, text_blocks

_COUNTS = "code int, gram long, n long"
_PREDICTED = "doc_id long, lang_pred string, score double"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD = 64  # languages in a word of a place


@dataclass(frozen=True)
class Filters:
    """``places[i]`` has bit ``l`` set if an n-gram of ``languages[l]`` falls there.

    A place has as many 64-bit words as the languages need.
    """

    languages: list[str]
    places: np.ndarray
    false_hits: np.ndarray
    size: int


def _grams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of lower-cased texts, and the text of each.

    A text stands between two spaces, which are characters of its n-grams.
    """
    lower = [f" {t.lower()} " for t in texts.to_pylist()]
    code = np.frombuffer("".join(lower).encode("utf-32-le"), np.uint32).astype(np.uint64)
    length = np.fromiter(map(len, lower), np.int64, len(lower))
    text = np.repeat(np.arange(len(texts)), length)
    if len(code) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    n = len(code) - size + 1
    h = code[:n].copy()
    for j in range(1, size):
        h *= _BASE
        h += code[j : n + j]
    inside = text[:n] == text[size - 1 :]
    return mix(h[inside]), text[:n][inside]


def _two_places(grams: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << bits) - 1)
    return (grams & mask).astype(np.int64), ((grams >> np.uint64(32)) & mask).astype(np.int64)


def learn(
    docs: DataFrame, usable: Column | None = None, sample: int = 4000, least: float = 5e-6, size: int = 4, bits: int = 20
) -> Filters:
    """Filters of the n-grams that make up at least the share ``least`` of a language's, and occur twice.

    Learns from the columns ``text`` and ``lang`` of at most ``sample`` documents
    of each language, those whose doc_id comes first when hashed.  ``usable`` (a
    condition on the columns of ``docs``) may hold rows back.
    """
    rows = docs.where("lang is not null and text is not null and doc_id is not null")
    if usable is not None:
        rows = rows.where(usable)
    rows = rows.select("lang", "text", F.xxhash64("doc_id").alias("hash"))
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("hash").alias("ids"))
    common = sizes.orderBy(F.desc("n"), "lang").collect()
    words = max(1, -(-len(common) // _WORD))
    places, false_hits = np.zeros((1 << bits, words), np.uint64), np.zeros(len(common))
    if not common:
        return Filters([], places, false_hits, size)

    # the first hashes of a language lie in this share of their range, with room to spare
    share = [(r.lang, i, (2 * sample + 1000) / r.ids) for i, r in enumerate(common)]
    codes = docs.sparkSession.createDataFrame(share, "lang string, code int, share double")
    last = (
        rows.join(F.broadcast(codes), "lang")
        .where(F.col("hash") / 2.0**64 + 0.5 <= F.col("share"))
        .groupBy("lang", "code")
        .agg(F.array_max(F.slice(F.array_sort(F.collect_set("hash")), 1, sample)).alias("last"))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("code").to_numpy()
            for at, texts in text_blocks(batch.column("text")):
                found, text = _grams(texts, size)
                of = codes[at : at + len(texts)][text]
                for code in np.unique(of):
                    gram, n = np.unique(found[of == code], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(gram), code)), pa.array(gram.view(np.int64)), pa.array(n)], ["code", "gram", "n"]
                    )

    stage = Staging(docs.sparkSession, "languages")
    counts = stage.table(
        rows.join(F.broadcast(last), "lang")
        .where("hash <= last")
        .select("code", "text")
        .mapInArrow(count, _COUNTS)
        .groupBy("code", "gram")
        .agg(F.sum("n").alias("n")),
        "grams",
    )
    frequent = counts.join(F.broadcast(counts.groupBy("code").agg((F.sum("n") * least).alias("fewest"))), "code")
    frequent = frequent.where("n > 1 and n >= fewest")
    for word in range(words):  # the n-grams of one word's languages at a time
        part = frequent.where(F.col("code").between(word * _WORD, word * _WORD + _WORD - 1)).select("code", "gram").toArrow()
        of, found = part.column("code").to_numpy(), part.column("gram").to_numpy().view(np.uint64)
        for i in range(word * _WORD, min(word * _WORD + _WORD, len(common))):
            bit = np.uint64(i % _WORD)
            for place in _two_places(found[of == i], bits):
                places[place, word] |= np.uint64(1) << bit
            false_hits[i] = np.mean((places[:, word] >> bit) & np.uint64(1)) ** 2
    stage.drop("grams")
    return Filters([r.lang for r in common], places, false_hits, size)


def predict(docs: DataFrame, filters: Filters) -> DataFrame:
    """``doc_id, lang_pred, score`` for the whole text of every row.

    ``score`` is the winner's share of the corrected hits of all languages.  A
    text that is null or has no letter is ``und`` with score 0; so is every
    text when no language was learned.  Equal hits go to the language with more
    training rows.
    """
    bits = len(filters.places).bit_length() - 1
    languages = np.array([*filters.languages, "und"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_blocks(batch.column("text"), 1 << 20):
                found, text = _grams(texts, filters.size)
                a, b = _two_places(found, bits)
                total = np.maximum(np.bincount(text, minlength=len(texts)), 1)
                best, most, every = np.full(len(texts), len(filters.languages)), np.zeros(len(texts)), np.zeros(len(texts))
                for i, chance in enumerate(filters.false_hits):
                    if i % _WORD == 0:
                        sets = filters.places[a, i // _WORD] & filters.places[b, i // _WORD]
                        known = np.flatnonzero(sets)
                        sets, owner = sets[known], text[known]
                    share = np.bincount(owner[(sets >> np.uint64(i % _WORD)) & np.uint64(1) == 1], minlength=len(texts)) / total
                    hits = np.maximum((share - chance) / (1 - chance), 0) + 1e-9
                    best[hits > most] = i
                    most = np.maximum(most, hits)
                    every += hits
                score = most / np.maximum(every, 1e-9)
                lettered = np.array([any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
                best[~lettered], score[~lettered] = len(filters.languages), 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(languages[best].tolist(), pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, _PREDICTED)
