"""A linear toxicity model over hashed word n-grams, learned by FTRL-proximal.

Features are words, pairs of neighbours and pairs with one word between them,
hashed into a fixed number of slots.  FTRL-proximal logistic regression gives
every slot its own learning rate and an L1 penalty that leaves most weights at
zero.  The rest is a short list that every task can hold.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicewire.llm.words import Words, find_words, mix, text_blocks

_SCORES = "doc_id long, score double"
_FEATURES = "toxic int, slots binary"
_SKIP = np.uint64(0xA24BAED4963EE407)
_NEXT = np.uint64(0x9FB21C651E98DF25)
#: Log odds beyond which a score is as good as 0 or 1.
_CERTAIN = 30.0


@dataclass(frozen=True)
class Training:
    """How the model learns; ``sample`` bounds the labelled texts of each label it learns from."""

    slot_bits: int = 20
    sample: int = 3000
    passes: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0


def _slots(words: Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of a block and the text that each belongs to."""
    h, text = words.hashes, np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    near, far = text[1:] == text[:-1], text[2:] == text[:-2]
    features = [h, (h[:-1] * _NEXT + h[1:])[near], (h[:-2] * _SKIP + h[2:])[far]]
    slots = np.concatenate([mix(f) >> np.uint64(64 - bits) for f in features]).astype(np.int64)
    return slots, np.concatenate([text, text[1:][near], text[2:][far]])


def _learn(rows: list[tuple[int, np.ndarray]], t: Training) -> np.ndarray:
    """FTRL-proximal over the rows in order; each has a label and its distinct slots."""
    z, n = np.zeros((2, (1 << t.slot_bits) + 1))  # the last slot is the bias

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - t.l1, 0)
        return -shrunk / ((t.beta + np.sqrt(n)) / t.alpha + t.l2)

    for _ in range(t.passes):
        for label, slots in rows:
            slots = np.append(slots, np.uint32(1 << t.slot_bits))
            w = weights(z[slots], n[slots])
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -_CERTAIN, _CERTAIN))) - label
            rate = (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / t.alpha
            z[slots] += g - rate * w
            n[slots] += g * g
    return weights(z, n)


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, training: Training = Training()) -> dict[int, float]:
    """Non-zero weights by feature slot; slot -1 holds the bias.

    Learns from at most ``training.sample`` texts of each label, those whose
    doc_id comes first when hashed.  ``usable`` (a condition on ``doc_id``) may
    hold labels back.  Rows without a doc_id, text or label are not learned
    from.  When all texts have one label, every text gets that label's score;
    without any label nothing is toxic.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        "doc_id is not null and toxic in (0, 1)"
    )
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(training.sample).unionByName(
        known.where("toxic = 0").orderBy(order).limit(training.sample)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_blocks(batch.column("text")):
                slots, text = _slots(find_words(texts, fold=True), training.slot_bits)
                of_text = np.unique(text << training.slot_bits | slots)
                ends = np.searchsorted(of_text >> training.slot_bits, np.arange(1, len(texts)))
                rows = np.split((of_text & ((1 << training.slot_bits) - 1)).astype(np.uint32), ends)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(at, len(texts)), pa.array([r.tobytes() for r in rows], pa.binary())],
                    ["toxic", "slots"],
                )

    texts = docs.where("text is not null").select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(features, _FEATURES).toArrow()
    of_all = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    data = [(y, x.as_buffer()) for y, x in zip(rows["toxic"].to_pylist(), rows["slots"])]
    data.sort(key=lambda r: (zlib.crc32(r[1]), r[0], len(r[1])))  # mixed, and the same however Spark returned the rows
    labels_seen = {y for y, _ in data}
    if len(labels_seen) < 2:
        return {-1: _CERTAIN if labels_seen == {1} else -_CERTAIN}
    bias = 1 << training.slot_bits
    w = _learn([(y, np.frombuffer(x, np.uint32)) for y, x in data], training)
    toxic = sum(y for y, _ in data)
    shift = math.log(of_all[1] / of_all[0]) - math.log(toxic / (len(data) - toxic))  # the sample has more toxic texts
    return {-1: float(w[bias]) + shift} | {i: float(w[i]) for i in np.flatnonzero(w[:bias]).tolist()}


class _Rater:
    """Scores texts by a model's weights."""

    def __init__(self, weights: dict[int, float], slot_bits: int = Training.slot_bits):
        self.bits, self.bias = slot_bits, weights.get(-1, -_CERTAIN)
        self.slots = np.array([i for i in weights if i >= 0], np.int64)
        self.values = np.array([weights[i] for i in self.slots.tolist()])

    def __call__(self, column: pa.Array) -> np.ndarray:
        table, scores = np.zeros(1 << self.bits), [np.empty(0)]
        table[self.slots] = self.values
        for _, texts in text_blocks(column):
            slots, text = _slots(find_words(texts, fold=True), self.bits)
            bearing = np.flatnonzero(table[slots])
            once = np.unique(text[bearing] << self.bits | slots[bearing])
            total = np.bincount(once >> self.bits, table[once & ((1 << self.bits) - 1)], len(texts)) + self.bias
            scores.append(1 / (1 + np.exp(-np.clip(total, -_CERTAIN, _CERTAIN))))
        return np.concatenate(scores)


def score(docs: DataFrame, weights: dict[int, float], slot_bits: int = Training.slot_bits) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely its whole text is toxic.

    A text without words gets the score of the bias alone; a null text counts
    as empty.  Without weights every score is 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rate(batch.column("text")))], ["doc_id", "score"])

    rate = _Rater(weights, slot_bits)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, _SCORES)


def without_toxic(docs: DataFrame, weights: dict[int, float], least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(rate(batch.column("text")) < least))

    rate = _Rater(weights)
    return docs.mapInArrow(run, docs.schema)
