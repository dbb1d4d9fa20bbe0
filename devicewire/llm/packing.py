"""Packing tokenized examples into training sequences under several limits.

A sequence is a bin with three capacities: tokens, segments and loss-bearing
tokens.  The next example is the one whose needs point most along what the bin
has left (the largest dot product of the two), among those that fit.  What fits
nowhere whole is cut, where cutting is allowed.  Each Spark partition packs its
own rows with a small pool of waiting examples: no shuffle, bounded memory.
"""

import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicewire.llm.words import Words, find_words, text_blocks


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
    " sequence_id long, offset long, loss_tokens long"
)
_END = np.array([1], np.uint32)
_SLOT_BITS = 21  # the table of remembered words takes 16 bytes a slot
_KEPT_IDS = 6_000_000
_LONGEST_KEPT = 64  # bytes of a remembered word
_LINE = 256  # new words encoded as one text


class WordEncoder:
    """Token ids of texts, remembered by word.

    For tokenizers that drop white space and never join two words.  A table of
    fixed size says where the ids of a word stand; each slot has one word, and a
    newer one takes the slot of an older one.  Words are told apart by 64-bit
    hashes: a new word is taken for a remembered one with a chance below 1e-12.
    Long words are not remembered.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        whole = Tokenizer.from_str(tokenizer)
        whole.no_truncation()
        whole.no_padding()
        self.encode = whole.encode
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.start, self.size = np.zeros((2, 1 << _SLOT_BITS), np.int32)
        self.ids = np.empty(0, np.uint32)

    def __call__(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        if len(self.ids) > _KEPT_IDS:
            self._clear()
        words = find_words(pa.array(texts, pa.large_binary()))
        slot = (words.hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        short = words.ends - words.starts <= _LONGEST_KEPT
        start, size = self.start[slot].astype(np.int64), self.size[slot].astype(np.int64)
        new = np.flatnonzero((self.known[slot] != words.hashes) | ~short)
        once, word = np.unique(np.where(short[new], words.hashes[new], new.astype(np.uint64)), return_index=True, return_inverse=True)[1:]
        once = new[once]
        sizes = self._learn(words, once)
        starts = len(self.ids) - sizes.sum() + np.cumsum(sizes) - sizes
        start[new], size[new] = starts[word], sizes[word]
        kept = once[short[once]]
        self.known[slot[kept]] = words.hashes[kept]
        self.start[slot[kept]], self.size[slot[kept]] = start[kept], size[kept]

        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
        of_text = ends[words.first].tolist()
        for a, b in zip(of_text, of_text[1:]):
            yield ids[a:b]

    def _learn(self, words: Words, new: np.ndarray) -> np.ndarray:
        """Add the ids of new words and return how many each has.

        Words are encoded in short lines, which costs less than one by one; a token's place tells its word.
        """
        data, ids, sizes = words.data.tobytes(), [self.ids], [np.empty(0, np.int64)]
        spans = list(zip(words.starts[new].tolist(), words.ends[new].tolist()))
        for i in range(0, len(spans), _LINE):
            line = [data[a:b].decode() for a, b in spans[i : i + _LINE]]
            found = self.encode(" ".join(line), add_special_tokens=False)
            first = np.cumsum([0, *[len(word) + 1 for word in line]])
            starts = np.fromiter(chain.from_iterable(found.offsets), np.int64).reshape(-1, 2)[:, 0]
            sizes.append(np.diff(np.searchsorted(starts, first)))
            ids.append(np.array(found.ids, np.uint32))
        self.ids = np.concatenate(ids)
        return np.concatenate(sizes)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One for each worker process: the words outlive a task."""
    return WordEncoder(tokenizer)


@dataclass
class _Example:
    doc: int | None
    ids: np.ndarray
    loss_from: int  # ids before it bear no loss
    start: int = 0

    def loss(self, stop: int) -> int:
        return max(0, stop - max(self.start, self.loss_from))


class Packer:
    """Fills sequences from a stream of examples; ``emit`` takes each finished piece."""

    def __init__(self, limits: Limits, emit: Callable, first_id: int, cut: bool, pool: int = 48):
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.emit, self.sequence, self.cut, self.size = emit, first_id, cut, pool
        self.waiting: list[_Example] = []
        self.needs = np.zeros((pool, 3))
        self.open: list[tuple[_Example, int, int]] = []
        self.left = self.full.copy()

    def add(self, example: _Example) -> None:
        if not self.cut and (self._need(example) > self.full).any():
            raise ValueError(f"example {example.doc} exceeds the limits of a sequence and may not be cut")
        self.needs[len(self.waiting)] = self._need(example)
        self.waiting.append(example)
        while len(self.waiting) == self.size:
            self._place()

    def finish(self) -> None:
        while self.waiting:
            self._place()
        self._close()

    @staticmethod
    def _need(e: _Example) -> tuple[int, int, int]:
        return len(e.ids) - e.start, 1, e.loss(len(e.ids))

    def _place(self) -> None:
        needs = self.needs[: len(self.waiting)]
        score = (needs / self.full) @ (self.left / self.full)
        fits = (needs <= self.left).all(axis=1)
        if fits.any():
            i = int(np.argmax(np.where(fits, score, -1)))
            self._take(i, len(self.waiting[i].ids))
        elif self.cut and (self.left[:2] > 0).all():
            i = int(np.argmax(score))
            e = self.waiting[i]
            stop = min(e.start + int(self.left[0]), max(e.start, e.loss_from) + int(self.left[2]), len(e.ids))
            if stop > e.start:
                self._take(i, stop)
            else:
                self._close()
        else:
            self._close()

    def _take(self, i: int, stop: int) -> None:
        e = self.waiting[i]
        self.open.append((e, e.start, stop))
        self.left -= stop - e.start, 1, e.loss(stop)
        if stop < len(e.ids):
            self.waiting[i] = _Example(e.doc, e.ids, e.loss_from, stop)
            self.needs[i] = self._need(self.waiting[i])
        else:
            last = self.waiting.pop()
            if i < len(self.waiting):
                self.waiting[i], self.needs[i] = last, self.needs[len(self.waiting)]
        if not self.left[0]:
            self._close()

    def _close(self) -> None:
        """Write the open sequence; one that is not full is dealt out to lengths that need no padding."""
        used = int(self.full[0] - self.left[0])
        room = used if used == self.full[0] or not self.cut else 1 << max(used.bit_length() - 1, 0)
        offset = 0
        for e, start, stop in self.open:
            while start < stop:
                end = min(stop, start + room - offset)
                self.emit(e, start, end, self.sequence, offset)
                offset += end - start
                start = end
                if offset == room and used > offset:
                    used -= offset
                    room, offset = 1 << (used.bit_length() - 1), 0
                    self.sequence += 1
        self.sequence += bool(self.open)
        self.open, self.left = [], self.full.copy()


def pack(docs: DataFrame, tokenizer: str | None = None, limits: Limits = Limits(), cut: bool = True) -> DataFrame:
    """Pack every row of ``docs`` into sequences.

    ``tokenizer`` is the path of a ``tokenizers`` file that drops white space
    (``word_bpe_49k.json`` in ``$TOKENIZER_DIR`` by default).  Each example is
    its ids and then id 1, so an empty or null text is that id alone.  A column
    ``prompt_tokens``, if there is one, says how many first ids bear no loss
    (null: none).  With ``cut``, examples are cut freely; without, each stays
    whole and one beyond the limits is an error.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, loss_tokens``.  Sequences are padded to
    ``limits.tokens``, except those whose length is a power of two.  Repeated
    rows are packed each; no rows give no rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out = _encoder(definition), []

        def emit(e: _Example, start: int, stop: int, sequence: int, offset: int) -> None:
            loss = max(0, stop - max(start, e.loss_from))
            out.append((e.doc, start, stop - start, zlib.crc32(e.ids[start:stop]), len(e.ids), sequence, offset, loss))

        def rows() -> pa.RecordBatch:
            table = np.array([[-1 if r[0] is None else r[0], *r[1:]] for r in out], np.int64).reshape(-1, 8)
            doc = pa.array([r[0] for r in out], pa.int64())
            out.clear()
            return pa.RecordBatch.from_arrays([doc, *[pa.array(table[:, i]) for i in range(1, 8)]], names)

        names = [c.split()[0] for c in _PIECES.split(",")]
        packer = Packer(limits, emit, TaskContext.get().partitionId() << 40, cut)
        for batch in batches:
            for at, texts in text_blocks(batch.column("text")):
                keys = batch.column("doc_id").slice(at, len(texts)).to_pylist()
                prompts = batch.column("prompt").slice(at, len(texts)).to_pylist()
                for doc, prompt, ids in zip(keys, prompts, encode(texts.cast(pa.large_binary()).to_pylist())):
                    packer.add(_Example(doc, np.concatenate([ids, _END]), prompt))
                yield rows()
        packer.finish()
        yield rows()

    prompt = F.coalesce(F.col("prompt_tokens"), F.lit(0)) if "prompt_tokens" in docs.columns else F.lit(0)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", prompt.cast("int").alias("prompt"))
    return rows.mapInArrow(run, _PIECES)
