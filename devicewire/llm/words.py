"""Words of many texts at once, as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words and word windows are known by 64-bit hashes
that are the same on every machine.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = np.uint64(0xD1342543DE82EF95)
_BLOCK = 1 << 20

_GAP = np.zeros(256, dtype=bool)
_GAP[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_FOLDED_BYTE = _BYTE[_LOWER]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, dtype=np.uint64)
        p[:1] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


_block_powers = lru_cache(maxsize=1)(_powers)


class Words(NamedTuple):
    """Words of a block of texts; text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def of(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


def text_blocks(texts: pa.Array, size: int = 2 * _BLOCK) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in runs of about ``size`` bytes, each with the index of its first text.

    Nulls become empty texts.  A longer text is a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    total = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + size, "right")) - 1)
        yield at, texts.slice(at, stop - at)
        at = stop


def find_words(texts: pa.Array, fold: bool = False) -> Words:
    """The words of a block from :func:`text_blocks`; ``fold`` hashes A-Z as a-z."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    gap = _GAP[data]
    opens, closes = np.ones(len(data), bool), np.ones(len(data), bool)
    opens[1:], closes[:-1] = gap[:-1], gap[1:]
    opens[at[:-1][at[:-1] < len(data)]] = True
    closes[at[1:][at[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(opens & ~gap), np.flatnonzero(closes & ~gap) + 1
    return Words(data, starts, ends, np.searchsorted(starts, at), _hash_words(data, starts, ends, fold))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    values, out, at = _FOLDED_BYTE if fold else _BYTE, np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, "right")))
        a, b = starts[at], ends[stop - 1]
        up, down = _block_powers(_BLOCK) if b - a <= _BLOCK else _powers(b - a)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(values[data[a:b]] * up[: b - a], out=sums[1:])
        s = starts[at:stop] - a
        out[at:stop] = (sums[ends[at:stop] - a] - sums[s]) * down[s]
        at = stop
    return mix(out ^ (ends - starts).astype(np.uint64) * np.uint64(_BASE))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, size):
        out *= _WINDOW_BASE
        out += hashes[j : n + j]
    return mix(out)
