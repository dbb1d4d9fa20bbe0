"""Byte-pair encoding and decoding as streams.

Encoding reads a text from left to right and gives out a token as soon as no
later character can change it.  The merge list itself bounds how far that is
(:attr:`Merges.lookahead`), so memory does not grow with the text, even inside
one endless word.  Decoding turns token ids into text the same way, holding
back only an unfinished UTF-8 character.
"""

import codecs
import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from devicewire.llm.words import text_blocks

#: The pieces that byte-level vocabularies are built from; merges never cross them.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SLICE = 1 << 12
_KEPT = 1_000_000
_LONGEST_KEPT = 64  # characters of a remembered word; longer ones are merged anew
_NEVER = 1 << 62  # in place of a merge: these two symbols have none

_ROWS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write a byte as a letter: printable ones as themselves, the rest from U+0100 on."""
    shown = {b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)}
    hidden = sorted(set(range(256)) - shown)
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Merges:
    """The merge list of a byte-level vocabulary, by token id.

    ``joined`` has, by pair, the rank of its merge above 32 bits with the new token.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        letters, vocabulary = _byte_of_letter(), parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.text = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        self.text |= {i: token.encode() for token, i in self.special.items()}
        self.of_byte = {letters[c]: vocabulary[c] for c in letters}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.joined = {(vocabulary[a], vocabulary[b]): rank << 32 | vocabulary[a + b] for rank, (a, b) in enumerate(pairs)}
        self.lookahead = self._lookahead()
        self.known: dict[str, list[int]] = {}  # by piece: words that differ in punctuation share it

    def _lookahead(self) -> int:
        """Bytes after a token that can still change it.

        New text can undo a merge at the right edge.  That frees or takes a
        symbol which a later merge needs as its right half, and so on to the
        left, through merges of ever later rank.  The longest such chain bounds
        how far an unseen character can reach.
        """
        reach: dict[bytes, int] = {}  # by how the symbol at the edge begins
        longest = 0
        for a, b in reversed(self.joined):
            left, right = self.text[a], self.text[b]
            far = len(left) + reach.get(left, 0)
            longest = max(longest, far + len(right))
            for n in range(1, len(right) + 1):
                if far > reach.get(right[:n], 0):
                    reach[right[:n]] = far
        return longest

    def pieces(self, text: str) -> bytes:
        """Ids of a text held whole, as little-endian 32-bit numbers."""
        ids = []
        for piece in _PIECES.findall(text):
            found = self.known.get(piece)
            if found is None:
                found = self.merge(piece.encode())
                if len(self.known) >= _KEPT // 2:
                    self.known.clear()
                if len(piece) <= _LONGEST_KEPT:
                    self.known[piece] = found
            ids += found
        return array("I", ids).tobytes()

    def merge(self, data: bytes) -> list[int]:
        """Tokens of one piece held whole: the merge of lowest rank first, leftmost first."""
        ids = [self.of_byte[b] for b in data]
        get, never = self.joined.get, _NEVER
        found = [get(p, never) for p in zip(ids, ids[1:])]
        while found and (best := min(found)) != never:
            i, new = found.index(best), best & 0xFFFFFFFF
            ids[i : i + 2] = [new]
            del found[i]
            if i:
                found[i - 1] = get((ids[i - 1], new), never)
            if i < len(found):
                found[i] = get((new, ids[i + 1]), never)
        return ids


class _NotAWord(Exception):
    """White space follows a space, so the space may belong to the piece before it."""


class _Known(dict):
    """Ids of words with a space before them, encoded when first asked for."""

    def __init__(self, merges: Merges):
        self.merges = merges

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _NotAWord
        if len(self) >= _KEPT:
            self.clear()
        ids = self.merges.pieces(" " + word)
        if len(word) <= _LONGEST_KEPT:
            self[word] = ids
        return ids


class Encoder:
    """Encodes text that arrives in slices; the ids of common words are remembered."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.known = _Known(merges)
        self.hold = merges.lookahead + max(map(len, merges.text.values()))

    def _part(self, part: str) -> bytes:
        """Ids of text that starts and ends between two pieces.

        A single space before anything but white space always starts a piece,
        so the text can be looked up word by word.
        """
        first, *words = part.split(" ")
        try:
            return self.merges.pieces(first) + b"".join(map(self.known.__getitem__, words))
        except _NotAWord:
            return self.merges.pieces(part)

    def _stable(self, piece: str) -> tuple[bytes, str]:
        """Tokens of a growing piece that nothing later can change, and the rest of it."""
        data = piece.encode()
        ids, at, n = self.merges.merge(data), 0, 0
        safe = cut = 0
        while n < len(ids) and at + len(self.merges.text[ids[n]]) <= len(data) - self.hold:
            at += len(self.merges.text[ids[n]])
            n += 1
            if at == len(data) or data[at] & 0xC0 != 0x80:  # between two characters
                safe, cut = n, at
        return np.array(ids[:safe], np.uint32).tobytes(), data[cut:].decode()

    def stream(self, slices: Iterable[str]) -> Iterator[bytes]:
        """Ids as little-endian 32-bit numbers, given out while the text still arrives.

        One character after a space settles all before the space.  Where no
        space comes, pieces are given out once the next ones have begun, and
        the tokens of an endless piece once they lie beyond the lookahead.
        """
        rest = ""
        for text in slices:
            rest += text
            at = rest.rfind(" ", 0, -1)
            while at > 0 and rest[at + 1].isspace():
                at = rest.rfind(" ", 0, at)
            if at > 0:
                yield self._part(rest[:at])
                rest = rest[at:]
            if len(rest) <= 4 * self.hold:
                continue
            pieces = _PIECES.findall(rest)
            keep = 2  # the next slice may lengthen or regroup the last pieces
            while keep < len(pieces) and pieces[-keep - 1][-1].isspace():
                keep += 1
            *heads, last = pieces[-keep:]
            held = sum(map(len, heads)) + len(last)
            if held < len(rest):
                yield self._part(rest[:-held])
            rest = rest[-held:]
            if len(last) > 4 * self.hold:
                for head in heads:
                    yield np.array(self.merges.merge(head.encode()), np.uint32).tobytes()
                while len(last) > 4 * self.hold:
                    ids, tail = self._stable(last[: 4 * self.hold])
                    yield ids
                    last = tail + last[4 * self.hold :]
                rest = last
        if rest:
            yield self._part(rest)

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of a whole text; the names of special tokens in it give their ids."""
        for name, number in self.merges.special.items():
            if name in text:
                for i, part in enumerate(text.split(name)):
                    if i:
                        yield np.uint32(number).tobytes()
                    yield from self.encode(part)
                return
        yield from self.stream(text[i : i + _SLICE] for i in range(0, len(text), _SLICE))


class Decoder:
    """Token ids to text, block by block; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, merges: Merges):
        size = max(merges.text) + 1
        tokens = [merges.text.get(i, b"") for i in range(size)]
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def stream(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in blocks:
            length = self.length[ids]
            ends = np.cumsum(length)
            if len(ids):
                place = np.arange(ends[-1]) + np.repeat(self.start[ids] - (ends - length), length)
                yield state.decode(self.bytes[place].tobytes())
        yield state.decode(b"", True)


@lru_cache(maxsize=1)
def _coders(definition: str) -> tuple[Encoder, Decoder, list[str]]:
    """One for each worker process: what it remembers outlives a task."""
    merges = Merges(definition)
    return Encoder(merges), Decoder(merges), [str(i) for i in range(max(merges.text) + 1)]


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode every text of ``docs`` and decode it again.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file
    (``byte_bpe_50k.json`` in ``$TOKENIZER_DIR`` by default).  Returns
    ``doc_id, n_tokens, ids_sha256, decoded_sha256``, one row per row: digests
    of the decimal ids joined by commas and of the decoded text.  A null text
    counts as empty and has no tokens.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder, decimal = _coders(definition)
        for batch in batches:
            for at, texts in text_blocks(batch.column("text")):
                rows = []
                for text in texts.to_pylist():
                    count, ids_digest, text_digest = 0, hashlib.sha256(), hashlib.sha256()

                    def blocks() -> Iterator[np.ndarray]:
                        nonlocal count
                        for part in encoder.encode(text):
                            ids = np.frombuffer(part, np.uint32)
                            if len(ids):
                                names = ",".join(map(decimal.__getitem__, ids.tolist()))
                                ids_digest.update((("," if count else "") + names).encode())
                                count += len(ids)
                                yield ids

                    for decoded in decoder.stream(blocks()):
                        text_digest.update(decoded.encode())
                    rows.append((count, ids_digest.hexdigest(), text_digest.hexdigest()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), *map(pa.array, zip(*rows))],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, _ROWS)
