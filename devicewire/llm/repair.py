"""Repairing the structure of conversations by the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of
a user and an assistant turn.  Each edit moves along a lattice whose nodes are
(turns read, role of the last turn kept).  Two Dijkstra searches, one from the
start and one from the sound ends, meet in the middle; of all cheapest ways the
one whose edits read first in the alphabet is taken.

Conversations reach a task as a sorted stream.  Long ones are repaired in
pieces of ``PIECE`` turns: the best way to each role at the end of a piece is
all that the next one needs.
"""

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicewire.llm.staging import Staging

PIECE = 256
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: Last role kept: none yet, system, user, assistant.  A new turn must be the user's unless the user spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_ENDS = (START, ASSISTANT)
_SPACE = " \t\n\v\f\r"

_REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long,"
    " cost long, audit string, repaired_sha256 string"
)

Turn = tuple[str, str]  # initial of the role, and fault: "", "cut" (a truncated text) or "drop" (must go)


def _edits(turn: Turn, last: int) -> Iterator[tuple[str, int, int]]:
    """``edit, cost, role then last`` for the turn after role ``last``."""
    initial, fault = turn
    yield "D", DELETE, last
    if fault != "drop":
        extra = CUT_OFF if fault == "cut" else 0
        yield "R", RENAME + extra, _NEXT[last]
        kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(initial)
        if kept == _NEXT[last] or (kept == SYSTEM and last == START):
            yield "K", extra, kept


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: tuple[Turn, ...], first: int = START, ends: tuple[int, ...] = _ENDS) -> tuple[int, str] | None:
    """``cost, edits`` of the best way from role ``first`` through ``turns`` to one of ``ends``.

    None when no way leads there.  Both searches settle nodes by cost and then by
    turns read, so that free edits are seen in order.  They end when no pair of
    open nodes can be as cheap as the best crossing; until then every crossing
    of equal cost is looked at.
    """
    n = len(turns)
    after: dict[tuple[int, int], list] = {}
    into: dict[tuple[int, int], list] = {}
    for i in range(n + 1):
        for last in range(4):
            steps = [("I", INSERT, (i, _NEXT[last]))]
            if i < n:
                steps += [(edit, cost, (i + 1, kept)) for edit, cost, kept in _edits(turns[i], last)]
            after[i, last] = steps
            for edit, cost, node in steps:
                into.setdefault(node, []).append((edit, cost, (i, last)))
    ahead, back = [(0, 0, "", (0, first))], [(0, 0, "", (n, last)) for last in ends]
    done_ahead, done_back = {}, {}
    best = None
    while ahead and back and (best is None or ahead[0][0] + back[0][0] <= best[0]):
        forward = ahead[0][0] <= back[0][0]
        heap, done, other = (ahead, done_ahead, done_back) if forward else (back, done_back, done_ahead)
        cost, _, edits, node = heapq.heappop(heap)
        if node in done:
            continue
        done[node] = cost, edits
        if node in other:
            there = other[node]
            way = cost + there[0], edits + there[1] if forward else there[1] + edits
            best = min(best or way, way)
        for edit, price, near in after[node] if forward else into.get(node, ()):
            way = edits + edit if forward else edit + edits
            if near in other:
                there = other[near]
                crossing = cost + price + there[0], way + there[1] if forward else there[1] + way
                best = min(best or crossing, crossing)
            if near not in done:
                heapq.heappush(heap, (cost + price, near[0] if forward else n - near[0], way, near))
    return best


def _repaired(rows: list[tuple[str, str]], edits: str, last: int) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that ``edits`` leave."""
    at = iter(rows)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(at)
        if edit in "IR":
            last = _NEXT[last]
            yield _ROLES[last], text
        elif edit == "K":
            last = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            yield role, text


@dataclass
class _Way:
    """The best edits so far that end with one role, and the digest of what they leave."""

    cost: int = 0
    edits: str = ""
    turns: int = 0
    digest: "hashlib._Hash" = field(default_factory=hashlib.sha256)

    def then(self, cost: int, edits: str, kept: Iterator[tuple[str, str]]) -> "_Way":
        way = _Way(self.cost + cost, self.edits + edits, self.turns, self.digest.copy())
        for role, text in kept:
            way.digest.update(f"{chr(10) if way.turns else ''}{role}:{text}".encode())
            way.turns += 1
        return way


def _repair(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
    """One output row for the turns of one conversation, in order."""
    ways = {START: _Way()}
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    low = high = None
    distinct = illegal = 0
    before = None
    piece = list(islice(rows, PIECE))
    while True:
        following = list(islice(rows, PIECE))
        turns = []
        for turn, role, text, first in piece:
            if turn is not None:
                low = turn if low is None else low
                distinct += turn != high
                high = turn
            shown = text.rstrip(_SPACE)
            if not shown:
                fault = "blank"
            elif (first is not None and first != (turn is not None, turn)) or before == (turn, role, text):
                fault = "duplicate"
            else:
                fault = "" if shown[-1] in ".!?" else "truncated"
            if fault:
                faults[fault] += 1
            illegal += before is not None and before[1][:1] + role[:1] not in ("su", "ua", "au")
            before = turn, role, text
            turns.append((role[:1], {"": "", "truncated": "cut"}.get(fault, "drop")))
        reached = {}
        for ends in [(last,) for last in range(4)] if following else [_ENDS]:
            found = []
            for last, way in ways.items():
                if step := cheapest_edits(tuple(turns), last, ends):
                    found.append((way.cost + step[0], way.edits + step[1], last, step))
            if found:
                _, _, last, step = min(found)
                reached[ends[0]] = ways[last].then(*step, _repaired([r[1:3] for r in piece], step[1], last))
        ways, piece = reached, following
        if not piece:
            break
    way = ways[START]
    gaps = 0 if low is None else high - low + 1 - distinct
    return conv_id, gaps, *faults.values(), illegal, way.cost, way.edits, way.digest.hexdigest()


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2

    def rows() -> Iterator[tuple]:
        for batch in batches:
            first = [None if f is None else (f["dated"], f["turn"]) for f in batch.column("first").to_pylist()]
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")), first)

    done = (_repair(conv_id, (r[1:] for r in group)) for conv_id, group in groupby(rows(), key=lambda r: r[0]))
    while block := list(islice(done, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*block), kinds)], names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Returns one row per conv_id: ``gaps`` (numbers missing between the first and
    the last turn), turns that are ``blank``, a ``duplicate`` of an earlier one or
    ``truncated`` (no end mark; a turn counts under its first fault), ``illegal``
    changes of role, the ``cost`` and ``audit`` (K keep, R rename, D delete, I
    insert) of the edits, and ``repaired_sha256`` of the repaired turns as
    ``role:text`` lines.

    Turns are taken by number, those without one first, then by role and text,
    so repeated rows are duplicates of each other.  A null role or text counts as
    one space: such a text is blank.  Rows without a conv_id form one
    conversation.  No rows give no rows; other columns are ignored.
    """
    stage = Staging(turns.sparkSession, "repair")
    given = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("key", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"))))
    # Only turns that a conversation has twice need to know which came first.
    repeated = given.groupBy("conv_id", "key").agg(
        F.min(F.struct(F.col("turn").isNotNull().alias("dated"), "turn")).alias("first"), F.count(F.lit(1)).alias("times")
    )
    repeated = stage.table(repeated.where("times > 1").select(F.col("conv_id").alias("of"), F.col("key").alias("same"), "first"), "repeated")
    known = given.join(repeated, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("same")), "left")
    ordered = known.select("conv_id", "turn", "role", "text", "first").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair_all, _REPAIRED)
