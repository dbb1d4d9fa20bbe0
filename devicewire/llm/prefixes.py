"""A trie of the beginnings that conversations share.

A node is a sequence of first turns; its members are the conversations that
begin with it.  What a node needs to know about its subtree is added up without
ever holding the whole trie:

1. Turns, known by digests, stream through the tasks by conversation.  Each task
   lists the distinct nodes of a block of conversations with their members.
2. The lists are merged.  Each node belongs to the block of its smallest member,
   which also holds all nodes above it.
3. A block puts its nodes into flat arrays.  A minimal perfect hash gives every
   node digest a slot, checked against the digest stored there.  Values run up
   through the slots of the parents, deepest nodes first.
4. The sums of the blocks are merged.  A node that many conversations share is
   one row of each block, so no task sees them all.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicewire.llm.staging import Staging
from devicewire.llm.words import mix

#: Turns of a block, give or take one conversation; and the conversation ids whose listing is one string.
BLOCK, RUN = 200_000, 4096
ROOT = bytes(16)

_LISTED = "block long, node binary, parent binary, depth long, bytes long, members long, ending array<long>, smallest long"
_SUMS = "node binary, n_children long, n_leaves long, saved_tokens long"


class PerfectHash:
    """Slots 0 to n - 1 for n distinct digests of 16 bytes.

    Each level hashes the digests left into twice as many places; those alone in
    their place stay.  A slot is the number of taken places before it.
    """

    def __init__(self, digests: np.ndarray):
        self.levels, left, before = [], digests, 0
        while len(left):
            size = 2 * len(left)
            place = self._place(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append((size, alone, np.cumsum(alone) - 1 + before))
            before += int(alone.sum())
            left = left[~alone[place]]
        self.stored = np.empty_like(digests)
        self.stored[self._slots(digests)] = digests

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mix(digests[:, 0] * seed + digests[:, 1]) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        slots, open_ = np.full(len(digests), -1), np.arange(len(digests))
        for level, (size, alone, rank) in enumerate(self.levels):
            place = self._place(digests[open_], level, size)
            here = alone[place]
            slots[open_[here]] = rank[place[here]]
            open_ = open_[~here]
        return slots

    def __call__(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that has none."""
        slots = self._slots(digests)
        slots[(self.stored[slots] != digests).any(axis=1)] = -1
        return slots


def _list_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct nodes of each block of conversations; rows come sorted by conversation."""
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64()]
    names = ["block", "node", "parent", "depth", "bytes", "members", "ending", "smallest"]

    def listed(nodes: dict[bytes, list], block: int) -> pa.RecordBatch:
        columns = [[block] * len(nodes), list(nodes), *zip(*nodes.values())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("conv_id", "turn_key", "bytes"))))
    nodes, read, conv_id = {}, 0, None
    for conv_id, turns in groupby(rows, key=lambda r: r[0]):
        at, parent, depth, size = ROOT, None, 0, 0
        while True:
            node = nodes.setdefault(at, [parent, depth, size, 0, [], conv_id])
            node[3] += 1
            read += 1
            turn = next((t for t in turns if t[1] is not None), None)
            if turn is None:
                node[4].append(conv_id)
                break
            parent, depth, size = at, depth + 1, turn[2]
            at = hashlib.blake2b(at + turn[1], digest_size=16).digest()
        if read >= BLOCK:
            yield listed(nodes, conv_id)
            nodes, read = {}, 0
    if nodes:
        yield listed(nodes, conv_id)


def _pairs(column: pa.ChunkedArray) -> np.ndarray:
    """Digests of 16 bytes as rows of two integers; null is zero."""
    return np.frombuffer(b"".join(d or ROOT for d in column.to_pylist()), np.uint64).reshape(-1, 2)


def _add_up(block: pa.Table) -> pa.Table:
    """Sums over the part of each subtree that belongs to this block.

    Each node of the block is one row; those that belong to it have a second
    row with their own values.
    """
    own = block["own"].to_numpy()
    digests, depths = _pairs(block["node"]), block["depth"].to_numpy()
    slot_of = PerfectHash(digests[~own])
    slots, mine = slot_of(digests[~own]), slot_of(digests[own])
    depth, parent, children, leaves, saved = np.zeros((5, len(slots)), np.int64)
    depth[slots] = depths[~own]
    parent[slots] = slot_of(_pairs(block["parent"])[~own])
    leaves[mine], saved[mine] = block["leaf"].to_numpy()[own], block["saved"].to_numpy()[own]
    np.add.at(children, parent[mine[depths[own] > 0]], 1)
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[:-1]:
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    return pa.table({
        "node": block["node"].filter(pa.array(~own)),
        "n_children": children[slots], "n_leaves": leaves[slots], "saved_tokens": saved[slots],
    })


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for the strings of each node, which come in order."""
    rows = (r for b in batches for r in zip(b.column("node").to_pylist(), b.column("ids").to_pylist()))

    def digests() -> Iterator[tuple[bytes, str]]:
        for node, parts in groupby(rows, key=lambda r: r[0]):
            digest = hashlib.sha256(next(parts)[1].encode())
            for _, ids in parts:
                digest.update(f",{ids}".encode())
            yield node, digest.hexdigest()

    done = digests()
    while block := list(islice(done, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*block), (pa.binary(), pa.string()))], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name
    (``conv_id``) conversations without any turn.  Returns ``conv_id`` (the
    smallest member) and ``depth``, which together name a node; the parent's
    ``parent_conv_id``; ``n_convs`` members, ``n_children``, ``n_leaves`` at or
    below the node; ``saved_tokens``: UTF-8 bytes of text that need not be
    computed again at or below the node, as all but one member reuse them; and
    ``ends_sha256`` of the ids of conversations that end there, in order, joined
    by commas.

    Turns are taken by number, those without one first; turns of the same number
    by role and a digest of role and text.
    A null role or text counts as empty, a repeated row as one more turn.  Rows
    without a conv_id belong to no conversation.  Without conversations there
    are no rows.  The digests of one conversation's turns must fit a task.
    """
    stage = Staging(turns.sparkSession, "prefixes")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    given = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))).alias("turn_key"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    named = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    marks = named.selectExpr("conv_id", "cast(null as long) turn", "'' role", "cast(null as binary) turn_key", "0L bytes")
    sorted_turns = given.unionAll(marks).where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "turn_key")
    listed = stage.table(sorted_turns.mapInArrow(_list_nodes, _LISTED), "listed")

    merged = listed.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("bytes").alias("bytes"),
        F.sum("members").alias("n_convs"), F.sum(F.size("ending")).alias("n_ending"),
        F.min(F.struct("smallest", "block")).alias("owner"),
    )
    nodes = stage.table(merged, "nodes")
    zero = F.lit(0).cast("long")
    every = listed.select("block", "node", "parent", "depth", F.lit(False).alias("own"), zero.alias("leaf"), zero.alias("saved"))
    owned = nodes.select(
        "owner.block", "node", "parent", "depth", F.lit(True),
        (F.col("n_ending") == F.col("n_convs")).cast("long"), (F.col("n_convs") - 1) * F.col("bytes"),
    )
    parts = every.unionAll(owned).groupBy("block").applyInArrow(_add_up, _SUMS)
    sums = parts.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])

    ending = listed.select("node", F.explode("ending").alias("id"))
    runs = ending.groupBy("node", (F.col("id") - F.pmod("id", F.lit(RUN))).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids")
    )
    lists = runs.repartition("node").sortWithinPartitions("node", "run").mapInArrow(_digest_lists, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("owner.smallest").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent", "left").join(sums, "node").join(lists, "node", "left")
        .select(
            F.col("owner.smallest").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
