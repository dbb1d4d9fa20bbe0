"""Repair and shared beginnings of conversations, against plain Python.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from devicewire.llm.prefixes import PerfectHash, prefix_trie
from devicewire.llm import repair
from devicewire.llm.repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, depth string, audit int"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _turn_key(turn, role, text):
    return turn is not None, turn or 0, role or "", text or ""


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(11)
    out = {7: [(None, None, None), (None, "user", "What?"), (2, "assistant", "No."), (2, "assistant", "No.")], None: [(1, "tool", "x")]}
    for c in range(10, 90):
        rows = []
        for turn in range(pick.randrange(9)):
            role = pick.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = pick.choice(["Yes.", "No! ", "cut off", "", " \t", None, "Sí?\n", "ok."])
            rows.append((pick.choice([turn, turn, None, turn + 2]), role, text))
        out[c] = rows
    return {c: rows for c, rows in out.items() if rows}


@pytest.fixture(scope="module")
def turns(spark, conversations):
    """Rows in no order, with columns named like those of the results."""
    rows = [(c, *r, "x", 1) for c, rs in conversations.items() for r in rs]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _every_repair(rows):
    """The cheapest edits, by trying all ways that cost no more than deleting everything."""
    best, limit = (2 * len(rows), "D" * len(rows), ()), 2 * len(rows)
    open_ = [(0, "", (), 0)]
    while open_:
        cost, edits, kept, at = open_.pop()
        if cost > limit:
            continue
        initials = "".join(r[:1] or "?" for r, _ in kept)
        pairs = initials[1:] if initials[:1] == "s" else initials
        if pairs != ("ua" * len(pairs))[: len(pairs)]:
            continue
        if at == len(rows) and (not initials or (pairs and len(pairs) % 2 == 0)):
            best = min(best, (cost, edits, kept))
        open_ += [(cost + 5, edits + "I", (*kept, (r, "")), at) for r in ("user", "assistant")]
        if at < len(rows):
            role, text, fault = rows[at]
            open_.append((cost + 2, edits + "D", kept, at + 1))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                open_.append((cost + more, edits + "K", (*kept, (role, text)), at + 1))
                open_ += [(cost + 1 + more, edits + "R", (*kept, (r, text)), at + 1) for r in ("user", "assistant")]
    return best


def _expected(rows):
    shown_null = lambda x: " " if x is None else x
    rows = sorted(((t, shown_null(r), shown_null(x)) for t, r, x in rows), key=lambda r: _turn_key(*r))
    seen, judged, faults = set(), [], defaultdict(int)
    for _, role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else ""
        seen.add((role, text))
        faults[fault] += 1
        judged.append((role, text, fault))
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    changes = [a[0][:1] + b[0][:1] for a, b in zip(judged, judged[1:])]
    cost, edits, kept = _every_repair(judged)
    return (
        gaps, faults["blank"], faults["duplicate"], faults["truncated"], sum(c not in ("su", "ua", "au") for c in changes),
        cost, edits, _sha("\n".join(f"{r}:{t}" for r, t in kept)),
    )


@pytest.mark.parametrize("piece", [256, 2])
def test_repair_is_the_cheapest_of_all(turns, conversations, piece, monkeypatch):
    found = {}
    if piece == 256:
        found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns).collect()}
        assert set(found) == set(conversations)
    else:  # long conversations go piece by piece, with the same result
        monkeypatch.setattr(repair, "PIECE", piece)
        for c, given in conversations.items():
            if not any(t is None for t, _, _ in given) and len({(r, x) for _, r, x in given}) == len(given):
                ordered = sorted(((t, " " if r is None else r, " " if x is None else x, None) for t, r, x in given))
                found[c] = repair._repair(c, iter(ordered))[1:]
        assert found
    for c, row in found.items():
        assert row == _expected(conversations[c]), c


def test_repair_of_no_rows(turns):
    assert repair_conversations(turns.where("false")).count() == 0


def test_long_way_back_to_a_sound_end():
    assert cheapest_edits(()) == (0, "")
    assert cheapest_edits((("s", ""), ("u", ""), ("a", ""))) == (0, "KKK")
    assert cheapest_edits((("s", ""),)) == (2, "D")
    assert cheapest_edits((("a", ""), ("u", ""))) == (2, "RR")


def test_every_digest_has_its_own_slot():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    slot_of = PerfectHash(digests)
    assert sorted(slot_of(digests)) == list(range(5000))
    assert (slot_of(digests + np.uint64(1)) == -1).all()


def test_shared_beginnings_against_all_prefixes(spark, turns, conversations):
    def order(turn, role, text):
        content = f"{len(role or '')}:{role or ''}:{text or ''}"
        return turn is not None, turn or 0, role or "", hashlib.md5(content.encode()).digest()

    every = {c: sorted(rows, key=lambda r: order(*r)) for c, rows in conversations.items() if c is not None} | {5: [], 100_000: []}
    members, ends, size = defaultdict(set), defaultdict(list), {(): 0}
    for c, rows in every.items():
        path = tuple((r or "", t or "") for _, r, t in rows)
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
            size[path[:d]] = len(path[d - 1][1].encode()) if d else 0
        ends[path].append(c)
    expected = set()
    for node, of in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * size[n] for n in below)
        expected.add((
            min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(children), leaves, saved,
            _sha(",".join(map(str, sorted(ends[node])))),
        ))
    ids = spark.createDataFrame([(c,) for c in every], "conv_id long")
    rows = prefix_trie(turns, ids).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_no_conversations_have_no_beginnings(turns):
    assert prefix_trie(turns.where("false")).count() == 0
