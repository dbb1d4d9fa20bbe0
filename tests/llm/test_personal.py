"""Personal data against the patterns as they are written down.  All names and numbers are made up for the tests."""

import hashlib
import random
import re

from devicewire.llm.personal import find_personal

PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(_digits(m)) <= 15),
]


def _digits(text):
    return re.sub("[^0-9]", "", text)


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _plain(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p, fits in PATTERNS for m in re.finditer(p, text or "") if fits(m[0])]


def test_plain_finds_follow_their_patterns(spark):
    pick = random.Random(4)
    parts = ["a.b@c.de", "@", ".", "x@y", "1.2.3.4", "300.1.1.1", "0004.1.2.3.4.5.6.7", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 555-5657", "+12", "+", " ", "é", "漢", "5", "-", "user%x+y@mail-1.example.com.", "\n", "00000000000000000"]
    texts = {i: "".join(pick.choice(parts) for _ in range(pick.randrange(30))) for i in range(400)} | {900: None, 901: ""}
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, found string").repartition(3)
    found = find_personal(rows).collect()
    assert len(found) == len(texts)
    for r in found:
        plain = _plain(texts[r.doc_id])
        counts = [sum(s.startswith(k) for s in plain) for k in ("email", "ip", "card", "phone")]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == counts
        assert r.base_sha256 == hashlib.sha256(",".join(plain).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("other")] == plain
    assert find_personal(rows.where("false")).count() == 0


def test_contexts_reveal_further_identifiers(spark):
    known = [(i, f"Hello there. Please write to user{i}@example.com for help with it.") for i in range(20)]
    # A member number stands where addresses do, and a second context is learned from such numbers.
    unknown = [(100 + i, f"We said: please write to member-{i:04} for help.") for i in range(3)]
    clean = [(200 + i, f"In the year 19{i:02} nothing of note took place at all, route B-{i:05} stayed shut.") for i in range(30)]
    rows = spark.createDataFrame(known + unknown + clean, "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in find_personal(rows).collect()}
    for i, text in unknown:
        start = text.index("member")
        assert spans[i] == f"other:{start}:{start + len('member-0000')}"
    assert all(spans[i].startswith("email") and "," not in spans[i] for i, _ in known)
    assert not any(spans[i] for i, _ in clean)


def test_long_texts_without_gaps_take_linear_time(spark):
    texts = ["a" * 1_500_000, "7" * 1_500_000, "a1" * 700_000, "@" * 1_000_000, "+1" * 500_000, "1." * 500_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert find_personal(rows).where("n_email + n_card + n_phone = 0").count() == len(texts)
