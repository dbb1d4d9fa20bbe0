"""Base secrets against their patterns, and models judged on rows they never saw.  All texts are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from devicewire.llm import language, packing, queries, secrets

SECRETS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def _held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_base_secrets_follow_their_patterns(spark):
    pick = random.Random(8)
    parts = ["Token", "API_key", "secret", '"', "'", " ", ":", "=", "abc", "x1Y2z3", "AKIA", "ABCD1234", "deadbeef", "0123456789", "é", "\n", "passwd='", "TOKEN=="]
    texts = {i: "".join(pick.choice(parts) for _ in range(pick.randrange(40))) for i in range(500)} | {900: None}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    for r in secrets.find_secrets(rows).collect():
        found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p, fits) in enumerate(SECRETS) for m in re.finditer(p, texts[r.doc_id] or "") if fits(m)]
        counts = Counter(i for _, i, _ in found)
        assert (r.n_assign, r.n_access, r.n_hex) == (counts[0], counts[1], counts[2])
        assert r.base_sha256 == hashlib.sha256(",".join(s for *_, s in sorted(found)).encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of two made-up languages; a tenth are toxic, and labels of held-out rows are all wrong."""
    path = str(tmp_path_factory.mktemp("quality"))
    pick = random.Random(3)
    letters = {"xa": "aeioumnl", "xb": "aeioukst"}
    words = {k: ["".join(pick.choice(v) for _ in range(pick.randrange(2, 8))) for _ in range(400)] for k, v in letters.items()}
    docs, labels = [], []
    for i in range(1000):
        lang, toxic = ("xa", "xb")[i % 2], i % 10 == 3
        text = [pick.choice(words[lang]) for _ in range(40)]
        if toxic:
            text[10:10] = ["vile", "slur"]
        docs.append((i, " ".join(text), lang if not _held_out(i) else "wrong"))
        labels.append((i, 1, int(toxic != _held_out(i))))
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxicity_of_rows_held_out(spark, folder):
    rows = queries.toxicity_scores(spark, folder).collect()
    assert len(rows) == 1000 and all(r.held_out == _held_out(r.doc_id) for r in rows)
    right = [r.predicted == (r.doc_id % 10 == 3) for r in rows if r.held_out]
    assert sum(right) >= 0.98 * len(right)


def test_language_of_rows_held_out(spark, folder):
    rows = queries.languages(spark, folder).collect()
    right = [r.lang_pred == ("xa", "xb")[r.doc_id % 2] for r in rows if r.held_out]
    assert len(rows) == 1000 and sum(right) >= 0.98 * len(right)


def test_languages_without_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.predict(nothing, language.learn(nothing, None)).count() == 0


def test_sequences_have_little_padding(spark, folder):
    pieces = packing.pack(spark.read.parquet(f"{folder}/documents.parquet").coalesce(1)).collect()
    length = Counter()
    for r in pieces:
        length[r.sequence_id] += r.length
    # A sequence whose length is a power of two needs no padding.
    room = sum(n if n & (n - 1) == 0 else packing.Limits().tokens for n in length.values())
    assert sum(length.values()) >= 0.95 * room
