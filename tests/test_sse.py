"""Framing of captured server-sent-event text."""

import os
import random
import tempfile
from collections import Counter

import pytest

from devicewire.plans import feed as plans
from devicewire.sources import frames_of_captures, frames_of_lines, read_capture_lines, read_sse_captures
from tests import row_rules as ref


def _frames(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "capture_id bigint, text string")
    return [(r.capture_id, r.frame, r.event, r.body) for r in frames_of_captures(df).orderBy("capture_id", "frame").collect()]


def test_documented_capture(spark):
    text = ':ok\n\nevent: a b\ndata: {"x":1}\n\n\nevent: c\ndata: {"x":\ndata: 2}\n\ndata: {"x":3}\n\n'
    assert _frames(spark, [text]) == [
        (0, 1, "a b", '{"x":1}'),
        (0, 2, "c", '{"x":\n2}'),
        (0, 3, "message", '{"x":3}'),
    ]


def test_line_endings_fields_and_cut_frames(spark):
    # Made-up captures for the test: CRLF and CR line ends, fields without a
    # space or a colon, comments, and a cut-off last frame.
    texts = [
        "event: a\r\ndata: 1\r\n\r\nevent:b\rdata:2\r\rid: 7\nretry: 5\ndata\n\n",
        "event: a\nevent: z\ndata:  two spaces\n\nevent: cut\ndata: 3\n",
        "event: only\n\n: comment\n\ndata: x\n\ndata: unfinished",
        "",
    ]
    got = _frames(spark, texts)
    expected = [
        (cid, i + 1, e, b) for cid, t in enumerate(texts) for i, (e, b) in enumerate(ref.sse_frames(t))
    ]
    assert got == expected
    assert (0, 3, "message", "") in got
    assert (1, 1, "z", " two spaces") in got


def test_captures_match_line_parser(spark, odd_dir):
    captures = read_sse_captures(spark, odd_dir).select("capture_id", "text").collect()
    expected = Counter(
        (c.capture_id, i + 1, e, b) for c in captures for i, (e, b) in enumerate(ref.sse_frames(c.text))
    )
    got = Counter(tuple(r) for r in plans.sse_frame_scan(spark, odd_dir).collect())
    assert got == expected


def test_normalize_captures_uses_feed_rules(spark, odd_dir):
    captures = read_sse_captures(spark, odd_dir).select("capture_id", "text").collect()
    expected = Counter()
    for c in captures:
        for i, (event, body) in enumerate(ref.sse_frames(c.text)):
            if not body:
                continue
            reason, msg = ref.validate(event, body)
            if reason is None:
                expected[(c.capture_id, i + 1, *msg)] += 1
    got = Counter(tuple(r) for r in plans.normalize_sse_captures(spark, odd_dir).collect())
    assert got == expected


def test_capture_rejects_complete_the_frames(spark, odd_dir):
    captures = read_sse_captures(spark, odd_dir).select("capture_id", "text").collect()
    expected = Counter()
    for c in captures:
        for i, (event, body) in enumerate(ref.sse_frames(c.text)):
            if body:
                reason, _ = ref.validate(event, body)
                if reason is not None:
                    expected[(c.capture_id, i + 1, event, body, reason)] += 1
    got = Counter(tuple(r) for r in plans.sse_capture_rejects(spark, odd_dir).collect())
    assert got == expected


def test_capture_files_on_disk(spark, odd_dir):
    from devicewire.sources import read_capture_files

    folder = tempfile.mkdtemp(prefix="devicewire-sse-")
    captures = read_sse_captures(spark, odd_dir).select("capture_id", "text").orderBy("capture_id").limit(5).collect()
    for c in captures:
        with open(os.path.join(folder, f"capture-{c.capture_id}.sse"), "w", encoding="utf-8", newline="") as f:
            f.write(c.text)
    files = read_capture_files(spark, folder)
    texts = {os.path.basename(r.source): r.text for r in files.select("source", "text").collect()}
    assert texts == {f"capture-{c.capture_id}.sse": c.text for c in captures}
    framed = frames_of_captures(files.select("capture_id", "text"))
    expected = sum(len(ref.sse_frames(c.text)) for c in captures)
    assert framed.count() == expected


def test_a_frame_of_very_many_lines(spark):
    lines = "data: x\n" * 100_000  # made up: one endless frame
    (found,) = _frames(spark, [f"event: long\n{lines}\n"])
    assert found[2] == "long" and found[3].count("x") == 100_000


@pytest.mark.parametrize("part_bytes", [97, 1000, 1 << 27])
def test_large_files_are_framed_in_parts(spark, part_bytes):
    rng = random.Random(part_bytes)
    # Made-up captures: all line ends, comments, names without data, runs of blank
    # lines, frames longer than a part, and a cut-off last frame.
    pieces = ["event: a", "event:b c", "data: 1", "data:  x", "data", ": note", "id: 7", "", "", "data: " + "long " * 60, "data: \u00e9"]
    texts = {
        f"{i}.sse": "".join(rng.choice(pieces) + rng.choice(["\n", "\r\n", "\r"]) for _ in range(n)) + end
        for i, (n, end) in enumerate([(600, "data: cut"), (300, "\n\n"), (1, ""), (0, "")])
    }
    folder = tempfile.mkdtemp(prefix="devicewire-sse-")
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        lines = read_capture_lines(spark, folder)
        assert (lines.select("source", "part").distinct().count() > 50) == (part_bytes < 1000)
        got = frames_of_lines(lines, keep=("source",)).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = [(name, i + 1, e, b) for name, text in texts.items() for i, (e, b) in enumerate(ref.sse_frames(text))]
    assert sorted((os.path.basename(r.source), r.frame, r.event, r.body) for r in got) == sorted(expected)
