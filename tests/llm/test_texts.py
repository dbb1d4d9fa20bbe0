"""Corpus operators against plain Python statements of their rules, on small odd rows."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from devicewire.llm import bpe, copies, jaccard, language, packing, repeats, secrets, shards, toxicity

SCHEMA = "doc_id long, text string, shard string, keep_id int"


def _prose(seed: int, words: int, vocabulary: int = 400) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    long, shared = _prose(1, 3000), _prose(2, 60)
    near = long.split()
    near[5:9] = ["changed"] * 4
    return {
        1: long, 2: long, 3: " ".join(near), 4: None, 5: "", 6: " \n\t ", 7: "one", 8: "one",
        9: f"{_prose(3, 40)} {shared} {_prose(4, 10)}", 10: f"{_prose(5, 30)} {shared}",
        11: "ab cd " * 40, 12: "é ü 漢字 x", 13: "A B C D E F", 14: "a b c d e f",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Texts with a null, empties, copies, and columns named like those of the results."""
    return spark.createDataFrame([(k, v, "x", 0) for k, v in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_no_rows_give_no_rows(nothing):
    for operator in (
        copies.exact_copies, jaccard.similar_texts, packing.pack, repeats.without_repeats, secrets.find_secrets,
        bpe.token_digests, lambda d: shards.balanced_shards(d, 4), lambda d: toxicity.score(d, {}),
    ):
        assert operator(nothing).count() == 0


def test_exact_copies_keep_the_largest_id(docs, texts):
    groups = defaultdict(list)
    for key, text in texts.items():
        groups[text or ""].append(key)
    rows = copies.exact_copies(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.keep_id, r.group_size) == (max(groups[text]), len(groups[text]))
        assert r.kept == (r.doc_id == r.keep_id)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_keep_one(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    assert sorted((r.keep_id or 0, r.group_size) for r in copies.exact_copies(rows).where("kept").collect()) == [(0, 1), (1, 3)]


def test_chunks_cover_the_text_and_follow_its_content():
    data = random.Random(3).randbytes(400_000)
    ends = copies.chunk_ends(data)
    assert ends[-1] == len(data) and all(0 < b - a <= copies.LONGEST for a, b in zip([0, *ends], ends))
    moved = {e - 100 for e in copies.chunk_ends(b"x" * 100 + data)}
    assert len(moved & set(ends)) > 0.8 * len(ends)


def test_repeats_against_every_window(docs, texts):
    first = {}
    for key in sorted(texts):
        words = (texts[key] or "").encode().split()
        for i in range(len(words) - 19):
            first.setdefault(tuple(words[i : i + 20]), (key, i))
    for r in repeats.without_repeats(docs).collect():
        words = (texts[r.doc_id] or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            if first[tuple(words[i : i + 20])] != (r.doc_id, i):
                gone |= set(range(i, i + 20))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept).hexdigest())


def test_similar_texts_form_groups(docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_texts(docs).collect()}
    assert [found[k][1] for k in (1, 2, 3, 7, 8, 9, 10, 13, 14)] == [1, 1, 1, 7, 7, 9, 10, 13, 13]
    assert [found[k] for k in (4, 5, 6)] == [(0, 4), (0, 5), (0, 6)]
    assert found[7][0] == 1 and found[13][0] == 2 and found[11][0] == 2


def test_packing_is_gapless_and_keeps_every_id(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    limits = packing.Limits(tokens=512, segments=4, loss_tokens=500)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, limits=limits).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for key, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], np.uint32), 0
        for r in sorted(pieces[key], key=lambda r: r.start):
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512 and len(rows) <= 4 and sum(r.loss_tokens for r in rows) <= 500


def test_uncut_examples_stay_whole(spark):
    # Made-up instruction turns: the prompt bears no loss.
    rows = spark.createDataFrame([(i, _prose(i, 20), 10) for i in range(50)], "doc_id long, text string, prompt_tokens int")
    found = packing.pack(rows, limits=packing.Limits(400, 8, 300), cut=False).collect()
    assert len(found) == 50 and all(r.length == r.doc_tokens == r.loss_tokens + 10 for r in found)


def test_shards_are_balanced_and_keep_copies_together(spark):
    texts = {i: _prose(i % 900, 5 + i * 7 % 90) if i % 10 else "the same" for i in range(1000)}
    rows = shards.balanced_shards(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), shards=5).collect()
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert sorted(sizes) == list(range(5)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())


def test_tokens_equal_those_of_the_tokenizer_library(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in bpe.token_digests(docs).collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_tokens_do_not_depend_on_how_the_text_arrives():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        merges = bpe.Merges(f.read())
    tokenizer, encoder, pick = Tokenizer.from_file(path), bpe.Encoder(merges), random.Random(5)
    bits = ["the", "ing", " ", "  ", "\n", "\t", "é", "'s", "'ll", "12", "!!", "漢字", "x" * 30, " \n"]
    samples = ["".join(pick.choice(bits) for _ in range(400)) for _ in range(20)]
    samples += ["".join(pick.choice("abcdet") for _ in range(5000)), "=" * 4000 + "a", " " * 3000 + "b"]
    for text in samples:
        slices = [text[i : i + 701] for i in range(0, len(text), 701)]
        ids = np.frombuffer(b"".join(encoder.stream(slices)), np.uint32).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    for text in [*samples, _prose(6, 4000), " \n  " * 3000 + "b"]:
        parts = [np.frombuffer(p, np.uint32).tolist() for p in encoder.encode(text)]
        assert sum(parts, []) == tokenizer.encode(text, add_special_tokens=False).ids
    # a text of usual length is given out in parts as well
    parts = [len(p) // 4 for p in encoder.encode(_prose(6, 4000))]
    assert max(parts) < sum(parts) / 3


def test_language_of_held_out_texts(spark):
    pick = random.Random(7)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["stra", "gent", "über"], "cc": ["oui", "eau", "çon"]}
    rows = [
        (i, " ".join("".join(pick.choices(parts[lang], k=3)) for _ in range(30)), lang)
        for i, lang in enumerate(list(parts) * 40)
    ]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.predict(docs, language.learn(docs, docs["doc_id"] % 4 != 0)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (900, 901))
    assert all(0 <= r.score <= 1 for r in found.values())


def test_every_language_is_learned(spark):
    """Many languages with letters of their own, and the rarest of them still found."""
    pick, rows = random.Random(9), []
    for lang in range(150):
        letters = [chr(0x4E00 + 20 * lang + i) for i in range(6)]
        rows += [(len(rows) + i, "".join(pick.choices(letters, k=300)), f"l{lang}") for i in range(8 if lang < 70 else 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.predict(docs, language.learn(docs)).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_toxic_words_are_learned(spark):
    pick, bad = random.Random(8), ["grumbler", "nitwit"]  # mild words, made up as the toxic ones of this test
    rows = [(i, _prose(i, 50) + (f" {pick.choice(bad)} {pick.choice(bad)}" if i % 3 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    weights = toxicity.train(docs, labels)
    assert 0 < len(weights) < 2000
    scores = {r.doc_id: r.score for r in toxicity.score(docs, weights).collect()}
    right = sum((scores[i] >= 0.5) == (i % 3 == 0) for i in range(600))
    assert right > 580 and scores[900] < 0.5
    assert toxicity.without_toxic(docs, weights).columns == docs.columns


def test_secrets_and_their_linked_parts(spark):
    # All credentials here are made up for the test.
    access, key = "AKIA" + "Q7" * 8, "aB3" + "xY9/" * 9 + "z"
    texts = {
        1: f'id {access} then {key} at https://store.example.org/x and password = "hunter22"',
        2: f"{key} at https://store.example.org/x",
        3: access + " " + "far " * 300 + key,
        4: None,
        5: "token=token:abcdefg " + "0123456789abcdef" * 2,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert [s.split(":")[0] for s in found[1].spans.split(",")] == ["access", "key", "endpoint", "assign"]
    assert [s.split(":")[0] for s in found[2].spans.split(",")] == ["key", "endpoint"]
    assert found[4].spans == "" and found[3].spans == f"access:0:{len(access)}"
    assert (found[5].n_assign, found[5].n_hex) == (0, 1)
    clean = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert clean[1] == "id [access] then [key] at [endpoint] and [assign]\"" and clean[2] == "[key] at [endpoint]" and clean[4] is None


def test_weak_parts_link_with_any_other_kind(spark):
    # All credentials here are made up for the test.
    key, far = "aB3" + "xY9/" * 9 + "z", "far " * 300
    texts = {
        "client_id = shop-4711 and " + key: ["identifier", "key"],
        "ASIA" + "Q7" * 8 + " " + key: ["identifier", "key"],
        key + ' password = "hunter22"': ["key", "assign"],
        "see https://bob:hunter22@store.example.org/x": ["endpoint", "identifier"],
        f"{key} {far} https://store.example.org/x {far} client_id = shop-4711": [],
        f"{key} and {key}": [],
        f"secret={key}": ["assign"],
        "https://store.example.org/" + "aB3/" * 9: [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.split(":")[0] for s in r.spans.split(",") if s] for r in secrets.find_secrets(docs).collect()}
    assert found == dict(enumerate(texts.values()))


def test_related_texts_link_as_every_pair_would(spark):
    """Variants of three texts, many of them just short of similar to the original but not to each other."""
    pick, texts = random.Random(7), []
    for family in range(3):
        pool = [_prose(50 + family, (60, 150, 400)[family]).split()]
        for _ in range(45):
            words = list(pool[0] if pick.random() < 0.6 else pick.choice(pool))
            for _ in range(pick.randrange(1, 2 + len(words) // 22)):
                words[pick.randrange(len(words))] = f"x{pick.randrange(9999)}"
            pool.append(words)
        texts += pool
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.similar_texts(docs).collect()}
    assert len(set(group)) > 20 and found == dict(enumerate(group))


def test_repeats_are_compacted_and_verified_at_their_source():
    import pyarrow as pa

    # Made-up repeats of text 7: two that follow each other here and in text 3, and one from elsewhere.
    names = ["start", "edges", "doc_id", "text_key", "source_start"]
    listed = [dict(zip(names, r)) for r in [(15, 90, 3, 1, 115), (10, 5, 3, 1, 110), (105, 1, 2, 1, 0)]]
    spans = pa.array([listed], pa.list_(pa.struct([(n, pa.int64()) for n in names])))
    (passages,) = repeats._compact([pa.RecordBatch.from_arrays([pa.array([7]), pa.array([5]), spans], ["doc_id", "text_key", "spans"])])
    found = [(r["start"], r["words"], r["source_id"], r["source_start"]) for r in passages.to_pylist()]
    assert found == [(105, 20, 2, 0), (10, 18, 3, 110), (28, 96, 3, 128)]

    words = [b"w%d" % i for i in range(40)]
    spans = [[{"start": 5, "words": 20, "digest": repeats._digest(words, 5 + moved, 20)}] for moved in (0, 1)]
    texts = pa.array([b" ".join(words).decode()] * 2)
    (kept,) = repeats._remove([pa.RecordBatch.from_arrays([pa.array([1, 2]), texts, pa.array(spans)], ["doc_id", "text", "spans"])])
    assert kept.column("n_removed").to_pylist() == [20, 0]  # other words at the source: nothing goes


def test_words_are_encoded_whole_and_apart():
    from tokenizers import Tokenizer

    from devicewire.llm.packing import WordEncoder

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up words: punctuation, a combining mark, white space beyond ASCII, a special token, many tokens.
    words = ["it's", "\u0301x", "e\u0301", "a\u00a0b", "\u3000", "x<|endoftext|>y", "\U0001f600!", "zq" * 50, *map(str, range(200))]
    expected = [plain.encode(w, add_special_tokens=False).ids for w in words]
    plain.enable_truncation(8)
    plain.enable_padding(length=8)
    encode = WordEncoder(plain.to_str())
    assert [ids.tolist() for ids in encode([w.encode() for w in words])] == expected
    assert next(encode([" ".join(words).encode()])).tolist() == sum(expected, [])


def test_remembered_words_take_little_memory_and_stay_right():
    import tracemalloc

    from tokenizers import Tokenizer

    from devicewire.llm.packing import WordEncoder

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encode = WordEncoder(plain.to_str())
    texts = [" ".join(f"{i * 7919:x}" for i in range(at, at + 10_000)) for at in range(0, 60_000, 10_000)]  # made-up words
    list(encode([texts[0].encode()]))
    tracemalloc.start()
    for text in texts[1:]:
        list(encode([text.encode()]))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 80 * 50_000
    expected = [plain.encode(t, add_special_tokens=False).ids for t in ["", *texts]]
    assert [ids.tolist() for ids in encode([t.encode() for t in ["", *texts]])] == expected
