"""Near-duplicate texts: a set-similarity join filtered by several token orders.

A text's tokens are its distinct five-word shingles.  Similar texts share
tokens early in any order that all texts agree on:

1. In a hashed order, a text keeps its first ``SKETCH`` tokens.  Texts that
   share three quarters of all tokens share a least number of these
   (:func:`_shared`); a short text keeps all tokens, and for long ones the
   chance of fewer is below 1e-9 a pair.
2. In the order of rarity, the most frequent of them are left out: whoever
   shares k tokens also shares one outside the k - 1 most frequent.
   Boilerplate that many texts carry thus brings up no candidates.

Texts that pass both are first compared with one text of each token, which
connects most groups: a large group of near copies costs a link per member, not
per pair.  Texts that still share tokens with another group pass the order of
rarity again, over whole sets and only the tokens that groups share (:func:`_apart`).
Candidates must also share one of their first tokens in the hashed order, and
short texts one of their last (:func:`_prefixes_meet`).  What is left is counted
over the sketches and verified on whole texts.  Equal token sets are one node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicewire.llm.components import shortest_links
from devicewire.llm.staging import Staging
from devicewire.llm.words import find_words, mix, text_blocks, windows

SHINGLE = 5
SKETCH = 128

_SETS = "doc_id long, n_shingles long, whole binary, sketch array<long>"


def _token_sets(texts: pa.Array) -> list[np.ndarray]:
    """Distinct shingles of each text, in hashed order."""
    words = find_words(texts, fold=True)
    every = windows(words.hashes, SHINGLE)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(every[a : b - SHINGLE + 1]))
        else:
            sets.append(windows(words.hashes[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return sets


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_blocks(batch.column("text")):
            sets = _token_sets(texts)
            whole = [np.array([s.sum(), mix(s).sum(), len(s)], np.uint64).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(at, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(whole, pa.binary()),
                    pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "whole", "sketch"],
            )


def _all_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, groups = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "component_id"))
        for at, texts in text_blocks(batch.column("text")):
            sets = _token_sets(texts)
            sizes = np.array([len(s) for s in sets])
            each = lambda values: pa.array(np.repeat(values, sizes).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    each(ids[at : at + len(texts)]),
                    each(groups[at : at + len(texts)]),
                    each(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                    each(sizes),
                    pa.array(np.concatenate(sets).view(np.int64)),
                ],
                ["doc_id", "component_id", "set_id", "n", "token"],
            )


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for at, left in text_blocks(batch.column("text_a")):
            right = [s for _, t in text_blocks(batch.column("text_b").slice(at, len(left))) for s in _token_sets(t)]
            for x, y in zip(_token_sets(left), right):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(both > 0 and 100 * both >= 75 * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _shared(size: Column) -> Column:
    """Sketch tokens that a text of ``size`` tokens shares with any similar one.

    A partner has at most a third more tokens.  If it keeps them all, three
    quarters are shared; else those beyond its sketch may be missing.  From
    long texts a sketch is a random draw: the least is 7.5 standard deviations
    below the mean.
    """
    union = size / 0.75
    spread = F.sqrt(SKETCH * 0.1875 * (union - SKETCH) / (union - 1))
    whole = F.least(F.ceil(size * 0.75), F.floor(SKETCH - size / 3))
    return F.when(size <= SKETCH, whole).otherwise(F.floor(0.75 * SKETCH - 7.5 * spread)).cast("int")


def _prefixes_meet() -> Column:
    """Whether two sketches share one of their first tokens in hashed order, and in its reverse.

    Of k shared tokens the first has at most size - k others before it.  The
    reverse order needs whole sets.
    """
    start = lambda c: F.size(f"sketch_{c}") - _shared(F.col(f"n_{c}")) + 1
    first = F.arrays_overlap(F.slice("sketch_a", F.lit(1), start("a")), F.slice("sketch_b", F.lit(1), start("b")))
    last = F.arrays_overlap(F.slice("sketch_a", -start("a"), start("a")), F.slice("sketch_b", -start("b"), start("b")))
    return first & ((F.greatest("n_a", "n_b") > SKETCH) | last)


def _links(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose texts are similar."""
    side = lambda c: sketches.select(F.col("doc_id").alias(c), F.col("sketch").alias(f"sketch_{c}"), F.col("n_shingles").alias(f"n_{c}"))
    needed = F.greatest(_shared(F.col("n_a")), _shared(F.col("n_b")))
    hopeful = (
        pairs.join(side("b"), "b")
        .join(side("a"), "a")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * 75)
        .where(_prefixes_meet())
        .where(F.size(F.array_intersect("sketch_a", "sketch_b")) >= needed)
        .select("a", "b")
    )
    text = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return hopeful.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(
        _verify, "a long, b long"
    )


def _apart(texts: DataFrame, stage: Staging) -> DataFrame:
    """Candidates ``a, b`` among ``texts`` (``doc_id, component_id, text``) of different components.

    Similar texts share three quarters of the larger one's tokens, and three
    sevenths of both sizes added.  A text keeps the rarest tokens that it shares
    with other components, so many that the first one it has in common with a
    similar text is among them.  What stands before that token is not shared,
    which bounds the overlap and drops most texts that are only related.
    """
    tokens = stage.table(
        texts.mapInArrow(_all_tokens, "doc_id long, component_id long, set_id long, n long, token long"), "apart-tokens"
    )
    between = tokens.groupBy("token").agg(
        F.count(F.lit(1)).alias("texts"), F.min("component_id").alias("low"), F.max("component_id").alias("high")
    ).where("low < high")
    keys = (
        tokens.join(between.select("token", "texts"), "token")
        .groupBy("doc_id", "component_id", "set_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "token")))["token"].alias("shared"))
        .withColumn("spare", F.size("shared") - F.ceil(F.col("n") * 0.75).cast("int"))
        .where("spare >= 0")
        .select("doc_id", "component_id", "n", "shared", F.posexplode(F.slice("shared", F.lit(1), F.col("spare") + 1)).alias("at", "token"))
        .select(
            "doc_id", "component_id", "n", "token",
            (F.size("shared") - F.col("at")).alias("most"),
            F.when(F.col("at") > 0, F.get("shared", F.col("at") - 1)).alias("before"),
        )
    )
    keys = stage.table(keys, "apart-keys")
    other = keys.toDF(*[f"{c}_" if c != "token" else c for c in keys.columns])
    # Where the tokens before are equal too, the pair has come up with those.
    return keys.join(other, "token").where(
        "component_id < component_id_ and 7 * least(most, most_) >= 3 * (n + n_) and not coalesce(before = before_, false)"
    ).selectExpr("doc_id a", "doc_id_ b")


def similar_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two texts are linked when their distinct five-word shingles (A-Z as a-z)
    overlap by at least 75 % of their union.  A text of fewer words has them
    all as its one token; one without words, or null, is linked with nothing.
    ``component_id`` is the smallest doc_id that links lead to.  Rows that share
    a doc_id count as one document with all their links; a null doc_id is
    linked with nothing and has no component.  No rows give no rows.
    """
    stage = Staging(docs.sparkSession, "similar-texts")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = stage.table(rows.mapInArrow(_describe, _SETS), "sets")
    present = every.where("doc_id is not null and n_shingles > 0")
    # Written first, so that a join can split a set that very many texts have.
    first = stage.table(present.groupBy("whole").agg(F.min("doc_id").alias("first")), "first")
    copies = present.join(first, "whole").where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    nodes = present.join(first, (present["doc_id"] == first["first"]) & (present["whole"] == first["whole"])).select(
        "doc_id", "n_shingles", "sketch"
    )
    nodes = stage.table(nodes.dropDuplicates(["doc_id", "sketch"]), "nodes")

    # Tokens outside each text's most frequent ones, of those that another text has too.
    tokens = nodes.select("doc_id", "n_shingles", F.explode("sketch").alias("token"))
    frequent = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    needed = _shared(F.col("n_shingles"))
    rare_first = (
        tokens.join(frequent, "token")
        .groupBy("doc_id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "token"))).alias("shared"))
        .where(F.size("shared") >= needed)
        .withColumn("common", F.aggregate("shared", F.lit(0).cast("long"), lambda n, t: n + t["texts"]))
        .select("doc_id", "n_shingles", "common", F.explode(F.slice("shared", F.lit(1), F.size("shared") - needed + 1)).alias("t"))
        .select("doc_id", "n_shingles", "common", "t.token")
    )
    keys = stage.table(rare_first, "keys")
    named = keys.select("doc_id").distinct()
    texts = stage.table(rows.join(named, "doc_id", "left_semi"), "texts")

    # First against one text of each token, the one with most in common with the others:
    # it is the likeliest to link a whole group.  Then whatever is still apart.
    links, groups, order = copies, None, [-F.col("common"), F.col("doc_id")]
    state = keys.withColumn("component_id", F.col("doc_id"))
    for turn in range(3):
        if turn < 2:
            lead = state.groupBy("token").agg(
                F.min(F.struct(order[turn].alias("o"), "doc_id", "component_id")).alias("lead"),
                F.min("component_id").alias("low"), F.max("component_id").alias("high"),
            ).where("low < high")
            pairs = state.join(lead, "token").where("component_id <> lead.component_id").selectExpr("doc_id a", "lead.doc_id b")
        else:
            mixed = state.groupBy("token").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
            left = stage.table(state.join(mixed, "token").select("doc_id", "component_id").distinct(), "left")
            if left.isEmpty():
                break
            pairs = _apart(texts.join(left, "doc_id"), stage)
        pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        found = stage.table(_links(pairs, nodes, texts), f"links-{turn}")
        if groups is not None and found.isEmpty():
            continue
        # Known groups stand for the links that made them.
        links = shortest_links(links.unionAll(found), stage, f"groups-{turn}")
        groups = links.toDF("id", "component_id")
        state = keys.join(groups, keys["doc_id"] == groups["id"], "left").select(
            "token", "doc_id", "n_shingles", "common", F.coalesce("component_id", "doc_id").alias("component_id")
        )
    return every.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
