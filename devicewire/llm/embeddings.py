"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it when their cosine exceeds a
threshold, so vectors that point the same way pass the same filters.  The
directions form a random product code: a vector is turned at random and cut
into two halves, each half has its own short list of unit vectors, and every
pair of them is a direction.  Listing the pairs by their share of the cosine
finds all that a vector exceeds without trying each.  A vector that exceeds few
takes a lower threshold.

Vectors meet in the filters they share.  A pair is compared in double precision
in the first of these only, so that links can be counted without listing them.
A crowded filter is compared block against block in many tasks.  Equal vectors
are compared once and count as often as there are.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicewire.llm.components import shortest_links
from devicewire.llm.staging import Staging

#: Filters that a vector passes on average in a small code; more find more of the links.
PASSES = 40
#: Further filters for each doubling of the lists beyond 100 directions: in a larger code the caps
#: are narrower, and two close vectors share fewer of as many.
MORE_PASSES = 15
#: Vectors for each filter there is: the code grows with the table.
VECTORS = 8
#: Rows of a filter that are compared with each other in one piece.
BLOCK = 512

_PASSED = "vec_id long, unit binary, filters array<int>"
_FOUND = "vec_id long, n_links long, root long"


def _passes(each: int) -> int:
    """Filters to pass on average, so that links are as rarely missed in a large table as in a small one."""
    return PASSES + round(MORE_PASSES * math.log2(max(1, each / 100)))


@lru_cache(maxsize=4)
def _code(dimensions: int, each: int) -> tuple[np.ndarray, np.ndarray, float]:
    """A random rotation, two lists of ``each`` unit vectors, and the threshold."""
    random = np.random.default_rng(20240229)
    turn = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
    half = (dimensions + 1) // 2
    code = random.standard_normal((2, each, half))
    code[1, :, dimensions - half :] = 0
    code /= np.linalg.norm(code, axis=2, keepdims=True) * np.sqrt(2)
    probe = random.standard_normal((max(20, 4_000_000 // each**2), dimensions))
    probe /= np.linalg.norm(probe, axis=1, keepdims=True)
    a, b = probe[:, :half] @ code[0].T, probe[:, half:] @ code[1, :, : dimensions - half].T
    cosines = a[:, :, None] + b[:, None, :]
    return turn, code, float(np.quantile(cosines, 1 - _passes(each) / each**2))


def _pass(each: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, units, filters = [], [], []
            for key, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist()):
                unit = np.array([np.nan if x is None else x for x in vector or []], np.float64)
                top = np.abs(unit).max(initial=0)
                ids.append(key)
                if not (0 < top < np.inf):  # null, zero or not finite
                    units.append(None)
                    filters.append([])
                    continue
                unit = unit / top
                unit /= np.linalg.norm(unit)
                turn, code, threshold = _code(len(unit), each)
                half, turned = code.shape[2], unit @ turn
                first = code[0] @ turned[:half]
                second = code[1, :, : len(unit) - half] @ turned[half:]
                order = np.argsort(-second)
                while True:
                    reach = np.searchsorted(-second[order], first - threshold, "right")  # how many of the second each allows
                    if reach.sum() >= _passes(each) // 2:
                        break
                    threshold -= 0.02  # between directions: it needs a wider cap
                passed = np.concatenate([i * each + order[: reach[i]] for i in np.flatnonzero(reach)])
                units.append(unit.tobytes())
                filters.append(np.sort(passed).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(units, pa.binary()), pa.array(filters, pa.list_(pa.int32()))],
                ["vec_id", "unit", "filters"],
            )

    return run


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        """Links between the two blocks of one piece of a filter."""
        here = table.column("filter")[0].as_py()
        size = table.column("size")[0].as_py()
        ids = table.column("vec_id").to_numpy()
        second = table.column("second").to_numpy(zero_copy_only=False)
        copies = table.column("copies").to_numpy()
        units = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(len(ids), size)
        left, right = np.flatnonzero(~second), np.flatnonzero(second)
        alone = not len(right)  # a block with itself
        if alone:
            right = left
        near = units[left] @ units[right].T >= least
        if alone:
            np.fill_diagonal(near, False)
        # leave pairs to the first filter that both pass
        earlier = [np.array(f, np.int64)[np.array(f) < here] for f in table.column("filters").to_pylist()]
        names = np.unique(np.concatenate([np.empty(0, np.int64), *earlier]))
        member = np.zeros((len(ids), len(names)), np.float32)
        for i, f in enumerate(earlier):
            member[i, np.searchsorted(names, f)] = 1
        near &= member[left] @ member[right].T == 0
        links = np.zeros(len(ids), np.int64)
        links[left] += near @ copies[right]
        if not alone:
            links[right] += copies[left] @ near
        # tie each group of linked rows to its smallest member
        root = ids.copy()
        while True:
            low = np.where(near, root[right][None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
            new = root.copy()
            new[left] = np.minimum(root[left], low)
            low = np.where(near, new[left][:, None], np.iinfo(np.int64).max).min(axis=0, initial=np.iinfo(np.int64).max)
            new[right] = np.minimum(new[right], low)
            if (new == root).all():
                break
            root = new
        kept = links > 0
        return pa.table({"vec_id": ids[kept], "n_links": links[kept], "root": root[kept]})

    return run


def similar_vectors(vectors: DataFrame, column: str = "embedding", least: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked when their cosine is at least ``least``; every link
    is computed exactly, and one is overlooked only if no filter holds both.
    ``component_id`` is the smallest vec_id that links lead to, ``kept`` marks
    the row that has it.  Vectors that are null, zero or hold null or
    non-finite components are linked with nothing, nor are vectors of different
    length.  Give each row its own vec_id; a null vec_id is linked with nothing.
    """
    stage = Staging(vectors.sparkSession, "similar-vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))
    each = max(32, math.isqrt(rows.count() // VECTORS))
    passed = stage.table(rows.mapInArrow(_pass(each), _PASSED), "passed").withColumn("key", F.unhex(F.md5("unit")))
    usable = passed.where("vec_id is not null and unit is not null").groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit"), F.first("filters").alias("filters")
    )
    usable = stage.table(usable.withColumn("size", F.expr("cast(octet_length(unit) / 8 as int)")), "different")
    entries = usable.select("vec_id", "size", F.explode("filters").alias("filter"))
    blocks = entries.groupBy("size", "filter").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    blocks = blocks.select("size", "filter", F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    pieces = (
        usable.select("vec_id", "copies", "unit", "size", "filters", F.explode("filters").alias("filter"))
        .join(blocks, ["size", "filter"])
        .withColumn("block", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "vec_id", "copies", "unit", "size", "filters", "filter",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            (F.col("block") > F.col("other")).alias("second"),
        )
    )
    found = stage.table(pieces.groupBy("size", "filter", "low", "high").applyInArrow(_compare(least), _FOUND), "found")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = shortest_links(found.selectExpr("vec_id a", "root b"), stage, "components").toDF("vec_id", "component_id")
    linked = usable.select("key", "vec_id", "copies").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "key",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    # A null vec_id links with nothing, whatever its vector.
    mine = F.when(F.col("vec_id").isNotNull(), F.col("key"))
    return passed.select("vec_id", mine.alias("key")).join(stage.table(linked, "linked"), "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
