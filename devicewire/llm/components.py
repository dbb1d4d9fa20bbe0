"""Connected components of a graph given as a table of links."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from devicewire.llm.staging import Staging

#: Nodes that a task joins at once.
BLOCK = 1_000_000
_LINKS = "a long, b long, block long"


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties every node of a block of links to the smallest node that they lead to."""
    tops: dict[int, int] = {}
    block = TaskContext.get().partitionId() << 32

    def top(node: int) -> int:
        while (above := tops.setdefault(node, node)) != node:
            tops[node] = node = tops[above]
        return node

    def joined() -> pa.RecordBatch:
        rows = np.array([(a, top(a)) for a in tops], np.int64)
        a, b = rows[rows[:, 0] != rows[:, 1]].T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), block))], ["a", "b", "block"])

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = top(a), top(b)
            tops[max(a, b)] = min(a, b)
        if len(tops) >= BLOCK:
            yield joined()
            tops.clear()
            block += 1
    if tops:
        yield joined()


def components(links: DataFrame, stage: Staging, name: str) -> DataFrame:
    """``id, component_id`` for every node of ``links`` (columns ``a``, ``b``): the smallest id that links lead to."""
    stars = shortest_links(links, stage, name).toDF("id", "component_id")
    return stars.unionAll(stars.select(F.col("component_id").alias("id"), "component_id").distinct())


def shortest_links(links: DataFrame, stage: Staging, name: str) -> DataFrame:
    """``a, b``: every node of ``links`` but the smallest of each component, with that one.

    Nodes linked only with themselves are left out.  Each task first
    joins what its own links connect.  While the links of different tasks meet,
    every node then ties what it knows to its smallest neighbour, and moves up
    to that one's smallest neighbour.  A step moves one row per node and task,
    and the number of steps grows with the logarithm of a component's size.
    """

    def write(rows: DataFrame, moved: F.Column, step: int) -> tuple[DataFrame, bool]:
        """The joined links, and whether another step may change them."""
        before, after = Observation(), Observation()
        rows = rows.observe(before, F.coalesce(F.max(moved), F.lit(False)).alias("moved")).select("a", "b")
        joined = rows.mapInArrow(_join_up, _LINKS).observe(after, F.min("block").alias("first"), F.max("block").alias("last"))
        table = stage.table(joined, f"{name}-{step}")
        return table, before.get["moved"] and after.get["first"] != after.get["last"]

    links = links.select("a", "b").where("a is not null and b is not null").hint("rebalance")
    edges, more = write(links, F.lit(True), 0)
    step = 0
    while more:
        step += 1
        lowest = stage.table(edges.groupBy("a").agg(F.min("b").alias("b")), f"{name}-lowest-{step}")
        up = lowest.join(lowest.toDF("b", "above"), "b", "left").selectExpr("a", "coalesce(above, b) b", "above is not null moved")
        across = edges.join(lowest.toDF("a", "low"), "a").where("b <> low").selectExpr("b a", "low b", "true moved")
        edges, more = write(up.unionAll(across), F.col("moved"), step)
        stage.drop(f"{name}-{step - 1}", f"{name}-lowest-{step}")
    return edges.select("a", "b")
