"""Balanced shards by k-d tree partitioning.

The documents are split at the weighted median of the widest of their metadata
dimensions, then each half again, until every leaf holds its target of bytes.
All nodes of a level are split together.  Medians come from histograms that
Spark adds up; only a histogram per node reaches the driver.

Every dimension is a function of the text, so equal texts share a shard.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicewire.llm.staging import Staging

_BINS, _ROUNDS = 512, 3


@dataclass
class _Node:
    parts: int
    dimension: int = 0
    low: float = 0.0
    high: float = 0.0
    below: float = 0.0
    goal: float = 0.0


def _pick(values: list, index: Column) -> Column:
    """``values[index]`` for a short list of numbers."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def _coordinates(size: Column, text: Column, crc: Column) -> Column:
    """Length, lines and content, each spread over all values by the checksum.

    The first two are logarithms, so that one very long text does not stretch
    them.
    """
    spread = (crc + 0.5) / F.lit(2.0**32)
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return F.array(F.log2(size + spread) / 8, F.log2(lines + 1 + spread) / 8, spread)


def _split(rows: DataFrame, nodes: list[_Node]) -> DataFrame:
    """``rows`` with each node's rows moved to its two children, in place of ``node``."""
    spans = {
        r["node"]: r
        for r in rows.groupBy("node")
        .agg(
            F.sum("size").alias("bytes"),
            *[f(F.col("at")[d]).alias(f"{n}{d}") for d in range(3) for n, f in (("low", F.min), ("high", F.max))],
        )
        .collect()
    }
    for i, node in enumerate(nodes):
        if i in spans:
            r = spans[i]
            node.dimension = max(range(3), key=lambda d: r[f"high{d}"] - r[f"low{d}"])
            node.low, node.high = r[f"low{node.dimension}"], r[f"high{node.dimension}"]
            node.goal = r["bytes"] * (node.parts // 2) / node.parts
    value = F.element_at("at", _pick([n.dimension for n in nodes], F.col("node")) + 1)
    for _ in range(_ROUNDS):
        low = _pick([n.low for n in nodes], F.col("node"))
        width = _pick([max((n.high - n.low) / _BINS, 1e-300) for n in nodes], F.col("node"))
        bins = (
            rows.select("node", "size", value.alias("v"), low.alias("low"), width.alias("width"))
            .withColumn("bin", F.floor((F.col("v") - F.col("low")) / F.col("width")))
            .where(F.col("bin").between(0, _BINS))
            .groupBy("node", "bin")
            .agg(F.sum("size").alias("bytes"))
            .collect()
        )
        for i, node in enumerate(nodes):
            step, below = max((node.high - node.low) / _BINS, 1e-300), node.below
            for r in sorted((r for r in bins if r["node"] == i), key=lambda r: r["bin"]):
                if below + r["bytes"] >= node.goal:
                    node.below = below
                    node.low, node.high = node.low + step * r["bin"], node.low + step * (r["bin"] + 1)
                    break
                below += r["bytes"]
    children, left = [], []
    for node in nodes:
        left.append(len(children))
        children += [_Node(node.parts // 2), _Node(node.parts - node.parts // 2)] if node.parts > 1 else [_Node(1)]
    cuts = [n.high if n.parts > 1 else float("inf") for n in nodes]
    nodes[:] = children
    return rows.withColumn("node", _pick(left, F.col("node")) + (value > _pick(cuts, F.col("node"))).cast("int"))


def balanced_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Put every row of ``docs`` into a shard of nearly equal bytes.

    Give the number of shards, or the bytes a shard should hold.  Returns
    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: the UTF-8
    bytes of the text plus 1, its checksum, ``bytes``, shards from 0, gapless
    slots from 0 in each shard, and null.  Rows with equal texts share a shard,
    so a text with more copies than a shard holds makes that shard larger.  A
    null text counts as empty; repeated rows each get a slot.  No rows give no
    rows.
    """
    stage = Staging(docs.sparkSession, "shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", "text", (F.octet_length("text") + F.lit(1)).cast("long").alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32")
    )
    rows = stage.table(
        sized.select("doc_id", "size", "text_crc32", _coordinates(F.col("size"), F.col("text"), F.col("text_crc32")).alias("at")),
        "rows",
    )
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    if shards is None:
        if not target_bytes:
            raise ValueError("give shards or target_bytes")
        shards = max(1, round(total / target_bytes))
    nodes = [_Node(shards)]
    placed = rows.withColumn("node", F.lit(0))
    while any(n.parts > 1 for n in nodes):
        placed = _split(placed, nodes)

    # Slots: number the rows of many small buckets, then shift each bucket by those before it.
    buckets = max(32, count // (shards * 100_000))
    bucketed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)))
    sizes = bucketed.groupBy("node", "bucket").agg(F.count(F.lit(1)).alias("n")).toDF("_node", "_bucket", "n")
    before = sizes.selectExpr(
        "_node", "_bucket", "sum(n) over (partition by _node order by _bucket rows between unbounded preceding and current row) - n as before"
    )
    numbered = bucketed.selectExpr(
        "*", "row_number() over (partition by node, bucket order by doc_id, text_crc32, size) - 1 as place"
    )
    return numbered.join(before, (F.col("node") == F.col("_node")) & (F.col("bucket") == F.col("_bucket"))).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("node").cast("int").alias("shard"),
        (F.col("place") + F.col("before")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
