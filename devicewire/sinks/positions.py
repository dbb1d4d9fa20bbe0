"""Positions of messages in a file topic: unique across writers, gapless within each.

A broker numbers the messages of a topic partition itself.  On a file topic
every writer (one run of a stream, or one batch job) has a topic partition of
its own and numbers its messages from 0.  Before a batch is written its range of
offsets is noted beside the topic, so a batch that is repeated after a failure
gets the same numbers, and the next batch goes on where it ends.
"""

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devicewire.session import claim_file, ensure_folder, subfolders

_ROW_BITS = 33  # monotonically_increasing_id: partition above, row below


def writer_partition(spark: SparkSession, topic: str, run: str) -> int:
    """The topic partition of writer ``run``, claimed at its first call."""
    notes = f"{topic}/_writers"
    for number in subfolders(spark, notes):
        if run in subfolders(spark, f"{notes}/{number}"):
            return int(number)
    free = next(n for n in count(len(subfolders(spark, notes))) if claim_file(spark, f"{notes}/{n}/claimed"))
    ensure_folder(spark, f"{notes}/{free}/{run}")
    return free


def reserve(spark: SparkSession, topic: str, run: str, batch_id: int, messages: int) -> tuple[int, int]:
    """Topic partition and first offset of a batch of ``messages``.

    Batches of a run are numbered one after another, from any first number.
    """
    partition = writer_partition(spark, topic, run)
    notes = f"{topic}/_writers/{partition}/{run}"
    before = subfolders(spark, f"{notes}/{batch_id - 1}")
    first = int(before[0]) if before else 0
    ensure_folder(spark, f"{notes}/{batch_id}/{first + messages}")
    return partition, first


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` sorted over all tasks, with an ``_id`` that grows with the order.

    Cache the result before numbering it, so that every use sees the same tasks.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn("_id", F.monotonically_increasing_id())


def task_counts(ordered: DataFrame, counted: Column | None = None) -> list[int]:
    """Rows (or ``counted`` ones) that each task of :func:`in_order` holds: one number a task."""
    task = F.shiftright("_id", _ROW_BITS).cast("int").alias("task")
    number = F.count(F.lit(1)) if counted is None else F.count_if(counted)
    found = {r.task: r.n for r in ordered.groupBy(task).agg(number.alias("n")).collect()}
    return [found.get(i, 0) for i in range(max(found, default=-1) + 1)]


def _before_task(counts: list[int]) -> Column:
    """How many of the counted rows the tasks before a row's own hold."""
    return F.get(F.lit([0, *accumulate(counts)]), F.shiftright("_id", _ROW_BITS).cast("int")).cast("bigint")


def with_place(ordered: DataFrame, counts: list[int], name: str = "place") -> DataFrame:
    """Rows of :func:`in_order` numbered from 0 without gaps; ``counts`` are their :func:`task_counts`."""
    within = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ordered.withColumn(name, _before_task(counts) + within)


def with_count_before(ordered: DataFrame, counted: Column, name: str = "before") -> DataFrame:
    """Rows of :func:`in_order` with the number of ``counted`` rows that come before each."""
    task = Window.partitionBy(F.shiftright("_id", _ROW_BITS)).orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(counted.cast("bigint")).over(task), F.lit(0))
    return ordered.withColumn(name, _before_task(task_counts(ordered, counted)) + within)
