"""Which topic records a stream has taken in, as bitmaps of their offsets.

A source may deliver a record again in any later batch.  One bit for each
offset tells it apart from a new one: a billion records take about 120 MB, and a
batch reads and rewrites only the stretches of offsets that it holds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicewire.sinks import tables
from devicewire.sinks.topic import stream_id

#: Bitmaps of 32,768 offsets that one stored part holds.
_PART = 1024
_STORE = "bucket bigint, before binary, bits binary, batch_id bigint, partition int, part bigint"
_HAS_BIT = "shiftright(cast(conv(hex(substring(before, cast(bit div 8 as int) + 1, 1)), 16, 10) as int), cast(bit % 8 as int)) & 1 = 1"


def _marked(records: DataFrame) -> DataFrame:
    return records.withColumns({"bucket": F.bitmap_bucket_number("offset"), "bit": F.bitmap_bit_position("offset")})


def _known(spark: SparkSession, path: str, marks: DataFrame, batch_id: int) -> DataFrame:
    """``partition, bucket, before``: what batches other than this one took in, near the offsets of ``marks``."""
    parts = marks.select("partition", F.expr(f"bucket div {_PART}").alias("part")).distinct().collect()
    near = F.col("partition").isin(sorted({p.partition for p in parts})) & F.col("part").isin(sorted({p.part for p in parts}))
    stored = tables.read_or_empty(spark, _STORE, path).where(near if parts else "false")
    # A repeated batch must not take its own records for old ones.
    before = F.when(F.col("batch_id") == batch_id, F.col("before")).otherwise(F.col("bits"))
    return stored.select("partition", "bucket", before.alias("before"))


def new_records(
    spark: SparkSession, records: DataFrame, memory: str, batch_id: int, positions: DataFrame | None = None
) -> DataFrame:
    """The ``records`` (``partition, offset`` and more) that no earlier batch of this stream took in.

    The positions are read once ahead of the records.  Where the records are
    costly to make, ``positions`` is what they are made from, with the same ones.
    """
    near = records if positions is None else positions.select("partition", "offset")
    known = _known(spark, f"{memory}/{stream_id(spark) or 'once'}", _marked(near), batch_id)
    marks = _marked(records)
    found = marks.join(known, ["partition", "bucket"], "left")
    return found.where(~F.coalesce(F.expr(_HAS_BIT), F.lit(False))).select(*records.columns)


def remember(spark: SparkSession, records: DataFrame, memory: str, batch_id: int) -> None:
    """Note ``records`` as taken in, once their effect is stored."""
    path, marks = f"{memory}/{stream_id(spark) or 'once'}", _marked(records)
    known = _known(spark, path, marks, batch_id)
    fresh = marks.groupBy("partition", "bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    whole = known.select("partition", "bucket", "before", F.col("before").alias("bits")).unionByName(
        fresh.withColumn("before", F.lit(None).cast("binary"))
    )
    merged = whole.where("before is not null or bits is not null").groupBy("partition", "bucket").agg(
        F.max("before").alias("before"), F.bitmap_or_agg(F.coalesce("bits", F.unhex(F.lit("")))).alias("bits")
    )
    rows = merged.select(
        "bucket", "before", "bits", F.lit(batch_id).cast("bigint").alias("batch_id"), "partition", F.expr(f"bucket div {_PART}").alias("part")
    )
    tables.overwrite_partitions(rows, path, "partition", "part")
