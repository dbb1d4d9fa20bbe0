"""Bounded-memory estimates: distinct counts and frequent words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicewire.functions.time import publish_day
from devicewire.operators.words import words

# log2 of the HLL sketch size; 2^14 slots give about 0.8% relative error.
HLL_LG_K = 14


def approx_daily_active(stored: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct devices per day of publish time.

    A DataSketches HLL sketch per day holds at most ``2^lg_k`` slots; it
    counts exactly while a day has few devices.
    """
    sketch = F.hll_sketch_agg(F.col("coreid"), lg_k)
    return stored.groupBy(publish_day(F.col("published_at")).alias("day")).agg(
        F.hll_sketch_estimate(sketch).alias("devices")
    )


def approx_distinct_words(stored: DataFrame, column: str = "data", rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words of ``column`` (the empty word too)."""
    w = words(stored.select(column), column, "word")
    return w.agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


def heavy_hitters(stored: DataFrame, column: str = "data", word: str = "data_word", share: float = 0.001) -> DataFrame:
    """Words that make up at least ``share`` of all word occurrences.

    Counts are map-side combined before the shuffle, so only one row per
    word and partition travels; the total is a scalar subquery over the same
    counts, whose shuffle Spark reuses.  Reported counts are exact, which is
    within any error bound an estimate may have.
    """
    w = words(stored.select(column), column, word)
    counts = w.groupBy(word).agg(F.count(F.lit(1)).alias("count"))
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(share))
