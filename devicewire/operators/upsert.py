"""Keyed upserts expressed as joins.

The stored tables are keyed: writing a row whose key exists replaces the
stored row, new keys are added, and all other rows stay.  On DataFrames that
is an anti-join of the prior rows with the update keys plus the updates; for
count tables it is a full outer join on the word where the new count wins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_rows(prior: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``prior`` with every row whose key is in ``updates`` replaced by it.

    ``updates`` must hold one row per key.
    """
    kept = prior.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*prior.columns))


def upsert_counts(prior: DataFrame, fresh: DataFrame, keys: list[str], value: str = "count") -> DataFrame:
    """Counts where ``fresh`` replaces ``prior`` for every key it holds.

    A full outer join on the keys: the fresh side is already partitioned by
    its keys after counting, so Spark reuses that partitioning.
    """
    joined = fresh.alias("f").join(prior.alias("p"), keys, "full_outer")
    return joined.select(
        *keys, F.coalesce(F.col(f"f.{value}"), F.col(f"p.{value}")).alias(value)
    )
