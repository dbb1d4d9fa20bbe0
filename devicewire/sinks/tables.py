"""Keyed tables on Parquet files: the event table and the word-count tables.

Parquet has no primary keys or MERGE, so a keyed write is expressed as
"read the partitions the update touches, merge, overwrite those
partitions" with dynamic partition overwrite.  Only the touched partition
values reach the driver (a handful of days or buckets), and untouched
partitions are neither read nor rewritten.

Event table.  Rows carry the topic position of the message that wrote
them (``source_timestamp, source_partition, source_offset``; null for rows
loaded from elsewhere).  A merge keeps, per key, the row with the greatest
position, so applying the same batch twice or applying batches out of order
gives the same table.  The table is kept in parts, one for each day of publish
time and hash bucket of the device; both follow from the key, so an update never
moves a row, and a late message rewrites one bucket of one day.  Many small batches
are better appended: readers see each at once, and one merge folds all of them in.

Count tables.  Rows are ``word, count, last_window_start, batch_id, run`` in
hash buckets of the word.  ``batch_id`` and ``run`` record the last stream batch
that wrote a row, so replaying a batch after a failure changes nothing.

Dynamic partition overwrite is not atomic across partitions and assumes a
single writer per table; where that matters use a transactional table format
with ``MERGE INTO`` instead.
"""

import logging
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devicewire.functions.time import publish_day
from devicewire.operators.upsert import upsert_rows
from devicewire.schemas import DEFAULT_BUCKETS, EVENT_COLUMNS, EVENT_KEY, EVENT_TABLE
from devicewire.session import ensure_folder, is_folder, subfolders
from devicewire.sinks.layout import bucket_of
from devicewire.sinks.topic import stream_id, write_batch_once

log = logging.getLogger(__name__)

SOURCE_COLUMNS = ("source_timestamp", "source_partition", "source_offset")

EVENT_STORE = T.StructType(
    EVENT_TABLE.fields
    + [
        T.StructField("source_timestamp", T.TimestampType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)

#: What the files hold: the table and the bucket of each row.
_EVENT_FILES = T.StructType([*EVENT_STORE.fields, T.StructField("bucket", T.IntegerType())])
EVENT_PARTS = ("day", "bucket")
_HAS_KEY = " and ".join(f"{c} is not null" for c in EVENT_KEY)

COUNT_STORE = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("last_window_start", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("run", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])


# Writes are rebalanced on their partition column first: adaptive execution
# then sizes the write tasks, splitting a partition value that holds many rows
# over several files and packing small ones together, instead of every task
# writing one small file for every value it happens to hold.


def overwrite_partitions(df: DataFrame, path: str, *partition: str) -> None:
    """Replace those partitions of the table at ``path`` that ``df`` has rows of."""
    (
        df.hint("rebalance", *partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition)
        .parquet(path)
    )


def _partition_filter(column: str, values: list) -> Column:
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    return cond | F.col(column).isNull() if None in values else cond


def read_or_empty(spark: SparkSession, schema: T.StructType | str, path: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _touched(df: DataFrame, partition: str) -> list:
    """Distinct partition values of an update: bounded by the partition count."""
    return [r[0] for r in df.select(partition).distinct().collect()]


# ---------------------------------------------------------------- event table


def seed_event_table(rows: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Create the event table at ``path`` from rows with the event columns.

    Each day is kept in ``buckets`` parts; a table keeps the number that it was
    made with.
    """
    store = _without_source(rows, buckets)
    store.hint("rebalance", *EVENT_PARTS).write.mode("overwrite").partitionBy(*EVENT_PARTS).parquet(path)
    ensure_folder(rows.sparkSession, f"{path}/_buckets/{buckets}")


def _event_buckets(spark: SparkSession, path: str) -> int:
    """The bucket count noted at the table's first write; a new table gets the default."""
    noted = subfolders(spark, f"{path}/_buckets")
    if not noted:
        ensure_folder(spark, f"{path}/_buckets/{DEFAULT_BUCKETS}")
    return int(noted[0]) if noted else DEFAULT_BUCKETS


def _without_source(rows: DataFrame, buckets: int) -> DataFrame:
    """Event rows as the table's files hold them, for rows that no message wrote."""
    return rows.select(
        *EVENT_COLUMNS,
        *[F.lit(None).cast(EVENT_STORE[c].dataType).alias(c) for c in SOURCE_COLUMNS],
        publish_day(F.col("published_at")).alias("day"),
        bucket_of("coreid", buckets).alias("bucket"),
    )


def read_event_store(spark: SparkSession, path: str) -> DataFrame:
    """The event table with its source positions, day and bucket, appended updates included."""
    stored, appended = read_or_empty(spark, _EVENT_FILES, path), _appended(spark, path)
    if appended is None:
        return stored
    appended = appended.withColumn("bucket", bucket_of("coreid", _event_buckets(spark, path)))
    return _winners(stored.unionByName(appended).groupBy(*EVENT_KEY, *EVENT_PARTS).agg(_winner()))


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """The event table as ``coreid, published_at, data, event, ttl``."""
    return read_event_store(spark, path).select(*EVENT_COLUMNS)


def _parts_of(rows: DataFrame) -> list[Row]:
    """The parts that rows of the event table lie in: at most days times buckets."""
    return rows.select(*EVENT_PARTS).distinct().collect()


def _in_parts(parts: list[Row]) -> Column:
    """A partition filter for ``parts``; days with the same buckets share a term."""
    buckets: dict = {}
    for p in parts:
        buckets.setdefault(p.day, set()).add(p.bucket)
    days: dict = {}
    for day, of_day in buckets.items():
        days.setdefault(frozenset(of_day), []).append(day)
    terms = [_partition_filter("day", of) & F.col("bucket").isin(sorted(b)) for b, of in days.items()]
    return reduce(lambda a, b: a | b, terms)


def event_updates(latest: DataFrame) -> DataFrame:
    """Decoded messages as event-table rows carrying their topic position.

    Several rows may share a key; :func:`merge_event_updates` keeps the one
    with the greatest position.
    """
    return latest.select(
        *EVENT_COLUMNS,
        F.col("timestamp").alias("source_timestamp"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        publish_day(F.col("published_at")).alias("day"),
    )


def _winner() -> Column:
    """Of the rows of a key, the one with the greatest source position; rows without one lose to any message."""
    has_source = F.col("source_timestamp").isNotNull()
    return F.max(F.struct(has_source.alias("h"), *SOURCE_COLUMNS, "data", "event", "ttl")).alias("w")


def _winners(merged: DataFrame) -> DataFrame:
    return merged.select(*EVENT_KEY, "w.data", "w.event", "w.ttl", *[f"w.{c}" for c in SOURCE_COLUMNS], *EVENT_PARTS)


def merge_event_updates(
    spark: SparkSession, updates: DataFrame, path: str, changes: str | None = None, batch_id: int = 0
) -> list[Row]:
    """Merge :func:`event_updates` rows into the table; returns the parts rewritten.

    ``updates`` may hold several rows per key.  Per key the row with the
    greatest source position wins; rows without a position lose to any
    message.  The winner is a ``max`` over a struct, combined map-side, so
    the merge is one shuffle however often a key repeats.  An empty update is
    a no-op.

    With ``changes`` the rows that get other values are logged there before the
    table changes, once per batch id (see :func:`net_changes`).
    """
    updates = updates.withColumn("bucket", bucket_of("coreid", _event_buckets(spark, path)))
    parts = _parts_of(updates)
    if not parts:
        return []
    # Appended updates are merged when they are folded in; only the log of changes must see them before.
    old = (read_event_store(spark, path) if changes else read_or_empty(spark, _EVENT_FILES, path)).where(_in_parts(parts))
    values = F.struct("data", "event", "ttl")
    winner = [_winner()]
    if changes:
        old, updates = old.withColumn("stored", F.lit(True)), updates.withColumn("stored", F.lit(False))
        winner.append(F.max(F.when(F.col("stored"), values)).alias("before"))
    merged = old.unionByName(updates).groupBy(*EVENT_KEY, *EVENT_PARTS).agg(*winner)
    rows = _winners(merged)
    if not changes:
        overwrite_partitions(rows, path, *EVENT_PARTS)
        return parts
    merged.persist()
    try:
        after = F.struct("w.data", "w.event", "w.ttl")
        changed = merged.where(~F.col("before").eqNullSafe(after)).select(
            *EVENT_KEY, "before", after.alias("after"), F.current_timestamp().alias("written_at")
        )
        write_batch_once(changed, changes, batch_id)
        overwrite_partitions(rows, path, *EVENT_PARTS)
    finally:
        merged.unpersist()
    return parts


def _appended_folder(spark: SparkSession, path: str) -> str:
    """Where updates are appended until the next fold; every fold starts a new folder."""
    return f"{path}/_appended/fold={len(subfolders(spark, f'{path}/_folded'))}"


def _appended(spark: SparkSession, path: str) -> DataFrame | None:
    """The :func:`event_updates` rows appended since the last fold, if there are any."""
    folder = _appended_folder(spark, path)
    if not is_folder(spark, folder):
        return None
    return spark.read.schema(EVENT_STORE).parquet(folder).where(_HAS_KEY).select(*EVENT_STORE.fieldNames())


def append_event_updates(updates: DataFrame, path: str, batch_id: int) -> None:
    """Add one batch's :func:`event_updates` rows to the table without rewriting any part of it.

    The batch costs one small file however large the table is, and readers see
    it at once.  A repeated batch changes nothing.  Rows without a complete key
    are kept as a note of their record only.  Reading slows down as batches pile
    up, until :func:`fold_appended` merges them.
    """
    write_batch_once(updates, _appended_folder(updates.sparkSession, path), batch_id)


def appended_batches(spark: SparkSession, path: str) -> DataFrame:
    """Per appended batch, folded in or not: ``batch_id``, its ``records`` and the number of ``days`` it updates."""
    rows = spark.read.schema(f"{EVENT_STORE.toDDL()}, run string, batch bigint").parquet(f"{path}/_appended")
    days = F.count_distinct(F.when(F.expr(_HAS_KEY), F.struct("day")))  # an unreadable time has the day null
    batches = rows.groupBy("run", "batch").agg(F.count(F.lit(1)).alias("records"), days.cast("int").alias("days"))
    return batches.select(F.col("batch").alias("batch_id"), "records", "days")


def fold_appended(spark: SparkSession, path: str) -> list[Row]:
    """Merge all appended updates into the table's parts; returns the parts rewritten.

    Each part is rewritten once.  A fold cut off before its end is repeated by
    the next one, with the same result.  Nothing may be appended meanwhile.
    """
    folder, appended = _appended_folder(spark, path), _appended(spark, path)
    if appended is None:
        return []
    parts = merge_event_updates(spark, appended, path)
    ensure_folder(spark, f"{path}/_folded/{folder.rsplit('/', 1)[1]}")
    return parts


def net_changes(spark: SparkSession, changes: str) -> DataFrame:
    """What all batches logged at ``changes`` did to the event table, one row per key.

    ``change`` is insert or update; ``old_*`` and ``new_*`` are the values
    before the first and after the last batch.  A row that ends as it began is
    no change.
    """
    order = F.struct("written_at", "batch")
    net = spark.read.parquet(changes).groupBy(*EVENT_KEY).agg(
        F.min_by(F.struct("before"), order)["before"].alias("old"), F.max_by("after", order).alias("new")
    )
    values = ("data", "event", "ttl")
    return net.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *EVENT_KEY, F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        *[F.col(f"old.{c}").alias(f"old_{c}") for c in values], *[F.col(f"new.{c}").alias(f"new_{c}") for c in values],
    )


def add_missing_events(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append the event rows (one per key) whose key the table lacks.

    Files are only added: no stored row is rewritten, and a second run adds
    nothing.
    """
    new = _without_source(rows, _event_buckets(spark, path)).persist()
    try:
        parts = _parts_of(new)
        if parts:
            stored = read_event_store(spark, path).where(_in_parts(parts)).select(*EVENT_KEY)
            missing = new.join(stored, list(EVENT_KEY), "left_anti").select(*_EVENT_FILES.fieldNames())
            missing.hint("rebalance", *EVENT_PARTS).write.mode("append").partitionBy(*EVENT_PARTS).parquet(path)
    finally:
        new.unpersist()


def merge_into_catalog_table(updates: DataFrame, table: str) -> None:
    """Upsert :func:`event_updates` rows into a catalog table with ``MERGE``.

    For table formats that support row-level merges (Delta Lake, Iceberg):
    the update is reduced to its latest row per key, and a stored row is
    replaced only by a message with a greater topic position, so replays are
    harmless.  The commit is atomic, unlike dynamic partition overwrite.
    """
    latest = updates.groupBy(*EVENT_KEY).agg(
        F.max(F.struct(*SOURCE_COLUMNS, "data", "event", "ttl", "day")).alias("w")
    ).select(*EVENT_KEY, "w.*")
    name = table.split(".")[-1]

    def src(c: str) -> Column:
        return F.col(f"s.{c}")

    def tgt(c: str) -> Column:
        return F.col(f"{name}.{c}")

    newer = tgt("source_timestamp").isNull() | (
        F.struct(*[src(c) for c in SOURCE_COLUMNS]) > F.struct(*[tgt(c) for c in SOURCE_COLUMNS])
    )
    on = (src("coreid") == tgt("coreid")) & (src("published_at") == tgt("published_at"))
    (
        latest.alias("s")
        .mergeInto(table, on)
        .whenMatched(newer)
        .updateAll()
        .whenNotMatched()
        .insertAll()
        .merge()
    )


# --------------------------------------------------------------- count tables


def _check_buckets(spark: SparkSession, path: str, wanted: int) -> None:
    """Check that the count table at ``path`` has ``wanted`` buckets, noted at its first write.

    The same word would else be stored once for each bucket count.
    """
    note = f"{path}/_buckets"
    noted = subfolders(spark, note)
    if not noted:
        ensure_folder(spark, f"{note}/{wanted}")
    elif noted != [str(wanted)]:
        raise ValueError(f"the table {path} has {noted[0]} buckets, not {wanted}")


def seed_count_table(prior: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Create a count table from ``word, count`` rows (its prior contents)."""
    store = prior.select(
        "word",
        F.col("count").cast("bigint"),
        F.lit(None).cast("timestamp").alias("last_window_start"),
        F.lit(-1).cast("bigint").alias("batch_id"),
        F.lit(None).cast("string").alias("run"),
        bucket_of("word", buckets).alias("bucket"),
    )
    store.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
    _check_buckets(prior.sparkSession, path, buckets)


def read_count_store(spark: SparkSession, path: str) -> DataFrame:
    """A count table with its last window, batch and bucket columns."""
    return read_or_empty(spark, COUNT_STORE, path)


def read_counts(spark: SparkSession, path: str, word: str = "word") -> DataFrame:
    """A count table as ``<word>, count``."""
    return read_count_store(spark, path).select(F.col("word").alias(word), "count")


def merge_window_counts(
    spark: SparkSession,
    fresh: DataFrame,
    path: str,
    batch_id: int,
    buckets: int = DEFAULT_BUCKETS,
    run: str | None = None,
) -> int:
    """Merge one batch's ``word, window_start, count`` (one row per word).

    The count of a word is that of the last window it occurred in: a later
    window replaces the stored count, the same window adds to it (a window
    split over two batches), an earlier window leaves it.  Words this batch
    already wrote are skipped, so a replayed batch changes nothing.  ``run``
    names the stream that numbers the batches (the current one by default); a
    stream with a new checkpoint reads its topic again, so its count of a
    window replaces that of another stream.  The
    batch's counts are cached while the touched buckets are listed and
    merged.  Returns the number of buckets rewritten.
    """
    run = run or stream_id(spark)
    _check_buckets(spark, path, buckets)
    new = fresh.select(
        "word", "window_start", F.col("count").alias("n"), bucket_of("word", buckets).alias("bucket")
    ).persist()
    try:
        touched = _touched(new, "bucket")
        if not touched:
            return 0
        old = read_count_store(spark, path).where(_partition_filter("bucket", touched))
        j = old.join(new, ["word", "bucket"], "full_outer")
        absent_old = F.col("count").isNull()
        same_run = F.col("run").eqNullSafe(F.lit(run))
        applied = same_run & (F.col("batch_id") >= batch_id)
        newer = F.col("last_window_start").isNull() | (F.col("window_start") > F.col("last_window_start"))
        same = F.col("window_start") == F.col("last_window_start")
        take_new = F.col("n").isNotNull() & (absent_old | (~applied & newer) | (~same_run & same))
        add = F.col("n").isNotNull() & ~absent_old & ~applied & same & same_run
        merged = j.select(
            "word",
            F.when(take_new, F.col("n")).when(add, F.col("count") + F.col("n")).otherwise(F.col("count")).alias("count"),
            F.when(take_new | add, F.col("window_start")).otherwise(F.col("last_window_start")).alias("last_window_start"),
            F.when(take_new | add, F.lit(batch_id)).otherwise(F.col("batch_id")).cast("bigint").alias("batch_id"),
            F.when(take_new | add, F.lit(run)).otherwise(F.col("run")).alias("run"),
            "bucket",
        )
        overwrite_partitions(merged, path, "bucket")
        return len(touched)
    finally:
        new.unpersist()


def replace_counts(
    spark: SparkSession, fresh: DataFrame, path: str, batch_id: int, buckets: int = DEFAULT_BUCKETS
) -> int:
    """Upsert absolute ``word, count`` rows: each given word takes its new count."""
    _check_buckets(spark, path, buckets)
    new = fresh.select("word", F.col("count").alias("n"), bucket_of("word", buckets).alias("bucket")).persist()
    try:
        touched = _touched(new, "bucket")
        if not touched:
            return 0
        old = read_count_store(spark, path).where(_partition_filter("bucket", touched))
        j = old.join(new, ["word", "bucket"], "full_outer")
        fresh_row = F.col("n").isNotNull()
        merged = j.select(
            "word",
            F.when(fresh_row, F.col("n")).otherwise(F.col("count")).alias("count"),
            F.when(fresh_row, F.lit(None)).otherwise(F.col("last_window_start")).cast("timestamp").alias("last_window_start"),
            F.when(fresh_row, F.lit(batch_id)).otherwise(F.col("batch_id")).cast("bigint").alias("batch_id"),
            F.when(~fresh_row, F.col("run")).alias("run"),
            "bucket",
        )
        overwrite_partitions(merged, path, "bucket")
        return len(touched)
    finally:
        new.unpersist()


# ------------------------------------------------------------- keyed tables


def upsert_keyed(spark: SparkSession, updates: DataFrame, path: str, keys: list[str], partition: str) -> int:
    """Replace rows of the table at ``path`` by key; add new keys.

    ``updates`` holds one row per key and the table's columns, including the
    ``partition`` column, which must be a function of the key.  The first
    write creates the table.  ``updates`` is cached while its partitions are
    listed and merged: a stream batch out of a stateful operator is then
    computed once.  Returns the number of partitions rewritten.
    """
    cached = updates.persist()
    try:
        touched = _touched(cached, partition)
        if not touched:
            return 0
        old = read_or_empty(spark, cached.schema, path).where(_partition_filter(partition, touched))
        overwrite_partitions(upsert_rows(old, cached, keys), path, partition)
        return len(touched)
    finally:
        cached.unpersist()


# ------------------------------------------------------------------ preview


def preview(df: DataFrame, n: int = 20, title: str = "preview") -> list:
    """Log the first ``n`` rows of ``df`` before it is written; returns them."""
    rows = df.limit(n).collect()
    log.info("%s: %d row(s)", title, len(rows))
    for r in rows:
        log.info("  %s", tuple(r))
    return rows
