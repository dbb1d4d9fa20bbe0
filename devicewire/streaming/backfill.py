"""Filling gaps of the event table from captured event text.

After an outage the captures of another client may hold events that the table
lacks.  They are added; what the table has stays, whatever the captures say.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicewire.operators import feed as ops
from devicewire.schemas import EVENT_KEY
from devicewire.sinks import tables
from devicewire.sinks.topic import write_batch_once
from devicewire.sources import frames_of_captures, spread

ORDER = ("captured_at", "capture_id", "frame")


def latest_frames(accepted: DataFrame) -> DataFrame:
    """One event row per key: that of the latest frame, taken whole."""
    last = F.max(F.struct(*ORDER, "data", "event", "ttl")).alias("last")
    return accepted.groupBy(*EVENT_KEY).agg(last).select(*EVENT_KEY, "last.data", "last.event", "last.ttl")


def backfill(spark: SparkSession, captures: DataFrame, table: str, quarantine: str | None = None, preview_rows: int = 0) -> None:
    """Add the events of ``captures`` whose key the event table at ``table`` lacks.

    Frames that fail validation go to ``quarantine`` with their reason.
    """
    frames = frames_of_captures(spread(captures.select("capture_id", "captured_at", "text")), keep=("captured_at",))
    validated = ops.validate(frames).persist()
    try:
        if quarantine:
            rejects = ops.rejected_rows(validated, keep=("capture_id", "frame", "event", "body"))
            write_batch_once(rejects, quarantine, 0, uuid.uuid4().hex)
        rows = latest_frames(ops.accepted_messages(validated, keep=ORDER))
        if preview_rows:
            tables.preview(rows.orderBy(*EVENT_KEY), preview_rows, "backfill")
        tables.add_missing_events(spark, rows, table)
    finally:
        validated.unpersist()
