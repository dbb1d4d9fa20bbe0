"""The whole system in one place: from the raw feed to the event table and all count tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicewire.operators.words import word_count
from devicewire.sinks import tables
from devicewire.sources.topic import read_topic_stream
from devicewire.streaming.feed import normalize_stream
from devicewire.streaming.ingest import ingest_stream
from devicewire.streaming.word_counts import RecentWordsTarget, recent_words_stream

FIELDS = ("event", "data")


@dataclass(frozen=True)
class System:
    """Where the system keeps its topic, tables and checkpoints: below ``root`` unless said otherwise."""

    root: str
    event_table: str | None = None

    @property
    def events(self) -> str:
        return self.event_table or f"{self.root}/event_table"

    @property
    def count_tables(self) -> dict[str, str]:
        """Path of each count table by name."""
        return {f"{kind}_{field}_words": f"{self.root}/{kind}_{field}_words" for kind in ("recent", "total") for field in FIELDS}

    def take_in(
        self, spark: SparkSession, feed: DataFrame, *, events_per_batch: int | None = None, preview_rows: int = 20
    ) -> None:
        """Bring all tables up to date with a streaming ``feed``, as far as it goes now.

        Clean messages are published first; the event table and the recent
        words follow the topic; totals are recounted from the event table.  Each
        stage has its own checkpoint, so a call after a failure goes on where
        the stage stood.  ``events_per_batch`` bounds what the stages after the
        topic take at once.
        """
        topic, root, tables_of = f"{self.root}/topic", self.root, self.count_tables
        normalize_stream(
            spark, feed, f"{root}/checkpoints/feed", topic=topic, quarantine=f"{root}/quarantine", per_file=events_per_batch
        ).awaitTermination()
        messages = lambda: read_topic_stream(spark, topic, max_files_per_batch=1 if events_per_batch else None)
        ingest = ingest_stream(
            spark, messages(), self.events, f"{root}/checkpoints/events", interval=None, preview_rows=preview_rows
        )
        targets = [RecentWordsTarget(f, tables_of[f"recent_{f}_words"], f"{root}/missing_{f}") for f in FIELDS]
        recent = recent_words_stream(
            spark, messages(), targets, f"{root}/checkpoints/recent", interval=None, preview_rows=preview_rows, memory=f"{root}/seen"
        )
        ingest.awaitTermination()
        recent.awaitTermination()
        events = tables.read_event_table(spark, self.events)
        for field in FIELDS:
            counts = word_count(events, field, "word")
            if preview_rows:
                tables.preview(counts.orderBy(F.col("count").desc(), "word"), preview_rows, f"total {field} words")
            tables.replace_counts(spark, counts, tables_of[f"total_{field}_words"], batch_id=0)
