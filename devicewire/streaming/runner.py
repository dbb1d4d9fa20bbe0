"""Starting streaming queries: continuous with an interval, or to the end."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    *,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``writer``.

    With ``interval`` (for example ``"5 seconds"``) the query runs until
    stopped, one micro-batch per interval; without it the query processes
    everything available now, in as many batches as the source's rate limit
    allows, and stops.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(processingTime=interval) if interval else w.trigger(availableNow=True)
    return w.start()

