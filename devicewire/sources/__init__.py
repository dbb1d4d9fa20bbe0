"""Readers: the raw feed, capture files, the message topic and stored tables."""

from devicewire.sources.sse import frames_of_captures, frames_of_lines, read_capture_files, read_capture_lines
from devicewire.sources.tables import (
    read_feed,
    read_stored_events,
    read_sse_captures,
    read_table,
    read_topic,
    read_word_count_state,
    spread,
    table_path,
)
from devicewire.sources.topic import read_topic_stream

__all__ = [
    "frames_of_captures",
    "frames_of_lines",
    "read_capture_files",
    "read_capture_lines",
    "read_feed",
    "read_sse_captures",
    "read_stored_events",
    "read_table",
    "read_topic",
    "read_topic_stream",
    "read_word_count_state",
    "spread",
    "table_path",
]
