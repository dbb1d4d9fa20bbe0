"""Declared schemas and keys of every table the pipelines read or write.

Declaring schemas avoids an inference pass over the data and pins the types a
downstream job relies on.
"""

from pyspark.sql import types as T

FEED_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("body", T.StringType()),
])

SSE_CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

# A record of the message topic as a consumer sees it (Kafka's record layout).
TOPIC_RECORDS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The flat message published for every accepted feed event.
MESSAGE_FIELDS = ("coreid", "published_at", "data", "event", "ttl")

EVENT_TABLE = T.StructType([
    T.StructField("coreid", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("ttl", T.LongType()),
])
EVENT_KEY = ("coreid", "published_at")
EVENT_COLUMNS = tuple(f.name for f in EVENT_TABLE.fields)

WORD_COUNT_STATE = T.StructType([
    T.StructField("counts_table", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])

# The four word-count tables and the column that holds their word.
COUNT_TABLES = {
    "recent_event_words": "event_word",
    "recent_data_words": "data_word",
    "total_event_words": "event_word",
    "total_data_words": "data_word",
}

# Default layout of every stored table: 16 hash buckets.
DEFAULT_BUCKETS = 16
