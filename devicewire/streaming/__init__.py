"""Structured Streaming jobs over the message topic.

Each job is a streaming query whose micro-batches are handed to a batch
function (``foreachBatch``) or kept in Spark's state store, checkpointed so
a restart resumes where it stopped.  Batch functions are idempotent: a batch
replayed after a failure leaves the tables as they were.
"""
