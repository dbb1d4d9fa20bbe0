"""devicewire: Spark-native pipelines for device telemetry.

The package turns a raw feed of device events into validated JSON messages,
ingests messages into a keyed event table, and maintains word counts over
event names and readings, per arrival batch and for all time.  Everything is
expressed with DataFrame operators so Catalyst and the JVM do the work:

* ``functions``  column expressions (JSON fields, timestamps, ttl, words)
* ``sources``    readers for the feed, capture files, the topic and tables
* ``sinks``      table layouts, upserts, quarantine, preview, topic writes
* ``operators``  DataFrame -> DataFrame building blocks
* ``streaming``  Structured Streaming jobs (ingest, recent and running counts)
* ``plans``      one function per named query, taking (spark, data_dir)
* ``jobs``       command-line entry points with settings as arguments
"""

__version__ = "0.1.0"
