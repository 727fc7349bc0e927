"""streamtally: clickstream and text-stream analytics on Spark.

The package cleans web access logs into typed click rows, counts clicks per
day, course and referring host, keeps replay-safe counter tables, and runs
per-batch, running and windowed word counts over text, message and log-agent
streams.  Every transformation is a DataFrame -> DataFrame (or Column ->
Column) function, so the same code serves batch tables and streaming
DataFrames; sources, triggers and sinks stay at the edges.

Layout:

* ``functions``  column expressions (splitting, decoding, log-line fields)
* ``sources``    table and stream readers (landed tables, Kafka, text dirs)
* ``operators``  DataFrame -> DataFrame building blocks
* ``streaming``  micro-batch jobs, idempotent batch sinks, state
* ``plans``      ready-to-run jobs over a folder of tables: (spark, folder)
"""

__version__ = "0.1.0"
