"""Running micro-batch jobs and reading back what they wrote.

A job is a streaming DataFrame plus a per-batch handler.  Handlers write
each batch to its own ``batch_id=N`` folder (see :mod:`.storage`), so the
at-least-once delivery of ``foreachBatch`` becomes exactly-once totals.

Per-interval counts are written as *partials*: each micro-batch writes its
own counts per (interval, key) and readers sum the partials.  A live job
with a processing-time trigger equal to the interval writes final counts
in one partial; a replay that cuts the landed rows into micro-batches
differently gets the same sums.  No streaming state is needed, so late rows
are never dropped and state never grows.

Triggers: :data:`REPLAY` runs a landed backlog to completion; the live
triggers fire on processing time.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators.words import interval_start, top_k, words, words_per_interval
from streamtally.streaming.counters import NO_STREAM
from streamtally.streaming.storage import read_parquet_or_empty, write_batch

# Process everything available now, in as many micro-batches as the source
# admission limits allow, then stop.
REPLAY = {"availableNow": True}
# Live triggers: a micro-batch every five seconds / every minute.
EVERY_5_SECONDS = {"processingTime": "5 seconds"}
EVERY_MINUTE = {"processingTime": "60 seconds"}

BatchHandler = Callable[[DataFrame, int], None]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextlib.contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB (off the heap,
    spilling to local disk), unless the session chose a state store itself."""
    chosen = spark.conf.get(STATE_STORE, None)
    if chosen and not chosen.endswith("HDFSBackedStateStoreProvider"):
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if chosen:
            spark.conf.set(STATE_STORE, chosen)
        else:
            spark.conf.unset(STATE_STORE)


def stream_id(spark: SparkSession) -> str:
    """Name of the checkpoint whose batch is being processed."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or NO_STREAM


def start_batches(
    stream: DataFrame,
    handler: BatchHandler,
    *,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handler`` called once per micro-batch."""
    writer = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**(trigger or REPLAY))
    )
    if name:
        writer = writer.queryName(name)
    with rocksdb_state(stream.sparkSession):
        return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for a query that stops by itself and re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def run_batches(stream: DataFrame, handler: BatchHandler, **kwargs) -> StreamingQuery:
    """Start ``stream``.  With :data:`REPLAY`, the default, the query has
    finished when this returns; with a live trigger it is running."""
    q = start_batches(stream, handler, **kwargs)
    if (kwargs.get("trigger") or REPLAY).get("availableNow"):
        finish(q)
    return q


def console_preview(df: DataFrame, batch_id: int, rows: int, label: str | None = None) -> None:
    """Print up to ``rows`` rows of a batch under a header with the batch id
    and the time the batch ran."""
    line = "-" * 43
    ran = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    title = f"Batch: {batch_id}  Time: {ran}" + (f"  ({label})" if label else "")
    print(f"{line}\n{title}\n{line}", flush=True)
    df.show(rows, truncate=False)


def preview_intervals(counts: DataFrame, rows: int, start: str = "batch_start") -> None:
    """Print up to ``rows`` rows of every interval in ``counts``, each interval
    as a table labelled with its start.

    Rows are picked in the cluster and fetched one partition at a time.
    """
    others = [c for c in counts.columns if c != start]
    if "word" in others:
        counts = top_k(counts, [start], rows, total=others[-1]).drop("rank")
    shown = counts.select(F.date_format(start, "yyyy-MM-dd HH:mm:ss").alias("label"), *others).orderBy("label")
    line = "-" * 43
    for label, group in groupby(shown.toLocalIterator(), key=lambda row: row["label"]):
        table = "\n".join("\t".join(str(row[c]) for c in others) for row in group)
        print(f"{line}\nTime: {label}\n{line}\n" + "\t".join(others) + f"\n{table}", flush=True)


def summed_partials(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], value: str
) -> DataFrame:
    """Sum the per-batch partial ``value`` by ``keys`` over all batches."""
    parts = read_parquet_or_empty(spark, path, schema + ", batch_id BIGINT")
    return parts.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def latest_versions(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """The row written by the latest batch for every key (update-mode output)."""
    parts = read_parquet_or_empty(spark, path, schema + ", batch_id BIGINT")
    return parts.groupBy(*keys).agg(
        *[F.max_by(v, "batch_id").alias(v) for v in values]
    )


WORD_COUNT_SCHEMA = "batch_start TIMESTAMP, word STRING, total BIGINT"


def interval_word_count_job(
    stream: DataFrame,
    *,
    ts_col: str,
    text_col: str,
    seconds: int,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    preview_rows: int | None = 10,
    sql_view: str | None = None,
    on_counts: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Word counts per epoch-aligned interval of ``ts_col``, counted afresh in
    every interval.

    Each micro-batch writes its partial counts ``(batch_start, word, total)``
    under its batch id and prints up to ``preview_rows`` rows of each interval.
    With ``sql_view`` the tokens are exposed as a temporary view of that name,
    ``(batch_start, word)``, and counted with SQL: a replayed micro-batch holds
    many intervals.  ``on_counts`` receives each micro-batch's counts for an
    extra sink.
    """

    def handle(df: DataFrame, batch_id: int) -> None:
        if sql_view:
            tokens = words(
                df.select(interval_start(ts_col, seconds).alias("batch_start"), text_col),
                text_col,
                ["batch_start"],
            )
            tokens.createOrReplaceTempView(sql_view)
            counts = df.sparkSession.sql(
                f"SELECT batch_start, word, count(*) AS total FROM {sql_view} "
                "GROUP BY batch_start, word"
            )
        else:
            counts = words_per_interval(df, ts_col, seconds, text_col)
        counts = counts.persist()
        try:
            write_batch(counts, out, batch_id)
            if on_counts is not None:
                on_counts(counts, batch_id)
            if preview_rows:
                preview_intervals(counts, preview_rows)
        finally:
            counts.unpersist()

    return run_batches(stream, handle, checkpoint=checkpoint, trigger=trigger)


def interval_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final counts of an :func:`interval_word_count_job`."""
    return summed_partials(spark, out, WORD_COUNT_SCHEMA, ["batch_start", "word"], "total")
