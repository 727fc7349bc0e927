"""The click job as a stream, and the stream jobs that share its cleaning.

:func:`click_stats_job` is the whole clickstream pipeline:

1. read broker records of the access-log topics (Kafka live, or a landed
   message table replayed as a stream);
2. parse each line and keep the few fields that the counts need (the line
   itself only if it is malformed);
3. drop redelivered records (state: ranges of offsets per topic partition);
4. per micro-batch: send malformed lines to a quarantine table, and add the
   batch's click counts per day and course, and per day, referring host and
   course, to two counter tables.

Batches are one minute of broker time.  Counter writes are idempotent per
batch id, so a replayed batch or a restart from the checkpoint neither
loses nor double-counts clicks.  The day comes from the log line and there
is no lateness cut-off: a click counts toward its own day however late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators import clicks as ops
from streamtally.sources.streams import message_stream
from streamtally.sources.tables import RECORD_KEY, WEBLOG_TOPICS, read_table, table_glob
from streamtally.streaming.counters import CounterTable
from streamtally.streaming.deliveries import first_deliveries, seen_offsets
from streamtally.streaming.jobs import (
    REPLAY,
    console_preview,
    finish,
    latest_versions,
    rocksdb_state,
    run_batches,
    stream_id,
    summed_partials,
)
from streamtally.streaming.restart import running_totals
from streamtally.streaming.state import running_count_job
from streamtally.streaming.storage import new_job_dir, read_parquet_or_empty, write_batch

# Length of one counter batch: a minute of broker time.
BATCH_SECONDS = 60
# Bytes that one micro-batch takes of a landed backlog.
BACKLOG_PER_BATCH = 256 << 30
# Sliding window of the windowed click counts: 30 s long, every 10 s.
WINDOW_SECONDS = 30
SLIDE_SECONDS = 10

QUARANTINE_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, line STRING, reason STRING"
)


@dataclass(frozen=True)
class ClickJobTables:
    """Where one click job keeps its checkpoint and tables."""

    root: str
    job: str | None = None  # folder of the checkpoint, if it is another one

    @property
    def checkpoint(self) -> str:
        return f"{self.job or self.root}/checkpoint"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def counter(self, spark: SparkSession, name: str) -> CounterTable:
        return CounterTable(spark, f"{self.root}/{name}_counter")


def batch_minute(ts: str = "timestamp"):
    """Start of the broker minute a record arrived in."""
    return F.window(F.col(ts), f"{BATCH_SECONDS} seconds").start


def parsed_records(records: DataFrame) -> DataFrame:
    """Access-log records parsed and slimmed, one row per record."""
    line = F.when(F.col("error").isNotNull(), F.col("line")).alias("line")
    parsed = ops.with_host(ops.parse_access_log(records, keep=[*RECORD_KEY, "timestamp"]))
    return first_deliveries(
        parsed.select(*RECORD_KEY, "timestamp", "time", "course_id", "host", "error", line)
    )


def click_batch_handler(
    spark: SparkSession,
    tables: ClickJobTables,
    preview_rows: int | None = None,
):
    """The per-batch step of the click job, over :func:`parsed_records`.

    Both counters derive from one small aggregate per (broker minute, day,
    host, course).
    """
    course = tables.counter(spark, "course")
    search = tables.counter(spark, "search")

    def handle(records: DataFrame, batch_id: int) -> None:
        parsed = records.persist()
        fine = None
        try:
            write_batch(ops.quarantine(parsed, [*RECORD_KEY, "timestamp"]), tables.quarantine, batch_id)
            clicks = ops.course_clicks(parsed).withColumn("batch_start", batch_minute())
            fine = (
                ops.with_day(clicks)
                .groupBy("batch_start", "day", "host", "course_id")
                .agg(F.count(F.lit(1)).alias("delta"))
                .persist()
            )
            course_deltas = (
                fine.groupBy("batch_start", "day", "course_id")
                .agg(F.sum("delta").alias("delta"))
                .select("batch_start", ops.counter_key("day", "course_id").alias("row_key"), "delta")
            )
            search_deltas = fine.where(F.col("host") != F.lit("")).select(
                "batch_start", ops.counter_key("day", "host", "course_id").alias("row_key"), "delta"
            )
            source = stream_id(records.sparkSession)
            course.add(course_deltas, batch_id, source)
            search.add(search_deltas, batch_id, source)
            if preview_rows:
                console_preview(course_deltas, batch_id, preview_rows, "course click deltas")
        finally:
            parsed.unpersist()
            if fine is not None:
                fine.unpersist()

    return handle


def click_stats_job(
    spark: SparkSession,
    records: DataFrame,
    tables: ClickJobTables,
    *,
    stored_course: DataFrame | None = None,
    stored_search: DataFrame | None = None,
    trigger: dict | None = None,
    preview_rows: int | None = None,
):
    """Run the click job over the stream ``records`` (broker schema).

    ``stored_*`` seed the counter tables with the totals stored before the
    job's first start; pass them only then.
    """
    if stored_course is not None:
        tables.counter(spark, "course").seed(stored_course)
    if stored_search is not None:
        tables.counter(spark, "search").seed(stored_search)
    return run_batches(
        parsed_records(records.where(F.col("topic").isin(list(WEBLOG_TOPICS)))),
        click_batch_handler(spark, tables, preview_rows),
        checkpoint=tables.checkpoint,
        trigger=trigger or REPLAY,
    )


def fold_click_counters(spark: SparkSession, tables: ClickJobTables, root: str, finished: bool = False) -> ClickJobTables:
    """Start new counter tables under ``root`` with the totals of ``tables``.

    The stopped job goes on from its checkpoint with the tables returned, and
    then has few deltas to read; see :meth:`CounterTable.fold_into`.
    """
    successor = ClickJobTables(root, tables.job or tables.root)
    for name in ("course", "search"):
        tables.counter(spark, name).fold_into(successor.counter(spark, name), finished)
    return successor


def counter_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Run the click job over the landed log to its end, then start new counter
    tables with its totals; the contents of these."""
    tables = _replay_click_job(spark, folder, "counter_compaction")
    return counter_contents(spark, fold_click_counters(spark, tables, new_job_dir(spark, "folded_counters"), finished=True))


def counter_contents(spark: SparkSession, tables: ClickJobTables) -> DataFrame:
    """Both counter tables, tagged ``course`` and ``search``."""
    return (
        tables.counter(spark, "course")
        .totals()
        .select(F.lit("course").alias("counter"), "row_key", "click_count")
        .unionByName(
            tables.counter(spark, "search")
            .totals()
            .select(F.lit("search").alias("counter"), "row_key", "click_count")
        )
    )


def batch_deltas(spark: SparkSession, tables: ClickJobTables) -> DataFrame:
    """Every counter increment the job wrote, per broker minute and key."""
    parts = []
    for name in ("course", "search"):
        d = tables.counter(spark, name).deltas()
        parts.append(d.select("batch_start", F.lit(name).alias("counter"), "row_key", "delta"))
    return (
        parts[0]
        .unionByName(parts[1])
        .groupBy("batch_start", "counter", "row_key")
        .agg(F.sum("delta").cast("bigint").alias("delta"))
    )


def weblog_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Landed access-log records as a stream of bounded micro-batches."""
    path = table_glob(folder, "log_messages")
    return message_stream(spark, path, WEBLOG_TOPICS, max_bytes_per_trigger=BACKLOG_PER_BATCH)


def _replay_click_job(spark: SparkSession, folder: str, name: str) -> ClickJobTables:
    tables = ClickJobTables(new_job_dir(spark, name))
    click_stats_job(
        spark,
        weblog_backlog(spark, folder),
        tables,
        stored_course=read_table(spark, folder, "course_counts"),
        stored_search=read_table(spark, folder, "referral_counts"),
    )
    return tables


def click_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the landed weblog topics through the click job; the final
    contents of both counter tables."""
    return counter_contents(spark, _replay_click_job(spark, folder, "click_stats_stream"))


def click_batch_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the click job; the increments it wrote per broker minute."""
    return batch_deltas(spark, _replay_click_job(spark, folder, "click_batch_deltas"))


def quarantined_lines(spark: SparkSession, tables: ClickJobTables) -> DataFrame:
    """Lines the click job rejected, with the reason."""
    return read_parquet_or_empty(spark, tables.quarantine, QUARANTINE_SCHEMA + ", batch_id BIGINT")


def click_rows_stream(records: DataFrame, columns: list[str], seen: DataFrame | None = None) -> DataFrame:
    """``columns`` of every click (course not 0) once, from weblog records;
    ``seen`` is as in :func:`first_deliveries`."""
    weblog = records.where(F.col("topic").isin(list(WEBLOG_TOPICS)))
    needed = [*RECORD_KEY, "error", "course_id", *(c for c in columns if c != "course_id")]
    return ops.course_clicks(first_deliveries(ops.parse_access_log(weblog).select(*needed), seen)).select(*columns)


def running_clicks_job(
    records: DataFrame, root: str, *, trigger: dict | None = None, carried: str | None = None
) -> StreamingQuery:
    """Keep running clicks per course over the stream ``records``: each batch
    writes the totals it changed under ``root``.

    ``carried`` names what :func:`carry_running_clicks` wrote of an earlier job.
    """
    seen = records.sparkSession.read.parquet(f"{carried}/seen") if carried else None
    return running_count_job(
        click_rows_stream(records, ["course_id"], seen),
        ["course_id"],
        out=root,
        checkpoint=f"{root}/checkpoint",
        mode="update",
        count_col="clicks",
        trigger=trigger,
        preview_rows=None,
        carried=f"{carried}/totals" if carried else None,
    )


def carry_running_clicks(spark: SparkSession, root: str, carried: str) -> None:
    """Write the state of the stopped job under ``root`` to the folder
    ``carried``, for a job with another number of partitions to go on from."""
    totals = running_totals(spark, f"{root}/checkpoint", ["course_id"], "clicks")
    totals.write.parquet(f"{carried}/totals")
    seen_offsets(spark, f"{root}/checkpoint", operator=1).write.parquet(f"{carried}/seen")


def running_course_clicks(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running clicks per course since the stream started (update mode,
    totals kept in the state store, resumable from the checkpoint in
    ``root``; a fresh job folder when it is not given)."""
    root = root or new_job_dir(spark, "running_course_clicks")
    running_clicks_job(weblog_backlog(spark, folder), root)
    return latest_versions(spark, f"{root}/versions", "course_id INT, clicks BIGINT", ["course_id"], ["clicks"])


WINDOW_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, course_id INT, clicks BIGINT"


def sliding_clicks_job(records: DataFrame, root: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Write each batch's clicks per course and sliding window under ``root``;
    a window's count is the sum over batches."""

    def handle(df: DataFrame, batch_id: int) -> None:
        windows = ops.windowed_course_counts(df, WINDOW_SECONDS, SLIDE_SECONDS)
        write_batch(windows, f"{root}/windows", batch_id)

    clicks = click_rows_stream(records, ["millis", "course_id"])
    return run_batches(clicks, handle, checkpoint=f"{root}/checkpoint", trigger=trigger)


def sliding_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per course over 30-second windows sliding by 10 seconds of log
    time, from the weblog topics read as a stream.  Every click counts,
    however late: each batch writes partial window counts that are summed."""
    root = new_job_dir(spark, "sliding_course_clicks")
    sliding_clicks_job(weblog_backlog(spark, folder), root)
    return summed_partials(
        spark, f"{root}/windows", WINDOW_SCHEMA, ["window_start", "window_end", "course_id"], "clicks"
    ).select("window_start", "window_end", "course_id", "clicks")


def dedup_records_job(records: DataFrame, root: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Write every record of a stream once to the table ``root``/records.

    The file sink commits each batch through its metadata log, so a restart
    from the checkpoint neither loses nor repeats files; readers of the
    table see committed batches only.
    """
    writer = (
        first_deliveries(records).writeStream.format("parquet")
        .option("path", f"{root}/records")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
        .trigger(**(trigger or REPLAY))
    )
    with rocksdb_state(records.sparkSession):
        return writer.start()


def dedup_message_records(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every landed broker record once, whatever the redeliveries."""
    root = root or new_job_dir(spark, "dedup_message_records")
    path = table_glob(folder, "log_messages")
    finish(dedup_records_job(message_stream(spark, path, max_bytes_per_trigger=BACKLOG_PER_BATCH), root))
    return spark.read.parquet(f"{root}/records")
