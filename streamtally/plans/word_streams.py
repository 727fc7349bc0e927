"""Word-count stream jobs over text lines, agent events and chat messages.

Functions named ``*_job`` take a stream (socket, directory, broker or landed
table) and return its query; with ``trigger=EVERY_5_SECONDS`` they run live.
Functions that take ``(spark, folder)`` replay a landed table through the same
code to its end and return the result.  A replay computes batches from the
arrival time (epoch-aligned 5-second intervals), so its counts do not depend
on how the table is cut into micro-batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import Any

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.text import strip_controls, utf8_text
from streamtally.operators import words as W
from streamtally.operators.messages import fill_idle_intervals
from streamtally.sources.streams import landed_stream, message_stream, stamp_lines, text_dir_stream
from streamtally.sources.tables import (
    AGENT_EVENT_SCHEMA,
    ALL_TOPICS,
    RECORD_KEY,
    TEXT_LINE_SCHEMA,
    read_table,
    table_glob,
    unique_topics,
)
from streamtally.streaming.deliveries import first_deliveries
from streamtally.streaming.jobs import (
    EVERY_5_SECONDS,
    BatchHandler,
    console_preview,
    interval_word_count_job,
    interval_word_counts,
    preview_intervals,
    run_batches,
    stream_id,
    summed_partials,
)
from streamtally.streaming.landing import land_in_order
from streamtally.streaming.restart import files_read, running_totals, without_files
from streamtally.streaming.sinks import PartitionWriter, jdbc_append_batch, write_partitions
from streamtally.streaming.state import (
    folded_state_job,
    folded_states,
    running_count_job,
    sum_onto_previous,
)
from streamtally.streaming.storage import new_job_dir, read_parquet_or_empty, write_batch

# Length of one word-count batch in seconds.
BATCH_SECONDS = 5
# Sliding window of the windowed word count: 30 s long, every 10 s.
WINDOW_LENGTH = 30
WINDOW_SLIDE = 10
# Rows printed per batch: the plain preview and the SQL result table.
PREVIEW_ROWS = 10
SQL_PREVIEW_ROWS = 20
# Ranked words kept per 5-second batch and per sliding window.
TOP_WORDS_PER_BATCH = 10
TOP_WORDS_PER_WINDOW = 5


def socket_lines(spark: SparkSession, folder: str, origin_prefix: str = "socket:") -> DataFrame:
    """Landed text lines of one kind of origin, as a stream."""
    lines = landed_stream(spark, table_glob(folder, "text_lines"), TEXT_LINE_SCHEMA)
    return lines.where(F.col("origin").startswith(origin_prefix))


def _word_count_replay(
    spark: SparkSession,
    name: str,
    stream: DataFrame,
    ts_col: str,
    text_col: str,
    preview_rows: int | None,
    **kwargs: Any,
) -> DataFrame:
    root = new_job_dir(spark, name)
    interval_word_count_job(
        stream,
        ts_col=ts_col,
        text_col=text_col,
        seconds=BATCH_SECONDS,
        out=f"{root}/counts",
        checkpoint=f"{root}/checkpoint",
        preview_rows=preview_rows,
        **kwargs,
    )
    return interval_word_counts(spark, f"{root}/counts")


def socket_word_count(
    spark: SparkSession, folder: str, preview_rows: int | None = PREVIEW_ROWS
) -> DataFrame:
    """Word counts per 5-second batch of socket lines."""
    return _word_count_replay(
        spark, "socket_word_count", socket_lines(spark, folder), "arrived_at", "value", preview_rows
    )


def file_word_count(
    spark: SparkSession, folder: str, preview_rows: int | None = PREVIEW_ROWS, steps: int = 3
) -> DataFrame:
    """Word counts per 5-second batch of lines from files that land in a directory.

    The landed lines are dropped into the directory as text files, ``steps``
    times, while the job watches it every five seconds.
    """
    root = new_job_dir(spark, "file_word_count")
    incoming = f"{root}/incoming"
    lines = read_table(spark, folder, "text_lines").where(F.col("origin").startswith("file:"))
    stamp_lines(lines.limit(0)).write.text(incoming)
    query = interval_word_count_job(
        text_dir_stream(spark, incoming, job=root, stamped=True), ts_col="arrived_at", text_col="value",
        seconds=BATCH_SECONDS, out=f"{root}/counts", checkpoint=f"{root}/checkpoint", preview_rows=preview_rows,
        trigger=EVERY_5_SECONDS,
    )
    try:
        for step in range(steps):
            own = F.pmod(F.xxhash64("origin"), F.lit(steps)) == step  # a file's lines land together
            stamp_lines(lines.where(own)).write.mode("append").text(incoming)
        query.processAllAvailable()
    finally:
        query.stop()
    return interval_word_counts(spark, f"{root}/counts")


def sql_word_count(
    spark: SparkSession, folder: str, preview_rows: int | None = SQL_PREVIEW_ROWS
) -> DataFrame:
    """Word counts per 5-second batch, counted with SQL over the view
    ``words`` that holds each batch's tokens."""
    return _word_count_replay(
        spark, "sql_word_count", socket_lines(spark, folder), "arrived_at", "value", preview_rows,
        sql_view="words",
    )


def sql_word_count_job(
    lines: DataFrame, query: str, checkpoint: str, *, trigger: dict | None = None,
    handle_result: BatchHandler | None = None,
) -> StreamingQuery:
    """Run the SQL ``query`` over every micro-batch of ``lines``, whose tokens
    form the view ``words(word)``.

    Each result goes to ``handle_result``, or is printed with the time of its
    batch.
    """

    def handle(df: DataFrame, batch_id: int) -> None:
        W.words(df, "value").createOrReplaceTempView("words")
        result = df.sparkSession.sql(query)
        if handle_result:
            handle_result(result, batch_id)
        else:
            console_preview(result, batch_id, SQL_PREVIEW_ROWS)

    return run_batches(lines, handle, checkpoint=checkpoint, trigger=trigger)


def first_rows_per_batch(counts: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows of each batch (the most frequent words first)."""
    return W.top_k(counts, ["batch_start"], n).drop("rank")


def batch_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 10 rows of each batch's word counts, as printed per batch."""
    counts = socket_word_count(spark, folder, preview_rows=PREVIEW_ROWS)
    return first_rows_per_batch(counts, PREVIEW_ROWS).select("batch_start", "word", "total")


def batch_table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 20 rows of each batch's SQL word counts, shown per batch."""
    counts = sql_word_count(spark, folder, preview_rows=SQL_PREVIEW_ROWS)
    return first_rows_per_batch(counts, SQL_PREVIEW_ROWS).select("batch_start", "word", "total")


def top_words_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most frequent words of every 5-second batch, ranked."""
    counts = socket_word_count(spark, folder, preview_rows=None)
    return W.top_k(counts, ["batch_start"], TOP_WORDS_PER_BATCH)


def agent_texts(events: DataFrame) -> DataFrame:
    """Decoded, trimmed agent bodies with their landing time."""
    return events.select("landed_at", strip_controls(utf8_text("body")).alias("text"))


def agent_push_word_count(
    spark: SparkSession, folder: str, preview_rows: int | None = PREVIEW_ROWS
) -> DataFrame:
    """Word counts per 5-second batch of landed agent events."""
    events = landed_stream(spark, table_glob(folder, "agent_events"), AGENT_EVENT_SCHEMA)
    return _word_count_replay(
        spark, "agent_push_word_count", agent_texts(events), "landed_at", "text", preview_rows
    )


def agent_pull_word_count_job(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    *,
    max_files_per_trigger: int = 1,
    trigger: dict | None = None,
) -> DataFrame:
    """Word totals over agent events pulled from a landing directory at the
    job's own pace: at most ``max_files_per_trigger`` landed files (each of
    at most the agent's roll size in events) per batch, oldest first.
    Resumes from the last committed file after a restart."""
    events = landed_stream(
        spark, landing_dir, AGENT_EVENT_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )
    tokens = W.words(agent_texts(events), "text")

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(W.count_words(df), f"{root}/counts", batch_id)

    run_batches(tokens, handle, checkpoint=f"{root}/checkpoint", trigger=trigger)
    return summed_partials(spark, f"{root}/counts", "word STRING, total BIGINT", ["word"], "total")


def agent_pull_word_count(
    spark: SparkSession, folder: str, events_per_file: int = 5000, files_per_batch: int = 8
) -> DataFrame:
    """Word totals over landed agent events, pulled a few files at a time.

    The landed table is first rolled into files of ``events_per_file`` events in
    landing order, as an agent leaves them in its directory.  Size both numbers
    to the cluster: no batch takes more than their product.
    """
    root = new_job_dir(spark, "agent_pull_word_count")
    events = read_table(spark, folder, "agent_events")
    land_in_order(events, f"{root}/landing", ["landed_at"], events_per_file, files_per_batch)
    return agent_pull_word_count_job(
        spark, f"{root}/landing", f"{root}/job", max_files_per_trigger=files_per_batch
    )


def message_texts(records: DataFrame, column: str) -> DataFrame:
    """Broker records, each once, with ``column`` decoded as ``text``."""
    texts = records.select(*RECORD_KEY, "timestamp", utf8_text(column).alias("text"))
    return first_deliveries(texts).select("timestamp", "text")


def topic_word_count_job(
    records: DataFrame, column: str, root: str, *, trigger: dict | None = None,
    preview_rows: int | None = PREVIEW_ROWS,
) -> StreamingQuery:
    """Word counts of the ``value`` or ``key`` of broker records per 5 seconds
    of broker time, written under ``root``.

    Live, ``records`` comes from
    :func:`streamtally.sources.streams.kafka_message_stream`, which takes the
    topics and the consumer group.
    """
    return interval_word_count_job(
        message_texts(records, column), ts_col="timestamp", text_col="text", seconds=BATCH_SECONDS,
        out=f"{root}/counts", checkpoint=f"{root}/checkpoint", trigger=trigger, preview_rows=preview_rows,
    )


def _topic_word_count(
    spark: SparkSession, folder: str, topics: Iterable[str], column: str, preview_rows: int | None
) -> DataFrame:
    root = new_job_dir(spark, f"topic_{column}_word_count")
    records = message_stream(spark, table_glob(folder, "log_messages"), unique_topics(topics))
    topic_word_count_job(records, column, root, preview_rows=preview_rows)
    return interval_word_counts(spark, f"{root}/counts")


def topic_value_word_count(
    spark: SparkSession, folder: str, topics: Iterable[str] = ("chat",),
    preview_rows: int | None = PREVIEW_ROWS,
) -> DataFrame:
    """Word counts of message values per 5-second batch of broker time."""
    return _topic_word_count(spark, folder, topics, "value", preview_rows)


def topic_key_word_count(
    spark: SparkSession, folder: str, topics: Iterable[str] = ("chat",),
    preview_rows: int | None = PREVIEW_ROWS,
) -> DataFrame:
    """Word counts of message keys per 5-second batch; NULL keys add nothing."""
    return _topic_word_count(spark, folder, topics, "key", preview_rows)


def message_count_job(
    records: DataFrame, root: str, *, trigger: dict | None = None, preview_rows: int | None = PREVIEW_ROWS
) -> StreamingQuery:
    """Write each batch's broker records per 5 seconds of broker time under
    ``root``; an interval's count is the sum over batches."""

    def handle(df: DataFrame, batch_id: int) -> None:
        start = W.interval_start("timestamp", BATCH_SECONDS).alias("batch_start")
        counts = df.groupBy(start).agg(F.count(F.lit(1)).alias("messages")).persist()
        try:
            write_batch(counts, f"{root}/counts", batch_id)
            if preview_rows:
                preview_intervals(counts, preview_rows)
        finally:
            counts.unpersist()

    records = first_deliveries(records.select(*RECORD_KEY, "timestamp")).select("timestamp")
    return run_batches(records, handle, checkpoint=f"{root}/checkpoint", trigger=trigger)


def topic_message_count(
    spark: SparkSession, folder: str, topics: Iterable[str] = ALL_TOPICS,
    preview_rows: int | None = PREVIEW_ROWS,
) -> DataFrame:
    """Records per 5-second batch of broker time, with 0 for empty batches
    from the first batch to the last."""
    root = new_job_dir(spark, "topic_message_count")
    records = message_stream(spark, table_glob(folder, "log_messages"), unique_topics(topics))
    message_count_job(records, root, preview_rows=preview_rows)
    schema = "batch_start TIMESTAMP, messages BIGINT"
    totals = summed_partials(spark, f"{root}/counts", schema, ["batch_start"], "messages")
    return fill_idle_intervals(totals, "batch_start", BATCH_SECONDS, "messages")


def carry_running_words(spark: SparkSession, root: str, carried: str) -> None:
    """Write the totals of the stopped job under ``root``, and the names of the
    files it has read, to the folder ``carried``, for a job with another number
    of partitions to go on from."""
    running_totals(spark, f"{root}/checkpoint", ["word"]).write.parquet(f"{carried}/totals")
    files_read(spark, f"{root}/checkpoint").write.parquet(f"{carried}/files")


def stateful_word_count(
    spark: SparkSession, folder: str, root: str | None = None, carried: str | None = None
) -> DataFrame:
    """Running word totals since the first start; every total is emitted
    each batch and the state resumes from the checkpoint.

    ``carried`` names what :func:`carry_running_words` wrote of an earlier job.
    """
    root = root or new_job_dir(spark, "stateful_word_count")
    lines = socket_lines(spark, folder)
    if carried:
        lines = without_files(lines, spark.read.parquet(f"{carried}/files"))
    running_count_job(
        W.words(lines, "value"), ["word"], out=root, checkpoint=f"{root}/checkpoint", mode="complete",
        preview_rows=10, carried=f"{carried}/totals" if carried else None,
    )
    return read_parquet_or_empty(spark, f"{root}/current", "word STRING, total BIGINT")


WINDOW_COUNT_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, total BIGINT"


def window_word_count_job(lines: DataFrame, root: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Write each batch's word counts per 30-second window, sliding by 10
    seconds, under ``root``; a window's count is the sum over batches."""

    def handle(df: DataFrame, batch_id: int) -> None:
        counts = W.words_per_sliding_window(df, "arrived_at", WINDOW_LENGTH, WINDOW_SLIDE)
        write_batch(counts, f"{root}/windows", batch_id)

    lines = lines.select("arrived_at", "value")
    return run_batches(lines, handle, checkpoint=f"{root}/checkpoint", trigger=trigger)


def window_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every 10 seconds, the word counts of the last 30 seconds of socket
    lines; late lines still count (partial window counts are summed)."""
    root = new_job_dir(spark, "window_word_count")
    window_word_count_job(socket_lines(spark, folder), root)
    return summed_partials(
        spark, f"{root}/windows", WINDOW_COUNT_SCHEMA, ["window_start", "window_end", "word"], "total"
    ).select("window_start", "window_end", "word", "total")


def top_window_words(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent words of every sliding window."""
    return W.top_k(window_word_count(spark, folder), ["window_start"], TOP_WORDS_PER_WINDOW)


def word_state_job(
    records: DataFrame, root: str, *, groups_per_word: int = 4, trigger: dict | None = None
) -> StreamingQuery:
    """Fold the words of broker values into a running state per word.

    Words are counted per message before the fold.  As the fold is a sum, each
    word's counts are spread over ``groups_per_word`` state groups by a hash of
    their record, and the groups' states are added on read.  Raise the number
    if a few words hold much of the text; a job keeps the one it started with.
    """
    texts = first_deliveries(records.select(*RECORD_KEY, utf8_text("value").alias("text")))
    counts = W.words_per_line(texts, "text", RECORD_KEY).select(
        "word", "n", F.pmod(F.xxhash64(*RECORD_KEY), F.lit(groups_per_word)).alias("salt")
    )
    return folded_state_job(
        counts, "word", "n", sum_onto_previous, out=f"{root}/states", salt="salt",
        checkpoint=f"{root}/checkpoint", trigger=trigger, preview_rows=None,
    )


def custom_state_update(spark: SparkSession, folder: str, groups_per_word: int = 4) -> DataFrame:
    """Running word state over chat values, folded by a user function (new
    occurrences summed onto the previous state or zero)."""
    root = new_job_dir(spark, "custom_state_update")
    records = message_stream(spark, table_glob(folder, "log_messages"), ["chat"])
    word_state_job(records, root, groups_per_word=groups_per_word)
    return folded_states(spark, f"{root}/states", "word")


def jdbc_word_count_job(
    lines: DataFrame, url: str, table: str, checkpoint: str, *,
    properties: dict | None = None, trigger: dict | None = None, seconds: int | None = None,
) -> StreamingQuery:
    """Append the word counts of every micro-batch to a relational table: one
    row (word, wordcount) for each word in the batch.  A failed write fails the
    batch, and a replayed batch adds nothing twice.

    With ``seconds``, micro-batches hold whole intervals of that length, each
    counted as a batch of its own.
    """

    def handle(df: DataFrame, batch_id: int) -> None:
        if seconds:
            counts = W.words_per_interval(df, "arrived_at", seconds)
        else:
            counts = W.count_words(W.words(df, "value"))
        counts = counts.select("word", F.col("total").alias("wordcount"))
        jdbc_append_batch(counts, url, table, stream_id(df.sparkSession), batch_id, properties)

    return run_batches(lines, handle, checkpoint=checkpoint, trigger=trigger)


def jdbc_word_count(
    spark: SparkSession,
    folder: str,
    url: str | None = None,
    table: str = "wordcount",
    properties: dict | None = None,
    read_parts: list[str] | None = None,
    files_per_batch: int = 64,
) -> DataFrame:
    """Append each 5-second batch's word counts to a relational table, one
    row (word, wordcount) per word and batch, and read the table back.

    The landed lines are first written as files that hold whole batches, and
    replayed ``files_per_batch`` at a time.  ``read_parts`` are SQL conditions
    that part the table, each read by a task of its own.  Without ``url`` an
    embedded in-memory database private to this process is used, which suits a
    single machine only.
    """
    props = dict(properties or {})
    if url is None:
        url = f"jdbc:derby:memory:wordcount_{uuid.uuid4().hex};create=true"
        props.setdefault("driver", "org.apache.derby.jdbc.EmbeddedDriver")
    root = new_job_dir(spark, "jdbc_word_count")
    lines = read_table(spark, folder, "text_lines").where(F.col("origin").startswith("socket:"))
    lines.repartitionByRange(W.interval_start("arrived_at", BATCH_SECONDS)).write.parquet(f"{root}/landing")
    stream = landed_stream(spark, f"{root}/landing", TEXT_LINE_SCHEMA, max_files_per_trigger=files_per_batch)
    jdbc_word_count_job(stream, url, table, f"{root}/checkpoint", properties=props, seconds=BATCH_SECONDS)
    back = spark.read.jdbc(url, table, predicates=read_parts, properties=props)
    return back.select("word", F.col("wordcount").cast("bigint").alias("wordcount"))


class ParquetFileWriter(PartitionWriter):
    """Example user writer: one Parquet file per partition and batch.

    Tasks write files that readers do not see.  The commit moves them into place
    over those of an earlier run of the batch, and empties what that run had more.
    """

    def __init__(self, directory: str):
        self.directory = directory if "://" in directory else "/" + directory.removeprefix("file:").lstrip("/")

    def _folder(self, batch_id: int) -> tuple[pafs.FileSystem, str]:
        files, base = pafs.FileSystem.from_uri(self.directory)
        return files, f"{base}/batch_id={batch_id}"

    def open(self, partition_id: int, batch_id: int) -> dict:
        files, folder = self._folder(batch_id)
        files.create_dir(folder, recursive=True)
        return {"files": files, "path": f"{folder}/.{uuid.uuid4().hex}.parquet", "writer": None}

    def write(self, handle: dict, rows: pa.RecordBatch) -> None:
        if handle["writer"] is None:
            handle["writer"] = pq.ParquetWriter(handle["path"], rows.schema, filesystem=handle["files"])
        handle["writer"].write_batch(rows)

    def close(self, handle: dict, error: BaseException | None) -> str | None:
        if handle["writer"] is None:
            return None
        handle["writer"].close()
        if error:
            handle["files"].delete_file(handle["path"])
        return handle["path"]

    def commit(self, batch_id: int, closed: list[str | None]) -> None:
        files, folder = self._folder(batch_id)
        earlier = {f.path for f in files.get_file_info(pafs.FileSelector(folder, allow_not_found=True)) if f.base_name.startswith("part-")}
        for number, path in enumerate(filter(None, closed)):
            target = f"{folder}/part-{number:05d}.parquet"
            files.move(path, target)
            earlier.discard(target)
        for path in earlier:
            pq.write_table(pq.read_schema(path, filesystem=files).empty_table(), path, filesystem=files)

    def abort(self, batch_id: int, closed: list[str | None]) -> None:
        files, _ = self._folder(batch_id)
        for path in filter(None, closed):
            files.delete_file(path)


WRITTEN_SCHEMA = "batch_start TIMESTAMP, word STRING, total BIGINT"


def batch_partition_writer(spark: SparkSession, folder: str) -> DataFrame:
    """Run a user writer on every partition of every batch of socket word
    counts, and read back what it wrote."""
    root = new_job_dir(spark, "batch_partition_writer")

    def write(counts: DataFrame, batch_id: int) -> None:
        write_partitions(counts, ParquetFileWriter(f"{root}/written"), batch_id)

    interval_word_count_job(
        socket_lines(spark, folder), ts_col="arrived_at", text_col="value", seconds=BATCH_SECONDS,
        out=f"{root}/counts", checkpoint=f"{root}/checkpoint", preview_rows=None, on_counts=write,
    )
    return read_parquet_or_empty(spark, f"{root}/written", WRITTEN_SCHEMA + ", batch_id BIGINT")
