"""Streaming readers.

Live transports (Kafka, a socket, a directory that files land in) and landed
tables replayed as streams all produce the same columns, so the jobs in
``streamtally.plans`` do not care where their rows come from.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.sources.tables import MESSAGE_SCHEMA, unique_topics
from streamtally.streaming.storage import read_parquet_or_empty


# Files are read whatever their age; by default Spark skips those a week older
# than the newest it has seen.
ANY_AGE = "36500d"


def landed_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream the files of a landed table (a directory or a glob).

    Files are taken oldest first.  ``max_files_per_trigger`` or
    ``max_bytes_per_trigger`` bounds what a micro-batch
    takes, which is how a job pulls at its own pace; give one of them.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.load(path)


def kafka_message_stream(
    spark: SparkSession,
    topics: Iterable[str],
    options: Mapping[str, str],
    *,
    group: str | None = None,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    source: str = "kafka",
) -> DataFrame:
    """Broker records of a de-duplicated topic set, read by offset ranges.

    ``topics`` may be names or comma-separated lists.  ``options`` carries
    the connection settings (``kafka.bootstrap.servers`` and any security
    options); nothing about hosts or credentials lives in code.  ``group``
    names the consumer group the job reads under (``kafka.group.id``);
    without it Spark generates a unique group per query.  Either way the
    offsets a job has processed are tracked in its checkpoint, so a restart
    resumes where the last committed batch ended.

    ``source`` is the data source to read with: Spark's own, or another that
    takes the same options and gives the same columns.
    """
    reader = (
        spark.readStream.format(source)
        .options(**dict(options))
        .option("subscribe", ",".join(unique_topics(topics)))
        .option("startingOffsets", starting_offsets)
    )
    if group:
        reader = reader.option("kafka.group.id", group)
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType"
    )


def message_stream(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] | None = None,
    **admission: int | None,
) -> DataFrame:
    """Broker records replayed from a landed message table, topic-filtered;
    ``admission`` limits are those of :func:`landed_stream`."""
    df = landed_stream(spark, path, MESSAGE_SCHEMA, **admission)
    if topics is not None:
        df = df.where(F.col("topic").isin(unique_topics(topics)))
    return df


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines typed into a socket, with their arrival time (development only).

    The socket source keeps no replayable offsets; use a directory or a
    broker for anything that must survive a restart.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .option("includeTimestamp", True)
        .load()
        .select(F.col("timestamp").alias("arrived_at"), F.col("value"))
    )


def _present_at_first_start(spark: SparkSession, directory: str, job: str) -> DataFrame:
    """Origins of the files that were in ``directory`` when ``job`` began."""
    path = f"{job.rstrip('/')}/present-at-first-start"
    known = read_parquet_or_empty(spark, f"{path}/listed", "listed BOOLEAN")
    if known.isEmpty():
        files = spark.read.format("binaryFile").load(directory)
        files = files.select(F.concat(F.lit("file:"), F.col("_metadata.file_path")).alias("origin"))
        files.write.mode("overwrite").parquet(f"{path}/files")
        spark.createDataFrame([(True,)], "listed BOOLEAN").write.mode("overwrite").parquet(f"{path}/listed")
    return spark.read.schema("origin STRING").parquet(f"{path}/files")


def stamp_lines(lines: DataFrame) -> DataFrame:
    """``arrived_at`` and ``value`` as one text column: the time, a tab, the line.
    Missing lines are left out."""
    stamp = F.date_format("arrived_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return lines.where("value IS NOT NULL").select(F.concat(stamp, F.lit("\t"), "value").alias("value"))


def text_dir_stream(
    spark: SparkSession,
    directory: str,
    *,
    job: str | None = None,
    max_files_per_trigger: int | None = None,
    stamped: bool = False,
) -> DataFrame:
    """Lines of text files landing in ``directory``.

    With ``job``, the folder of the job that reads them, files present at the
    job's first start are skipped, like a directory watcher.  Their names are
    kept in the folder, so files that land while the job is down are read at
    its next start, whatever their date.  A file's modification time is the
    arrival time of its lines, unless they are ``stamped``: collectors then put
    the time at which each line arrived before it (:func:`stamp_lines`).
    """
    reader = spark.readStream.format("text").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if stamped:
        reader = reader.option("lineSep", "\n")
    df = reader.load(directory).select(
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.concat(F.lit("file:"), F.col("_metadata.file_path")).alias("origin"),
        F.col("value"),
    )
    if stamped:
        stamp = F.substring_index("value", "\t", 1).try_cast("timestamp")
        line = F.when(stamp.isNull(), F.col("value")).otherwise(F.expr(r"substring(value, instr(value, '\t') + 1)"))
        df = df.select(F.coalesce(stamp, "arrived_at").alias("arrived_at"), "origin", line.alias("value"))
    if job is not None:
        df = df.join(_present_at_first_start(spark, directory, job), "origin", "left_anti")
        df = df.select("arrived_at", "origin", "value")
    return df
