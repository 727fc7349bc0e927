"""Batch jobs over landed broker records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.messages import (
    fill_idle_intervals,
    offset_runs,
    one_per_record,
    payload_text,
)
from streamtally.sources.tables import ALL_TOPICS, read_messages
from streamtally.streaming.storage import new_job_dir


def message_values(
    spark: SparkSession, folder: str, topics: Iterable[str] = ALL_TOPICS
) -> DataFrame:
    """Each record's payload as text; NULL stays NULL, nothing is trimmed."""
    recs = read_messages(spark, folder, topics).select("topic", "partition", "offset", "value")
    return one_per_record(payload_text(recs, "value", "value_text"))


def message_keys(
    spark: SparkSession, folder: str, topics: Iterable[str] = ALL_TOPICS
) -> DataFrame:
    """Each record's key as text; NULL keys stay NULL."""
    recs = read_messages(spark, folder, topics).select("topic", "partition", "offset", "key")
    return one_per_record(payload_text(recs, "key", "key_text"))


def message_count_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic and broker minute, 0 for idle minutes, over the
    whole span of the table.  The counts are stored first, as filling the idle
    minutes reads them twice."""
    topics = list(ALL_TOPICS)
    recs = one_per_record(
        read_messages(spark, folder).select("topic", "partition", "offset", "timestamp")
    )
    minute = F.window("timestamp", "1 minute").start.alias("minute_start")
    path = new_job_dir(spark, "message_count_per_minute")
    recs.groupBy("topic", minute).agg(F.count(F.lit(1)).alias("messages")).write.parquet(path)
    counts = spark.read.schema("topic STRING, minute_start TIMESTAMP, messages BIGINT").parquet(path)
    return fill_idle_intervals(counts, "minute_start", 60, "messages", topics)


def message_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether broker records were lost on the way: each topic partition's runs
    of offsets, one if nothing is missing."""
    return offset_runs(read_messages(spark, folder))
