"""Landed tables: one Parquet table per name inside a folder.

Streams that were landed by a message broker, a log agent or a socket
collector are kept as tables with their arrival time, so every job can run
both live and as a repeatable replay over the landed rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Schema of a broker record, the same as Spark's Kafka source.
MESSAGE_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, "
    "timestamp TIMESTAMP, timestampType INT"
)
# A broker record is identified by these columns; rows equal in them are copies.
RECORD_KEY = ["topic", "partition", "offset"]
# Topics that carry access-log lines.
WEBLOG_TOPICS = ("weblog", "weblog_backfill")
# Every topic of the landed message table.
ALL_TOPICS = ("weblog", "weblog_backfill", "chat")

AGENT_EVENT_SCHEMA = (
    "landed_at TIMESTAMP, headers ARRAY<STRUCT<key: STRING, value: STRING>>, body BINARY"
)
TEXT_LINE_SCHEMA = "arrived_at TIMESTAMP, origin STRING, value STRING"
VISIT_LINE_SCHEMA = "arrived_at TIMESTAMP, value STRING"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_glob(folder: str, name: str) -> str:
    """A glob matching table ``name``, usable as a file-stream source.

    The file stream source wants a directory or a glob; a glob that matches
    a single-file table works as well as a directory of landed files.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def unique_topics(topics: Iterable[str]) -> list[str]:
    """A de-duplicated, ordered topic set (also splits comma-separated text)."""
    out: list[str] = []
    for t in topics:
        for part in str(t).split(","):
            part = part.strip()
            if part and part not in out:
                out.append(part)
    if not out:
        raise ValueError("at least one topic is needed")
    return out


def read_messages(
    spark: SparkSession, folder: str, topics: Iterable[str] | None = None
) -> DataFrame:
    """Landed broker records of the given topics (all topics if None), read
    with the broker record schema.

    The topic filter is pushed into the Parquet scan.
    """
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, "log_messages"))
    if topics is not None:
        df = df.where(F.col("topic").isin(unique_topics(topics)))
    return df
