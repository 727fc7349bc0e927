"""Moving a stateful job to another number of partitions.

A query's first start fixes how many partitions its state has.  To change that,
stop the job and start a new one, with a checkpoint of its own, from what the old
checkpoint holds: the state, and how far the source was read.  All functions look
at the last committed batch.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def running_totals(
    spark: SparkSession, checkpoint: str, keys: Sequence[str], total: str = "total", operator: int = 0
) -> DataFrame:
    """Counts per ``keys`` that a running count keeps in its state.

    ``operator`` is the number of the stateful step within the query.
    """
    state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    value = state.schema["value"].dataType.names[0]
    return state.select(*[F.col(f"key.{k}") for k in keys], F.col("value")[value].cast("bigint").alias(total))


def source_positions(spark: SparkSession, checkpoint: str) -> list[dict]:
    """How far each source of the query was read, in the source's own terms.

    For the broker, it is what ``starting_offsets`` takes (as JSON).
    """
    commits = spark.read.format("binaryFile").load(f"{checkpoint}/commits/*").select("path").collect()
    last = max(int(row["path"].rsplit("/", 1)[-1]) for row in commits)
    log = spark.read.text(f"{checkpoint}/offsets/{last}", wholetext=True).first()[0]
    return [json.loads(line) for line in log.splitlines()[2:]]  # after the version and the batch's settings


def files_read(spark: SparkSession, checkpoint: str, source: int = 0) -> DataFrame:
    """Paths of the files that a job over a directory has read (column ``path``)."""
    until = source_positions(spark, checkpoint)[source]["logOffset"]
    entries = spark.read.text(f"{checkpoint}/sources/{source}/*").where("value LIKE '{%'")
    entries = entries.select(F.from_json("value", "path STRING, batchId BIGINT").alias("entry")).select("entry.*")
    return entries.where(F.col("batchId") <= until).select("path").distinct()


def without_files(stream: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of a directory's stream that are not from ``files``."""
    # Without a host, Spark writes a path with one slash in some places and three in others.
    plain = lambda path: F.regexp_replace(path, r"^(\w+):///", "$1:/").alias("_file")
    named = stream.select("*", plain(F.col("_metadata.file_path")))
    return named.join(files.select(plain(F.col("path"))), "_file", "left_anti").drop("_file")
