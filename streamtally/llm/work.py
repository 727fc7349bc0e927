"""Intermediate tables of corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.streaming.storage import new_job_dir
from streamtally.workers import ensure_importable

SPREAD = 64  # tasks that the rows of one key may be spread over


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps start from the written files: they neither repeat the work
    before them nor depend on executors that are gone.
    """
    ensure_importable(df.sparkSession)
    path = new_job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _from_files(docs: DataFrame) -> DataFrame:
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return stored(docs, "rows")
    return docs


def with_places(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``place`` (from 0) that each row had when it was written.

    Spark numbers the files of a sorted result in its order, but reads them
    back in another.  Rows that do not come straight from files are written to
    the shared folder first.
    """
    docs = _from_files(docs)
    rows = docs.select(
        F.struct(*docs.columns).alias("record"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("at"),
    )
    name = F.regexp_extract("file", r"[^/]*$", 0)
    task, nth = (F.regexp_extract(name, p, 1).try_cast("long") for p in (r"^part-(\d+)", r"[.-]c(\d+)\."))
    before = Window.orderBy(task, nth, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.count("*").alias("n"))
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return rows.join(F.broadcast(files), "file").select("record.*", (F.col("first") + F.col("at")).alias("place"))


def with_group_values(rows: DataFrame, key: str, values: Mapping[str, tuple[Column, Callable[[str], Column]]]) -> DataFrame:
    """Adds to each row what is aggregated over all rows with its ``key``.

    ``values`` names, for each new column, its aggregate over rows and the one
    that combines such aggregates.  Rows of a key are spread over SPREAD tasks,
    each of which is sent the result once, however many rows the key has.  Read
    ``rows`` from files, as they are read twice.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)))
    parts = rows.groupBy(key, "_part").agg(*[of_rows.alias(name) for name, (of_rows, _) in values.items()])
    groups = parts.groupBy(key).agg(*[combine(name).alias(name) for name, (_, combine) in values.items()])
    return rows.join(parts.select(key, "_part").join(groups, key), [key, "_part"]).drop("_part")


def with_row_keys(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each row of ``docs`` as ``record``, beside a ``key`` that no other row has.

    The key orders rows by id, then by where they are stored, so repeated and
    null ids can be told apart.  Rows that do not come straight from files are
    written to the shared folder first.
    """
    docs = _from_files(docs)
    key = F.struct(
        F.col(id_col).alias("id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("at"),
    )
    return docs.select(F.struct(*docs.columns).alias("record"), key.alias("key"))


def only_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The records of ``rows`` whose key is in the one column of ``keys``."""
    keys = keys.toDF("kept").select("kept.file", "kept.at")
    same = (F.col("key.file") == keys.file) & (F.col("key.at") == keys.at)
    return rows.join(keys, same, "left_semi").select("record.*")
