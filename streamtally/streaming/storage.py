"""Where jobs keep their checkpoints and tables, and how batches are written.

Job state lives under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``).  Each batch of a job is written to its
own ``batch_id=N`` folder with overwrite, so a replayed batch replaces its
earlier attempt instead of adding to it: writes are idempotent per batch.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def job_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    context).  When neither is set on a local session (tests, a laptop) a
    fresh temporary folder becomes the context's checkpoint folder; on a
    cluster it must be configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions expose no SparkContext
            root = None
    if root:
        return root.rstrip("/")
    if spark.conf.get("spark.master", "").startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="streamtally-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under :func:`job_root`."""
    return f"{job_root(spark)}/{name}/run-{uuid.uuid4().hex[:16]}"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``path`` with ``schema``; an empty DataFrame if nothing was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``, replacing
    any earlier write of the same batch."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")
