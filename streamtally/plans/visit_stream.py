"""Stream jobs over visit lines: the blocklist filter and per-batch transforms."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import visits as V
from streamtally.sources.streams import landed_stream
from streamtally.sources.tables import VISIT_LINE_SCHEMA, read_table, table_glob
from streamtally.streaming.jobs import REPLAY, console_preview, run_batches
from streamtally.streaming.storage import new_job_dir, read_parquet_or_empty, write_batch

PASSED_SCHEMA = "arrived_at TIMESTAMP, value STRING"
REJECTED_SCHEMA = "arrived_at TIMESTAMP, value STRING, reason STRING"


def blocklist_filter_job(
    visits: DataFrame,
    blocklist: DataFrame,
    root: str,
    *,
    trigger: dict | None = None,
    preview_rows: int | None = 10,
):
    """Drop visit lines whose name is listed; pass the others unchanged.

    ``blocklist`` is a static table, de-duplicated once; Spark picks the join.  Malformed lines (no second field) go to a
    quarantine table with their reason before the join, since a NULL key
    would pass the anti join.  Passed lines are written per batch id.
    Live: ``trigger=EVERY_5_SECONDS``.
    """
    names = V.blocked_names(blocklist)

    def handle(df: DataFrame, batch_id: int) -> None:
        keyed = V.key_visits(df).persist()
        try:
            rejected = V.malformed(keyed).select("arrived_at", "value", F.col("error").alias("reason"))
            write_batch(rejected, f"{root}/quarantine", batch_id)
            passed = V.drop_blocked(keyed, names).select("arrived_at", "value")
            write_batch(passed, f"{root}/passed", batch_id)
            if preview_rows:
                console_preview(passed, batch_id, preview_rows)
        finally:
            keyed.unpersist()

    return run_batches(visits, handle, checkpoint=f"{root}/checkpoint", trigger=trigger or REPLAY)


def blocklist_filter_stream(
    spark: SparkSession, folder: str, preview_rows: int | None = 10
) -> DataFrame:
    """Replay the landed visit lines through the blocklist filter; the lines
    that passed."""
    root = new_job_dir(spark, "blocklist_filter_stream")
    visits = landed_stream(spark, table_glob(folder, "visit_lines"), VISIT_LINE_SCHEMA)
    blocklist_filter_job(
        visits, read_table(spark, folder, "blocklist"), root, preview_rows=preview_rows
    )
    return read_parquet_or_empty(spark, f"{root}/passed", PASSED_SCHEMA + ", batch_id BIGINT").select(
        "arrived_at", "value"
    )


def transform_each_batch(
    stream: DataFrame,
    fn: Callable[[DataFrame], DataFrame],
    root: str,
    *,
    trigger: dict | None = None,
):
    """Apply a user's table-to-table function to every batch of ``stream``
    and write each result under its batch id.  ``fn`` may use operations
    that only batch DataFrames support (sorting, limits, several actions)."""

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(fn(df), f"{root}/out", batch_id)

    return run_batches(stream, handle, checkpoint=f"{root}/checkpoint", trigger=trigger or REPLAY)


def batch_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Key every batch of visit lines by name with a per-batch function."""
    root = new_job_dir(spark, "batch_transform")
    visits = landed_stream(spark, table_glob(folder, "visit_lines"), VISIT_LINE_SCHEMA)
    transform_each_batch(visits, V.key_visits, root)
    return read_parquet_or_empty(
        spark,
        f"{root}/out",
        "arrived_at TIMESTAMP, value STRING, day STRING, key STRING, error STRING, batch_id BIGINT",
    ).drop("batch_id")

