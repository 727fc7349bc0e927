"""Counter-table jobs: lookups, merges of daily deltas and full rebuilds.

The stored counter tables (``course_counts``, ``referral_counts``) hold a
total per row key; an absent key reads as 0.  Merges and rebuilds write
:class:`~streamtally.streaming.counters.CounterTable` tables under the job
folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import clicks as ops
from streamtally.operators.counters import lookup_counts
from streamtally.plans import clicks as C
from streamtally.sources.tables import read_table
from streamtally.streaming.counters import CounterTable
from streamtally.streaming.storage import new_job_dir


def lookup_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored course totals for the day_course keys seen in the log."""
    keys = C.clicked_keys(spark, folder, "course_id")
    return lookup_counts(keys, read_table(spark, folder, "course_counts"))


def lookup_search_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored referral totals for the day_host_course keys seen in the log."""
    keys = C.clicked_keys(spark, folder, "host", "course_id")
    return lookup_counts(keys, read_table(spark, folder, "referral_counts"))


def merge_into_counter(
    table: CounterTable, stored: DataFrame | None, deltas: DataFrame, batch_id: int
) -> DataFrame:
    """Seed ``table`` with ``stored`` (when given), add one batch of deltas
    (``row_key``, ``delta``) and return the totals.  Repeating the same batch id
    changes nothing."""
    if stored is not None:
        table.seed(stored)
    table.add(deltas, batch_id)
    return table.totals()


def course_counter_merge(spark: SparkSession, folder: str, batch_id: int = 0) -> DataFrame:
    """Stored course counters plus the log's daily course clicks as one batch."""
    table = CounterTable(spark, new_job_dir(spark, "course_counter_merge"))
    deltas = C.daily_course_clicks(spark, folder).select("row_key", F.col("clicks").alias("delta"))
    return merge_into_counter(table, read_table(spark, folder, "course_counts"), deltas, batch_id)


def search_counter_merge(spark: SparkSession, folder: str, batch_id: int = 0) -> DataFrame:
    """Stored referral counters plus the log's daily referral clicks."""
    table = CounterTable(spark, new_job_dir(spark, "search_counter_merge"))
    deltas = C.daily_search_clicks(spark, folder).select("row_key", F.col("clicks").alias("delta"))
    return merge_into_counter(table, read_table(spark, folder, "referral_counts"), deltas, batch_id)


def rebuild_click_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Both counter tables rebuilt from the whole log, stored totals ignored.

    The clicks are de-duplicated and aggregated once per (day, host,
    course); that small aggregate is kept in memory while both tables are
    written from it.  The result lists both, tagged ``course`` and ``search``.
    """
    root = new_job_dir(spark, "rebuild_click_counters")
    fine = ops.daily_host_course_counts(C.distinct_clicks(spark, folder, "time", "course_id", "host"))
    fine = fine.persist()
    out = []
    try:
        for counter, counts in (
            ("course", ops.course_counts_of(fine)),
            ("search", ops.search_counts_of(fine)),
        ):
            table = CounterTable(spark, f"{root}/{counter}")
            table.seed(counts.select("row_key", F.col("clicks").alias("click_count")))
            out.append(table.totals().select(F.lit(counter).alias("counter"), "row_key", "click_count"))
    finally:
        fine.unpersist()
    return out[0].unionByName(out[1])
