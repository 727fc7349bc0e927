"""Jobs over the log of versioned cell writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.counters import counter_cells, replaced_counts
from streamtally.sources.tables import read_table
from streamtally.streaming.cells import CellStore
from streamtally.streaming.counters import CounterTable
from streamtally.streaming.storage import new_job_dir


def cell_upsert_current(spark: SparkSession, folder: str, batch_id: int = 0) -> DataFrame:
    """Append the landed writes to a cell store as one batch and read the
    current value of every cell: the write with the highest version."""
    store = CellStore(spark, new_job_dir(spark, "cell_upsert_current"))
    store.put(read_table(spark, folder, "cell_writes"), batch_id)
    return store.current()


def import_counter_cells(
    cells: DataFrame, totals: dict[str, DataFrame], tables: dict[str, CounterTable], rejected_path: str
) -> None:
    """Start the new ``course`` and ``search`` counter ``tables`` with ``totals``,
    replaced by those that current ``cells`` hold; totals without a cell stay.

    Cells whose value is no count are written to ``rejected_path`` with it.
    """
    found = counter_cells(cells).persist()
    try:
        rejected = found.where("click_count IS NULL").select("counter", "row_key", "value")
        rejected.write.mode("overwrite").parquet(rejected_path)
        for counter, table in tables.items():
            valid = found.where((F.col("counter") == counter) & F.col("click_count").isNotNull())
            table.seed(replaced_counts(totals[counter], valid))
    finally:
        found.unpersist()


def counter_cell_import(spark: SparkSession, folder: str) -> DataFrame:
    """Both counter tables after importing the counters kept as text cells."""
    root = new_job_dir(spark, "counter_cell_import")
    tables = {name: CounterTable(spark, f"{root}/{name}") for name in ("course", "search")}
    stored = {"course": read_table(spark, folder, "course_counts"), "search": read_table(spark, folder, "referral_counts")}
    import_counter_cells(cell_upsert_current(spark, folder), stored, tables, f"{root}/rejected")
    course, search = (t.totals().select(F.lit(name).alias("counter"), "*") for name, t in tables.items())
    return course.unionByName(search)
