"""A wide-column cell table kept as an append-only log of versioned writes.

A cell is (row_key, family, qualifier).  Every write is appended with its
version; the current value of a cell is the one with the highest version,
so the last write wins without any update in place.  Writes of one batch
go to that batch's folder (a replay replaces them); a failed write raises
and fails the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators.cells import current_cells
from streamtally.streaming.storage import read_parquet_or_empty, write_batch

CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT"


class CellStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def put(self, writes: DataFrame, batch_id: int) -> None:
        """Append a batch of versioned writes."""
        cols = ["row_key", "family", "qualifier", "value", "version"]
        write_batch(writes.select(*cols), f"{self.path}/writes", batch_id)

    def writes(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, f"{self.path}/writes", CELL_SCHEMA + ", batch_id BIGINT")

    def current(self) -> DataFrame:
        """The current value and version of every cell ever written."""
        return current_cells(self.writes()).select("row_key", "family", "qualifier", "value", "version")
