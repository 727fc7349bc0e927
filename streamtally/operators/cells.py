"""Versioned cell writes of a wide-column store, read as current values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]


def current_cells(writes: DataFrame) -> DataFrame:
    """The value with the highest version of every (row_key, family, qualifier).

    Values are returned as written, never parsed.  ``max_by`` aggregates
    partially on the map side, so a cell written very often is reduced
    before the shuffle rather than gathered in one task.
    """
    return writes.groupBy(*CELL_KEY).agg(
        F.max_by("value", "version").alias("value"), F.max("version").alias("version")
    )
