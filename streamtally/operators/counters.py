"""Click counters: stored totals plus deltas, and lookups with 0 for absent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_counts(
    stored: DataFrame,
    deltas: DataFrame,
    key: str = "row_key",
    stored_col: str = "click_count",
    delta_col: str = "clicks",
) -> DataFrame:
    """Stored totals plus deltas, one row per key present in either.

    A union followed by a sum, so both inputs are reduced on the map side
    and no join is needed; keys compare exactly as strings.
    """
    both = stored.select(key, F.col(stored_col).cast("bigint").alias("_n")).unionByName(
        deltas.select(key, F.col(delta_col).cast("bigint").alias("_n"))
    )
    return both.groupBy(key).agg(F.sum("_n").alias(stored_col))


def lookup_counts(
    keys: DataFrame, stored: DataFrame, key: str = "row_key", value: str = "click_count"
) -> DataFrame:
    """The stored value of every looked-up key, 0 when it is not stored.

    Spark broadcasts the stored side when its estimated size is below the
    broadcast threshold and shuffles both sides otherwise.
    """
    return (
        keys.select(key)
        .distinct()
        .join(stored.select(key, value), key, "left")
        .select(key, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))
    )


def counter_cells(cells: DataFrame) -> DataFrame:
    """Click counters among the current ``cells`` of a wide-column store.

    Counters are the cells ``info:click_count`` with a row key of day and
    course (``counter`` is ``course``) or day, host and course (``search``).
    ``click_count`` is NULL where the cell's ``value`` is not a plain number
    that fits BIGINT.
    """
    key = F.col("row_key")
    counter = F.when(key.rlike(r"^[0-9]{8}_-?[0-9]+\z"), "course").when(
        key.rlike(r"(?s)^[0-9]{8}_.+_-?[0-9]+\z"), "search"
    )
    number = F.when(F.col("value").rlike(r"^[0-9]+\z"), F.col("value").try_cast("bigint"))
    return (
        cells.where("family = 'info' AND qualifier = 'click_count'")
        .select(counter.alias("counter"), "row_key", "value", number.alias("click_count"))
        .where("counter IS NOT NULL")
    )


def replaced_counts(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """``stored`` totals, with those of ``newer`` in place of theirs."""
    versions = [df.select("row_key", F.struct(F.lit(k).alias("k"), F.col("click_count").cast("bigint").alias("n")).alias("v"))
                for k, df in enumerate((stored, newer))]
    latest = versions[0].unionByName(versions[1]).groupBy("row_key").agg(F.max("v").alias("v"))
    return latest.select("row_key", F.col("v.n").alias("click_count"))
