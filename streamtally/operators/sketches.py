"""Frequent items with bounded error (mergeable Misra-Gries summaries).

Each task keeps at most ``k`` counters for its partition, pruning by the
(k+1)-th largest count whenever it grows past ``k``; summaries are then
summed by item across tasks.  Every count is an underestimate by at most
N / (k + 1), where N is the number of items, so with ``k = ceil(1 / error)``
the estimate of every item lies within ``error * N`` of its true count.
Reporting items whose estimate reaches ``(support - error) * N`` returns
every item with true frequency ``>= support`` and none below
``support - error``.  Only ``k`` counters per task cross the shuffle,
however many distinct items there are.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from streamtally.workers import ensure_importable

SUMMARY_SCHEMA = "item STRING, c BIGINT"


def _summarize(k: int):
    def run(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf["item"].value_counts(dropna=True)
            counts = counts.add(batch, fill_value=0).astype("int64")
            if len(counts) > k:
                cut = int(counts.nlargest(k + 1).iloc[-1])
                counts = counts[counts > cut] - cut
        if len(counts):
            yield pd.DataFrame({"item": counts.index.astype(str), "c": counts.values.astype("int64")})

    return run


def frequent_items(
    items: DataFrame, column: str, support: float, error: float, count_col: str = "est_count"
) -> DataFrame:
    """Items of ``column`` with frequency at least ``support`` (see module doc).

    NULL items are ignored.  Returns ``column`` and ``count_col``.  Estimates
    may differ between runs, within the error, as rows arrive in any order.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    k = math.ceil(1 / error)
    ensure_importable(items.sparkSession)
    values = items.select(F.col(column).alias("item")).where(F.col("item").isNotNull())
    total = values.select(F.count(F.lit(1))).scalar()
    summary = values.mapInPandas(_summarize(k), SUMMARY_SCHEMA)
    merged = summary.groupBy("item").agg(F.sum("c").alias("c"))
    return merged.where(F.col("c") >= F.lit(support - error) * total).select(
        F.col("item").alias(column), F.col("c").cast("bigint").alias(count_col)
    )
