"""Sliding windows made of panes.

Windows that slide by less than their length overlap.  Rows are counted once, in
back-to-back panes as long as the slide, and every window is the sum of its panes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pane_start(ts: Column | str, slide: int) -> Column:
    """Start of the epoch-aligned pane of ``slide`` seconds that holds ``ts``."""
    return F.window(ts, f"{int(slide)} seconds").start


def windows_of_panes(panes: DataFrame, by: Sequence[str], value: str, length: int, slide: int) -> DataFrame:
    """Counts per sliding window from counts per pane.

    ``panes`` has ``pane`` (its start), the columns ``by`` and the count
    ``value``; several rows for one pane add up.  Returns ``window_start``,
    ``window_end`` (exclusive), ``by`` and ``value`` for every window of
    ``length`` seconds with a row in it.  ``length`` is a multiple of ``slide``.
    """
    if length % slide:
        raise ValueError("a window must be a whole number of slides long")
    pane = F.unix_seconds("pane")
    starts = F.sequence(pane - F.lit(length - slide), pane, F.lit(slide).cast("long"))
    windows = panes.select(F.explode(starts).alias("start"), *by, value)
    return (
        windows.groupBy("start", *by)
        .agg(F.sum(value).cast("bigint").alias(value))
        .select(
            F.timestamp_seconds("start").alias("window_start"),
            F.timestamp_seconds(F.col("start") + length).alias("window_end"),
            *by,
            value,
        )
    )
