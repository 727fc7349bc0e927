"""Broker records: de-duplication, text payloads and counts per interval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.text import utf8_text
from streamtally.sources.tables import RECORD_KEY


# Intervals that one row of the grid is expanded to.
INTERVALS_PER_ROW = 10_000


def one_per_record(projected: DataFrame) -> DataFrame:
    """One row per record of a batch table, after projecting to the needed
    columns (which must include the record key).

    Copies of a record are identical rows, so ``distinct`` on the projection
    removes them as a hash aggregate, partial on the map side; grouping by
    the key alone would need a sort-based ``first`` for string or binary
    columns.
    """
    return projected.distinct()


def payload_text(records: DataFrame, column: str, name: str) -> DataFrame:
    """Record key plus ``column`` decoded as UTF-8 (U+FFFD for bad bytes)."""
    return records.select(*RECORD_KEY, utf8_text(column).alias(name))


def offset_runs(records: DataFrame, run_span: int = 1_000_000) -> DataFrame:
    """The unbroken runs of offsets of every topic partition, and the gaps.

    Returns ``topic``, ``partition``, ``first_offset``, ``last_offset``, the
    distinct ``records`` of the run, how many rows were ``redelivered``, and the
    offsets ``missing_before`` it since the run before (0 for the first run).

    Runs are first found within spans of ``run_span`` offsets, so no task sorts
    a whole partition; the few runs of its spans are then joined up.
    """
    copies = records.groupBy(*RECORD_KEY).agg(F.count("*").alias("n"))
    copies = copies.withColumn("span", F.floor(F.col("offset") / run_span))
    own = Window.partitionBy("topic", "partition", "span").orderBy("offset")
    pieces = (
        copies.withColumn("island", F.col("offset") - F.row_number().over(own))
        .groupBy("topic", "partition", "span", "island")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"), F.sum(F.col("n") - 1).alias("again"))
    )
    order = Window.partitionBy("topic", "partition").orderBy("first")
    gap = F.coalesce(F.col("first") - F.lag("last").over(order) - 1, F.lit(0))
    runs = pieces.withColumn("gap", gap).withColumn("run", F.sum(F.sign("gap")).over(order))
    return runs.groupBy("topic", "partition", "run").agg(
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        F.sum(F.col("last") - F.col("first") + 1).alias("records"),
        F.sum("again").alias("redelivered"),
        F.max("gap").alias("missing_before"),
    ).drop("run")


def fill_idle_intervals(
    counts: DataFrame,
    start_col: str,
    seconds: int,
    value_col: str,
    labels: Sequence[str] | None = None,
    label_col: str = "topic",
) -> DataFrame:
    """Complete per-interval ``counts`` with 0 for the intervals (and labels)
    between the first and the last interval present.

    One plan, no driver round trip: the bounds are an aggregate of the
    counts, the grid is generated from them (its size depends on the time
    span only, not on the data volume) and joined back to the counts.  As
    ``counts`` is read twice, pass stored counts if they are costly.
    """
    by = [label_col] if labels else []
    step = int(seconds)
    keyed = counts.select(*by, F.unix_seconds(start_col).alias("start_s"), value_col).where(
        F.col("start_s").isNotNull()
        & (F.col(label_col).isNotNull() if labels else F.lit(True))
    )
    lo, hi = F.col("lo"), F.col("hi")
    many = step * INTERVALS_PER_ROW
    spans = keyed.agg(F.min("start_s").alias("lo"), F.max("start_s").alias("hi")).select(
        "hi", F.explode(F.sequence(lo - F.pmod(lo, F.lit(step)), hi, F.lit(many).cast("bigint"))).alias("lo")
    )
    until = F.least(hi, lo + F.lit(many - step))
    grid = spans.select(F.explode(F.sequence(lo, until, F.lit(step).cast("bigint"))).alias("start_s"))
    if labels:
        grid = grid.select(F.explode(F.array(*[F.lit(x) for x in labels])).alias(label_col), "start_s")
    joined = grid.join(keyed, [*by, "start_s"], "left")
    return joined.select(
        *by,
        F.timestamp_seconds("start_s").alias(start_col),
        F.coalesce(F.col(value_col), F.lit(0)).cast("bigint").alias(value_col),
    )
