"""Jobs that keep state across micro-batches in Spark's state store.

* :func:`running_count_job` - a running count per key since the first start.
  ``complete`` mode re-emits every total each batch (the table of totals is
  overwritten); ``update`` mode emits only the keys a batch touched, written
  as versions and read back as the latest version per key.
* :func:`folded_state_job` - a user fold of each key's new values into its
  previous state, via ``applyInPandasWithState``; only keys with new rows are
  visited.  The fold receives the key's values as an iterator of Arrow
  batches, so a hot key is folded chunk by chunk rather than held whole.

The state lives in the checkpoint, so a restart resumes the totals.  A
stateful query's shuffle partition count is fixed by its first checkpoint; set
``spark.sql.shuffle.partitions`` before the first start, or move the job later
with :mod:`streamtally.streaming.restart`.  State is kept in RocksDB unless the session names another store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.sources.streams import ANY_AGE
from streamtally.streaming.jobs import console_preview, run_batches
from streamtally.streaming.storage import read_parquet_or_empty, write_batch
from streamtally.workers import ensure_importable

def running_count_job(
    stream: DataFrame,
    keys: Sequence[str],
    *,
    out: str,
    checkpoint: str,
    mode: str = "complete",
    count_col: str = "total",
    trigger: dict | None = None,
    preview_rows: int | None = 10,
    carried: str | None = None,
) -> StreamingQuery:
    """Running count per ``keys``; see the module docstring for the modes.

    ``carried`` is a Parquet folder with the totals (``keys`` and ``count_col``)
    of an earlier job that this one takes over.  They enter the state with the
    first batch; pass the folder at every start.
    """
    if mode not in ("complete", "update"):
        raise ValueError("mode must be complete or update")
    if carried:
        spark = stream.sparkSession
        counted = stream.select(*keys, F.lit(1).cast("bigint").alias(count_col))
        before = spark.readStream.schema(counted.schema).option("maxFileAge", ANY_AGE).parquet(carried)
        total = F.sum(count_col).cast("bigint")
        totals = counted.unionByName(before).groupBy(*keys).agg(total.alias(count_col))
    else:
        totals = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))

    def handle(df: DataFrame, batch_id: int) -> None:
        if mode == "complete":
            df.write.mode("overwrite").parquet(f"{out}/current")
        else:
            write_batch(df, f"{out}/versions", batch_id)
        if preview_rows:
            console_preview(df, batch_id, preview_rows)

    return run_batches(totals, handle, checkpoint=checkpoint, trigger=trigger, output_mode=mode)


def sum_onto_previous(previous: int | None, values: Iterable[pd.Series]) -> int:
    """The fold of the running word count: new values summed onto the
    previous state, or onto zero for a new key."""
    total = 0 if previous is None else int(previous)
    for chunk in values:
        total += int(chunk.sum())
    return total


def folded_state_job(
    stream: DataFrame,
    key: str,
    value: str,
    fold: Callable[[int | None, Iterable[pd.Series]], int],
    *,
    out: str,
    checkpoint: str,
    salt: str | None = None,
    trigger: dict | None = None,
    preview_rows: int | None = 10,
) -> StreamingQuery:
    """Fold each key's new ``value``s into its state with ``fold``.

    Emits ``(key, salt, state)`` for the groups a batch touched; each
    batch's updates are written as versions under its batch id.

    ``salt`` names an integer column that splits a key into several state
    groups, so that a key holding a large share of the rows is folded by
    several tasks.  Only valid when the fold is associative and commutative
    (a sum, a max): the key's state is then the combination of its groups'
    states (see :func:`folded_states`).  Without ``salt`` every key is one
    group and any fold works.
    """
    ensure_importable(stream.sparkSession)
    salt_col = F.col(salt).cast("int") if salt else F.lit(0)
    rows = stream.select(key, salt_col.alias("salt"), value)

    def update(k: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        previous = state.get[0] if state.exists else None
        new = fold(previous, (c[value] for c in chunks))
        state.update((new,))
        yield pd.DataFrame({key: [k[0]], "salt": [int(k[1])], "state": [new]})

    updated = rows.groupBy(key, "salt").applyInPandasWithState(
        update,
        outputStructType=f"{key} STRING, salt INT, state BIGINT",
        stateStructType="state BIGINT",
        outputMode="update",
        timeoutConf="NoTimeout",
    )

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out, batch_id)
        if preview_rows:
            console_preview(df, batch_id, preview_rows)

    return run_batches(updated, handle, checkpoint=checkpoint, trigger=trigger, output_mode="update")


def folded_states(spark: SparkSession, out: str, key: str, combine: str = "sum") -> DataFrame:
    """Current state per key of a :func:`folded_state_job`: the latest
    version of every (key, salt) group, combined over salts."""
    parts = read_parquet_or_empty(spark, out, f"{key} STRING, salt INT, state BIGINT, batch_id BIGINT")
    latest = parts.groupBy(key, "salt").agg(F.max_by("state", "batch_id").alias("state"))
    agg = {"sum": F.sum, "max": F.max}[combine]
    return latest.groupBy(key).agg(agg("state").cast("bigint").alias("state"))
