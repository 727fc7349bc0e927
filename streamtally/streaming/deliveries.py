"""Counting redelivered broker records once, with state that does not grow.

A broker numbers the records of a partition without gaps, so what a job has
seen of it is a few ranges of offsets, however many records there were.
:func:`first_deliveries` keeps these ranges in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from streamtally.sources.tables import RECORD_KEY
from streamtally.workers import ensure_importable

# A partition's offsets are dealt in runs to several lanes, each with ranges of
# its own, so that a busy partition is not left to one task.
LANES = 8
RUN = 1 << 16

Ranges = tuple[np.ndarray, np.ndarray]  # first positions, and those after the last


def places_in_lane(offsets: np.ndarray) -> np.ndarray:
    """Offsets renumbered without the runs that go to other lanes."""
    return offsets // (RUN * LANES) * RUN + offsets % RUN


def not_seen(places: np.ndarray, seen: Ranges) -> np.ndarray:
    """Which places are met for the first time: in no range, and not repeated."""
    starts, ends = seen
    first = np.zeros(len(places), bool)
    first[np.unique(places, return_index=True)[1]] = True
    at = np.searchsorted(starts, places, "right") - 1
    return first & ~((at >= 0) & (places < np.append(ends, 0)[at]))


def add_places(places: np.ndarray, seen: Ranges) -> Ranges:
    """The ranges with ``places`` in them; ranges that touch become one."""
    starts = np.concatenate([seen[0], places])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.concatenate([seen[1], places + 1])[order]
    reach = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]]) if len(starts) else np.empty(0, int)
    return starts[new], reach[np.r_[new[1:], len(starts)] - 1] if len(new) else ends


class SeenOffsets(StatefulProcessor):
    """Passes on the rows whose offset is new to their lane."""

    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "starts ARRAY<BIGINT>, ends ARRAY<BIGINT>")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        for starts, ends in zip(initialState["starts"], initialState["ends"]):
            self.seen.update((list(map(int, starts)), list(map(int, ends))))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = self.seen.get() if self.seen.exists() else ((), ())
        seen = tuple(np.array(side, np.int64) for side in before)
        for chunk in rows:
            places = places_in_lane(chunk["offset"].fillna(-1).to_numpy(np.int64))
            new = not_seen(places, seen)
            seen = add_places(places[new], seen)
            yield chunk.loc[new, self.columns]
        self.seen.update(tuple(side.tolist() for side in seen))

    def close(self) -> None:
        pass


def _as_text(field: StructField) -> Column:
    """Instants and long numbers as text, which pandas keeps exact beside nulls."""
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(field.name).cast("string").alias(field.name)
    return F.col(field.name).cast("string").alias(field.name)


def _from_text(field: StructField) -> Column:
    number = F.col(field.name).cast("long")
    return (F.timestamp_micros(number) if isinstance(field.dataType, TimestampType) else number).alias(field.name)


def first_deliveries(records: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Each broker record (topic, partition, offset) once, whatever the
    redeliveries; works on streams and on tables.

    Pass all records of a topic, reduced to the columns that are needed, and
    filter afterwards: every record left out, like every offset that a compacted
    topic lacks, splits a range.  Late records are never dropped.  A stream needs
    the RocksDB state store.

    ``seen`` is what an earlier job has seen, from :func:`seen_offsets`.  A job
    with a new checkpoint then counts none of it again, even if it reads the
    topics from their beginning; pass it at every start.
    """
    if not records.isStreaming:
        return records.dropDuplicates(RECORD_KEY)
    ensure_importable(records.sparkSession)
    exact = {f.name: f for f in records.schema if isinstance(f.dataType, (LongType, TimestampType)) and f.name != "offset"}
    schema = StructType([StructField(f.name, StringType() if f.name in exact else f.dataType) for f in records.schema])
    lane = F.pmod(F.floor(F.col("offset") / RUN), F.lit(LANES)).cast("int")
    rows = records.select(*[_as_text(exact[c]) if c in exact else c for c in records.columns], lane.alias("lane"))
    once = rows.groupBy("topic", "partition", "lane").transformWithStateInPandas(
        SeenOffsets(records.columns), schema, outputMode="append", timeMode="none",
        initialState=seen.groupBy("topic", "partition", "lane") if seen is not None else None,
    )
    return once.select(*[_from_text(exact[c]) if c in exact else c for c in records.columns])


def seen_offsets(spark: SparkSession, checkpoint: str, operator: int = 0) -> DataFrame:
    """What a job has seen: for each ``topic``, ``partition`` and ``lane`` the
    ``starts`` and ``ends`` of ranges of places.

    ``operator`` is the number of the stateful step within the query.
    """
    state = spark.read.format("statestore").option("path", checkpoint).option("operatorId", operator)
    return state.option("stateVarName", "seen").load().select("key.*", "value.*")
