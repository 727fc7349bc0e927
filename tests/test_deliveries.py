"""Redelivered broker records count once, and a few ranges remember them."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtally.plans import click_stream as CS
from streamtally.streaming import deliveries as D
from tests.oracle import rows_of_spark
from tests.test_streams import land_parts

EMPTY = (np.empty(0, np.int64), np.empty(0, np.int64))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 60), max_size=20), max_size=8))
def test_ranges_hold_exactly_what_was_seen(chunks):
    seen, ranges = set(), EMPTY
    for chunk in chunks:
        places = np.array(chunk, np.int64)
        new = D.not_seen(places, ranges)
        expected = [x not in seen and x not in chunk[:k] for k, x in enumerate(chunk)]
        assert new.tolist() == expected
        ranges = D.add_places(places[new], ranges)
        seen.update(chunk)
        held = [x for a, b in zip(*ranges) for x in range(a, b)]
        assert held == sorted(seen)
        assert all(b < a for b, a in zip(ranges[1], ranges[0][1:]))  # ranges that touch are one


def test_a_lane_numbers_its_runs_without_gaps(monkeypatch):
    monkeypatch.setattr(D, "RUN", 4)
    monkeypatch.setattr(D, "LANES", 3)
    offsets = np.arange(120)
    for lane in range(3):
        own = offsets[offsets // 4 % 3 == lane]
        assert D.places_in_lane(own).tolist() == list(range(40))


def test_state_holds_a_range_for_each_partition(spark, tiny, scratch):
    """Records land in random order over several batches, some again, and the
    job is stopped in between."""
    folder, root = os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    landing = os.path.join(folder, "log_messages.parquet")
    land_parts(tiny, "log_messages", landing, 4, stop=3)
    CS.dedup_message_records(spark, folder, root=root)
    land_parts(tiny, "log_messages", landing, 4, start=3)
    again = spark.read.parquet(landing).sample(0.3, seed=1)
    again.coalesce(1).write.mode("append").parquet(landing)
    got = CS.dedup_message_records(spark, folder, root=root)
    table = spark.read.parquet(os.path.join(tiny, "log_messages.parquet"))
    assert rows_of_spark(got) == rows_of_spark(table.distinct())
    kept = D.seen_offsets(spark, f"{root}/checkpoint").collect()
    assert len(kept) == table.select("topic", "partition").distinct().count()
    assert {len(r["starts"]) for r in kept} == {1}


def test_nulls_and_long_numbers_pass_unchanged(spark, scratch):
    schema = "topic STRING, partition INT, offset BIGINT, n BIGINT, k INT, at TIMESTAMP, b BINARY"
    rng, noon = random.Random(1), dt.datetime(2025, 6, 1, 12, 0, 0, 123456)
    rows = [("t", k % 3, k, (1 << 62) + k if k % 2 else None, k if k % 5 else None, noon if k % 4 else None, b"\x00\xff") for k in range(500)]
    rng.shuffle(rows)
    spark.createDataFrame([*rows, *rows[:50]], schema).repartition(3).write.parquet(f"{scratch}/in")
    stream = D.first_deliveries(spark.readStream.schema(schema).parquet(f"{scratch}/in"))
    from streamtally.streaming.jobs import run_batches

    run_batches(stream, lambda df, n: df.write.parquet(f"{scratch}/out/{n}"), checkpoint=f"{scratch}/cp")
    got = spark.read.schema(schema).parquet(f"{scratch}/out/*").collect()
    assert len(got) == len(rows) and set(map(tuple, got)) == set(rows)
