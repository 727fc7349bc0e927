"""Stateful jobs go on with another number of partitions."""

from __future__ import annotations

import os

import pytest

from streamtally.plans import click_stream as CS
from streamtally.plans import counters_sql, word_streams_sql
from streamtally.plans import word_streams as WS
from streamtally.sources.streams import message_stream
from streamtally.streaming.jobs import latest_versions
from streamtally.streaming.restart import source_positions
from tests.oracle import rows_of_spark, rows_of_sql
from tests.test_streams import land_parts, quiet


@pytest.fixture()
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", n)
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _state_partitions(root: str) -> int:
    return len([d for d in os.listdir(f"{root}/checkpoint/state/0") if d.isdigit()])


def test_running_words(spark, tiny, scratch, partitions):
    folder, old, new = (os.path.join(scratch, name) for name in ("tables", "old", "new"))
    landing = os.path.join(folder, "text_lines.parquet")
    land_parts(tiny, "text_lines", landing, 4, stop=2)
    partitions(2)
    quiet(WS.stateful_word_count, spark, folder, root=old)
    WS.carry_running_words(spark, old, f"{scratch}/carried")
    partitions(5)
    for start in (2, 3):  # the new job is itself stopped once
        land_parts(tiny, "text_lines", landing, 4, start=start, stop=start + 1)
        got = quiet(WS.stateful_word_count, spark, folder, root=new, carried=f"{scratch}/carried")
    assert rows_of_spark(got) == rows_of_sql(tiny, word_streams_sql.STATEFUL_WORD_COUNT)
    assert (_state_partitions(old), _state_partitions(new)) == (2, 5)


def test_running_clicks(spark, tiny, scratch, partitions):
    """The new job reads all records again, and counts none twice."""
    landing, old, new = (os.path.join(scratch, name) for name in ("log_messages", "old", "new"))
    land_parts(tiny, "log_messages", landing, 4, stop=2)
    partitions(2)
    CS.running_clicks_job(message_stream(spark, landing), old)
    CS.carry_running_clicks(spark, old, f"{scratch}/carried")
    partitions(3)
    for start in (2, 3):
        land_parts(tiny, "log_messages", landing, 4, start=start, stop=start + 1)
        CS.running_clicks_job(message_stream(spark, landing), new, carried=f"{scratch}/carried")
    got = latest_versions(spark, f"{new}/versions", "course_id INT, clicks BIGINT", ["course_id"], ["clicks"])
    assert rows_of_spark(got) == rows_of_sql(tiny, counters_sql.RUNNING_COURSE_CLICKS)
    assert (_state_partitions(old), _state_partitions(new)) == (2, 3)
    assert source_positions(spark, f"{old}/checkpoint") == [{"logOffset": 0}]
