"""Stream jobs without reference SQL, checked against brute-force Python over
the same landed rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from streamtally.plans import visit_stream as VS
from streamtally.plans import visits_sql, word_streams_sql
from streamtally.plans import word_streams as WS
from tests.oracle import rows_of_spark, rows_of_sql
from tests.test_streams import quiet

_CONTROLS = "".join(chr(i) for i in range(0x21))


def _rows(folder: str, name: str):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _tokens(text: str | None) -> list[str]:
    if text is None:
        return []
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _five_seconds(ts: dt.datetime) -> dt.datetime:
    ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    epoch = int((ts - dt.datetime(1970, 1, 1)).total_seconds() // 5 * 5)
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch)


def _chat_counts(folder: str, column: str) -> Counter:
    seen = set()
    counts = Counter()
    for r in _rows(folder, "log_messages"):
        key = (r["topic"], r["partition"], r["offset"])
        if r["topic"] != "chat" or key in seen:
            continue
        seen.add(key)
        raw = r[column]
        text = None if raw is None else raw.decode("utf-8", "replace")
        for w in _tokens(text):
            counts[(_five_seconds(r["timestamp"]), w)] += 1
    return counts


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_topic_word_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    for job, column in [(WS.topic_value_word_count, "value"), (WS.topic_key_word_count, "key")]:
        got = rows_of_spark(quiet(job, spark, folder))
        want = Counter({(b, w, n): 1 for (b, w), n in _chat_counts(folder, column).items()})
        assert got == want, job.__name__


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_agent_push_word_count(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = Counter()
    for r in _rows(folder, "agent_events"):
        text = r["body"].decode("utf-8", "replace").strip(_CONTROLS)
        for w in _tokens(text):
            counts[(_five_seconds(r["landed_at"]), w)] += 1
    got = rows_of_spark(quiet(WS.agent_push_word_count, spark, folder))
    assert got == Counter({(b, w, n): 1 for (b, w), n in counts.items()})


@pytest.mark.parametrize("job,n", [(WS.batch_preview, 10), (WS.batch_table_preview, 20)])
def test_previews_take_up_to_n_correct_rows_per_batch(spark, tiny, job, n):
    full = rows_of_sql(tiny, word_streams_sql.SOCKET_WORD_COUNT)
    per_batch = Counter(b for (b, _, _) in full)
    got = rows_of_spark(quiet(job, spark, tiny))
    assert all(row in full and c == 1 for row, c in got.items())
    shown = Counter(b for (b, _, _) in got)
    assert shown == Counter({b: min(n, k) for b, k in per_batch.items()})
    sql = word_streams_sql.BATCH_PREVIEW if n == 10 else word_streams_sql.BATCH_TABLE_PREVIEW
    assert got == rows_of_sql(tiny, sql)


def test_partition_writer_writes_every_count_once(spark, tiny):
    got = rows_of_spark(WS.batch_partition_writer(spark, tiny).select("batch_start", "word", "total"))
    assert got == rows_of_sql(tiny, word_streams_sql.SOCKET_WORD_COUNT)


def test_batch_transform_keys_every_line(spark, odd):
    got = rows_of_spark(VS.batch_transform(spark, odd))
    assert got == rows_of_sql(odd, visits_sql.BATCH_TRANSFORM)
