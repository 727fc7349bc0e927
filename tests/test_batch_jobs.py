"""Text, visit, message, cell and counter jobs against reference SQL or a
brute-force Python version of the same rule."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from streamtally.plans import cells, counters, messages, sessions, text, visits
from streamtally.plans import cells_sql, counters_sql, messages_sql, sessions_sql, text_sql, visits_sql
from tests.oracle import assert_same, rows_of_spark

CASES = [
    (text.explode_words, text_sql.EXPLODE_WORDS),
    (text.tumbling_word_count, text_sql.TUMBLING_WORD_COUNT),
    (visits.blocklist_keys, visits_sql.BLOCKLIST_KEYS),
    (visits.key_visits_by_name, visits_sql.KEY_VISITS_BY_NAME),
    (visits.blocklist_flag, visits_sql.BLOCKLIST_FLAG),
    (visits.blocked_visit_counts, visits_sql.BLOCKED_VISIT_COUNTS),
    (messages.message_count_per_minute, messages_sql.MESSAGE_COUNT_PER_MINUTE),
    (messages.message_gap_audit, messages_sql.MESSAGE_GAP_AUDIT),
    (cells.cell_upsert_current, cells_sql.CELL_UPSERT_CURRENT),
    (cells.counter_cell_import, cells_sql.COUNTER_CELL_IMPORT),
    (sessions.click_sessions, sessions_sql.CLICK_SESSIONS),
    (sessions.related_courses, sessions_sql.RELATED_COURSES),
    (sessions.client_retention, sessions_sql.CLIENT_RETENTION),
    (counters.lookup_course_clicks, counters_sql.LOOKUP_COURSE_CLICKS),
    (counters.lookup_search_clicks, counters_sql.LOOKUP_SEARCH_CLICKS),
    (counters.course_counter_merge, counters_sql.COURSE_COUNTER_MERGE),
    (counters.search_counter_merge, counters_sql.SEARCH_COUNTER_MERGE),
    (counters.rebuild_click_counters, counters_sql.REBUILD_CLICK_COUNTERS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def _table(folder: str, name: str):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


_CONTROLS = "".join(chr(i) for i in range(0x21))


def _java_split(s: str, sep: str):
    if s is None:
        return None
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return [""] if s == "" else parts


def test_java_split_rule_cases(spark):
    from pyspark.sql import functions as F

    from streamtally.functions.text import word_tokens

    lines = ["a  b ", " a", "", "   ", "a\tb", None, "a b\n "]
    df = spark.createDataFrame([(x,) for x in lines], "s string")
    got = [r[0] for r in df.select(word_tokens(F.col("s"))).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb"], None, ["a", "b\n"]]
    assert [_java_split(x, " ") for x in lines] == got


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_decode_event_body_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter(
        (r["landed_at"].replace(tzinfo=None), r["body"].decode("utf-8", "replace").strip(_CONTROLS))
        for r in _table(folder, "agent_events")
    )
    assert rows_of_spark(text.decode_event_body(spark, folder)) == want


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_message_text_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    recs = {(r["topic"], r["partition"], r["offset"]): r for r in _table(folder, "log_messages")}

    def dec(b):
        return None if b is None else b.decode("utf-8", "replace")

    values = Counter((*k, dec(r["value"])) for k, r in recs.items())
    keys = Counter((*k, dec(r["key"])) for k, r in recs.items())
    assert rows_of_spark(messages.message_values(spark, folder)) == values
    assert rows_of_spark(messages.message_keys(spark, folder)) == keys


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_approx_top_words_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    recs = {(r["topic"], r["partition"], r["offset"]): r for r in _table(folder, "log_messages")}
    exact = Counter()
    for (topic, _, _), r in recs.items():
        if topic == "chat" and r["value"] is not None:
            exact.update(_java_split(r["value"].decode("utf-8", "replace"), " "))
    n = sum(exact.values())
    got = dict(rows_of_spark(text.approx_top_words(spark, folder)).keys())
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got, w
    for w, est in got.items():
        assert exact[w] >= 0.0005 * n, w
        assert abs(est - exact[w]) <= 0.0005 * n, (w, est, exact[w])


def test_top_words_sketch_prunes_to_bounded_error(spark):
    from streamtally.operators.sketches import frequent_items

    # Made-up skewed stream: one very common item, a few mid ones, a long tail.
    items = ["hot"] * 3000 + [f"mid{i}" for i in range(20) for _ in range(60)] + [
        f"tail{i}" for i in range(6000)
    ]
    df = spark.createDataFrame([(x,) for x in items], "w string").repartition(4)
    got = {r[0]: r[1] for r in frequent_items(df, "w", 0.01, 0.005).collect()}
    n = len(items)
    assert "hot" in got and abs(got["hot"] - 3000) <= 0.005 * n
    assert all(not k.startswith("tail") for k in got)


def test_sessions_end_after_a_longer_pause_only(spark):
    from streamtally.operators.sessions import client_sessions

    minute = 60_000
    # (client, minute, course, host): a pause of exactly 30 minutes, then one a millisecond longer.
    rows = [("a", 10 * minute, 0, "x"), ("a", 40 * minute, 5, "y"), ("a", 40 * minute, 5, "z"), ("a", 70 * minute + 1, 6, ""), ("b", 0, 0, "")]
    rows = [("t", 0, 9 - k, *row) for k, row in enumerate(rows)]
    requests = spark.createDataFrame(rows, "topic string, partition int, offset long, ip string, millis long, course_id int, host string")
    got = client_sessions(requests).select("ip", "requests", "clicks", "courses", "entry_host").collect()
    assert sorted(map(tuple, got)) == [("a", 1, 1, 1, ""), ("a", 3, 2, 1, "x"), ("b", 1, 0, 0, "")]


def test_runs_of_offsets_with_gaps(spark, tiny, scratch):
    """Some records are taken out; runs go on over the ends of spans."""
    from streamtally.operators.messages import offset_runs
    from streamtally.sources.tables import read_table

    kept = read_table(spark, tiny, "log_messages").where("offset % 13 != 5 AND offset NOT BETWEEN 30 AND 33").coalesce(1)
    kept.write.parquet(f"{scratch}/parts")
    found = [rows_of_spark(offset_runs(spark.read.parquet(f"{scratch}/parts"), span)) for span in (4, 1_000_000)]
    assert found[0] == found[1]
    rows = sorted({(r.topic, r.partition, r.offset) for r in kept.select("topic", "partition", "offset").collect()})
    breaks = sum(a[:2] == b[:2] and b[2] > a[2] + 1 for a, b in zip(rows, rows[1:]))
    missing = sum(b[2] - a[2] - 1 for a, b in zip(rows, rows[1:]) if a[:2] == b[:2])
    assert len(found[0]) == breaks + len({r[:2] for r in rows})
    assert sum(r[4] for r in found[0]) == len(rows) and sum(r[6] for r in found[0]) == missing
    assert sum(r[5] for r in found[0]) == kept.count() - len(rows)
