"""Stream jobs: results independent of batching, replays and restarts.

Inputs are landed tables cut into several files, fed one file per
micro-batch, so copies of a record and the lines of one interval fall into
different batches.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import os
import time
import uuid
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamtally.plans import click_stream as CS
from streamtally.plans import counters_sql, visits_sql, word_streams_sql
from streamtally.plans import visit_stream as VS
from streamtally.plans import word_streams as WS
from streamtally.sources.streams import landed_stream, message_stream, stamp_lines, text_dir_stream
from streamtally.sources.tables import MESSAGE_SCHEMA, read_table
from streamtally.streaming.jobs import run_batches
from streamtally.streaming.landing import land_in_order
from tests.oracle import rows_of_spark, rows_of_sql

_mtime = [time.time() - 100_000]


def land_parts(src_folder: str, name: str, dest_dir: str, parts: int, start: int = 0, stop: int | None = None):
    """Land rows of table ``name`` as ``parts`` files (row i goes to file
    i % parts), writing files ``start`` to ``stop`` with increasing mtimes."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    os.makedirs(dest_dir, exist_ok=True)
    idx = pa.array([i % parts for i in range(table.num_rows)])
    for p in range(start, parts if stop is None else stop):
        path = os.path.join(dest_dir, f"part-{p:03d}.parquet")
        pq.write_table(table.filter(pa.compute.equal(idx, p)), path)
        _mtime[0] += 10
        os.utime(path, (_mtime[0], _mtime[0]))


def quiet(fn, *args, **kwargs):
    with contextlib.redirect_stdout(io.StringIO()):
        return fn(*args, **kwargs)


def test_click_job_exact_across_batches_and_restart(spark, tiny, scratch):
    landing = os.path.join(scratch, "log_messages")
    land_parts(tiny, "log_messages", landing, 4, stop=2)
    tables = CS.ClickJobTables(os.path.join(scratch, "job"))
    stream = message_stream(spark, landing, max_files_per_trigger=1)
    CS.click_stats_job(
        spark, stream, tables,
        stored_course=read_table(spark, tiny, "course_counts"),
        stored_search=read_table(spark, tiny, "referral_counts"),
    )
    # More files land; the job restarts from its checkpoint.
    land_parts(tiny, "log_messages", landing, 4, start=2)
    CS.click_stats_job(spark, message_stream(spark, landing, max_files_per_trigger=1), tables)
    assert rows_of_spark(CS.counter_contents(spark, tables)) == rows_of_sql(tiny, counters_sql.CLICK_STATS_STREAM)
    deltas = CS.batch_deltas(spark, tables)
    assert deltas.select("batch_start").distinct().count() > 1
    rebuilt = deltas.groupBy("counter", "row_key").agg(F.sum("delta").alias("click_count"))
    assert rows_of_spark(rebuilt) == rows_of_sql(tiny, counters_sql.REBUILD_CLICK_COUNTERS)


def test_click_batch_replay_and_torn_write(spark, tiny, scratch):
    tables = CS.ClickJobTables(os.path.join(scratch, "job"))
    tables.counter(spark, "course").seed(read_table(spark, tiny, "course_counts"))
    tables.counter(spark, "search").seed(read_table(spark, tiny, "referral_counts"))
    records = spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(tiny, "log_messages.parquet"))
    batch = CS.parsed_records(records.where("topic IN ('weblog', 'weblog_backfill')"))
    handler = CS.click_batch_handler(spark, tables)
    # A crash after the course write and before the referral write ...
    tables.counter(spark, "course").add(
        spark.createDataFrame([("20250601_1", 999)], "row_key string, delta bigint"), 0
    )
    # ... is repaired by the replay of the batch, and a second replay changes nothing.
    handler(batch, 0)
    handler(batch, 0)
    assert rows_of_spark(CS.counter_contents(spark, tables)) == rows_of_sql(tiny, counters_sql.CLICK_STATS_STREAM)


def test_counter_takes_replayed_and_late_batches(spark, scratch):
    table = CS.ClickJobTables(scratch).counter(spark, "course")
    table.seed(spark.createDataFrame([("k1", 5), ("k2", 31)], "row_key string, click_count bigint"))
    delta = spark.createDataFrame([("k1", 2), ("k3", 70)], "row_key string, delta bigint")
    table.add(delta, 5)
    table.add(delta, 5)  # a replay
    assert dict(table.totals().collect()) == {"k1": 7, "k2": 31, "k3": 70}
    table.add(delta, 3)  # an earlier batch that commits later
    table.add(delta, 5, "another checkpoint")
    table.seed(spark.createDataFrame([("k9", 9)], "row_key string, click_count bigint"))  # too late
    assert dict(table.totals().collect()) == {"k1": 11, "k2": 31, "k3": 210}
    new = CS.ClickJobTables(f"{scratch}/new").counter(spark, "course")
    table.fold_into(new)
    assert dict(new.totals().collect()) == dict(table.totals().collect())
    new.add(delta, 5)  # the newest batch may be replayed after the fold
    new.add(delta, 4)
    assert dict(new.totals().collect()) == {"k1": 13, "k2": 31, "k3": 280}


def test_click_job_goes_on_with_folded_counters(spark, tiny, scratch):
    landing = os.path.join(scratch, "log_messages")
    land_parts(tiny, "log_messages", landing, 4, stop=3)
    tables = CS.ClickJobTables(os.path.join(scratch, "job"))
    CS.click_stats_job(
        spark, message_stream(spark, landing, max_files_per_trigger=1), tables,
        stored_course=read_table(spark, tiny, "course_counts"),
        stored_search=read_table(spark, tiny, "referral_counts"),
    )
    folded = CS.fold_click_counters(spark, tables, os.path.join(scratch, "folded"))
    assert folded.counter(spark, "course").deltas().select("batch_id").distinct().count() == 1
    land_parts(tiny, "log_messages", landing, 4, start=3)
    CS.click_stats_job(spark, message_stream(spark, landing, max_files_per_trigger=1), folded)
    assert rows_of_spark(CS.counter_contents(spark, folded)) == rows_of_sql(tiny, counters_sql.CLICK_STATS_STREAM)


def test_stateful_word_count_resumes(spark, tiny, scratch):
    folder = os.path.join(scratch, "tables")
    landing = os.path.join(folder, "text_lines.parquet")
    land_parts(tiny, "text_lines", landing, 3, stop=1)
    root = os.path.join(scratch, "job")
    quiet(WS.stateful_word_count, spark, folder, root=root)
    land_parts(tiny, "text_lines", landing, 3, start=1)
    got = quiet(WS.stateful_word_count, spark, folder, root=root)
    assert rows_of_spark(got) == rows_of_sql(tiny, word_streams_sql.STATEFUL_WORD_COUNT)


def test_word_counts_do_not_depend_on_batching(spark, tiny, scratch):
    folder = os.path.join(scratch, "tables")
    land_parts(tiny, "text_lines", os.path.join(folder, "text_lines.parquet"), 3)
    for job, sql in [
        (WS.socket_word_count, word_streams_sql.SOCKET_WORD_COUNT),
        (WS.sql_word_count, word_streams_sql.SQL_WORD_COUNT),
        (WS.window_word_count, word_streams_sql.WINDOW_WORD_COUNT),
    ]:
        assert rows_of_spark(quiet(job, spark, folder)) == rows_of_sql(tiny, sql), job.__name__


def test_dedup_and_state_across_batches(spark, tiny, scratch):
    folder = os.path.join(scratch, "tables")
    land_parts(tiny, "log_messages", os.path.join(folder, "log_messages.parquet"), 3)
    table = pq.read_table(os.path.join(tiny, "log_messages.parquet")).to_pylist()
    records = {(r["topic"], r["partition"], r["offset"]) for r in table}
    out = CS.dedup_message_records(spark, folder)
    assert out.count() == len(records) == out.select("topic", "partition", "offset").distinct().count()
    assert rows_of_spark(CS.running_course_clicks(spark, folder)) == rows_of_sql(
        tiny, counters_sql.RUNNING_COURSE_CLICKS
    )
    want = Counter()
    seen = set()
    for r in table:
        key = (r["topic"], r["partition"], r["offset"])
        if r["topic"] == "chat" and r["value"] is not None and key not in seen:
            toks = r["value"].decode("utf-8", "replace").split(" ")
            while toks and toks[-1] == "":
                toks.pop()
            want.update(toks if r["value"] else [""])
        seen.add(key)
    got = {w: s for w, s in rows_of_spark(WS.custom_state_update(spark, folder)).keys()}
    assert got == dict(want)


def test_pull_job_takes_one_file_per_batch_and_resumes(spark, tiny, scratch):
    landing = os.path.join(scratch, "landing")
    land_parts(tiny, "agent_events", landing, 4, stop=2)
    root = os.path.join(scratch, "job")
    WS.agent_pull_word_count_job(spark, landing, root)
    assert len([d for d in os.listdir(os.path.join(root, "counts")) if d.startswith("batch_id=")]) == 2
    land_parts(tiny, "agent_events", landing, 4, start=2)
    got = WS.agent_pull_word_count_job(spark, landing, root)
    assert len([d for d in os.listdir(os.path.join(root, "counts")) if d.startswith("batch_id=")]) == 4
    push = quiet(WS.agent_push_word_count, spark, tiny).groupBy("word").agg(F.sum("total").alias("total"))
    assert rows_of_spark(got) == rows_of_spark(push)


def test_pulled_batches_are_bounded_and_follow_the_landing_order(spark, odd, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    events = read_table(spark, odd, "agent_events")
    land_in_order(events.repartition(7), landing, ["landed_at"], 100, 4)
    WS.agent_pull_word_count_job(spark, landing, root, max_files_per_trigger=4)
    batches = defaultdict(set)  # files of each batch, from the stream's own log
    for name in os.listdir(f"{root}/checkpoint/sources/0"):
        if not name.startswith("."):
            for line in open(f"{root}/checkpoint/sources/0/{name}").read().splitlines()[1:]:
                entry = json.loads(line)
                batches[entry["batchId"]].add(entry["path"])
    taken = [spark.read.parquet(*batches[b]).select("landed_at").toPandas()["landed_at"] for b in sorted(batches)]
    assert [len(t) for t in taken[:-1]] == [400] * (len(taken) - 1) and len(taken) == -(-events.count() // 400)
    assert all(a.max() <= b.min() for a, b in zip(taken, taken[1:]))


def test_directory_stream_skips_files_present_at_start(spark, scratch):
    d = os.path.join(scratch, "incoming")
    os.makedirs(d)
    with open(os.path.join(d, "old.txt"), "w") as f:
        f.write("old words here\n")
    os.utime(os.path.join(d, "old.txt"), (time.time() - 3600, time.time() - 3600))
    root = os.path.join(scratch, "job")
    stream = text_dir_stream(spark, d, job=root)
    with open(os.path.join(d, "new.txt"), "w") as f:
        f.write("a b a\nb c\n")
    from streamtally.streaming.jobs import interval_word_count_job, interval_word_counts

    quiet(interval_word_count_job, stream, ts_col="arrived_at", text_col="value", seconds=5,
          out=f"{root}/counts", checkpoint=f"{root}/cp")
    got = {r["word"]: r["total"] for r in interval_word_counts(spark, f"{root}/counts").collect()}
    assert got == {"a": 2, "b": 2, "c": 1}
    # These land while the job is down, one of them with an old date.
    for name, age in (("late.txt", 0), ("dated.txt", 9 * 86400)):
        with open(os.path.join(d, name), "w") as f:
            f.write(name)
        os.utime(os.path.join(d, name), (time.time() - age, time.time() - age))
    quiet(interval_word_count_job, text_dir_stream(spark, d, job=root), ts_col="arrived_at", text_col="value",
          seconds=5, out=f"{root}/counts", checkpoint=f"{root}/cp")
    got = {r["word"]: r["total"] for r in interval_word_counts(spark, f"{root}/counts").collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "late.txt": 1, "dated.txt": 1}


def test_stamped_lines_keep_their_time(spark, scratch):
    at = dt.datetime(2025, 6, 1, 3, 24, 2, 558091)
    rows = [(at, "a\tb  c\r"), (at, ""), (at, None), (at, " ")]
    stamp_lines(spark.createDataFrame(rows, "arrived_at timestamp, value string")).write.text(f"{scratch}/in")
    spark.createDataFrame([("no\tstamp",)], "value string").write.mode("append").text(f"{scratch}/in")
    run_batches(text_dir_stream(spark, f"{scratch}/in", stamped=True), lambda df, n: df.write.parquet(f"{scratch}/out"), checkpoint=f"{scratch}/cp")
    got = {r["value"]: r["arrived_at"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got.pop("no\tstamp").year > 2025
    assert got == {"a\tb  c\r": at, "": at, " ": at}


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_files_landing_while_the_job_runs(spark, request, which):
    folder = request.getfixturevalue(which)
    assert rows_of_spark(quiet(WS.file_word_count, spark, folder)) == rows_of_sql(folder, word_streams_sql.FILE_WORD_COUNT)


def _memory_table():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_blocklist_filter_stream_matches_reference(spark, tiny, scratch):
    folder = os.path.join(scratch, "tables")
    land_parts(tiny, "visit_lines", os.path.join(folder, "visit_lines.parquet"), 3)
    os.symlink(os.path.join(tiny, "blocklist.parquet"), os.path.join(folder, "blocklist.parquet"))
    got = quiet(VS.blocklist_filter_stream, spark, folder)
    assert rows_of_spark(got) == rows_of_sql(tiny, visits_sql.BLOCKLIST_FILTER_STREAM)


def test_processing_time_trigger_runs_live(spark, tiny, scratch):
    from streamtally.plans.word_streams import socket_lines
    from streamtally.streaming.jobs import EVERY_5_SECONDS, interval_word_count_job, interval_word_counts

    root = os.path.join(scratch, "live")
    q = quiet(
        interval_word_count_job, socket_lines(spark, tiny), ts_col="arrived_at", text_col="value",
        seconds=5, out=f"{root}/counts", checkpoint=f"{root}/cp", trigger=EVERY_5_SECONDS,
    )
    try:
        assert q.isActive
        quiet(q.processAllAvailable)
    finally:
        q.stop()
    got = rows_of_spark(interval_word_counts(spark, f"{root}/counts"))
    assert got == rows_of_sql(tiny, word_streams_sql.SOCKET_WORD_COUNT)


def test_running_clicks_and_dedup_resume_after_stop(spark, tiny, scratch):
    folder = os.path.join(scratch, "tables")
    landing = os.path.join(folder, "log_messages.parquet")
    land_parts(tiny, "log_messages", landing, 3, stop=1)
    running_root, dedup_root = os.path.join(scratch, "running"), os.path.join(scratch, "dedup")
    CS.running_course_clicks(spark, folder, root=running_root)
    CS.dedup_message_records(spark, folder, root=dedup_root)
    land_parts(tiny, "log_messages", landing, 3, start=1)
    running = CS.running_course_clicks(spark, folder, root=running_root)
    assert rows_of_spark(running) == rows_of_sql(tiny, counters_sql.RUNNING_COURSE_CLICKS)
    records = CS.dedup_message_records(spark, folder, root=dedup_root)
    keys = {(r["topic"], r["partition"], r["offset"]) for r in pq.read_table(os.path.join(tiny, "log_messages.parquet")).to_pylist()}
    assert records.count() == len(keys) == records.select("topic", "partition", "offset").distinct().count()


def test_click_deltas_and_dedup_match_reference_sql(spark, odd):
    from streamtally.plans import messages_sql

    assert rows_of_spark(CS.click_batch_deltas(spark, odd)) == rows_of_sql(odd, counters_sql.CLICK_BATCH_DELTAS)
    assert rows_of_spark(CS.dedup_message_records(spark, odd)) == rows_of_sql(odd, messages_sql.DEDUP_MESSAGE_RECORDS)


def test_jobs_keep_state_in_rocksdb_unless_told_otherwise(spark):
    from streamtally.streaming.jobs import STATE_STORE, rocksdb_state

    before = spark.conf.get(STATE_STORE, None)
    with rocksdb_state(spark):
        assert spark.conf.get(STATE_STORE).endswith("RocksDBStateStoreProvider")
    assert spark.conf.get(STATE_STORE, None) == before
    spark.conf.set(STATE_STORE, "org.example.OwnProvider")
    try:
        with rocksdb_state(spark):
            assert spark.conf.get(STATE_STORE) == "org.example.OwnProvider"
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def test_one_row_per_word_and_interval_over_several_batches(spark, tiny, scratch):
    folder = os.path.join(scratch, "tables")
    land_parts(tiny, "text_lines", os.path.join(folder, "text_lines.parquet"), 3)
    assert rows_of_spark(WS.jdbc_word_count(spark, folder)) == rows_of_sql(tiny, word_streams_sql.JDBC_WORD_COUNT)


def test_live_jobs_over_lines_append_and_query_each_batch(spark, scratch):
    lines = os.path.join(scratch, "lines")
    for text in ("a b a", "a c"):  # one batch each
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").parquet(lines)
    stream = landed_stream(spark, lines, "value STRING", max_files_per_trigger=1)
    url, props = _memory_table()
    WS.jdbc_word_count_job(stream, url, "words", f"{scratch}/cp1", properties=props)
    back = spark.read.jdbc(url, "words", properties=props).collect()
    assert sorted(map(tuple, back)) == [("a", 1), ("a", 2), ("b", 1), ("c", 1)]
    seen = []
    WS.sql_word_count_job(
        stream, "SELECT * FROM words WHERE word = 'a'", f"{scratch}/cp2",
        handle_result=lambda result, batch: seen.append((result.columns, result.count())),
    )
    assert sorted(seen) == [(["word"], 1), (["word"], 2)]


def test_previews_are_labelled_with_the_batch_time(spark, tiny, capsys):
    WS.batch_table_preview(spark, tiny)
    shown = capsys.readouterr().out
    starts = {r[0] for r in rows_of_sql(tiny, word_streams_sql.SOCKET_WORD_COUNT)}
    assert shown.count("Time: ") == len(starts)
    assert all(f"Time: {start:%Y-%m-%d %H:%M:%S}" in shown for start in starts)


def test_words_per_line_counts_repeats(spark):
    from streamtally.operators.words import words_per_line

    df = spark.createDataFrame([(1, "b a b  b"), (2, ""), (3, "  "), (4, None)], "id int, value string")
    got = sorted(map(tuple, words_per_line(df, keep=["id"]).collect()))
    assert got == [(1, "", 1), (1, "a", 1), (1, "b", 3), (2, "", 1)]
