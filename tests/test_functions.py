"""Column functions and operators on small hand-written rows, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamtally.functions import logline as L
from streamtally.functions.text import split_keep_leading, strip_controls, utf8_text
from streamtally.operators import clicks as ops
from streamtally.operators import visits as V
from streamtally.operators.words import top_k, words_per_sliding_window


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_split_on_commas_and_slashes(spark):
    got = _one(spark, lambda c: split_keep_leading(c, ","), ["a,,b,,", ",a", ",,", "", None])
    assert got == [["a", "", "b"], ["", "a"], [], [""], None]
    got = _one(spark, lambda c: split_keep_leading(c, "."), ["a.b.", "..", "x"])
    assert got == [["a", "b"], [], ["x"]]


def test_course_id_cases(spark):
    cases = {
        "/class/62.html": 62,
        "/course/list": 0,
        "/class/0.html": 0,
        "/classic/7.html": 7,
        "/class/007.html": 7,
        "/class/-5.html": -5,
        "/class/+5.html": 5,
        "/class/9.html?x=1": 9,
        "/class/9.html/z": 9,
        "/class": None,
        "/class/": None,
        "/class/62": None,
        "/class/1.2.html": None,
        "/class/9.html?v=1.2": None,
        "/class/99999999999.html": None,
        "/class/١.html": None,
    }
    got = _one(spark, L.course_id, list(cases))
    assert dict(zip(cases, got)) == cases
    assert _one(spark, L.course_id, [None]) == [None]


def test_status_code_cases(spark):
    cases = {"12": 12, "+12": 12, "012": 12, "-3": -3, " 12": None, "12\r": None, "1.5": None,
             "": None, "OK": None, "2147483648": None, "2147483647": 2147483647}
    got = _one(spark, L.status_code, list(cases))
    assert dict(zip(cases, got)) == cases


def test_time_cases(spark):
    good = "2017-10-22 14:46:01"
    assert _one(spark, L.epoch_millis, [good]) == [1508683561000]
    assert _one(spark, L.compact_time, [good]) == ["20171022144601"]
    bad = ["2018-02-30 00:00:00", "2018-2-9 5:30:01", "2025-06-31 10:00:00", "2025-06-01T10:00:00Z",
           "2025-06-01 10:00:60", "2025-06-01 24:00:00", " 2025-06-01 10:00:00", "", None]
    assert _one(spark, L.epoch_millis, bad) == [None] * len(bad)
    assert _one(spark, L.compact_time, bad) == [None] * len(bad)


def test_time_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert _one(spark, L.epoch_millis, ["2017-10-22 14:46:01"]) == [1508683561000]
        assert _one(spark, L.compact_time, ["2017-10-22 14:46:01"]) == ["20171022144601"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_time_in_the_hour_that_clocks_skip(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, L.compact_time, ["2025-03-09 02:30:00"]) == ["20250309023000"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_referer_host_cases(spark):
    cases = {
        "-": "",
        "http://a.com": "",
        "http://a.com/": "",
        "http://a.com?q=1": "",
        "http:///x/y": "",
        "http://a.com/?q=1": "a.com",
        "//a.com/x": "a.com",
        "http://u@A.com:80/x": "u@A.com:80",
        "a.com/x/y": "x",
        "https://suche.example/finde?was=Käse und Brot": "suche.example",
    }
    got = _one(spark, L.referer_host, list(cases))
    assert dict(zip(cases, got)) == cases
    assert _one(spark, L.referer_host, [None]) == [None]


def test_decode_and_trim(spark):
    got = _one(spark, lambda c: strip_controls(utf8_text(c)),
               [b"\t a b\r\n", b"a\xffb", b"\xef\xbb\xbfx\n", b" \t\r\n", b""], "b binary")
    assert got == ["a b", "a�b", "﻿x", "", ""]


# Made-up access-log lines: well-formed clicks, a referral, and rejects.
LOG_LINES = [
    "192.0.2.7\t2024-05-11 21:07:44\t\"GET /course/list HTTP/1.1\"\t302\thttps://find.example/?words=tides",
    "192.0.2.81\t2024-05-11 08:15:30\t\"GET /class/62.html HTTP/1.1\"\t206\t-",
    "198.51.100.9\t2024-05-11 19:40:02\t\"GET /class/62.html HTTP/1.1\"\t200\thttp://look.example/s?q=north sea",
    "10.0.0.1\t2024-05-12 00:00:00\t\"POST /class/007.html HTTP/1.1\"\t200\thttp://example.com/",
    "10.0.0.2\t2024-05-10 23:59:59\t\"GET /class/62.html HTTP/1.1\"\t200\thttp://example.com/x\tMozilla/5.0",
    "10.0.0.3\t2024-05-11 06:00:00\t\"GET /class/62 HTTP/1.1\"\t200\t-",
    "10.0.0.4\t2024-05-11 06:00:00\t\"GET /class/62.html HTTP/1.1\"\t200\t",
    "10.0.0.5\t2024-05-11 06:00:00\t\"GET /course/list HTTP/1.1\"\tOK\t-",
    "10.0.0.6\t2024-5-11 06:00:00\t\"GET /class/1.html HTTP/1.1\"\t200\t-",
    "10.0.0.7\t2024-05-11 06:00:00\t\"GET\"\t200\t-",
    "",
    None,
]


@pytest.fixture()
def log_records(spark):
    rows = [("weblog", 0, i, None if v is None else v.encode()) for i, v in enumerate(LOG_LINES)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")


def test_parse_outcomes(log_records):
    parsed = {r["offset"]: r for r in ops.parse_access_log(log_records).collect()}
    assert parsed[1]["time"] == "20240511081530" and parsed[1]["course_id"] == 62
    assert parsed[1]["status_code"] == 206 and parsed[1]["referer"] == "-"
    assert parsed[0]["error"] is None and parsed[0]["course_id"] == 0
    reasons = {k: r["error"] for k, r in parsed.items() if r["error"]}
    assert reasons == {5: "bad_course_id", 6: "too_few_fields", 7: "bad_status", 8: "bad_time",
                       9: "no_path", 10: "too_few_fields", 11: "null_value"}
    assert all(parsed[k]["ip"] is None for k in reasons)


def test_daily_counts(log_records):
    clicks = ops.course_clicks(ops.parse_access_log(log_records))
    course = {r["row_key"]: r["clicks"] for r in ops.daily_course_counts(clicks).collect()}
    assert course == {"20240510_62": 1, "20240511_62": 2, "20240512_7": 1}
    search = {r["row_key"]: r["clicks"] for r in ops.daily_search_counts(ops.search_referrals(clicks)).collect()}
    assert search == {"20240510_example.com_62": 1, "20240511_look.example_62": 1}


def test_outcome_law(log_records):
    row = ops.outcome_counts(ops.parse_access_log(log_records)).collect()[0]
    assert row["records"] == row["clicks"] + row["not_course"] + row["rejected"] == 12
    assert (row["clicks"], row["not_course"], row["rejected"]) == (4, 1, 7)


def test_blocklist_cases(spark):
    lines = ["20240307,mira", "20240307,tove", "20240307,odd", "20240307,odd", "20240307,MIRA",
             "20240307, mira", "20240307,mira,x", "nocomma", "20240307,", "", "20240307,mira\r"]
    visits = spark.createDataFrame([(v,) for v in lines], "value string")
    names = V.blocked_names(spark.createDataFrame([("mira",), ("tove",), ("mira",)], "name string"))
    keyed = V.key_visits(visits)
    kept = sorted(r["value"] for r in V.drop_blocked(keyed, names).collect())
    assert kept == sorted(["20240307,odd", "20240307,odd", "20240307,MIRA", "20240307, mira", "20240307,mira\r"])
    bad = sorted(r["value"] for r in V.malformed(keyed).collect())
    assert bad == ["", "20240307,", "nocomma"]
    flagged = V.flag_blocked(keyed, names)
    assert flagged.count() == 8
    counts = {(r["day"], r["name"]): r["visits"] for r in V.blocked_visit_counts(flagged).collect()}
    assert counts == {("20240307", "mira"): 2, ("20240307", "tove"): 1}


def test_sliding_window_counts(spark):
    base = dt.datetime(1970, 1, 1)
    rows = [(base + dt.timedelta(seconds=s), w) for s, w in [(1, "a"), (12, "a"), (25, "b"), (31, "a")]]
    df = spark.createDataFrame(rows, "ts timestamp, value string")
    got = {
        (int((r["window_end"] - base).total_seconds()), r["word"]): r["total"]
        for r in words_per_sliding_window(df, "ts", 30, 10).collect()
    }
    want = {(10, "a"): 1, (20, "a"): 2, (30, "a"): 2, (40, "a"): 2, (50, "a"): 1, (60, "a"): 1,
            (30, "b"): 1, (40, "b"): 1, (50, "b"): 1}
    assert got == want


def test_top_k_breaks_ties_by_code_point(spark):
    rows = [("b", 3), ("a", 3), ("é", 5), ("Z", 3), ("c", 1)]
    df = spark.createDataFrame([(1, w, n) for w, n in rows], "g int, word string, total bigint")
    got = [(r["rank"], r["word"]) for r in top_k(df, ["g"], 3).orderBy("rank").collect()]
    assert got == [(1, "é"), (2, "Z"), (3, "a")]


def test_job_root_is_the_session_checkpoint_folder(spark):
    from streamtally.streaming.storage import job_root, new_job_dir

    root = job_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_job_dir(spark, "x"), new_job_dir(spark, "x")
    assert a != b and a.startswith(root + "/x/run-")


def test_read_parquet_or_empty_on_missing_path(spark, scratch):
    import os

    from streamtally.streaming.storage import read_parquet_or_empty

    df = read_parquet_or_empty(spark, os.path.join(scratch, "nothing"), "a STRING, n BIGINT")
    assert df.count() == 0 and df.columns == ["a", "n"]


def test_command_line_runs_a_job(spark, tiny, scratch, capsys):
    import os

    from streamtally import cli

    assert cli.main(["list"]) == 0
    assert "daily_course_clicks" in capsys.readouterr().out
    out = os.path.join(scratch, "daily")
    assert cli.main(["run", "daily_course_clicks", tiny, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", tiny])


def test_visitor_estimates_exact_when_small_and_close_when_large(spark):
    from pyspark.sql import functions as F

    # Made-up clicks: one course with 60,000 distinct clients, one with 37.
    big = spark.range(60_000).select(
        F.lit("20250601000000").alias("time"), F.lit(1).alias("course_id"),
        F.concat(F.lit("10."), F.col("id").cast("string")).alias("ip"),
    )
    small = spark.range(370).select(
        F.lit("20250601000000").alias("time"), F.lit(2).alias("course_id"),
        F.concat(F.lit("172.16."), (F.col("id") % 37).cast("string")).alias("ip"),
    )
    got = {r["course_id"]: r["visitors"] for r in ops.daily_course_visitors(big.unionByName(small)).collect()}
    assert got[2] == 37
    assert abs(got[1] - 60_000) <= 0.05 * 60_000


def test_command_line_live_directory_job(spark, scratch, capsys):
    import os
    import time

    from streamtally import cli
    from streamtally.streaming.jobs import interval_word_counts

    incoming, job = os.path.join(scratch, "incoming"), os.path.join(scratch, "job")
    os.makedirs(incoming)
    args = cli.parser().parse_args(["file-word-count", "--dir", incoming, "--job-dir", job])
    q = cli.start(spark, args)
    try:
        time.sleep(1.1)
        with open(os.path.join(incoming, "a.txt"), "w") as f:
            f.write("x y x\n")
        q.processAllAvailable()
    finally:
        q.stop()
    capsys.readouterr()
    got = {r["word"]: r["total"] for r in interval_word_counts(spark, f"{job}/counts").collect()}
    assert got == {"x": 2, "y": 1}
