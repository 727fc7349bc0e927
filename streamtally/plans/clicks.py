"""Batch jobs of the click workload over a folder of landed tables.

Each public function takes ``(spark, folder)`` and returns a DataFrame.  They
read the landed broker table ``log_messages`` (topics ``weblog`` and
``weblog_backfill``), count every repeated record once, and apply the
operators of :mod:`streamtally.operators.clicks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.logline import (
    counter_key,
    compact_time,
    course_id,
    day_key,
    epoch_millis,
    log_fields,
    referer_host,
    request_path,
    search_phrase,
    status_code,
)
from streamtally.functions.text import utf8_text
from streamtally.operators import clicks as ops
from streamtally.operators.evaluation import compute_once
from streamtally.operators.words import top_k
from streamtally.sources.tables import RECORD_KEY, WEBLOG_TOPICS, read_messages


def weblog_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records of the access-log topics (copies not yet removed)."""
    return read_messages(spark, folder, WEBLOG_TOPICS)


def _weblog_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Record key plus the decoded line's tab-separated ``fields``."""
    lines = weblog_records(spark, folder).select(*RECORD_KEY, utf8_text("value").alias("line"))
    return lines.select(*RECORD_KEY, log_fields("line").alias("fields"))


def _per_record(df: DataFrame) -> DataFrame:
    """One row per record.

    Copies of a record are identical rows, so they stay identical after any
    projection and a plain ``distinct`` removes them.  It runs as a hash
    aggregate on the projected columns (partial on the map side); the
    ``dropDuplicates`` form would need a sort-based ``first`` per column.
    """
    return df.distinct()


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of every access-log line and their number."""
    f = _weblog_fields(spark, folder)
    return _per_record(
        f.select(
            *RECORD_KEY,
            "fields",
            F.when(F.col("fields").isNotNull(), F.size("fields")).cast("int").alias("n_fields"),
        )
    )


def request_path_of_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Request path (second token of the request field) of every line."""
    f = _weblog_fields(spark, folder)
    return _per_record(f.select(*RECORD_KEY, request_path(F.get("fields", 2)).alias("path")))


def course_id_of_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Course id derived from every line's request path."""
    f = _weblog_fields(spark, folder)
    paths = f.select(*RECORD_KEY, request_path(F.get("fields", 2)).alias("path"))
    return _per_record(compute_once(paths).select(*RECORD_KEY, course_id("path").alias("course_id")))


def status_code_of_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parsed status code of every line."""
    f = _weblog_fields(spark, folder)
    return _per_record(f.select(*RECORD_KEY, status_code(F.get("fields", 3)).alias("status_code")))


def epoch_millis_of_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log time of every line as epoch milliseconds (UTC)."""
    f = _weblog_fields(spark, folder)
    return _per_record(f.select(*RECORD_KEY, epoch_millis(F.get("fields", 1)).alias("millis")))


def compact_time_of_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log time of every line as ``yyyyMMddHHmmss``."""
    f = _weblog_fields(spark, folder)
    return _per_record(f.select(*RECORD_KEY, compact_time(F.get("fields", 1)).alias("compact")))


def day_of_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``yyyyMMdd`` log day of every line."""
    f = _weblog_fields(spark, folder)
    return _per_record(
        f.select(*RECORD_KEY, day_key(compact_time(F.get("fields", 1))).alias("day"))
    )


def referer_host_of_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Referring host of every line ('' when there is none)."""
    f = _weblog_fields(spark, folder)
    return _per_record(f.select(*RECORD_KEY, referer_host(F.get("fields", 4)).alias("host")))


def parsed_records(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Parsed access-log records, one row per record."""
    return _per_record(ops.parse_access_log(weblog_records(spark, folder), keep=keep))


def clean_click_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed click rows of every record; malformed lines carry an error."""
    parsed = ops.parse_access_log(weblog_records(spark, folder))
    return _per_record(parsed.select(*RECORD_KEY, *ops.CLICK_COLUMNS, "error"))


def malformed_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot be parsed, with the first failing check."""
    parsed = ops.parse_access_log(weblog_records(spark, folder))
    return _per_record(ops.quarantine(parsed))


def _clicks(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Click rows (well formed, course not 0); filtered before de-duplication."""
    return ops.course_clicks(ops.parse_access_log(weblog_records(spark, folder), keep=keep))


def filter_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed click rows with a course id other than 0."""
    return _per_record(_clicks(spark, folder).select(*RECORD_KEY, *ops.CLICK_COLUMNS))


def filter_search_referrals(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks with a non-empty referring host: host, course and time."""
    refs = ops.search_referrals(_clicks(spark, folder))
    return _per_record(refs.select(*RECORD_KEY, "host", "course_id", "time"))


def distinct_clicks(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """One row per click record, projected to ``cols`` before de-duplication.

    ``cols`` may name ``host``; it is derived before the projection so that
    the long referer need not cross the shuffle.
    """
    clicks = _clicks(spark, folder)
    if "host" in cols:
        clicks = ops.with_host(clicks)
    return _per_record(clicks.select(*RECORD_KEY, *cols))


def distinct_referrals(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """One row per click record with a host, projected to ``cols``."""
    refs = ops.search_referrals(_clicks(spark, folder))
    return _per_record(refs.select(*RECORD_KEY, *cols))


def daily_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per (day, course) over the whole message table."""
    return ops.daily_course_counts(distinct_clicks(spark, folder, "time", "course_id"))


def daily_search_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per (day, referring host, course) over the whole table."""
    return ops.daily_search_counts(distinct_referrals(spark, folder, "time", "host", "course_id"))


def search_host_daily_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per (day, referring host) across all courses."""
    return ops.host_daily_counts(distinct_referrals(spark, folder, "time", "host"))


def counter_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Both counter keys of every click."""
    clicks = distinct_clicks(spark, folder, "time", "course_id", "host")
    return ops.counter_keys(clicks)


def click_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: records = clicks + non-course lines + rejected lines."""
    parsed = ops.parse_access_log(weblog_records(spark, folder))
    return ops.outcome_counts(_per_record(parsed.select(*RECORD_KEY, "course_id", "error")))


def late_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per log day: clicks, clicks that arrived on a later date, largest lag."""
    keep = [*RECORD_KEY, "timestamp"]
    clicks = _per_record(_clicks(spark, folder, keep=keep).select(*keep, "time", "millis"))
    return ops.late_click_summary(clicks)


def course_clicks_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per course in epoch-aligned one-minute intervals of log time."""
    clicks = distinct_clicks(spark, folder, "millis", "course_id")
    return ops.windowed_course_counts(clicks, 60).select(
        F.col("window_start").alias("minute_start"), "course_id", "clicks"
    )


def clicked_keys(spark: SparkSession, folder: str, *parts: str) -> DataFrame:
    """Distinct counter keys (``row_key``) of the clicks: the log day and
    ``parts``, of which ``host`` leaves out clicks without a referring host.
    Copies of a record need no removal here, as they have the same key."""
    clicks = _clicks(spark, folder)
    if "host" in parts:
        clicks = ops.search_referrals(clicks)
    keys = ops.with_day(clicks).select("day", *parts).distinct()
    return keys.select(counter_key("day", *parts).alias("row_key"))


def approx_daily_course_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct client IPs per (day, course).  Copies of a record
    cannot change a distinct count, so they are not removed first."""
    return ops.daily_course_visitors(_clicks(spark, folder).select("time", "course_id", "ip"))


def quarantine_reason_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected access-log records per arrival day, topic and reason."""
    keep = [*RECORD_KEY, "timestamp"]
    rejected = ops.quarantine(ops.parse_access_log(weblog_records(spark, folder), keep=keep), keep)
    return ops.rejects_per_day(_per_record(rejected.select(*keep, "reason")))


def top_courses_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most clicked courses of every log day, ranked (ties by id)."""
    daily = daily_course_clicks(spark, folder).select("day", "course_id", "clicks")
    return top_k(daily, ["day"], k, total="clicks", word="course_id")


def referral_share_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Per (day, course, referring host): clicks and share of the course's day."""
    clicks = distinct_clicks(spark, folder, "time", "course_id", "host")
    return ops.referral_shares(ops.daily_host_course_counts(clicks))


def course_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per log day, course and status code, to watch error rates per
    course (any status counts as a click)."""
    clicks = distinct_clicks(spark, folder, "time", "course_id", "status_code")
    return (
        ops.with_day(clicks)
        .groupBy("day", "course_id", "status_code")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def search_phrase_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per course and search phrase, for those whose referer holds one."""
    refs = ops.search_referrals(_clicks(spark, folder))
    phrased = compute_once(refs.select(*RECORD_KEY, "course_id", search_phrase("referer").alias("phrase")))
    phrased = _per_record(phrased.where(F.col("phrase") != ""))
    return phrased.groupBy("course_id", "phrase").agg(F.count(F.lit(1)).alias("clicks"))
