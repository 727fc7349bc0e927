"""Clickstream operators: access-log records in, typed clicks and counts out.

Every function takes and returns DataFrames and works the same on a batch
table and on a streaming DataFrame (inside ``foreachBatch`` where a batch-only
operation is needed).  Parsing is a chain of projections whose expensive
pieces (decoding, splitting) are computed once per row and reused.

Records may be delivered more than once; copies are identical rows.  Because
a copy parses to the same values, de-duplication is applied *after*
projecting to the few columns a result needs, which keeps the shuffle that
de-duplication costs as narrow as possible.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.logline import (
    counter_key,
    course_id,
    day_key,
    log_fields,
    log_time_ntz,
    ntz_compact,
    ntz_epoch_millis,
    referer_host,
    request_path,
    status_code,
)
from streamtally.functions.text import utf8_text
from streamtally.operators.evaluation import compute_once, evaluate_once
from streamtally.operators.windows import pane_start, windows_of_panes
from streamtally.sources.tables import RECORD_KEY

# Reasons a line is rejected, in the order they are checked.
REJECT_REASONS = (
    "null_value",
    "too_few_fields",
    "bad_time",
    "no_path",
    "bad_course_id",
    "bad_status",
)

CLICK_COLUMNS = ["ip", "time", "course_id", "status_code", "referer"]


def parse_access_log(
    records: DataFrame,
    *,
    keep: list[str] | None = None,
    on_malformed: str = "keep",
) -> DataFrame:
    """Parse the ``value`` of access-log records into typed click columns.

    Output: the ``keep`` columns (default: the record key), ``line`` (the
    decoded text), ``ip``, ``time`` (``yyyyMMddHHmmss``), ``course_id``,
    ``status_code``, ``referer``, ``millis`` (log time, epoch ms, UTC) and
    ``error``.  A malformed line has every parsed column NULL and ``error`` set
    to the first failing check of :data:`REJECT_REASONS`.

    ``on_malformed``: ``'keep'`` returns malformed rows with their error,
    ``'drop'`` removes them, ``'fail'`` raises on the first one.
    """
    if on_malformed not in ("keep", "drop", "fail"):
        raise ValueError(f"on_malformed must be keep, drop or fail, not {on_malformed!r}")
    out = records
    for projection in _parse_projections(tuple(RECORD_KEY if keep is None else keep)):
        out = out.select(*projection)
    ok = F.col("error").isNull()
    if on_malformed == "drop":
        out = out.where(ok)
    elif on_malformed == "fail":
        out = out.withColumn(
            "error",
            F.when(
                F.col("error").isNotNull(),
                F.raise_error(F.concat(F.lit("malformed access-log line: "), F.col("error"))),
            ).cast("string"),
        )
    return out


@functools.lru_cache(maxsize=64)
def _parse_projections(keep: tuple[str, ...]) -> tuple[tuple[Column, ...], ...]:
    """The chain of projections behind :func:`parse_access_log`.

    Each projection computes the next layer from columns the previous one
    materialized, so every piece (decoding, splitting, parsing) is evaluated
    once per row.  Column expressions are immutable descriptions, so the
    chain is built once per set of kept columns and reused: building it
    costs a few thousand calls into the JVM.
    """
    kc = [F.col(c) for c in keep]
    decoded = (*kc, utf8_text("value").alias("line"))
    split = (*kc, F.col("line"), log_fields("line").alias("fields"))
    fields = (
        *kc,
        F.col("line"),
        F.size("fields").alias("n_fields"),
        F.get("fields", 0).alias("ip_text"),
        F.get("fields", 1).alias("time_text"),
        F.get("fields", 2).alias("request"),
        F.get("fields", 3).alias("status_text"),
        F.get("fields", 4).alias("referer_text"),
    )
    pathed = (
        *kc,
        *[F.col(c) for c in ("line", "n_fields", "ip_text", "referer_text", "status_text")],
        request_path("request").alias("path"),
        log_time_ntz("time_text").alias("ts_ntz"),
    )
    carried = ("line", "n_fields", "ip_text", "referer_text", "path")
    typed = (
        *kc,
        *[F.col(c) for c in carried],
        ntz_compact("ts_ntz").alias("compact"),
        ntz_epoch_millis("ts_ntz").alias("millis_raw"),
        course_id("path").alias("course_raw"),
        status_code("status_text").alias("status_raw"),
    )
    error = (
        F.when(F.col("line").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("n_fields") < 5, F.lit(REJECT_REASONS[1]))
        .when(F.col("compact").isNull(), F.lit(REJECT_REASONS[2]))
        .when(F.col("path").isNull(), F.lit(REJECT_REASONS[3]))
        .when(F.col("course_raw").isNull(), F.lit(REJECT_REASONS[4]))
        .when(F.col("status_raw").isNull(), F.lit(REJECT_REASONS[5]))
    )
    checked_names = (*keep, *carried, "compact", "millis_raw", "course_raw", "status_raw")
    checked = (*[F.col(c) for c in checked_names], error.alias("error"))
    boundary = (evaluate_once((*checked_names, "error")),)
    ok = F.col("error").isNull()
    final = (
        *kc,
        F.col("line"),
        F.when(ok, F.col("ip_text")).alias("ip"),
        F.when(ok, F.col("compact")).alias("time"),
        F.when(ok, F.col("course_raw")).alias("course_id"),
        F.when(ok, F.col("status_raw")).alias("status_code"),
        F.when(ok, F.col("referer_text")).alias("referer"),
        F.when(ok, F.col("millis_raw")).alias("millis"),
        F.col("error"),
    )
    return (decoded, split, fields, pathed, typed, checked, boundary, final)


def quarantine(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Malformed lines with the reason they were rejected."""
    keep = list(RECORD_KEY if keep is None else keep)
    return parsed.where(F.col("error").isNotNull()).select(
        *keep, "line", F.col("error").alias("reason")
    )


def course_clicks(parsed: DataFrame) -> DataFrame:
    """Well-formed rows whose course id is not 0 (any status counts)."""
    return parsed.where(F.col("error").isNull() & (F.col("course_id") != 0))


def with_host(clicks: DataFrame) -> DataFrame:
    """Adds the referring ``host`` of each click (evaluated once per row)."""
    if "host" in clicks.columns:
        return clicks
    return compute_once(clicks.withColumn("host", referer_host("referer")))


def search_referrals(clicks: DataFrame) -> DataFrame:
    """Clicks with a non-empty referring host (any host counts)."""
    return with_host(clicks).where(F.col("host") != F.lit(""))


def with_day(df: DataFrame) -> DataFrame:
    """Adds the ``day`` (``yyyyMMdd``) of the log line."""
    return df.withColumn("day", day_key("time"))


def daily_course_counts(clicks: DataFrame, count_col: str = "clicks") -> DataFrame:
    """Clicks per (day, course) with the ``day_course`` counter key.

    ``clicks`` must already hold one row per record.  The aggregate is
    partial on the map side, so a hot course never lands whole in one task.
    """
    return (
        with_day(clicks)
        .groupBy("day", "course_id")
        .agg(F.count(F.lit(1)).alias(count_col))
        .select("day", "course_id", counter_key("day", "course_id").alias("row_key"), count_col)
    )


def daily_search_counts(referrals: DataFrame, count_col: str = "clicks") -> DataFrame:
    """Clicks per (day, host, course) with the ``day_host_course`` key."""
    return (
        with_day(referrals)
        .groupBy("day", "host", "course_id")
        .agg(F.count(F.lit(1)).alias(count_col))
        .select(
            "day",
            "host",
            "course_id",
            counter_key("day", "host", "course_id").alias("row_key"),
            count_col,
        )
    )


def daily_host_course_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, host, course), host '' included.

    Both counters derive from this one small aggregate
    (:func:`course_counts_of` and :func:`search_counts_of`), so a job that
    needs both de-duplicates and aggregates the clicks once.
    """
    return (
        with_host(with_day(clicks))
        .groupBy("day", "host", "course_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def course_counts_of(fine: DataFrame) -> DataFrame:
    """``day_course`` counts from :func:`daily_host_course_counts`."""
    return (
        fine.groupBy("day", "course_id")
        .agg(F.sum("clicks").cast("bigint").alias("clicks"))
        .select("day", "course_id", counter_key("day", "course_id").alias("row_key"), "clicks")
    )


def search_counts_of(fine: DataFrame) -> DataFrame:
    """``day_host_course`` counts (non-empty hosts) from the same aggregate."""
    return fine.where(F.col("host") != F.lit("")).select(
        "day", "host", "course_id",
        counter_key("day", "host", "course_id").alias("row_key"), "clicks",
    )


def host_daily_counts(referrals: DataFrame) -> DataFrame:
    """Clicks per (day, referring host) across all courses."""
    return with_day(referrals).groupBy("day", "host").agg(F.count(F.lit(1)).alias("clicks"))


def counter_keys(clicks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Both counter keys of every click; ``search_key`` NULL without a host."""
    keep = list(RECORD_KEY if keep is None else keep)
    d = with_host(with_day(clicks))
    return d.select(
        *keep,
        counter_key("day", "course_id").alias("course_key"),
        F.when(F.col("host") != F.lit(""), counter_key("day", "host", "course_id")).alias(
            "search_key"
        ),
    )


def outcome_counts(parsed: DataFrame) -> DataFrame:
    """Per topic: records, clicks, non-course lines and rejected lines.

    ``parsed`` must hold one row per record.  records = clicks + not_course
    + rejected holds by construction.
    """
    ok = F.col("error").isNull()
    return parsed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(ok & (F.col("course_id") != 0)).alias("clicks"),
        F.count_if(ok & (F.col("course_id") == 0)).alias("not_course"),
        F.count_if(~ok).alias("rejected"),
    )


def log_timestamp(millis: Column | str = "millis") -> Column:
    """The log time as a TIMESTAMP instant (UTC wall clock)."""
    m = F.col(millis) if isinstance(millis, str) else millis
    return F.timestamp_millis(m)


def late_click_summary(clicks: DataFrame, arrival_col: str = "timestamp") -> DataFrame:
    """Per log day: clicks, clicks arriving on a later UTC date, largest lag.

    lag = arrival minus log time in whole seconds, rounded down.
    """
    arrival_micros = F.unix_micros(F.col(arrival_col))
    log_micros = F.col("millis") * 1000
    lag = F.floor((arrival_micros - log_micros) / F.lit(1_000_000)).cast("bigint")
    arrival_day = F.floor(arrival_micros / F.lit(86_400_000_000)).cast("bigint")
    log_day = F.floor(F.col("millis") / F.lit(86_400_000)).cast("bigint")
    return (
        with_day(clicks)
        .select("day", lag.alias("lag"), (arrival_day > log_day).alias("late"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count_if("late").alias("late_clicks"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def windowed_course_counts(clicks: DataFrame, length: int, slide: int | None = None) -> DataFrame:
    """Clicks per course and window of ``length`` seconds of log time, one every
    ``slide`` seconds (back to back by default); epoch-aligned, half-open."""
    slide = slide or length
    panes = clicks.select(pane_start(log_timestamp("millis"), slide).alias("pane"), "course_id")
    panes = panes.groupBy("pane", "course_id").agg(F.count(F.lit(1)).alias("clicks"))
    if slide == length:
        end = F.timestamp_seconds(F.unix_seconds("pane") + length)
        return panes.select(F.col("pane").alias("window_start"), end.alias("window_end"), "course_id", "clicks")
    return windows_of_panes(panes, ["course_id"], "clicks", length, slide)


def daily_course_visitors(clicks: DataFrame, lg_nom_entries: int = 13) -> DataFrame:
    """Estimated distinct client IPs per (day, course).

    Uses a mergeable theta sketch, built partially on the map side and
    merged after the shuffle, so memory per group is bounded and a hot
    course or client does not concentrate work.  Below ``2 ** lg_nom_entries``
    distinct values the sketch keeps every 64-bit hash and the count is
    exact; above it the relative standard error is about
    ``1 / sqrt(2 ** lg_nom_entries)`` (1.1% by default).
    """
    return (
        with_day(clicks)
        .groupBy("day", "course_id")
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("ip", lg_nom_entries)).cast("bigint").alias("visitors"))
    )


def rejects_per_day(rejected: DataFrame, arrival_col: str = "timestamp") -> DataFrame:
    """Rejected lines per UTC arrival day, topic and reason.

    The arrival day is used because a rejected line may have no valid log
    time.  A rising count for one reason signals an upstream format change.
    """
    epoch_day = F.floor(F.unix_micros(F.col(arrival_col)) / F.lit(86_400_000_000)).cast("int")
    return rejected.groupBy(
        F.date_format(F.date_from_unix_date(epoch_day), "yyyyMMdd").alias("day"),
        "topic",
        "reason",
    ).agg(F.count(F.lit(1)).alias("lines"))


def referral_shares(fine: DataFrame) -> DataFrame:
    """Each referring host's clicks and share of its (day, course) clicks.

    ``fine`` is :func:`daily_host_course_counts`, which is small; course totals
    are a window over it, so the log is read once.
    """
    course = Window.partitionBy("day", "course_id")
    return (
        fine.withColumn("course_clicks", F.sum("clicks").over(course))
        .where(F.col("host") != F.lit(""))
        .select(
            "day",
            "course_id",
            "host",
            F.col("clicks").cast("bigint").alias("clicks"),
            (F.col("clicks") / F.col("course_clicks")).alias("share"),
        )
    )
