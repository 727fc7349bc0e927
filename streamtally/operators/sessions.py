"""Visits of clients to the site, and the courses clicked in them.

A visit goes on while a client's requests are at most 30 minutes apart.  Two
requests in the same epoch-aligned half hour are always closer than that, so
requests are first summed per client and half hour, partly before the shuffle.
Only these sums are ordered by client: their number grows with the time a
client is seen, not with its requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MILLIS = 30 * 60 * 1000  # a longer pause ends a visit


def half_hours(requests: DataFrame) -> DataFrame:
    """Sums per client and half hour, with the session each belongs to.

    ``requests`` holds one row per request: the record key, ``ip``, ``millis``,
    ``course_id`` (0: no course) and ``host``.
    """
    clicked = F.col("course_id") != 0
    sums = requests.groupBy("ip", F.floor(F.col("millis") / GAP_MILLIS).alias("slot")).agg(
        F.min(F.struct("millis", "topic", "partition", "offset", "host")).alias("first"),
        F.max("millis").alias("last"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(clicked).alias("clicks"),
        F.collect_set(F.when(clicked, F.col("course_id"))).alias("courses"),
    )
    client = Window.partitionBy("ip").orderBy("slot")
    pause = F.col("first.millis") - F.lag("last").over(client)
    starts = F.when(pause.isNull() | (pause > GAP_MILLIS), F.col("first.millis"))
    return sums.withColumn("starts", starts).withColumn("session", F.max("starts").over(client)).drop("starts")


def client_sessions(requests: DataFrame) -> DataFrame:
    """One row per session: its length, requests, clicks, number of courses
    and the host that its first request came from (``''``: none)."""
    rows = half_hours(requests).select("*", F.posexplode_outer("courses").alias("nth", "course"))
    once = F.coalesce("nth", F.lit(0)) == 0  # each half hour's sums count once
    return rows.groupBy("ip", "session").agg(
        F.timestamp_millis(F.max("last")).alias("session_end"),
        F.sum(F.when(once, F.col("requests"))).alias("requests"),
        F.sum(F.when(once, F.col("clicks"))).alias("clicks"),
        F.count_distinct("course").alias("courses"),
        F.min("first").getField("host").alias("entry_host"),
    ).select(
        "ip", F.timestamp_millis("session").alias("session_start"), "session_end",
        "requests", "clicks", "courses", "entry_host",
    )


def courses_clicked_together(requests: DataFrame, k: int = 10) -> DataFrame:
    """For each course the ``k`` courses most similar by shared sessions.

    Similarity is the number of sessions with both courses, divided by those
    with at least one.  Sessions with the same courses are paired once, so the
    pairs depend on the catalogue and on how differently people click.
    """
    held = half_hours(requests).select("ip", "session", F.explode("courses").alias("course"))
    baskets = held.groupBy("ip", "session").agg(F.array_sort(F.collect_set("course")).alias("courses"))
    baskets = baskets.groupBy("courses").agg(F.count(F.lit(1)).alias("n"))
    # A course paired with itself gives the number of sessions that hold it.
    pairs = (
        baskets.select("courses", "n", F.explode("courses").alias("course_id"))
        .select("n", "course_id", F.explode("courses").alias("related_course_id"))
        .groupBy("course_id", "related_course_id")
        .agg(F.sum("n").alias("shared_sessions"))
    )
    itself = F.col("course_id") == F.col("related_course_id")
    sizes = pairs.where(itself).select(F.col("course_id").alias("course"), F.col("shared_sessions").alias("sessions"))
    own, other = sizes.toDF("course_id", "own"), sizes.toDF("related_course_id", "other")
    either = F.col("own") + F.col("other") - F.col("shared_sessions")
    best = Window.partitionBy("course_id").orderBy(
        F.desc("similarity"), F.desc("shared_sessions"), F.asc("related_course_id")
    )
    return (
        pairs.where(~itself).join(own, "course_id").join(other, "related_course_id")
        .withColumn("similarity", F.col("shared_sessions") / either)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("course_id", "rank", "related_course_id", "shared_sessions", "similarity")
    )


def returning_clients(visits: DataFrame) -> DataFrame:
    """How many clients come back, by the day they were first seen.

    ``visits`` has ``ip`` and ``day`` (``yyyyMMdd``), in any number of rows.
    Returns ``cohort_day``, ``days_later`` (0 for that day itself), the cohort's
    ``clients`` seen then, all its ``cohort_clients`` and their ``share``; days on
    which none came give no row.  A client is reduced to its different days
    before the shuffle, however often it visits.
    """
    clients = visits.groupBy("ip").agg(F.collect_set("day").alias("days"))
    seen = clients.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    seen = seen.groupBy("cohort_day", "day").agg(F.count("*").alias("clients"))
    date = lambda day: F.to_date(day, "yyyyMMdd")
    cohort = F.max("clients").over(Window.partitionBy("cohort_day"))  # all are seen on the first day
    return seen.select(
        "cohort_day",
        F.date_diff(date("day"), date("cohort_day")).alias("days_later"),
        "clients",
        cohort.alias("cohort_clients"),
        (F.col("clients") / cohort).alias("share"),
    )
