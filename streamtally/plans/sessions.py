"""Jobs on client sessions over the landed access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import clicks as ops
from streamtally.operators.sessions import client_sessions, courses_clicked_together, returning_clients
from streamtally.plans.clicks import weblog_records
from streamtally.sources.tables import RECORD_KEY


def page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed request once, with its client, time, course and host."""
    parsed = ops.parse_access_log(weblog_records(spark, folder), on_malformed="drop")
    return ops.with_host(parsed).select(*RECORD_KEY, "ip", "millis", "course_id", "host").distinct()


def click_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The sessions of every client: how long they stay, what they click and
    which host sent them."""
    return client_sessions(page_requests(spark, folder))


def related_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Ten courses to recommend beside each course: those clicked in the same sessions."""
    return courses_clicked_together(page_requests(spark, folder))


def client_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the clients first seen on each log day, how many are seen again on each later one."""
    parsed = ops.parse_access_log(weblog_records(spark, folder), on_malformed="drop")
    return returning_clients(ops.with_day(parsed.select("ip", "time")).select("ip", "day"))
