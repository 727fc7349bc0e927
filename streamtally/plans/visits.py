"""Batch jobs over visit lines and the blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import visits as V
from streamtally.sources.tables import read_table


def blocklist_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listed names flagged as blocked."""
    return V.blocked_names(read_table(spark, folder, "blocklist"))


def key_visits_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit line keyed by its second field; malformed lines flagged."""
    keyed = V.key_visits(read_table(spark, folder, "visit_lines"))
    return keyed.select("arrived_at", "value", "key", "error")


def _flagged(spark: SparkSession, folder: str) -> DataFrame:
    keyed = V.key_visits(read_table(spark, folder, "visit_lines"))
    names = V.blocked_names(read_table(spark, folder, "blocklist"))
    return V.flag_blocked(keyed, names)


def blocklist_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed visit lines with a ``blocked`` flag."""
    return _flagged(spark, folder).select("arrived_at", "value", "key", "blocked")


def blocked_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Blocked visits per (day field, name)."""
    return V.blocked_visit_counts(_flagged(spark, folder))
