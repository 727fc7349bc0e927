"""Visit lines and the blocklist: keying, flagging and filtering.

A visit line is ``day,name``.  Its key is the second comma-separated field
exactly as written; a line without one is malformed.  Names match exactly
(case, spaces and ``\\r`` matter).  Malformed lines are separated *before* any
join: a NULL key would pass an anti join and reach the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import split_keep_leading
from streamtally.operators.evaluation import compute_once

MALFORMED_VISIT = "no_second_field"


def blocked_names(blocklist: DataFrame, name_col: str = "name") -> DataFrame:
    """Distinct listed names, each flagged ``blocked = true``."""
    return (
        blocklist.select(F.col(name_col).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
        .withColumn("blocked", F.lit(True))
    )


def key_visits(visits: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``day`` (field 1), ``key`` (field 2) and ``error`` to each line."""
    fields = split_keep_leading(value_col, ",")
    keyed = compute_once(visits.select("*", fields.alias("_fields")))
    key = F.get("_fields", 1)
    return keyed.select(
        *visits.columns,
        F.get("_fields", 0).alias("day"),
        key.alias("key"),
        F.when(key.isNull(), F.lit(MALFORMED_VISIT)).alias("error"),
    )


def well_formed(keyed: DataFrame) -> DataFrame:
    return keyed.where(F.col("error").isNull())


def malformed(keyed: DataFrame) -> DataFrame:
    return keyed.where(F.col("error").isNotNull())


def flag_blocked(keyed: DataFrame, names: DataFrame) -> DataFrame:
    """Left join of well-formed lines to the distinct names: ``blocked`` flag."""
    n = names.select(F.col("name").alias("_name"), "blocked")
    return (
        well_formed(keyed)
        .join(n, F.col("key") == F.col("_name"), "left")
        .withColumn("blocked", F.coalesce(F.col("blocked"), F.lit(False)))
        .drop("_name")
    )


def drop_blocked(keyed: DataFrame, names: DataFrame) -> DataFrame:
    """Well-formed lines whose key is not listed; repeats survive."""
    n = names.select(F.col("name").alias("_name"))
    return well_formed(keyed).join(n, F.col("key") == F.col("_name"), "left_anti")


def blocked_visit_counts(flagged: DataFrame) -> DataFrame:
    """Blocked visits per (day field, name); repeated lines count each time."""
    return (
        flagged.where(F.col("blocked"))
        .groupBy("day", F.col("key").alias("name"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
