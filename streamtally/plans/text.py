"""Batch jobs over landed text lines, agent events and chat messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import strip_controls, utf8_text
from streamtally.operators import words as W
from streamtally.operators.messages import one_per_record
from streamtally.operators.sketches import frequent_items
from streamtally.sources.tables import read_messages, read_table

# Frequent chat words: every word with at least this share of all tokens...
TOP_WORD_SUPPORT = 0.001
# ...is reported, with counts at most this share of all tokens too low.
TOP_WORD_ERROR = 0.0005


def explode_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every text line, with its position."""
    lines = read_table(spark, folder, "text_lines")
    return W.explode_words(lines, "value", ["arrived_at", "origin"])


def tumbling_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per epoch-aligned minute of arrival time (all origins)."""
    lines = read_table(spark, folder, "text_lines")
    return W.words_per_interval(lines, "arrived_at", 60, name="window_start")


def decode_event_body(spark: SparkSession, folder: str) -> DataFrame:
    """Agent event bodies as trimmed text (repeated events stay repeated)."""
    events = read_table(spark, folder, "agent_events")
    return events.select("landed_at", strip_controls(utf8_text("body")).alias("text"))


def chat_tokens(spark: SparkSession, folder: str, column: str = "value") -> DataFrame:
    """Tokens of chat records (each record once), from ``value`` or ``key``."""
    recs = read_messages(spark, folder, ["chat"]).select(
        "topic", "partition", "offset", utf8_text(column).alias("text")
    )
    return W.words(one_per_record(recs), "text")


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent chat words with bounded error, from per-task summaries."""
    return frequent_items(
        chat_tokens(spark, folder), "word", TOP_WORD_SUPPORT, TOP_WORD_ERROR, "est_count"
    )
