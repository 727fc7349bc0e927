"""Word counting: tokens, per-interval counts, windows and per-group top-k.

Tokens follow :func:`streamtally.functions.text.word_tokens`: split on the
single space, leading and inner empty tokens kept, trailing ones dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.text import word_tokens
from streamtally.operators.windows import pane_start, windows_of_panes


def explode_words(df: DataFrame, text_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``.

    Lines without tokens (NULL, or only spaces) give no rows.
    """
    return df.select(
        *keep, F.posexplode(word_tokens(text_col)).alias("pos", "word")
    ).withColumn("pos", F.col("pos").cast("int"))


def words(df: DataFrame, text_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token with the ``keep`` columns (no position)."""
    return df.select(*keep, F.explode(word_tokens(text_col)).alias("word"))


def words_per_line(df: DataFrame, text_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct token of each line: the ``keep`` columns, ``word``
    and its occurrences ``n``.  Needs no shuffle."""
    tokens = df.select(*keep, F.array_sort(word_tokens(text_col)).alias("tokens"))
    changes = F.transform("tokens", lambda w, i: F.when((i == 0) | (w != F.get("tokens", i - 1)), i))
    firsts = tokens.select(*keep, "tokens", F.array_compact(changes).alias("firsts"))
    until = lambda k: F.coalesce(F.get("firsts", k + 1), F.size("tokens"))
    counted = F.transform(
        "firsts",
        lambda i, k: F.struct(F.get("tokens", i).alias("word"), (until(k) - i).cast("bigint").alias("n")),
    )
    return firsts.select(*keep, F.inline(counted))


def interval_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.window(c, f"{int(seconds)} seconds").start


def count_words(tokens: DataFrame, by: Sequence[str] = (), total: str = "total") -> DataFrame:
    """Occurrences per ``by`` + word (map-side partial aggregation)."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias(total))


def words_per_interval(
    df: DataFrame, ts_col: str, seconds: int, text_col: str = "value", name: str = "batch_start"
) -> DataFrame:
    """Word counts per epoch-aligned interval of ``ts_col``."""
    tokens = words(df.select(interval_start(ts_col, seconds).alias(name), text_col), text_col, [name])
    return count_words(tokens, [name])


def words_per_sliding_window(
    df: DataFrame, ts_col: str, length: int, slide: int, text_col: str = "value"
) -> DataFrame:
    """Word counts per window of ``length`` seconds, one every ``slide`` seconds."""
    panes = words(df.select(pane_start(ts_col, slide).alias("pane"), text_col), text_col, ["pane"])
    return windows_of_panes(count_words(panes, ["pane"]), ["word"], "total", length, slide)


def top_k(
    df: DataFrame, group: Sequence[str], k: int, total: str = "total", word: str = "word"
) -> DataFrame:
    """The ``k`` rows with the highest ``total`` per group, ties broken by word.

    Words compare in binary (code point) order.  Spark plans the rank filter
    with a map-side group limit, so each group ships at most ``k`` rows per
    input partition to the final ranking, however large the group is.
    """
    w = Window.partitionBy(*group).orderBy(F.col(total).desc(), F.col(word).asc())
    return (
        df.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*group, F.col("rank").cast("int").alias("rank"), word, total)
    )
