"""Allowing or blocking URLs: by rule where one fits, else by how they look.

A gradient-boosted tree model learns from labelled URLs which lexical traits
go with blocked ones; without labels of their own, the URLs that rules decide
serve as examples.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from streamtally.llm.work import stored
from streamtally.sources.tables import read_table
from streamtally.workers import ensure_importable

RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
TRAINING_ROWS = 20_000  # labelled URLs the trees are grown on, about
TREES, DEPTH = 20, 4
PRIOR_ROWS = 20  # a suffix seen rarely counts as if it had so many average URLs more
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Verdict and text of the longest rule for a host, its subdomains and a
    start of the path; null if none fits."""
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(out)
    return out


@F.arrow_udf(ArrayType(DoubleType()))
def lexical_traits(urls: pa.Array) -> pa.Array:
    """Length, path depth, share of digits, entropy of the characters in bits,
    query parameters, labels of the host, hyphens and longest host label."""
    out = []
    for url in urls.to_pylist():
        data = (url or "").encode()
        counts = np.bincount(np.frombuffer(data, np.uint8), minlength=128)
        shares = counts[counts > 0] / max(1, len(data))
        rest, _, query = data.partition(b"?")
        host, _, path = rest.partition(b"://")[2].partition(b"/")
        digits = counts[48:58].sum() / max(1, len(data))
        parameters = len([p for p in query.partition(b"#")[0].split(b"&") if p])
        labels = host.split(b".")
        out.append([
            len(data), path.count(b"/"), digits, -(shares * np.log2(shares)).sum(), parameters,
            len(labels), host.count(b"-"), max(map(len, labels)),
        ])
    return pa.array(out, pa.list_(pa.float64()))


def judge_by_looks(urls: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Adds ``blocked``, true where the model takes ``url`` for a blocked one.

    ``labelled`` has ``url`` and ``blocked``.  How often URLs of a suffix are
    blocked is counted over all labelled rows; the trees are grown on about
    ``training_rows`` of them.  With labels of one kind only, every URL gets
    that label; with none, nothing is blocked.
    """
    ensure_importable(urls.sparkSession)
    suffix = F.regexp_extract(host_of(F.col("url")), r"([^.]*)$", 1)
    labelled = labelled.select("url", F.col("blocked").cast("double").alias("blocked"), suffix.alias("suffix"))
    by_suffix = stored(labelled.groupBy("suffix").agg(F.sum("blocked").alias("bad"), F.count("*").alias("n")), "url-suffixes")
    bad, n = by_suffix.agg(F.sum("bad"), F.sum("n")).first()
    if not n or bad in (0, n):
        return urls.withColumn("blocked", F.lit(bool(bad)))
    average = bad / n
    rates = by_suffix.select("suffix", ((F.col("bad") + PRIOR_ROWS * average) / (F.col("n") + PRIOR_ROWS)).alias("rate"))

    def described(rows: DataFrame) -> DataFrame:
        traits = F.concat(lexical_traits("url"), F.array(F.coalesce("rate", F.lit(average))))
        return rows.join(rates, "suffix", "left").withColumn("traits", array_to_vector(traits)).drop("suffix", "rate")

    drawn = stored(described(labelled.sample(fraction=min(1.0, training_rows / n), seed=1)), "url-examples")
    if drawn.select("blocked").distinct().count() < 2:
        return urls.withColumn("blocked", F.lit(average > 0.5))
    trees = GBTClassifier(
        featuresCol="traits", labelCol="blocked", predictionCol="verdict", maxIter=TREES, maxDepth=DEPTH, seed=1
    ).fit(drawn)
    rows = urls.select(F.struct(*urls.columns).alias("record"), "url", suffix.alias("suffix"))
    judged = trees.transform(described(rows).drop("url"))
    return judged.select("record.*", (F.col("verdict") == 1).alias("blocked"))


def filter_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, labelled: DataFrame | None = None,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """The verdict on every URL: ``page_id``, ``url``, ``host``, ``path``,
    ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides, and ``rule`` is null where none fits and
    the model decides.  A null URL has an empty host and path.
    """
    rules = list(rules)
    url = F.col(url_col)
    rows = pages.select(
        F.col(id_col).alias("page_id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path")
    ).withColumn("ruled", fitting_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = rows.where("ruled IS NOT NULL").select("url", (F.col("ruled.verdict") == "block").alias("blocked"))
    return judge_by_looks(rows, labelled).select(
        "page_id", "url", "host", "path",
        F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every web page."""
    return filter_urls(read_table(spark, folder, "pages")).drop("url")
