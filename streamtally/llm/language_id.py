"""Language identification that weighs all evidence about a record.

Text likelihoods come from byte trigrams.  What a page declares in its markup,
the suffix of its address and the host it came from each shift the odds by as
much as they have agreed with the text elsewhere in the corpus.  Hosts seen
rarely lean on their domain, and domains on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.work import stored
from streamtally.sources.tables import read_table
from streamtally.workers import ensure_importable

TRAINING_ROWS = 20_000  # labelled records the text model is fitted on, about
LEAST_EXAMPLES = 500  # labelled records drawn of each language, if it has them, however many languages there are
GRAM_BITS = 14
GRAMS_COUNTED = 60  # evidence of a text, in independent trigrams, at most
PRIOR_ROWS = 20.0  # records of a parent that weigh as much as a group's own
LEAST_CONFIDENCE = 0.5
BLOCK = 1 << 20


def gram_counts(text: str | None) -> np.ndarray:
    """How often each hashed byte trigram occurs in the text, A-Z as a-z."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    counts = np.zeros(1 << GRAM_BITS, np.int64)
    for start in range(0, len(data) - 2, BLOCK):
        part = data[start : start + BLOCK + 2].astype(np.uint32)
        code = (part[:-2] * 65536 + part[1:-1] * 256 + part[2:]) * np.uint32(2654435761)
        counts += np.bincount(code >> np.uint32(32 - GRAM_BITS), minlength=1 << GRAM_BITS)
    return counts


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            totals[language] = totals.get(language, 0) + gram_counts(text.as_py())
    for language, counts in totals.items():
        grams = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts[grams])],
            ["language", "gram", "n"],
        )


def declared_language(column: Column) -> Column:
    """The primary subtag of a language tag (``en-GB`` is ``en``), or null."""
    tag = F.lower(F.regexp_extract(column, r"^\s*([A-Za-z]{2,3})(?:[-_].*)?\s*$", 1))
    return F.when(tag != "", tag)


def train_text_model(
    records: DataFrame, text_col: str, declared_col: str, training_rows: int = TRAINING_ROWS
) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each trigram (row) in each (column).

    Every language that a record declares is known, however rare: the priors deal
    with slips.  Fitted on
    about ``training_rows`` records with an equal part for each language, so
    that rare ones have examples, too.
    """
    labelled = records.select(
        declared_language(F.col(declared_col)).alias("language"), F.col(text_col).alias("text")
    ).where("language IS NOT NULL AND text IS NOT NULL")
    by_language = labelled.groupBy("language").count()
    known = {r.language: r["count"] for r in by_language.collect()}
    if not known:
        return [], np.zeros((1 << GRAM_BITS, 0))
    each = max(LEAST_EXAMPLES, training_rows / len(known))
    drawn = labelled.sampleBy("language", {s: min(1.0, each / n) for s, n in known.items()}, seed=1)
    counts = drawn.mapInArrow(_counted, "language string, gram long, n long")
    languages = sorted(known)
    table = np.full((1 << GRAM_BITS, len(languages)), 0.5)
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("language")) - 1
    sums = counts.groupBy("language", "gram").agg(F.sum("n").alias("n")).select("gram", place.alias("place"), "n").toArrow()
    table[sums["gram"].to_numpy(), sums["place"].to_numpy()] += sums["n"].to_numpy()
    return languages, np.log(table / table.sum(axis=0))


def _text_evidence(model: np.ndarray):
    shared = model

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            counts = gram_counts(text.as_py())
            grams = np.flatnonzero(counts)
            scores = counts[grams] @ shared[grams]
            scores *= min(1.0, GRAMS_COUNTED / max(1, counts.sum()))
            scores -= scores.max()
            out.append(scores - np.log(np.exp(scores).sum()))
        return pa.array(out, pa.list_(pa.float64()))

    return evidence


def _pooled(table: DataFrame, name: str, by: list[str], size: int) -> DataFrame:
    votes = F.array(*[F.sum(F.col("votes")[i]) for i in range(size)])
    return table.groupBy(*by).agg(votes.alias(name), F.sum("n").alias(f"{name}_n"))


def _smoothed(own: str, parent: Column) -> Column:
    """Shares of a group, drawn towards its parent's as if it had PRIOR_ROWS more rows."""
    total = F.col(f"{own}_n") + PRIOR_ROWS  # the votes of a row sum to 1
    return F.zip_with(own, parent, lambda n, share: (n + PRIOR_ROWS * share) / total)


def evidence_by_origin(scored: DataFrame, size: int) -> DataFrame:
    """Log prior odds for each (declared, suffix, host) that occurs.

    ``scored`` has these three and ``text``, the log-posterior of each language
    by text alone.  The table has one row for each combination, summed before
    the shuffle, so a host with most of the corpus is no burden.
    """
    votes = F.array(*[F.sum(F.exp(F.col("text")[i])) for i in range(size)])
    cube = scored.groupBy("declared", "suffix", "domain", "host").agg(votes.alias("votes"), F.count("*").alias("n"))
    cube = stored(cube, "language-votes")
    total = cube.agg(*[F.coalesce(F.sum(F.col("votes")[i]), F.lit(0.0)) for i in range(size)]).first()
    overall = F.array(*[F.lit((n + 1.0) / (sum(total) + size)) for n in total])
    joined = cube
    for name, by in (("declares", "declared"), ("suffixes", "suffix"), ("domains", "domain"), ("hosts", "host")):
        joined = joined.join(_pooled(cube, name, [by], size), by)
    prior = F.transform(_smoothed("hosts", _smoothed("domains", overall)), lambda share: F.log(share))
    for name, own in (("declared", "declares"), ("suffix", "suffixes")):
        odds = F.zip_with(_smoothed(own, overall), overall, lambda share, usual: F.log(share / usual))
        prior = F.when(F.col(name) == "", prior).otherwise(F.zip_with(prior, odds, lambda a, b: a + b))
    return joined.select("declared", "suffix", "host", prior.alias("prior"))


def identify_languages(
    records: DataFrame,
    text_col: str = "text",
    declared_col: str = "lang",
    host_col: str = "source",
    training_rows: int = TRAINING_ROWS,
    least_confidence: float = LEAST_CONFIDENCE,
) -> DataFrame:
    """The most likely language of every record.

    Returns one row per input row: the row itself as ``record``, ``language``,
    its posterior probability ``confidence``, ``text_language`` (by text
    alone, null without letters) and ``rejected``: true if no language reaches ``least_confidence``
    or the text has no letters.  Null or empty text, declared language or host
    is no evidence.  Without any declared language there is nothing to learn
    from: the language is then null, and only texts without letters are rejected.
    """
    ensure_importable(records.sparkSession)
    languages, model = train_text_model(records, text_col, declared_col, training_rows)
    host = F.lower(F.coalesce(F.col(host_col).cast("string"), F.lit("")))
    rows = records.select(
        F.struct(*records.columns).alias("record"),
        F.col(text_col).alias("content"),
        F.coalesce(declared_language(F.col(declared_col)), F.lit("")).alias("declared"),
        F.regexp_extract(host, r"\.([a-z][a-z0-9-]*)$", 1).alias("suffix"),
        F.regexp_extract(host, r"([^.]*\.)?[^.]*$", 0).alias("domain"),
        host.alias("host"),
    )
    lettered = F.coalesce(F.col("content").rlike(r"\p{L}"), F.lit(False))
    if not languages:
        return rows.select(
            "record", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
            F.lit(None).cast("string").alias("text_language"), (~lettered).alias("rejected"),
        )
    size = len(languages)
    scored = rows.withColumn("text", _text_evidence(model)("content"))
    priors = evidence_by_origin(scored.drop("record"), size)
    names = F.array(*map(F.lit, languages))
    best = lambda scores: names[F.array_position(scores, F.array_max(scores)).cast("int") - 1]
    fused = scored.join(priors, ["declared", "suffix", "host"], "left").withColumn(
        "odds", F.zip_with("text", "prior", lambda a, b: a + b)
    )
    top = F.array_max("odds")
    confidence = 1 / F.aggregate("odds", F.lit(0.0), lambda a, b: a + F.exp(b - top))
    return fused.select(
        "record",
        best(F.col("odds")).alias("language"),
        confidence.alias("confidence"),
        F.when(lettered, best(F.col("text"))).alias("text_language"),
        (~lettered | (confidence < least_confidence)).alias("rejected"),
    )


def page_text(html: Column) -> Column:
    """The text between a page's tags, without scripts and styles."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.regexp_replace(bare, r"&[a-zA-Z#0-9]+;", " ")


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and every web page.

    Documents declare a language and name their source; pages declare one in
    their markup and have a host and an address suffix.
    """
    documents = read_table(spark, folder, "documents").select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", "lang", "source"
    )
    pages = read_table(spark, folder, "pages").select(
        F.lit(None).cast("long").alias("doc_id"),
        "page_id",
        page_text(F.col("html")).alias("text"),
        F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", 1).alias("lang"),
        F.regexp_extract("url", r"^[^:/?#]*://(?:[^/?#@]*@)?([^/?#:]*)", 1).alias("source"),
    )
    return identify_languages(documents.unionByName(pages)).select(
        "record.doc_id", "record.page_id", "language", "confidence", "text_language", "rejected"
    )
