"""From landed documents to token ids for training.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns they came with; the last returns token ids and places.  ``run`` applies
them one after another, writing each stage's result to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.llm.bpe import encode_texts, vocabulary_path
from streamtally.llm.exact_dedup import find_copies
from streamtally.llm.language_id import identify_languages
from streamtally.llm.mixing import mix_sources
from streamtally.llm.simhash import find_near_copies
from streamtally.llm.work import only_keys, stored, with_places, with_row_keys
from streamtally.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told; texts without letters go.

    If no document declares a language, none can be told, and all texts with letters stay.
    """
    return identify_languages(docs).where("NOT rejected").select("record.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text: the one with the largest id."""
    rows = with_row_keys(docs)
    found = find_copies(rows.select("key", "record.text"), "key")
    return only_keys(rows, found.where("kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    rows = with_row_keys(docs)
    found = find_near_copies(rows.select("key", "record.text"), "key")
    return only_keys(rows, found.select("component_id").distinct())


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in an order in which every stretch has the target mix."""
    return mix_sources(docs).orderBy("position", "within").select("record.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and its ``place`` in the order of ``docs``.

    Reading by place gives the mix, however the result is stored.
    """
    return encode_texts(with_places(docs.select("doc_id", "text")), vocabulary_path(), keep=["place"])


STAGES = [
    ("identify language", identify_language),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the documents that all stages keep, with their places in the mix."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
