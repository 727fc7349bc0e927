"""Ranked lexical search with hashed max-sketches.

A document's sketch keeps, for each coordinate that its terms hash to, the most
occurrences of any of them.  More occurrences never lower a term's impact, so
looking up a query's terms in the sketch gives an upper bound of its score.
Documents are then scored exactly from the highest bound down, until no bound
reaches the worst result kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from streamtally.llm.work import stored
from streamtally.sources.tables import read_table
from streamtally.workers import ensure_importable

RESULTS = 10
QUERIES_PER_BLOCK = 256  # searched in one pass over the sketches
TEXTS_PER_BATCH = 512
BYTES_PER_BATCH = 8_000_000
SURE = 1 + 1e-3  # bounds are summed in single precision
# A-Z in lower case, every other ASCII character but letters and digits a space.
TERM_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; A-Z in lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


def coordinate(term: bytes) -> int:
    """The sketch coordinate of a term, one of 65,536."""
    return xxhash.xxh32_intdigest(term) & 0xFFFF


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of texts that are small enough to be worked on at once."""
    sizes = np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False)).cumsum()
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + BYTES_PER_BATCH)))
        stop = min(stop, start + TEXTS_PER_BATCH, len(texts))
        yield start, stop
        start = stop


def _counted(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The different terms, and for each that a text holds: text, term, occurrences."""
    data = [(text or "").encode().translate(TERM_BYTES) for text in texts.to_pylist()]
    parts = pc.split_pattern(pa.array(data, pa.large_binary()).cast(pa.large_string()), " ")
    words = parts.flatten().dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64)
    size = len(words.dictionary)
    empty = words.dictionary.index("").as_py()
    text = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
    pairs, counts = np.unique((text * size + codes)[codes != empty], return_counts=True)
    return words.dictionary, pairs // max(size, 1), pairs % max(size, 1), counts


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a batch hold each term."""
    for batch in batches:
        for start, stop in _slices(batch.column(0)):
            terms, _, codes, _ = _counted(batch.column(0)[start:stop])
            holding = np.bincount(codes, minlength=len(terms))
            yield pa.RecordBatch.from_arrays([terms.cast(pa.string()), pa.array(holding, pa.int64())], ["term", "df"])


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the number of terms, the coordinates and the most occurrences at each."""
    for batch in batches:
        for start, stop in _slices(batch.column(1)):
            own = batch.slice(start, stop - start)
            terms, text, codes, counts = _counted(own.column(1))
            places = np.array([coordinate(t.encode()) for t in terms.to_pylist()], np.int64)
            keys = text << 16 | places[codes]
            order = np.argsort(keys, kind="stable")
            keys, counted = keys[order], counts[order]
            firsts = np.flatnonzero(np.diff(keys, prepend=-1))
            most = np.maximum.reduceat(counted, firsts) if len(firsts) else counted
            keys = keys[firsts]
            ends = np.searchsorted(keys, np.arange(own.num_rows + 1) << 16)
            coordinates, most = (keys & 0xFFFF).astype("<u2"), most.astype("<u4")
            blobs = [[x[a:b].tobytes() for a, b in zip(ends, ends[1:])] for x in (coordinates, most)]
            sizes = np.bincount(text, weights=counts, minlength=own.num_rows).astype(np.int64)
            columns = [*own.columns, pa.array(sizes), *(pa.array(b, pa.binary()) for b in blobs)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_terms", "coordinates", "most"])


class QueryBlock:
    """Queries that are searched together, with the weights of their terms."""

    def __init__(self, queries: Sequence[Counter], weights: dict[bytes, int], n_docs: int, all_terms: int, results: int):
        self.n_docs, self.all_terms, self.results = n_docs, all_terms, results
        self.queries = [[(t, times * weights[t]) for t, times in q.items() if weights.get(t)] for q in queries]
        used = sorted({coordinate(t) for q in self.queries for t, _ in q})
        self.column = np.full(1 << 16, -1)
        self.column[used] = np.arange(len(used))
        self.lookup = np.zeros((len(used), len(self.queries)), np.float32)
        for k, query in enumerate(self.queries):
            for term, weight in query:
                self.lookup[self.column[coordinate(term)], k] += weight

    def length_factor(self, n_terms):
        return 25 + 75 * n_terms * self.n_docs // self.all_terms

    def bounds(self, batch: pa.RecordBatch) -> np.ndarray:
        """For each document and query, a score that is not exceeded."""
        at, most = (np.frombuffer(b"".join(batch.column(c).to_pylist()), kind) for c, kind in (("coordinates", "<u2"), ("most", "<u4")))
        sizes = pc.binary_length(batch.column("coordinates")).to_numpy() // 2
        row, column = np.repeat(np.arange(batch.num_rows), sizes), self.column[at]
        asked = column >= 0
        row, column, most = row[asked], column[asked], most[asked].astype(float)
        long = self.length_factor(batch.column("n_terms").to_numpy().astype(float))
        impacts = np.zeros((batch.num_rows, len(self.lookup)), np.float32)
        impacts[row, column] = 1e9 * most / (1000 * most + 8 * (long[row] - 1))
        return impacts @ self.lookup * SURE

    def score(self, query: int, counts: Counter, long: int) -> int:
        total = 0
        for term, weight in self.queries[query]:
            if times := counts.get(term):
                total += weight * (1_000_000_000 * times // (1000 * times + 8 * long))
        return total


def _searched(shared):
    """The best documents of a task for each query."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: QueryBlock = shared.value
        best: list[list[tuple]] = [[] for _ in block.queries]  # (-score, whether the id is null, id), best first
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_PER_BATCH):
                batch = whole.slice(start, TEXTS_PER_BATCH)
                ids, texts, bounds = batch.column("doc_id"), batch.column("text"), block.bounds(batch)
                long = [block.length_factor(n) for n in batch.column("n_terms").to_pylist()]
                counted: dict[int, Counter] = {}
                for query, found in enumerate(best):
                    worst = -found[-1][0] if len(found) == block.results else 1
                    likely = np.flatnonzero(bounds[:, query] >= worst)
                    for k in likely[np.argsort(-bounds[likely, query])].tolist():
                        if len(found) == block.results and bounds[k, query] < -found[-1][0]:
                            break
                        if k not in counted:
                            counted[k] = Counter(terms_of(texts[k].as_py()))
                        if score := block.score(query, counted[k], long[k]):
                            doc_id = ids[k].as_py()
                            found.append((-score, doc_id is None, doc_id))
                            found.sort(key=lambda f: f[:2] if f[1] else f)
                            del found[block.results :]
        rows = [(query, f[2], -f[0]) for query, found in enumerate(best) for f in found]
        numbers, doc_ids, scores = zip(*rows) if rows else ((), (), ())
        columns = [pa.array(numbers, pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(scores, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return run


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    results: int = RESULTS,
) -> DataFrame:
    """The ``results`` documents with the highest score for each query.

    Returns ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``; documents
    without a term of the query are never returned, and equal scores rank by id
    (null last).  A term weighs more the fewer documents hold it, and counts
    less in documents that are long for the corpus.

    Ids of documents are whole numbers and may repeat; each row is a document of
    its own.  Queries equal in id and text are answered once, a null text has no
    terms, and without documents or queries the result is empty.  Queries are
    searched in blocks of bounded size, each in one pass over the sketches.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    kind = queries.schema[query_id_col].dataType
    queries = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("text")).distinct()
    schema = StructType(list(docs.schema)).add("n_terms", "long").add("coordinates", "binary").add("most", "binary")
    sketches = stored(docs.mapInArrow(_sketched, schema), "sketches")
    n_docs, all_terms = sketches.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    counts = docs.select("text").mapInArrow(_document_counts, "term string, df long")

    output = StructType().add("query_id", kind).add("rank", "integer").add("doc_id", "long").add("score", "long")
    answers = spark.createDataFrame([], output)
    asked = queries.toLocalIterator()
    while n_docs and (block := [row for _, row in zip(range(QUERIES_PER_BLOCK), asked)]):
        terms = [Counter(terms_of(row["text"])) for row in block]
        wanted = spark.createDataFrame([(t.decode(),) for t in set().union(*terms)], "term string")
        held = counts.join(wanted, "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df")).collect()
        weights = {row["term"].encode(): math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["df"] + 1))) for row in held}
        shared = spark.sparkContext.broadcast(QueryBlock(terms, weights, n_docs, all_terms, results))
        found = sketches.mapInArrow(_searched(shared), "query int, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
        names = spark.createDataFrame([(k, row["query_id"]) for k, row in enumerate(block)], StructType().add("query", "integer").add("query_id", kind))
        answers = answers.unionByName(found.join(names, "query").select("query_id", "rank", "doc_id", "score"))
    return answers


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return rank_documents(docs, items).withColumnRenamed("query_id", "item_id")
