"""Exact de-duplication through content-defined chunks.

Texts are cut where their own bytes say so, every distinct chunk is moved and
compared once, and from then on a document is the short ordered list of its
chunk identifiers.  Long documents never travel whole, and a passage that many
documents share is sent once per task that meets it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamtally.llm.work import stored, with_group_values
from streamtally.sources.tables import read_table
from streamtally.workers import ensure_importable

MEAN_CHUNK = 4096  # a cut falls on one position in so many; a power of two
LEAST_CHUNK = 1024
MOST_CHUNK = 65536
BLOCK = 1 << 20  # bytes of text examined for cuts at a time

# Chunk digests in order of preference: fast ones first.  The next one is used
# only if two different chunks of the corpus have the same digest.
DIGESTS = {
    "xxh3_128": lambda chunk: xxhash.xxh3_128_digest(chunk),
    "sha256": lambda chunk: hashlib.sha256(chunk).digest(),
}


def chunk_ends(data: bytes) -> Iterator[int]:
    """End positions of the chunks of ``data``, decided by eight bytes each.

    Equal passages are cut alike wherever they stand, up to the first and last
    cut in them.  Every chunk has LEAST_CHUNK to MOST_CHUNK bytes, but the last
    may be shorter.
    """
    last, size = 0, len(data)
    for start in range(0, size - 7, BLOCK):
        count = min(BLOCK, size - 7 - start)
        windows = np.ndarray((count,), "<u8", data, start, (1,))
        mixed = (windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
        for end in (np.flatnonzero(mixed % np.uint64(MEAN_CHUNK) == 0) + start + 8).tolist():
            while end - last > MOST_CHUNK:
                last += MOST_CHUNK
                yield last
            if end - last >= LEAST_CHUNK:
                last = end
                yield last
    while size - last > MOST_CHUNK:
        last += MOST_CHUNK
        yield last
    if last < size:
        yield size


def chunks_of(text: str | None) -> tuple[bytes, list[memoryview]]:
    """The text with A-Z in lower case, as UTF-8, and its chunks."""
    data = (text or "").encode().lower()
    whole, ends = memoryview(data), list(chunk_ends(data))
    return data, [whole[a:b] for a, b in zip([0, *ends], ends)]


def _distinct_chunks(digest):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[bytes, bytes], None] = {}
            held = 0
            for text in batch.column(0):
                for chunk in chunks_of(text.as_py())[1]:
                    key = (digest(chunk), bytes(chunk))
                    held += len(chunk) if key not in seen else 0
                    seen[key] = None
                if held > 16 * BLOCK:
                    yield _pairs(seen)
                    seen, held = {}, 0
            yield _pairs(seen)

    return run


def _pairs(seen: dict[tuple[bytes, bytes], None]) -> pa.RecordBatch:
    ids, contents = zip(*seen) if seen else ((), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.binary()), pa.array(contents, pa.binary())], ["chunk_id", "content"]
    )


def _recipes(digest):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recipes, hashes = [], []
            for text in batch.column(1):
                data, chunks = chunks_of(text.as_py())
                recipes.append(b"".join(map(digest, chunks)))
                hashes.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(recipes, pa.binary()), pa.array(hashes, pa.string())],
                ["doc_id", "recipe", "text_sha256"],
            )

    return run


def verified_digest(texts: DataFrame, digests: dict = DIGESTS) -> str:
    """Name of the first digest under which no two different chunks are equal.

    ``texts`` has one text column.  Contents are compared as they are: each
    distinct (digest, content) pair is moved once, and a digest that stands
    for two contents disqualifies its function.
    """
    ensure_importable(texts.sparkSession)
    for name, digest in digests.items():
        chunks = texts.mapInArrow(_distinct_chunks(digest), "chunk_id binary, content binary")
        clashes = chunks.distinct().groupBy("chunk_id").count().where("count > 1")
        if clashes.isEmpty():
            return name
    raise ValueError("different chunks share an identifier under every digest given")


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digests: dict = DIGESTS
) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id of the
    group), ``group_size``, ``kept`` (true for exactly one row of each group)
    and ``text_sha256`` of the lower-cased text.  A null text counts as empty.
    Ids may be of any type with an order.  Null ids are smaller than all others; if the largest id of a group is
    repeated, one of its rows is kept.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    digest = digests[verified_digest(docs.select("text"), digests)]
    schema = StructType([docs.schema["doc_id"]]).add("recipe", "binary").add("text_sha256", "string")
    recipes = docs.mapInArrow(_recipes(digest), schema)
    recipes = stored(recipes.withColumn("row", F.monotonically_increasing_id()), "recipes")
    of_group = {"keep": (F.max(F.struct("doc_id", "row")), F.max), "group_size": (F.count("*"), F.sum)}
    return with_group_values(recipes, "recipe", of_group).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return find_copies(read_table(spark, folder, "documents"))
