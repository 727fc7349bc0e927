"""Packing documents into training windows that all have the target mix.

Every source is a queue of tokens, and the queues are served in rounds, one
window's worth of tokens each (deficit round-robin).  A round adds a source's
share of the window to what the source is owed.  A source is served once it is
owed a whole piece, and the rest stays owed, whatever window or task comes next.
What the rounds serve, one after another, is cut into windows, so only the last
window of all may need padding.

When a queue is served follows from a token's place in it, so no task has to
see more than its own documents and, later, its own rounds.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.window import Window

from streamtally.llm.bpe import WORDS, byte_letters, vocabulary_path
from streamtally.llm.work import stored
from streamtally.sources.tables import read_table
from streamtally.workers import ensure_importable

WINDOW = 1024  # tokens of a training sequence
LEAST_PIECE = 128  # a source waits until it is owed so many tokens
END_ID = 0  # closes every document
ROUNDS_PER_BLOCK = 2048  # rounds that are laid out together
IDS_PER_BATCH = 4_000_000


def byte_level_encoding(vocabulary: str) -> tiktoken.Encoding:
    """A fast encoder for a byte-level vocabulary file of the tokenizers library.

    Takes files that number their tokens in the order of the merges, as this
    order then decides both, and raises ValueError for others.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    letters, model = byte_letters(), spec["model"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, t)): n for t, n in model["vocab"].items() if t not in special}
    merges = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
    made = [model["vocab"][m] for m in merges]
    if made != sorted(made) or len(ranks) != 256 + len(made) or spec.get("normalizer"):
        raise ValueError(f"{vocabulary} is no byte-level vocabulary in the order of its merges")
    return tiktoken.Encoding("byte-level", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=special)


def _numbers(encoding: tiktoken.Encoding) -> np.dtype:
    """The narrowest numbers that hold all token ids."""
    return np.dtype("<u2" if encoding.max_token_value < 1 << 16 else "<u4")


def _queued(shared):
    """Encodes texts, and tells how many tokens of the same source this task had before."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = shared.value, TaskContext.get().partitionId()
        number, end = _numbers(encoding), np.array([END_ID], _numbers(encoding)).tobytes()
        queued: dict[str, int] = {}

        def full(start: int, stop: int, ids: list[bytes]) -> pa.RecordBatch:
            sizes = [len(i) // number.itemsize for i in ids]
            before = []
            for source, size in zip(batch.column(1)[start:stop].to_pylist(), sizes):
                before.append(queued.get(source, 0))
                queued[source] = before[-1] + size
            own = [column[start:stop] for column in batch.columns[:2]]
            counts = [pa.array([task] * len(ids), pa.int32()), pa.array(before, pa.int64()), pa.array(sizes, pa.int64())]
            names = ["id", "source", "task", "before", "doc_tokens", "ids"]
            return pa.RecordBatch.from_arrays([*own, *counts, pa.array(ids, pa.binary())], names)

        for batch in batches:
            start, held, ids = 0, 0, []
            for k, text in enumerate(batch.column(2)):
                found = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                ids.append(found.astype(number).tobytes() + end)
                held += len(found)
                if held >= IDS_PER_BATCH or k == batch.num_rows - 1:
                    yield full(start, k + 1, ids)
                    start, held, ids = k + 1, 0, []

    return run


def _queues(tokens: DataFrame, weights: Mapping[str, float] | None, window: int, least_piece: int) -> DataFrame:
    """For every source, the ``quantum`` that a round adds to what it is owed,
    the size of its pieces and the round in which the first one is due."""
    sizes = tokens.groupBy("source").agg(F.sum("doc_tokens").cast("double").alias("share"))
    if weights is not None:
        given = [(s, float(w)) for s, w in weights.items() if w > 0]
        given = sizes.sparkSession.createDataFrame(given, "source string, given double")
        sizes = sizes.join(given, "source", "left").select("source", F.col("given").alias("share"))
        least = sizes.agg(F.min("share")).first()[0] or 1.0
        sizes = sizes.select("source", F.coalesce("share", F.lit(least)).alias("share"))
    total = sizes.agg(F.sum("share")).first()[0] or 1.0
    quantum = F.col("share") / total * window
    sizes = sizes.select("source", quantum.alias("quantum"))
    piece = F.greatest(F.lit(least_piece), F.round("quantum")).cast("long")
    first = F.pmod(F.xxhash64("source"), F.lit(1000)) / 1000  # so that small sources take turns
    return sizes.select("source", "quantum", piece.alias("piece"), first.alias("first"))


def _starts(tokens: DataFrame) -> DataFrame:
    """Where in its source's queue the tokens of each task begin."""
    sizes = tokens.groupBy("source", "task").agg(F.sum("doc_tokens").alias("size"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("source", "task", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))


def _pieces(queued: DataFrame, *columns: str | Column) -> DataFrame:
    """The documents cut where their queues pause, with the round that serves each piece."""
    at = F.col("before") + F.col("start")
    last = at + F.col("doc_tokens")
    each = F.explode(F.sequence(F.floor(at / F.col("piece")), F.floor((last - 1) / F.col("piece"))))
    pieces = queued.select("*", at.alias("at"), each.alias("nth"))
    begin = F.greatest("at", F.col("nth") * F.col("piece"))
    end = F.least(F.col("at") + F.col("doc_tokens"), (F.col("nth") + 1) * F.col("piece"))
    due = F.floor((F.col("nth") + F.col("first")) * F.col("piece") / F.col("quantum"))
    pieces = pieces.select("*", begin.alias("begin"), (end - begin).alias("length"), due.alias("round"))
    return pieces.select(F.floor(F.col("round") / ROUNDS_PER_BLOCK).alias("block"), "round", "length", *columns)


def _laid_out(number: np.dtype, window: int):
    """Numbers the windows of pieces that come in order, and cuts pieces at their ends."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, place = None, 0
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in ("block", "offset", "start", "length")}
            rows, cuts, lengths, sequences, offsets, pieces = [], [], [], [], [], []
            for k, (own, offset, start, length) in enumerate(zip(*columns.values())):
                if own != block:
                    block, place = own, offset
                ids = np.frombuffer(batch.column("ids")[k].as_buffer(), number).astype("<u4").tobytes()
                done = 0
                while done < length:
                    size = min(length - done, window - place % window)
                    rows.append(k)
                    cuts.append(start + done)
                    lengths.append(size)
                    sequences.append(place // window)
                    offsets.append(place % window)
                    pieces.append(ids[4 * done : 4 * (done + size)])
                    done, place = done + size, place + size
            kept = batch.select(["id", "source", "doc_tokens"]).take(pa.array(rows, pa.int64()))
            numbers = [pa.array(c, pa.int64()) for c in (cuts, lengths, sequences, offsets)]
            names = ["id", "source", "doc_tokens", "start", "length", "sequence_id", "offset", "ids"]
            yield pa.RecordBatch.from_arrays([*kept.columns, *numbers, pa.array(pieces, pa.binary())], names)

    return run


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Mapping[str, float] | None = None,
    window: int = WINDOW,
    least_piece: int = LEAST_PIECE,
) -> DataFrame:
    """Cut documents into pieces and lay these into windows of ``window`` tokens.

    Returns one row per piece: ``id``, ``source``, ``doc_tokens`` (all tokens of
    the document with its END_ID), ``start`` (those before the piece),
    ``length``, ``sequence_id`` (from 0), ``offset`` in the window, and ``ids``
    as little-endian unsigned 32-bit numbers.  Every window is full but the last.

    ``weights`` are the shares of tokens that sources have in each window.  When
    a queue is empty, the others share its part in proportion; sources not named
    get the least weight.  Without weights a source has the share of all tokens
    that it holds, and all queues last to the end.  A source strays from its
    share by less than three pieces, of ``least_piece`` tokens or its part of a
    window if that is more.

    ``vocabulary`` is the path of a byte-level vocabulary file.  A null or empty
    text is its END_ID alone, rows with a null source form a source of their own
    (empty name), ids may repeat or be null, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    encoding = byte_level_encoding(vocabulary)
    shared = spark.sparkContext.broadcast(encoding)
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), source.alias("source"), F.col(text_col).alias("text"))
    schema = StructType([docs.schema["id"]]).add("source", StringType())
    queued = StructType(list(schema)).add("task", "integer").add("before", "long").add("doc_tokens", "long").add("ids", "binary")
    tokens = stored(docs.mapInArrow(_queued(shared), queued), "queued-tokens")

    queues = stored(_queues(tokens, weights, window, least_piece), "queues")
    starts = stored(_starts(tokens).join(queues, "source"), "queue-starts")
    sizes = _pieces(tokens.drop("ids").join(starts, ["source", "task"])).groupBy("block").agg(F.sum("length").alias("size"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.select("block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))

    number = _numbers(encoding)
    skipped = F.col("begin") - F.col("at")
    ids = F.substring("ids", (skipped * number.itemsize + 1).cast("int"), (F.col("length") * number.itemsize).cast("int"))
    pieces = _pieces(
        tokens.join(starts, ["source", "task"]), "id", "source", "doc_tokens", "begin", skipped.alias("start"), ids.alias("ids")
    )
    ordered = pieces.join(stored(blocks, "block-offsets"), "block").repartition("block")
    ordered = ordered.sortWithinPartitions("block", "round", "source", "begin")
    for name in ("start", "length", "sequence_id", "offset"):
        schema.add(name, LongType())
    result = StructType([*schema[:2], queued["doc_tokens"], *schema[2:]]).add("ids", "binary")
    return ordered.mapInArrow(_laid_out(number, window), result)


def document_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in the training windows."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_path()).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
