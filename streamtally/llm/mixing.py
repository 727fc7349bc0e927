"""Interleaving sources so that every stretch of the corpus has the target mix.

Each source is cut into blocks of about equal size.  In an ideal mix all
sources flow at once, each as fast as its weight says, and when one has run dry
the others share its part.  A block may start once the ideal mix has begun it,
and of those begun the one that the ideal mix ends first is next.  This keeps
every source within one block of the ideal mix at any point (worst-case fair
queueing).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.work import stored
from streamtally.sources.tables import read_table

BLOCK_BYTES = 1 << 20
EVENNESS = 0.5  # without given weights, a source weighs its size to this power
WHOLE = 1 << 61  # the weights of all sources together, so that they add up exactly
ROUNDING = 1 + 1e-12


def schedule(sources: Iterable[tuple[str, int, int]], whole: int) -> Iterator[tuple[str, int]]:
    """The order of all blocks, as (source, number within the source).

    ``sources`` are (name, blocks, weight) by falling weight, and ``whole`` is
    the sum of their weights.  They are read as they come due, so only sources
    that have begun and not ended are held.
    """
    unread = iter(sources)
    coming = next(unread, None)
    ready: list[tuple] = []  # end in the ideal mix, source, block, blocks, weight
    waiting: list[tuple] = []  # the same after the start in the ideal mix
    dry: list[tuple[float, int]] = []  # when a source runs dry, and its weight
    time, at, slot = 0.0, 0.0, 0  # the ideal mix had passed ``at`` blocks at ``time``

    def begin() -> None:
        nonlocal coming
        name, blocks, weight = coming
        heapq.heappush(ready, (1 / weight, name, 0, blocks, weight))
        heapq.heappush(dry, (blocks / weight, weight))
        coming = next(unread, None)

    while True:
        while whole:
            now = time + (slot - at) / whole
            if coming and 1 / coming[2] <= min(now, dry[0][0] if dry else now):
                begin()
            elif dry and dry[0][0] <= now:
                end, weight = heapq.heappop(dry)
                time, at, whole = end, at + (end - time) * whole, whole - weight
            else:
                break
        while waiting and (not whole or waiting[0][0] <= now * ROUNDING):
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        if coming and (not ready or 1 / coming[2] <= ready[0][0]):
            begin()
        if not ready:
            if not waiting:
                return
            ready.append(heapq.heappop(waiting)[1:])
        _, name, block, blocks, weight = heapq.heappop(ready)
        yield name, block
        slot += 1
        if (after := block + 1) < blocks:
            heapq.heappush(waiting, (after / weight, (after + 1) / weight, name, after, blocks, weight))


def _scheduled(whole: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        order, position = schedule(sources, whole), 0
        while part := list(islice(order, 1 << 16)):
            names, blocks = zip(*part)
            places = range(position, position + len(part))
            columns = [pa.array(names, pa.string()), pa.array(blocks, pa.int64()), pa.array(places, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["source", "block", "position"])
            position += len(part)

    return run


def source_blocks(sizes: DataFrame, weights: Mapping[str, float] | None, block_bytes: int) -> DataFrame:
    """Adds to ``source`` and ``bytes`` the number of ``blocks`` and the ``weight``,
    a whole number; all weights sum to about WHOLE."""
    weight = F.greatest("bytes", F.lit(1)) ** EVENNESS
    if weights is not None:
        given = [(s, float(w)) for s, w in weights.items() if w > 0]
        sizes = sizes.join(sizes.sparkSession.createDataFrame(given, "source string, given double"), "source", "left")
        least = sizes.agg(F.min("given")).first()[0] or 1.0
        weight = F.coalesce("given", F.lit(least))
    sizes = sizes.withColumn("share", weight)
    total = sizes.agg(F.sum("share")).first()[0] or 1.0
    return sizes.select(
        "source",
        F.greatest(F.lit(1), F.ceil(F.col("bytes") / block_bytes)).alias("blocks"),
        F.greatest(F.lit(1), (F.col("share") / total * float(WHOLE)).cast("long")).alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
    weights: Mapping[str, float] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The place of every row in a stream that follows the target weights.

    Returns one row per input row: the row itself as ``record``, ``source``,
    ``block`` (number within the source), ``position`` (the block's slot among
    all blocks) and ``within``, which orders the rows of a block.  Reading by
    (position, within) gives the mix.

    Rows go to the blocks of their source by a hash, so blocks are equal but
    for chance and no source is ever gathered in one task.  ``weights`` are
    shares of bytes by source; a source they do not name gets the least of
    them, and without weights larger sources are toned down.  Rows with a null
    source form a source of their own (empty name).  There may be any number of
    sources: the order of blocks is a table, joined to the rows.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("record"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).alias("bytes"),
        F.xxhash64(id_col, text_col).alias("within"),
    )
    sizes = stored(rows.groupBy("source").agg(F.sum("bytes").alias("bytes")), "source-sizes")
    sources = stored(source_blocks(sizes, weights, block_bytes), "source-blocks")
    whole = sources.agg(F.sum("weight")).first()[0] or 0
    by_weight = sources.repartition(1).sortWithinPartitions(F.desc("weight"), "source")
    order = stored(by_weight.mapInArrow(_scheduled(whole), "source string, block long, position long"), "block-order")
    return (
        rows.join(sources, "source")
        .withColumn("block", F.pmod("within", "blocks"))
        .join(order, ["source", "block"])
        .select("record", "source", "block", "position", "within")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in the mixed stream."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "record.doc_id", "source", "block", "position", "within"
    )
