"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles.  Fingerprints that differ in few bits are linked.  By the triangle
inequality, two fingerprints within d bits have distances to any third one
that differ by at most d; tables of distances to fixed pivots therefore rule
out most pairs before they are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamtally.llm.components import connected_components
from streamtally.llm.work import stored
from streamtally.sources.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 3  # linked fingerprints differ in at most so many bits
SEED = 42
PIVOTS = 32
PAIRS_AT_A_TIME = 1 << 18
CROWDED = 1024  # fingerprints with one key, from which on it is split again
WORDS_AT_A_TIME = 200_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number.

    A-Z count as a-z, words are runs of anything but ASCII white space, and
    repeated shingles vote each time.  A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    votes, total = np.zeros(64, np.int64), len(words) - width + 1
    for start in range(0, total, WORDS_AT_A_TIME):
        count = min(WORDS_AT_A_TIME, total - start)
        columns = [islice(words, start + k, start + k + count) for k in range(width)]
        hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*columns)), repeat(SEED))
        octets = np.fromiter(hashes, "<u8", count).view(np.uint8).reshape(count, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks, pa.int64())], ["doc_id", "mark"]
            )

    return run


def _bands(mark: Column, most_bits: int) -> Column:
    """Keys of which two fingerprints within ``most_bits`` share at least one.

    The bits are cut into twice as many blocks as may be touched by differing
    bits; each key holds the bits of half the blocks, so one key has only
    untouched blocks.
    """
    blocks = 2 * max(1, most_bits)
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - max(1, most_bits))):
        mask = reduce(int.__or__, chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).cast("short").alias("band"), mark.bitwiseAND(F.lit(signed).cast("long")).alias("key")))
    return F.explode(F.array(*keys))


def pivot_marks(count: int = PIVOTS) -> np.ndarray:
    """Fixed reference fingerprints: pseudo-random 64-bit numbers."""
    return np.random.Generator(np.random.PCG64(SEED)).integers(0, 1 << 64, count, np.uint64, False)


def pivot_table(marks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Bits in which each fingerprint differs from each pivot."""
    return np.bitwise_count(marks[:, None] ^ pivots).astype(np.int8)


def spanning_links(marks: np.ndarray, table: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links (by position) that connect what pairs within ``most_bits`` connect.

    Walks each component from its first member.  Every member reached is
    compared with those not yet reached, so a dense group costs little more
    than one comparison for each member, and gives one link for each.
    """
    links, left = [], np.arange(len(marks))
    while len(left) > 1:
        seed, left = int(left[0]), left[1:]
        reached = [seed]
        while reached and len(left):
            at = reached.pop()
            near = left
            for k in range(table.shape[1]):
                near = near[np.abs(table[near, k] - table[at, k]) <= most_bits]
                if len(near) < 16:
                    break
            near = near[np.abs(table[near] - table[at]).max(axis=1, initial=0) <= most_bits]
            near = near[np.bitwise_count(marks[near] ^ marks[at]) <= most_bits]
            if len(near):
                reached += near.tolist()
                links += [(seed, k) for k in near.tolist()]
                left = np.setdiff1d(left, near, assume_unique=True)
    return links


def split_again(marks: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bands, keys and fingerprints of a crowded key, sorted by band and key.

    The bands are cut from those bits that are not the same in all fingerprints,
    so the groups are far smaller, and pairs within ``most_bits`` still meet.
    """
    varying = int(np.bitwise_or.reduce(marks) & ~np.bitwise_and.reduce(marks))
    places = [k for k in range(64) if varying >> k & 1]
    blocks = 2 * max(1, most_bits)
    masks = [sum(1 << k for k in part.tolist()) for part in np.array_split(np.array(places, int), blocks)]
    chosen = [np.uint64(sum(c)) for c in combinations(masks, blocks - max(1, most_bits))]
    band = np.repeat(np.arange(len(chosen), dtype=np.int16), len(marks))
    key = np.concatenate([marks & mask for mask in chosen])
    order = np.lexsort((key, band))
    return band[order], key[order], np.tile(marks, len(chosen))[order]


def _links_within_bands(most_bits: int, crowded: int = CROWDED):
    pivots = pivot_marks()

    def close(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the pairs that are within ``most_bits``."""
        kept = []
        for k in range(0, len(a), PAIRS_AT_A_TIME):
            x, y = a[k : k + PAIRS_AT_A_TIME], b[k : k + PAIRS_AT_A_TIME]
            likely = np.abs(pivot_table(x, pivots) - pivot_table(y, pivots)).max(axis=1, initial=0) <= most_bits
            x, y = x[likely], y[likely]
            near = np.bitwise_count(x ^ y) <= most_bits
            kept.append((x[near], y[near]))
        return tuple(np.concatenate(side) for side in zip(*kept)) if kept else (a, b)

    def pairs_of(band: np.ndarray, key: np.ndarray, marks: np.ndarray, split: bool) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (band[1:] != band[:-1])])
        sizes = np.diff(np.r_[starts, len(key)])
        small = 2 if split else 24  # groups up to this size are compared pair by pair, all at once
        left = np.repeat(np.where(sizes <= small, starts + sizes, 0), sizes) - np.arange(len(key))
        a, b = [], []
        for step in range(1, small):
            first = np.flatnonzero(left > step)
            for side, found in zip((a, b), close(marks[first], marks[first + step])):
                side.append(found)
        for start, size in zip(starts[sizes > small].tolist(), sizes[sizes > small].tolist()):
            own = marks[start : start + size]
            if split and size > crowded:
                for side, found in zip((a, b), pairs_of(*split_again(own, most_bits), split=False)):
                    side.append(found)
            elif links := spanning_links(own, pivot_table(own, pivots), most_bits):
                pairs = own[np.array(links)]
                a.append(pairs[:, 0])
                b.append(pairs[:, 1])
        return np.concatenate(a), np.concatenate(b)

    def of(band: np.ndarray, key: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        found = pairs_of(band, key, marks, split=True)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int16), np.empty(0, np.int64), np.empty(0, np.uint64)]
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            new[2] = new[2].view(np.uint64)
            rest = [np.concatenate(x) for x in zip(rest, new)]
            band, key, _ = rest
            last = np.flatnonzero((key != key[-1]) | (band != band[-1]))
            if len(last):  # the last key may go on in the next batch
                cut = last[-1] + 1
                yield of(*(x[:cut] for x in rest))
                rest = [x[cut:] for x in rest]
        if len(rest[0]):
            yield of(*rest)

    return run


def near_links(marks: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links between distinct fingerprints (column ``mark``) within ``most_bits``.

    Returns pairs ``a``, ``b`` that connect exactly what all such pairs would
    connect; a dense group gives about one link for each member and band
    instead of every pair.
    """
    banded = marks.select("mark", _bands(F.col("mark"), most_bits).alias("at"))
    return (
        banded.select("at.band", "at.key", "mark")
        .repartition("band", "key")
        .sortWithinPartitions("band", "key", "mark")
        .mapInArrow(_links_within_bands(most_bits), "a long, b long")
    )


def find_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    most_bits: int = MOST_BITS,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in steps.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id of the group (null if the group has
    only null ids).  Ids may be of any type with an order.  A null text counts as empty; texts without words have
    fingerprint zero and are linked like all others.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = StructType([docs.schema["doc_id"]]).add("mark", "long")
    marks = stored(docs.mapInArrow(_fingerprints(shingle_words), schema), "fingerprints")
    distinct = stored(marks.groupBy("mark").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, most_bits), "a", "b")
    rooted = distinct.join(groups, distinct.mark == groups.node, "left").select(
        "mark", "least", F.coalesce("root", "mark").alias("root")
    )
    leasts = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(leasts, "root").select("mark", "component_id")
    return marks.join(members, "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and group of near copies."""
    return find_near_copies(read_table(spark, folder, "documents"))
