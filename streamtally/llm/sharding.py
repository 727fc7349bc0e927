"""Sharding by a k-d tree over document metadata.

The corpus is split in two again and again, each part along the dimension in
which it is widest, at the value that leaves the right share of its bytes on
either side.  Shards end up equal in bytes, each holds documents alike in
language and length, and copies of a text meet in one shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from streamtally.llm.work import stored
from streamtally.sources.tables import read_table

SHARDS = 40
DIMENSIONS = ("lang", "n_chars")
ROW_BYTES = 16  # stored for each document beside its text
BUCKETS = 4096  # counted for each part in one pass while looking for its median
TOLERANCE = 0.002  # of a shard's bytes, by which a split may miss its place
COPIES_TOLERANCE = 0.02  # the same, where copies of one text would have to part
VALUE_BITS, TEXT_BITS, ROW_BITS = 20, 12, 12
NUMBERED_APART = 64  # pieces of a shard whose documents are numbered in parallel


def _points(docs: DataFrame, id_col: str, text_col: str, dimensions: tuple[str, ...]) -> DataFrame:
    """Id, size, checksum and one sortable number for each dimension.

    Numbers are scaled by logarithm to the range they span, other values are
    hashed.  The low bits tell apart rows with equal values: first by text, so
    that copies stay side by side, then by row.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    numbers = [d for d in dimensions if isinstance(docs.schema[d].dataType, NumericType)]
    ranges = {}
    if numbers:
        row = docs.agg(*[f(d) for d in numbers for f in (F.min, F.max)]).first()
        ranges = {d: (float(row[2 * k] or 0), float(row[2 * k + 1] or 0)) for k, d in enumerate(numbers)}
    most = (1 << VALUE_BITS) - 1

    def value(d: str) -> Column:
        if d not in ranges:
            return F.shiftrightunsigned(F.xxhash64(d), 64 - VALUE_BITS)
        least, largest = ranges[d]
        span = math.log1p(largest - least) or 1.0
        return F.coalesce((F.log1p(F.col(d).cast("double") - least) / span * most).cast("long"), F.lit(0))

    ties = F.shiftleft(F.shiftrightunsigned(F.xxhash64("crc"), 64 - TEXT_BITS), ROW_BITS) + F.shiftrightunsigned(
        F.xxhash64("id", "row"), 64 - ROW_BITS
    )
    return (
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("crc"),
            F.monotonically_increasing_id().alias("row"),
            *[value(d).alias(f"value{k}") for k, d in enumerate(dimensions)],
        )
        .withColumn("ties", ties)
        .select(
            "id", "size", "crc",
            *[(F.shiftleft(f"value{k}", TEXT_BITS + ROW_BITS) + F.col("ties")).alias(f"axis{k}") for k in range(len(dimensions))],
        )
    )


def _step(values: int) -> int:
    """Width of the buckets for so many values; whole texts while there are several."""
    step, text = -(-values // BUCKETS), 1 << ROW_BITS
    return -(-step // text) * text if values > text else step


def _medians(placed: DataFrame, shards: dict[int, int], axes: int) -> list[tuple[int, int, int]]:
    """Where to split each part: rows (part, axis, first value of the upper side).

    A part is split along its widest dimension, so that the lower side has the
    bytes of half its shards.  The value is found by counting bytes in buckets
    of the value range, then again within the bucket where the split falls,
    until that bucket is small.  Only bucket sums reach the driver: at most
    BUCKETS for each part.
    """
    spans = [f(f"axis{k}").alias(f"{f.__name__}{k}") for k in range(axes) for f in (F.min, F.max)]
    known = placed.where(F.col("part").isin(list(shards))).groupBy("part").agg(F.sum("size").alias("bytes"), *spans)
    searched, allowed, cuts = {}, {}, []
    for r in known.collect():
        axis = max(range(axes), key=lambda k: r[f"max{k}"] - r[f"min{k}"])
        low = r[f"min{axis}"] >> ROW_BITS << ROW_BITS
        values = r[f"max{axis}"] + 1 - low
        searched[r.part] = (axis, low, values, r.bytes * (shards[r.part] // 2) / shards[r.part])
        allowed[r.part] = r.bytes / shards[r.part]
    while searched:
        ranges = placed.sparkSession.createDataFrame(
            [(part, axis, low, values, _step(values)) for part, (axis, low, values, _) in searched.items()],
            "part int, axis int, low long, values long, step long",
        )
        offset = F.array(*[f"axis{k}" for k in range(axes)])[F.col("axis")] - F.col("low")
        counted = (
            placed.join(F.broadcast(ranges), "part")
            .withColumn("offset", offset)
            .where("offset >= 0 AND offset < values")
            .groupBy("part", F.expr("offset div step").alias("bucket"))
            .agg(F.sum("size").alias("bytes"))
            .collect()
        )
        buckets: dict[int, list] = {}
        for r in sorted(counted, key=lambda r: (r.part, r.bucket)):
            buckets.setdefault(r.part, []).append(r)
        for part, (axis, low, values, below) in list(searched.items()):
            step = _step(values)
            for r in buckets[part]:
                if below < r.bytes:
                    break
                below -= r.bytes
            low += r.bucket * step
            tolerance = COPIES_TOLERANCE if step == 1 << ROW_BITS else TOLERANCE
            if step == 1 or r.bytes <= tolerance * allowed[part]:
                cuts.append((part, axis, low + (step if below * 2 > r.bytes else 0)))
                del searched[part]
            else:
                searched[part] = (axis, low, step, below)
    return cuts


def shard_documents(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    dimensions: tuple[str, ...] = DIMENSIONS,
) -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes.

    Give either the number of shards or ``target_bytes`` for each.  Returns one
    row per input row: ``doc_id``, ``size`` (UTF-8 bytes and ROW_BYTES),
    ``text_crc32``, ``shard`` and ``slot``, the row's number within the shard,
    from 0 without gaps.  Null texts count as empty, null metadata as the
    lowest value.  Copies of a text with the same metadata share a
    shard, unless there are so many that shards would become unequal.  An empty table gives an empty result.
    """
    points = stored(_points(docs, id_col, text_col, dimensions), "points")
    if shards is None:
        if not target_bytes:
            raise ValueError("give shards or target_bytes")
        shards = max(1, round((points.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    placed, parts = points.withColumn("part", F.lit(0)), {0: shards}  # a part is named by its first shard
    while wide := {first: n for first, n in parts.items() if n > 1}:
        cuts = docs.sparkSession.createDataFrame(
            [(part, axis, cut, wide[part] // 2) for part, axis, cut in _medians(placed, wide, len(dimensions))],
            "part int, axis int, cut long, lower int",
        )
        upper = F.array(*[f"axis{k}" for k in range(len(dimensions))])[F.col("axis")] >= F.col("cut")
        moved = F.col("part") + F.when(upper, F.col("lower")).otherwise(0)
        placed = placed.join(F.broadcast(cuts), "part", "left").withColumn("part", moved)
        placed = stored(placed.drop("axis", "cut", "lower"), "parts")
        parts = {f: n for first, m in parts.items() for f, n in ((first, m // 2), (first + m // 2, m - m // 2)) if n}
    placed = placed.select(
        "id", "size", "crc", F.col("part").alias("shard"),
        F.pmod(F.xxhash64("axis0", "id"), F.lit(NUMBERED_APART)).alias("piece"),
    )
    counts = placed.groupBy("shard", "piece").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "piece", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    nth = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("id", "crc"))
    return placed.withColumn("nth", nth).join(starts, ["shard", "piece"]).select(
        F.col("id").alias("doc_id"),
        "size",
        F.col("crc").alias("text_crc32"),
        "shard",
        (F.col("start") + F.col("nth") - 1).alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 40 shards equal in bytes."""
    return shard_documents(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
