"""Nearest neighbours by inner product, with vantage-point trees.

Vectors are spread over shards of bounded size.  Each shard's tree splits its
vectors by their distance to a vantage point; whole branches are skipped when
the triangle inequality puts them further off than what has been found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from streamtally.llm.work import stored
from streamtally.sources.tables import read_table
from streamtally.workers import ensure_importable

NEIGHBOURS = 20
SHARD_NUMBERS = 1 << 21  # vector components of a shard
TREE_ROWS = 8192  # a query takes more turns in a larger tree than in several of this size
QUERY_ROWS = 2048  # queries that search a shard together
LEAF_ROWS = 256
SLACK = 1e-9  # rounding allowed for before a candidate or branch is given up


@dataclass
class Branch:
    """Vectors (by position) whose distances from the parent's vantage point lie
    between ``near`` and ``far``; split by ``vantage`` unless it is a leaf."""

    rows: np.ndarray
    near: float = 0.0
    far: float = np.inf
    vantage: np.ndarray | None = None
    branches: tuple[Branch, ...] = ()


def grow(points: np.ndarray, branch: Branch) -> Branch:
    """Split a branch at the median distance to one of its own vectors."""
    if len(branch.rows) > LEAF_ROWS:
        vantage = points[branch.rows[len(branch.rows) // 2]]
        distances = np.linalg.norm(points[branch.rows] - vantage, axis=1)
        order = np.argsort(distances, kind="stable")
        if distances[order[0]] < distances[order[-1]]:
            halves = np.array_split(order, 2)
            branch.vantage = vantage
            branch.branches = tuple(
                grow(points, Branch(branch.rows[half], distances[half[0]], distances[half[-1]])) for half in halves
            )
    return branch


class ShardSearch:
    """The best ``neighbours`` of many queries within one shard.

    Vectors get one more dimension that makes them equally long, queries a zero
    there; the largest inner product is then the smallest distance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, neighbours: int, factor: float):
        squares = (vectors * vectors).sum(axis=1)
        self.most = squares.max()
        self.ids, self.vectors, self.neighbours, self.factor = ids, vectors, neighbours, factor
        points = np.column_stack([vectors, np.sqrt(np.maximum(0, self.most - squares))])
        self.tree = grow(points, Branch(np.arange(len(ids))))

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Positions of queries, positions of vectors, and exact scores."""
        self.query_ids, self.queries = query_ids, queries
        self.points = np.column_stack([queries, np.zeros(len(queries))])
        self.squares = (queries * queries).sum(axis=1)
        self.worst = np.full(len(queries), -np.inf)  # score to beat
        self.found = (np.empty(0, int), np.empty(0, int), np.empty(0))
        self._visit(self.tree, np.arange(len(queries)))
        return self.found

    def _visit(self, branch: Branch, asking: np.ndarray) -> None:
        if not branch.branches:
            return self._compare(branch.rows, asking)
        distances = np.linalg.norm(self.points[asking] - branch.vantage, axis=1)
        inner, outer = branch.branches
        inside = distances <= inner.far
        for first, second, which in ((inner, outer, inside), (outer, inner, ~inside)):
            for side in (first, second):
                own, away = asking[which], distances[which]
                least = np.maximum(0, np.maximum(side.near - away, away - side.far))
                reach = np.sqrt(np.maximum(0, self.squares[own] + self.most - 2 * self.worst[own]))
                own = own[self.factor * least <= reach + SLACK]
                if len(own):
                    self._visit(side, own)

    def _compare(self, rows: np.ndarray, asking: np.ndarray) -> None:
        scores = self.queries[asking] @ self.vectors[rows].T
        slack = SLACK * (1 + np.abs(scores))
        near = (scores + slack >= self.worst[asking, None]) & (self.ids[rows] != self.query_ids[asking, None])
        q, r = np.nonzero(near)
        q, r = asking[q], rows[r]
        # summed alike for every pair, so that equal vectors have equal scores
        exact = np.concatenate([
            (self.queries[q[k : k + 65536]] * self.vectors[r[k : k + 65536]]).sum(axis=1)
            for k in range(0, max(1, len(q)), 65536)
        ])
        own = np.isin(self.found[0], asking)
        q, r, s = (np.concatenate([old[own], new]) for old, new in zip(self.found, (q, r, exact)))
        order = np.lexsort((self.ids[r], -s, q))
        q, r, s = q[order], r[order], s[order]
        starts = np.flatnonzero(np.r_[True, q[1:] != q[:-1]]) if len(q) else np.empty(0, int)
        rank = np.arange(len(q)) - np.repeat(starts, np.diff(np.r_[starts, len(q)]))
        best = rank < self.neighbours
        last = rank == self.neighbours - 1
        self.worst[q[last]] = s[last]
        self.found = tuple(np.concatenate([old[~own], new[best]]) for old, new in zip(self.found, (q, r, s)))


def _search_shards(neighbours: int, factor: float):
    """Searches the vectors of a shard for the queries that follow them."""

    def matrix(rows: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(rows)
        vectors = table["vector"].combine_chunks()
        return table["id"].to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors: list[pa.RecordBatch] = []
        shard, trees = None, []
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(int) for c in ("shard", "asks")])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                own, asks = keys[start]
                if own != shard:
                    shard, trees, vectors = own, [], []
                if not asks:
                    vectors.append(batch.slice(start, stop - start))
                    continue
                if vectors:
                    ids, points = matrix(vectors)
                    parts = [slice(k, k + TREE_ROWS) for k in range(0, len(ids), TREE_ROWS)]
                    trees, vectors = [ShardSearch(ids[p], points[p], neighbours, factor) for p in parts], []
                for k in range(start, stop if trees else start, QUERY_ROWS):
                    query_ids, asked = matrix([batch.slice(k, min(QUERY_ROWS, stop - k))])
                    for tree in trees:
                        q, r, scores = tree.search(query_ids, asked)
                        columns = [pa.array(query_ids[q]), pa.array(tree.ids[r]), pa.array(scores)]
                        yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null, infinite or NaN components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    neighbours: int = NEIGHBOURS,
    factor: float = 1.0,
) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product for each query.

    ``queries`` has the same columns as ``vectors``; a vector is no neighbour
    of a query with its own id.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores rank by id.  Null, zero and non-finite
    vectors take no part, nor do rows without an id and vectors whose length is
    not the commonest.  Without vectors or queries the result is empty.

    Branches are skipped if ``factor`` times their least possible distance
    exceeds the worst one kept: 1 gives exact results, more skips more.  Vectors
    move once, to shards of bounded size; queries go to every shard and stream
    past its trees.
    """
    ensure_importable(vectors.sparkSession)

    def read(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        rows = rows.where(usable(vector)).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
        return rows.where("id IS NOT NULL")

    rows, asked = stored(read(vectors), "vectors"), stored(read(queries), "vector-queries")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, count = common or (1, 0)
    shards = max(1, -(-count * size // SHARD_NUMBERS))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    both = rows.select("id", "vector", shard.alias("shard"), F.lit(False).alias("asks")).unionByName(
        asked.select("id", "vector", every.alias("shard"), F.lit(True).alias("asks"))
    )
    both = both.where(F.size("vector") == size).repartitionById(shards, "shard").sortWithinPartitions("shard", "asks")
    found = both.mapInArrow(_search_shards(neighbours, factor), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
