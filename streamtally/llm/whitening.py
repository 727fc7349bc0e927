"""Whitening of embeddings with distributed block matrices.

Vectors are read on a grid of whole numbers, so equal ones can be told and sums
are exact.  The centred rows form a block matrix; its transpose times itself is
the scatter, which is small enough to take apart in one place.  A second
multiplication projects every row on the leading components, each scaled to
variance one.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from streamtally.llm.work import stored, with_places
from streamtally.sources.tables import read_table

COMPONENTS = 4
STEPS = 256  # steps of the grid in a unit
BLOCK_ROWS = 1024
BLOCKS_PER_TASK = 16  # row blocks that one task multiplies and adds up
LEAST_VARIANCE = 1e-12  # of the largest; components below it are rounding errors


def on_grid(vector: Column, steps: int = STEPS) -> Column:
    """The vector in whole steps of 1/``steps``, rounded down; null if it is
    null or has a null, infinite or NaN entry."""
    vector = vector.cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c * steps).cast("long")))


def _centred(rows: DataFrame, mean: np.ndarray) -> BlockMatrix:
    """``rows`` (``index``, ``x``) less their ``mean``, as a block matrix."""
    centre = F.array(*[F.lit(float(m)) for m in mean])
    vector = array_to_vector(F.zip_with("x", centre, lambda x, m: x.cast("double") - m))
    rows = MLUtils.convertVectorColumnsFromML(rows.select("index", vector.alias("vector")), "vector")
    # a product reads its factors several times
    return IndexedRowMatrix(rows).toBlockMatrix(BLOCK_ROWS, len(mean)).persist(StorageLevel.MEMORY_AND_DISK)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times the matrix.

    All row blocks add up to one block, so they are split over tasks, each of
    which sends on a single sum.
    """
    java = matrix._java_matrix_wrapper
    splits = -(-int(java.call("numRowBlocks")) // BLOCKS_PER_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", java._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def leading_components(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues by falling size, and their unit eigenvectors as columns;
    those without variance are left out."""
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    real = values > LEAST_VARIANCE * max(values.max(initial=0), np.finfo(float).tiny)
    return values[real], vectors[:, real]


def _identity_error(whitened: DataFrame, size: int) -> float:
    """Largest difference between the covariance of ``y`` and the identity."""
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    y = [F.col("y")[i] for i in range(size)]
    sums = whitened.agg(*[F.covar_pop(y[i], y[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(sums, pairs))


def whiten(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = COMPONENTS,
    steps: int = STEPS,
) -> DataFrame:
    """Every vector's coordinates on the leading principal components, each
    scaled to variance one.

    Returns one row per input row and component (from 1, by falling variance):
    ``id``, ``component``, ``n`` (different vectors, which alone shape mean and
    covariance), ``deviation`` (the sum over dimensions of the squares of n
    times the row less the column sums; exact), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity at most; one value).

    Vectors are first rounded down to 1/``steps``.  Rows whose vector is null,
    empty or not finite throughout are left out, and so are vectors whose
    length is not the commonest (the longest of the commonest).  Ids may repeat
    or be null.  Components without variance do not appear, so a table without
    two different vectors gives an empty result.
    """
    spark = vectors.sparkSession
    x = on_grid(F.col(vector_col), steps)
    rows = vectors.select(F.col(id_col).alias("id"), x.alias("x")).where(F.size("x") > 0)
    rows = stored(rows, "vectors")
    schema = StructType([rows.schema["id"]]).add("component", "integer").add("n", "long").add("deviation", "decimal(38,0)")
    for name in ("whitened", "explained", "identity_error"):
        schema.add(name, "double")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    rows = with_places(rows).where(F.size("x") == common["size"]).withColumnRenamed("place", "index")
    fit = stored(rows.groupBy("x").agg(F.min("index").alias("index")), "distinct-vectors")
    n = fit.count()
    sums = fit.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x")).orderBy("at").collect()
    total = [int(row[1]) for row in sums]  # one for each dimension
    mean = np.array(total) / n

    covariance = scatter(_centred(fit, mean)) / n
    values, vectors_ = leading_components(covariance, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = vectors_ / np.sqrt(values)
    blocks = spark.sparkContext.parallelize([((0, 0), Matrices.dense(*scaled.shape, scaled.ravel("F")))], 1)
    whitening = BlockMatrix(blocks, *scaled.shape)
    projected = _centred(rows, mean).multiply(whitening).toIndexedRowMatrix().rows
    coordinates = StructType().add("index", LongType()).add("y", ArrayType(DoubleType()))
    projected = projected.map(lambda row: (row.index, row.vector.toArray().tolist()))
    projected = stored(spark.createDataFrame(projected, coordinates), "whitened")

    error = _identity_error(projected.join(fit.select("index"), "index", "left_semi"), len(values))
    squares = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in total]), lambda x, s: (x * n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(
        squares, F.lit(0).cast("decimal(38,0)"), lambda sum_, d: (sum_ + d * d).cast("decimal(38,0)")
    )
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values])
    return (
        rows.select("index", "id", deviation.alias("deviation"))
        .join(projected, "index")
        .select("id", "deviation", F.posexplode("y").alias("at", "whitened"))
        .select(
            "id",
            (F.col("at") + 1).cast("int").alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its four leading components, whitened."""
    return whiten(read_table(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"), "component", "n", F.col("deviation").cast("long").alias("deviation"),
        "whitened", "explained", "identity_error",
    )
