"""Whitens vectors: rotates and scales them so that their components are uncorrelated with variance one.

The rows are centred, numbered and put together in blocks of a distributed matrix. Its transpose
times itself is the scatter matrix, whose size depends on the number of dimensions alone; the driver finds its
eigenvectors. The block matrix times the whitening matrix made of them projects all rows, and the projected
rows' own scatter shows how far they are from white.

Vectors hold whole numbers, so that sums are exact and don't depend on the order of rows.

Results for odd rows: vectors that are NULL, hold a NULL, or differ in length from most others are left out; repeated rows each
get their own result; dimensions that hold nothing new (all vectors equal there, or one the sum of
others) make no component; input columns named like output columns are replaced; without rows, or with equal rows only,
the result is empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.topk_search import quantised
from gleaner.session import stage
from gleaner.sources.tables import read_table

BLOCK_ROWS = 2048
#: A component counts if its variance is at least this share of the largest, which rounding can't reach.
LEAST_VARIANCE = 1e-10
ADDED = ("n", "deviation", "whitened", "explained", "identity_error")


def whiten(rows: DataFrame, vector: str, components: int = 32) -> DataFrame:
    """Adds to each row ``whitened`` (its components by falling variance), ``explained`` (their shares of the
    variance), ``n`` (rows), ``deviation`` (n * n times the squared distance from the mean, exact; NULL if it exceeds
    a long) and ``identity_error`` (the largest entry of the result's covariance minus the identity)."""
    rest = [c for c in rows.columns if c.lower() not in (vector.lower(), *ADDED, "_x", "_at", "_white", "_part", "_before")]
    fine = rows.select(*rest, F.col(vector).cast("array<long>").alias("_x")).where(
        "_x is not null and forall(_x, v -> v is not null)")
    stored = stage(fine.withColumn("_at", F.monotonically_increasing_id()), "whitening")
    lengths = stored.groupBy(F.size("_x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = lengths or (0, 0)
    stored = _numbered(stored.where(F.size("_x") == size))
    of_dimension = stored.select(F.posexplode("_x").alias("dim", "v")).groupBy("dim").agg(F.sum("v"))
    sums = [total for _, total in sorted(map(tuple, of_dimension.collect()))]

    variances, axes = np.zeros(1), np.zeros((1, 1))
    if n and size:
        means = F.lit([float(total / n) for total in sums])
        centred = stored.select("_at", array_to_vector(F.zip_with("_x", means, lambda x, m: x - m)).alias("row"))
        matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "row")).toBlockMatrix(BLOCK_ROWS, size)
        variances, axes = np.linalg.eigh(_scatter(matrix) / n)
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST_VARIANCE * variances.max()]
    if not kept:
        nothing = F.lit(None).cast("array<double>")
        return stored.limit(0).select(*rest, *map(F.lit, (n, n)), nothing, nothing, F.lit(0.0)).toDF(*rest, *ADDED)

    axes = axes[:, kept] / np.sqrt(variances[kept])
    block = ((0, 0), DenseMatrix(*axes.shape, axes.ravel(order="F")))
    projected = matrix.multiply(BlockMatrix(rows.sparkSession.sparkContext.parallelize([block], 1), *axes.shape))
    error = float(np.abs(_scatter(projected) / n - np.eye(len(kept))).max())
    white = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model).select(
        F.col("index").alias("_at"), vector_to_array("vector").alias("_white"))
    squares = F.transform(F.zip_with("_x", F.lit(sums), lambda x, total: F.try_subtract(F.try_multiply(F.lit(n), x), total)),
                          lambda d: F.try_multiply(d, d))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    explained = F.lit((variances[kept] / variances.sum()).tolist())
    return stored.join(white, "_at").select(
        *rest, F.lit(n).cast("long"), deviation, "_white", explained, F.lit(error)).toDF(*rest, *ADDED)


def _numbered(stored: DataFrame) -> DataFrame:
    """Turns ``_at``, the partition and the place in it, into one row of numbers. Gaps between them
    are rows of zeros in the matrix, and do no harm."""
    stored = stored.withColumns({"_part": F.shiftright("_at", 33), "_at": F.col("_at") % (1 << 33)})
    # One row per partition.
    counts, before, starts = stored.groupBy("_part").agg(F.max("_at") + 1).collect(), 0, []
    for part, count in sorted(map(tuple, counts)):
        starts.append((part, before))
        before += count
    offsets = stored.sparkSession.createDataFrame(starts, "_part long, _before long")
    return stored.join(offsets, "_part").withColumn("_at", F.col("_at") + F.col("_before")).drop("_part", "_before")


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself. Its only block would be summed up in one task; splitting the rows
    lets each task add up its share first, which only the Java method offers."""
    blocks = matrix._java_matrix_wrapper._java_model
    product = blocks.transpose().multiply(blocks, blocks.blocks().getNumPartitions())
    return BlockMatrix(product, product.rowsPerBlock(), product.colsPerBlock()).toLocalMatrix().toArray()


def query_whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of each embedding, in steps of 1/64."""
    steps = F.transform(quantised(F.col("embedding"), 64), lambda x: x + 1_000_000)
    white = whiten(read_table(spark, folder, "embeddings").select("vec_id", steps.alias("steps")), "steps")
    return white.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", "at").alias("explained"), "identity_error")
