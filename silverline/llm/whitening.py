"""Embedding whitening with distributed block matrices.

Entries become whole numbers (``floor(64 * c) + 1000000``), so counts and sums
over the table are exact.  The centred rows are numbered and dealt into the
blocks of a Spark MLlib ``BlockMatrix``; its transpose times itself gives the
scatter matrix, which has the size of one vector squared and is split into
eigenvectors on the driver.  Multiplying the blocks by the eigenvectors, each
over the root of its eigenvalue, gives the whitened vectors.  The same product
of the whitened matrix with itself says how far its covariance is from the
identity.

Defined results: vectors that are NULL or hold NULL, non-finite or huge
entries (from 2^40) are left out; shorter vectors are padded with zeros;
repeated rows and rows without an id count and are returned like any other;
directions without variance give no component, so equal vectors, and an empty
table, give no rows; a deviation beyond 64 bits is NULL.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.order import marked, with_place
from silverline.plans.common import materialize

SCALE, SHIFT, HUGE = 64, 1_000_000, float(1 << 40)
#: Rows of a block, and blocks whose products one task adds up.
BLOCK_ROWS, BLOCKS_PER_TASK = 1024, 16
#: Eigenvalues below this share of the largest are rounding errors.
FLAT = 1e-12


def usable(vector: Column) -> Column:
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= HUGE)
    return vector.isNotNull() & ~F.exists(vector, bad)


def fixed_point(vector: Column, width: int) -> Column:
    """Entries as long integers, padded to ``width``."""
    padded = F.concat(vector, F.array_repeat(F.lit(0.0), F.lit(width) - F.size(vector)))
    return F.transform(padded, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)


def row_blocks(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """Blocks of a matrix from ``index`` and ``row``, an array of doubles."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("row").alias("row")), "row")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(BLOCK_ROWS, width).persist(
        StorageLevel.MEMORY_AND_DISK)  # read several times; lost blocks are built again


def covariance(centred: BlockMatrix, n: int) -> np.ndarray:
    """Transpose times matrix, over ``n``.

    The product has a single block.  MLlib can add it up in several tasks
    before the last sum, an option that only its Scala method offers.
    """
    tasks = -(-n // (BLOCK_ROWS * BLOCKS_PER_TASK))
    product = centred.transpose()._java_matrix_wrapper.call("multiply", centred._java_matrix_wrapper._java_model, tasks)
    width = centred.numCols()
    return BlockMatrix(product, width, width).toLocalMatrix().toArray() / n


def components(of: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors in columns."""
    values, vectors = np.linalg.eigh(of)
    keep = [i for i in np.argsort(-values, kind="stable")[:most] if values[i] > FLAT * max(values.max(), FLAT)]
    return values[keep], vectors[:, keep]


def whiten(rows: DataFrame, key: str, vector: str, most: int = 32) -> DataFrame:
    """Every usable row's ``whitened`` vector of up to ``most`` components, with the figures of the fit.

    Returns ``key``, ``n``, ``deviation`` (exact, from the mean, times n
    squared), ``whitened`` and ``explained`` (arrays by component) and
    ``identity_error``.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    rows = rows.where(F.coalesce(usable(F.col("vector")), F.lit(False)))
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    rows = marked(rows.select("key", fixed_point(F.col("vector"), width or 0).alias("x")), "whitening_rows")
    sums = [s for _, s in sorted(rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())]  # one per dimension
    apart = F.zip_with("x", F.lit(sums) if sums else F.array().cast("array<long>"), lambda x, s: x * n - s)
    squares = F.aggregate("apart", F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    rows = with_place(rows, "index").select("key", "index", apart.alias("apart")).select(
        "key", "index", squares.alias("deviation"),
        F.transform("apart", lambda d: d / F.lit(float(max(n, 1)))).alias("row"))
    variance = np.zeros((0, 0))
    if n and width:
        centred = row_blocks(rows, n, width)
        variance = covariance(centred, n)
    values, vectors = components(variance, most) if variance.any() else (np.zeros(0), None)
    count, facts = len(values), rows.select("key", "index", F.lit(n).cast("long").alias("n"), "deviation")
    if not count:
        empty = F.array().cast("array<double>")
        return facts.limit(0).select("key", "n", "deviation", empty.alias("whitened"), empty.alias("explained"),
                                     F.lit(0.0).alias("identity_error"))
    matrix = Matrices.dense(width, count, (vectors / np.sqrt(values)).ravel("F"))
    projected = centred.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), matrix)], 1), width, count))
    projected = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = materialize(spark, projected.select(
        F.col(projected.columns[0]).alias("of_index"), vector_to_array(projected.columns[1]).alias("whitened")), "whitened_vectors")
    found = covariance(row_blocks(projected.select(F.col("of_index").alias("index"), F.col("whitened").alias("row")), n, count), n)
    error = float(np.abs(found - np.eye(count)).max())
    return facts.join(projected, F.col("index") == F.col("of_index")).select(
        "key", "n", "deviation", "whitened", F.lit((values / np.trace(variance)).tolist()).alias("explained"),
        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per embedding and component."""
    rows = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    return rows.select(F.col("key").alias("vec_id"), "n", "deviation", "identity_error",
                       F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")
