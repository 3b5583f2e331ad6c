"""Whiten embeddings: uncorrelated components of unit variance, computed on distributed matrices.

The fit counts each distinct vector once, so copies carry no extra weight and a
vector that fills a third of the table is one row.  Centred vectors become the
rows of MLlib block matrices; a block product gives the scatter matrix, whose
eigenvectors are found on Spark's driver (vectors squared in size, whatever the
number of rows), and a second block product projects the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.operators.ordering import global_position
from linksearch.session import stored
from linksearch.sources.tables import read_table

ROWS_PER_BLOCK = 1024
#: Rows of one block matrix.  MLlib lists a matrix's blocks on the driver and counts its rows in 32 bits.
PANEL_ROWS = 2**24


@dataclass
class Whitening:
    """A fit and the distinct vectors it gave: ``rows`` is (index, x, whitened)."""

    n: int
    sums: list[int]  # per dimension, over the distinct vectors
    explained: list[float]  # share of the variance per component
    identity_error: float | None  # largest entry of whitened's covariance minus the identity
    rows: DataFrame


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined entries."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & ~odd


def block_panels(indexed: DataFrame, n: int, width: int, panel_rows: int) -> list[BlockMatrix]:
    """The rows (index from 0, vector) as block matrices of at most ``panel_rows`` rows each."""
    panels = []
    for start in range(0, n, panel_rows):
        rows = indexed.where(F.col("index").between(start, start + panel_rows - 1)).select(
            (F.col("index") - start).alias("index"), array_to_vector("vector").alias("vector"))
        panels.append(IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "vector"),
                                       min(panel_rows, n - start), width).toBlockMatrix(ROWS_PER_BLOCK, width))
    return panels


def scatter(panel: BlockMatrix, tasks: int) -> np.ndarray:
    """The product of the transposed matrix and itself.

    The blocks are multiplied in ``tasks`` groups whose products are added up;
    without that argument, which PySpark's own method lacks, one task gets every block.
    """
    turned = panel.transpose()
    product = turned._java_matrix_wrapper.call("multiply", panel._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, panel.colsPerBlock, panel.colsPerBlock).toLocalMatrix().toArray()


def project(panel: BlockMatrix, weights: np.ndarray, first: int, spark: SparkSession) -> DataFrame:
    """``(index, whitened)``: the rows of ``panel``, the first of which is row ``first``, times ``weights``."""
    width, many = weights.shape
    local = Matrices.dense(width, many, weights.ravel(order="F").tolist())
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), width, many)
    product = panel.multiply(right).toIndexedRowMatrix()
    rows = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    return rows.select((F.col("index") + first).alias("index"), vector_to_array("vector").alias("whitened"))


def fit_whitening(vectors: DataFrame, components: int, panel_rows: int = PANEL_ROWS) -> Whitening:
    """Whiten the distinct vectors of column ``x`` (whole numbers, one length).

    Components are numbered by falling variance.  One that has no variance
    (fewer distinct vectors than dimensions) is whitened to null.  Without
    vectors, or with vectors of no entries, there are no components.
    """
    spark = vectors.sparkSession
    distinct = vectors.select("x").distinct()
    rows = stored(global_position(distinct, [F.asc("x")], "index").select((F.col("index") - 1).alias("index"), "x"),
                  "distinct-vectors")
    n = rows.count()
    sums = [s for _, s in sorted(rows.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(F.sum("c")).collect())]
    if not sums:
        return Whitening(n, sums, [], None, rows.withColumn("whitened", F.array().cast("array<double>")))
    mean = F.array(*[F.lit(s / n) for s in sums])
    centred = rows.select("index", F.zip_with("x", mean, lambda c, m: c - m).alias("vector"))
    panels = block_panels(centred, n, len(sums), panel_rows)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    covariance = sum(scatter(panel, tasks) for panel in panels) / n
    values, vectors_ = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors_ = values[::-1][:components], vectors_[:, ::-1][:, :components]
    total = float(np.trace(covariance))
    varied = values > total * len(sums) * np.finfo(float).eps
    weights = np.where(varied, vectors_ / np.sqrt(np.where(varied, values, 1)), np.nan)
    parts = [project(panel, weights, i * panel_rows, spark) for i, panel in enumerate(panels)]
    projected = parts[0]
    for part in parts[1:]:
        projected = projected.unionByName(part)
    projected = stored(projected.withColumn("whitened", F.transform("whitened", lambda v: F.nanvl(v, F.lit(None)))), "whitened")
    pairs = [(i, j) for i in np.flatnonzero(varied).tolist() for j in range(i, len(values)) if varied[j]]
    error = None
    if pairs:
        covered = projected.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"{i}_{j}")
                                  for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(covered, pairs))
    explained = [float(v) / total if total else 0.0 for v in values]
    return Whitening(n, sums, explained, error, rows.join(projected, "index"))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 4, steps: int = 256) -> DataFrame:
    """Whitened components of every row of the embeddings table, one row each.

    Vectors are first rounded down to ``steps`` steps per unit, which makes
    their sums exact.  Rows without a usable vector are left out; shorter
    vectors are filled up with zeros to the longest.  ``deviation`` is n squared
    times the squared distance from the mean, exact, or null beyond 64 bits.
    """
    table = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("_v"))
    rounded = table.where(usable(F.col("_v"))).select("vec_id", F.transform("_v", lambda c: F.floor(c * steps)).alias("x"))
    widest = F.lit(rounded.agg(F.max(F.size("x"))).first()[0] or 0)
    vectors = stored(rounded.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), widest - F.size("x")))),
                     "vectors")
    fit = fit_whitening(vectors, components)
    sums = F.array(*map(F.lit, fit.sums)).cast("array<bigint>")
    away = F.zip_with("x", sums, lambda c, s: F.try_subtract(F.try_multiply(F.lit(fit.n).cast("bigint"), c), s))
    deviation = F.aggregate(away, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    of_vector = fit.rows.select("x", deviation.alias("deviation"), "whitened")
    explained = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    return vectors.join(of_vector, "x").select(
        "vec_id", F.lit(fit.n).cast("bigint").alias("n"), "deviation", F.posexplode("whitened").alias("_at", "whitened"),
    ).select("vec_id", (F.col("_at") + 1).alias("component"), "n", "deviation", "whitened",
             explained[F.col("_at")].alias("explained"), F.lit(fit.identity_error).cast("double").alias("identity_error"))
