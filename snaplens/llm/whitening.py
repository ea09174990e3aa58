"""PCA whitening: centre embeddings, project them onto their principal components and scale each to unit variance.

The covariance matrix is never formed, as that would square the condition number. Instead, tall-skinny QR (TSQR; Demmel
et al., 2012) reduces each partition's centred rows to an R factor and merges the factors in a tree of shuffles.
The final R has the singular values and right singular vectors of the full dataset, which `bidiagonal` computes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.llm.batches import iter_chunks, apply_chunked_udf
from snaplens.llm.bidiagonal import (
    EPSILON,
    bidiagonalise,
    right_singular_vectors,
    singular_values,
)
from snaplens.llm.vectors import vectors_to_matrix, matrix_to_vectors, is_finite

# Number of R factors merged into one at each level of the tree reduction, and the maximum collected to the driver.
FAN_IN = 16

_BLOCK_SCHEMA = "block int, embedding array<double>"


@dataclass(frozen=True)
class WhiteningModel:
    """The mean of `count` vectors and their top principal `directions`, as unit columns by descending `variances`."""

    count: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(rows: DataFrame, components: int | None = None) -> WhiteningModel:
    """Fit the top principal `components` (default: all) of `embedding` on every row, using population variances.

    Vectors that are null or contain a null or non-finite element are skipped, and short vectors are zero-padded.
    Duplicate rows all count, and other columns are ignored. Zero-variance components cannot be whitened and are
    omitted, so empty or constant input yields none. Components with equal variance get an arbitrary orthonormal basis.
    Each component's largest-magnitude entry is positive. The input is scanned twice, so persist it first if it is
    expensive to compute.
    """
    count, mean, r_factor = _compute_centred_r_factor(rows)
    scale = np.abs(r_factor).max(initial=0) or 1.0
    diagonal, superdiagonal, basis = bidiagonalise(r_factor / scale)
    sigmas = singular_values(diagonal, superdiagonal)
    # Centring introduces a rounding error of about this size in every direction.
    noise_floor = (
        16
        * len(mean)
        * EPSILON
        * (sigmas.max(initial=0) + np.sqrt(count) * np.abs(mean).max(initial=0) / scale)
    )
    top_sigmas = sigmas[sigmas > noise_floor][:components]
    directions = basis @ right_singular_vectors(diagonal, superdiagonal, top_sigmas)
    directions *= np.where(
        directions.max(axis=0, initial=0) >= -directions.min(axis=0, initial=0), 1, -1
    )
    variances = (scale * sigmas) ** 2 / count
    return WhiteningModel(
        count, mean, directions, variances[: len(top_sigmas)], float(variances.sum())
    )


def whiten(rows: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add or replace `whitened`, each embedding's principal component scores at unit variance, without a shuffle.

    The result is null if the embedding is null or contains a null or non-finite element. Vectors are truncated or
    zero-padded to the model's input dimension. All rows and other columns are preserved.
    """
    mean = model.mean
    projection = model.directions / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> pa.Array:
        return matrix_to_vectors(
            (vectors_to_matrix(vectors, len(mean)) - mean) @ projection
        )

    coordinates = apply_chunked_udf(
        project, "array<double>", F.when(is_finite(), F.col("embedding"))
    )
    return rows.withColumn("whitened", F.when(is_finite(), coordinates))


def identity_error(rows: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 if it is empty."""
    count, _, r_factor = _compute_centred_r_factor(
        whiten(rows.select("embedding"), model).selectExpr("whitened AS embedding")
    )
    return float(
        np.abs(r_factor.T @ r_factor / count - np.eye(len(r_factor))).max(initial=0)
    )


def _compute_centred_r_factor(rows: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count and mean of the finite vectors, and a square R such that R'R = count * covariance."""
    vectors = rows.select("embedding").where(is_finite())
    # Prepend a 1 to each vector to get the row count in the same pass as the sums.
    elements = vectors.selectExpr(
        "posexplode(array(1D) || CAST(embedding AS array<double>))"
    )
    count, *sums = [
        total for _, total in sorted(elements.groupBy("pos").sum("col").collect())
    ] or [0]
    mean = np.array(sums) / count
    zero_matrix = np.zeros((len(sums), len(sums)))
    if not sums:
        return int(count), mean, zero_matrix

    num_blocks = vectors.rdd.getNumPartitions()
    factors_df = vectors.withColumn("block", F.spark_partition_id()).mapInArrow(
        partial(_compute_partition_r_factor, mean), _BLOCK_SCHEMA
    )
    while num_blocks > FAN_IN:
        num_blocks = -(-num_blocks // FAN_IN)
        repartitioned_df = factors_df.withColumn(
            "block", F.col("block") % num_blocks
        ).repartition(num_blocks, "block")
        factors_df = repartitioned_df.mapInArrow(
            partial(_compute_partition_r_factor, np.zeros_like(mean)), _BLOCK_SCHEMA
        )
    stacked = np.vstack(
        [vectors_to_matrix(factors_df.toArrow()["embedding"], len(mean)), zero_matrix]
    )
    return int(count), mean, np.linalg.qr(stacked, mode="r")


def _compute_partition_r_factor(
    centre: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of a partition's R factor. They share a block id, so a shuffle never splits the factor."""
    r_factor, block_id = np.empty((0, len(centre))), 0
    for chunk in iter_chunks(batches):
        centred = vectors_to_matrix(chunk["embedding"], len(centre)) - centre
        r_factor = np.linalg.qr(np.vstack([r_factor, centred]), mode="r")
        block_id = chunk["block"][0].as_py()
    yield pa.record_batch(
        {
            "block": np.full(len(r_factor), block_id, np.int32),
            "embedding": matrix_to_vectors(r_factor),
        }
    )
