"""Helpers for validating embedding columns and converting them to and from NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from snaplens.llm.arrays import to_list_array, unpack_list_array


def is_finite(column: str = "embedding") -> Column:
    """Check that a vector is non-null and all its elements are finite. The result is never null."""
    # Spark sorts NaN above infinity.
    is_bounded = f"greatest(double(array_max({column})), -double(array_min({column})), 0) < double('inf')"
    return F.expr(
        f"(array_size(array_compact({column})) = array_size({column}) AND {is_bounded}) IS TRUE"
    )


def vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert finite vectors to float64 rows, truncated or zero-padded to `dimensions`. Nulls become zero rows."""
    values, offsets = unpack_list_array(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
