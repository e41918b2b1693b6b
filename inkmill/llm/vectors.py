"""Validate and deduplicate embedding columns, and convert them to matrices within a task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmill.functions.arrays import flatten_list_array
from inkmill.functions.arrow import ArrowColumn

# Number of vector components gathered per chunk, sized to fit in the CPU cache.
GATHERED_VALUES = 1 << 16


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all of its components are finite numbers."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def deduplicate_vectors(embeddings: DataFrame, is_valid: Column) -> DataFrame:
    """Return each non-null ``vec_id`` as ``id`` with its max valid ``vector``, or null if none."""
    return (
        embeddings.filter("vec_id IS NOT NULL")
        .groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(F.max(F.when(is_valid, F.col("embedding"))).alias("vector"))
    )


def to_padded_matrix(vectors: ArrowColumn, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the max length)."""
    values, lengths = flatten_list_array(vectors)
    max_length = lengths.max(initial=0)
    matrix = np.zeros((len(lengths), max(max_length, width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows of any magnitude to unit L2 norm in double precision. Zero rows stay zero."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    scaled = np.ldexp(matrix.astype(np.float64), -exponents)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each listed pair of rows."""
    products = np.empty(len(left_rows), left.dtype)
    chunk_size = max(GATHERED_VALUES // max(left.shape[1], 1), 1)
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        gathered = left.take(left_rows[chunk], axis=0), right.take(
            right_rows[chunk], axis=0
        )
        products[chunk] = np.einsum("ij,ij->i", *gathered)
    return products
