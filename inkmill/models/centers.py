"""K-means model state and update steps."""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from inkmill.functions.arrow import matrix_to_list_array, to_matrix
from inkmill.operators.scoring import stable_argmax

# Centers are sent to every task and take 100 MB at this limit.
MAX_CENTERS = 16_384

# A cluster is considered small if its count is below this percentage of the largest.
SMALL_CLUSTER_PERCENT = 1


class ClusterTotals(NamedTuple):
    """Per-cluster aggregates: row count, sum of squared distances and sum of feature vectors."""

    n_rows: np.ndarray
    inertia: np.ndarray
    sums: np.ndarray


@dataclass(frozen=True)
class Centers:
    """Cluster centers in ascending ``cluster_no`` order, with their cumulative row counts."""

    cluster_no: np.ndarray
    vectors: np.ndarray
    n_seen: np.ndarray

    @classmethod
    def fresh(cls, vectors: np.ndarray) -> "Centers":
        """Create centers numbered from 0, with all counts set to zero."""
        return cls(
            np.arange(len(vectors), dtype=np.int32),
            vectors,
            np.zeros(len(vectors), int),
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> "Centers":
        """Load centers from an Arrow table with ``cluster_no``, ``center`` and ``n_seen``."""
        if not table.num_rows:
            raise ValueError("the model has no centers")
        table = table.sort_by("cluster_no")
        vectors = to_matrix(table["center"])
        return cls(table["cluster_no"].to_numpy(), vectors, table["n_seen"].to_numpy())

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Centers":
        """Load centers from a DataFrame with ``cluster_no``, ``center`` and ``n_seen``."""
        return cls.from_table(collect_centers(df))

    def to_table(self, **columns) -> pa.Table:
        """Return an Arrow table with one row per center. Extra columns are arrays or scalars."""
        return pa.table(
            {
                "cluster_no": self.cluster_no.astype(np.int32),
                "center": matrix_to_list_array(self.vectors),
                "n_seen": self.n_seen,
                **{
                    name: (
                        pa.repeat(values, len(self.vectors))
                        if np.isscalar(values)
                        else values
                    )
                    for name, values in columns.items()
                },
            }
        )

    def to_frame(self, spark: SparkSession, **columns) -> DataFrame:
        """Return the output of ``to_table`` as a DataFrame."""
        return spark.createDataFrame(self.to_table(**columns)).coalesce(1)

    def fold(self, totals: ClusterTotals) -> "Centers":
        """Update running means with a mini-batch (Sculley, 2010), skipping centers with no rows."""
        n_seen = self.n_seen + totals.n_rows
        means = (self.n_seen[:, None] * self.vectors + totals.sums) / np.maximum(
            n_seen, 1
        )[:, None]
        vectors = np.where(totals.n_rows[:, None] > 0, means, self.vectors)
        return replace(self, vectors=vectors, n_seen=n_seen)

    def recenter(self, totals: ClusterTotals) -> "Centers":
        """Run one step of Lloyd's algorithm: like ``fold``, but reset the counts first."""
        return replace(self, n_seen=np.zeros_like(self.n_seen)).fold(totals)

    @property
    def starved(self) -> np.ndarray:
        """Mask of clusters whose count is below ``SMALL_CLUSTER_PERCENT`` of the largest."""
        return 100 * self.n_seen < SMALL_CLUSTER_PERCENT * self.n_seen.max()

    def revive(self, new_vectors: np.ndarray) -> "Centers":
        """Reassign small clusters to ``new_vectors``, with the other clusters' minimum count."""
        is_small = self.starved
        vectors = self.vectors.copy()
        n_seen = self.n_seen.copy()
        vectors[is_small] = new_vectors
        n_seen[is_small] = n_seen[~is_small].min()
        return replace(self, vectors=vectors, n_seen=n_seen)


def nearest(features: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest vector (lowest on ties) and the squared distance."""
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    tolerance = 1e-12 * (np.einsum("ij,ij->i", features, features) + sq_norms.max())

    def compute_exact_scores(rows: np.ndarray, center_index: int) -> np.ndarray:
        return -np.square(features[rows] - vectors[center_index]).sum(axis=1)

    index = stable_argmax(
        2 * (features @ vectors.T) - sq_norms, tolerance, compute_exact_scores
    )
    diffs = vectors[index]
    diffs -= features
    return index, np.einsum("ij,ij->i", diffs, diffs)


def collect_centers(df: DataFrame) -> pa.Table:
    """Collect centers to the driver, raising an error if there are more than ``MAX_CENTERS``."""
    table = df.limit(MAX_CENTERS + 1).toArrow()
    if table.num_rows > MAX_CENTERS:
        raise ValueError(f"cannot train more than {MAX_CENTERS} centers at once")
    return table
