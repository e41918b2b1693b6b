"""Principal component analysis (PCA) computed from the moments of the image features.

Moments are additive, so a single pass gives the exact covariance of a table, and a streaming job
can update them incrementally without rereading earlier batches or losing accuracy.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from inkmill.functions.arrow import matrix_to_list_array, to_matrix
from inkmill.functions.features import feature_matrix
from inkmill.operators.scoring import score_features
from inkmill.operators.sums import sum_batches
from inkmill.sources.workspace import create_empty_df

N_COMPONENTS = 10

MODEL_SCHEMA = (
    "component_no INT, n_seen BIGINT, mean ARRAY<DOUBLE>, loadings ARRAY<DOUBLE>, "
    "explained_variance DOUBLE, variance_share DOUBLE"
)
MOMENTS_SCHEMA = "n_rows BIGINT, sums ARRAY<DOUBLE>, products BINARY"


@dataclass(frozen=True)
class Moments:
    """Row count, per-feature sums, and the lower triangle of the summed outer products."""

    n_rows: int = 0
    sums: np.ndarray | float = 0.0
    products: np.ndarray | float = 0.0

    @classmethod
    def of(cls, samples: DataFrame) -> "Moments":
        """Compute the moments of the ``image`` column of ``samples``."""

        def compute_batch_moments(batch: pa.RecordBatch) -> list[tuple]:
            features = feature_matrix(batch["image"])
            products = (features.T @ features)[np.tri(features.shape[1], dtype=bool)]
            return [(len(features), features.sum(axis=0), products)]

        totals = sum_batches(samples.select("image"), compute_batch_moments)
        return cls(*totals[0]) if totals else cls()

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Moments":
        """Deserialize moments from a DataFrame created by ``to_frame``."""
        row = df.first()
        if not row.n_rows:
            return cls()
        return cls(row.n_rows, np.array(row.sums), np.frombuffer(row.products))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the moments to a single-row DataFrame with ``MOMENTS_SCHEMA``."""
        return spark.createDataFrame(
            pa.table(
                {
                    "n_rows": [self.n_rows],
                    "sums": [np.atleast_1d(self.sums)],
                    "products": [np.asarray(self.products).tobytes()],
                }
            )
        )

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.n_rows + other.n_rows,
            self.sums + other.sums,
            self.products + other.products,
        )


def components(
    spark: SparkSession, moments: Moments, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Return the principal components as ``MODEL_SCHEMA`` rows, by descending variance.

    The result is empty unless ``moments`` covers more than ``n_components`` rows. Each component's
    sign is chosen so that its largest-magnitude loading is positive.
    """
    if moments.n_rows <= n_components:
        return create_empty_df(spark, MODEL_SCHEMA)
    mean = moments.sums / moments.n_rows
    products = np.empty((len(mean), len(mean)))
    lower_mask = np.tri(len(mean), dtype=bool)
    products[lower_mask] = products.T[lower_mask] = moments.products
    scatter = products - np.outer(moments.sums, mean)
    if np.trace(scatter) <= 1e-12 * np.trace(products):
        # All images are identical, so any remaining variance is floating-point error.
        scatter[:] = 0.0
    covariance = scatter / (moments.n_rows - 1)

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    variances = np.maximum(eigenvalues[::-1][:n_components], 0.0)
    loadings = eigenvectors.T[::-1][:n_components]
    top_loadings = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
    )
    total_var = np.trace(covariance)
    count = len(variances)
    return spark.createDataFrame(
        pa.table(
            {
                "component_no": np.arange(count, dtype=np.int32),
                "n_seen": np.full(count, moments.n_rows),
                "mean": matrix_to_list_array(np.tile(mean, (count, 1))),
                "loadings": matrix_to_list_array(loadings * np.sign(top_loadings)),
                "explained_variance": variances,
                "variance_share": (
                    variances / total_var
                    if total_var
                    else pa.nulls(count, pa.float64())
                ),
            }
        )
    ).coalesce(1)


def fit(samples: DataFrame, n_components: int = N_COMPONENTS) -> DataFrame:
    """Compute the top principal components of ``samples`` without rescaling the features."""
    return components(samples.sparkSession, Moments.of(samples), n_components)


def project(model: DataFrame, samples: DataFrame) -> DataFrame:
    """Replace each image with ``scores``, its mean-centred projection onto the components."""

    def project_features(model_table: pa.Table, features: np.ndarray) -> dict:
        model_table = model_table.sort_by("component_no")
        centred = features - to_matrix(model_table["mean"])[0]
        # Unlike BLAS, einsum computes every row the same way, so identical images get equal scores.
        scores = np.einsum("ij,kj->ik", centred, to_matrix(model_table["loadings"]))
        return {"scores": matrix_to_list_array(scores)}

    model = model.select("component_no", "mean", "loadings")
    projected = score_features(
        samples, model, [], [], project_features, "scores ARRAY<DOUBLE>"
    )
    return projected.filter("scores IS NOT NULL")
