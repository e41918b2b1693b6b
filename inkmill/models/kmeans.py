"""K-means on Spark: cluster assignment, seeding, incremental updates and full fits.

Each pass sends the centers to the tasks and collects one sum per center, so no rows are shuffled
and skewed cluster sizes add no cost. MLlib's ``KMeans`` cannot warm-start from given centers,
which is required to update a model across batches.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.functions.arrow import OutputSchema, iter_slices, split_by, to_matrix
from inkmill.functions.features import compact_images, feature_matrix
from inkmill.models.centers import MAX_CENTERS, Centers, ClusterTotals, nearest
from inkmill.models.seeding import good_start, plus_plus
from inkmill.operators.groups import GroupSizes, map_groups_distributed
from inkmill.operators.naming import apply_cluster_labels, majority_labels
from inkmill.operators.scoring import ROWS_PER_MATMUL, score_features
from inkmill.operators.sums import sum_batches
from inkmill.session import cached
from inkmill.sources.workspace import materialize

MODEL_SCHEMA = "cluster_no INT, center ARRAY<DOUBLE>, n_seen BIGINT, majority_label INT"

# Size of the uniform sample used to choose the initial centers.
SEED_ROWS = 1024
# Lloyd's algorithm stops when a step lowers the inertia by less than this fraction.
TOLERANCE = 2e-3
MAX_STEPS = 100


def assign(
    samples: DataFrame,
    centers: DataFrame,
    by: Sequence[str] = (),
    per: Sequence[str] = (),
    keep_image: bool = False,
) -> DataFrame:
    """Add the nearest center's ``cluster_no`` (lowest on ties) and ``sq_distance``."""

    def score(model: pa.Table, features: np.ndarray) -> dict:
        model = model.sort_by("cluster_no")
        index, sq_distance = nearest(features, to_matrix(model["center"]))
        return {
            "cluster_no": model["cluster_no"].to_numpy()[index],
            "sq_distance": sq_distance,
        }

    centers = centers.select(*by, *per, "cluster_no", "center")
    result_schema = "cluster_no INT, sq_distance DOUBLE"
    return score_features(samples, centers, by, per, score, result_schema, keep_image)


def compute_cluster_totals(
    samples: DataFrame, models: Sequence[Centers]
) -> list[ClusterTotals]:
    """Compute per-cluster totals for each model in a single pass over ``samples``."""
    center_matrices = [model.vectors for model in models]

    def compute_batch_totals(features: np.ndarray) -> Iterator[tuple]:
        return (
            _compute_partial_totals(features, vectors) for vectors in center_matrices
        )

    sums = sum_batches(
        samples.select("image"),
        lambda batch: compute_batch_totals(feature_matrix(batch["image"])),
    )
    return [
        ClusterTotals(*totals)
        for totals in sums or compute_batch_totals(center_matrices[0][:0])
    ]


def update(samples: DataFrame, centers: Centers) -> tuple[Centers, np.ndarray]:
    """Return the centers updated with one batch, and the number of rows assigned to each."""
    (totals,) = compute_cluster_totals(samples, [centers])
    return centers.fold(totals), totals.n_rows


def update_sequentially(
    samples: DataFrame, centers: Centers, batch_column: str
) -> DataFrame:
    """Update with each batch in ascending order; return the centers and ``n_new`` after each.

    Each update depends on the previous one, so all batches run in a single task. This suits a
    bounded range of batches that are each too small to justify a Spark job.
    """
    output_schema = OutputSchema(
        samples,
        [batch_column],
        "cluster_no INT, center ARRAY<DOUBLE>, n_seen BIGINT, n_new BIGINT",
    )

    def apply_updates(rows: pa.Table) -> pa.Table:
        current, states = centers, []
        for _, batch in split_by(rows.sort_by(batch_column), [batch_column]):
            partial_totals = [
                _compute_partial_totals(feature_matrix(chunk["image"]), current.vectors)
                for chunk in iter_slices(batch, ROWS_PER_MATMUL)
            ]
            totals = ClusterTotals(*map(sum, zip(*partial_totals)))
            current = current.fold(totals)
            state = current.to_table(n_new=totals.n_rows)
            states.append(
                output_schema.summarize(
                    batch, dict(zip(state.column_names, state.columns))
                )
            )
        return pa.concat_tables(states)

    single_group_df = samples.select(batch_column, "image", F.lit(0).alias("stretch"))
    return single_group_df.groupBy("stretch").applyInArrow(
        apply_updates, output_schema.schema
    )


def draw_uniform_sample(
    samples: DataFrame, size: int, seed: int, n_rows: int | None = None
) -> pa.Table:
    """Return a uniform sample of ``size`` rows (all, if there are fewer), in random order.

    Sampling uses a hash of the key columns, so it does not depend on partitioning or row order.
    The tasks emit only slightly more than ``size`` rows in total, regardless of the task count.
    Passing an estimate of ``n_rows`` avoids a count and does not affect the result.
    """
    key_columns = [
        name for name in samples.columns if name not in ("image", "label")
    ] or ["image"]
    n_rows = samples.count() if n_rows is None else n_rows
    hashed_df = samples.withColumn(
        "_draw", F.xxhash64(F.lit(seed), *key_columns) / 2.0**64 + 0.5
    )
    fraction = (size + 6 * math.sqrt(size) + 6) / max(n_rows, 1)
    while True:
        sampled_rows = (
            hashed_df.filter(F.col("_draw") <= fraction)
            .orderBy("_draw")
            .limit(size)
            .toArrow()
        )
        if sampled_rows.num_rows == size or fraction >= 1:
            return sampled_rows.drop_columns("_draw")
        fraction *= 4


def seed_centers(
    samples: DataFrame, n_clusters: int, seed: int = 0, n_rows: int | None = None
) -> tuple[Centers, pa.Table] | tuple[None, None]:
    """Return k-means++ initial centers and their source rows, or (None, None) if too few rows."""
    sampled_rows = draw_uniform_sample(samples, _sample_size(n_clusters), seed, n_rows)
    if sampled_rows.num_rows < n_clusters:
        return None, None
    features = feature_matrix(sampled_rows["image"])
    seed_indices = plus_plus(features, n_clusters, np.random.default_rng(seed))
    return Centers.fresh(features[seed_indices]), sampled_rows.take(seed_indices)


def reassign_small_clusters(
    samples: DataFrame, centers: Centers, seed: int, n_rows: int
) -> tuple[Centers, pa.Table | None]:
    """Reseed small clusters from random rows of a batch. Also return those rows, if any."""
    n_small = int(centers.starved.sum())
    if not n_small or not n_rows:
        return centers, None
    sampled_rows = draw_uniform_sample(samples, n_small, seed, n_rows)
    replacement_rows = sampled_rows.take(np.arange(n_small) % sampled_rows.num_rows)
    return centers.revive(feature_matrix(replacement_rows["image"])), replacement_rows


def fit_centers(
    samples: DataFrame, k_values: Sequence[int], seed: int = 0
) -> list[Centers]:
    """Fit one model for each k in ``k_values`` that does not exceed the number of rows.

    Sampling is used only for initialization. Lloyd's algorithm then runs on all rows, with each
    pass shared across the models. Cache ``samples``, since it is read several times.
    """
    sampled_rows = draw_uniform_sample(samples, _sample_size(max(k_values)), seed)
    rng = np.random.default_rng(seed)
    k_values = [k for k in k_values if k <= sampled_rows.num_rows]
    models = [
        Centers.fresh(good_start(feature_matrix(sampled_rows["image"]), k, rng))
        for k in k_values
    ]
    losses = dict.fromkeys(range(len(models)), math.inf)
    for _ in range(MAX_STEPS):
        if not losses:
            break
        unconverged = list(losses)
        for index, totals in zip(
            unconverged,
            compute_cluster_totals(samples, [models[i] for i in unconverged]),
        ):
            models[index] = models[index].recenter(totals)
            if totals.inertia.sum() < (1 - TOLERANCE) * losses.pop(index):
                losses[index] = totals.inertia.sum()
    if losses:
        raise ArithmeticError(f"k-means did not settle in {MAX_STEPS} steps")
    return models


@dataclass(frozen=True)
class KMeans:
    """K-means classifier in which each cluster predicts the majority label of its training rows."""

    n_clusters: int = 10
    seed: int = 0

    def fit(self, samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Fit each group and return ``MODEL_SCHEMA`` rows, capping k at the group's row count."""
        groups = GroupSizes(samples, by).larger_than(0)
        return map_groups_distributed(
            samples, groups, by, self._fit_group, MODEL_SCHEMA
        )

    def predict(
        self, model: DataFrame, samples: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``cluster_no``, ``sq_distance`` and the cluster's label as ``prediction``."""
        return apply_cluster_labels(assign(samples, model, by), model, by)

    def _fit_group(self, samples: DataFrame, group: dict) -> DataFrame:
        with cached(compact_images(samples)) as train_df:
            (centers,) = fit_centers(
                train_df, [min(self.n_clusters, group["group_rows"])], self.seed
            )
            centers_df = centers.to_frame(train_df.sparkSession)
            labels_df = majority_labels(assign(train_df, centers_df)).select(
                "cluster_no", "majority_label"
            )
            return materialize(centers_df.join(labels_df, "cluster_no", "left"))


def _compute_partial_totals(features: np.ndarray, vectors: np.ndarray) -> tuple:
    index, sq_distance = nearest(features, vectors)
    membership = index == np.arange(len(vectors))[:, None]
    return (
        membership.sum(axis=1),
        membership @ sq_distance,
        membership.astype(float) @ features,
    )


def _sample_size(n_clusters: int) -> int:
    if not 1 <= n_clusters <= MAX_CENTERS:
        raise ValueError(
            f"n_clusters must be from 1 to {MAX_CENTERS}, not {n_clusters}"
        )
    return max(SEED_ROWS, 3 * n_clusters)
