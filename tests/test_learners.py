"""Unit tests for the learners, mainly the code paths for groups too large for a single task."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from inkmill.models import (
    kmeans,
    pca,
)
from inkmill.models.centers import Centers
from tests.odd_tables import make_digits
from tests.support import assert_rows


def make_samples_df(spark, pixels, labels, **columns):
    table = pa.table(
        {
            "id": np.arange(len(labels)),
            "label": np.asarray(labels, np.int32),
            "image": [row.tobytes() for row in pixels],
            **columns,
        }
    )
    return spark.createDataFrame(table).repartition(3)


def make_points_df(spark, *values):
    rows = [(n, n, [float(value)]) for n, value in enumerate(values)]
    return spark.createDataFrame(rows, "id INT, label INT, image ARRAY<DOUBLE>")


def fit_as_group(learner, samples_df):
    """Fit a model on all samples as one group. Small groups are fitted inside Spark tasks."""
    return learner.fit(samples_df.withColumn("batch", F.lit(0)), ["batch"]).drop(
        "batch"
    )


def accuracy(predictions_df):
    return predictions_df.selectExpr("avg(int(label <=> prediction))").first()[0]


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_STEPS", 1)

    with pytest.raises(ArithmeticError, match="did not settle"):
        kmeans.fit_centers(make_samples_df(spark, *make_digits(50)), [3])


def test_kmeans_update_maintains_running_means(spark):
    centers = Centers.fresh(np.array([[0.0], [10.0], [99.0]]))

    centers, _ = kmeans.update(make_points_df(spark, 1, 3, 9), centers)
    assert centers.vectors.ravel().tolist() == [2, 9, 99]

    centers, n_new = kmeans.update(make_points_df(spark, 5, 11, 13), centers)
    assert centers.vectors.ravel().tolist() == [3, 11, 99]
    assert (n_new.tolist(), centers.n_seen.tolist()) == ([1, 2, 0], [3, 3, 0])


def test_uniform_sample_covers_full_id_range(spark):
    sampled_ids = kmeans.draw_uniform_sample(spark.range(100_000), 1000, seed=0)[
        "id"
    ].to_numpy()

    assert len(set(sampled_ids)) == 1000
    assert np.bincount(sampled_ids // 10_000).min() > 60


def test_identical_images_yield_distinct_seed_rows_and_zero_variance(spark):
    samples_df = make_samples_df(spark, np.full((12, 784), 7, np.uint8), [1] * 12)

    assert len(set(kmeans.seed_centers(samples_df, 10)[1]["id"].to_pylist())) == 10
    assert kmeans.seed_centers(samples_df, 13) == (None, None)
    assert_rows(
        pca.fit(samples_df), [{"explained_variance": 0.0, "variance_share": None}] * 10
    )
    assert pca.fit(samples_df.filter("id < 10")).isEmpty()
