"""Jobs that apply the stored k-means models in ``cluster_centers``."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkmill.constants import TEST, TRAIN
from inkmill.functions.features import with_restored_pixels
from inkmill.models.kmeans import assign
from inkmill.operators import metrics
from inkmill.operators.naming import apply_cluster_labels, majority_labels
from inkmill.operators.numbering import number_rows
from inkmill.operators.screening import filter_valid_samples
from inkmill.operators.sheets import build_contact_sheets, write_png_files
from inkmill.plans import inputs
from inkmill.session import cached
from inkmill.sources.tables import read_model, read_table
from inkmill.sources.workspace import Workspace


def kmeans_assign(
    spark: SparkSession, data_dir: str, *, model: str = "live"
) -> DataFrame:
    """Assign every valid image to the nearest center of a stored model."""
    centers = read_model(spark, data_dir, "cluster_centers", model)
    return assign(_read_valid_images(spark, data_dir), centers)


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster inertia for every stored model in a single pass over the images."""
    centers = read_table(spark, data_dir, "cluster_centers")
    cluster_keys = ["model_name", "cluster_no"]
    totals = (
        assign(_read_valid_images(spark, data_dir), centers, per=["model_name"])
        .groupBy(*cluster_keys)
        .agg(F.count("*").alias("n_rows"), F.sum("sq_distance").alias("inertia"))
    )
    return (
        centers.select(*cluster_keys)
        .join(totals, cluster_keys, "left")
        .fillna(0, ["n_rows", "inertia"])
        .withColumn(
            "model_inertia", F.sum("inertia").over(Window.partitionBy("model_name"))
        )
    )


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, *, model: str = "live"
) -> DataFrame:
    """Compute approximate quantiles of the squared distance to the center for each cluster."""
    return (
        kmeans_assign(spark, data_dir, model=model)
        .groupBy("cluster_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("sq_distance", [0.5, 0.9, 0.99], 2000).alias("at"),
        )
        .selectExpr(
            "cluster_no", "n_rows", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def kmeans_classify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every stored model as a classifier on each split, reporting inertia and metrics.

    Cluster labels come from the split being evaluated, so label leakage inflates the metrics;
    ``kmeans_holdout`` avoids this. Writes ``cluster_names``, ``predictions`` and ``confusion``.
    """
    out = Workspace.for_job(spark, "kmeans_classify", output_dir)
    group_keys = ["model_name", "split"]
    samples = filter_valid_samples(inputs.training_rows(spark, data_dir)).drop(
        "batch_no"
    )
    centers = read_table(spark, data_dir, "cluster_centers")
    with cached(assign(samples, centers, per=["model_name"])) as assigned:
        cluster_labels = out.write(
            "cluster_names", majority_labels(assigned, group_keys)
        )
        predictions = out.write(
            "predictions", apply_cluster_labels(assigned, cluster_labels, group_keys)
        )
    out.save("confusion", metrics.confusion_matrix(predictions, group_keys))
    return metrics.compute_cluster_metrics(predictions, group_keys)


def kmeans_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "wide"
) -> DataFrame:
    """Predict labels for the test split using each cluster's majority training label."""
    out = Workspace.for_job(spark, "kmeans_holdout", output_dir)
    centers = read_model(spark, data_dir, "cluster_centers", model)
    samples = filter_valid_samples(
        inputs.digit_samples(spark, data_dir), labelled=False
    )
    assigned = out.write("clusters", assign(samples, centers))
    cluster_labels = out.write(
        "cluster_names", majority_labels(assigned.filter(F.col("split") == TRAIN))
    )
    predictions = apply_cluster_labels(
        assigned.filter(F.col("split") == TEST), cluster_labels
    )
    return predictions.select("sample_id", "label", "cluster_no", "prediction")


def group_by_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "live"
) -> DataFrame:
    """Write denormalized ``images``, partitioned by predicted label and numbered in ID order."""
    out = Workspace.for_job(spark, "group_by_prediction", output_dir)
    with _classify_by_cluster(spark, data_dir, model, out) as predictions:
        denormalized = with_restored_pixels(
            number_rows(predictions, ["prediction"], ["row_id"])
        )
        images = denormalized.select("prediction", "ordinal", "row_id", "pixels")
        return out.write("images", images, ["prediction"])


def class_contact_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "live",
    page_size: int = 100,
    per_row: int = 10
) -> DataFrame:
    """Tile denormalized images into contact ``sheets``, partitioned by predicted label."""
    out = Workspace.for_job(spark, "class_contact_sheets", output_dir)
    with _classify_by_cluster(spark, data_dir, model, out) as predictions:
        sheets = build_contact_sheets(
            predictions, ["prediction"], ["row_id"], page_size, per_row
        )
        return out.write("sheets", sheets, ["prediction"])


def class_sheet_pictures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "live",
    page_size: int = 100,
    per_row: int = 10
) -> DataFrame:
    """Write each predicted label's contact sheets to ``pictures`` as PNGs for visual inspection."""
    out = Workspace.for_job(spark, "class_sheet_pictures", output_dir)
    with _classify_by_cluster(spark, data_dir, model, out) as predictions:
        sheets = build_contact_sheets(
            predictions, ["prediction"], ["row_id"], page_size, per_row
        )
        return write_png_files(sheets, ["prediction"], out.child("pictures")).write(out)


def _read_valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_samples(
        inputs.training_rows(spark, data_dir), labelled=False
    ).select("row_id", "image")


@contextmanager
def _classify_by_cluster(
    spark: SparkSession, data_dir: str, model: str, out: Workspace
) -> Iterator[DataFrame]:
    """Yield labelled images from all splits, classified by their cluster's majority label."""
    centers = read_model(spark, data_dir, "cluster_centers", model)
    samples = filter_valid_samples(inputs.training_rows(spark, data_dir)).select(
        "row_id", "label", "image"
    )
    with cached(assign(samples, centers, keep_image=True)) as assigned:
        cluster_labels = out.write("cluster_names", majority_labels(assigned))
        yield apply_cluster_labels(assigned, cluster_labels).select(
            "prediction", "row_id", "image"
        )
