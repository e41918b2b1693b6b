"""Jobs that seed, update and fit k-means models on the training split of ``training_rows``."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmill.constants import TRAIN
from inkmill.functions.arrow import as_array, scatter, split_by
from inkmill.functions.features import compact_images
from inkmill.models import kmeans
from inkmill.models.centers import Centers, collect_centers
from inkmill.operators.batching import require_positive
from inkmill.operators.naming import majority_labels
from inkmill.operators.screening import filter_valid_samples
from inkmill.plans import inputs
from inkmill.session import cached
from inkmill.sources.tables import read_model, read_table
from inkmill.sources.versions import Versions
from inkmill.sources.workspace import Workspace, create_empty_df

_SEED_CENTERS_SCHEMA = (
    "cluster_no INT, source_row_id BIGINT, center ARRAY<DOUBLE>, n_seen BIGINT"
)
_UPDATED_CENTERS_SCHEMA = "model_name STRING, cluster_no INT, n_new BIGINT, n_seen BIGINT, center ARRAY<DOUBLE>"
_EPOCH_SCHEMA = "cluster_no INT, n_seen BIGINT, center ARRAY<DOUBLE>, inertia DOUBLE"
_SWEEP_SCHEMA = (
    "n_clusters INT, cluster_no INT, center ARRAY<DOUBLE>, n_rows BIGINT, inertia DOUBLE, "
    "majority_label INT, n_majority BIGINT"
)


def kmeans_seed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_clusters: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Select well-separated images as initial ``centers``; empty if there are too few images."""
    out = Workspace.for_job(spark, "kmeans_seed", output_dir)
    samples = _read_training_images(spark, data_dir, "row_id")
    max_rows = inputs.training_rows(spark, data_dir, TRAIN).count()
    centers, source_rows = kmeans.seed_centers(samples, n_clusters, seed, max_rows)
    state = create_empty_df(spark, _SEED_CENTERS_SCHEMA)
    if centers:
        state = centers.to_frame(spark, source_row_id=source_rows["row_id"]).select(
            *state.columns
        )
    return out.write("centers", state)


def kmeans_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    version: int = 1,
) -> DataFrame:
    """Update every stored model with all images as one batch, and save the result as ``version``.

    Version 0 of ``states`` is the ``cluster_centers`` table. Each update starts from the latest
    earlier version, so reruns are idempotent. Increment ``version`` for each new batch.
    """
    require_positive(version=version)
    out = Workspace.for_job(spark, "kmeans_update", output_dir)
    states = Versions(out, "states", "version", _UPDATED_CENTERS_SCHEMA)
    if not states.has(0):
        stored_centers = read_table(spark, data_dir, "cluster_centers")
        states.save(0, stored_centers.selectExpr("*", "0L AS n_new"))
    previous_states = split_by(
        collect_centers(states.load(states.latest_before(version))), ["model_name"]
    )
    models = {name: Centers.from_table(rows) for (name,), rows in previous_states}
    totals = kmeans.compute_cluster_totals(
        _read_training_images(spark, data_dir), list(models.values())
    )
    updated_tables = [
        centers.fold(model_totals).to_table(model_name=name, n_new=model_totals.n_rows)
        for (name, centers), model_totals in zip(models.items(), totals)
    ]
    states.save(version, spark.createDataFrame(pa.concat_tables(updated_tables)))
    return states.load(version)


def kmeans_epochs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "cold",
    epochs: int = 3,
) -> DataFrame:
    """Train a stored model on mini-batches for several epochs, and track its inertia.

    Saves a checkpoint to ``states`` after each epoch. Later calls resume from the latest one.
    """
    require_positive(epochs=epochs)
    out = Workspace.for_job(spark, "kmeans_epochs", output_dir)
    states = Versions(out, "states", "epoch", _EPOCH_SCHEMA)
    last_saved_epoch = states.latest_before(epochs)
    if last_saved_epoch is None:
        start_epoch = 0
        initial_state = read_model(spark, data_dir, "cluster_centers", model)
    else:
        start_epoch = last_saved_epoch + 1
        initial_state = states.load(last_saved_epoch)
    centers = Centers.from_frame(initial_state)
    # Sort by batch before caching so that each batch filter can prune the other cached blocks.
    images = compact_images(_read_training_images(spark, data_dir, "batch_no"))
    with cached(images.sortWithinPartitions("batch_no")) as samples:
        batch_nos = sorted(
            row.batch_no for row in samples.select("batch_no").distinct().collect()
        )
        batches = [samples.filter(f"batch_no = {batch_no}") for batch_no in batch_nos]
        for epoch in range(start_epoch, epochs):
            for batch in batches:
                centers, _ = kmeans.update(batch, centers)
            (totals,) = kmeans.compute_cluster_totals(samples, [centers])
            states.save(epoch, centers.to_frame(spark, inertia=totals.inertia))
    return states.read(list(range(epochs))).withColumn(
        "epoch", F.col("epoch").cast("int")
    )


def kmeans_reassign_starved(
    spark: SparkSession, data_dir: str, *, model: str = "wide", seed: int = 0
) -> DataFrame:
    """Update a stored model with all images, then reassign low-count centers to random images."""
    stored_centers = Centers.from_frame(
        read_model(spark, data_dir, "cluster_centers", model)
    )
    samples = _read_training_images(spark, data_dir, "row_id")
    updated_centers, n_new = kmeans.update(samples, stored_centers)
    centers, source_rows = kmeans.reassign_small_clusters(
        samples, updated_centers, seed, int(n_new.sum())
    )
    source_row_ids = pa.nulls(len(n_new), pa.int64())
    if source_rows is not None:
        source_row_ids = scatter(
            as_array(source_rows["row_id"]), updated_centers.starved
        )
    return centers.to_frame(spark, source_row_id=source_row_ids).selectExpr(
        "cluster_no",
        "source_row_id IS NOT NULL AS reassigned",
        "n_seen",
        "center",
        "source_row_id",
    )


def kmeans_cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sizes: tuple[int, ...] = (10, 20, 40),
    seed: int = 0,
) -> DataFrame:
    """Fit k-means for each cluster count in ``sizes`` to compare inertia and label purity."""
    out = Workspace.for_job(spark, "kmeans_cluster_count_sweep", output_dir)
    result = create_empty_df(spark, _SWEEP_SCHEMA)
    labelled_samples = filter_valid_samples(
        inputs.training_rows(spark, data_dir, TRAIN)
    )
    with cached(
        compact_images(labelled_samples.select("row_id", "label", "image"))
    ) as samples:
        if models := kmeans.fit_centers(samples, sorted(set(sizes)), seed):
            tables = [model.to_table(n_clusters=len(model.vectors)) for model in models]
            centers = out.write(
                "centers", spark.createDataFrame(pa.concat_tables(tables))
            )
            assigned = kmeans.assign(samples, centers, per=["n_clusters"])
            cluster_stats = majority_labels(
                assigned, ["n_clusters"], summed=["sq_distance"]
            )
            result = (
                centers.join(cluster_stats, ["n_clusters", "cluster_no"], "left")
                .withColumnRenamed("sq_distance", "inertia")
                .fillna(0, ["n_rows", "inertia", "n_majority"])
                .to(result.schema)
            )
        return out.write("clusters", result)


def _read_training_images(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the valid images in the training split, including unlabelled ones."""
    samples = filter_valid_samples(
        inputs.training_rows(spark, data_dir, TRAIN), labelled=False
    )
    return samples.select(*columns, "image")
