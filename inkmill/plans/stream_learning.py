"""Jobs that train and evaluate models on the message stream.

``data_dir`` contains the ``stream_messages`` table, or is the ``lines`` folder of a replay.
``transforms`` convert a sample's 28x28 pixel bytes into features; a saved model must be used with
the same transforms it was trained with.

Each job processes the available lines and returns its results so far. Rerunning it with the same
``output_dir`` processes only the files added since the last run. With ``live``, the query runs
continuously and the call blocks until it is stopped.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmill.constants import BATCH_SECONDS, TEST, TRAIN
from inkmill.functions.features import with_pixel_bytes
from inkmill.functions.transforms import (
    DEFAULT_TRANSFORMS,
    Normalize,
    NumpyStep,
    Step,
    binarize,
    preprocess_images,
    smear,
)
from inkmill.models import Learner, LinearSvm, NearestClassMean, RandomForest, pca
from inkmill.models.centers import Centers
from inkmill.operators import metrics
from inkmill.operators.screening import screened
from inkmill.plans import inputs
from inkmill.plans.messages import replay_idx_to_messages
from inkmill.sources import idx
from inkmill.sources.files import MANIFEST
from inkmill.sources.idx_folders import read_deliveries
from inkmill.sources.message_files import (
    PAUSE_SECONDS,
    replay_pairs,
    stream_line_files,
    stream_lines,
)
from inkmill.sources.socket import DEFAULT_PORT, stream_socket_lines, with_heartbeat
from inkmill.sources.tables import read_model
from inkmill.sources.workspace import Workspace
from inkmill.streaming import clustering, components, trainer, validation
from inkmill.streaming.batches import IntakeConfig, read_reports
from inkmill.streaming.clustering import IncrementalKMeans

# Predefined transform pipelines. Both produce values in the range [-1, 1].
SOFT_STROKES = (NumpyStep(binarize), NumpyStep(smear), Normalize(0.5, 0.5))
TRANSPOSED = (NumpyStep(np.transpose), Normalize(0.5, 0.5))


def stream_train_svm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = LinearSvm(),
    split: str = TRAIN,
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS,
    batch_seconds: float = BATCH_SECONDS,
    live: bool = False
) -> DataFrame:
    """Fit a linear SVM to each batch of the stream and report its metrics on that batch."""
    out = Workspace.for_job(spark, "stream_train_svm", output_dir)
    intake = IntakeConfig(split, transforms, batch_seconds, live=live)
    return _train(stream_lines(spark, data_dir), learner, out, intake)


def stream_train_hinge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loss: str = "hinge",
    penalty: str = "l2",
    c: float = 1.0,
    split: str = TRAIN,
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS,
    batch_seconds: float = BATCH_SECONDS,
    live: bool = False
) -> DataFrame:
    """Fit a linear SVM with standard hinge loss to each batch and report its training metrics."""
    svm = LinearSvm(loss, penalty, c)
    return stream_train_svm(
        spark,
        data_dir,
        output_dir,
        learner=svm,
        split=split,
        transforms=transforms,
        batch_seconds=batch_seconds,
        live=live,
    )


def stream_transform_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = LinearSvm(),
    split: str = TRAIN,
    transforms: Sequence[Step] = SOFT_STROKES,
    batch_seconds: float = 5,
    live: bool = False
) -> DataFrame:
    """Train on five-second batches of images that are binarized and then blurred."""
    return stream_train_svm(
        spark,
        data_dir,
        output_dir,
        learner=learner,
        split=split,
        transforms=transforms,
        batch_seconds=batch_seconds,
        live=live,
    )


def stream_train_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_trees: int = 100,
    max_depth: int | None = None,
    split: str = TRAIN,
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS,
    batch_seconds: float = BATCH_SECONDS,
    live: bool = False
) -> DataFrame:
    """Fit a random forest to each batch of the stream and report its metrics on that batch."""
    out = Workspace.for_job(spark, "stream_train_forest", output_dir)
    intake = IntakeConfig(split, transforms, batch_seconds, live=live)
    forest = RandomForest(n_trees, max_depth)
    return _train(stream_lines(spark, data_dir), forest, out, intake).drop("objective")


def stream_custom_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = NearestClassMean(),
    split: str = TRAIN,
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS,
    batch_seconds: float = BATCH_SECONDS,
    live: bool = False
) -> DataFrame:
    """Train any learner on the stream, defaulting to a nearest-class-mean classifier."""
    out = Workspace.for_job(spark, "stream_custom_model", output_dir)
    intake = IntakeConfig(split, transforms, batch_seconds, live=live)
    return _train(stream_lines(spark, data_dir), learner, out, intake).drop("objective")


def stream_socket_train(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    *,
    host: str | None = None,
    port: int = DEFAULT_PORT,
    learner: Learner = LinearSvm(),
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS,
    batch_seconds: float = BATCH_SECONDS
) -> DataFrame:
    """Train on lines from a TCP socket, batched by processing time, until the query is stopped.

    Empty intervals report a count of 0, and an ``IncrementalKMeans`` keeps its state across
    batches. Without ``host``, no connection is opened: the job replays the stored training lines
    using their recorded timestamps and stops once they are processed.
    """
    if not host and not data_dir:
        raise ValueError(
            "give either the host of a sender or a data_dir with stored lines"
        )
    out = Workspace.for_job(spark, "stream_socket_train", output_dir)
    if host:
        lines = with_heartbeat(stream_socket_lines(spark, host, port), batch_seconds)
    else:
        lines = stream_lines(spark, data_dir)
    return _train(
        lines,
        learner,
        out,
        IntakeConfig(TRAIN, transforms, batch_seconds, live=bool(host)),
    )


def idx_to_svm_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = 32,
    split: str = TRAIN,
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS
) -> DataFrame:
    """Replay IDX folders as JSON lines and train one SVM per message, end to end.

    The sender ID is derived from the folder and its content. A resumed run therefore trains only
    on new and redelivered folders, and returns the same reports as a fresh run.
    """
    out = Workspace.for_job(spark, "idx_to_svm_reports", output_dir)
    deliveries = read_deliveries(spark, data_dir)
    content_hash = F.xxhash64(
        "folder_id", "split", "image_hash", "label_hash", F.lit(batch_size)
    )
    valid_pairs = idx.quarantine_invalid(idx.validate_pairs(deliveries, split), out)
    senders = valid_pairs.withColumn("sender_id", F.shiftrightunsigned(content_hash, 1))
    out.save(
        MANIFEST,
        replay_pairs(senders, deliveries, out.child("lines"), batch_size).listing,
    )

    lines = stream_line_files(spark, out.path("lines"))
    intake = IntakeConfig(None, transforms, by_trigger=True)
    trainer.train_per_message(lines, LinearSvm(), out, intake).awaitTermination()
    reports = out.read("reports", trainer.MESSAGE_REPORT)
    return reports.join(
        senders.select("sender_id", "folder_id"), "sender_id"
    ).selectExpr(
        "folder_id",
        "message_id AS message_no",
        "n_labels",
        "objective",
        *metrics.SCORES
    )


def replay_to_kmeans_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "cold",
    split: str = TRAIN,
    batch_size: int = 32,
    epochs: int = 3,
    pause_seconds: float = PAUSE_SECONDS,
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS,
    batch_seconds: float = BATCH_SECONDS
) -> DataFrame:
    """Replay all IDX folders as concurrent rate-limited senders and train k-means incrementally."""
    out = Workspace.for_job(spark, "replay_to_kmeans_reports", output_dir)
    initial_centers = Centers.from_frame(
        read_model(spark, data_dir, "cluster_centers", model)
    )
    replay_idx_to_messages(
        spark, data_dir, out.root, batch_size=batch_size, split=split, epochs=epochs
    )
    lines = stream_line_files(spark, out.path("lines"), pause_seconds)
    kmeans = IncrementalKMeans(start=initial_centers, reassign=False)
    return _train(lines, kmeans, out, IntakeConfig(split, transforms, batch_seconds))


def stream_svm_next_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = LinearSvm(),
    split: str = TRAIN,
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS,
    batch_seconds: float = BATCH_SECONDS,
    live: bool = False
) -> DataFrame:
    """Score each batch with the previous batch's SVM to get held-out metrics during training."""
    out = Workspace.for_job(spark, "stream_svm_next_batch", output_dir)
    intake = IntakeConfig(split, transforms, batch_seconds, live=live)
    lines = stream_lines(spark, data_dir)
    trainer.validate_on_next_batch(lines, learner, out, intake).awaitTermination()
    return read_reports(out, trainer.HELD_OUT_REPORT).filter("n_rows > 0")


def stream_train_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models: dict[str, Learner | IncrementalKMeans] | None = None,
    transforms: Sequence[Step] = TRANSPOSED,
    batch_seconds: float = BATCH_SECONDS,
    live: bool = False
) -> DataFrame:
    """Train SVM, forest and k-means on training lines; score test lines with the latest models."""
    out = Workspace.for_job(spark, "stream_train_validate", output_dir)
    models = models or {
        "svm": LinearSvm(),
        "forest": RandomForest(),
        "kmeans": IncrementalKMeans(),
    }
    intake = IntakeConfig(None, transforms, batch_seconds, live=live)
    lines = stream_lines(spark, data_dir)
    validation.train_and_validate(lines, models, out, intake).awaitTermination()
    return validation.validation_reports(out, list(models)).drop(*metrics.SCORES[1:])


def stream_evaluate_svm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "live",
    split: str = TEST,
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS,
    batch_seconds: float = BATCH_SECONDS,
    live: bool = False
) -> DataFrame:
    """Evaluate a saved linear SVM on each batch, including a per-batch confusion matrix."""
    out = Workspace.for_job(spark, "stream_evaluate_svm", output_dir)
    weights = read_model(spark, data_dir, "linear_models", model)
    intake = IntakeConfig(split, transforms, batch_seconds, live=live)
    return _evaluate(stream_lines(spark, data_dir), LinearSvm(), weights, out, intake)


def stream_evaluate_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
    n_trees: int = 100,
    max_depth: int | None = None,
    split: str = TEST,
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS,
    batch_seconds: float = BATCH_SECONDS,
    live: bool = False
) -> DataFrame:
    """Evaluate a saved random forest on each batch, including a per-batch confusion matrix.

    ``model`` is the path to a saved forest. If it is omitted, a forest is fitted once on the
    output of ``training_rows`` and reused by later runs.
    """
    out = Workspace.for_job(spark, "stream_evaluate_forest", output_dir)
    forest = RandomForest(n_trees, max_depth)
    if not model and not out.is_complete("model"):
        rows = inputs.training_rows(spark, data_dir, TRAIN).select(
            "row_id", "label", "image"
        )
        with screened(rows, out) as samples:
            out.save(
                "model",
                forest.fit(preprocess_images(with_pixel_bytes(samples), transforms)),
            )
    saved_model = spark.read.parquet(model or out.path("model"))
    intake = IntakeConfig(split, transforms, batch_seconds, live=live)
    return _evaluate(stream_lines(spark, data_dir), forest, saved_model, out, intake)


def stream_train_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_clusters: int = 10,
    split: str = TRAIN,
    seed: int = 0,
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS,
    batch_seconds: float = BATCH_SECONDS,
    live: bool = False
) -> DataFrame:
    """Train one k-means model incrementally and report its loss and metrics on each batch."""
    out = Workspace.for_job(spark, "stream_train_kmeans", output_dir)
    intake = IntakeConfig(split, transforms, batch_seconds, live=live)
    return _train(
        stream_lines(spark, data_dir), IncrementalKMeans(n_clusters, seed), out, intake
    )


def stream_kmeans_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "cold",
    split: str = TRAIN,
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS,
    batch_seconds: float = BATCH_SECONDS,
    live: bool = False
) -> DataFrame:
    """Resume training a saved k-means model on the stream and return its state after each batch."""
    out = Workspace.for_job(spark, "stream_kmeans_resume", output_dir)
    initial_centers = Centers.from_frame(
        read_model(spark, data_dir, "cluster_centers", model)
    )
    intake = IntakeConfig(split, transforms, batch_seconds, live=live)
    kmeans = IncrementalKMeans(start=initial_centers, reassign=False)
    clustering.update_stream(
        stream_lines(spark, data_dir), kmeans, out, intake
    ).awaitTermination()
    return clustering.center_versions(out).read().drop("trigger_no")


def stream_evaluate_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "live",
    split: str = TEST,
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS,
    batch_seconds: float = BATCH_SECONDS,
    live: bool = False
) -> DataFrame:
    """Classify each batch using saved centers, producing a confusion matrix and contact sheets."""
    out = Workspace.for_job(spark, "stream_evaluate_kmeans", output_dir)
    centers = read_model(spark, data_dir, "cluster_centers", model)
    intake = IntakeConfig(split, transforms, batch_seconds, live=live)
    lines = stream_lines(spark, data_dir)
    clustering.evaluate_stream(lines, centers, out, intake).awaitTermination()
    return read_reports(out, clustering.CLUSTER_REPORT)


def stream_pca(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_components: int = pca.N_COMPONENTS,
    split: str = TRAIN,
    transforms: Sequence[Step] = DEFAULT_TRANSFORMS,
    live: bool = False
) -> DataFrame:
    """Incrementally update the leading principal components of all streamed samples."""
    out = Workspace.for_job(spark, "stream_pca", output_dir)
    lines = stream_lines(spark, data_dir)
    intake = IntakeConfig(split, transforms, live=live)
    components.track_components(lines, out, intake, n_components).awaitTermination()
    return components.latest_components(out).drop("mean", "variance_share")


def _train(
    lines: DataFrame,
    model: Learner | IncrementalKMeans,
    out: Workspace,
    intake: IntakeConfig,
) -> DataFrame:
    if isinstance(model, IncrementalKMeans):
        clustering.train_stream(lines, model, out, intake).awaitTermination()
        return read_reports(out, clustering.CLUSTER_REPORT).drop(*metrics.RAW_SCORES)
    trainer.train_stream(lines, model, out, intake).awaitTermination()
    return read_reports(out, trainer.TRAINING_REPORT)


def _evaluate(
    lines: DataFrame,
    learner: Learner,
    model: DataFrame,
    out: Workspace,
    intake: IntakeConfig,
) -> DataFrame:
    trainer.evaluate_stream(lines, learner, model, out, intake).awaitTermination()
    return read_reports(out, trainer.EVALUATION_REPORT)
