"""Principal component analysis (PCA) jobs for the images in ``training_rows``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmill.functions.features import compact_images
from inkmill.models import KMeans, pca
from inkmill.operators import metrics
from inkmill.operators.screening import filter_valid_samples
from inkmill.plans import inputs
from inkmill.session import cached
from inkmill.sources.workspace import Workspace


def pca_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_components: int = pca.N_COMPONENTS
) -> DataFrame:
    """Fit PCA and write the top ``components`` with their explained variance and the mean image."""
    out = Workspace.for_job(spark, "pca_fit", output_dir)
    model = out.write(
        "components", pca.fit(_read_images(spark, data_dir, False), n_components)
    )
    return model.drop("n_seen", "mean")


def pca_project(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_components: int = pca.N_COMPONENTS
) -> DataFrame:
    """Project images onto the principal components, without whitening, and write ``reduced``."""
    out = Workspace.for_job(spark, "pca_project", output_dir)
    return _reduce_dimensions(_read_images(spark, data_dir, False), n_components, out)


def pca_kmeans_classify(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_components: int = pca.N_COMPONENTS,
    n_clusters: int = 10,
    seed: int = 0
) -> DataFrame:
    """Cluster the labelled images by their PCA scores, and predict each label from its cluster.

    Writes ``components``, the labelled ``centers``, ``predictions`` and ``metrics``.
    """
    out = Workspace.for_job(spark, "pca_kmeans_classify", output_dir)
    reduced = _reduce_dimensions(_read_images(spark, data_dir, True), n_components, out)
    samples = reduced.selectExpr("row_id", "label", "scores AS image")
    estimator = KMeans(n_clusters, seed)
    centers = out.write("centers", estimator.fit(samples))
    predictions = out.write("predictions", estimator.predict(centers, samples))
    out.save("metrics", metrics.compute_cluster_metrics(predictions))
    return predictions.select("row_id", "label", "cluster_no", "prediction")


def _read_images(spark: SparkSession, data_dir: str, labelled: bool) -> DataFrame:
    samples = filter_valid_samples(inputs.training_rows(spark, data_dir), labelled)
    return samples.select("row_id", "label", "image")


def _reduce_dimensions(
    images: DataFrame, n_components: int, out: Workspace
) -> DataFrame:
    with cached(compact_images(images)) as samples:
        model = out.write("components", pca.fit(samples, n_components))
        l2_norm = F.expr(
            "sqrt(aggregate(scores, 0D, (total, score) -> total + score * score))"
        )
        return out.write(
            "reduced", pca.project(model, samples).withColumn("score_norm", l2_norm)
        )
