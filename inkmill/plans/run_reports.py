"""Jobs that report on earlier runs from the ``prediction_log``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkmill.operators import metrics
from inkmill.operators.lookup import join_lookup
from inkmill.operators.naming import apply_cluster_labels, majority_labels
from inkmill.plans.inputs import read_log_entries
from inkmill.sources.keyed_table import KeyedTable
from inkmill.sources.tables import read_table
from inkmill.sources.workspace import Workspace, materialize

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a 0.8% standard error.
SKETCH_BITS = 14
RUNS_PER_PARTITION = 16

_BATCH_KEY_COLUMNS = ["run_id", "batch_id"]


def batch_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each logged batch's predictions and metrics into ``reports``, and return the table.

    Reprocessing a batch replaces only that batch's row.
    """
    out = Workspace.for_job(spark, "batch_report", output_dir)
    entries = _read_scored_entries(spark, data_dir, "batch_id")
    # Sort predictions within ID ranges first, so the final aggregation concatenates plain arrays.
    batch_predictions = (
        entries.groupBy(
            *_BATCH_KEY_COLUMNS, F.shiftright("entry_id", 16).alias("stretch")
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(entry_id, prediction))).prediction AS listed"
            )
        )
        .groupBy(*_BATCH_KEY_COLUMNS)
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(stretch, listed))).listed) AS predictions"
            )
        )
    )
    reports = metrics.compute_classification_metrics(entries, _BATCH_KEY_COLUMNS).join(
        batch_predictions, _BATCH_KEY_COLUMNS
    )
    reports = reports.select(
        *_BATCH_KEY_COLUMNS, "n_rows", "predictions", *metrics.SCORES
    )
    table = KeyedTable(out, "reports", "run_id", RUNS_PER_PARTITION)
    table.upsert(reports, _BATCH_KEY_COLUMNS)
    return table.read(reports.schema)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics over all its entries, rather than averaging per-batch metrics."""
    n_batches = F.count_distinct("batch_id").alias("n_batches")
    scores = metrics.compute_classification_metrics(
        _read_scored_entries(spark, data_dir, "batch_id"), ["run_id"], [n_batches]
    )
    return scores.select("run_id", "n_batches", "n_rows", *metrics.SCORES)


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics for each run, with each digit's most frequent misclassification."""
    return metrics.compute_per_class_metrics(
        _read_scored_entries(spark, data_dir), ["run_id"]
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each run's entries by label and prediction, including zero counts.

    Also writes the same counts to ``matrices``, with one row per true label.
    """
    out = Workspace.for_job(spark, "confusion_matrix", output_dir)
    cells = metrics.confusion_matrix(_read_scored_entries(spark, data_dir), ["run_id"])
    stored = out.write("cells", cells)
    out.save("matrices", metrics.confusion_rows(stored, ["run_id"]))
    return stored


def distinct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each batch's predicted labels and count non-empty clusters to detect model collapse."""
    return (
        read_table(spark, data_dir, "prediction_log")
        .select(*_BATCH_KEY_COLUMNS, "prediction", "cluster_no")
        .distinct()
        .groupBy(*_BATCH_KEY_COLUMNS)
        .agg(
            F.expr("sort_array(collect_set(prediction)) AS predicted_labels"),
            F.expr("size(collect_set(prediction)) AS n_predicted_labels"),
            F.expr("size(collect_set(cluster_no)) AS n_occupied_clusters"),
        )
    )


def learning_curve(spark: SparkSession, data_dir: str, *, recent: int = 5) -> DataFrame:
    """Compute each run's per-batch, rolling (last ``recent`` batches) and cumulative accuracy."""
    batch_counts = materialize(
        metrics.count_correct_predictions(
            _read_scored_entries(spark, data_dir, "batch_id"), _BATCH_KEY_COLUMNS
        )
    )
    return metrics.learning_curve(batch_counts, ["run_id"], "batch_id", recent)


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by accuracy within each model kind, and include their hyperparameters.

    For clustering runs, an entry is correct if it has the majority label of its batch and cluster.
    """
    runs = read_table(spark, data_dir, "trainer_runs")
    entries = read_log_entries(
        spark,
        data_dir,
        "label IS NOT NULL",
        *_BATCH_KEY_COLUMNS,
        "label",
        "prediction",
        "cluster_no",
    )
    # Null keys put a classifier's entries in one group, so both model kinds share the aggregations.
    group_keys = [
        F.expr(f"if(clusters, {name}, NULL) AS cell_{name}")
        for name in ("batch_id", "cluster_no", "label")
    ]
    clustering_flags = runs.selectExpr("run_id", "model_kind = 'kmeans' AS clusters")
    run_accuracy = (
        join_lookup(entries, clustering_flags, ["run_id"], "inner")
        .filter("if(clusters, cluster_no, prediction) IS NOT NULL")
        .groupBy("run_id", *group_keys)
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(clusters OR label = prediction) AS hits"),
        )
        .groupBy("run_id", "cell_batch_id", "cell_cluster_no")
        .agg(F.sum("n").alias("n"), F.max("hits").alias("hits"))
        .groupBy("run_id")
        .agg(F.sum("n").alias("n_rows"), F.expr("sum(hits) / sum(n) AS accuracy"))
    )
    rank = F.rank().over(
        Window.partitionBy("model_kind").orderBy(F.desc_nulls_last("accuracy"))
    )
    return runs.join(run_accuracy, "run_id", "left").select(
        "run_id",
        "model_kind",
        *[
            f"model_params.{name}"
            for name in ("loss", "n_estimators", "max_depth", "n_clusters")
        ],
        F.expr("coalesce(n_rows, 0) AS n_rows"),
        "accuracy",
        F.when(F.col("accuracy").isNotNull(), rank).alias("kind_rank"),
    )


def approx_samples_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's distinct entry and sample counts, and its epoch count as their ratio."""

    def estimate_distinct_count(column: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS))

    return (
        read_table(spark, data_dir, "prediction_log")
        .filter("sample_id IS NOT NULL")
        .groupBy("run_id")
        .agg(
            estimate_distinct_count("entry_id").alias("approx_entries"),
            estimate_distinct_count("sample_id").alias("approx_samples"),
        )
        .withColumn("approx_epochs", F.expr("approx_entries / approx_samples"))
    )


def cluster_majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority label of each cluster in each logged batch."""
    has_cluster_and_label = "cluster_no IS NOT NULL AND label IS NOT NULL"
    entries = read_log_entries(
        spark,
        data_dir,
        has_cluster_and_label,
        *_BATCH_KEY_COLUMNS,
        "cluster_no",
        "label",
    )
    return majority_labels(entries, _BATCH_KEY_COLUMNS)


def cluster_label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clustered entry its cluster's majority label, computed over the whole run."""
    columns = ["run_id", "cluster_no", "label"]
    entries = read_log_entries(spark, data_dir, "cluster_no IS NOT NULL", *columns)
    predictions = apply_cluster_labels(
        entries, majority_labels(entries, ["run_id"]), ["run_id"]
    )
    return predictions.selectExpr("entry_id", *columns, "prediction AS predicted_label")


def _read_scored_entries(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    has_label_and_prediction = "label IS NOT NULL AND prediction IS NOT NULL"
    return read_log_entries(
        spark,
        data_dir,
        has_label_and_prediction,
        "run_id",
        *columns,
        "label",
        "prediction",
    )
