"""Evaluation metrics for predictions, grouped by arbitrary key columns.

Rows with a null ``label`` are excluded. All metrics derive from counts that are partially
aggregated before the shuffle, so skewed groups add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmill.constants import DIGITS
from inkmill.operators.numbering import running_totals

SCORES = ("accuracy", "macro_precision", "macro_recall", "f1")
RAW_SCORES = ("raw_precision", "raw_recall", "raw_f1")


def filter_scored_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that have both a label and a prediction."""
    return rows.filter("label IS NOT NULL AND prediction IS NOT NULL")


def compute_classification_metrics(
    rows: DataFrame,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
    classes: Sequence[int] = DIGITS,
) -> DataFrame:
    """Compute ``n_rows``, the ``SCORES`` metrics and any ``extra_aggs`` for each group.

    Precision and recall are macro-averaged over ``classes``. A class that is never predicted, or
    never occurs, contributes 0, so a perfectly classified batch of three distinct digits scores
    0.3. Values outside ``classes`` have no term in the average but count in the denominators.
    ``f1`` is the harmonic mean of the two macro averages, not the mean of per-class F1, and is
    null if both are 0. A null prediction counts as incorrect, and a group with no predictions has
    null metrics.
    """
    accuracy = (
        "if(count(prediction) > 0, count_if(label = prediction) / count(*), NULL)"
    )
    aggregated = (
        rows.filter("label IS NOT NULL")
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            *extra_aggs,
            F.expr(accuracy).alias("accuracy"),
            _count_per_class("label = {0}", classes, "_actual"),
            _count_per_class("prediction = {0}", classes, "_predicted"),
            _count_per_class("label = {0} AND prediction = {0}", classes, "_right"),
        )
    )
    metrics = _with_macro_scores(
        aggregated, SCORES[1:], "_right", "_predicted", "_actual"
    )
    return metrics.drop("_right", "_predicted", "_actual")


def compute_cluster_metrics(
    rows: DataFrame, by: Sequence[str] = (), classes: Sequence[int] = DIGITS
) -> DataFrame:
    """Extend ``compute_classification_metrics`` for predictions made from cluster assignments.

    Adds ``loss``, the sum of ``sq_distance``, and the ``RAW_SCORES``. These use ``cluster_no``
    itself as the prediction, measuring how well the cluster IDs happen to match the labels.
    """
    extra_aggs = [
        F.sum("sq_distance").alias("loss"),
        _count_per_class("label = {0}", classes, "_labelled"),
        _count_per_class("cluster_no = {0}", classes, "_members"),
        _count_per_class("label = {0} AND cluster_no = {0}", classes, "_agreeing"),
    ]
    base_metrics = compute_classification_metrics(rows, by, extra_aggs, classes)
    metrics = _with_macro_scores(
        base_metrics, RAW_SCORES, "_agreeing", "_members", "_labelled"
    )
    return metrics.drop("_agreeing", "_members", "_labelled")


def confusion_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n_rows`` for each observed (label, prediction) pair."""
    return (
        filter_scored_rows(rows)
        .groupBy(*by, "label", "prediction")
        .agg(F.count("*").alias("n_rows"))
    )


def confusion_matrix(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``confusion_counts``, zero-filled over each group's actual and predicted classes."""
    # This no-op filter keeps the count in both branches of the plan, so they share one aggregation.
    cells = confusion_counts(rows, by).filter("n_rows > 0")
    zero_cells = (
        cells.groupBy(*by)
        .agg(
            F.expr(
                "array_union(collect_set(label), collect_set(prediction)) AS classes"
            )
        )
        .selectExpr(*by, "explode(classes) AS label", "classes")
        .selectExpr(*by, "label", "explode(classes) AS prediction", "0L AS n_rows")
    )
    return (
        cells.unionByName(zero_cells)
        .groupBy(*by, "label", "prediction")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def confusion_rows(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format a ``confusion_matrix`` as one row per label, with ``counts`` sorted by prediction."""
    return (
        matrix.groupBy(*by, "label")
        .agg(F.expr("sort_array(collect_list(struct(prediction, n_rows))) AS cells"))
        .selectExpr(
            *by, "label", "cells.prediction AS predictions", "cells.n_rows AS counts"
        )
        .orderBy(*by, "label")
    )


def compute_per_class_metrics(
    rows: DataFrame, by: Sequence[str] = (), classes: Sequence[int] = DIGITS
) -> DataFrame:
    """Compute precision, recall and the most frequent misclassification for each of ``classes``."""
    is_misclassified = "label = class_no AND prediction != class_no"
    return (
        confusion_counts(rows, by)
        .withColumn("class_no", F.explode(F.lit(list(classes))))
        .groupBy(*by, "class_no")
        .agg(
            F.expr("sum(if(label = class_no, n_rows, 0)) AS n_actual"),
            F.expr("sum(if(prediction = class_no, n_rows, 0)) AS n_predicted"),
            F.expr(
                "sum(if(label = class_no AND prediction = class_no, n_rows, 0)) AS n_right"
            ),
            F.expr(
                f"min(struct(-n_rows, prediction)) FILTER (WHERE {is_misclassified}) AS commonest"
            ),
        )
        .withColumns(
            {
                "class_precision": F.expr(
                    "coalesce(try_divide(n_right, n_predicted), 0D)"
                ),
                "class_recall": F.expr("coalesce(try_divide(n_right, n_actual), 0D)"),
                "mistaken_for": F.col("commonest.prediction"),
            }
        )
        .drop("commonest")
    )


def count_correct_predictions(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the scored rows (``n_rows``) and correct predictions (``n_right``) in each group."""
    return (
        filter_scored_rows(rows)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(label = prediction) AS n_right"),
        )
    )


def learning_curve(
    batches: DataFrame, by: Sequence[str], order: str, recent: int
) -> DataFrame:
    """Compute per-batch accuracy, cumulative accuracy and rolling accuracy over ``recent`` batches.

    ``batches`` is the output of ``count_correct_predictions``. Rolling counts are the difference
    between two running totals, matched by a self-join on the step number. A sliding window would
    put all of a run's batches in a single task.
    """
    totals = running_totals(
        batches.withColumn("n_steps", F.lit(1)),
        by,
        [order],
        ["n_steps", "n_rows", "n_right"],
    )
    window_starts = totals.selectExpr(
        *by,
        "n_steps_before AS first_recent",
        "n_rows_before AS rows_earlier",
        "n_right_before AS right_earlier",
    )
    return (
        totals.withColumns(
            {
                "rows_so_far": F.expr("n_rows_before + n_rows"),
                "right_so_far": F.expr("n_right_before + n_right"),
                "first_recent": F.expr(f"greatest(n_steps_before - {recent - 1}, 0)"),
            }
        )
        .join(window_starts, [*by, "first_recent"])
        .selectExpr(
            *by,
            order,
            "n_steps_before + 1 AS step_no",
            "n_right / n_rows AS accuracy",
            "rows_so_far",
            "right_so_far / rows_so_far AS accuracy_so_far",
            "(right_so_far - right_earlier) / (rows_so_far - rows_earlier) AS recent_accuracy",
        )
    )


def _count_per_class(condition: str, classes: Sequence[int], output_col: str) -> Column:
    """Build an array column that counts the rows matching the ``condition`` template per class."""
    count_exprs = ", ".join(
        f"count_if({condition.format(int(label))})" for label in classes
    )
    return F.expr(f"array({count_exprs}) AS {output_col}")


def _with_macro_scores(
    counts: DataFrame,
    output_cols: Sequence[str],
    correct_col: str,
    predicted_col: str,
    actual_col: str,
) -> DataFrame:
    def macro_average(denominator_col: str) -> Column:
        ratios = f"zip_with({correct_col}, {denominator_col}, (hits, n) -> coalesce(try_divide(hits, n), 0D))"
        ratio_sum = f"aggregate({ratios}, 0D, (total, share) -> total + share)"
        return F.expr(
            f"if(accuracy IS NOT NULL, {ratio_sum} / size({correct_col}), NULL)"
        )

    precision, recall, f1 = output_cols
    harmonic_mean = F.expr(
        f"try_divide(2 * {precision} * {recall}, {precision} + {recall})"
    )
    averages = {
        precision: macro_average(predicted_col),
        recall: macro_average(actual_col),
    }
    return counts.withColumns(averages).withColumn(f1, harmonic_mean)
