"""Use clusters as a classifier by assigning each cluster its most frequent label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.operators.lookup import join_lookup


def majority_labels(
    rows: DataFrame, by: Sequence[str] = (), summed: Sequence[str] = ()
) -> DataFrame:
    """Compute ``majority_label``, ``n_rows`` and ``n_majority`` per group and ``cluster_no``.

    Unlabelled rows are ignored, and ties resolve to the smallest label. The columns listed in
    ``summed`` are summed over the labelled rows.
    """
    sum_exprs = [F.sum(name).alias(name) for name in summed]
    return (
        rows.filter("label IS NOT NULL AND cluster_no IS NOT NULL")
        .groupBy(*by, "cluster_no", "label")
        .agg(F.count("*").alias("votes"), *sum_exprs)
        .groupBy(*by, "cluster_no")
        .agg(
            F.expr("min(struct(-votes, label)).label AS majority_label"),
            F.sum("votes").alias("n_rows"),
            F.max("votes").alias("n_majority"),
            *sum_exprs,
        )
    )


def apply_cluster_labels(
    rows: DataFrame, cluster_labels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``prediction``, the majority label of each row's cluster, or null if it has none."""
    keys = [*by, "cluster_no"]
    return join_lookup(
        rows, cluster_labels.selectExpr(*keys, "majority_label AS prediction"), keys
    )
