"""Tests for numbering, batching, metrics, cluster labelling and sums on hand-checkable inputs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkmill.operators import lookup, metrics, numbering
from inkmill.operators.batching import full_batches
from inkmill.operators.groups import GroupSizes
from inkmill.operators.naming import apply_cluster_labels, majority_labels
from inkmill.operators.numbering import number_rows, running_totals
from inkmill.operators.sheets import build_contact_sheets
from inkmill.operators.sums import sum_batches
from tests.support import assert_rows

IDS = st.integers(-(2**63), 2**63 - 1) | st.integers(-9000, 9000)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        IDS, st.tuples(st.sampled_from("aab"), st.integers(0, 9)), min_size=20
    )
)
def test_running_totals_with_arbitrary_ids(spark, entries):
    rows = [(key, group, amount) for key, (group, amount) in entries.items()]
    df = spark.createDataFrame(rows, "id BIGINT, kind STRING, n INT")

    assert_rows(
        running_totals(df, ["kind"], ["id"], ["n"]),
        [
            {
                "id": key,
                "n_before": sum(
                    n
                    for other_key, kind, n in rows
                    if kind == group and other_key < key
                ),
                "n_total": sum(n for _, kind, n in rows if kind == group),
            }
            for key, group, _ in rows
        ],
    )


def test_number_rows_buckets_skewed_keys_by_next_sort_column(spark, monkeypatch):
    monkeypatch.setattr(numbering, "CROWDED_ROWS", 10)
    df = spark.range(300).selectExpr(
        "id", "id div 100 AS message", "id % 100 * 999 AS sender"
    )

    numbered_df = number_rows(df, [], ["message", "sender"])

    assert (
        "shiftright(sender"
        in numbered_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert_rows(
        numbered_df, [{"id": n, "ordinal": n, "n_items": 300} for n in range(300)]
    )


def test_shuffled_ordinals_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr("id div 2 AS key", "int(id > 99) AS kind")

    rows, repartitioned_rows = (
        sorted(numbering.shuffled_ordinals(input_df, ["kind"], "key").collect())
        for input_df in (df, df.repartition(3))
    )

    assert rows == repartitioned_rows
    assert sorted(row.ordinal for row in rows if row.kind) == list(range(400))
    assert [row.ordinal for row in rows if row.kind] != list(range(400))


def test_partial_batch_is_dropped_in_every_epoch(spark):
    numbered_df = number_rows(
        spark.range(10).withColumn("split", F.lit("a")), ["split"], ["id"]
    )

    assert_rows(
        full_batches(numbered_df, 4, epochs=2),
        [
            {"epoch": epoch, "batch_no": 2 * epoch + n // 4, "slot": n % 4, "id": n}
            for epoch in range(2)
            for n in range(8)
        ],
    )
    assert full_batches(numbered_df, 11).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        full_batches(numbered_df, 0)


@pytest.mark.parametrize("broadcast_rows", [100, 3], ids=["broadcast", "salted"])
def test_lookup_join_preserves_all_rows_of_skewed_key(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(lookup, "SALTED_KEYS", 2)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 5)
    df = spark.range(60).selectExpr("id", "least(id div 4, 7) AS kind")
    lookup_df = spark.range(1, 20).selectExpr("id AS kind", "10 * id AS name")

    joined_df = lookup.join_lookup(df, lookup_df, ["kind"])
    sizes = GroupSizes(df, ["kind"])

    assert sorted(joined_df.columns) == ["id", "kind", "name"]
    assert_rows(
        joined_df, [{"id": n, "name": 10 * min(n // 4, 7) or None} for n in range(60)]
    )
    assert (sizes.n_rows, sizes.largest) == (60, 32)
    assert list(sizes.larger_than(4)) == [{"kind": 7, "group_rows": 32}]
    expected_sizes = [{"id": n, "group_rows": 4 if n < 28 else 32} for n in range(60)]
    assert_rows(sizes.attach(df), expected_sizes)


def make_label_pairs_df(spark, labels, predictions, prediction_col="prediction"):
    return spark.createDataFrame(
        list(zip(labels, predictions)), f"label INT, {prediction_col} INT"
    )


def test_f1_is_harmonic_mean_of_macro_precision_and_recall(spark):
    df = make_label_pairs_df(
        spark, [0, 0, 0, 1, 1, 2, 2, 2, 2, 3, None], [0, 0, 1, 1, 2, 2, 2, 0, 2, 2, 5]
    )

    assert_rows(
        metrics.compute_classification_metrics(df),
        [
            {
                "n_rows": 10,
                "accuracy": 0.6,
                "macro_precision": 53 / 300,
                "macro_recall": 23 / 120,
                "f1": 1219 / 6630,
            }
        ],
    )
    matrix_rows = metrics.confusion_rows(metrics.confusion_matrix(df)).collect()
    assert [row.counts for row in matrix_rows] == [
        [2, 1, 0, 0],
        [0, 1, 1, 0],
        [1, 0, 3, 0],
        [0, 0, 1, 0],
    ]


def test_f1_is_null_when_all_predictions_are_wrong(spark):
    assert_rows(
        metrics.compute_classification_metrics(
            make_label_pairs_df(spark, [1, 2], [2, 1])
        ),
        [{"accuracy": 0.0, "f1": None}],
    )


def test_cluster_metrics_use_majority_labels_except_for_raw_scores(spark):
    df = make_label_pairs_df(spark, [1, 1, 0, 0, 0], [0, 0, 0, 1, 1], "cluster_no")
    labelled_df = apply_cluster_labels(df, majority_labels(df)).withColumn(
        "sq_distance", F.lit(2.0)
    )

    assert_rows(
        metrics.compute_cluster_metrics(labelled_df),
        [
            {
                "loss": 10.0,
                "accuracy": 0.8,
                "macro_precision": 1 / 6,
                "macro_recall": 1 / 6,
                "raw_precision": 1 / 30,
                "raw_recall": 1 / 30,
            }
        ],
    )


def test_majority_labels_breaks_ties_by_smallest_label(spark):
    df = make_label_pairs_df(
        spark, [7, 7, 3, 3, None, None, None], [2] * 7, "cluster_no"
    )

    assert_rows(
        majority_labels(df), [{"cluster_no": 2, "majority_label": 3, "n_rows": 4}]
    )


def test_contact_sheet_arranges_twelve_images_in_two_rows(spark):
    images = [("a", n, bytes([20 + n]) * 784) for n in range(12)]
    df = spark.createDataFrame(images[::-1], "kind STRING, id INT, image BINARY")

    (page,) = build_contact_sheets(df, ["kind"], ["id"]).collect()

    sheet = np.reshape(page.sheet, (62, 302))
    assert [sheet[2 + 30 * (n // 10), 2 + 30 * (n % 10)] for n in range(12)] == list(
        range(20, 32)
    )
    assert np.count_nonzero(sheet) == 12 * 784


def test_sum_batches_with_multilevel_tree_aggregation(spark):
    df = spark.range(100, numPartitions=11).filter("id NOT BETWEEN 20 AND 49")

    def summarize(batch):
        return [
            (batch.num_rows,),
            (np.array([1.0, 2.0]) * batch["id"].to_numpy().sum(),),
        ]

    (count,), (sums,) = sum_batches(
        df, summarize, lambda n, total: (total[0] + n,), fan_in=3
    )

    assert (count, sums.tolist()) == (70, [3916, 7831])
    assert sum_batches(df.filter("id < 0"), summarize) == []
