"""Test jobs on small tables against hand-computed expected results."""

import math

import pytest

from inkmill.plans import cluster_scoring, datasets, images, run_reports, stream_tables
from tests.odd_tables import START_TIME
from tests.support import assert_rows, write_table

PAPER = -0.1307 / 0.3081
INK = (1 - 0.1307) / 0.3081

# Columns: entry, run, batch, sample, label, prediction, cluster. Entry 2 is duplicated.
PREDICTION_LOG_ROWS = [
    (1, 1, 10, 7, 3, 3, None),
    (2, 1, 10, 8, 3, 5, None),
    (2, 1, 10, 8, 3, 5, None),
    (3, 1, 10, 9, 3, 12, None),
    (4, 1, 20, 7, None, 5, None),
    (5, 1, 30, 8, 5, 5, None),
    (6, 1, 30, 9, 3, None, None),
    (7, 2, 10, 7, 1, None, 0),
    (8, 2, 10, 8, 1, None, 0),
    (9, 2, 10, 9, 2, None, 0),
    (10, 2, 10, 6, 2, None, 4),
    (11, 3, 10, 7, 3, 3, None),
    (12, 3, 10, 7, 3, 5, None),
    (13, 99, 10, None, 4, 4, None),
]
TRAINER_RUN_ROWS = [
    (1, "svm", "train", 8, {"loss": "hinge"}, START_TIME),
    (2, "kmeans", "train", 8, {"n_clusters": 5}, START_TIME),
    (3, "svm", None, 8, None, START_TIME),
    (4, "svm", "test", 8, None, START_TIME),
]


def assert_result_rows(result, *rows):
    assert_rows(result, [dict(zip(result.columns, row, strict=True)) for row in rows])


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    write_table(
        folder,
        "prediction_log",
        [(*entry, START_TIME) for entry in PREDICTION_LOG_ROWS],
    )
    write_table(folder, "trainer_runs", TRAINER_RUN_ROWS)
    write_table(
        folder,
        "image_grids",
        [
            (1, [[-1, 256, 300], None, [1.5, -2.75, 7]], 0),
            (2, [[math.nan, 2.0**31, None]], 0),
            (3, None, 0),
        ],
    )
    write_table(
        folder,
        "digit_samples",
        [
            (1, "train", [0] * 784, 4),
            (2, "train", [256] * 784, 2),
            (3, "train", [-1] * 784, None),
            (4, "train", [0] * 783, 1),
            (5, "Train", [51] * 784, 9),
            (6, None, [255] * 784, None),
        ],
    )
    write_table(
        folder,
        "training_rows",
        [
            (30, 0, "train", [0.0] * 784, 6),
            (10, 0, "test", [2.0] * 784, 6),
            (20, 0, None, [0.5] * 784, 8),
            (40, 0, "train", [1.0] * 784, None),
        ],
    )
    write_table(
        folder,
        "cluster_centers",
        [
            (model_name, cluster_id, [value] * 784, 1)
            for model_name in ("live", "wide")
            for cluster_id, value in ((3, PAPER), (5, INK), (8, PAPER))
        ],
    )
    return str(folder)


def test_class_precision_recall(spark, folder):
    absent_class_rows = [
        (1, class_no, 0, 0, 0, 0.0, 0.0, None) for class_no in (0, 1, 2, 4, 6, 7, 8, 9)
    ]

    assert_result_rows(
        run_reports.class_precision_recall(spark, folder).filter("run_id = 1"),
        (1, 3, 3, 1, 1, 1.0, 1 / 3, 5),
        (1, 5, 1, 2, 1, 0.5, 1.0, None),
        *absent_class_rows
    )


def test_learning_curve(spark, folder):
    assert_result_rows(
        run_reports.learning_curve(spark, folder, recent=1).filter("run_id = 1"),
        (1, 10, 1, 1 / 3, 3, 1 / 3, 1 / 3),
        (1, 30, 2, 1.0, 4, 0.5, 1.0),
    )


def test_run_leaderboard(spark, folder):
    assert_result_rows(
        run_reports.run_leaderboard(spark, folder),
        (1, "svm", "hinge", None, None, None, 4, 0.5, 1),
        (2, "kmeans", None, None, None, 5, 4, 0.75, 1),
        (3, "svm", None, None, None, None, 2, 0.5, 1),
        (4, "svm", None, None, None, None, 0, None, None),
    )


def test_distinct_predictions(spark, folder):
    assert_result_rows(
        run_reports.distinct_predictions(spark, folder).filter("run_id < 3"),
        (1, 10, [3, 5, 12], 3, 0),
        (1, 20, [5], 1, 0),
        (1, 30, [5], 1, 0),
        (2, 10, [], 0, 2),
    )


def test_confusion_matrices(spark, folder, out):
    run_reports.confusion_matrix(spark, folder, out.root)

    assert_result_rows(
        out.read("matrices").filter("run_id = 1"),
        (1, 3, [3, 5, 12], [1, 1, 1]),
        (1, 5, [3, 5, 12], [0, 1, 0]),
        (1, 12, [3, 5, 12], [0, 0, 0]),
    )


def test_batch_report_rerun_overwrites_only_matching_batch(
    spark, folder, out, tmp_path
):
    run_reports.batch_report(spark, folder, out.root)
    write_table(tmp_path, "prediction_log", [(50, 1, 30, 8, 5, 6, None, START_TIME)])

    assert_result_rows(
        run_reports.batch_report(spark, str(tmp_path), out.root).filter("run_id = 1"),
        (1, 10, 3, [3, 5, 12], 1 / 3, 0.1, 1 / 30, 0.05),
        (1, 30, 1, [6], 0.0, 0.0, 0.0, None),
    )


def test_stream_confusion_counts(spark, folder):
    assert_result_rows(
        stream_tables.stream_confusion_counts(spark, folder),
        ("svm", 3, 3, 2, 0.4),
        ("svm", 3, 5, 2, 0.4),
        ("svm", 3, 12, 1, 0.2),
        ("svm", 5, 5, 1, 1.0),
        ("unknown", 4, 4, 1, 1.0),
    )


def test_stream_latest_predictions(spark, folder):
    assert_result_rows(
        stream_tables.stream_latest_predictions(spark, folder),
        (1, 7, 20, None, 5, 2),
        (1, 8, 30, 5, 5, 2),
        (1, 9, 10, 3, 12, 1),
        (3, 7, 10, 3, 5, 2),
    )


def test_uint8_cast(spark, folder):
    assert_result_rows(
        images.uint8_cast(spark, folder),
        (1, [[255, 0, 44], None, [1, 254, 7]], 5, 0),
        (2, [[None, None, None]], 0, 3),
        (3, None, 0, 0),
    )


def test_normalization_constants(spark, folder):
    assert_result_rows(
        images.normalization_constants(spark, folder),
        ("train", 3, 1 / 3, math.sqrt(2) / 3),
        ("test", 2, 0.6, 0.4),
    )


def test_training_frame(spark, folder):
    assert_result_rows(
        datasets.training_frame(spark, folder),
        (1, [PAPER] * 784, 4),
        (2, [PAPER] * 784, 2),
    )


def test_kmeans_holdout(spark, folder):
    assert_result_rows(
        cluster_scoring.kmeans_holdout(spark, folder), (5, 9, 3, 2), (6, None, 5, None)
    )


def test_group_by_prediction(spark, folder):
    assert_result_rows(
        cluster_scoring.group_by_prediction(spark, folder),
        (6, 0, 10, [190] * 784),
        (6, 1, 20, [72] * 784),
        (6, 2, 30, [33] * 784),
    )
