"""Compare streaming jobs with reference implementations under late data, restarts and replays."""

import numpy as np
import pytest
from inkmill.plans import idx_files, stream_learning, stream_tables
from inkmill.streaming import batches as batching
from inkmill.streaming import progress
from tests import brute_force as plain
from tests.support import assert_rows, collect_rows, run_stream

SAMPLE_KEY_COLUMNS = ("message_id", "record_no")


@pytest.fixture
def stream(spark, tables, tmp_path):
    """Return a runner for jobs on the message stream; output goes to the ``out`` directory."""
    return lambda job, **options: run_stream(
        job, spark, tables, "stream_messages", tmp_path, **options
    )


def expected_reports(batches, predict):
    """Build the expected report per batch; ``predict`` maps a batch's samples to predictions."""
    return [
        {
            "batch_id": batch_id,
            "n_rows": len(batch),
            **plain.compute_scores(
                plain.to_label_array(batch), predict(batch) if batch else []
            ),
        }
        for batch_id, batch in batches.items()
    ]


def make_prediction_lookup(out, column="prediction"):
    """Return a function that looks up the stored prediction for each sample in a batch."""
    rows = collect_rows(out.read("predictions"))
    predictions = {(row["message_id"], row["record_no"]): row[column] for row in rows}
    assert len(predictions) == len(rows)
    return lambda batch: [
        predictions[sample["message_id"], sample["record_no"]] for sample in batch
    ]


def expected_confusion_counts(batches, predict):
    return [
        cell
        for batch_id, batch in batches.items()
        if batch
        for cell in plain.compute_confusion_counts(
            plain.to_label_array(batch), predict(batch), batch_id=batch_id
        )
    ]


def expected_svm_report(batch):
    if not batch:
        return {"objective": None, **plain.NULL_SCORES}
    objective, predict = plain.fit_exact_svm(batch)
    scores = plain.compute_scores(
        plain.to_label_array(batch), predict(plain.to_feature_matrix(batch))
    )
    return {"objective": objective, **scores}


def test_train_svm(stream, tables, out):
    batches = plain.build_stream_batches(tables, "train")

    result = collect_rows(stream(stream_learning.stream_train_svm))

    expected = [
        {"batch_id": n, **expected_svm_report(batch)} for n, batch in batches.items()
    ]
    assert_rows(result, expected, 1e-6)
    assert_rows(result, expected_reports(batches, make_prediction_lookup(out)))
    n_invalid = sum(
        (
            1
            if message["records"] is None
            else sum(bool(reason) for _, reason in message["records"])
        )
        for message in plain.filter_samples(plain.lines(tables), "train")
    )
    assert out.read("quarantine", "reason STRING").count() == n_invalid


def test_train_hinge(stream, tables, out):
    batches = plain.build_stream_batches(tables, "train")

    result = collect_rows(stream(stream_learning.stream_train_hinge))

    assert_rows(result, expected_reports(batches, make_prediction_lookup(out)))
    for row in (row for row in result if row["n_rows"]):
        x, labels = plain.to_feature_matrix(
            batches[row["batch_id"]]
        ), plain.to_label_array(batches[row["batch_id"]])
        targets = [np.where(labels == label, 1.0, -1.0) for label in set(labels)]
        min_objective = sum(
            plain.compute_svm_objective(plain.solve_svm_weights(x, y, 1), x, y, 1)
            for y in targets
        )
        assert (1 - 1e-6) * min_objective <= row["objective"] <= 1.01 * min_objective


def test_transform_train(stream, tables):
    def binarize_and_blur(sample):
        binary = [255 * (pixel >= 128) for pixel in sample["pixels"]]
        blurred = [
            (binary[i] + (binary[i + 1] if i % 28 < 27 else 0)) / 2 for i in range(784)
        ]
        return {**sample, "x": (np.array(blurred) / 255 - 0.5) / 0.5}

    def get_batch_id(row):
        return int(row["received_at"].timestamp() // 5)

    batches = plain.group_rows(
        map(
            binarize_and_blur,
            plain.filter_samples(plain.stream_samples(tables), "train"),
        ),
        get_batch_id,
    )
    batch_ids = [
        get_batch_id(message)
        for message in plain.filter_samples(plain.lines(tables), "train")
    ]

    assert_rows(
        stream(stream_learning.stream_transform_train),
        [
            {
                "batch_id": n,
                "n_rows": len(batches.get(n, [])),
                **expected_svm_report(batches.get(n)),
            }
            for n in range(min(batch_ids), max(batch_ids) + 1)
        ],
        1e-6,
    )


def test_train_and_validate(stream, tables, out):
    samples = [
        {
            **sample,
            "x": (np.reshape(sample["pixels"], (28, 28)).T.ravel() / 255 - 0.5) / 0.5,
        }
        for sample in plain.stream_samples(tables)
    ]
    train, test = (
        plain.group_rows(
            plain.filter_samples(samples, split), lambda sample: sample["batch_id"]
        )
        for split in ("train", "test")
    )

    result = stream(stream_learning.stream_train_validate)

    centers_by_batch = plain.group_rows(
        collect_rows(out.read("kmeans/centers")), lambda row: row["batch_id"]
    )
    init_batch_id = min(n for n, batch in train.items() if len(batch) >= 10)
    assert {
        n: sum(row["n_new"] for row in rows) for n, rows in centers_by_batch.items()
    } == {n: len(batch) for n, batch in train.items() if n >= init_batch_id}

    def score_kmeans(version, batch):
        centers = np.array(
            [
                row["center"]
                for row in plain.deduplicate(centers_by_batch[version], "cluster_no")
            ]
        )
        train_assignments, _ = plain.nearest(
            plain.to_feature_matrix(train[version]), centers
        )
        cluster_labels = plain.get_majority_labels(
            train_assignments, plain.to_label_array(train[version])
        )
        assignments, distances = plain.nearest(plain.to_feature_matrix(batch), centers)
        return [
            cluster_labels.get(cluster_idx) for cluster_idx in assignments
        ], distances.sum()

    predict_forest = make_prediction_lookup(out.child("forest"))
    expected = []
    scorers = {
        "svm": lambda n, batch: (
            plain.fit_exact_svm(train[n])[1](plain.to_feature_matrix(batch)),
            None,
        ),
        "forest": lambda _, batch: (predict_forest(batch), None),
        "kmeans": score_kmeans,
    }
    for kind, score in scorers.items():
        for batch_id, batch in test.items():
            version = max(
                (
                    n
                    for n in (centers_by_batch if kind == "kmeans" else train)
                    if n < batch_id
                ),
                default=None,
            )
            predictions, loss = score(version, batch) if version else (None, None)
            accuracy = (
                np.mean(predictions == plain.to_label_array(batch)) if version else None
            )
            expected.append(
                {
                    "model_kind": kind,
                    "batch_id": batch_id,
                    "model_batch_id": version,
                    "n_rows": len(batch),
                    "accuracy": accuracy,
                    "loss": loss,
                }
            )
    assert_rows(result, expected)
    scored_batches = {n: batch for n, batch in test.items() if n > min(train)}
    assert_rows(
        out.read("forest/confusion"),
        expected_confusion_counts(scored_batches, predict_forest),
    )


def test_train_forest(stream, tables, out):
    batches = plain.build_stream_batches(tables, "train")

    result = collect_rows(stream(stream_learning.stream_train_forest))

    assert_rows(result, expected_reports(batches, make_prediction_lookup(out)))
    for row in result:
        if len(set(plain.to_label_array(batches[row["batch_id"]]))) == 1:
            assert row["accuracy"] == 1
        elif row["n_rows"] >= 50:
            assert row["accuracy"] >= 0.95


def test_custom_model(stream, tables):
    expected = expected_reports(
        plain.build_stream_batches(tables, "train"),
        lambda batch: plain.predict_nearest_centroid(
            batch, plain.to_feature_matrix(batch)
        ),
    )

    assert_rows(stream(stream_learning.stream_custom_model), expected)


def test_svm_is_evaluated_on_next_batch(stream, tables, monkeypatch):
    # Reduce retention so that late messages belong to batches the stream no longer tracks.
    for module in (batching, progress):
        monkeypatch.setattr(module, "RECENT_BATCHES", 2)
    nonempty_batches = [
        (n, batch)
        for n, batch in plain.build_stream_batches(tables, "train").items()
        if batch
    ]
    expected = []
    for (model_batch_id, train), (batch_id, test) in zip(
        nonempty_batches, nonempty_batches[1:]
    ):
        is_correct = plain.fit_exact_svm(train)[1](
            plain.to_feature_matrix(test)
        ) == plain.to_label_array(test)
        expected.append(
            {
                "batch_id": batch_id,
                "model_batch_id": model_batch_id,
                "n_train": len(train),
                "n_rows": len(test),
                "accuracy": is_correct.mean(),
            }
        )

    assert_rows(stream(stream_learning.stream_svm_next_batch), expected)


def test_evaluate_svm(stream, tables, out):
    batches = plain.build_stream_batches(tables, "test")

    def predict(batch):
        return plain.predict_stored_linear(
            tables, "live", plain.to_feature_matrix(batch)
        )

    assert_rows(
        stream(stream_learning.stream_evaluate_svm), expected_reports(batches, predict)
    )
    assert_rows(out.read("confusion"), expected_confusion_counts(batches, predict))


def test_evaluate_forest(stream, tables, out):
    batches = plain.build_stream_batches(tables, "test")
    train = plain.filter_samples(plain.training_rows(tables), "train", True)
    test = plain.filter_samples(plain.stream_samples(tables), "test")

    result = stream(stream_learning.stream_evaluate_forest)

    predict = make_prediction_lookup(out)
    assert_rows(result, expected_reports(batches, predict))
    assert_rows(out.read("confusion"), expected_confusion_counts(batches, predict))
    if len(train) >= 500 and len(test) >= 100:
        accuracy = np.mean(predict(test) == plain.to_label_array(test))
        assert accuracy >= plain.compute_baseline_accuracy(train, test) - 0.03


def expected_cluster_report(batch, cluster_ids, centers):
    """Return the expected report and predictions for a batch, given the cluster centers."""
    labels = plain.to_label_array(batch)
    assignments, distances = plain.nearest(plain.to_feature_matrix(batch), centers)
    cluster_labels = plain.get_majority_labels(assignments, labels)
    predictions = np.array([cluster_labels[cluster_idx] for cluster_idx in assignments])
    raw_scores = plain.compute_scores(labels, cluster_ids[assignments], "raw")
    return {
        "loss": distances.sum(),
        **plain.compute_scores(labels, predictions),
        **raw_scores,
    }, predictions


def expected_unscored_report(batch_id, batch):
    null_metrics = dict.fromkeys(
        ["loss", *plain.NULL_SCORES, "raw_precision", "raw_recall", "raw_f1"]
    )
    return {"batch_id": batch_id, "n_rows": len(batch), **null_metrics}


def test_evaluate_kmeans(stream, tables, out):
    cluster_ids, centers, _ = plain.read_stored_centers(tables, "live")
    batches = plain.build_stream_batches(tables, "test")
    expected = []
    sheets = []
    for batch_id, batch in batches.items():
        report, predictions = (
            expected_cluster_report(batch, cluster_ids, centers) if batch else ({}, [])
        )
        expected.append({**expected_unscored_report(batch_id, batch), **report})
        for label in set(predictions):
            class_images = plain.to_feature_matrix(batch)[predictions == label]
            sheets += plain.build_contact_sheets(
                class_images, batch_id=batch_id, prediction=label
            )

    assert_rows(stream(stream_learning.stream_evaluate_kmeans), expected)
    assert_rows(out.read("sheets"), sheets)
    assert_rows(
        out.read("confusion"),
        expected_confusion_counts(batches, make_prediction_lookup(out)),
    )


def test_kmeans_resume(stream, tables):
    cluster_ids, centers, counts = plain.read_stored_centers(tables, "cold")
    expected = []
    for batch_id, batch in plain.build_stream_batches(tables, "train").items():
        if batch:
            prev_counts = counts
            centers, counts = plain.fold(
                centers, counts, plain.to_feature_matrix(batch)
            )
            expected += [
                {
                    "batch_id": batch_id,
                    "cluster_no": cluster_ids[n],
                    "n_new": counts[n] - prev_counts[n],
                    "n_seen": counts[n],
                    "center": centers[n],
                }
                for n in range(len(cluster_ids))
            ]

    assert_rows(stream(stream_learning.stream_kmeans_resume), expected)


def test_pca_components(stream, tables):
    x = plain.to_feature_matrix(
        plain.filter_samples(plain.stream_samples(tables), "train")
    )
    variances, loadings = plain.compute_principal_components(x)

    assert_rows(
        stream(stream_learning.stream_pca),
        [
            {
                "component_no": n,
                "n_seen": len(x),
                "loadings": loadings[n],
                "explained_variance": variances[n],
            }
            for n in range(10)
        ],
    )


def test_training_table(stream, tables):
    samples = [
        {**sample, "image": sample["x"]} for sample in plain.stream_samples(tables)
    ]

    assert_rows(
        stream(stream_tables.stream_training_table),
        plain.select_columns(
            samples, *SAMPLE_KEY_COLUMNS, "batch_id", "split", "image", "label"
        ),
    )


def test_idx_archive_round_trip(spark, stream, tables, out):
    samples = plain.stream_samples(tables)
    groups = plain.group_rows(
        samples, lambda sample: (sample["split"], sample["batch_id"])
    )

    assert_rows(
        stream(stream_tables.stream_archive_to_idx, shard_size=25),
        [
            {
                "split": split,
                "batch_id": batch_id,
                "shard_no": shard_no,
                **plain.summarize_shard(shard),
            }
            for (split, batch_id), batch in groups.items()
            for shard_no, shard in enumerate(plain.chunk_rows(batch, 25))
        ],
    )
    assert_rows(
        idx_files.idx_load_samples(spark, out.path("shards")),
        [
            {"split": split, "sample_no": sample_no, "pixels": sample["pixels"]}
            for split in ("train", "test")
            for sample_no, sample in enumerate(
                plain.filter_samples(sum(groups.values(), []), split)
            )
        ],
    )


def expected_line_counts(messages):
    reject_reasons = [
        reason for message in messages for _, reason in message["records"] or []
    ]
    return {
        "n_messages": len(messages),
        "n_bad_messages": sum(message["records"] is None for message in messages),
        "n_rows": reject_reasons.count(None),
    }, len(reject_reasons) - reject_reasons.count(None)


def test_batch_counts(stream, tables):
    groups = plain.group_rows(
        plain.lines(tables), lambda message: (message["batch_id"], message["split"])
    )
    expected = []
    for batch_id in range(min(groups)[0], max(groups)[0] + 1):
        for split in ("train", "test"):
            counts, n_bad_records = expected_line_counts(
                groups.get((batch_id, split), [])
            )
            expected.append(
                {
                    "split": split,
                    "batch_id": batch_id,
                    **counts,
                    "n_bad_records": n_bad_records,
                    "skipped": not counts["n_rows"],
                }
            )

    assert_rows(stream(stream_tables.stream_batch_counts), expected)


def test_sender_totals(stream, tables):
    expected = []
    for sender_id, messages in plain.group_rows(
        plain.lines(tables), lambda r: r["sender_id"]
    ).items():
        counts, _ = expected_line_counts(messages)
        timestamps = [message["received_at"] for message in messages]
        span = (max(timestamps) - min(timestamps)).total_seconds()
        expected.append(
            {
                "sender_id": sender_id,
                **counts,
                "payload_bytes": sum(
                    len((message["payload"] or "").encode()) for message in messages
                ),
                "span_seconds": span,
                "rows_per_second": counts["n_rows"] / span if span else None,
            }
        )

    assert_rows(stream(stream_tables.stream_sender_totals), expected)


def test_idx_ingest(spark, tables, tmp_path):
    result = run_stream(
        stream_tables.stream_idx_ingest, spark, tables, "idx_files", tmp_path
    )

    assert_rows(
        result, plain.select_columns(plain.idx_samples(tables), *result.columns)
    )


def test_sender_and_trainer_end_to_end(spark, tables, out):
    train = plain.filter_samples(plain.idx_samples(tables), "train")
    expected = [
        {
            "folder_id": folder_id,
            "message_no": message_no,
            "n_labels": len(set(plain.to_label_array(batch))),
            **expected_svm_report(batch),
        }
        for folder_id, samples in plain.group_rows(
            train, lambda sample: sample["folder_id"]
        ).items()
        for message_no, batch in enumerate(
            plain.chunk_rows(samples, 32, keep_rest=False)
        )
    ]

    for _ in range(2):
        result = stream_learning.idx_to_svm_reports(spark, tables.path, out.root)
        assert_rows(result, expected, 1e-6)


def expected_incremental_reports(tables, batches):
    """Yield the expected report per batch, incrementally updating the "cold" k-means model."""
    cluster_ids, centers, counts = plain.read_stored_centers(tables, "cold")
    for batch_id, batch in batches.items():
        report = expected_unscored_report(batch_id, batch)
        if batch:
            centers, counts = plain.fold(
                centers, counts, plain.to_feature_matrix(batch)
            )
            report |= expected_cluster_report(batch, cluster_ids, centers)[0]
        yield report
