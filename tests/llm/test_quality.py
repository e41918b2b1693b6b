"""Tests for ordinal regression fitting and for quality grading on held-out labels."""

import tracemalloc

import numpy as np
import pytest

from inkmill.llm import jobs, recipe
from inkmill.llm.ordinal import (
    SparseRows,
    fit_ordinal,
    compute_gradients,
    tail_probabilities,
)
from inkmill.llm.quality import QualityModel
from tests.llm.support import (
    documents,
    require_external_corpus,
    make_labelled_documents,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)


def test_analytic_gradients_match_finite_differences():
    grades = np.array([0, 1, 2, 3, 1])
    params = np.array([0.3, -2.0, 1.0, 0.5, 4.0, -1.0, 0.2, 2.0])

    def loss(params):
        tail_probs = tail_probabilities(params[:5], params[5:])
        return -np.log(
            -np.diff(tail_probs, prepend=1, append=0)[np.arange(5), grades]
        ).sum()

    numeric = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in 1e-6 * np.eye(8)
    ]
    analytic = np.concatenate(compute_gradients(params[:5], grades, params[5:]))
    assert analytic == pytest.approx(numeric, abs=1e-6)


def test_fit_ordinal_recovers_weights_and_thresholds_for_five_grades():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 3))
    weights = [2, -1, 0]
    thresholds = [-2, -0.5, 1, 3]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    rows = SparseRows(np.tile(np.arange(3), 8000), features.ravel(), np.full(8000, 3))

    fitted = fit_ordinal(rows, grades, 3, 5, sparsity=0.01, n_steps=800, seed=0)

    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.15)


def test_quality_grades_job_grades_unlabelled_and_edge_case_documents(spark, tmp_path):
    rows, labels = make_labelled_documents(300, first_id=1000)
    edge_case_labels = [
        {"doc_id": 1000},
        {"quality": 0},
        {"doc_id": -77, "quality": 1},
        labels[0],
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=rows + make_edge_case_documents(),
        labels=labels[:200] + edge_case_labels,
    )

    result = jobs.quality_grades(spark, corpus_dir).collect()

    result_by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows + make_edge_case_documents())
    assert all(
        0 <= 2 * row.tail_probability <= row.expected_grade <= 2 for row in result
    )
    assert [result_by_id[blank_id][1:] for blank_id in (100, 101, 102)] == [
        (0, 0, False)
    ] * 3
    true_grades = np.array(
        [(1 - label["toxic"]) * (1 + label["quality"]) for label in labels[200:]]
    )
    predictions = [result_by_id[label["doc_id"]] for label in labels[200:]]
    assert (
        np.mean(np.rint([row.expected_grade for row in predictions]) == true_grades)
        >= 0.95
    )
    assert (
        np.mean([row.keep for row in predictions] == (true_grades == recipe.CLEAN))
        >= 0.97
    )


def test_model_predicts_held_out_labels_of_external_corpus(spark):
    docs, labels = (
        recipe.read_corpus(spark, require_external_corpus("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = recipe.train_quality_model(docs, labels.filter("doc_id % 4 > 0"))

    graded_df = model.grade(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), recipe.CLEAN
    )

    kind_expr = "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END AS kind"
    keep_rates = dict(
        graded_df.selectExpr(kind_expr, "int(keep) AS keep")
        .groupBy("kind")
        .avg("keep")
        .collect()
    )
    assert (
        keep_rates["junk"] < 0.03
        and keep_rates["toxic"] < 0.08
        and keep_rates["clean"] > 0.99
    )


def test_detects_single_insult_when_most_toxic_examples_have_many(frame):
    # The insults are synthetic test data.
    insults = [f"dolt{letter}" for letter in "abcdefgh"] * 2
    toxic = [
        generate_text(n, 80) + " " + " ".join(insults[n % 8 :][: 1 + n % 7])
        for n in range(120)
    ]
    junk = [generate_text(n, 80).upper().replace(" ", "!! ") for n in range(120, 200)]
    clean = [generate_text(n, 80) for n in range(200, 600)]
    labels = [
        {"doc_id": n, "quality": int(not 120 <= n < 200), "toxic": int(n < 120)}
        for n in range(600)
    ]
    model = recipe.train_quality_model(
        frame(documents(toxic + junk + clean)), frame(labels, "labels")
    )
    held_out_texts = [
        f"{generate_text(1000 + n, 80)} {insults[n] * (n < 8)}" for n in range(16)
    ]

    selected_df = model.select(frame(documents(held_out_texts)), recipe.CLEAN)

    assert sorted(row.doc_id for row in selected_df.collect()) == [*range(8, 16)]


def test_fit_keeps_one_copy_of_training_sample_in_memory(spark):
    words_expr = (
        "transform(sequence(1, 500), n -> concat('w', pmod(hash(id, n), 100000)))"
    )
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    ratings = docs.selectExpr("doc_id", "doc_id % 3 AS grade")

    tracemalloc.start()
    try:
        model = QualityModel.fit(docs, ratings, n_grades=3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert len(model.thresholds) == 2 and peak_bytes < 50 << 20


def test_fit_on_single_document_gives_zero_weights(spark, frame):
    ratings = spark.createDataFrame(
        [(n, n % 2) for n in range(20)], "doc_id BIGINT, grade INT"
    )

    model = QualityModel.fit(
        frame(make_labelled_documents(20)[0]), ratings, n_grades=2, max_rows=1
    )

    assert not model.weights.any()
    assert abs(model.thresholds) == pytest.approx([np.log(3)])
