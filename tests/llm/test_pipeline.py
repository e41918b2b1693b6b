"""Tests for each pipeline stage and for every job on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from inkmill import cli
from inkmill.catalog import discover_jobs as jobs_of
from inkmill.llm import jobs
from inkmill.llm.recipe import read_corpus
from tests.llm.brute_force import words
from tests.llm.support import (
    documents,
    replace_random_words,
    make_labelled_documents,
    needs_tokenizers,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)

pytestmark = needs_tokenizers


def test_each_stage_processes_previous_stage_output(spark, tmp_path, out):
    rows, labels = make_labelled_documents(240, first_id=1000)
    original = generate_text(5000, 140)
    # The password is fake test data.
    injected_texts = [
        original,
        original,
        replace_random_words(original, 1, 1),
        generate_text(5001, 90) + " password=made-up-1",
    ]
    rows += documents(injected_texts, 5000, source="c") + make_edge_case_documents()
    corpus_dir = write_corpus(tmp_path, documents=rows, labels=labels[:200])

    pieces = corpus_pipeline.run(spark, corpus_dir, out.root).collect()

    stage_dfs = [out.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(df.dtypes == read_corpus(spark, corpus_dir).dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs)
    clean_ids = {
        label["doc_id"] for label in labels if label["quality"] and not label["toxic"]
    }
    assert {
        row.doc_id for row in filtered if (row.doc_id or 0) >= 1000
    } == clean_ids | {*range(5000, 5004)}
    assert {
        row.doc_id for row in deduplicated if (row.doc_id or 0) >= 1000
    } == clean_ids | {5000, 5003}
    changed = {row[:2] for row in redacted} - {row[:2] for row in deduplicated}
    assert changed == {(5003, injected_texts[3].replace("made-up-1", "[REDACTED]"))}
    assert len(redacted) == len(deduplicated)
    assert all(row.n_chars == len(row.text) for row in redacted + mixed)
    n_words_before, n_words_after = (
        sum(len(words(row.text)) for row in stage_rows)
        for stage_rows in (redacted, mixed)
    )
    assert n_words_after == pytest.approx(n_words_before, abs=5)
    sample_counts = Counter(row.doc_id for row in mixed)
    assert max(sample_counts.values()) > 1 and len(sample_counts) < 0.9 * len(redacted)
    assert (
        Counter(piece.doc_id for piece in pieces if piece.piece == 0) == sample_counts
    )


@pytest.mark.parametrize("job", [*jobs_of([jobs]).values(), corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    assert (
        job(
            spark, write_corpus(tmp_path, documents=[], embeddings=[], labels=[])
        ).collect()
        == []
    )


def test_corpus_job_runs_from_cli(spark, odd_corpus, out):
    options = [
        "--data-dir",
        odd_corpus,
        "--n-shards",
        "3",
        "--result-dir",
        out.path("result"),
    ]

    cli.main(["balanced_shards", *options], [jobs])

    assert out.read("result").select("shard").distinct().count() == 3
