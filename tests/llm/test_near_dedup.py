"""Tests for MinHash deduplication against a brute-force all-pairs comparison."""

import itertools
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from inkmill.llm import jobs, near_dedup
from inkmill.llm.minhash import HashedSets
from inkmill.llm.near_dedup import MinHashDeduplicator
from tests.llm.brute_force import find_connected_components, words
from tests.llm.support import documents, replace_random_words, generate_text, read_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, n_words):
    tokens = words((text or "").translate(LOWER))
    return {
        tuple(tokens[i : i + n_words])
        for i in range(max(len(tokens) - n_words + 1, bool(tokens)))
    }


def expected_components(rows, n_words, is_candidate_pair=lambda id_a, id_b: True):
    shingle_sets = [(row["doc_id"], shingles(row["text"], n_words)) for row in rows]
    sets_with_ids = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if doc_id is not None
    ]
    edges = [
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in itertools.combinations(sets_with_ids, 2)
        if set_a
        and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
        and is_candidate_pair(id_a, id_b)
    ]
    roots = find_connected_components(dict(sets_with_ids), edges)
    return Counter(
        (doc_id, len(shingle_set), roots.get(doc_id), roots.get(doc_id) == doc_id)
        for doc_id, shingle_set in shingle_sets
    )


def test_near_duplicates_job_matches_brute_force(spark, corpus):
    actual = jobs.near_duplicates(spark, corpus).collect()

    assert Counter(map(tuple, actual)) == expected_components(read_rows(corpus), 4)


def make_adversarial_documents():
    """Build documents that are hard to deduplicate.

    Includes a transitive chain of near-duplicates, a cluster near the similarity threshold,
    documents that share a template, and a pair with exactly 80% Jaccard similarity.
    """
    chain_words = generate_text(1, 600).split()
    original = generate_text(2, 200)
    template = generate_text(3, 120, "south")
    unique_words = [f"w{i}" for i in range(14)]
    return documents(
        [
            *[
                " ".join(chain_words[start : start + 200])
                for start in range(0, 400, 15)
            ],
            *[replace_random_words(original, seed, 1 + seed % 5) for seed in range(60)],
            *[
                f"{template} {generate_text(seed, 10 + seed % 40, 'east')}"
                for seed in range(80)
            ],
            " ".join(unique_words),
            " ".join(unique_words[:12]),
            " ".join(unique_words[3:]),
        ][::-1]
    )


def test_components_match_brute_force_on_adversarial_documents(frame):
    rows = make_adversarial_documents()

    actual = MinHashDeduplicator().components(frame(rows)).collect()

    assert Counter(map(tuple, actual)) == expected_components(rows, 5)


def test_bucket_center_pruning_preserves_components(frame, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 5000)
    rows = make_adversarial_documents()
    buckets = HashedSets.of(pa.array([row["text"] for row in rows]), 5).buckets(1, 1)[
        :, 0
    ]

    actual = (
        MinHashDeduplicator(n_bands=1, band_bins=1).components(frame(rows)).collect()
    )

    expected = expected_components(
        rows, 5, lambda id_a, id_b: buckets[id_a] == buckets[id_b]
    )
    assert Counter(map(tuple, actual)) == expected


def test_drop_keeps_one_row_per_component_and_preserves_columns(frame):
    text = generate_text(1, 300)
    rows = documents(
        [
            replace_random_words(text, 1, 2),
            text,
            text,
            generate_text(2, 300),
            None,
            None,
        ]
    )
    docs = frame(rows + rows[:1])

    deduplicated_df = MinHashDeduplicator().drop(docs)

    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 3, 4, 5]


@pytest.mark.parametrize("n_words", [3, 300])
def test_signatures_estimate_jaccard_similarity_even_with_empty_bins(n_words):
    texts = [
        " ".join(f"p{pair}w{offset + i}" for i in range(n_words))
        for pair in range(400)
        for offset in (0, n_words // 3)
    ]

    signatures = HashedSets.of(pa.array(texts), 1).signatures(125)

    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.02)
