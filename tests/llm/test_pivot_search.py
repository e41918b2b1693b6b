"""Tests for pivot-based top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from inkmill.llm import jobs
from inkmill.llm.pivot_search import (
    NO_SCORE,
    Points,
    Regions,
    choose_pivots,
    score_with_pruning,
    top_k,
)
from tests.llm.support import require_external_corpus, read_rows, write_corpus


def expected_matches(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def make_edge_case_embeddings():
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(400, 6)) * rng.lognormal(size=(400, 1))).tolist()
    vectors[20:40] = [vectors[100]] * 20
    vectors[50], vectors[150], vectors[200] = [0.0] * 6, None, [1.0, None, 2, 3, 4, 5]
    vectors[1:6] = [math.nan] * 6, [math.inf] * 6, [], [9.0, 9.0], [2.0] * 9
    vectors[250], vectors[251] = [3e6] * 6, [3e6 + 1] * 6
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    return [
        *rows,
        rows[100],
        rows[7],
        {"embedding": [5.0] * 6},
        {"vec_id": -50, "embedding": [1.0]},
    ]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_nearest_embeddings_job_matches_brute_force(spark, tmp_path, name):
    use_edge_cases = name == "odd"
    corpus_dir = (
        write_corpus(tmp_path, embeddings=make_edge_case_embeddings())
        if use_edge_cases
        else require_external_corpus(name)
    )
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in read_rows(corpus_dir, "embeddings")
        if None not in (row["vec_id"], row["embedding"])
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }

    actual = jobs.nearest_embeddings(spark, corpus_dir).collect()

    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert sorted(map(tuple, actual)) == sorted(expected_matches(vectors, query_ids, 5))


@pytest.mark.parametrize("n_rows", [3, 200])
def test_top_k_handles_ties_across_blocks_and_fewer_than_k_candidates(spark, n_rows):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (n_rows, 3)).tolist())
    )
    embeddings_df = spark.createDataFrame(
        vectors.items(), "vec_id BIGINT, embedding ARRAY<BIGINT>"
    )

    actual = top_k(embeddings_df, embeddings_df, 7, n_pivots=4, block_rows=40).collect()

    assert sorted(map(tuple, actual)) == sorted(expected_matches(vectors, vectors, 7))


def make_clustered_vectors():
    rng = np.random.default_rng(2)
    return (
        rng.normal(0, 50, (20, 64)).repeat(100, 0) + rng.normal(0, 3, (2000, 64))
    ).astype(int)


def test_query_routing_prunes_distant_regions(spark, monkeypatch):
    vectors = dict(enumerate(make_clustered_vectors().tolist()))
    routed_dfs = []
    original_in_reach = Regions.in_reach
    embeddings_df = spark.createDataFrame(
        vectors.items(), "vec_id BIGINT, embedding ARRAY<BIGINT>"
    )

    def spy_in_reach(regions, queries):
        routed_dfs.append(original_in_reach(regions, queries))
        return routed_dfs[-1]

    monkeypatch.setattr(Regions, "in_reach", spy_in_reach)

    actual = top_k(
        embeddings_df.filter("vec_id % 50 = 0"), embeddings_df, 5, block_rows=64
    ).collect()

    assert sorted(map(tuple, actual)) == sorted(
        expected_matches(vectors, range(0, 2000, 50), 5)
    )
    assert routed_dfs[0].count() < 0.15 * 40 * 31


def test_pruning_skips_most_pairs_on_clustered_data():
    vectors = make_clustered_vectors()
    pivots = choose_pivots(vectors.astype(float), 32)
    block = Points(
        np.arange(2000), vectors, np.linalg.norm(vectors[:, None] - pivots, axis=2)
    )

    scores = score_with_pruning(block[::50], np.full(40, NO_SCORE), block, 5)

    exact_scores = vectors[::50] @ vectors.T
    exact_scores[np.arange(40), np.arange(0, 2000, 50)] = NO_SCORE
    assert (np.sort(scores)[:, -5:] == np.sort(exact_scores)[:, -5:]).all()
    assert np.mean(scores != NO_SCORE) < 0.1
