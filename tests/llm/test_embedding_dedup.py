"""Test graph-based embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from inkmill.functions.arrow import matrix_to_list_array
from inkmill.llm import jobs
from inkmill.llm.embedding_dedup import EmbeddingDeduplicator
from inkmill.llm.proximity_graph import Graph, build_graph, entry_points, robust_prune
from inkmill.llm.vectors import l2_normalize_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.support import write_corpus


def make_vectors_at_cosines(vectors, cosines, rng):
    """Generate unit vectors with the given cosine similarities to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def make_near_duplicate_vectors(min_cosine=0.995):
    """Generate pairs on both sides of the threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    base = l2_normalize_rows(rng.normal(size=(1500, 48)))
    pairs = make_vectors_at_cosines(base[:600], rng.uniform(0.94, 0.97, (600, 1)), rng)
    cluster = make_vectors_at_cosines(
        base[[700] * 600], rng.uniform(min_cosine, min_cosine + 0.004, (600, 1)), rng
    )
    vectors = np.vstack([base, 3 * pairs, cluster, base[[5] * 40]]).astype(np.float32)
    return rng.permutation(vectors)


def to_embedding_rows(vectors):
    return [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize(
    "tightness", [0.975, 0.986], ids=["loose group", "crowd with a fringe"]
)
def test_finds_links_with_high_recall_and_no_false_positives(frame, tightness):
    vectors = make_near_duplicate_vectors(tightness)
    adjacency = (
        l2_normalize_rows(vectors) @ l2_normalize_rows(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    result = EmbeddingDeduplicator(shard_rows=400, audit_rows=len(vectors)).find(
        frame(to_embedding_rows(vectors), "embeddings")
    )

    ids, n_links, components, is_kept = np.array(sorted(result.vectors.collect())).T
    true_links = adjacency.sum(axis=1)
    _, nodes, n_copies = np.unique(
        vectors, axis=0, return_index=True, return_counts=True
    )
    n_found = n_links[nodes] - (n_copies - 1)
    n_expected = true_links[nodes] - (n_copies - 1)
    recall = np.mean(n_found[n_expected > 0] / n_expected[n_expected > 0])
    assert (n_links <= true_links).all() and n_links.sum() % 2 == 0
    assert recall >= 0.95 and result.recall == pytest.approx(recall)
    assert n_links.sum() >= 0.99 * true_links.sum()
    assert all(
        roots[vec_id] == roots[component] for vec_id, component in zip(ids, components)
    )
    assert ((np.bincount(components)[components] > 1) == (n_links > 0)).all()
    assert (is_kept == (components == ids)).all()


def test_dense_cluster_is_counted_without_graph_search(spark, frame, tmp_path):
    rng = np.random.default_rng(3)
    cluster = make_vectors_at_cosines(l2_normalize_rows(np.ones((900, 16))), 0.995, rng)
    embeddings_df = frame(to_embedding_rows(cluster.tolist()), "embeddings")

    result = EmbeddingDeduplicator(shard_rows=100).find(embeddings_df, str(tmp_path))

    assert sorted(result.vectors.collect()) == [(n, 899, 0, n == 0) for n in range(900)]
    # A graph search would have emitted each node once per cell and shard searched.
    assert spark.read.parquet(f"{tmp_path}/*/attempt-0/found").count() == 900


def test_low_recall_retries_with_wider_search(frame, tmp_path):
    deduplicator = EmbeddingDeduplicator(overlap=1, shard_rows=400)

    result = deduplicator.find(
        frame(to_embedding_rows(make_near_duplicate_vectors()[:1800]), "embeddings"),
        str(tmp_path),
    )

    assert any(tmp_path.glob("*/attempt-1")) and result.recall >= 0.95


def test_pairs_at_threshold_share_a_cell_in_large_table():
    rng = np.random.default_rng(4)
    sample, held_out = np.split(
        l2_normalize_rows(rng.normal(size=(15_000, 64))), [12_500]
    )
    deduplicator = EmbeddingDeduplicator(sample_rows=8192)

    cells, overlap = deduplicator.fit_cells(
        pa.table({"vector": matrix_to_list_array(sample)}), 64, 10**6
    )

    assignments = [
        cells.nearest(vectors, overlap)
        for vectors in (held_out, make_vectors_at_cosines(held_out, 0.95, rng))
    ]
    assert (
        np.mean([bool(set(left) & set(right)) for left, right in zip(*assignments)])
        >= 0.96
    )


def test_recall_is_null_when_no_links_are_audited(spark, tmp_path):
    folder = write_corpus(tmp_path, embeddings=to_embedding_rows(np.eye(8).tolist()))

    result_df = jobs.embedding_duplicates(spark, folder)

    assert dict(result_df.dtypes)["audited_recall"] == "double"
    assert [row.audited_recall for row in result_df.collect()] == [None] * 8


def test_large_cluster_does_not_mask_missed_pairs_in_recall_audit(frame):
    rng = np.random.default_rng(5)
    base = l2_normalize_rows(rng.normal(size=(500, 48)))
    cluster = make_vectors_at_cosines(base[[-1] * 1200], 0.999, rng)
    vectors = np.vstack([make_vectors_at_cosines(base[:40], 0.951, rng), base, cluster])

    result = EmbeddingDeduplicator(overlap=1, shard_rows=400).find(
        frame(to_embedding_rows(vectors.tolist()), "embeddings")
    )

    assert result.vectors.filter("vec_id < 40 AND n_links = 1").count() >= 38


def test_link_found_only_in_later_cell_is_counted_once(frame):
    class SkipFirstCellDeduplicator(EmbeddingDeduplicator):
        def _close_pairs(self, rows):
            left, right = super()._close_pairs(rows)
            cells = [set(ids) for ids in rows["cells"].to_pylist()]
            current_cell = rows["cell"][0].as_py()
            shared_cells = [cells[i] & cells[j] for i, j in zip(left, right)]
            mask = np.array(
                [len(ids) == 1 or min(ids) < current_cell for ids in shared_cells], bool
            )
            return left[mask], right[mask]

    rng = np.random.default_rng(6)
    base = l2_normalize_rows(rng.normal(size=(200, 16)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosines(base[[*range(50), *[60] * 70]], 0.999, rng),
            base[:3],
        ]
    )

    result = SkipFirstCellDeduplicator(shard_rows=200).find(
        frame(to_embedding_rows(vectors.tolist()), "embeddings")
    )

    adjacency = vectors @ vectors.T >= 0.95
    _, n_links, components, _ = np.array(sorted(result.vectors.collect())).T
    assert n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert components.tolist() == adjacency.argmax(axis=1).tolist()


def test_invalid_vectors_have_no_links(spark, tmp_path):
    invalid = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 0]]
    rows = to_embedding_rows(
        [
            [1, 0],
            [3e38, 1e37],
            [1e-40, 0],
            [1, 0],
            [0, 1],
            [1, 0, 0],
            [-1],
            *invalid,
            *invalid,
        ]
    )
    folder = write_corpus(
        tmp_path, embeddings=[*rows, rows[0], rows[4], {"embedding": [1, 0]}]
    )

    actual = sorted(
        row[:4] for row in jobs.embedding_duplicates(spark, folder).collect()
    )

    assert actual[:4] == [(vec_id, 3, 0, vec_id == 0) for vec_id in range(4)]
    assert actual[4:] == [(vec_id, 0, vec_id, True) for vec_id in range(4, len(rows))]


def test_robust_prune_drops_edge_covered_by_nearer_neighbour():
    angles = np.radians([0, 10, 20, -30])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])

    assert robust_prune(
        vectors, np.array([0]), np.array([[3, 2, 1, -1]]), 3
    ).tolist() == [[1, 3, -1]]


def test_greedy_search_from_medoid_finds_neighbour_of_unseen_query():
    rng = np.random.default_rng(1)
    vectors = l2_normalize_rows(rng.normal(size=(2000, 64))).astype(np.float32)
    adjacency = build_graph(vectors, degree=16, width=24)
    graph = Graph.from_edges(
        vectors, np.nonzero(adjacency >= 0)[0], adjacency[adjacency >= 0]
    )
    queries = make_vectors_at_cosines(vectors[:300], 0.96, rng).astype(np.float32)

    query_ids, node_ids = graph.within(
        queries, entry_points(vectors, 300), 0.05, 24, 96
    )

    assert (query_ids == node_ids).all() and len(query_ids) >= 297
