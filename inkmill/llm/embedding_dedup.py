"""Group near-duplicate embeddings by searching a robust-pruned graph for all similar pairs.

A link is a pair of vectors whose cosine similarity meets the threshold.

1. Identical vectors are deduplicated into one node. Each node is assigned to enough of its nearest
   cells (see ``cells``) that pairs right at the threshold are likely to share one. Oversized cells
   are split into shards.
2. Each shard builds its own graph (see ``proximity_graph``). Merging each node's adjacency lists
   across its shards gives one flat graph over the corpus.
3. Each node runs a range search on the subgraph in each shard of its cells, starting at the shard's
   medoid and widening the beam for as long as it keeps finding nodes in range.
4. Candidates are verified in double precision. A low-degree node emits its links from all of its
   cells, and these are deduplicated. Links between two high-degree nodes are too numerous to emit,
   so they are counted by an exact matrix product in the first cell that contains both endpoints.
5. Recall is audited by comparing a sample of all nodes and a sample of low-degree nodes against
   every node. If either recall is too low, the job is retried with more overlap and wider beams.

A split cell needs one task per pair of shards. A dense cluster larger than a shard would create
many such pairs, so it gets dedicated shards that are never paired with each other (see ``crowds``).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkmill.functions.arrays import (
    flatten_list_array,
    mix64,
    lengths_to_parent_indices,
    find_runs,
    to_list_array,
)
from inkmill.functions.arrow import (
    OutputSchema,
    matrix_to_list_array,
    map_tables,
    to_matrix,
)
from inkmill.llm.cells import ROWS_PER_BATCH, Cells
from inkmill.llm.components import connected_components, find_component_roots
from inkmill.llm.crowds import (
    NO_DENSE_CLUSTER,
    assign_dense_clusters,
    find_dense_clusters,
)
from inkmill.llm.proximity_graph import Graph, build_graph, entry_points
from inkmill.llm.rows import sample_rows
from inkmill.llm.vectors import (
    is_finite,
    to_padded_matrix,
    paired_dot_products,
    l2_normalize_rows,
    deduplicate_vectors,
)
from inkmill.operators.sums import sum_batches
from inkmill.sources.workspace import Workspace

# Added to the search radius because the graph is searched in single precision.
SEARCH_MARGIN = 1e-4

# Maximum beam width, as a multiple of the initial width.
BEAM_GROWTH = 4

MAX_ATTEMPTS = 3

# Overlap is increased from this minimum until enough calibration pairs, generated at the
# similarity threshold, share a cell.
MIN_OVERLAP = 3
CALIBRATION_PAIRS = 4096

# A node with more links than this is high-degree and belongs to a large group.
LOW_DEGREE_THRESHOLD = 32


@dataclass(frozen=True)
class EmbeddingDedupResult:
    """The duplicate groups, proximity graph and audited recall of a deduplication run.

    ``vectors`` has the columns ``vec_id``, ``n_links``, ``component_id`` and ``kept``. ``graph``
    has each node's ``neighbors``. ``recall`` is the audited fraction of true links found, and
    ``sparse_recall`` is the same for low-degree nodes. Each is None if its sample had no links.
    """

    vectors: DataFrame
    graph: DataFrame
    recall: float | None
    sparse_recall: float | None

    @property
    def least_recall(self) -> float | None:
        """The lower of the two recalls, or None if no link was audited."""
        return _min_recall(self.recall, self.sparse_recall)


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links vectors with cosine similarity of at least ``min_cosine``, with no false positives.

    Cells are fitted on ``sample_rows`` vectors and recall is audited on ``audit_rows``, but every
    vector is indexed and queried. ``overlap`` is the initial number of cells per vector. If unset,
    it is calibrated from the data, since more cells require more overlap.
    """

    min_cosine: float = 0.95
    min_recall: float = 0.95
    overlap: int | None = None
    shard_rows: int = 2048
    degree: int = 16
    beam: int = 24
    sample_rows: int = 32_768
    audit_rows: int = 2048

    def find(
        self, embeddings: DataFrame, work_dir: str | None = None
    ) -> EmbeddingDedupResult:
        """Group near duplicates into connected components, with one result row per ``vec_id``.

        Each component is identified by its smallest id, which is marked as ``kept``.

        An ``embedding`` that is null, zero, or contains a null or non-finite value has no links,
        and vectors of different dimensions are never linked. Duplicate ids are reduced to their
        greatest valid vector. Rows with a null id are dropped, and other columns are ignored.
        Empty input gives an empty result. Raises RuntimeError if ``min_recall`` cannot be reached.
        """
        workspace = Workspace.fresh(
            embeddings.sparkSession, "embedding-duplicates", work_dir
        )
        is_valid = is_finite(F.col("embedding")) & F.exists(
            "embedding", lambda x: x != 0
        )
        vectors = workspace.write("vectors", deduplicate_vectors(embeddings, is_valid))
        nodes = workspace.write(
            "nodes",
            vectors.dropna()
            .groupBy("vector")
            .agg(F.min("id").alias("node"), F.count("*").alias("copies")),
        )
        deduplicator = self
        for attempt in range(MAX_ATTEMPTS):
            attempt_workspace = workspace.child(f"attempt-{attempt}")
            assignments, overlap = deduplicator._place(nodes)
            assignments = attempt_workspace.write("placed", assignments)
            members = deduplicator._shard(assignments, attempt_workspace)
            graph = attempt_workspace.write("graph", deduplicator._build(members))
            matches = attempt_workspace.write(
                "searched", deduplicator._search(members.join(graph, "node"))
            )
            links = deduplicator._count_links(matches, members)
            all_links = attempt_workspace.write(
                "found", links.union(_count_intra_cluster_edges(assignments))
            )
            link_counts = all_links.groupBy("node").agg(
                F.sum("n_links").alias("n_links")
            )
            node_stats = nodes.join(link_counts, "node", "left").fillna(0, ["n_links"])
            node_stats = attempt_workspace.write("counted", node_stats)
            recalls = self._audit(node_stats), self._audit(
                node_stats, LOW_DEGREE_THRESHOLD, seed=2
            )
            if (recall := _min_recall(*recalls)) is None or recall >= self.min_recall:
                roots = connected_components(
                    all_links.select("node", "root"), attempt_workspace
                )
                return EmbeddingDedupResult(
                    _build_vector_results(vectors, node_stats, roots), graph, *recalls
                )
            deduplicator = replace(
                deduplicator, overlap=2 * overlap, beam=2 * deduplicator.beam
            )
        raise RuntimeError(
            f"the recall stays at {recall:.3f}; raise overlap, beam or shard_rows"
        )

    def fit_cells(
        self, sample: pa.Table, n_dims: int, n_nodes: int
    ) -> tuple[Cells, int]:
        """Fit cells for ``n_nodes`` vectors on ``sample``, and return them with the overlap to use.

        Half of the recall loss allowed by ``min_recall`` is budgeted for cell assignment and half
        for the search. Overlap is calibrated on the tail of the sample, where rows beyond the
        first ``sample_rows`` are held out from fitting.
        """
        unit_vectors = l2_normalize_rows(
            to_padded_matrix(sample["vector"][: self.sample_rows], n_dims)
        )
        calibration_rows = sample.take(
            np.resize(np.arange(sample.num_rows)[::-1], CALIBRATION_PAIRS)
        )
        pairs = _generate_pairs_at_cosine(calibration_rows, self.min_cosine, n_dims)
        overlap = self.overlap or MIN_OVERLAP
        target_recall = min((1 + self.min_recall) / 2, 1)
        while True:
            # Target half a shard per cell so that few cells need splitting.
            n_cells = math.ceil(2 * overlap * n_nodes / self.shard_rows)
            cells = Cells.fit(unit_vectors, n_cells, self.min_cosine)
            if self.overlap or cells.meeting_share(*pairs, overlap) >= target_recall:
                return cells, overlap
            overlap += math.ceil(overlap / 5)

    def _place(self, nodes: DataFrame) -> tuple[DataFrame, int]:
        """Return the nodes with ``cells`` and dense cluster (``crowd``), and the overlap used."""
        sample = sample_rows(nodes, "node", self.sample_rows + CALIBRATION_PAIRS)
        n_dims = (
            int(np.median(flatten_list_array(sample["vector"])[1]))
            if sample.num_rows
            else 0
        )
        n_nodes = max(nodes.count(), 1)
        cells, overlap = (
            self.fit_cells(sample, n_dims, n_nodes) if n_dims else (Cells(()), 1)
        )
        unit_vectors = l2_normalize_rows(to_padded_matrix(sample["vector"], n_dims))
        sc = nodes.sparkSession.sparkContext
        codebooks = sc.broadcast(cells.codebooks)
        centers = sc.broadcast(
            find_dense_clusters(
                unit_vectors, self.min_cosine, self.shard_rows / n_nodes
            )
        )
        output_schema = OutputSchema(
            nodes, nodes.columns, "cells ARRAY<BIGINT>, crowd INT"
        )

        def assign_batch(batch: pa.Table) -> Iterator[pa.Table]:
            unit_vectors = l2_normalize_rows(to_padded_matrix(batch["vector"], n_dims))
            nearest_cells = Cells(codebooks.value).nearest(unit_vectors, overlap)
            cluster_ids = assign_dense_clusters(
                unit_vectors, centers.value, self.min_cosine
            )
            dimensions = flatten_list_array(batch["vector"])[1]
            yield output_schema.extend(
                batch,
                {
                    "cells": matrix_to_list_array(
                        dimensions[:, None] << 32 | nearest_cells
                    ),
                    "crowd": np.where(
                        dimensions == n_dims, cluster_ids, NO_DENSE_CLUSTER
                    ),
                },
            )

        return map_tables(nodes, assign_batch, output_schema), overlap

    def _shard(self, assignments: DataFrame, workspace: Workspace) -> DataFrame:
        """Return one row per node and ``cell``, with its shard (``part``) out of ``n_parts``.

        Each node is compared with ``n_met`` shards, counted cyclically from ``next_part``, the
        first shard after those of its dense cluster.
        """
        members = assignments.withColumn("cell", F.explode("cells"))
        cell_window = Window.partitionBy("cell")
        own_parts = F.col("own_parts")
        skipped_parts = F.when(F.col("crowd") != NO_DENSE_CLUSTER, own_parts).otherwise(
            0
        )
        shard_plan = (
            members.groupBy("cell", "crowd")
            .agg(F.ceil(F.count("*") / self.shard_rows).alias("own_parts"))
            .withColumn(
                "next_part", F.sum(own_parts).over(cell_window.orderBy("crowd"))
            )
            .withColumn("n_parts", F.sum(own_parts).over(cell_window))
            .withColumn("n_met", F.col("n_parts") - skipped_parts)
        )
        shard_id = (
            F.col("next_part") - 1 - F.pmod(F.xxhash64("node", "cell"), own_parts)
        )
        return members.join(
            workspace.write("cells", shard_plan), ["cell", "crowd"]
        ).withColumn("part", shard_id)

    def _build(self, members: DataFrame) -> DataFrame:
        """Build a graph per shard and merge each node's adjacency lists into ``neighbors``."""
        output_schema = OutputSchema(members, ["node"], "neighbors ARRAY<BIGINT>")

        def build_shard_graph(shard: pa.Table) -> pa.Table:
            shard = shard.take(np.argsort(mix64(shard["node"].to_numpy())))
            unit_vectors = l2_normalize_rows(to_matrix(shard["vector"])).astype(
                np.float32
            )
            adjacency = build_graph(unit_vectors, self.degree, self.beam)
            is_edge = adjacency >= 0
            neighbors = shard["node"].to_numpy()[adjacency[is_edge]]
            return output_schema.extend(
                shard, {"neighbors": to_list_array(neighbors, is_edge.sum(axis=1))}
            )

        shards = members.select("cell", "part", "node", "vector").groupBy(
            "cell", "part"
        )
        return (
            shards.applyInArrow(build_shard_graph, output_schema.schema)
            .groupBy("node")
            .agg(
                F.array_distinct(F.flatten(F.collect_list("neighbors"))).alias(
                    "neighbors"
                )
            )
        )

    def _search(self, members: DataFrame) -> DataFrame:
        """Emit each node's matches as ``partner`` rows, or one null if a task finds too many."""
        output_schema = OutputSchema(
            members, ["node", "copies"], "partner BIGINT, partner_copies BIGINT"
        )

        def search_shard_pair(table: pa.Table) -> pa.Table:
            table = table.sort_by("node")
            nodes, (left, right) = table.select(output_schema.kept), self._close_pairs(
                table
            )
            src = np.append(left, right)
            dst = np.append(right, left)
            is_high_degree = (
                np.bincount(src, minlength=table.num_rows) > LOW_DEGREE_THRESHOLD
            )
            src_rows, dst_rows = (
                nodes.take(indices[~is_high_degree[src]]) for indices in (src, dst)
            )
            return pa.concat_tables(
                [
                    output_schema.extend(
                        src_rows, dict(zip(output_schema.added, dst_rows.columns))
                    ),
                    output_schema.extend(nodes.filter(is_high_degree), {}),
                ]
            )

        return _map_partition_pairs(members, search_shard_pair, output_schema)

    def _count_links(self, matches: DataFrame, members: DataFrame) -> DataFrame:
        """Return ``(node, n_links, root)`` rows that count each of a node's links once."""
        output_schema = OutputSchema(members, ["node"], "n_links BIGINT, root BIGINT")

        def count_shard_pair_links(table: pa.Table) -> pa.Table:
            table = table.sort_by("node")
            nodes = table["node"].to_numpy()
            copies = table["copies"].to_numpy()
            left, right = self._first_met_pairs(table)
            n_links = (
                np.bincount(left, copies[right], len(nodes))
                + np.bincount(right, copies[left], len(nodes))
            ).astype(np.int64)
            roots = nodes[find_component_roots(len(nodes), left, right)]
            return output_schema.extend(
                table, {"n_links": n_links, "root": roots}
            ).filter(n_links > 0)

        high_degree_nodes = matches.filter("partner IS NULL").select("node").distinct()
        low_degree_links = (
            matches.join(high_degree_nodes, "node", "left_anti")
            .selectExpr(
                "stack(2, node, partner_copies, partner, partner, copies, node)"
            )
            .toDF(*output_schema.schema.names)
            .distinct()
        )
        return low_degree_links.union(
            _map_partition_pairs(
                members.join(high_degree_nodes, "node", "left_semi"),
                count_shard_pair_links,
                output_schema,
            )
        )

    def _close_pairs(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the verified pairs found by graph search within one shard or between two."""
        nodes = table["node"].to_numpy()
        shard_ids = table["part"].to_numpy()
        unit_vectors = l2_normalize_rows(to_matrix(table["vector"]))
        vectors_f32 = unit_vectors.astype(np.float32)
        radius = 1 - self.min_cosine + SEARCH_MARGIN
        shards = [
            np.flatnonzero(shard_ids == shard_id) for shard_id in np.unique(shard_ids)
        ]
        is_candidate = np.zeros((len(nodes), len(nodes)), bool)
        for shard, query_shard in zip(shards, reversed(shards)):
            neighbors, degrees = flatten_list_array(table["neighbors"].take(shard))
            targets = nodes[shard].searchsorted(neighbors)
            in_shard = nodes[shard].take(targets, mode="clip") == neighbors
            graph = Graph.from_edges(
                vectors_f32[shard],
                lengths_to_parent_indices(degrees)[in_shard],
                targets[in_shard],
            )
            entry_nodes = entry_points(graph.vectors, len(query_shard))
            if query_shard is shard:
                entry_nodes = np.column_stack([entry_nodes, np.arange(len(shard))])
            queries, hits = graph.within(
                vectors_f32[query_shard],
                entry_nodes,
                radius,
                self.beam,
                BEAM_GROWTH * self.beam,
            )
            is_candidate[query_shard[queries], shard[hits]] = True
        return self._verified(unit_vectors, is_candidate | is_candidate.T)

    def _first_met_pairs(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return all similar pairs within one shard or between two that share no earlier cell."""
        unit_vectors = l2_normalize_rows(to_matrix(table["vector"]))
        shard_ids = table["part"].to_numpy()
        vectors_f32 = unit_vectors.astype(np.float32)
        is_candidate = vectors_f32 @ vectors_f32.T >= self.min_cosine - SEARCH_MARGIN
        if table["low"][0] != table["high"][0]:
            is_candidate &= shard_ids[:, None] != shard_ids
        cells = to_matrix(table["cells"])
        is_earlier = cells < table["cell"][0].as_py()
        order = cells[is_earlier].argsort(kind="stable")
        starts, _ = find_runs(cells[is_earlier][order])
        for cell_members in np.split(np.nonzero(is_earlier)[0][order], starts[1:]):
            is_candidate[np.ix_(cell_members, cell_members)] = False
        return self._verified(unit_vectors, is_candidate)

    def _verified(
        self, unit_vectors: np.ndarray, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.nonzero(np.triu(is_candidate, 1))
        is_match = (
            paired_dot_products(unit_vectors, left, unit_vectors, right)
            >= self.min_cosine
        )
        return left[is_match], right[is_match]

    def _audit(
        self, node_stats: DataFrame, max_links: float = math.inf, seed: int = 1
    ) -> float | None:
        """Estimate recall on a sample as the lower of overall recall and mean per-node recall.

        Only nodes with at most ``max_links`` links are included. Returns None if they have no
        links. The search has no false positives, so comparing link counts is sufficient.
        """
        eligible = node_stats.filter(F.col("n_links") <= max_links)
        sample = sample_rows(eligible, "node", self.audit_rows, seed)
        if not sample.num_rows:
            return None
        queries = node_stats.sparkSession.sparkContext.broadcast(sample)
        [(neighbor_counts,)] = sum_batches(
            node_stats.select("vector", "copies"),
            lambda batch: [
                (_count_neighbors(queries.value, pa.table(batch), self.min_cosine),)
            ],
        )
        n_true = neighbor_counts - sample["copies"].to_numpy()
        is_audited = (n_true > 0) & (n_true <= max_links)
        n_found = sample["n_links"].to_numpy()[is_audited]
        n_true = n_true[is_audited]
        return (
            float(min(n_found.sum() / n_true.sum(), np.mean(n_found / n_true)))
            if len(n_true)
            else None
        )


def _map_partition_pairs(
    members: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    output_schema: OutputSchema,
) -> DataFrame:
    """Apply ``func`` to the rows of each shard pair (``low``, ``high``) to compare in a cell."""
    paired_shards = F.expr(
        "transform(sequence(0, n_met - 1), step -> (next_part + step) % n_parts)"
    )
    pair_rows = members.filter("n_met > 0").withColumn(
        "other", F.explode(paired_shards)
    )
    pair_rows = pair_rows.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    )
    return pair_rows.groupBy("cell", "low", "high").applyInArrow(
        func, output_schema.schema
    )


def _min_recall(*recalls: float | None) -> float | None:
    return min((recall for recall in recalls if recall is not None), default=None)


def _generate_pairs_at_cosine(
    table: pa.Table, cosine: float, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each vector with a randomly rotated copy at similarity ``cosine``.

    Both are then resized to ``n_dims`` dimensions and normalized, as in cell assignment.
    """
    rng, pairs = np.random.default_rng(0), []
    for _, (_, unit_vectors) in _group_by_dimension(table):
        noise = rng.normal(size=unit_vectors.shape)
        orthogonal = l2_normalize_rows(
            noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
        )
        pair = (
            unit_vectors,
            cosine * unit_vectors + math.sqrt(max(1 - cosine**2, 0)) * orthogonal,
        )
        pairs.append(
            [
                l2_normalize_rows(
                    to_padded_matrix(matrix_to_list_array(vectors), n_dims)
                )
                for vectors in pair
            ]
        )
    return tuple(map(np.vstack, zip(*pairs)))


def _count_intra_cluster_edges(assignments: DataFrame) -> DataFrame:
    """Count each node's links in its dense cluster, with the cluster's smallest id as ``root``."""
    members = assignments.filter(F.col("crowd") != NO_DENSE_CLUSTER)
    # Safe to broadcast: there are fewer dense clusters than sampled vectors.
    cluster_stats = members.groupBy("crowd").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return members.join(F.broadcast(cluster_stats), "crowd").selectExpr(
        "node", "size - copies", "root"
    )


def _count_neighbors(
    queries: pa.Table, nodes: pa.Table, min_cosine: float
) -> np.ndarray:
    """For each query, sum ``copies`` over nodes with similarity of at least ``min_cosine``."""
    counts = np.zeros(queries.num_rows, np.int64)
    copies = nodes["copies"].to_numpy()
    queries_by_dim = dict(_group_by_dimension(queries))
    nodes_by_dim = dict(_group_by_dimension(nodes))
    for n_dims in queries_by_dim.keys() & nodes_by_dim.keys():
        (query_indices, query_vectors), (node_indices, node_vectors) = (
            queries_by_dim[n_dims],
            nodes_by_dim[n_dims],
        )
        for start in range(0, len(node_indices), ROWS_PER_BATCH):
            batch_slice = slice(start, start + ROWS_PER_BATCH)
            query_hits, node_hits = np.nonzero(
                query_vectors @ node_vectors[batch_slice].T >= min_cosine
            )
            np.add.at(
                counts,
                query_indices[query_hits],
                copies[node_indices[batch_slice][node_hits]],
            )
    return counts


def _group_by_dimension(
    table: pa.Table,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield each distinct vector dimension with its row indices and unit vectors."""
    dimensions = flatten_list_array(table["vector"])[1]
    for n_dims in np.unique(dimensions).tolist():
        indices = np.flatnonzero(dimensions == n_dims)
        yield n_dims, (
            indices,
            l2_normalize_rows(to_matrix(table["vector"].take(indices))),
        )


def _build_vector_results(
    vectors: DataFrame, node_stats: DataFrame, roots: DataFrame
) -> DataFrame:
    component_id = F.coalesce("root", "node", "id")
    return vectors.join(
        node_stats.join(roots, "node", "left"), "vector", "left"
    ).select(
        F.col("id").alias("vec_id"),
        F.expr("coalesce(n_links + copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )
