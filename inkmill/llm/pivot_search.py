"""Exact top-k inner product search using a pivot distance table (Mico et al., 1994).

For every pivot p, |d(q, p) - d(x, p)| is a lower bound on d(q, x). The largest of these gives an
upper bound on the score, since dot(q, x) = (|q|^2 + |x|^2 - d(q, x)^2) / 2. Candidates are scored
in descending order of upper bound, stopping once no bound reaches the k-th best score.

Candidates are partitioned into regions by nearest pivot, and each region into blocks of bounded
size. A query first probes one block of its own region. The k-th best score found there becomes its
pruning threshold (the ``floor`` column): the query is routed only to regions whose upper bound
reaches it, and skips candidates there whose bound does not. Pruning depends on the data: it removes
most candidates in clustered data, and few in uniformly distributed high-dimensional data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkmill.functions.arrays import (
    flatten_list_array,
    concat_ranges,
    find_runs,
    to_list_array,
)
from inkmill.functions.arrow import (
    OutputSchema,
    matrix_to_list_array,
    map_tables,
    to_matrix,
)
from inkmill.llm.rows import sample_rows
from inkmill.llm.vectors import (
    is_finite,
    to_padded_matrix,
    paired_dot_products,
    deduplicate_vectors,
)
from inkmill.sources.workspace import Workspace

PIVOT_SAMPLE_ROWS = 4096

# Inner products fit in 64 bits when both squared norms are below this limit.
MAX_SQUARED_LENGTH = 9e18
NO_SCORE = np.iinfo(np.int64).min

# Relative slack that keeps the bounds valid despite floating-point rounding error.
BOUND_TOLERANCE = 1e-9

# Number of query-candidate upper bounds a task holds in memory at once.
BOUNDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Points:
    """In-memory integer vectors with their ids and pivot distances."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int | None = None) -> "Points":
        """Load pivot table rows, zero-padding vectors to ``width`` or the largest dimension."""
        vectors = to_padded_matrix(table["vector"], width)
        return cls(table["id"].to_numpy(), vectors, to_matrix(table["distances"]))

    def __getitem__(self, rows: slice) -> "Points":
        return Points(self.ids[rows], self.vectors[rows], self.distances[rows])

    @cached_property
    def squared_lengths(self) -> np.ndarray:
        """Squared L2 norms of the vectors, as floats."""
        return np.einsum("ij,ij->i", self.vectors, self.vectors).astype(float)


@dataclass(frozen=True)
class Regions:
    """Candidate statistics grouped by ``nearest`` pivot, with at most one entry per pivot.

    ``low`` and ``high`` hold each region's minimum and maximum distance to every pivot, and
    ``longest`` holds its maximum squared norm.
    """

    nearest: np.ndarray
    sizes: np.ndarray
    longest: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, pivot_table: DataFrame, n_pivots: int) -> "Regions":
        """Compute per-region statistics from a pivot table."""
        distances = [F.col("distances")[pivot] for pivot in range(n_pivots)]
        *scalar_columns, low, high = (
            pivot_table.groupBy("nearest")
            .agg(
                F.count("*"),
                F.max(_squared_length(F.col("vector"))),
                F.array(*map(F.min, distances)),
                F.array(*map(F.max, distances)),
            )
            .toArrow()
            .columns
        )
        return cls(
            *(column.to_numpy() for column in scalar_columns),
            *(
                flatten_list_array(bound)[0].reshape(-1, n_pivots)
                for bound in (low, high)
            )
        )

    def ceilings(self, queries: Points) -> np.ndarray:
        """Return an upper bound on the inner product for every query and region."""
        min_distances = np.zeros((len(queries.ids), len(self.nearest)))
        for query_dists, low, high in zip(
            queries.distances.T[:, :, None], self.low.T, self.high.T
        ):
            np.maximum(
                min_distances,
                np.maximum(low - query_dists, query_dists - high),
                out=min_distances,
            )
        return _score_upper_bounds(
            queries, self.longest, min_distances, self.high.max(initial=0)
        )

    def in_reach(self, queries: DataFrame) -> DataFrame:
        """Return a row per query and ``region`` whose upper bound reaches the query's ``floor``."""
        output = OutputSchema(queries, queries.columns, "region ARRAY<INT>")

        def select_regions(batch: pa.Table) -> Iterator[pa.Table]:
            mask = self.ceilings(Points.of(batch)) >= batch["floor"].to_numpy()[:, None]
            regions = to_list_array(self.nearest[np.nonzero(mask)[1]], mask.sum(axis=1))
            yield output.extend(batch, {"region": regions})

        return map_tables(queries, select_regions, output).withColumn(
            "region", F.explode("region")
        )


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Replace each component x of ``embedding`` with floor(scale * x), or null on overflow."""

    def to_integer(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < MAX_SQUARED_LENGTH, F.floor(scaled))

    return embeddings.withColumn("embedding", F.transform("embedding", to_integer))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_pivots: int = 32,
    block_rows: int = 8192,
    work_dir: str | None = None,
) -> DataFrame:
    """Find the ``k`` candidates with the highest inner product for each query.

    Both inputs need ``vec_id`` and an integer ``embedding``; other columns are ignored. The result
    has ``query_id``, ``rank``, ``vec_id`` and ``score``. A query never matches its own id, ties go
    to the smaller id, and if there are fewer than ``k`` candidates, all are returned.

    Rows are dropped if the id, the vector or a component is null, or if the norm is too large for
    64-bit scores. Rows are deduplicated by id, keeping the greatest vector. Vectors with fewer
    dimensions are zero-padded. If either input is empty, so is the result.
    """
    workspace = Workspace.fresh(candidates.sparkSession, "pivot-search", work_dir)
    candidates = _filter_valid_vectors(candidates)
    sample = sample_rows(candidates, "id", PIVOT_SAMPLE_ROWS)
    pivots = choose_pivots(to_padded_matrix(sample["vector"]).astype(float), n_pivots)
    pivot_table = workspace.write(
        "pivot-table", _with_pivot_distances(candidates, pivots)
    )
    queries = workspace.write(
        "queries", _with_pivot_distances(_filter_valid_vectors(queries), pivots)
    )

    # Split large regions into multiple blocks to limit skew.
    regions = Regions.of(pivot_table, len(pivots))
    n_blocks = np.ones(len(pivots), np.int64)
    n_blocks[regions.nearest] = -(-regions.sizes // block_rows)
    get_block_count = partial(F.get, F.lit(n_blocks.tolist()))
    block_keys = {
        "region": F.col("nearest"),
        "block": F.pmod(F.xxhash64("id"), get_block_count("nearest")).cast("int"),
    }
    pivot_table = pivot_table.withColumns(block_keys)
    queries = queries.withColumns(block_keys)
    n_batches = max(-(-queries.count() // block_rows), 1)

    initial_probes = queries.withColumn("floor", F.lit(NO_SCORE))
    initial_matches = workspace.write(
        "near", _search(initial_probes, pivot_table, k, n_batches)
    )
    thresholds = initial_matches.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    queries_with_threshold = queries.join(thresholds, "id", "left").select(
        "id",
        "vector",
        "distances",
        "nearest",
        F.col("block").alias("searched"),
        F.coalesce("floor", F.lit(NO_SCORE)).alias("floor"),
    )
    remaining_probes = (
        regions.in_reach(queries_with_threshold)
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), get_block_count("region") - 1))
        )
        .filter("region != nearest OR block != searched")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        initial_matches.union(_search(remaining_probes, pivot_table, k, n_batches))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, starting with the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < n_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        distances = np.linalg.norm(sample - pivots[-1], axis=1)
        min_distances = (
            distances if len(pivots) == 2 else np.minimum(min_distances, distances)
        )
    return np.array(pivots)


def ceilings(queries: Points, block: Points) -> np.ndarray:
    """Return an upper bound on the inner product for every query-candidate pair."""
    min_distances = np.zeros((len(queries.ids), len(block.ids)))
    for query_dists, block_dists in zip(
        queries.distances.T, np.ascontiguousarray(block.distances.T)
    ):
        diff = query_dists[:, None] - block_dists
        np.maximum(min_distances, np.abs(diff, out=diff), out=min_distances)
    return _score_upper_bounds(
        queries, block.squared_lengths, min_distances, block.distances.max()
    )


def score_with_pruning(
    queries: Points, thresholds: np.ndarray, block: Points, k: int
) -> np.ndarray:
    """Return query-candidate scores, with ``NO_SCORE`` for pruned pairs and self-matches."""
    upper_bounds = ceilings(queries, block)
    order = np.argsort(-upper_bounds, axis=1)
    scores = np.full(upper_bounds.shape, NO_SCORE)
    top_scores = np.repeat(thresholds[:, None], k, axis=1)
    active, n_scored = np.arange(len(thresholds)), 0
    while n_scored < len(block.ids):
        active = active[
            upper_bounds[active, order[active, n_scored]] >= top_scores[active, 0]
        ]
        if not len(active):
            break
        # Grow the scored range by 25% per iteration, which caps wasted work at that fraction.
        columns = order[active, n_scored : n_scored + max(k, n_scored // 4)]
        rows = active.repeat(columns.shape[1])
        new_scores = paired_dot_products(
            queries.vectors, rows, block.vectors, columns.ravel()
        )
        new_scores[queries.ids[rows] == block.ids[columns.ravel()]] = NO_SCORE
        scores[rows, columns.ravel()] = new_scores
        merged = np.hstack([top_scores[active], new_scores.reshape(columns.shape)])
        top_scores[active] = np.partition(merged, -k, axis=1)[:, -k:]
        n_scored += columns.shape[1]
    return scores


def _score_upper_bounds(
    queries: Points,
    squared_lengths: np.ndarray,
    min_distances: np.ndarray,
    max_pivot_distance: float,
) -> np.ndarray:
    """Compute inner product upper bounds from squared norms and distance lower bounds."""
    min_distances = np.maximum(
        min_distances
        - BOUND_TOLERANCE * (queries.distances.max() + max_pivot_distance),
        0,
    )
    return (
        (1 + BOUND_TOLERANCE) * (queries.squared_lengths[:, None] + squared_lengths)
        - min_distances**2
    ) / 2


def _squared_length(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    fits_int64 = _squared_length(vector) < MAX_SQUARED_LENGTH
    vectors = deduplicate_vectors(embeddings, is_finite(vector) & fits_int64)
    return vectors.dropna().withColumn("vector", F.col("vector").cast("array<bigint>"))


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add pivot ``distances``, computed in the pivots' dimensions, and the ``nearest`` pivot."""
    output = OutputSchema(
        vectors, vectors.columns, "distances ARRAY<DOUBLE>, nearest INT"
    )

    def compute_distances(batch: pa.Table) -> Iterator[pa.Table]:
        matrix = to_padded_matrix(batch["vector"], pivots.shape[1]).astype(float)
        distances = np.stack(
            [np.linalg.norm(matrix - pivot, axis=1) for pivot in pivots], axis=1
        )
        # Exclude the origin, which would be the nearest pivot for almost all vectors of equal norm.
        nearest = (
            1 + distances[:, 1:].argmin(axis=1)
            if len(pivots) > 1
            else [0] * len(matrix)
        )
        yield output.extend(
            batch, {"distances": matrix_to_list_array(distances), "nearest": nearest}
        )

    return map_tables(vectors, compute_distances, output)


def _search(
    probes: DataFrame, pivot_table: DataFrame, k: int, n_batches: int
) -> DataFrame:
    """Return the top ``k`` matches scoring at least ``floor``, per query and probed ``block``."""
    output = OutputSchema(
        pivot_table, [], "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )

    def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not query_table.num_rows or not candidate_table.num_rows:
            return output.arrow_schema.empty_table()
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (query_table, candidate_table)
        )
        queries = Points.of(query_table, width)
        block = Points.of(candidate_table, width)
        thresholds = query_table["floor"].to_numpy()
        step = max(BOUNDS_PER_BATCH // candidate_table.num_rows, 16)
        slices = (
            slice(start, start + step) for start in range(0, len(thresholds), step)
        )
        return pa.concat_tables(
            output.table(_top_k_in_block(queries[rows], thresholds[rows], block, k))
            for rows in slices
        )

    batches = probes.withColumn("batch", F.pmod(F.hash("id"), F.lit(n_batches)))
    blocks = pivot_table.withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.lit(n_batches - 1)))
    )
    group_keys = ["region", "block", "batch"]
    return (
        batches.groupBy(*group_keys)
        .cogroup(blocks.groupBy(*group_keys))
        .applyInArrow(search_block, output.schema)
    )


def _top_k_in_block(
    queries: Points, thresholds: np.ndarray, block: Points, k: int
) -> dict[str, np.ndarray]:
    scores = score_with_pruning(queries, thresholds, block, k)
    kth_index = max(scores.shape[1] - k, 0)
    cutoffs = np.maximum(
        np.partition(scores, kth_index, axis=1)[:, kth_index], thresholds
    )
    rows, columns = np.nonzero((scores >= cutoffs[:, None]) & (scores != NO_SCORE))
    order = np.lexsort((block.ids[columns], -scores[rows, columns], rows))
    top_indices = order[concat_ranges(0, find_runs(rows)[1]) < k]
    rows = rows[top_indices]
    columns = columns[top_indices]
    return {
        "query_id": queries.ids[rows],
        "vec_id": block.ids[columns],
        "score": scores[rows, columns],
    }
