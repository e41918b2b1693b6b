"""Co-locate identical text windows of a corpus without shuffling unique text.

The anchor of a window is its substring with the smallest hash (a minimizer). Identical windows have
the same anchor, and adjacent windows usually share one, so a shard has about one anchor per
eleven bytes. If an anchor occurs in only one document, all of its windows are pruned. Every other
anchor gets one corpus-wide route (a shuffle key), based on how much text it covers:

* A rare anchor is routed by the text block containing one of its occurrences (its home block).
  The anchors of a duplicated passage are then co-located, so the passage is not fragmented.
* A frequent anchor is routed by its own hash, spreading a heavily duplicated passage across tasks.
* A crowded anchor is a hot key that alone would overload a task. Its windows are routed separately.

A hash collision only adds text to a route; it cannot cause missed or false duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from inkmill.functions.arrays import (
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    find_runs,
    stable_argsort,
    to_list_array,
)

ANCHOR_STATS_SCHEMA = (
    "part INT, shard INT, anchor ARRAY<INT>, load ARRAY<INT>, home ARRAY<INT>, "
    "shared ARRAY<BOOLEAN>"
)
ROUTES_SCHEMA = "shard INT, part INT, anchor ARRAY<INT>, route ARRAY<INT>"

# Sentinel routes: UNIQUE windows are not shuffled; CROWDED windows are routed by their own hash.
UNIQUE, CROWDED = -1, -2

BLOCK_BYTES = 4096
ANCHOR_SHARE = 0.6

# An anchor's load is the text it covers, measured in window lengths, at least one per occurrence.
RARE_LOAD = 64

# Bytes hashed per chunk, sized so that their 64-bit hashes fit in the CPU cache.
HASH_CHUNK = 1 << 15


@dataclass(frozen=True)
class AnchorRuns:
    """A shard's windows, run-length encoded by document and anchor."""

    starts: np.ndarray
    n_windows: np.ndarray
    documents: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(
        cls, text: np.ndarray, lengths: np.ndarray, window_size: int, n_partitions: int
    ) -> "AnchorRuns":
        """Compute the runs for documents of the given ``lengths``, concatenated in ``text``.

        An anchor holds a hash in its low 32 bits and its stats partition ID in the high bits.
        """
        anchor_size = max(1, round(ANCHOR_SHARE * window_size))
        offsets = lengths_to_offsets(lengths)
        window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[offsets] = is_boundary[window_ends] = is_boundary[::BLOCK_BYTES] = (
            True
        )

        n_positions = max(len(text) - window_size + 1, 0)
        starts = [np.zeros(0, np.int64)]
        hashes = [np.zeros(0, np.uint64)]
        for offset in range(0, n_positions, HASH_CHUNK):
            ngram_hashes = window_hashes(
                text[offset : offset + HASH_CHUNK + window_size - 1], anchor_size
            )
            minimizers = _rolling_reduce(
                ngram_hashes,
                window_size - anchor_size + 1,
                lambda a, b, _: np.minimum(a, b),
            )
            positions = np.flatnonzero(
                run_start_mask(minimizers)
                | is_boundary[offset : offset + len(minimizers)]
            )
            starts.append(offset + positions)
            hashes.append(mix64(minimizers[positions]))
        starts = np.concatenate(starts)
        hashes = np.concatenate(hashes)

        doc_indices = lengths_to_parent_indices(
            np.diff(np.searchsorted(starts, offsets))
        )
        in_bounds = starts < window_ends[doc_indices]
        anchors = (hashes[in_bounds] % (n_partitions << 32)).astype(np.int64)
        n_windows = np.diff(starts, append=n_positions)
        return cls(
            starts[in_bounds], n_windows[in_bounds], doc_indices[in_bounds], anchors
        )

    def census(self, shard: int, window_size: int) -> dict[str, object]:
        """Aggregate the shard's anchors into ``ANCHOR_STATS_SCHEMA``, one row per partition."""
        order = stable_argsort(self.anchors)
        group_starts, counts = find_runs(self.anchors[order])
        anchors = self.anchors[order[group_starts]]
        loads = np.add.reduceat(1 + self.n_windows[order] // window_size, group_starts)
        block_routes = hash_to_route(
            mix64(self.starts[order[group_starts]] // BLOCK_BYTES + (shard << 32))
        )
        is_shared = (
            self.documents[order[group_starts]]
            != self.documents[order[group_starts + counts - 1]]
        )
        # In text order, adjacent anchors share a home block, which improves shuffle compression.
        output_order = stable_argsort(
            (anchors >> 32) * len(order) + order[group_starts]
        )
        partition_starts, sizes = find_runs(anchors >> 32)
        return {
            "part": anchors[partition_starts] >> 32,
            "shard": np.full(len(sizes), shard),
            "anchor": to_list_array(anchors[output_order].astype(np.int32), sizes),
            "load": to_list_array(loads[output_order].astype(np.int32), sizes),
            "home": to_list_array(block_routes[output_order], sizes),
            "shared": to_list_array(is_shared[output_order], sizes),
        }

    def routes(self, route_table: pa.Table) -> np.ndarray:
        """Look up each run's route in the shard's ``ROUTES_SCHEMA`` table (must be non-empty)."""
        anchors, sizes = flatten_list_array(route_table["anchor"])
        partition_ids = np.repeat(
            route_table["part"].to_numpy().astype(np.int64), sizes
        )
        anchors = partition_ids << 32 | anchors.view(np.uint32)
        table_order = stable_argsort(anchors)
        run_order = stable_argsort(self.anchors)
        indices = np.empty(len(run_order), np.int64)
        indices[run_order] = table_order.take(
            anchors[table_order].searchsorted(self.anchors[run_order]), mode="clip"
        )
        routes, _ = flatten_list_array(route_table["route"])
        return np.where(anchors[indices] == self.anchors, routes[indices], UNIQUE)


def choose_routes(stats: pa.Table, hot_key_threshold: int) -> dict[str, object]:
    """Return ``ROUTES_SCHEMA`` columns for the shared anchors in one partition's anchor stats."""
    anchors, sizes = flatten_list_array(stats["anchor"])
    order = stable_argsort(anchors.view(np.uint32))
    group_starts, n_shards = find_runs(anchors[order])

    def aggregate(column: str, ufunc: np.ufunc) -> np.ndarray:
        return ufunc.reduceat(
            flatten_list_array(stats[column])[0][order], group_starts, dtype=np.int64
        )

    loads = aggregate("load", np.add)
    anchor_routes = np.select(
        [
            n_shards + aggregate("shared", np.add) == 1,
            loads > hot_key_threshold,
            loads > RARE_LOAD,
        ],
        [UNIQUE, CROWDED, hash_to_route(mix64(anchors[order[group_starts]]))],
        aggregate("home", np.minimum),
    )
    routes = np.empty(len(anchors), np.int32)
    routes[order] = np.repeat(anchor_routes, n_shards)
    is_shared = routes != UNIQUE
    n_shared = np.bincount(
        lengths_to_parent_indices(sizes)[is_shared], minlength=len(sizes)
    )
    has_routes = n_shared > 0
    return {
        "shard": stats["shard"].filter(has_routes),
        "part": stats["part"].filter(has_routes),
        "anchor": to_list_array(anchors[is_shared], n_shared[has_routes]),
        "route": to_list_array(routes[is_shared], n_shared[has_routes]),
    }


def hash_to_route(hashes: np.ndarray) -> np.ndarray:
    """Convert 64-bit hashes to non-negative 32-bit routes."""
    return (hashes >> 33).astype(np.int32)


def window_hashes(text: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of ``window_size`` bytes in ``text``."""
    multipliers = mix64(np.arange(window_size)) | 1

    def combine(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
        return left * multipliers[span] + right

    return mix64(_rolling_reduce(text.astype(np.uint64), window_size, combine))


def _rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the span at each step."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values
