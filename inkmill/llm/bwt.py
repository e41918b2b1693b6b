"""Build and merge Burrows-Wheeler transforms (BWTs) of passage collections within a single task.

A BWT has one row per suffix of its passages, in sorted order, and stores only the symbol preceding
each suffix. Symbols are UTF-8 bytes plus one, and every passage ends in the sentinel 0. Sentinels
sort in passage order, so row ``j`` of a BWT corresponds to the sentinel of its passage ``j``.

The merge follows Holt and McMillan (2014), with the longest common prefix (LCP) computation of
Egidi and Manzini (2017).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from inkmill.functions.arrays import (
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    concat_ranges,
    stable_argsort,
)

# Prefix length for the initial sort of a shard's suffixes, before prefix doubling starts.
FIRST_DEPTH = 4

# Symbols processed per merge pass. Five symbols and a row index fit into a 64-bit word.
STRIDE = 5


@dataclass(frozen=True)
class Transforms:
    """Concatenated BWTs, with their passage counts and passage lengths."""

    symbols: np.ndarray
    n_passages: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(
        cls,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        n_passages: np.ndarray,
    ) -> "Transforms":
        """Build BWTs from ``text``, where BWT ``i`` covers the next ``n_passages[i]`` passages."""
        symbols = text.take(concat_ranges(starts, lengths + 1), mode="clip") + np.uint8(
            1
        )
        symbols[lengths_to_offsets(lengths + 1)[1:] - 1] = 0
        suffix_array = _sort_suffixes(
            symbols, np.repeat(lengths_to_parent_indices(n_passages), lengths + 1)
        )
        return cls(symbols[suffix_array - 1], n_passages, lengths)

    @property
    def n_rows(self) -> np.ndarray:
        """The number of rows in each BWT."""
        return np.diff(
            lengths_to_offsets(self.lengths + 1)[lengths_to_offsets(self.n_passages)]
        )

    @cached_property
    def step_back(self) -> np.ndarray:
        """The LF mapping: for each row, the row in the same BWT of the suffix one symbol longer."""
        order = stable_argsort(
            lengths_to_parent_indices(self.n_rows) << 8 | self.symbols
        )
        lf_mapping = np.empty(len(order), np.int32)
        lf_mapping[order] = np.arange(len(order), dtype=np.int32)
        return lf_mapping

    def merge(self, depth: int, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
        """Interleave the rows of all BWTs, sorted by their first ``depth`` symbols.

        The interleave starts as the concatenation of the BWTs. Each pass stably sorts the rows by
        their preceding symbols, which extends the sorted prefix by ``stride`` symbols. This needs
        neither suffix comparisons nor the original text.

        Returns the interleave and the LCP of each position with the previous one, measured in
        whole passes and capped at ``depth``. A prefix may extend past the end of a passage.
        """
        interleave = np.arange(len(self.symbols), dtype=np.int32)
        interval_ids = np.zeros(len(interleave), np.int32)
        lcp = np.zeros(len(interleave), np.min_scalar_type(depth))
        for width, n_passes in ((stride, depth // stride), (1, depth % stride)):
            preceding_symbols, preceding_rows = self._look_back(width)
            for _ in range(n_passes):
                keys = preceding_symbols.take(interleave)
                order = stable_argsort(keys)
                interleave = preceding_rows.take(interleave.take(order))
                is_interval_start = run_start_mask(
                    keys.take(order), interval_ids.take(order)
                )
                interval_ids = np.cumsum(is_interval_start, dtype=np.int32)
                lcp += ~is_interval_start * lcp.dtype.type(width)
        return interleave, lcp

    def rows_in_text_order(self) -> np.ndarray:
        """Return the suffix row of each passage byte by following the LF mapping from sentinels."""
        longest_first = np.argsort(-self.lengths)
        rows = concat_ranges(lengths_to_offsets(self.n_rows)[:-1], self.n_passages)[
            longest_first
        ]
        end_offsets = lengths_to_offsets(self.lengths)[1:][longest_first]
        active_counts = len(self.lengths) - np.cumsum(np.bincount(self.lengths))[:-1]
        inverse_suffix_array = np.empty(self.lengths.sum(), np.int32)
        for step, n_active in enumerate(active_counts.tolist(), 1):
            rows = self.step_back.take(rows[:n_active])
            inverse_suffix_array[end_offsets[:n_active] - step] = rows
        return inverse_suffix_array

    def _look_back(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's ``width`` preceding symbols, bit-packed, and the row they start at."""
        packed_symbols = self.symbols.astype(np.uint64)
        rows = self.step_back
        for distance in range(1, width):
            packed_symbols |= self.symbols.take(rows).astype(np.uint64) << 8 * distance
            rows = self.step_back.take(rows)
        return packed_symbols, rows


def _sort_suffixes(symbols: np.ndarray, collection_ids: np.ndarray) -> np.ndarray:
    """Build the suffix arrays of consecutive collections, resolving ties by prefix doubling."""
    n_symbols = len(symbols)
    padded = np.pad(symbols, (0, FIRST_DEPTH))
    keys = collection_ids
    in_passage = np.ones(n_symbols, bool)
    for offset in range(FIRST_DEPTH):
        next_symbols = padded[offset : offset + n_symbols] * in_passage
        keys = keys << 8 | next_symbols
        in_passage = next_symbols != 0
    suffix_array = stable_argsort(keys)
    is_group_start = run_start_mask(keys[suffix_array]) | ~in_passage[suffix_array]

    rank = np.empty(n_symbols, np.int64)
    positions = np.arange(n_symbols)
    suffixes = suffix_array
    depth = FIRST_DEPTH
    while not is_group_start.all():
        rank[suffixes] = np.maximum.accumulate(positions * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = rank[suffixes] * n_symbols + rank[suffixes + depth]
        order = stable_argsort(keys)
        suffix_array[positions] = suffixes = suffixes[order]
        is_group_start = run_start_mask(keys[order])
        depth = 2 * depth
    return suffix_array
