"""Pack a histogram of chunk lengths into as few sequences as possible (after Krell et al., 2021).

A pattern is a small combination of lengths that fills a sequence exactly. Non-negative least
squares finds the repeat count of each pattern so that together they match the histogram. The counts
are rounded, and the remaining chunks are packed by best-fit decreasing. The cost depends only on
the sequence length, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

from inkmill.functions.arrays import run_start_mask

# A pattern holds (chunk length, count) pairs; a plan holds (pattern, sequence count) pairs.
Pattern = tuple[tuple[int, int], ...]
Plan = list[tuple[Pattern, int]]

MAX_DEPTH = 5
PATTERNS_PER_LENGTH = 8
FIT_STEPS = 100


def plan_packing(histogram: np.ndarray) -> Plan:
    """Build a plan that packs exactly ``histogram[n]`` chunks of each length n.

    The last index of the histogram is the sequence capacity.
    """
    patterns = enumerate_patterns(histogram)
    plan, remaining = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return plan + best_fit_decreasing(remaining)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return distinct patterns of up to ``MAX_DEPTH`` observed lengths, descending and zero-padded.

    All exact fits of one or two chunks are included. There can be billions of deeper patterns, so
    at most ``PATTERNS_PER_LENGTH`` are sampled per depth and first length. The middle chunks are
    drawn by frequency from the lengths that still fit, and the last chunk fills the remainder.
    """
    capacity = len(histogram) - 1
    rng = np.random.default_rng(0)
    cum_counts = np.cumsum(histogram)
    first_lengths = np.flatnonzero(histogram).repeat(PATTERNS_PER_LENGTH)
    candidates = []
    for depth in range(2, MAX_DEPTH + 1):
        lengths = np.zeros((MAX_DEPTH, len(first_lengths)), np.int64)
        lengths[0] = first_lengths
        for slot in range(1, depth - 1):
            n_fitting = cum_counts[capacity - lengths.sum(axis=0)]
            lengths[slot] = cum_counts.searchsorted(
                rng.random(len(first_lengths)) * n_fitting
            )
        lengths[-1] = capacity - lengths.sum(axis=0)
        candidates.append(lengths.T[(lengths[-1] == 0) | (histogram[lengths[-1]] > 0)])
    patterns = np.sort(np.concatenate(candidates))
    patterns = patterns[np.lexsort(patterns.T)]
    return patterns[run_start_mask(*patterns.T)][::-1, ::-1]


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, n_steps: int = FIT_STEPS
) -> np.ndarray:
    """Fit repeat counts by non-negative least squares, weighted by inverse histogram counts.

    Multiplicative updates (Lee and Seung, 2001) keep the counts non-negative, never increase the
    error, and need only the sparse patterns instead of a dense matrix.
    """
    slot_lengths = np.ascontiguousarray(patterns.T)
    weights = np.divide(1, histogram, out=np.zeros(len(histogram)), where=histogram > 0)
    depths, repeats = (slot_lengths > 0).sum(axis=0), np.ones(len(patterns))
    for _ in range(n_steps):
        predicted = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in slot_lengths
        )
        repeats *= depths / (predicted * weights)[slot_lengths].sum(axis=0)
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Plan, np.ndarray]:
    """Round the repeat counts, and return the plan and the histogram of remaining chunks.

    Counts are capped by the available chunks. Rounding error carries over to the next pattern, so
    small counts are not all rounded to zero.
    """
    rounded = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    plan, remaining = [], histogram.tolist()
    for lengths, n_repeats in zip(
        patterns[rounded > 0].tolist(), rounded[rounded > 0].tolist()
    ):
        pattern = tuple(Counter(filter(None, lengths)).items())
        if n_sequences := min(
            n_repeats, *(remaining[length] // n for length, n in pattern)
        ):
            plan.append((pattern, n_sequences))
            for length, n in pattern:
                remaining[length] -= n * n_sequences
    return plan, np.array(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> Plan:
    """Assign chunks, longest first, to the tightest fit, filling identical sequences in bulk."""
    capacity = len(histogram) - 1
    empty_bins = (capacity, (), int(histogram.sum()))
    bins = [empty_bins]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space, pattern, n_sequences = bins.pop(bisect_left(bins, (length,)))
            n_per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // n_per_sequence)
            insort(
                bins,
                (
                    free_space - n_per_sequence * length,
                    (*pattern, (length, n_per_sequence)),
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(bins, (free_space, pattern, n_sequences - n_filled))
            n_remaining -= n_per_sequence * n_filled
    return [(pattern, n_sequences) for _, pattern, n_sequences in bins if pattern]
