"""Cumulative-link (proportional odds) regression on sparse rows, fitted to a bounded sample.

All grades share one weight vector. For a row with score s, the probability of a grade above k is
sigmoid(s - threshold_k), with thresholds in ascending order (McCullagh, 1980).
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from inkmill.functions.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Minimum gap between adjacent thresholds.
MIN_GAP = 1e-3

LEARNING_RATE = 1.0
BATCH_ROWS = 128

# Parameter snapshots from the second half of training are averaged to reduce mini-batch noise.
STEPS_PER_SNAPSHOT = 10


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR-like format, with row lengths instead of row offsets."""

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def assemble(
        cls, chunks: Iterable[tuple["SparseRows", np.ndarray]], lengths: np.ndarray
    ) -> "SparseRows":
        """Allocate rows of the given ``lengths`` and fill them from (chunk, row indices) pairs."""
        offsets = lengths_to_offsets(lengths)
        matrix = cls(
            np.empty(offsets[-1], np.int32), np.empty(offsets[-1], np.float32), lengths
        )
        for chunk, row_indices in chunks:
            positions = concat_ranges(offsets[row_indices], chunk.lengths)
            matrix.columns[positions], matrix.values[positions] = (
                chunk.columns,
                chunk.values,
            )
        return matrix

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``indices``, in the given order."""
        positions = concat_ranges(
            lengths_to_offsets(self.lengths)[indices], self.lengths[indices]
        )
        return SparseRows(
            self.columns[positions], self.values[positions], self.lengths[indices]
        )

    def rescaled(self, scales: np.ndarray) -> "SparseRows":
        """Multiply columns by ``scales``, dropping zero-scale columns and reindexing the rest."""
        mask = scales[self.columns] > 0
        columns = self.columns[mask]
        lengths = np.diff(lengths_to_offsets(mask)[lengths_to_offsets(self.lengths)])
        new_indices = np.cumsum(scales > 0, dtype=np.int32) - 1
        return SparseRows(
            new_indices[columns], self.values[mask] * scales[columns], lengths
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        products = weights[self.columns] * self.values
        return np.bincount(
            lengths_to_parent_indices(self.lengths), products, len(self.lengths)
        )


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return one row per score with P(grade >= 1), P(grade >= 2), and so on."""
    return 0.5 + 0.5 * np.tanh((scores[:, None] - thresholds) / 2)


def compute_gradients(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    tail_probs = tail_probabilities(scores, cutpoints)
    rows = np.arange(len(scores))
    p_at_least = tail_probs[rows, grades]
    p_above = tail_probs[rows, grades + 1]
    gap_term = 1 / np.expm1(np.diff(cutpoints))[grades]
    cutpoint_grad = np.bincount(
        grades, 1 - p_at_least + gap_term, len(cutpoints)
    ) - np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
    return p_at_least + p_above - 1, cutpoint_grad[1:-1]


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    n_columns: int,
    n_grades: int,
    sparsity: float,
    n_steps: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds using adaptive dual averaging on mini-batches.

    The L1 penalty is ``sparsity`` times the square root of the row count, which is the scale of an
    uninformative feature's gradient. With no rows or only one distinct grade, the weights stay zero
    and the thresholds reproduce the smoothed grade frequencies.
    """
    cdf = np.cumsum(np.bincount(grades, minlength=n_grades) + 0.5) / (
        len(grades) + n_grades / 2
    )
    thresholds = np.log(cdf[:-1] / (1 - cdf[:-1]))
    weights = np.zeros(n_columns)
    if len(np.unique(grades)) < 2:
        return weights, thresholds

    rng = np.random.default_rng(seed)
    l1_penalty = sparsity * BATCH_ROWS / np.sqrt(len(grades))
    dual = np.zeros(n_columns)
    grad_sq_sum = np.ones(n_columns)
    threshold_grad_sq_sum = np.ones(n_grades - 1)

    def compute_weights(columns: np.ndarray | slice, step: int) -> np.ndarray:
        magnitude = np.maximum(np.abs(dual[columns]) - l1_penalty * step, 0)
        return (
            LEARNING_RATE
            * np.copysign(magnitude, dual[columns])
            / np.sqrt(grad_sq_sum[columns])
        )

    weight_sum = np.zeros(n_columns)
    threshold_sum = np.zeros(n_grades - 1)
    n_snapshots = 0
    for step in range(n_steps):
        batch_indices = rng.integers(len(grades), size=BATCH_ROWS)
        batch = features.take(batch_indices)
        active_cols = np.flatnonzero(np.bincount(batch.columns))
        weights[active_cols] = compute_weights(active_cols, step)
        score_grad, threshold_grad = compute_gradients(
            batch.dot(weights), grades[batch_indices], thresholds
        )
        grad = np.bincount(
            batch.columns, batch.values * score_grad.repeat(batch.lengths)
        )[active_cols]
        norm_delta = np.sqrt(grad_sq_sum[active_cols] + grad**2) - np.sqrt(
            grad_sq_sum[active_cols]
        )
        dual[active_cols] += norm_delta * weights[active_cols] / LEARNING_RATE - grad
        grad_sq_sum[active_cols] += grad**2
        # The gradient explodes as two thresholds converge, which would zero out their step size.
        threshold_grad = np.clip(threshold_grad, -BATCH_ROWS, BATCH_ROWS)
        threshold_grad_sq_sum += threshold_grad**2
        update = LEARNING_RATE * threshold_grad / np.sqrt(threshold_grad_sq_sum)
        thresholds = _enforce_ascending(thresholds - update)
        if 2 * step >= n_steps - 1 and (n_steps - 1 - step) % STEPS_PER_SNAPSHOT == 0:
            weight_sum += compute_weights(slice(None), step + 1)
            threshold_sum += thresholds
            n_snapshots += 1
    return weight_sum / n_snapshots, threshold_sum / n_snapshots


def _enforce_ascending(thresholds: np.ndarray) -> np.ndarray:
    offsets = MIN_GAP * np.arange(len(thresholds))
    return np.maximum.accumulate(thresholds - offsets) + offsets
