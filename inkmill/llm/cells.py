"""Overlapping vector clustering based on two small codebooks.

Each half of a vector has its own k-means centers, and a cell is a pair of centers, one per half
(the inverted multi-index of Babenko and Lempitsky, 2012). With k centers per half there are k^2
cells, so codebooks of a few megabytes are enough for billions of vectors.
"""

import math
from dataclasses import dataclass

import numpy as np

LLOYD_STEPS = 8
MAX_CENTERS = 4096
ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class Cells:
    """A multi-index quantizer with one codebook for each half of the dimensions."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int, min_cosine: float) -> "Cells":
        """Fit about ``n_cells`` cells to a shuffled sample of unit vectors.

        Initial centers have pairwise cosine similarity below ``min_cosine``, to avoid splitting a
        group of near duplicates across cells.
        """
        initial_centers = _select_initial_centers(
            sample, min(math.ceil(math.sqrt(n_cells)), MAX_CENTERS), min_cosine
        )
        halves = (np.array_split(rows, 2, axis=1) for rows in (sample, initial_centers))
        return cls(tuple(map(_run_lloyd, *halves)))

    @property
    def width(self) -> int:
        """The total number of dimensions covered by the codebooks."""
        return sum(centers.shape[1] for centers in self.codebooks)

    def nearest(self, vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Return up to ``n_cells`` nearest cells for each vector, sorted by cell id."""
        (first_ids, first_distances), (second_ids, second_distances) = (
            _nearest_centers(half, centers, n_cells)
            for half, centers in zip(np.array_split(vectors, 2, axis=1), self.codebooks)
        )
        # At least i * j - 1 cells rank ahead of the one pairing the i-th and j-th nearest centers.
        min_ranks = np.outer(
            np.arange(first_ids.shape[1]) + 1, np.arange(second_ids.shape[1]) + 1
        )
        first_ranks, second_ranks = np.nonzero(min_ranks <= n_cells)
        cell_ids = first_ids[:, first_ranks] * MAX_CENTERS + second_ids[:, second_ranks]
        distances = first_distances[:, first_ranks] + second_distances[:, second_ranks]
        top_indices = np.argsort(distances, axis=1, kind="stable")[:, :n_cells]
        return np.sort(np.take_along_axis(cell_ids, top_indices, axis=1), axis=1)

    def meeting_share(self, left: np.ndarray, right: np.ndarray, overlap: int) -> float:
        """Return the fraction of row pairs that share any of their ``overlap`` nearest cells."""
        cell_ids = np.sort(
            np.hstack([self.nearest(left, overlap), self.nearest(right, overlap)])
        )
        return float((np.diff(cell_ids) == 0).any(axis=1).mean())


def _select_initial_centers(
    sample: np.ndarray, n_seeds: int, min_cosine: float
) -> np.ndarray:
    seeds = sample[:0]
    for start in range(0, len(sample), ROWS_PER_BATCH):
        batch = sample[start : start + ROWS_PER_BATCH]
        is_similar = np.tril(
            batch @ np.vstack([seeds, batch]).T >= min_cosine, len(seeds) - 1
        )
        seeds = np.vstack([seeds, batch[~is_similar.any(axis=1)]])
        if len(seeds) >= n_seeds:
            break
    return seeds[:n_seeds]


def _nearest_centers(
    rows: np.ndarray, centers: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each row's ``n`` nearest centers, nearest first.

    Distances are squared Euclidean distances minus the row's squared norm.
    """
    n = min(n, len(centers))
    squared_norms = (centers**2).sum(axis=1)
    results = []
    for start in range(0, len(rows), ROWS_PER_BATCH):
        distances = squared_norms - 2 * rows[start : start + ROWS_PER_BATCH] @ centers.T
        nearest = np.argpartition(distances, n - 1, axis=1)[:, :n]
        order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        nearest = np.take_along_axis(nearest, order, axis=1)
        results.append((nearest, np.take_along_axis(distances, nearest, axis=1)))
    return tuple(map(np.vstack, zip(*results)))


def _run_lloyd(rows: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    centers = seeds.copy()
    for _ in range(LLOYD_STEPS):
        labels = _nearest_centers(rows, centers, 1)[0][:, 0]
        sums = np.zeros_like(centers)
        counts = np.bincount(labels, minlength=len(centers))
        np.add.at(sums, labels, rows)
        np.divide(sums, counts[:, None], out=centers, where=counts[:, None] > 0)
    return centers
