"""Word shingling and one-permutation MinHash signatures, computed within a single task.

Each shingle is hashed once. The hash range is split into equal bins, and the signature stores the
minimum hash per bin (Li, Owen and Zhang, 2012). Empty bins use optimal densification (Shrivastava,
2017): each probes other bins in an order determined only by its index and copies the first non-empty
one. The probability that two sets match in a given bin then equals their Jaccard similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow.compute as pc
import xxhash

from inkmill.functions.arrays import (
    GOLDEN_RATIO,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    concat_ranges,
)
from inkmill.functions.arrow import ArrowColumn
from inkmill.llm.text import Words, hash_strings

SHINGLES_PER_MATMUL = 2048


def shingle_set(text: bytes, n_words: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased shingles of ``n_words`` words. A shorter text is one shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(n_words, len(words))))))


@dataclass(frozen=True)
class HashedSets:
    """Each text's ``shingle_set`` as sorted 64-bit hashes, concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn, n_words: int) -> "HashedSets":
        """Hash the shingles of a text column, which must not contain nulls."""
        words = Words.of(pc.ascii_lower(texts))
        # Zero-pad each text so that shingles do not cross text boundaries.
        starts = lengths_to_offsets(words.counts + n_words)
        padded = np.zeros(starts[-1] + n_words, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = hash_strings(words.distinct)[
            words.codes
        ]
        window_hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(n_words):
            window_hashes *= GOLDEN_RATIO
            window_hashes += padded[offset : offset + len(window_hashes)]

        counts = np.maximum(words.counts - n_words + 1, words.counts > 0)
        hashes = mix64(window_hashes[concat_ranges(starts[:-1], counts)])
        set_indices = lengths_to_parent_indices(counts)
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(set_indices, hashes)
        return cls(
            hashes[distinct_mask],
            np.bincount(set_indices[distinct_mask], minlength=len(counts)),
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set; identical sets have identical digests."""
        bounds = pairwise(lengths_to_offsets(self.sizes).tolist())
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end].tobytes())
            for start, end in bounds
        ]

    def intersections(self, other: "HashedSets") -> np.ndarray:
        """Return the matrix of pairwise intersection sizes with the sets in ``other``."""
        common_hashes = np.intersect1d(self.hashes, other.hashes)
        sizes = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for left, right in zip(
            self._incidences(common_hashes), other._incidences(common_hashes)
        ):
            sizes += (left @ right.T).astype(np.int64)
        return sizes

    def signatures(self, n_bins: int) -> np.ndarray:
        """Return a densified signature of ``n_bins`` hashes per set; all zeros for an empty set."""
        set_indices = lengths_to_parent_indices(self.sizes)
        bins = ((self.hashes >> 32) * n_bins >> 32).astype(np.int64)
        min_indices = np.flatnonzero(run_start_mask(set_indices, bins))
        signatures = np.zeros((len(self.sizes), n_bins), np.uint64)
        is_filled = np.zeros(signatures.shape, bool)
        signatures[set_indices[min_indices], bins[min_indices]] = self.hashes[
            min_indices
        ]
        is_filled[set_indices[min_indices], bins[min_indices]] = True

        rows, empty_bins = np.nonzero(~is_filled & (self.sizes > 0)[:, None])
        for attempt in count():
            if not len(rows):
                return signatures
            probed_bins = (mix64(np.arange(n_bins) + attempt * n_bins) % n_bins).astype(
                np.int64
            )[empty_bins]
            is_hit = is_filled[rows, probed_bins]
            signatures[rows[is_hit], empty_bins[is_hit]] = signatures[
                rows[is_hit], probed_bins[is_hit]
            ]
            rows = rows[~is_hit]
            empty_bins = empty_bins[~is_hit]

    def buckets(self, n_bands: int, bins_per_band: int) -> np.ndarray:
        """Return an LSH bucket key per set and band; sets that match on a whole band share its key."""
        bands = self.signatures(n_bands * bins_per_band).reshape(
            -1, bins_per_band, n_bands
        )
        keys = mix64(np.arange(n_bands))
        for bin_index in range(bins_per_band):
            keys = mix64(keys + bands[:, bin_index])
        return keys.view(np.int64)

    def _incidences(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the set-by-shingle incidence matrix for sorted ``shingles`` in bounded-width chunks."""
        hash_indices = np.flatnonzero(np.isin(self.hashes, shingles))
        hash_indices = hash_indices[np.argsort(self.hashes[hash_indices])]
        rows = lengths_to_parent_indices(self.sizes)[hash_indices]
        columns = shingles.searchsorted(self.hashes[hash_indices])
        for start in range(0, len(shingles), SHINGLES_PER_MATMUL):
            width = min(SHINGLES_PER_MATMUL, len(shingles) - start)
            chunk = slice(*columns.searchsorted([start, start + width]))
            matrix = np.zeros((len(self.sizes), width), np.float32)
            matrix[rows[chunk], columns[chunk] - start] = 1
            yield matrix
