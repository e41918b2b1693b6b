"""Document quality scoring with ordinal regression on hashed text features, trained on ratings.

The features are word presence, the relative frequencies of word shapes (``Aa``, ``A!``, ``a***``
and so on), and a few repetition metrics. The model is fitted to a bounded sample of the rated
documents, and then scores each full text on the executors without a shuffle.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.functions.arrays import (
    flatten_binary_array,
    run_start_mask,
    lengths_to_parent_indices,
    find_runs,
    stable_argsort,
    to_binary_array,
)
from inkmill.functions.arrow import ArrowColumn, OutputSchema
from inkmill.functions.compression import (
    pack_ints,
    pack_deltas,
    unpack_ints,
    unpack_deltas,
)
from inkmill.llm.ordinal import SparseRows, fit_ordinal, tail_probabilities
from inkmill.llm.rows import deduplicate_by_key, sample_rows, unwrap_rows, wrap_rows
from inkmill.llm.text import Words, annotate, hash_strings, map_texts, sanitize_text

# Feature column layout: hashed words, then hashed word shapes, then repetition metrics.
WORD_COLUMNS = 1 << 20
SHAPE_COLUMNS = 1 << 12
N_MEASURES = 4
N_COLUMNS = WORD_COLUMNS + SHAPE_COLUMNS + N_MEASURES

# Shape and repetition features are few and describe the whole text, so they outweigh a single word.
DENSE_SCALE = 16.0

# A word's scale is halved when the G statistic of its distribution over grades equals this value.
# Among a few hundred thousand words, the largest statistic due to chance alone is about half of it.
EVIDENCE_THRESHOLD = 50.0

# Minimum document frequency in the sample for a feature to get a weight.
MIN_DOCUMENTS = 3

# Bytes of text per sample batch. Each batch's features are compressed and unpacked as a unit.
SAMPLE_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """An ordinal regression model with shared weights and a threshold between adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        n_grades: int,
        max_rows: int = 20_000,
        max_bytes: int = 64 << 20,
        sparsity: float = 0.01,
        n_steps: int = 800,
        seed: int = 0,
    ) -> "QualityModel":
        """Fit the model to ``docs`` and their ``ratings`` (``doc_id`` and a zero-based ``grade``).

        Training uses at most ``max_rows`` documents totalling at most ``max_bytes`` of untruncated
        text, sampled by a hash of their ids. Ratings with a null, an out-of-range grade or an
        unknown document are ignored. Each document is used once, with its lowest rating.
        """
        doc_grades = (
            ratings.filter(F.col("grade").between(0, n_grades - 1))
            .groupBy("doc_id")
            .agg(F.min("grade").cast("int").alias("grade"))
        )
        texts = docs.select("doc_id", sanitize_text().alias("text"))
        sizes = texts.groupBy("doc_id").agg(
            F.max(F.octet_length("text")).alias("n_bytes")
        )
        candidates = doc_grades.join(
            sizes.filter(F.col("n_bytes") <= max_bytes), "doc_id"
        )
        sample = sample_rows(candidates, "doc_id", max_rows, seed)
        sample = sample.filter(np.cumsum(sample["n_bytes"].to_numpy()) <= max_bytes)
        sample = sample.sort_by("doc_id")
        grades = sample["grade"].to_numpy()

        packed = _pack_text_features(texts, sample["doc_id"])
        scales = _column_scales(
            ((batch, grades[idx]) for batch, idx in _unpack_text_features(packed)),
            n_grades,
        )
        active = np.flatnonzero(scales)
        weights = np.zeros(N_COLUMNS, np.float32)
        weights[active], thresholds = fit_ordinal(
            _build_scaled_matrix(packed, scales, len(grades)),
            grades,
            len(active),
            n_grades,
            sparsity,
            n_steps,
            seed,
        )
        return cls(weights * scales, thresholds)

    def grade(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add the ``expected_grade``, ``tail_probability`` and ``keep`` columns.

        ``tail_probability`` is P(grade >= ``min_grade``), and ``keep`` is true if it is at least
        ``min_probability``. Null or blank text has grade 0 with probability 1. Existing columns
        with these names are replaced, and no rows are dropped.
        """
        if not 1 <= min_grade <= len(self.thresholds):
            raise ValueError(f"min_grade must lie between 1 and {len(self.thresholds)}")
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        thresholds = self.thresholds

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            features = extract_text_features(texts)
            tail_probs = tail_probabilities(features.dot(weights.value), thresholds)
            tail_probs[features.lengths == 0] = 0
            tail_prob = tail_probs[:, min_grade - 1]
            return {
                "expected_grade": tail_probs.sum(axis=1),
                "tail_probability": tail_prob,
                "keep": tail_prob >= min_probability,
            }

        return annotate(
            docs,
            score_batch,
            "expected_grade DOUBLE, tail_probability DOUBLE, keep BOOLEAN",
        )

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return the rows that ``grade`` flags as ``keep``, with only their original columns."""
        graded = self.grade(wrap_rows(docs, F.col("text")), min_grade, min_probability)
        return unwrap_rows(graded.filter("keep"))


def extract_text_features(texts: ArrowColumn) -> SparseRows:
    """Extract sparse features from non-null texts. A text with no words yields an empty row."""
    tokens = Words.of(texts)
    token_rows = lengths_to_parent_indices(tokens.counts)
    n_tokens = np.maximum(tokens.counts, 1)

    def compute_frequencies(
        ids: np.ndarray, bound: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, id and relative frequency of each text's distinct ids (< ``bound``)."""
        keys = np.sort(token_rows * bound + ids)
        run_starts, counts = find_runs(keys)
        rows, values = np.divmod(keys[run_starts], bound)
        return rows, values, counts / n_tokens[rows]

    def hash_tokens(strings: pa.Array, n_buckets: int) -> np.ndarray:
        return (hash_strings(strings) % n_buckets).astype(np.int64)[tokens.codes]

    def mean(rows: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, values, len(texts)) / n_tokens

    normalized = pc.utf8_lower(pc.ascii_trim(tokens.distinct, string.punctuation))
    words = hash_tokens(normalized, WORD_COLUMNS)
    previous = np.where(run_start_mask(token_rows), WORD_COLUMNS, np.roll(words, 1))
    word_rows, word_columns, word_freqs = compute_frequencies(words, WORD_COLUMNS)
    bigram_rows, _, _ = compute_frequencies(
        previous * WORD_COLUMNS + words, (WORD_COLUMNS + 1) * WORD_COLUMNS
    )
    shape_rows, shape_columns, shape_freqs = compute_frequencies(
        hash_tokens(_to_word_shapes(tokens.distinct), SHAPE_COLUMNS), SHAPE_COLUMNS
    )
    # Fractions of duplicate words, duplicate bigrams and consecutive repeats, followed by word
    # concentration (the L2 norm of the word frequencies).
    metrics = np.stack(
        [
            1 - mean(word_rows),
            1 - mean(bigram_rows),
            mean(token_rows, words == previous),
            np.sqrt(np.bincount(word_rows, word_freqs**2, len(texts))),
        ]
    )
    metric_columns, metric_rows = np.nonzero(metrics * (tokens.counts > 0))

    rows = np.concatenate([word_rows, shape_rows, metric_rows])
    columns = np.concatenate(
        [
            word_columns,
            WORD_COLUMNS + shape_columns,
            WORD_COLUMNS + SHAPE_COLUMNS + metric_columns,
        ],
        dtype=np.int32,
    )
    values = np.concatenate(
        [np.ones(len(word_rows)), shape_freqs, metrics[metric_columns, metric_rows]],
        dtype=np.float32,
    )
    order = stable_argsort(rows)
    return SparseRows(
        columns[order], values[order], np.bincount(rows, minlength=len(texts))
    )


def _pack_text_features(texts: DataFrame, doc_ids: ArrowColumn) -> pa.Table:
    """Collect the documents' features in compressed batches, with their indices in ``doc_ids``."""
    id_lookup = pa.table({"doc_id": doc_ids, "place": np.arange(len(doc_ids))})
    sample = texts.join(
        F.broadcast(texts.sparkSession.createDataFrame(id_lookup)), "doc_id"
    )
    sample = unwrap_rows(deduplicate_by_key(sample, F.col("doc_id")))
    output_schema = OutputSchema(
        sample, [], "places BINARY, lengths BINARY, columns BINARY, values BINARY"
    )

    def pack_batch(batch: pa.Table) -> pa.Table:
        features = extract_text_features(batch["text"])
        return output_schema.table(
            {
                "places": [pack_ints(batch["place"].to_numpy())],
                "lengths": [pack_ints(features.lengths)],
                "columns": [pack_deltas(features.columns)],
                "values": [pack_ints(features.values.view(np.int32))],
            }
        )

    return map_texts(sample, pack_batch, output_schema, SAMPLE_SLICE_BYTES).toArrow()


def _unpack_text_features(packed: pa.Table) -> Iterator[tuple[SparseRows, np.ndarray]]:
    """Yield the features and row indices of each batch produced by ``_pack_text_features``."""
    for indices, lengths, columns, values in zip(*packed.columns):
        values = unpack_ints(values).view(np.float32)
        yield SparseRows(
            unpack_deltas(columns), values, unpack_ints(lengths)
        ), unpack_ints(indices)


def _build_scaled_matrix(
    packed: pa.Table, scales: np.ndarray, n_rows: int
) -> SparseRows:
    """Build the sample's scaled feature matrix, sizing it first to avoid a second copy in memory."""
    lengths = np.zeros(n_rows, np.int64)
    for batch, indices in _unpack_text_features(packed):
        lengths[indices] = np.bincount(
            lengths_to_parent_indices(batch.lengths)[scales[batch.columns] > 0],
            minlength=len(indices),
        )
    batches = (
        (batch.rescaled(scales), indices)
        for batch, indices in _unpack_text_features(packed)
    )
    return SparseRows.assemble(batches, lengths)


def _column_scales(
    batches: Iterable[tuple[SparseRows, np.ndarray]], n_grades: int
) -> np.ndarray:
    """Compute feature scales, scaling each word by how much its frequency varies across grades.

    Without this, the few discriminative words in a long text are outweighed by all the others.
    Variation that may be due to chance is discounted.
    """
    counts = np.zeros((n_grades, N_COLUMNS), np.float32)
    for features, grades in batches:
        flat_indices = grades.repeat(features.lengths) * N_COLUMNS + features.columns
        np.add.at(counts.reshape(-1), flat_indices, np.float32(1))
    grade_totals = counts.sum(axis=1, keepdims=True)
    total = max(counts.sum(), 1)
    frequent_columns = np.flatnonzero(counts.sum(axis=0) >= MIN_DOCUMENTS)
    counts = counts.take(frequent_columns, axis=1)
    expected = counts.sum(axis=0) * grade_totals / total
    ratios = np.divide(counts, expected, out=np.ones_like(counts), where=counts > 0)
    g_statistic = np.maximum(2 * (counts * np.log(ratios)).sum(axis=0), 0)
    log_ratio_range = np.ptp(np.log((counts + 1) / (expected + 1)), axis=0)
    log_ratio_range *= g_statistic / (g_statistic + EVIDENCE_THRESHOLD)
    scales = np.zeros(N_COLUMNS, np.float32)
    scales[frequent_columns] = np.where(
        frequent_columns < WORD_COLUMNS, log_ratio_range, DENSE_SCALE
    )
    return scales


def _to_word_shapes(tokens: pa.Array) -> pa.Array:
    """Collapse runs of uppercase letters to ``A``, digits to ``0`` and other letters to ``a``.

    Non-ASCII characters count as letters, and a run of the same symbol collapses to one symbol.
    """
    char_classes = np.arange(256, dtype=np.uint8)
    char_classes[128:] = ord("a")
    for chars in (string.ascii_uppercase, string.ascii_lowercase, string.digits):
        char_classes[list(chars.encode())] = ord(chars[0])
    token_bytes, lengths = flatten_binary_array(tokens)
    symbols = char_classes[token_bytes]
    token_indices = lengths_to_parent_indices(lengths)
    is_start = run_start_mask(token_indices, symbols)
    return to_binary_array(
        symbols[is_start], np.bincount(token_indices[is_start], minlength=len(lengths))
    )
