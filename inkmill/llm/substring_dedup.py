"""Exact substring deduplication across documents by merging per-shard Burrows-Wheeler transforms.

1. Documents are hash-partitioned into shards of a few megabytes. This is the only shuffle of the
   corpus.
2. Anchor statistics identify candidate duplicate passages and route identical windows to the same
   bucket (see ``anchors``).
3. Each shard sorts the suffixes of its passages and sends each bucket a Burrows-Wheeler transform
   (BWT): one byte per suffix, without the text or a suffix array.
4. Each bucket merges the BWTs of all shards by refining their interleave (see ``bwt``). Rows whose
   longest common prefix (LCP) reaches the window length form a duplicate interval, in which only
   the earliest document keeps its bytes.
5. The duplicate spans are sent back to their shards and removed from the text.

Passages are deduplicated within each shard first, so even a window that occurs in every document
reaches its bucket only once per shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.functions.arrays import (
    chunk_by_size,
    flatten_binary_array,
    flatten_list_array,
    merge_spans,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    stable_argsort,
    to_binary_array,
    to_list_array,
)
from inkmill.functions.arrow import OutputSchema
from inkmill.llm import anchors
from inkmill.llm.anchors import AnchorRuns
from inkmill.llm.bwt import Transforms
from inkmill.llm.text import sanitize_text

# The passages a shard sends to a bucket. Per passage: its earliest document id, its length, and its
# number of entries in ``starts`` (offsets in the shard). A null transform marks known duplicates.
PASSAGE_BATCH_SCHEMA = (
    "bucket INT, shard INT, transform BINARY, doc_ids ARRAY<BIGINT>, lengths ARRAY<INT>, "
    "n_starts ARRAY<INT>, starts ARRAY<INT>"
)
DUPLICATE_SPANS_SCHEMA = "shard INT, starts ARRAY<INT>, ends ARRAY<INT>"
RESULT_SCHEMA = (
    "n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
)

SHARD_BYTES = 8 << 20
BUCKETS_PER_SHARD = 8

# Number of suffixes a shard sorts per chunk.
SORT_SYMBOLS = 1 << 17

MAX_DOC_ID = np.iinfo(np.int64).max


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every ``window``-byte substring also found in a document with a smaller ``doc_id``.

    Substrings are matched against the original input and never span documents. Returns one row per
    input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans, and the ``kept`` bytes,
    which may contain partial characters at span boundaries.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows with the
    same id, including duplicate rows, are not deduplicated against each other. A null id is
    treated as the largest. Other columns are ignored, and empty input gives an empty result.
    """
    hashed_df, n_bytes = _hash_and_measure_rows(docs, window, shard_bytes)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_bytes / shard_bytes), n_cores)
    n_buckets = BUCKETS_PER_SHARD * n_shards
    skew_threshold = shard_bytes // BUCKETS_PER_SHARD // window
    stats_schema, routes_schema, passages_schema, spans_schema = (
        OutputSchema(hashed_df, [], schema)
        for schema in (
            anchors.ANCHOR_STATS_SCHEMA,
            anchors.ROUTES_SCHEMA,
            PASSAGE_BATCH_SCHEMA,
            DUPLICATE_SPANS_SCHEMA,
        )
    )
    result_schema = OutputSchema(hashed_df, ["doc_id", "copies"], RESULT_SCHEMA)

    def compute_anchor_stats(group: pa.Table) -> pa.Table:
        shard = _Shard.of(group)
        anchor_runs = AnchorRuns.of(shard.text, shard.lengths, window, n_shards)
        return stats_schema.table(anchor_runs.census(shard.number, window))

    def choose_routes(group: pa.Table) -> pa.Table:
        return routes_schema.table(anchors.choose_routes(group, skew_threshold))

    def build_passage_batches(group: pa.Table, shard_routes: pa.Table) -> pa.Table:
        if not shard_routes.num_rows:
            return passages_schema.arrow_schema.empty_table()
        shard = _Shard.of(group)
        anchor_runs = AnchorRuns.of(shard.text, shard.lengths, window, n_shards)
        starts, lengths, routes = _extract_passages(
            shard.text, anchor_runs, anchor_runs.routes(shard_routes), window
        )
        batches = shard.parcels(starts, lengths, routes % n_buckets)
        return pa.concat_tables(map(passages_schema.table, batches))

    def find_duplicates(group: pa.Table) -> pa.Table:
        return spans_schema.table(_find_bucket_duplicates(group, window))

    def remove_spans(group: pa.Table, spans: pa.Table) -> pa.Table:
        shard = _Shard.of(group)
        return result_schema.extend(shard.rows, shard.without(spans))

    shards = hashed_df.withColumn(
        "shard", F.expr(f"int(pmod(hash, {n_shards}))")
    ).groupBy("shard")
    stats_df = shards.applyInArrow(compute_anchor_stats, stats_schema.schema)
    routes_df = stats_df.groupBy("part").applyInArrow(
        choose_routes, routes_schema.schema
    )
    passages_df = shards.cogroup(routes_df.groupBy("shard")).applyInArrow(
        build_passage_batches, passages_schema.schema
    )
    spans_df = passages_df.groupBy("bucket").applyInArrow(
        find_duplicates, spans_schema.schema
    )
    result_df = shards.cogroup(spans_df.groupBy("shard")).applyInArrow(
        remove_spans, result_schema.schema
    )
    return result_df.withColumn("copies", F.expr("explode(sequence(1, copies))")).drop(
        "copies"
    )


def _hash_and_measure_rows(
    docs: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return the rows with a ``hash`` column for sharding, and their estimated size in bytes.

    Duplicate rows hash to the same shard. If they would exceed the shard size, they are collapsed
    into one row with a ``copies`` count.
    """
    df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().cast("binary").alias("text")
    )
    df = df.withColumn("hash", F.xxhash64("doc_id", "text"))
    row_size = F.octet_length("text").cast("bigint") + window
    sizes_df = df.groupBy("hash").agg(
        F.sum(row_size).alias("total"), F.max(row_size).alias("once")
    )
    n_bytes, max_duplicate_bytes = (
        sizes_df.selectExpr("sum(total)", "max(total - once)").fillna(0).first()
    )
    if max_duplicate_bytes > shard_bytes:
        return df.groupBy(*df.columns).agg(F.count("*").alias("copies")), n_bytes
    return df.withColumn("copies", F.lit(1)), n_bytes


@dataclass(frozen=True)
class _Shard:
    """A shard's documents concatenated by ascending id, in the same order on every pass."""

    number: int
    rows: pa.Table
    text: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, group: pa.Table) -> "_Shard":
        rows = group.sort_by([("doc_id", "ascending"), ("hash", "ascending")])
        return cls(group["shard"][0].as_py(), rows, *flatten_binary_array(rows["text"]))

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the document containing each byte position."""
        return np.searchsorted(lengths_to_offsets(self.lengths), positions, "right") - 1

    def parcels(
        self, starts: np.ndarray, lengths: np.ndarray, buckets: np.ndarray
    ) -> list[dict]:
        """Build ``PASSAGE_BATCH_SCHEMA`` columns from passages given in text order."""
        doc_ids = (
            self.rows["doc_id"]
            .fill_null(MAX_DOC_ID)
            .to_numpy()[self.documents_at(starts)]
        )
        first_occurrences = _find_first_occurrences(
            self.text.tobytes(), starts, starts + lengths
        )
        is_duplicate = doc_ids > doc_ids[first_occurrences]
        batches = [
            self._known_repeats(
                *merge_spans(starts[is_duplicate], (starts + lengths)[is_duplicate])
            )
        ]

        candidates = np.flatnonzero(~is_duplicate)
        candidates = candidates[
            stable_argsort(
                buckets[candidates].astype(np.int64) * len(starts)
                + first_occurrences[candidates]
            )
        ]
        run_starts, n_starts = find_runs(first_occurrences[candidates])
        distinct = candidates[run_starts]
        bucket_starts, n_passages = find_runs(buckets[distinct])
        bounds = lengths_to_offsets(n_passages)
        start_bounds = lengths_to_offsets(n_starts)
        for chunk in chunk_by_size(
            np.add.reduceat(lengths[distinct], bucket_starts), SORT_SYMBOLS
        ):
            low = bounds[chunk.start]
            high = bounds[chunk.stop]
            counts = n_passages[chunk]
            indices = distinct[low:high]
            transforms = Transforms.build(
                self.text, starts[indices], lengths[indices], counts
            )
            batches.append(
                {
                    "bucket": buckets[distinct[bucket_starts[chunk]]],
                    "shard": np.full(len(counts), self.number),
                    "transform": to_binary_array(transforms.symbols, transforms.n_rows),
                    "doc_ids": to_list_array(doc_ids[indices], counts),
                    "lengths": to_list_array(lengths[indices], counts),
                    "n_starts": to_list_array(n_starts[low:high], counts),
                    "starts": to_list_array(
                        starts[candidates[start_bounds[low] : start_bounds[high]]],
                        np.diff(start_bounds[bounds[chunk.start : chunk.stop + 1]]),
                    ),
                }
            )
        return batches

    def without(self, spans: pa.Table) -> dict[str, object]:
        """Remove the shard's ``DUPLICATE_SPANS_SCHEMA`` spans; return ``RESULT_SCHEMA`` columns."""
        starts = ends = np.zeros(0, np.int64)
        if spans.num_rows:
            starts, ends = merge_spans(
                flatten_list_array(spans["starts"])[0],
                flatten_list_array(spans["ends"])[0],
            )
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.text)]]
        )
        kept_bytes = self.text[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]

        # Spans from adjacent documents may have been merged, so split them at document boundaries.
        offsets = lengths_to_offsets(self.lengths)
        first_docs = self.documents_at(starts)
        docs_per_span = self.documents_at(ends - 1) - first_docs + 1
        doc_indices = concat_ranges(first_docs, docs_per_span)
        starts = np.maximum(np.repeat(starts, docs_per_span) - offsets[doc_indices], 0)
        ends = np.minimum(
            np.repeat(ends, docs_per_span) - offsets[doc_indices],
            self.lengths[doc_indices],
        )
        doc_indices, starts, ends = (
            column[ends > starts] for column in (doc_indices, starts, ends)
        )
        n_removed = np.bincount(doc_indices, ends - starts, len(self.lengths)).astype(
            np.int64
        )
        removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return {
            "n_bytes": self.lengths,
            "removed": to_list_array(
                removed_spans, np.bincount(doc_indices, minlength=len(self.lengths))
            ),
            "kept": to_binary_array(kept_bytes, self.lengths - n_removed),
        }

    def _known_repeats(self, starts: np.ndarray, ends: np.ndarray) -> dict[str, object]:
        """Build a batch of known duplicates with no BWT. Each shard uses a different bucket."""
        return {
            "bucket": [self.number],
            "shard": [self.number],
            "transform": [None],
            "doc_ids": [None],
            "lengths": [ends - starts],
            "n_starts": [None],
            "starts": [starts],
        }


def _extract_passages(
    text: np.ndarray, anchor_runs: AnchorRuns, routes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and route of passages covering all routed windows, in text order."""
    blocks = anchor_runs.starts // anchors.BLOCK_BYTES
    run_starts = np.flatnonzero(run_start_mask(routes, anchor_runs.documents, blocks))
    n_windows = np.add.reduceat(anchor_runs.n_windows, run_starts)
    is_routed = routes[run_starts] != anchors.UNIQUE
    run_starts = run_starts[is_routed]
    n_windows = n_windows[is_routed]
    starts = anchor_runs.starts[run_starts]
    routes = routes[run_starts]

    is_skewed = routes == anchors.CROWDED
    skewed_lengths = n_windows[is_skewed] + window - 1
    hashes = anchors.window_hashes(
        text[concat_ranges(starts[is_skewed], skewed_lengths)], window
    )
    skewed_hashes = hashes[
        concat_ranges(lengths_to_offsets(skewed_lengths)[:-1], n_windows[is_skewed])
    ]

    n_parts = np.where(is_skewed, n_windows, 1)
    lengths = np.repeat(np.where(is_skewed, 1, n_windows) + window - 1, n_parts)
    routes = np.repeat(routes, n_parts)
    routes[routes == anchors.CROWDED] = anchors.hash_to_route(skewed_hashes)
    return concat_ranges(starts, n_parts), lengths, routes


def _find_first_occurrences(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """For each passage, return the index of the first passage with identical bytes."""
    seen = {}
    spans = enumerate(zip(memoryview(starts), memoryview(ends)))
    first_indices = (
        seen.setdefault(text[start:end], index) for index, (start, end) in spans
    )
    return np.fromiter(first_indices, np.int64, len(starts))


def _find_bucket_duplicates(batches: pa.Table, window: int) -> dict[str, object]:
    """Compute ``DUPLICATE_SPANS_SCHEMA`` columns from a bucket's ``PASSAGE_BATCH_SCHEMA`` rows."""
    known_duplicates = batches.filter(batches["transform"].is_null())
    starts, n_spans = flatten_list_array(known_duplicates["starts"])
    ends = starts + flatten_list_array(known_duplicates["lengths"])[0]
    shards = known_duplicates["shard"].to_numpy().repeat(n_spans)

    batches = batches.filter(batches["transform"].is_valid())
    if batches.num_rows:
        lengths, n_passages = flatten_list_array(batches["lengths"])
        transforms = Transforms(
            flatten_binary_array(batches["transform"])[0], n_passages, lengths
        )
        doc_ids = flatten_list_array(batches["doc_ids"])[0]
        passages, span_starts, span_ends = _find_duplicate_spans(
            transforms, doc_ids, window
        )
        n_starts = flatten_list_array(batches["n_starts"])[0]
        n_occurrences = n_starts[passages]
        positions = flatten_list_array(batches["starts"])[0][
            concat_ranges(lengths_to_offsets(n_starts)[passages], n_occurrences)
        ]
        source_shards = batches["shard"].to_numpy().repeat(n_passages)[passages]
        starts = np.concatenate([starts, positions + span_starts.repeat(n_occurrences)])
        ends = np.concatenate([ends, positions + span_ends.repeat(n_occurrences)])
        shards = np.concatenate([shards, source_shards.repeat(n_occurrences)])
    run_starts, counts = find_runs(shards)
    return {
        "shard": shards[run_starts],
        "starts": to_list_array(starts, counts),
        "ends": to_list_array(ends, counts),
    }


def _find_duplicate_spans(
    transforms: Transforms, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage, start and end of each run of windows found in an earlier document."""
    interleave, lcp = transforms.merge(window)
    interval_of_row = np.empty(len(interleave), np.int32)
    interval_of_row[interleave] = np.cumsum(lcp < window, dtype=np.int32)

    n_windows = transforms.lengths - window + 1
    passages = lengths_to_parent_indices(n_windows)
    offsets = concat_ranges(0, n_windows)
    rows = transforms.rows_in_text_order()[
        lengths_to_offsets(transforms.lengths)[passages] + offsets
    ]
    intervals = interval_of_row[rows]
    window_doc_ids = doc_ids[passages]
    min_doc_ids = np.full(len(interleave) + 1, MAX_DOC_ID)
    np.minimum.at(min_doc_ids, intervals, window_doc_ids)
    is_duplicate = window_doc_ids > min_doc_ids[intervals]

    run_starts, counts = find_runs(passages, is_duplicate)
    run_starts, counts = (
        run_starts[is_duplicate[run_starts]],
        counts[is_duplicate[run_starts]],
    )
    return (
        passages[run_starts],
        offsets[run_starts],
        offsets[run_starts] + counts + window - 1,
    )
