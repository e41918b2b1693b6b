"""Mix data sources to target weights, in blocks with a fixed word count.

Each source's documents are shuffled, concatenated into a stream and split into blocks. Each output
shard samples its per-source block counts from a multinomial. The n-th draw from a source is mapped
through a per-epoch pseudorandom permutation of that source's blocks, so blocks are sampled without
replacement within an epoch. A join on the block index then fetches the content.

The multinomial is weighted by each source's remaining quota and the last draw is truncated, so every
source meets its target word count exactly. Planning uses only sizes: text is shuffled only by
``MixPlan.documents`` and ``MixPlan.blocks``. The plan depends on the rows and seed, not on row order.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmill.functions.arrays import mix64, lengths_to_parent_indices, concat_ranges
from inkmill.functions.arrow import OutputSchema, map_tables
from inkmill.llm.rows import deduplicate_by_key, row_hash, unwrap_rows
from inkmill.llm.text import WHITESPACE_CHARS, sanitize_text
from inkmill.operators.numbering import shuffled_running_totals
from inkmill.sources.workspace import Workspace

# A source-to-weight mapping, or a function from all sources (code point order, null last) to weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# The sources table is broadcast, so inputs with more sources than this are rejected.
MAX_SOURCES = 1_000_000

# Each section of this many shards gets an equal share of every source, independently of the others.
SHARDS_PER_SECTION = 64

FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``sources`` holds each source's size and target. ``layout`` holds each document's offset
    (``first_word``) in its source's stream. ``pieces`` has one row per document span in an output
    block: ``length`` words from ``start``, placed at ``offset`` in block ``slot`` of ``shard``.
    """

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Report ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` per input row."""
        doc_columns = ["key", "source_no", "first_word", "size"]
        zero_counts = self.layout.select(
            *doc_columns, F.lit(0).cast("bigint").alias("taken")
        )
        sampled_counts = (
            zero_counts.filter("size > 0")
            .union(self.pieces.select(*doc_columns, "length"))
            .groupBy(*doc_columns)
            .agg(F.sum("taken").alias("taken"))
            .union(zero_counts.filter("size = 0"))
        )
        return sampled_counts.join(F.broadcast(self.sources), "source_no").select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mix with the input columns, one row per epoch and contiguous sampled span.

        A fully sampled document keeps its original text. A document sampled twice appears twice.
        """
        span_bounds = self.pieces.groupBy("key", "first_word", "size", "epoch").agg(
            F.collect_list("start").alias("starts"),
            F.collect_list(F.col("start") + F.col("length")).alias("ends"),
        )
        merged_spans = span_bounds.select(
            "key",
            "size",
            F.inline(
                F.arrays_zip(
                    F.sort_array(F.array_except("starts", "ends")).alias("start"),
                    F.sort_array(F.array_except("ends", "starts")).alias("end"),
                )
            ),
        )
        length = F.col("end") - F.col("start")
        words_with_whitespace = F.regexp_extract_all(
            sanitize_text("row.text"),
            F.lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"),
            0,
        )
        text = F.when(length == F.col("size"), F.col("row.text")).otherwise(
            F.array_join(
                _slice_array(words_with_whitespace, F.col("start"), length), ""
            )
        )
        joined = deduplicate_by_key(self.docs, _doc_key(self.docs)).join(
            merged_spans, "key"
        )
        return unwrap_rows(joined, text=text)

    def blocks(self) -> DataFrame:
        """Return one row per output block: ``shard``, ``slot``, ``source``, ``doc_ids``, ``words``."""
        spans_by_doc = self.pieces.groupBy("key").agg(
            F.collect_list(
                F.struct("shard", "slot", "offset", "start", "length")
            ).alias("pieces")
        )
        words = F.regexp_extract_all(
            sanitize_text("row.text"), F.lit(f"[^{WHITESPACE_CHARS}]+"), 0
        )
        span_words = _slice_array("words", F.col("start"), F.col("length"))
        span = F.struct("offset", "doc_id", span_words.alias("words"))
        return (
            deduplicate_by_key(self.docs, _doc_key(self.docs))
            .join(spans_by_doc, "key")
            .select("key.doc_id", "row.source", words.alias("words"), "pieces")
            .select("doc_id", "source", "words", F.inline("pieces"))
            .select("shard", "slot", "source", span.alias("part"))
            .groupBy("shard", "slot", "source")
            .agg(F.sort_array(F.collect_list("part")).alias("parts"))
            .selectExpr(
                "shard",
                "slot",
                "source",
                "parts.doc_id AS doc_ids",
                "flatten(parts.words) AS words",
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    blocks_per_shard: int = 4096,
    seed: int = 0,
    work_dir: str | None = None,
) -> MixPlan:
    """Plan a mix of ``volume`` times the word count of ``docs`` (``doc_id``, ``source``, ``text``).

    Each word is sampled at most ``max_epochs`` times; see ``allocate_capped_targets``. Missing
    weights default to zero, and null is treated as a separate source. Null or blank texts have no
    words and are never sampled. Duplicate rows and rows with null or duplicate IDs all count as
    documents. Other columns are passed through, and empty input produces an empty mix.
    """
    spark = docs.sparkSession
    workspace = Workspace.fresh(spark, "mixing", work_dir)
    doc_sizes = workspace.write(
        "sizes",
        docs.select(
            _doc_key(docs).alias("key"),
            F.col("source").cast("string").alias("name"),
            F.regexp_count(sanitize_text(), F.lit(f"[^{WHITESPACE_CHARS}]+"))
            .cast("bigint")
            .alias("size"),
        ),
    )
    names, sizes = _count_words_by_source(doc_sizes)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_targets(
        np.array(source_weights, float), max_epochs * sizes, volume * sizes.sum()
    )
    sources = spark.createDataFrame(
        pa.table(
            {
                "source_no": np.arange(len(names)),
                "source": pa.array(names, pa.string()),
                "source_size": sizes,
                "target": targets,
            }
        )
    )

    joined = doc_sizes.join(
        F.broadcast(sources), F.col("name").eqNullSafe(F.col("source"))
    )
    running_totals = shuffled_running_totals(
        joined, ["source_no"], "key", "size", seed
    ).selectExpr("key", "source_no", "size", "size_before AS first_word")
    doc_offsets = workspace.write("layout", running_totals)
    sampler = BlockSampler(
        sizes, np.rint(targets).astype(np.int64), block_words, blocks_per_shard, seed
    )
    spans = (
        _split_into_blocks(doc_offsets, block_words)
        .join(_assign_slots(spark, sampler), ["source_no", "block"])
        .withColumn("length", F.least("length", F.col("n_words") - F.col("offset")))
        .filter("length > 0")
        .drop("n_words")
    )
    return MixPlan(docs, sources, doc_offsets, spans)


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no target exceeds its cap."""
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        if not (exceeds_cap := targets > caps).any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    The permutation is never materialized.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(keys[pending] + (right << 8 | round_index)) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class BlockSampler:
    """Assigns source blocks to output slots. Each shard can be computed independently."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    blocks_per_shard: int
    seed: int

    @property
    def n_blocks(self) -> np.ndarray:
        """Number of blocks per source, including any final partial block."""
        return -(-self.sizes // self.block_words)

    @property
    def quotas(self) -> np.ndarray:
        """Number of draws each source needs to reach its target word count (``wanted``)."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self.n_blocks - (-remainder // self.block_words)

    @property
    def n_shards(self) -> int:
        """Number of output shards, each holding about ``blocks_per_shard`` blocks."""
        return math.ceil(self.quotas.sum() / self.blocks_per_shard)

    def counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source draw counts for all preceding shards combined and for this shard."""
        section_start = shard - shard % SHARDS_PER_SECTION
        section_end = min(section_start + SHARDS_PER_SECTION, self.n_shards)
        offsets, limits = (
            self.quotas * bound // self.n_shards
            for bound in (section_start, section_end)
        )
        rng = np.random.default_rng([self.seed, section_start])
        counts = np.zeros_like(offsets)
        for current_shard in range(section_start, shard + 1):
            offsets, counts = offsets + counts, np.zeros_like(offsets)
            n_slots = (limits - offsets).sum() // (section_end - current_shard)
            while n_unfilled := n_slots - counts.sum():
                remaining = limits - offsets - counts
                counts += np.minimum(
                    rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
                )
        return offsets, counts

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return the source, epoch, block and word count for each slot in a shard."""
        offsets, counts = self.counts(shard)
        source_indices = lengths_to_parent_indices(counts)
        sizes = self.sizes[source_indices]
        epochs, positions = np.divmod(
            concat_ranges(offsets, counts), self.n_blocks[source_indices]
        )
        epoch_words = np.minimum(self.wanted[source_indices] - epochs * sizes, sizes)
        # A source's partial block is always drawn last in each epoch.
        n_full = sizes // self.block_words
        blocks = positions.copy()
        is_full = positions < n_full
        keys = mix64(
            mix64(source_indices + (self.seed << 32)) + epochs.astype(np.uint64)
        )
        blocks[is_full] = permute(positions[is_full], n_full[is_full], keys[is_full])
        return {
            "shard": np.full(len(source_indices), shard),
            "slot": np.random.default_rng([self.seed, shard, 1]).permutation(
                len(source_indices)
            ),
            "source_no": source_indices,
            "epoch": epochs,
            "block": blocks,
            "n_words": np.minimum(
                epoch_words - positions * self.block_words, self.block_words
            ),
        }


def _doc_key(docs: DataFrame) -> Column:
    return F.struct(F.col("doc_id"), row_hash(docs).alias("hash"))


def _slice_array(array: Column | str, start: Column, length: Column) -> Column:
    return F.slice(array, (start + 1).cast("int"), length.cast("int"))


def _count_words_by_source(doc_sizes: DataFrame) -> tuple[list[str | None], np.ndarray]:
    """Return the source names (code point order, null last) and their word counts."""
    totals = (
        doc_sizes.groupBy("name")
        .agg(F.sum("size").alias("size"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if totals.num_rows > MAX_SOURCES:
        raise ValueError(
            f"cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    totals = totals.sort_by("name")
    return totals["name"].to_pylist(), totals["size"].to_numpy()


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per ``block`` it overlaps in its source's stream."""
    blocks_expr = f"sequence(first_word div {block_words}, (first_word + size - 1) div {block_words})"
    block_start = F.col("block") * block_words
    start = F.greatest("first_word", block_start)
    end = F.least(F.col("first_word") + F.col("size"), block_start + block_words)
    return (
        doc_offsets.filter("size > 0")
        .withColumn("block", F.explode(F.expr(blocks_expr)))
        .withColumns(
            {
                "start": start - F.col("first_word"),
                "offset": start - block_start,
                "length": end - start,
            }
        )
    )


def _assign_slots(spark: SparkSession, sampler: BlockSampler) -> DataFrame:
    shards = spark.range(sampler.n_shards)
    output_schema = OutputSchema(
        shards,
        [],
        "shard INT, slot INT, source_no BIGINT, epoch INT, block BIGINT, n_words BIGINT",
    )

    def sample_blocks(batch: pa.Table) -> Iterator[pa.Table]:
        return (
            output_schema.table(sampler.slots(shard))
            for shard in batch["id"].to_pylist()
        )

    return map_tables(shards, sample_blocks, output_schema)
