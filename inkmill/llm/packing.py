"""Pack document chunks into training sequences without splitting them further.

Chunks of equal length are interchangeable, so the packing plan is computed from the length
histogram (see ``patterns``), which has at most one entry per possible length regardless of corpus
size. Spark ranks the chunks within each length, and a chunk's rank determines its slot in the plan.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.functions.arrays import lengths_to_offsets
from inkmill.llm.patterns import Plan, plan_packing
from inkmill.llm.rows import row_hash, unwrap_rows, wrap_rows
from inkmill.operators.numbering import shuffled_ordinals
from inkmill.sources.workspace import Workspace


def pack(chunks: DataFrame, capacity: int, work_dir: str | None = None) -> DataFrame:
    """Pack chunks contiguously by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Raises ValueError if a length is null or not between 1 and ``capacity``. Duplicate rows each get
    their own slot, existing columns with the output names are overwritten, and empty input gives an
    empty result. Chunks of equal length are ordered by row hash, so the packing is deterministic.
    """
    spark = chunks.sparkSession
    keyed = wrap_rows(
        chunks, F.col("length").cast("bigint"), row_hash(chunks).alias("hash")
    )
    materialized = Workspace.fresh(spark, "packing", work_dir).write("pieces", keyed)
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = materialized.groupBy(length_or_zero.alias("length")).count().toArrow()
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[counts["length"].to_numpy()] = counts["count"].to_numpy()
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    slot_groups = spark.sparkContext.broadcast(
        _index_plan_by_length(plan_packing(histogram))
    )
    first_rank_by_length = lengths_to_offsets(histogram)

    @F.arrow_udf("sequence_id BIGINT, offset BIGINT")
    def assign_slots(lengths: pa.Array, ordinals: pa.Array) -> pa.Array:
        length, first_sequence, first_offset, n_per_sequence, n_sequences = (
            slot_groups.value
        )
        ranks = first_rank_by_length[lengths.to_numpy()] + ordinals.to_numpy()
        group_starts = lengths_to_offsets(n_per_sequence * n_sequences)
        group = group_starts.searchsorted(ranks, "right") - 1
        sequence, slot = np.divmod(ranks - group_starts[group], n_per_sequence[group])
        columns = (
            first_sequence[group] + sequence,
            first_offset[group] + slot * length[group],
        )
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    ranked = shuffled_ordinals(materialized, ["length"], "hash")
    assigned = ranked.select("row", assign_slots("length", "ordinal").alias("place"))
    return unwrap_rows(
        assigned, sequence_id=F.col("place.sequence_id"), offset=F.col("place.offset")
    )


def assemble(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``doc_ids``, ``offsets`` and concatenated ``ids``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def _index_plan_by_length(plan: Plan) -> np.ndarray:
    """Convert the plan to an array with one column per slot group, sorted by length.

    A slot group covers the slots of one length across all sequences of one pattern. The rows hold
    each group's length, first sequence, first offset, chunks per sequence, and number of sequences.
    """

    def iter_slot_groups() -> Iterator[tuple[int, ...]]:
        first_sequence = 0
        for pattern, n_sequences in plan:
            offset = 0
            for length, n_per_sequence in pattern:
                yield length, first_sequence, offset, n_per_sequence, n_sequences
                offset += length * n_per_sequence
            first_sequence += n_sequences

    return np.array(sorted(iter_slot_groups()), np.int64).reshape(-1, 5).T
