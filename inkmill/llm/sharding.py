"""Balanced assignment of groups of rows to shards, largest group first.

Uses longest-processing-time scheduling (Graham, 1969): each group is assigned to the currently
least-loaded shard. Groups of equal size are interchangeable, so the heap needs only the histogram
of sizes, not the groups. For a total size of at most N there are fewer than sqrt(2 N) distinct
sizes, which are streamed through the heap. The executors then map the groups of each size to shards
by rank, which gives exactly the same loads as scheduling the groups one by one.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.functions.arrow import OutputSchema
from inkmill.llm.rows import row_hash, unwrap_rows, wrap_rows
from inkmill.operators.numbering import shuffled_ordinals
from inkmill.sources.workspace import Workspace


def assign_shards(
    df: DataFrame,
    group_col: str,
    size_col: str,
    n_shards: int,
    work_dir: str | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous per-shard index in deterministic pseudorandom order.

    Rows with the same ``group_col`` value share a shard; nulls form one group. A null or negative
    ``size_col`` counts as 0. Ties go to the lowest shard id. Duplicate rows each get their own slot,
    existing ``shard`` and ``slot`` columns are replaced, and empty input gives empty output. Shard
    sizes differ by at most the size of the largest group. ``df`` is read three times.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    workspace = Workspace.fresh(df.sparkSession, "sharding", work_dir)
    keyed_df = wrap_rows(
        df,
        F.struct(group_col).alias("group"),
        F.greatest(F.col(size_col).cast("bigint"), F.lit(0)).alias("size"),
        row_hash(df).alias("hash"),
    )
    groups = workspace.write(
        "groups", keyed_df.groupBy("group").agg(F.sum("size").alias("size"))
    )
    schedule = _schedule(groups.groupBy("size").count(), n_shards)
    group_shards = (
        shuffled_ordinals(groups, ["size"], "group")
        .join(schedule, "size")
        .selectExpr(
            "`group`", "shards[size(filter(ends, bound -> bound <= ordinal))] AS shard"
        )
    )
    sharded_df = keyed_df.join(workspace.write("placed", group_shards), "group")
    numbered_df = shuffled_ordinals(sharded_df, ["shard"], "hash")
    return unwrap_rows(numbered_df, shard=F.col("shard"), slot=F.col("ordinal"))


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of ``assign_shards`` to a new directory, as files of consecutive slots."""
    file_index = F.floor(F.col("slot") / rows_per_file)
    sorted_df = df.repartitionByRange("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def deal(heap: list[tuple[int, int]], size: int, n_groups: int) -> Counter:
    """Assign each of ``n_groups`` equal-sized groups to the least-loaded shard.

    Updates the ``(load, shard)`` min-heap in place and returns the group count per shard. Runtime
    does not grow with ``n_groups``: loads are first raised in bulk to a level they are guaranteed
    to reach, which leaves about one group per shard to assign individually.
    """
    if not size:
        return Counter({heap[0][1]: n_groups})
    group_counts = Counter()
    if n_groups > len(heap):
        bulk_load = (n_groups - len(heap)) * size
        totals = accumulate(sorted(load for load, _ in heap))
        level = min(
            (total + bulk_load) // n_filled for n_filled, total in enumerate(totals, 1)
        )
        group_counts.update(
            {
                shard: (level - load) // size
                for load, shard in heap
                if load + size <= level
            }
        )
        heap[:] = sorted(
            (load + group_counts[shard] * size, shard) for load, shard in heap
        )
    for _ in range(n_groups - group_counts.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        group_counts[shard] += 1
    return group_counts


def _schedule(histogram: DataFrame, n_shards: int) -> DataFrame:
    """Compute each group size's target ``shards`` and the exclusive ``ends`` of their rank ranges."""
    output_schema = OutputSchema(
        histogram, ["size"], "shards ARRAY<INT>, ends ARRAY<BIGINT>"
    )

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(n_shards)]
        for batch in batches:
            assignments = [
                deal(heap, row["size"], row["count"]) for row in batch.to_pylist()
            ]
            yield from output_schema.table(
                {
                    "size": batch["size"],
                    "shards": [list(counts) for counts in assignments],
                    "ends": [
                        list(accumulate(counts.values())) for counts in assignments
                    ],
                }
            ).to_batches()

    sorted_histogram = histogram.repartition(1).sortWithinPartitions(F.desc("size"))
    return sorted_histogram.mapInArrow(schedule_partition, output_schema.schema)
