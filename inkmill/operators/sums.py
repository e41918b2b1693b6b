"""Tree aggregation of model-sized statistics, the step repeated in distributed training."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.functions.arrow import OutputSchema, split_by
from inkmill.functions.compression import compress_buffer, decompress_buffer
from inkmill.operators.groups import map_groups_in_tasks

# Maximum number of partial sums per statistic merged at any node of the aggregation tree.
FAN_IN = 32

# A tuple of numbers, arrays or lists. Two statistics are merged element-wise with ``+``.
Statistic = tuple
Finalizer = Callable[[int, Statistic], Statistic]


def sum_partitions(
    rows: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterable[Statistic]],
    finalize: Finalizer | None = None,
    fan_in: int = FAN_IN,
) -> list[Statistic]:
    """Sum the statistics that ``summarize`` computes for each partition of ``rows``.

    ``summarize`` must return the same statistics in the same order for every partition, or none
    for an empty one. Tree aggregation ensures that neither a task nor the driver receives more
    than ``fan_in`` partial sums per statistic. ``finalize(i, total)`` runs in the task that holds
    the i-th total, and only its result is collected. Returns an empty list for empty input.
    """
    output_schema = OutputSchema(rows, [], "kind INT, source INT, statistic BINARY")

    def serialize_partial(
        stat_id: int, source_id: int, statistic: Statistic
    ) -> pa.Table:
        payload = compress_buffer(cloudpickle.dumps(statistic, pickle.HIGHEST_PROTOCOL))
        return output_schema.table(
            {"kind": [stat_id], "source": [source_id], "statistic": [payload]}
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for stat_id, statistic in enumerate(
            summarize(batch for batch in batches if batch.num_rows)
        ):
            yield from serialize_partial(stat_id, partition_id, statistic).to_batches()

    def merge_partials(group: pa.Table) -> pa.Table:
        return serialize_partial(
            group["kind"][0].as_py(), group["branch"][0].as_py(), _sum_partials(group)
        )

    def finalize_total(group: pa.Table) -> pa.Table:
        stat_id = group["kind"][0].as_py()
        return serialize_partial(stat_id, 0, finalize(stat_id, _sum_partials(group)))

    n_sources = rows.rdd.getNumPartitions()
    partials = rows.mapInArrow(summarize_partition, output_schema.schema)
    while n_sources > fan_in:
        branches = partials.withColumn("branch", F.expr(f"source div {fan_in}"))
        partials = branches.groupBy("kind", "branch").applyInArrow(
            merge_partials, output_schema.schema
        )
        n_sources = math.ceil(n_sources / fan_in)
    if finalize:
        n_tasks = min(2 * rows.sparkSession.sparkContext.defaultParallelism, fan_in)
        partials = map_groups_in_tasks(
            partials, ["kind"], F.col("kind"), n_tasks, finalize_total, output_schema
        )
    totals = {
        key: _sum_partials(group)
        for key, group in split_by(partials.toArrow(), ["kind"])
    }
    return [totals[key] for key in sorted(totals)]


def sum_batches(
    rows: DataFrame,
    summarize: Callable[[pa.RecordBatch], Iterable[Statistic]],
    finalize: Finalizer | None = None,
    fan_in: int = FAN_IN,
) -> list[Statistic]:
    """Like ``sum_partitions``, but call ``summarize`` on one Arrow batch at a time."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> list[Statistic]:
        totals = []
        for batch in batches:
            statistics = summarize(batch)
            totals = list(
                map(_add_statistics, totals, statistics) if totals else statistics
            )
        return totals

    return sum_partitions(rows, accumulate, finalize, fan_in)


def _add_statistics(left: Statistic, right: Statistic) -> Statistic:
    return tuple(a + b for a, b in zip(left, right))


def _sum_partials(partials: pa.Table) -> Statistic:
    """Sum partial statistics in ``source`` order, so the result is independent of arrival order."""
    payloads = partials["statistic"]
    order = partials["source"].to_numpy().argsort()
    return reduce(
        _add_statistics, (pickle.loads(decompress_buffer(payloads[i])) for i in order)
    )
