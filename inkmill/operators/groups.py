"""Per-group processing when the number and sizes of groups are not known in advance."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from inkmill.functions.arrow import OutputSchema
from inkmill.operators.lookup import collect_if_small, join_lookup
from inkmill.session import run_concurrently
from inkmill.sources.workspace import create_empty_df, materialize

# Maximum number of groups whose Spark jobs ``map_groups_distributed`` runs concurrently.
CONCURRENT_GROUPS = 8

# Classifiers keep per-label state, so groups with more distinct labels than this are rejected.
MAX_CLASSES = 4096


class GroupSizes:
    """Row counts for each group of ``rows``. If ``by`` is empty, all rows form a single group."""

    def __init__(self, rows: DataFrame, by: Sequence[str]):
        self.by = list(by)
        counts = rows.groupBy(*by).agg(F.count("*").alias("group_rows"))
        if (local_counts := collect_if_small(counts)) is None:
            self._counts = materialize(counts)
            size_stats = self._counts.agg(
                F.sum("group_rows"), F.max("group_rows")
            ).first()
        else:
            self._counts = local_counts
            sizes = local_counts["group_rows"].to_pylist()
            size_stats = sum(sizes), max(sizes, default=0)
        self.n_rows, self.largest = size_stats

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``group_rows`` to any DataFrame that has the grouping columns."""
        if not self.by:
            return df.withColumn("group_rows", F.lit(self.n_rows))
        return join_lookup(df, self._counts, self.by, "inner")

    def larger_than(self, n_rows: int) -> Iterator[dict]:
        """Return the ``by`` values and ``group_rows`` of each group with over ``n_rows`` rows."""
        if isinstance(self._counts, pa.Table):
            return (
                group
                for group in self._counts.to_pylist()
                if group["group_rows"] > n_rows
            )
        return map(
            Row.asDict, self._counts.filter(f"group_rows > {n_rows}").toLocalIterator()
        )


def count_labels(rows: DataFrame | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a group's distinct labels in ascending order, and the sum of ``copies`` per label."""
    if isinstance(rows, DataFrame):
        rows = rows.groupBy("label").agg(F.sum("copies").alias("copies"))
        rows = rows.limit(MAX_CLASSES + 1).toArrow()
    labels, label_indices = np.unique(rows["label"].to_numpy(), return_inverse=True)
    if len(labels) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} different values")
    return labels, np.bincount(label_indices, rows["copies"].to_numpy()).astype(
        np.int64
    )


def rows_of_group(df: DataFrame, by: Sequence[str], group: dict) -> DataFrame:
    """Filter to the rows whose ``by`` columns match the values in ``group``."""
    return reduce(lambda acc, name: acc.filter(F.col(name) == group[name]), by, df)


def map_groups_in_tasks(
    rows: DataFrame,
    by: Sequence[str],
    partition_key: Column,
    n_tasks: int,
    func: Callable[[pa.Table], pa.Table],
    output_schema: OutputSchema,
) -> DataFrame:
    """Run ``applyInArrow`` on a small number of expensive groups of bounded size.

    Hash partitioning would give some tasks several groups and leave others idle. Instead, groups
    with consecutive values of the integer ``partition_key`` go to consecutive partitions.
    """

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    with_task_id = rows.withColumn(
        "_task", F.pmod(partition_key, F.lit(n_tasks)).cast("int")
    )
    return (
        with_task_id.repartitionById(n_tasks, "_task")
        .groupBy("_task", *by)
        .applyInArrow(process_group, output_schema.schema)
    )


def map_groups_distributed(
    rows: DataFrame,
    groups: Iterator[dict],
    by: Sequence[str],
    func: Callable[[DataFrame, dict], DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func``, which submits its own Spark jobs, to the rows of each group in ``groups``.

    ``func`` takes a group's rows and its entry in ``groups``, and returns a DataFrame matching
    ``schema``. The results are unioned, with the ``by`` columns first. Concurrent groups share the
    cores in proportion to ``group_rows``; each entry receives its allocation as ``group_cores``.
    """
    spark = rows.sparkSession

    def with_key_columns(result: DataFrame, key: dict) -> DataFrame:
        values = [
            F.lit(key.get(name)).cast(rows.schema[name].dataType).alias(name)
            for name in by
        ]
        return result.select(*values, "*")

    def process_group(group: dict) -> DataFrame:
        return with_key_columns(func(rows_of_group(rows, by, group), group), group)

    results = [with_key_columns(create_empty_df(spark, schema), {})]
    for group_batch in _batched(groups, CONCURRENT_GROUPS):
        allocations = _allocate_cores(
            group_batch, spark.sparkContext.defaultParallelism
        )
        outputs = run_concurrently(
            spark, *[partial(process_group, group) for group in allocations]
        )
        result = reduce(DataFrame.unionByName, outputs)
        results.append(
            materialize(result) if len(group_batch) == CONCURRENT_GROUPS else result
        )
    return reduce(DataFrame.unionByName, results)


def _allocate_cores(groups: list[dict], cores: int) -> Iterator[dict]:
    n_rows = sum(group["group_rows"] for group in groups)
    for group in groups:
        yield {
            **group,
            "group_cores": max(round(cores * group["group_rows"] / n_rows), 1),
        }


def _batched(items: Iterator, size: int) -> Iterator[list]:
    while batch := list(islice(items, size)):
        yield batch
