"""Distributed row numbers and running totals that avoid processing a whole group in one task.

A plain window function sorts all of a group's rows in a single task. This module instead splits
rows into blocks by the high bits of their ID, runs a window within each block, and adds the total
of the preceding blocks as an offset. The offsets are themselves running totals, and are computed
recursively if there can be many blocks, so every window is bounded for any distribution of IDs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A block of rows spans 2**12 IDs. Windows over the much narrower block totals span 2**18.
ROW_BITS = 12
TOTAL_BITS = 18

# Skew threshold: if more rows than this share an ID, split into blocks by the next order column.
CROWDED_ROWS = 1 << 14


def running_totals(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_before`` and ``<col>_total`` for each column in ``value_cols``.

    These are the column's sums over the preceding rows and over all rows of the same ``by`` group.
    The ``order`` columns must be integers that uniquely identify a row within its group.
    The ``order`` and ``by`` columns must be non-null, and are read more than once.
    """
    id_counts = (
        rows.groupBy(*by, order[0]).count()
        if order[1:]
        else rows.withColumn("count", F.lit(1))
    )
    min_id, max_id, max_count = id_counts.agg(
        F.min(order[0]), F.max(order[0]), F.max("count")
    ).first()
    if max_count and max_count > CROWDED_ROWS:
        return _nested_running_totals(rows, list(by), order, value_cols)
    level_bits = [ROW_BITS]
    while min_id is not None and (max_id - min_id) >> sum(level_bits) >> TOTAL_BITS:
        level_bits.append(TOTAL_BITS)
    return _running_totals(rows, list(by), list(order), list(value_cols), level_bits)


def number_rows(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``ordinal``, the zero-based row number in each group, and ``n_items``, the group size."""
    numbered = running_totals(rows.withColumn("_one", F.lit(1)), by, order, ["_one"])
    return numbered.drop("_one").withColumnsRenamed(
        {"_one_before": "ordinal", "_one_total": "n_items"}
    )


def shuffled_running_totals(
    rows: DataFrame, by: Sequence[str], key: str, value_col: str, seed: int = 0
) -> DataFrame:
    """Compute ``running_totals`` in a pseudorandom order that depends only on ``key`` and ``seed``.

    The key can be of any sortable type. Rows with equal keys are adjacent, in unspecified order.
    """
    sort_hash = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 2 * ROW_BITS))
    hashed = rows.withColumn("_place", sort_hash)
    return _running_totals(
        hashed, list(by), ["_place", key], [value_col], [ROW_BITS]
    ).drop("_place")


def shuffled_ordinals(
    rows: DataFrame, by: Sequence[str], key: str, seed: int = 0
) -> DataFrame:
    """Add ``ordinal``, a zero-based row number per group, in ``shuffled_running_totals`` order."""
    numbered = shuffled_running_totals(
        rows.withColumn("_one", F.lit(1)), by, key, "_one", seed
    )
    return numbered.drop("_one", "_one_total").withColumnRenamed(
        "_one_before", "ordinal"
    )


def _nested_running_totals(
    rows: DataFrame, by: list[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute running totals within each value of the first order column, then across values."""
    keys = [*by, order[0]]
    block_sums = rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    intra_block = running_totals(rows, keys, order[1:], value_cols)
    intra_block = intra_block.drop(*[f"{name}_total" for name in value_cols])
    return _add_block_offsets(
        intra_block,
        running_totals(block_sums, by, order[:1], value_cols),
        keys,
        value_cols,
    )


def _running_totals(
    rows: DataFrame,
    by: list[str],
    order: list[str],
    value_cols: list[str],
    level_bits: Sequence[int],
) -> DataFrame:
    if not level_bits:
        group_window = Window.partitionBy(*by)
        totals = {
            f"{name}_total": F.sum(name).over(group_window) for name in value_cols
        }
        return _with_exclusive_prefix_sums(rows, by, order, value_cols).withColumns(
            totals
        )

    block_col = f"_block{len(level_bits)}"
    keys = [*by, block_col]
    rows = rows.withColumn(
        block_col, F.shiftright(F.col(order[0]).cast("bigint"), level_bits[0])
    )
    block_sums = rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    inter_block = _running_totals(
        block_sums, by, [block_col], value_cols, level_bits[1:]
    )
    return _add_block_offsets(
        _with_exclusive_prefix_sums(rows, keys, order, value_cols),
        inter_block,
        keys,
        value_cols,
    ).drop(block_col)


def _add_block_offsets(
    intra_block: DataFrame,
    inter_block: DataFrame,
    keys: list[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Offset the running totals within each block by the totals of all preceding blocks."""
    offsets = inter_block.selectExpr(
        *keys,
        *[f"{name}_before AS {name}_offset" for name in value_cols],
        *[f"{name}_total" for name in value_cols],
    )
    adjusted = {
        f"{name}_before": F.expr(f"{name}_before + {name}_offset")
        for name in value_cols
    }
    joined = intra_block.join(offsets, keys).withColumns(adjusted)
    return joined.drop(*[f"{name}_offset" for name in value_cols])


def _with_exclusive_prefix_sums(
    rows: DataFrame, by: list[str], order: list[str], value_cols: list[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {
            f"{name}_before": F.sum(name).over(window) - F.col(name)
            for name in value_cols
        }
    )
