"""Skew-tolerant joins against a lookup table with one row per join key."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum row count for broadcasting a lookup table. Assumes narrow rows.
BROADCAST_ROWS = 100_000

# For larger tables, salt the most frequent keys. Any other key has under 0.1% of the rows.
SALTED_KEYS = 1000
ROWS_PER_SALT = 100_000


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds ``BROADCAST_ROWS`` rows."""
    table = df.limit(BROADCAST_ROWS + 1).toArrow()
    return table if table.num_rows <= BROADCAST_ROWS else None


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | pa.Table,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` on ``keys`` to ``lookup``, which may be the result of ``collect_if_small``.

    A small lookup table is broadcast to avoid a shuffle. Otherwise both sides are shuffled, and
    each hot key is salted in proportion to its row count to distribute it across tasks.
    """
    keys = list(keys)
    local_lookup = collect_if_small(lookup) if isinstance(lookup, DataFrame) else lookup
    if local_lookup is not None:
        return rows.join(
            F.broadcast(rows.sparkSession.createDataFrame(local_lookup)), keys, how
        )

    salt_counts = rows.groupBy(*keys).agg(
        F.expr(f"ceil(count(*) / {ROWS_PER_SALT}) AS _salts")
    )
    hot_keys = salt_counts.orderBy(F.desc("_salts")).limit(SALTED_KEYS).toArrow()
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = join_lookup(rows, hot_keys, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), n_salts)
    )
    replicated_lookup = join_lookup(lookup, hot_keys, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt", "_salts"
    )
