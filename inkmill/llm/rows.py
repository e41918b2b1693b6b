"""Row identification and sampling helpers that tolerate null or duplicate ids and extra columns."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkmill.sources.workspace import quoted


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns, regardless of their names and types."""
    columns = map(quoted, df.columns)
    return F.xxhash64(
        *[expr for col in columns for expr in (col.isNull(), col.cast("string"))]
    )


def wrap_rows(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions with the added ``columns``."""
    # If a ``row_hash`` preceded the struct, the optimiser would infer a constraint for every
    # subset of the fields.
    return df.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(df: DataFrame, **fields: Column) -> DataFrame:
    """Flatten the ``row`` struct into top-level columns, adding or replacing ``fields``."""
    row = F.col("row")
    for name, value in fields.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Return one row per ``key``, nested as in ``wrap_rows``.

    Each task drops its own duplicates before the shuffle, so hot keys do not cause skew.
    """
    keyed_df = wrap_rows(df, key.alias("key"), row_hash(df).alias("hash"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("hash"))
    return (
        keyed_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("row", "key")
    )


def sample_rows(df: DataFrame, key: str, n_rows: int, seed: int = 0) -> pa.Table:
    """Collect at most ``n_rows`` rows, sampled and ordered by a seeded hash of ``key``."""
    return df.orderBy(F.xxhash64(F.lit(seed), key), key).limit(n_rows).toArrow()
