"""Split numbered rows into batches, shards or pages, and repeat batches across epochs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` if any argument is not a positive integer."""
    for name, value in values.items():
        if not isinstance(value, int) or value < 1:
            raise ValueError(f"{name} must be a positive integer, not {value!r}")


def assign_chunks(numbered: DataFrame, size: int, chunk_col: str) -> DataFrame:
    """Split rows into chunks of ``size`` consecutive ordinals.

    Adds the chunk index as ``chunk_col`` and the position within the chunk as ``slot``.
    """
    require_positive(size=size)
    return numbered.withColumns(
        {
            chunk_col: F.expr(f"ordinal div {size}"),
            "slot": F.expr(f"int(ordinal % {size})"),
        }
    )


def assign_batches(numbered: DataFrame, batch_size: int) -> DataFrame:
    """Assign rows to batches using their ``ordinal`` and ``n_items`` columns.

    Adds ``batch_no``, ``slot``, ``n_batches`` (the number of full batches in the group) and
    ``sent``, which is false for rows in an incomplete final batch.
    """
    return (
        assign_chunks(numbered, batch_size, "batch_no")
        .withColumn("n_batches", F.expr(f"n_items div {batch_size}"))
        .withColumn("sent", F.expr("batch_no < n_batches"))
    )


def full_batches(numbered: DataFrame, batch_size: int, epochs: int = 1) -> DataFrame:
    """Return the rows of full batches once per ``epoch``; ``batch_no`` continues across epochs."""
    require_positive(epochs=epochs)
    return (
        assign_batches(numbered, batch_size)
        .filter("sent")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("batch_no", F.expr("epoch * n_batches + batch_no"))
        .drop("sent", "n_batches", "ordinal", "n_items")
    )
