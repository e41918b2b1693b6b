"""Train/test split helpers. Any value other than exactly ``train`` is treated as test."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkmill.constants import TEST, TRAIN


def resolve_split(name: str | None) -> str:
    """Resolve ``name`` to ``train`` or ``test``."""
    return TRAIN if name == TRAIN else TEST


def normalize_split(column: str = "split") -> Column:
    """Normalise a split column to ``train`` or ``test``. The result is never null."""
    return F.when(F.col(column) == TRAIN, TRAIN).otherwise(TEST)


def in_split(name: str | None, column: str = "split") -> Column:
    """Return a predicate for the split ``name`` that can be pushed down to the Parquet scan."""
    is_train = F.col(column).eqNullSafe(TRAIN)
    return is_train if name == TRAIN else ~is_train


def explode_splits() -> Column:
    """Explode each row into one row per split."""
    return F.explode(F.lit([TRAIN, TEST]))
