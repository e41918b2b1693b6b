"""The model interface required by the trainers."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame


class Learner(Protocol):
    """A classifier compatible with the table and stream trainers.

    Samples have an ``image`` in any format supported by ``inkmill.functions.features``, an integer
    ``label``, and additional key columns. ``by`` lists non-null grouping columns. Each group gets
    its own model, which lets one Spark job fit all the batches of a trigger.
    """

    def fit(self, samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return a table of models keyed by ``by``. Any ``objective`` column is reported."""

    def predict(
        self, model: DataFrame, samples: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace each sample's image with a ``prediction``, or null if its group has no model."""
