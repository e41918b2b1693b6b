"""Test the shuffle size of summing statistics across partitions."""

import numpy as np

from inkmill.operators.sums import sum_partitions
from tests.traffic import measure_shuffle_bytes


def test_partial_sums_are_losslessly_compressed_in_shuffle(spark):
    values = np.random.default_rng(0).integers(0, 4, 1 << 20, np.uint8)
    totals = []

    def run_aggregation():
        totals.extend(
            sum_partitions(
                spark.range(2, numPartitions=2),
                lambda batches: [(values,) for _ in batches],
                lambda kind, total: total,
            )
        )

    assert measure_shuffle_bytes(spark, run_aggregation) < 0.4 * 2 * values.nbytes
    assert (totals[0][0] == 2 * values).all()
