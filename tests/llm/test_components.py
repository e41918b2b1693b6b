"""Test connected components against a brute-force reference implementation."""

import random

import pytest

from inkmill.llm.components import connected_components
from tests.llm.brute_force import find_connected_components


@pytest.mark.parametrize("links_per_task", [20, 100_000])
def test_handles_chains_hubs_self_loops_and_duplicate_edges(
    spark, out, setting, links_per_task
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = random.Random(0).sample(range(-500, 500), 200)
    edges = [
        *zip(ids[:40], ids[1:41]),
        *[(max(ids[50:150]), node) for node in ids[50:150]],
        *zip(ids[150:175], ids[175:]),
        *zip(ids[175:], ids[150:175]),
    ]
    random.Random(1).shuffle(edges)
    edges_df = spark.createDataFrame([*edges, (None, 3)], "a BIGINT, b BIGINT")

    actual = connected_components(edges_df, out, links_per_task).collect()

    expected = find_connected_components(ids, edges)
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
