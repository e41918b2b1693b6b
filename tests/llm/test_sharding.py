"""Tests for shard assignment against a sequential greedy scheduler."""

import heapq
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from inkmill.llm import jobs
from inkmill.llm.sharding import assign_shards, deal, write_shards
from tests.llm.support import read_rows


def largest_first_loads(sizes, n_shards):
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 300), min_size=1, max_size=8),
    st.integers(0, 40),
    st.integers(1, 200),
)
def test_bulk_assignment_matches_sequential_assignment(loads, size, n_groups):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    reference_heap, expected = heap.copy(), Counter()
    for _ in range(n_groups):
        expected[reference_heap[0][1]] += 1
        heapq.heapreplace(
            reference_heap, (reference_heap[0][0] + size, reference_heap[0][1])
        )

    assert deal(heap, size, n_groups) == expected
    assert sorted(heap) == sorted(reference_heap)


def test_balanced_shards_job_matches_largest_first_loads(spark, corpus):
    texts = [(row["doc_id"], (row["text"] or "").encode()) for row in read_rows(corpus)]

    assignments = jobs.balanced_shards(spark, corpus).collect()

    assert Counter((*row[:4], row.grown_shard) for row in assignments) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    )
    loads = [0] * 16
    slots_by_shard = defaultdict(list)
    group_sizes = Counter()
    for row in assignments:
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        group_sizes[row.text_crc32] += row.size
    assert loads == largest_first_loads(group_sizes.values(), 16)
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(group_sizes)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_write_shards_handles_skew_nulls_and_column_name_collisions(spark, tmp_path):
    df = spark.range(900).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, id % 50) AS `group`",
        "nullif(id % 7, 3) - 1 AS size",
        "'x' AS slot",
    )
    assigned_df = assign_shards(df, "group", "size", 3)

    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=100)

    reassigned_df = assign_shards(df.repartition(5), "group", "size", 3)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        *reassigned_df.columns
    )
    assert Counter(written_df.collect()) == Counter(reassigned_df.collect())
    assert written_df.filter("`group` IS NULL").select("shard").distinct().count() == 1
    assert written_df.count() == 900
