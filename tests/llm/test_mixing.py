"""Tests that source mixing meets its targets and that its output matches the sampling plan."""

from collections import Counter

import numpy as np
import pytest

from inkmill.llm import jobs
from inkmill.llm.mixing import (
    BlockSampler,
    allocate_capped_targets,
    mix_sources,
    permute,
)
from tests.llm.brute_force import words
from tests.llm.support import read_rows


def test_excess_over_cap_is_redistributed():
    # Uncapped targets are 10, 20 and 30. Capping the third at 6 pushes the second over its cap too.
    targets = allocate_capped_targets(
        np.array([1.0, 2, 3, 0]), np.array([100, 30, 6, 50]), 60
    )

    assert targets.tolist() == [24, 30, 6, 0]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permute_returns_each_index_once(size):
    def permute_indices(key):
        return permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()

    assert sorted(permute_indices(7)) == list(range(size))
    assert size < 64 or permute_indices(7) != permute_indices(8 << 40)


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    sampler = BlockSampler(
        np.array([90_005, 40_000, 0]), np.array([50_003, 100_000, 0]), 10, 100, seed=1
    )

    slots = [sampler.slots(shard) for shard in range(sampler.n_shards)]

    sources, epochs, blocks, n_words = (
        np.concatenate([shard[name] for shard in slots])
        for name in ("source_no", "epoch", "block", "n_words")
    )
    assert np.bincount(sources, n_words).tolist() == [50_003, 100_000]
    assert len({*zip(sources, epochs, blocks)}) == len(sources)
    assert {len(shard["slot"]) for shard in slots} <= {99, 100}
    assert np.std([shard["source_no"].sum() for shard in slots]) == pytest.approx(
        4.7, rel=0.25
    )


def test_every_source_meets_its_target(spark, corpus):
    rows = read_rows(corpus)

    usage = jobs.source_mix_usage(spark, corpus).collect()

    source_sizes = Counter()
    sampled_counts = Counter()
    for row in usage:
        source_sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    assert Counter((row.doc_id, row.source, row.size) for row in usage) == Counter(
        (row["doc_id"], row["source"], len(words(row["text"]))) for row in rows
    )
    source_names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(source_names)}
    scale = max(row.target / weights[row.source] for row in usage)
    for row in usage:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(
            min(scale * weights[row.source], 3 * row.source_size)
        )
        assert abs(sampled_counts[row.source] - row.target) <= 0.5
        assert 0 <= row.taken <= 3 * row.size
    assert sum({row.source: row.target for row in usage}.values()) == pytest.approx(
        source_sizes.total()
    )


def test_mix_output_matches_plan_regardless_of_partitioning(frame):
    rows = [
        {
            "doc_id": doc_id,
            "source": "aab"[doc_id % 3] if doc_id else "unlisted",
            "text": " "
            + "\n".join(f"{doc_id}:{position}" for position in range(3 * doc_id + 1)),
        }
        for doc_id in range(30)
    ]
    docs = frame(rows + rows[-1:])
    settings = {"block_words": 16, "blocks_per_shard": 10}
    mix = mix_sources(docs, {"a": 1, "b": 3}, **settings)

    blocks = mix.blocks().collect()
    documents = mix.documents().collect()

    block_word_counts = Counter(word for block in blocks for word in block.words)
    planned_counts = sum(
        (Counter({str(row.doc_id): row.taken}) for row in mix.usage().collect()),
        Counter(),
    )
    assert (
        Counter(word.split(":")[0] for word in block_word_counts.elements())
        == planned_counts
    )
    assert (
        Counter(word for row in documents for word in row.text.split())
        == block_word_counts
    )
    assert all(row.text in rows[row.doc_id]["text"] for row in documents)
    assert list(documents[0].asDict()) == docs.columns
    assert {block.source for block in blocks} == {"a", "b"}
    assert sum(len(block.words) != 16 for block in blocks) <= 4
    repartitioned_blocks = (
        mix_sources(docs.repartition(3), {"a": 1, "b": 3}, **settings)
        .blocks()
        .collect()
    )
    assert sorted(repartitioned_blocks) == sorted(blocks)
