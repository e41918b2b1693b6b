"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from inkmill.catalog import discover_jobs

SHUFFLE_FREE_JOBS = [
    "uint8_cast",
    "image_flatten",
    "image_reshape",
    "normalize_pixels",
    "denormalize_pixels",
    "transform_chain",
    "kmeans_assign",
]
AGGREGATION_JOBS = [
    "normalization_constants",
    "fixed_size_batches",
    "epoch_expand",
    "idx_pair_audit",
    "message_decode",
    "run_metrics",
    "class_precision_recall",
    "learning_curve",
    "run_leaderboard",
    "cluster_majority_label",
    "cluster_label_lookup",
    "cluster_inertia",
]


@pytest.fixture
def plan_of(spark, built, capsys):
    def explain(name):
        discover_jobs()[name](spark, built.path).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SHUFFLE_FREE_JOBS)
def test_row_wise_jobs_do_not_shuffle(plan_of, name):
    assert not re.search("Exchange|BatchEvalPython", plan_of(name))


@pytest.mark.parametrize("name", AGGREGATION_JOBS)
def test_aggregations_avoid_single_partitions_and_cross_joins(plan_of, name):
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan_of(name))


def test_numbering_prunes_pixels_and_pushes_down_split_filter(plan_of):
    plan = plan_of("epoch_expand")

    assert "EqualNullSafe(split,train)" in plan
    assert "pixels" not in plan


def test_split_select_uses_partition_pruning(plan_of):
    assert re.search(r"PartitionFilters: .*split#\d+ = test", plan_of("split_select"))


def test_messages_are_decoded_before_shuffle(plan_of):
    exchanges = re.findall(r"\) Exchange\nInput.*", plan_of("message_decode"))

    assert len(exchanges) == 1 and "payload" not in exchanges[0]


def test_pair_audit_does_not_sort_or_shuffle_file_contents(plan_of):
    plan_nodes = re.findall(
        r"\) (?:Sort|\w*Exchange)\nInput.*", plan_of("idx_pair_audit")
    )

    assert plan_nodes and not any("_bytes" in node for node in plan_nodes)
