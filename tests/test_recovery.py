"""Tests for keyed table updates and recovery from partial writes."""

import pytest
from pyspark.sql import functions as F
from inkmill.sources.keyed_table import KeyedTable
from inkmill.sources.workspace import Workspace, create_empty_df

SCHEMA = "id BIGINT, n BIGINT"


def total(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def read_sorted_rows(table):
    return sorted(tuple(row) for row in table.read(SCHEMA).collect())


def test_upsert_rewrites_only_affected_partitions(spark, out):
    table = KeyedTable(out, "table", "id", 10)
    table.upsert(spark.createDataFrame([(1, 1), (2, 2), (30, 3)], SCHEMA), ["id"])
    original_files = out.read("table/part=3").inputFiles()

    table.upsert(spark.createDataFrame([(2, 20)], SCHEMA), ["id"])
    table.upsert(spark.createDataFrame([(-50, 5), (1, 10)], SCHEMA), ["id"])

    assert read_sorted_rows(table) == [(-50, 5), (1, 10), (2, 20), (30, 3)]
    assert out.read("table/part=3").inputFiles() == original_files


def test_replace_can_empty_a_partition(spark, out):
    table = KeyedTable(out, "table", "id", 10)
    table.upsert(spark.createDataFrame([(1, 1), (30, 3)], SCHEMA), ["id"], version=0)

    table.replace(spark.range(30, 31), create_empty_df(spark, SCHEMA), version=1)

    assert read_sorted_rows(table) == [(1, 1)]


def test_retry_after_failed_commit_applies_update_exactly_once(spark, out, monkeypatch):
    table = KeyedTable(out, "table", "id", 10)
    df = spark.createDataFrame([(1, 1), (30, 3)], SCHEMA)
    table.accumulate(df, total, version=0)

    def truncate_partition_and_fail(*_):
        out.save("table/part=0", create_empty_df(spark, SCHEMA))
        raise OSError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Workspace, "replace_partitions", truncate_partition_and_fail)
        table.accumulate(df, total, version=1)
    table.accumulate(df, total, version=1)
    table.accumulate(df, total, version=2)

    assert read_sorted_rows(table) == [(1, 3), (30, 9)]
