"""Tests for the helpers shared by all Arrow stages."""

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from inkmill.functions.arrow import (
    OutputSchema,
    convert_column,
    count_row_occurrences,
    map_tables,
    split_by,
)


def test_grouping_preserves_row_order():
    table = pa.table({"kind": ["b", None, "b", "a", None], "n": range(5)})

    groups = {key: rows["n"].to_pylist() for key, rows in split_by(table, ["kind"])}

    assert groups == {("b",): [0, 2], (None,): [1, 4], ("a",): [3]}
    assert count_row_occurrences(table.select(["kind"]))["copies"].to_pylist() == [
        2,
        2,
        1,
    ]


def test_workers_recover_from_early_termination_and_errors(spark):
    df = spark.range(300_000, numPartitions=2)
    schema = OutputSchema(df, [], "id BIGINT")

    def fail(_):
        raise ValueError("a failure made up for the test")

    assert map_tables(df, lambda table: [table], schema).first().id == 0
    with pytest.raises(PythonException, match="made up"):
        map_tables(df, fail, schema).count()
    assert (
        map_tables(df, lambda table: [table], schema, min_bytes=200_000).count()
        == 300_000
    )


def test_convert_column_limits_batch_size(spark):
    df = spark.range(5000, numPartitions=1)

    sizes_df = convert_column(
        df, "id", lambda ids: pa.repeat(len(ids), len(ids)), "size BIGINT"
    )

    assert tuple(sizes_df.selectExpr("count(*)", "max(size)").first()) == (5000, 1024)
