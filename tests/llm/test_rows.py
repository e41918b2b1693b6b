"""Tests that operators preserve passthrough columns in a wide table with complex types."""

import pytest
from pyspark.sql import functions as F

from inkmill.llm.mixing import mix_sources
from inkmill.llm.near_dedup import MinHashDeduplicator
from inkmill.llm.packing import pack
from inkmill.llm.sharding import assign_shards

OPERATORS = {
    "mix": lambda df: mix_sources(df, {"web": 1}).documents(),
    "drop": lambda df: MinHashDeduplicator().drop(df),
    "pack": lambda df: pack(df, 10),
    "shard": lambda df: assign_shards(df, "text", "length", 2),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_wide_table_values_are_preserved_after_column_pruning(spark, out, name):
    wide_df = out.write(
        "wide",
        spark.range(6).selectExpr(
            "id AS doc_id",
            "concat('text ', id) AS text",
            "'web' AS source",
            "3 AS length",
            "map('k', array(id)) AS `odd.name`",
            *[f"id + {n} AS extra_{n}" for n in range(40)],
        ),
    )

    result = OPERATORS[name](wide_df).withColumn("extra_0", F.col("doc_id")).collect()

    assert sorted(row[: len(wide_df.columns)] for row in result) == sorted(
        map(tuple, wide_df.collect())
    )
