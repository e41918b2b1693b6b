"""Compare each job's output with its equivalent SQL query run in DuckDB."""

import duckdb
import pytest

from inkmill.catalog import discover_jobs
from inkmill.plans import sql
from tests.support import TABLE_COLUMNS, assert_rows, run_stream


@pytest.mark.parametrize("name", sql.list_sql_jobs())
def test_job_output_matches_sql_query(spark, tables, name, tmp_path):
    connection = duckdb.connect()
    for table in TABLE_COLUMNS:
        path = tables.folder / f"{table}.parquet"
        parquet_path = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{parquet_path}')")
    expected = connection.sql(sql.get_job_sql(name))

    if name.startswith("stream_"):
        result = run_stream(
            discover_jobs()[name], spark, tables, "prediction_log", tmp_path
        )
    else:
        result = discover_jobs()[name](spark, tables.path)

    assert result.columns == expected.columns
    assert_rows(
        result, [dict(zip(expected.columns, row)) for row in expected.fetchall()]
    )
