"""Helpers for reading and writing test tables, comparing rows and running streaming jobs."""

import random
from dataclasses import dataclass, field
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from inkmill.streaming import runner

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
DOUBLE_ARRAY_TYPE = pa.list_(pa.float64())
PARAMS_TYPE = pa.struct(
    {
        "loss": pa.string(),
        "penalty": pa.string(),
        "n_estimators": pa.int32(),
        "max_depth": pa.int32(),
        "n_clusters": pa.int32(),
    }
)
TABLE_COLUMNS = {
    "digit_samples": dict(
        sample_id="i8", split="str", pixels=pa.list_(pa.int32()), label="i4"
    ),
    "image_grids": dict(grid_id="i8", grid=pa.list_(DOUBLE_ARRAY_TYPE), label="i4"),
    "training_rows": dict(
        row_id="i8", batch_no="i4", split="str", image=DOUBLE_ARRAY_TYPE, label="i4"
    ),
    "idx_files": dict(
        file_id="i8",
        folder_id="i8",
        file_name="str",
        modified_at=TIMESTAMP_TYPE,
        file_bytes="binary",
    ),
    "stream_messages": dict(
        message_id="i8",
        sender_id="i8",
        split="str",
        received_at=TIMESTAMP_TYPE,
        payload="str",
    ),
    "prediction_log": dict(
        entry_id="i8",
        run_id="i8",
        batch_id="i8",
        sample_id="i8",
        label="i4",
        prediction="i4",
        cluster_no="i4",
        logged_at=TIMESTAMP_TYPE,
    ),
    "trainer_runs": dict(
        run_id="i8",
        model_kind="str",
        split="str",
        batch_size="i4",
        model_params=PARAMS_TYPE,
        started_at=TIMESTAMP_TYPE,
    ),
    "linear_models": dict(
        model_name="str", class_no="i4", weights=DOUBLE_ARRAY_TYPE, intercept="f8"
    ),
    "cluster_centers": dict(
        model_name="str", cluster_no="i4", center=DOUBLE_ARRAY_TYPE, n_seen="i8"
    ),
}


def write_table(folder: Path, name: str, rows: list, part: int = 0) -> None:
    """Write ``rows``, given as tuples or dicts, to one Parquet part file of a table."""
    columns = list(TABLE_COLUMNS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(records, pa.schema(list(TABLE_COLUMNS[name].items())))
    pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")


@dataclass(frozen=True)
class Tables:
    """A folder of input tables, each loaded on first access and cached."""

    folder: Path
    is_built: bool = False
    _loaded: dict = field(default_factory=dict, compare=False)

    @property
    def path(self) -> str:
        return str(self.folder)

    def __getitem__(self, name: str) -> list[dict]:
        if name not in self._loaded:
            self._loaded[name] = pq.read_table(
                self.folder / f"{name}.parquet"
            ).to_pylist()
        return self._loaded[name]


def collect_rows(df) -> list[dict]:
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def assert_rows(actual, expected: list[dict], tolerance: float = 1e-9) -> None:
    """Assert that the rows match on the columns of ``expected``, ignoring row order."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(expected)
    if not expected:
        return
    columns = list(expected[0])
    sort_columns = [
        name
        for name in columns
        if not any(isinstance(row[name], (float, list, np.ndarray)) for row in expected)
    ]

    def sort_key(row: dict) -> list:
        return [str(row[name]) for name in sort_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name in columns:
            assert _values_match(
                actual_row[name], expected_row[name], tolerance
            ), f"{name} of {sort_key(expected_row)}: {str(actual_row[name])[:200]} is not {str(expected_row[name])[:200]}"


def _values_match(actual, expected, tolerance: float) -> bool:
    expected = expected.tolist() if isinstance(expected, np.ndarray) else expected
    if actual == expected:
        return True
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(expected, float) and isinstance(actual, float):
        return abs(actual - expected) <= tolerance * max(1, abs(expected)) or (
            actual != actual and expected != expected
        )
    return False


def run_stream(
    job, spark, tables: Tables, source_table: str, tmp_path: Path, **options
):
    """Run a streaming job with ``tmp_path / "out"`` as its output folder.

    For generated tables (``is_built``), this also exercises restarts and idempotency. The source
    rows are shuffled into two files and the job stops after each one. Every micro-batch is
    processed twice to simulate a crash before the checkpoint commit.
    """
    output_dir = str(tmp_path / "out")
    if not tables.is_built:
        return job(spark, tables.path, output_dir, **options)
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name in TABLE_COLUMNS.keys() - {source_table}:
        (input_dir / f"{name}.parquet").symlink_to(tables.folder / f"{name}.parquet")
    rows = random.Random(1).sample(tables[source_table], len(tables[source_table]))
    original_start = runner.start

    def start_with_replay(stream, out, on_trigger, *trigger_args):
        def process_twice(batch_df, trigger):
            on_trigger(batch_df, trigger)
            on_trigger(batch_df, trigger)

        return original_start(stream, out, process_twice, *trigger_args)

    with mock.patch.object(runner, "start", start_with_replay):
        for part in range(2):
            write_table(input_dir, source_table, rows[part::2], part)
            result = job(spark, str(input_dir), output_dir, **options)
    return result
