"""Executor-side conversions between Arrow batches and NumPy matrices."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ArrowColumn = pa.Array | pa.ChunkedArray

# Limits peak memory, since an image takes several times its stored size during conversion.
ROWS_PER_CONVERSION = 1024


def as_array(column: ArrowColumn) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists or bytes to a matrix, one row per value."""
    column = as_array(column)
    width = len(column[0].as_py())
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        fixed = column.cast(pa.binary(width))
        values = np.frombuffer(
            fixed.buffers()[1],
            np.uint8,
            count=len(fixed) * width,
            offset=fixed.offset * width,
        )
    else:
        values = (
            column.cast(pa.list_(column.type.value_type, width)).flatten().to_numpy()
        )
    return values.reshape(len(column), width)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert each row of ``matrix`` to an Arrow list; a stack of matrices gives nested lists."""
    column = pa.array(matrix.reshape(-1))
    for width in reversed(matrix.shape[1:]):
        offsets = np.arange(0, len(column) + 1, width, dtype=np.int32)
        column = pa.ListArray.from_arrays(offsets, column)
    return column


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Return an Arrow binary array with the raw bytes of each row of ``matrix``."""
    matrix = np.ascontiguousarray(matrix)
    dtype = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(dtype, len(matrix), [None, pa.py_buffer(matrix)]).cast(
        pa.binary()
    )


def scatter(values: pa.Array, valid_mask: np.ndarray) -> pa.Array:
    """Scatter ``values`` to the positions where ``valid_mask`` is true, with nulls elsewhere."""
    return values.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))


def iter_slices(
    table: pa.Table | pa.RecordBatch, size: int
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Yield consecutive zero-copy slices of at most ``size`` rows."""
    return (table.slice(offset, size) for offset in range(0, table.num_rows, size))


def split_by(table: pa.Table, keys: Sequence[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Group ``table`` by ``keys`` and yield ``(key values, rows)``, preserving row order."""
    if not table.num_rows:
        return
    if not keys:
        yield (), table
        return
    table = table.combine_chunks()
    order, starts = _group_equal_rows(table.select(keys))
    for indices in np.split(order, starts[1:]):
        group = table.take(indices) if len(starts) > 1 else table
        yield tuple(group[key][0].as_py() for key in keys), group


def count_row_occurrences(table: pa.Table) -> pa.Table:
    """Return distinct rows with a ``copies`` count. Requires a non-empty table without lists."""
    order, starts = _group_equal_rows(table.flatten())
    return table.take(order[starts]).append_column(
        "copies", [np.diff(starts, append=len(order))]
    )


def repeat_keys(
    table: pa.Table, keys: Sequence[str], n_rows: int
) -> dict[str, pa.Array]:
    """Repeat a group's key values into columns of length ``n_rows``."""
    return {key: pa.repeat(table[key][0], n_rows) for key in keys}


class OutputSchema:
    """Output schema of an Arrow function: passthrough input columns followed by new columns."""

    def __init__(self, df: DataFrame, kept: Sequence[str], added: str | StructType):
        added = StructType.fromDDL(added) if isinstance(added, str) else added
        self.kept = list(kept)
        self.added = added.names
        self.schema = StructType(
            [df.schema[name] for name in kept] + added.fields
        ).toNullable()
        self.arrow_schema = to_arrow_schema(self.schema)

    def table(self, columns: Mapping[str, object]) -> pa.Table:
        """Build an output table from Arrow arrays, NumPy arrays or lists."""
        return pa.table(
            {name: columns[name] for name in self.schema.names}, self.arrow_schema
        )

    def extend(self, batch: pa.Table, added: Mapping[str, object]) -> pa.Table:
        """Build one output row per input row. New columns missing from ``added`` are null."""
        null_columns = {
            name: pa.nulls(batch.num_rows, self.arrow_schema.field(name).type)
            for name in self.added
            if name not in added
        }
        return self.table(
            {**{name: batch[name] for name in self.kept}, **null_columns, **added}
        )

    def summarize(self, group: pa.Table, added: Mapping[str, object]) -> pa.Table:
        """Build the output rows for a group whose passthrough columns are constant."""
        n_rows = len(next(iter(added.values())))
        return self.table({**repeat_keys(group, self.kept, n_rows), **added})


def map_tables(
    df: DataFrame,
    func: Callable[[pa.Table], Iterator[pa.Table]],
    output_schema: OutputSchema,
    min_bytes: int = 0,
) -> DataFrame:
    """Flat-map ``func`` over the non-empty Arrow batches of ``df``.

    Consecutive batches are coalesced into one table until it exceeds ``min_bytes``.
    """

    def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffered = []
        for batch in batches:
            buffered += [batch] if batch.num_rows else []
            if sum(b.nbytes for b in buffered) > min_bytes:
                yield pa.Table.from_batches(buffered)
                buffered = []
        if buffered:
            yield pa.Table.from_batches(buffered)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for input_table in coalesce_batches(batches):
            for output_table in func(input_table):
                yield from output_table.to_batches()

    return df.mapInArrow(process_partition, output_schema.schema)


def convert_column(
    df: DataFrame, column: str, convert: Callable[[pa.Array], pa.Array], output_ddl: str
) -> DataFrame:
    """Convert ``column`` in slices to the name and type in ``output_ddl``, preserving nulls."""
    schema = OutputSchema(
        df, [name for name in df.columns if name != column], output_ddl
    )
    (name,) = schema.added

    def convert_slice(table: pa.Table) -> pa.Table:
        values = as_array(table[column])
        if values.null_count == len(values):
            return schema.extend(table, {})
        if values.null_count:
            valid_mask = pc.is_valid(values).to_numpy(zero_copy_only=False)
            return schema.extend(
                table, {name: scatter(convert(values.drop_null()), valid_mask)}
            )
        return schema.extend(table, {name: convert(values)})

    return map_tables(
        df,
        lambda batch: map(convert_slice, iter_slices(batch, ROWS_PER_CONVERSION)),
        schema,
    )


def _group_equal_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices that group equal rows, and each group's start offset in them."""
    codes = np.stack(
        [
            as_array(column)
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            for column in table.columns
        ]
    )
    order = np.lexsort(codes)
    return order, np.flatnonzero(np.diff(codes[:, order], prepend=-1).any(axis=0))
