"""Read gzipped IDX image and label files.

The input is a table of *deliveries*: ``file_id``, ``copy_id``, ``folder_id``, ``file_name``,
``modified_at``, ``file_bytes`` and optionally the ``folder`` path. The *current* file for a folder
and file name is the latest delivery, even if it is invalid. A *pair* is a folder's current image
file and label file for one split.

Files are validated in the tasks that read them, so only validation results are shuffled and
stored. The content of valid files is then joined back on ``copy_id``, which distinguishes
duplicate rows of the same delivery.

gzip is not splittable, so each file is decompressed in chunks by a single task. The images are
then repartitioned across the cluster before any further processing.
"""

import gzip
import io
import math
import struct
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmill.constants import HEIGHT, TEST, TRAIN, WIDTH
from inkmill.functions.arrow import OutputSchema, matrix_to_binary_array, map_tables
from inkmill.functions.splits import resolve_split
from inkmill.operators.lookup import join_lookup
from inkmill.sources.workspace import Workspace

OK = "ok"
ITEMS_PER_CHUNK = 4096
BYTES_PER_READ = 4 << 20


@dataclass(frozen=True)
class FileKind:
    """Image or label file layout: a big-endian header (magic, count, shape), then uint8 data."""

    item: str
    magic: int
    shape: tuple[int, ...]
    names: dict[str, str]

    @property
    def header_bytes(self) -> int:
        """The header size in bytes."""
        return 4 * (2 + len(self.shape))

    @property
    def item_bytes(self) -> int:
        """The size of one image or label in bytes."""
        return math.prod(self.shape)

    def header(self, n_items: int) -> bytes:
        """Build the header for a file with ``n_items`` items."""
        return struct.pack(f">{2 + len(self.shape)}i", self.magic, n_items, *self.shape)

    def name_of_split(self) -> Column:
        """Return a column expression that maps ``split`` to its file name."""
        return F.when(F.col("split") == TRAIN, self.names[TRAIN]).otherwise(
            self.names[TEST]
        )


# IDX magic numbers and the file names for each split.
IMAGES = FileKind(
    "image",
    2051,
    (HEIGHT, WIDTH),
    {
        TRAIN: "train-images-idx3-ubyte.gz",
        TEST: "t10k-images-idx3-ubyte.gz",
    },
)
LABELS = FileKind(
    "label",
    2049,
    (),
    {
        TRAIN: "train-labels-idx1-ubyte.gz",
        TEST: "t10k-labels-idx1-ubyte.gz",
    },
)
FILE_KINDS = (IMAGES, LABELS)
KIND_BY_FILE_NAME = {name: kind for kind in FILE_KINDS for name in kind.names.values()}


def audit_files(deliveries: DataFrame) -> DataFrame:
    """Return ``is_current``, ``status`` and ``n_items`` per delivery, including superseded ones."""
    keys = ["folder_id", "file_name"]
    latest = deliveries.groupBy(*keys).agg(
        F.expr("max(struct(modified_at, file_id)).file_id AS current_id")
    )
    statuses = _with_status(deliveries, ["file_id", *keys]).distinct()
    return join_lookup(statuses, latest, keys).selectExpr(
        "file_id", *keys, "file_id = current_id AS is_current", "status", "n_items"
    )


def current_files(
    deliveries: DataFrame, kinds: Sequence[FileKind] = FILE_KINDS
) -> DataFrame:
    """Return the latest delivery per folder and file name for ``kinds``, with its ``split``."""
    latest_expr = (
        "max_by(struct(file_id, modified_at, file_bytes), struct(modified_at, file_id))"
    )
    return (
        _filter_by_file_name(deliveries, kinds)
        .groupBy("folder_id", "split", "file_name")
        .agg(F.expr(f"{latest_expr} AS file"))
        .select("folder_id", "split", "file_name", "file.*")
    )


def validate_files(deliveries: DataFrame, kind: FileKind) -> DataFrame:
    """Return one row per current file of ``kind``, with its ``file_id`` and ``status``."""
    rename_map = {f"{kind.item}_{name}": name for name in ("file_id", "status")}
    return _get_current_statuses(deliveries, [kind]).withColumnsRenamed(rename_map)


def validate_pairs(deliveries: DataFrame, split: str | None = None) -> DataFrame:
    """Validate image and label file pairs, optionally filtered to ``split``.

    Returns one row per folder and split that has at least one of the two files. ``status`` is
    ``missing``, ``bad_file``, ``count_mismatch`` or ``ok``. ``image_status`` and ``image_hash``
    hold the image file's validation status and content hash; labels have equivalent columns.
    """
    status = (
        F.when(F.expr("image_file_id IS NULL OR label_file_id IS NULL"), "missing")
        .when(F.expr("n_images IS NULL OR n_labels IS NULL"), "bad_file")
        .when(F.expr("n_images != n_labels"), "count_mismatch")
        .otherwise(OK)
    )
    return _get_current_statuses(deliveries, FILE_KINDS, split).withColumn(
        "status", status
    )


def quarantine_invalid(validation_results: DataFrame, out: Workspace) -> DataFrame:
    """Write invalid files or pairs to the ``refused`` table and return the valid ones."""
    saved_results = out.write("verdicts", validation_results)
    out.save("refused", saved_results.filter(F.col("status") != OK))
    return saved_results.filter(F.col("status") == OK)


def scan(
    valid_files: DataFrame,
    deliveries: DataFrame,
    kinds: Sequence[FileKind] = FILE_KINDS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Decode valid files or pairs into one row per item.

    Rows include ``ordinal``, ``image`` and/or ``label``, and the passthrough columns in
    ``carried``. A pair's files are read in lockstep, matching labels to images without a join.
    """
    # Join the large image files last so that they are shuffled at most once.
    for kind in reversed(kinds):
        join_key = f"{kind.item}_copy_id"
        files = _filter_by_file_name(deliveries, [kind])
        contents = files.selectExpr(
            f"copy_id AS {join_key}", f"file_bytes AS {kind.item}_bytes"
        )
        valid_files = valid_files.join(contents, join_key)
    return _decode_files(
        valid_files,
        ["folder_id", "split", *carried],
        {f"{k.item}_bytes": k for k in kinds},
    )


def rebalance_samples(samples: DataFrame) -> DataFrame:
    """Repartition samples in small contiguous chunks to avoid skew from large files."""
    return samples.repartition("folder_id", "split", F.expr("ordinal div 256"))


def _filter_by_file_name(
    deliveries: DataFrame, kinds: Sequence[FileKind], split: str | None = None
) -> DataFrame:
    """Filter deliveries to the file names for ``kinds`` and ``split``, adding a split column."""
    splits = [TRAIN, TEST] if split is None else [resolve_split(split)]
    file_name = F.col("file_name")
    is_train = file_name.isin([kind.names[TRAIN] for kind in kinds])
    matched = deliveries.filter(
        file_name.isin([kind.names[s] for kind in kinds for s in splits])
    )
    return matched.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))


def _get_current_statuses(
    deliveries: DataFrame, kinds: Sequence[FileKind], split: str | None = None
) -> DataFrame:
    def get_latest_status(kind: FileKind) -> Column:
        fields = [
            F.col(name).alias(f"{kind.item}_{name}")
            for name in ("file_id", "copy_id", "hash", "status")
        ]
        status_struct = F.struct(*fields, F.col("n_items").alias(f"n_{kind.item}s"))
        matches_kind = F.col("file_name").isin(*kind.names.values())
        sort_key = F.when(matches_kind, F.struct("modified_at", "file_id", "copy_id"))
        return F.max_by(status_struct, sort_key).alias(kind.item)

    files = _filter_by_file_name(deliveries, kinds, split).withColumn(
        "hash", F.xxhash64("file_bytes")
    )
    keys = [name for name in ("folder_id", "folder", "split") if name in files.columns]
    statuses = _with_status(files, files.drop("file_bytes").columns)
    current_statuses = statuses.groupBy(*keys).agg(*map(get_latest_status, kinds))
    return current_statuses.select(*keys, *[f"{kind.item}.*" for kind in kinds])


def _with_status(files: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    output_schema = OutputSchema(
        files, passthrough_cols, "status STRING, n_items BIGINT"
    )

    def validate_batch(batch: pa.Table) -> Iterator[pa.Table]:
        status, n_items = zip(
            *[
                _validate_content(content.as_py(), KIND_BY_FILE_NAME.get(name.as_py()))
                for name, content in zip(batch["file_name"], batch["file_bytes"])
            ]
        )
        yield output_schema.extend(batch, {"status": status, "n_items": n_items})

    return map_tables(files, validate_batch, output_schema)


def _validate_content(
    content: bytes | None, kind: FileKind | None
) -> tuple[str, int | None]:
    """Return a file's validation status and item count. The count is ``None`` if it is invalid."""
    if kind is None:
        return "unknown_name", None
    if not content:
        return "unreadable", None
    try:
        with gzip.open(io.BytesIO(content)) as stream:
            header = stream.read(kind.header_bytes)
            body_bytes = sum(map(len, iter(lambda: stream.read(BYTES_PER_READ), b"")))
    except (OSError, EOFError, zlib.error):
        return "unreadable", None
    if len(header) < kind.header_bytes:
        return "bad_header", None
    magic, n_items, *shape = struct.unpack(f">{len(header) // 4}i", header)
    if magic != kind.magic:
        return "bad_header", None
    if tuple(shape) != kind.shape:
        return "bad_shape", None
    if body_bytes != n_items * kind.item_bytes:
        return "bad_length", None
    return OK, n_items


def _decode_files(
    files: DataFrame, passthrough_cols: list[str], kind_by_col: dict[str, FileKind]
) -> DataFrame:
    kinds = list(kind_by_col.values())
    fields = ", ".join(
        f"{kind.item} {'BINARY' if kind.shape else 'INT'}" for kind in kinds
    )
    output_schema = OutputSchema(files, passthrough_cols, f"ordinal BIGINT, {fields}")

    def decode_batch(batch: pa.Table) -> Iterator[pa.Table]:
        for row_index in range(batch.num_rows):
            row, start = batch.slice(row_index, 1), 0
            readers = [
                _iter_item_chunks(row[column][0].as_py(), kind)
                for column, kind in kind_by_col.items()
            ]
            for chunks in zip(*readers):
                end = start + len(chunks[0])
                items = {kind.item: chunk for kind, chunk in zip(kinds, chunks)}
                yield output_schema.summarize(
                    row, {"ordinal": np.arange(start, end), **items}
                )
                start = end

    return map_tables(
        files.select(*passthrough_cols, *kind_by_col), decode_batch, output_schema
    )


def _iter_item_chunks(content: bytes, kind: FileKind) -> Iterator[pa.Array]:
    """Yield the items of a valid file in chunks of at most ``ITEMS_PER_CHUNK``."""
    with gzip.open(io.BytesIO(content)) as stream:
        stream.read(kind.header_bytes)
        while chunk := stream.read(ITEMS_PER_CHUNK * kind.item_bytes):
            values = np.frombuffer(chunk, np.uint8)
            if kind.shape:
                yield matrix_to_binary_array(values.reshape(-1, kind.item_bytes))
            else:
                yield pa.array(values.astype(np.int32))
