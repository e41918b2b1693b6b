"""Write batches of samples as JSON Lines message files and read them back as a stream.

A line contains only its samples, so the file name encodes the sender and the message offset:
``<split>/<sender>_<first message number>.jsonl``. File names sort in send order. So do a sender's
modification times, which Spark's file source uses for ordering, if the storage lets us set them.
"""

import hashlib
import time
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmill.constants import TEST, TRAIN
from inkmill.functions.arrow import OutputSchema
from inkmill.operators.batching import full_batches, require_positive
from inkmill.sources import idx
from inkmill.sources.files import PlannedFiles, put_file
from inkmill.sources.messages import RECORD_KEYS
from inkmill.sources.tables import create_file_stream_reader, stream_table
from inkmill.sources.workspace import Workspace

# A sample is about 14 kB as JSON, so these give 15 MB files and lines of at most 240 MB.
SAMPLES_PER_FILE = 1024
MAX_BATCH_SIZE = 16_384

# Delay between consecutive messages from a sender.
PAUSE_SECONDS = 3

_RECORD_TEMPLATE = (
    '"%d": {' + ", ".join(f'"{key}": %d' for key in RECORD_KEYS) + "}"
).encode()
_FILE_NAME_PATTERN = r"([^/]*)/(-?[0-9]+)_([0-9]+)[.]jsonl$"


def write_messages(
    batches: DataFrame, folder: Workspace, batch_size: int, carried: Sequence[str] = ()
) -> PlannedFiles:
    """Build a write plan with one JSON line per full batch.

    ``batches`` must have ``split``, ``sender_id``, ``batch_no``, ``slot``, ``image`` (binary) and
    ``label``. The manifest has one row per line, with the ``carried`` columns of its first sample,
    its ``file``, and its length and SHA-256, both excluding the newline.
    """
    require_positive(batch_size=batch_size)
    if batch_size > MAX_BATCH_SIZE:
        raise ValueError(
            f"a message holds at most {MAX_BATCH_SIZE} samples, not {batch_size}"
        )
    passthrough_cols = ["split", "sender_id", "batch_no", *carried]
    lines_per_file = max(SAMPLES_PER_FILE // batch_size, 1)
    file_no = F.expr(f"batch_no div {lines_per_file}")
    file_path = F.format_string(
        "%s/%019d_%019d.jsonl", "split", "sender_id", file_no * lines_per_file
    )
    samples = batches.select(
        *passthrough_cols,
        file_no.alias("file_no"),
        file_path.alias("file"),
        "slot",
        "image",
        "label",
    )
    output_schema = OutputSchema(
        samples, [*passthrough_cols, "file"], "line_bytes BIGINT, line_sha256 STRING"
    )
    root, start_time = folder.root, int(time.time())

    def write_file(table: pa.Table) -> pa.Table:
        table = table.sort_by([("batch_no", "ascending"), ("slot", "ascending")])
        batch_offsets = np.arange(0, table.num_rows, batch_size)
        lines = [
            _encode_message(table.slice(offset, batch_size)) for offset in batch_offsets
        ]
        mtime = start_time + (table["file_no"][0].as_py() + 0.5) / 1000
        put_file(f"{root}/{table['file'][0].as_py()}", b"\n".join([*lines, b""]), mtime)
        return output_schema.extend(
            table.take(batch_offsets),
            {
                "line_bytes": [len(line) for line in lines],
                "line_sha256": [hashlib.sha256(line).hexdigest() for line in lines],
            },
        )

    manifest = samples.groupBy("file").applyInArrow(write_file, output_schema.schema)
    return PlannedFiles(folder, _FILE_NAME_PATTERN, samples.select("file"), manifest)


def replay_pairs(
    senders: DataFrame,
    deliveries: DataFrame,
    folder: Workspace,
    batch_size: int,
    epochs: int = 1,
) -> PlannedFiles:
    """Plan messages that replay each valid IDX pair's full batches under its ``sender_id``."""
    samples = idx.scan(senders, deliveries, carried=["sender_id", "n_images"])
    batches = full_batches(
        samples.withColumnRenamed("n_images", "n_items"), batch_size, epochs
    )
    return write_messages(batches, folder, batch_size, ["epoch"])


def stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``stream_messages`` table in ``data_dir``, falling back to JSON Lines files."""
    workspace = Workspace(spark, data_dir)
    if workspace.exists("stream_messages.parquet"):
        return stream_table(spark, data_dir, "stream_messages")
    if not workspace.exists(TRAIN) and not workspace.exists(TEST):
        raise ValueError(
            f"{data_dir} holds neither the table stream_messages nor files of lines"
        )
    return stream_line_files(spark, data_dir)


def stream_line_files(
    spark: SparkSession, folder: str, pause_seconds: float = PAUSE_SECONDS
) -> DataFrame:
    """Stream the output of ``write_messages`` with the columns of the ``stream_messages`` table.

    ``message_id`` is the line's sequence number within its sender. ``received_at`` is a synthetic
    arrival time that starts at the Unix epoch and advances by ``pause_seconds`` per line, so batch
    order does not depend on file arrival order.
    """

    def path_part_expr(group: int) -> str:
        return f"regexp_extract(_metadata.file_path, '{_FILE_NAME_PATTERN}', {group})"

    return (
        create_file_stream_reader(spark)
        .text(f"{folder}/*", pathGlobFilter="*.jsonl", wholetext=True)
        .selectExpr(
            f"{path_part_expr(1)} AS split",
            f"bigint({path_part_expr(2)}) AS sender_id",
            f"bigint({path_part_expr(3)}) AS first_id",
            r"posexplode(split(value, '\n')) AS (line_no, payload)",
        )
        .filter("payload != ''")
        .selectExpr(
            "first_id + line_no AS message_id",
            "sender_id",
            "split",
            f"timestamp_micros((first_id + line_no) * {int(pause_seconds * 1e6)}) AS received_at",
            "payload",
        )
    )


def _encode_message(batch: pa.Table) -> bytes:
    samples = zip(batch["image"].to_pylist(), batch["label"].to_pylist())
    records = (
        _RECORD_TEMPLATE % (slot, *image, label)
        for slot, (image, label) in enumerate(samples)
    )
    return b"{" + b", ".join(records) + b"}"
