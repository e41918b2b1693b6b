"""Jobs that encode, decode and validate the trainer's JSON Lines messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmill.constants import TRAIN
from inkmill.functions.features import with_pixel_arrays
from inkmill.operators.batching import full_batches
from inkmill.operators.numbering import number_rows
from inkmill.operators.screening import screened
from inkmill.plans import inputs
from inkmill.sources import idx, messages
from inkmill.sources.idx_folders import read_deliveries
from inkmill.sources.message_files import replay_pairs, write_messages
from inkmill.sources.tables import read_table
from inkmill.sources.workspace import Workspace

# Deduplicate messages after decoding, when their records are small.
_RECORD_KEY_COLUMNS = ["message_id", "record_no"]


def message_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = 16
) -> DataFrame:
    """Serialize each split of ``digit_samples`` to JSON ``lines`` in ascending ID order."""
    out = Workspace.for_job(spark, "message_encode", output_dir)
    with screened(inputs.digit_samples(spark, data_dir), out) as samples:
        batches = full_batches(
            number_rows(samples, ["split"], ["sample_id"]), batch_size
        )
        lines = write_messages(
            batches.withColumn("sender_id", F.lit(0)),
            out.child("lines"),
            batch_size,
            ["sample_id"],
        )
        written = lines.write(out)
    return written.selectExpr(
        "split", "batch_no", "sample_id AS first_sample_id", "line_bytes", "line_sha256"
    )


def replay_idx_to_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = 16,
    split: str = TRAIN,
    epochs: int = 2
) -> DataFrame:
    """Replay each folder's IDX files for one split as the JSON ``lines`` a sender would produce.

    Each folder acts as a separate sender and repeats its full batches in every epoch.
    """
    out = Workspace.for_job(spark, "replay_idx_to_messages", output_dir)
    input_files = read_deliveries(spark, data_dir)
    valid_pairs = idx.quarantine_invalid(idx.validate_pairs(input_files, split), out)
    senders = valid_pairs.withColumn("sender_id", F.col("folder_id"))
    lines = replay_pairs(senders, input_files, out.child("lines"), batch_size, epochs)
    return lines.write(out).selectExpr(
        "sender_id AS folder_id",
        "epoch",
        "batch_no AS message_no",
        "line_bytes",
        "line_sha256",
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored messages into one row per valid record, with byte pixels and a label."""
    lines = read_table(spark, data_dir, "stream_messages").select(
        "message_id", "payload"
    )
    samples = messages.get_valid_samples(messages.decode_records(lines)).dropDuplicates(
        _RECORD_KEY_COLUMNS
    )
    return with_pixel_arrays(samples).select(*_RECORD_KEY_COLUMNS, "pixels", "label")


def message_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List messages and records that fail to decode; ``quarantine`` also stores their raw text."""
    out = Workspace.for_job(spark, "message_rejects", output_dir)
    rejected_records = messages.get_rejected_records(
        messages.decode_records(_read_message_lines(spark, data_dir))
    )
    quarantine = out.write(
        "quarantine", rejected_records.dropDuplicates(_RECORD_KEY_COLUMNS)
    )
    return quarantine.select(*_RECORD_KEY_COLUMNS, "sender_id", "reason")


def message_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that decode successfully but have reordered or renamed keys."""
    mismatches = messages.find_key_mismatches(_read_message_lines(spark, data_dir))
    return mismatches.select(
        *_RECORD_KEY_COLUMNS,
        "sender_id",
        "problem",
        "n_misplaced",
        "first_place",
        "found_key"
    ).distinct()


def _read_message_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "stream_messages")
    return lines.select("message_id", "sender_id", "payload")
