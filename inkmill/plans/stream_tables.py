"""Jobs that incrementally update tables from streams of lines, log entries and file deliveries.

Each job processes the available input and returns its table. Rerunning it with the same
``output_dir`` processes only the files added since the last run. With ``live``, the query runs
continuously and the call blocks until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from inkmill.constants import BATCH_SECONDS
from inkmill.sources.message_files import stream_lines
from inkmill.sources.tables import read_table, stream_table
from inkmill.sources.workspace import Workspace
from inkmill.streaming import ingest, monitoring, storage, traffic
from inkmill.streaming.batches import IntakeConfig


def stream_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    live: bool = False
) -> DataFrame:
    """Decode and normalize the message stream into a deduplicated training table."""
    out = Workspace.for_job(spark, "stream_training_table", output_dir)
    lines = stream_lines(spark, data_dir)
    intake = IntakeConfig(split=None, live=live)
    storage.append_training_table(lines, out, intake).awaitTermination()
    return storage.read_training_table(out)


def stream_archive_to_idx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shard_size: int = 1000,
    live: bool = False
) -> DataFrame:
    """Archive the message stream as compact IDX ``shards`` that can be replayed later."""
    out = Workspace.for_job(spark, "stream_archive_to_idx", output_dir)
    storage.archive(
        stream_lines(spark, data_dir), out, shard_size, live
    ).awaitTermination()
    return storage.read_archive_manifest(out)


def stream_batch_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_seconds: float = BATCH_SECONDS,
    live: bool = False
) -> DataFrame:
    """Count lines and samples per batch and split, including empty batches."""
    out = Workspace.for_job(spark, "stream_batch_counts", output_dir)
    lines = stream_lines(spark, data_dir)
    traffic.count_batches(lines, out, batch_seconds, live).awaitTermination()
    return traffic.read_batch_counts(out)


def stream_sender_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    live: bool = False
) -> DataFrame:
    """Maintain running totals of traffic volume and malformed lines per sender."""
    out = Workspace.for_job(spark, "stream_sender_totals", output_dir)
    traffic.count_senders(stream_lines(spark, data_dir), out, live).awaitTermination()
    return traffic.read_sender_totals(out)


def stream_confusion_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    live: bool = False
) -> DataFrame:
    """Maintain confusion matrix counts per model type as predictions arrive."""
    out = Workspace.for_job(spark, "stream_confusion_counts", output_dir)
    predictions = stream_table(spark, data_dir, "prediction_log")
    monitoring.count_confusion(
        predictions, lambda: read_table(spark, data_dir, "trainer_runs"), out, live
    ).awaitTermination()
    return monitoring.read_confusion_counts(out)


def stream_latest_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    live: bool = False
) -> DataFrame:
    """Upsert the latest prediction per run and sample as later epochs rescore the samples."""
    out = Workspace.for_job(spark, "stream_latest_predictions", output_dir)
    predictions = stream_table(spark, data_dir, "prediction_log")
    monitoring.upsert_latest_predictions(predictions, out, live).awaitTermination()
    return monitoring.read_latest_predictions(out)


def stream_idx_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    live: bool = False
) -> DataFrame:
    """Maintain a sample table as image and label files arrive separately, late or repeatedly."""
    out = Workspace.for_job(spark, "stream_idx_ingest", output_dir)
    deliveries = stream_table(spark, data_dir, "idx_files")
    ingest.ingest_deliveries(deliveries, out, live).awaitTermination()
    return ingest.read_samples(out)
