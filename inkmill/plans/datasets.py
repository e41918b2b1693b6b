"""Jobs that prepare the labelled dataset: splits, batches, epochs and the training table."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmill.constants import TRAIN
from inkmill.functions.features import with_feature_vectors
from inkmill.functions.splits import resolve_split, normalize_split
from inkmill.operators.batching import assign_batches, full_batches
from inkmill.operators.numbering import number_rows
from inkmill.operators.screening import screened
from inkmill.plans import inputs
from inkmill.sources.tables import read_table
from inkmill.sources.workspace import Workspace


def split_select(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: str = "validation"
) -> DataFrame:
    """Write all samples partitioned by split, and read back only the requested partition.

    Any name other than ``train`` resolves to the test split.
    """
    out = Workspace.for_job(spark, "split_select", output_dir)
    samples = read_table(spark, data_dir, "digit_samples").select(
        "sample_id", F.col("split").alias("given_split"), "pixels", "label"
    )
    stored = out.write(
        "samples",
        samples.withColumn("split", normalize_split("given_split")),
        ["split"],
    )
    return stored.filter(F.col("split") == resolve_split(split)).drop("split")


def fixed_size_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = 32
) -> DataFrame:
    """Batch each split in ascending ID order, and flag rows in a final partial batch as unsent."""
    sample_ids = inputs.digit_samples(spark, data_dir).select("sample_id", "split")
    batches = assign_batches(
        number_rows(sample_ids, ["split"], ["sample_id"]), batch_size
    )
    return batches.select("sample_id", "split", "ordinal", "batch_no", "slot", "sent")


def epoch_expand(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = 32,
    epochs: int = 3,
    split: str = TRAIN
) -> DataFrame:
    """Repeat a split's full batches for several epochs, in the same order each time."""
    samples = inputs.digit_samples(spark, data_dir, split).drop("image")
    batches = full_batches(
        number_rows(samples, ["split"], ["sample_id"]), batch_size, epochs
    )
    return batches.select("epoch", "batch_no", "slot", "sample_id", "label")


def training_frame(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: str = TRAIN
) -> DataFrame:
    """Write a split as labelled dense feature vectors for MLlib, and read it back."""
    out = Workspace.for_job(spark, "training_frame", output_dir)
    with screened(
        inputs.digit_samples(spark, data_dir, split).drop("split"), out
    ) as samples:
        vectors = with_feature_vectors(samples).select("sample_id", "image", "label")
        stored = out.write("training_frame", vectors)
    return stored.withColumn("image", vector_to_array("image"))
