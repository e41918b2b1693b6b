"""Readers that return the standard tables with the schemas that operators and models expect."""

from pyspark.sql import DataFrame, SparkSession

from inkmill.functions.splits import in_split, normalize_split
from inkmill.sources.tables import read_table


def digit_samples(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read ``sample_id``, ``split`` (train or test), ``image`` (raw pixels) and ``label``."""
    samples = read_table(spark, data_dir, "digit_samples").withColumnRenamed(
        "pixels", "image"
    )
    return _filter_by_split(samples, split)


def training_rows(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read ``row_id``, ``batch_no``, ``split`` (train or test), ``image`` (features), ``label``."""
    return _filter_by_split(read_table(spark, data_dir, "training_rows"), split)


def read_log_entries(
    spark: SparkSession, data_dir: str, condition: str, *columns: str
) -> DataFrame:
    """Read ``entry_id`` and ``columns`` from log rows matching ``condition``, deduplicated."""
    prediction_log = read_table(spark, data_dir, "prediction_log")
    return prediction_log.filter(condition).select("entry_id", *columns).distinct()


def _filter_by_split(df: DataFrame, split: str | None) -> DataFrame:
    if split is not None:
        df = df.filter(in_split(split))
    return df.withColumn("split", normalize_split())
