"""Jobs that cast, reshape, normalize and transform images row by row."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmill.constants import HEIGHT, N_PIXELS, PIXEL_MEAN, PIXEL_STD, WIDTH
from inkmill.functions import images
from inkmill.functions.arrow import (
    OutputSchema,
    matrix_to_list_array,
    map_tables,
    split_by,
    to_matrix,
)
from inkmill.functions.features import denormalize_matrix
from inkmill.functions.transforms import (
    DEFAULT_TRANSFORMS,
    Normalize,
    Step,
    apply_transforms,
    mirror,
    transpose,
)
from inkmill.operators.screening import filter_valid_samples
from inkmill.plans import inputs
from inkmill.sources.tables import read_table

# Identity, standard preprocessing, and standard preprocessing after a 90-degree clockwise rotation.
TRANSFORM_CHAINS = {
    "identity": (),
    "standard": DEFAULT_TRANSFORMS,
    "custom": (transpose, mirror, Normalize()),
}


def uint8_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric grids to unsigned bytes, and count the changed and invalid values."""
    raw_values = images.flatten_grid(F.col("grid"))
    byte_values = images.flatten_grid(F.col("byte_grid"))
    # True for each changed value and null for each invalid one.
    change_flags = F.array_remove(
        F.zip_with(raw_values, byte_values, lambda value, byte: value != byte), False
    )
    return (
        read_table(spark, data_dir, "image_grids")
        .withColumn("byte_grid", images.map_grid(F.col("grid"), images.to_byte))
        .withColumn("marks", F.coalesce(change_flags, F.array()))
        .withColumn("n_changed", F.size(F.array_compact("marks")))
        .selectExpr(
            "grid_id", "byte_grid", "n_changed", "size(marks) - n_changed AS n_invalid"
        )
    )


def image_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten 28x28 grids in row-major order. Other shapes are flagged and produce null."""
    return read_table(spark, data_dir, "image_grids").select(
        "grid_id",
        images.has_shape(F.col("grid")).alias("shape_ok"),
        images.flatten(F.col("grid")).alias("pixels"),
        "label",
    )


def image_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape flat images into 28x28 grids. Other lengths are flagged and produce null."""
    return read_table(spark, data_dir, "digit_samples").select(
        "sample_id",
        F.array_size("pixels").alias("n_values"),
        images.has_length(F.col("pixels")).alias("shape_ok"),
        images.reshape(F.col("pixels")).alias("grid"),
    )


def normalize_pixels(
    spark: SparkSession,
    data_dir: str,
    *,
    mean: float = PIXEL_MEAN,
    std: float = PIXEL_STD,
) -> DataFrame:
    """Normalize each sample's pixels using ``mean`` and ``std``. Invalid images produce null."""
    pixels = F.col("pixels")
    features = F.transform(
        pixels, lambda pixel: images.normalize(images.wrap_byte(pixel), mean, std)
    )
    return read_table(spark, data_dir, "digit_samples").select(
        "sample_id",
        F.when(images.pixel_defect(pixels).isNull(), features).alias("features"),
        "label",
    )


def denormalize_pixels(
    spark: SparkSession,
    data_dir: str,
    *,
    mean: float = PIXEL_MEAN,
    std: float = PIXEL_STD,
) -> DataFrame:
    """Denormalize images to integer grids, counting pixels truncated below their rounded value."""
    samples = filter_valid_samples(
        inputs.training_rows(spark, data_dir), labelled=False
    ).select("row_id", "image")
    output_schema = OutputSchema(
        samples, ["row_id"], "grid ARRAY<ARRAY<INT>>, n_below_rounded INT"
    )

    # Spark interprets array lambdas per element, so Arrow is faster for this much arithmetic.
    def denormalize_batch(batch: pa.Table) -> Iterator[pa.Table]:
        values = denormalize_matrix(to_matrix(batch["image"]), mean, std)
        pixels = values.astype(np.int32)
        yield output_schema.extend(
            batch,
            {
                "grid": matrix_to_list_array(pixels.reshape(-1, HEIGHT, WIDTH)),
                "n_below_rounded": (values - pixels >= 0.5).sum(axis=1),
            },
        )

    return map_tables(samples, denormalize_batch, output_schema)


def transform_chain(
    spark: SparkSession,
    data_dir: str,
    *,
    chains: Mapping[str, Sequence[Step]] = TRANSFORM_CHAINS,
) -> DataFrame:
    """Cast each valid grid to bytes and return the flattened output of every transform chain."""
    grid = F.col("grid")
    is_valid = images.has_shape(grid) & F.forall(F.flatten(grid), images.is_castable)
    grids = read_table(spark, data_dir, "image_grids").filter(is_valid)
    grids = grids.withColumn("grid", images.map_grid(grid, images.to_byte))
    results = []
    for index, (name, steps) in enumerate(chains.items()):
        chain_column = f"chain_{index}"
        grids = apply_transforms(
            grids.withColumn(chain_column, grid), chain_column, steps
        )
        results.append(
            F.struct(
                F.lit(name).alias("chain_name"),
                F.flatten(chain_column).alias("features"),
            )
        )
    return grids.select("grid_id", F.inline_outer(F.array(*results)), "label")


def normalization_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each split's pixels, scaled to [0, 1].

    Both are derived from an exact histogram, so the result is independent of row order.
    """
    samples = filter_valid_samples(
        inputs.digit_samples(spark, data_dir), labelled=False
    ).select("split", "image")
    output_schema = OutputSchema(samples, ["split"], "pixel INT, n BIGINT")

    def compute_histograms(batch: pa.Table) -> Iterator[pa.Table]:
        for _, group in split_by(batch, ["split"]):
            counts = np.bincount(to_matrix(group["image"]).astype(np.uint8).ravel())
            yield output_schema.summarize(
                group, {"pixel": np.arange(len(counts)), "n": counts}
            )

    return (
        map_tables(samples, compute_histograms, output_schema)
        .withColumn("n", F.col("n").cast("decimal(20)"))
        .groupBy("split")
        .agg(
            F.expr(f"sum(n) div {N_PIXELS} AS n_images"),
            F.expr("double(sum(n * pixel)) / sum(n) AS mean"),
            F.expr("double(sum(n * (pixel * pixel))) / sum(n) AS mean_square"),
        )
        .selectExpr(
            "split",
            "n_images",
            "mean / 255 AS pixel_mean",
            "sqrt(greatest(mean_square - mean * mean, 0)) / 255 AS pixel_std",
        )
    )
