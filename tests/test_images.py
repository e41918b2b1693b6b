"""Tests for pixel expressions, image column encodings and transform chains."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from inkmill.functions import features, images, transforms
from inkmill.functions.transforms import (
    Normalize,
    NumpyStep,
    apply_transforms,
    mirror,
    transpose,
)
from inkmill.plans.images import transform_chain
from inkmill.sources.tables import FILES_PER_TRIGGER_SETTING, stream_table
from tests.odd_tables import normalize_pixels
from tests.support import assert_rows, collect_rows


def test_restore_is_lossy_with_truncation_and_exact_with_rounding(spark):
    image = F.transform(
        F.sequence(F.lit(0), F.lit(255)), lambda pixel: images.normalize(pixel)
    )

    normalized, truncated, rounded = (
        spark.range(1)
        .select(image, images.restore(image), images.restore(image, nearest=True))
        .first()
    )

    assert [normalized[0], normalized[255]] == pytest.approx(
        [-0.424212917883804, 2.82148653034729]
    )
    assert normalized == features.BYTE_TO_FEATURE.tolist()
    assert [pixel for pixel in range(256) if truncated[pixel] != pixel] == [
        12,
        84,
        90,
        117,
        126,
        131,
        143,
        152,
        193,
        196,
        201,
        219,
        222,
        227,
        248,
    ]
    assert rounded == list(range(256))


def test_compact_images_is_lossless(spark):
    input_images = [normalize_pixels([0, 12, 255]).tolist(), [0.5, -9.0, 1e300], None]
    df = spark.createDataFrame(
        list(enumerate(input_images)), "id INT, image ARRAY<DOUBLE>"
    ).coalesce(1)

    compact_df = features.compact_images(df)

    assert [row.image.pixels for row in compact_df.take(2)] == [
        bytes([0, 12, 255]),
        None,
    ]
    assert [
        row.image for row in features.with_feature_arrays(compact_df).collect()
    ] == input_images


def test_low_cardinality_images_use_one_byte_per_pixel_at_any_scale(spark):
    input_images = [
        [-1.0, 0.0, 1.0, -1.0] * 196,
        np.linspace(1, 0, 784).tolist(),
        None,
        normalize_pixels([7] * 784).tolist(),
        [0.5] * 784,
    ]
    df = spark.createDataFrame(
        list(enumerate(input_images)), "id INT, image ARRAY<DOUBLE>"
    ).coalesce(1)

    compact_df = features.compact_images(df)

    assert list(map(len, compact_df.first().image)) == [784, 3 * 8]
    assert [
        row.image for row in features.with_feature_arrays(compact_df).collect()
    ] == input_images


def test_dense_and_sparse_vectors_convert_to_arrays(spark):
    vectors = [
        (Vectors.sparse(3, {2: 1.5}),),
        (Vectors.dense(1, 2, 3),),
        (Vectors.sparse(3, {}),),
    ]
    df = spark.createDataFrame(vectors, ["image"]).coalesce(1)

    actual = [row.image for row in features.with_feature_arrays(df).collect()]

    assert actual == [[0, 0, 1.5], [1, 2, 3], [0, 0, 0]]


@pytest.mark.parametrize(
    "steps, expected",
    [
        ([], lambda grid: grid),
        ([transpose, mirror], lambda grid: np.rot90(grid, -1)),
        ([mirror, transpose], np.rot90),
        (
            [mirror, NumpyStep(np.transpose), Normalize(0.5, 2)],
            lambda g: (np.rot90(g) / 255 - 0.5) / 2,
        ),
    ],
)
def test_transforms_are_applied_in_order(spark, steps, expected):
    grid = [[1, 2, 3], [4, 5, 6]]
    df = spark.createDataFrame([(1, grid), (2, None)], "id INT, grid ARRAY<ARRAY<INT>>")

    assert_rows(
        apply_transforms(df.coalesce(1), "grid", steps),
        [{"id": 1, "grid": expected(np.array(grid, float))}, {"id": 2, "grid": None}],
    )


def test_numpy_steps_match_builtin_transforms(spark, built):
    chain = [
        NumpyStep(np.transpose),
        NumpyStep(np.fliplr),
        NumpyStep(lambda grid: grid / 255),
    ]

    result_df = transform_chain(spark, built.path, chains={"turned": chain})

    builtin_chains = {"turned": [transpose, mirror, Normalize(0, 1)]}
    assert_rows(
        result_df,
        collect_rows(transform_chain(spark, built.path, chains=builtin_chains)),
    )


def test_numpy_chain_preprocesses_images_in_one_arrow_stage(spark):
    pixels = np.random.default_rng(0).integers(0, 256, (3, 784), np.uint8)
    rows = [*enumerate(map(bytes, pixels)), (3, None)]
    samples_df = spark.createDataFrame(rows, "id INT, image BINARY").coalesce(1)

    result_df = transforms.preprocess_images(
        samples_df, [NumpyStep(np.transpose), Normalize(0.5, 0.5)]
    )

    expected_df = transforms.preprocess_images(
        samples_df, [transpose, Normalize(0.5, 0.5)]
    )
    assert result_df.collect() == expected_df.collect()
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        == 1
    )


def test_apply_transforms_supports_streaming(spark, built, out, setting):
    setting(FILES_PER_TRIGGER_SETTING, "2")
    grids_df = stream_table(spark, built.path, "image_grids")
    mirrored_df = apply_transforms(grids_df, "grid", [mirror])

    writer = mirrored_df.writeStream.option(
        "checkpointLocation", out.path("checkpoint")
    )
    writer.trigger(availableNow=True).start(out.path("grids")).awaitTermination()

    assert_rows(
        out.read("grids"),
        [
            {
                "grid_id": row["grid_id"],
                "grid": row["grid"] and [r and r[::-1] for r in row["grid"]],
            }
            for row in built["image_grids"]
        ],
    )
