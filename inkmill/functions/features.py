"""Supported encodings of the ``image`` column and their conversion to model features.

* ``ARRAY<DOUBLE>`` and MLlib vectors hold precomputed features.
* ``ARRAY<INT>`` and ``BINARY`` hold raw pixels. Their features are the default normalisation of
  the pixels modulo 256, applied lazily through a lookup table in the task that needs them.
* The struct produced by ``compact_images`` holds losslessly encoded features: raw ``pixels``,
  plain ``doubles``, or both, where each pixel is an index into a palette of doubles.

A one-byte pixel is an eighth of the size of its feature, so images are cached and shuffled in
the compact encodings.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegralType

from inkmill.constants import PIXEL_MEAN, PIXEL_STD
from inkmill.functions.arrays import (
    flatten_binary_array,
    lengths_to_offsets,
    to_binary_array,
)
from inkmill.functions.arrow import (
    ArrowColumn,
    as_array,
    matrix_to_binary_array,
    convert_column,
    matrix_to_list_array,
    scatter,
    to_matrix,
)

BYTE_TO_FEATURE = (np.arange(256) / 255.0 - PIXEL_MEAN) / PIXEL_STD


def feature_matrix(images: ArrowColumn) -> np.ndarray:
    """Decode an image column in any encoding to a float64 feature matrix, one row per image."""
    images = as_array(images)
    if not pa.types.is_struct(images.type):
        values = to_matrix(images)
        if values.dtype.kind == "f":
            return values.astype(np.float64, copy=False)
        return BYTE_TO_FEATURE[values.astype(np.uint8, copy=False)]
    is_compact = images.type.field(0).name == "pixels"
    return _unpack_features(images) if is_compact else _unpack_vectors(images)


def denormalize_matrix(
    features: np.ndarray, mean: float = PIXEL_MEAN, std: float = PIXEL_STD
) -> np.ndarray:
    """Apply the NumPy equivalent of ``images.denormalize`` to a matrix."""
    return (features * std + mean) * 255.0


def restore_pixel_matrix(images: ArrowColumn) -> np.ndarray:
    """Denormalise an image column to integer pixels, truncating like ``images.restore``."""
    return denormalize_matrix(feature_matrix(images)).astype(np.int32)


def compact_images(df: DataFrame, column: str = "image") -> DataFrame:
    """Convert an image column to its smallest lossless encoding. Raw pixels become ``BINARY``."""
    dtype = df.schema[column].dataType
    if not isinstance(dtype, ArrayType | VectorUDT):
        return df
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, IntegralType):
        return convert_column(df, column, _pack_pixels, f"{column} BINARY")
    return transform_and_compact(df, feature_matrix, column)


def transform_and_compact(
    df: DataFrame, func: Callable[[pa.Array], np.ndarray], column: str = "image"
) -> DataFrame:
    """Replace images with the feature rows returned by ``func``, in the compact encoding."""
    output_ddl = f"{column} STRUCT<pixels: BINARY, doubles: BINARY>"
    return convert_column(
        df, column, lambda images: _pack_features(func(images)), output_ddl
    )


def with_pixel_arrays(df: DataFrame) -> DataFrame:
    """Replace a ``BINARY`` image column with ``pixels``, an array of integers from 0 to 255."""
    return convert_column(df, "image", _unpack_pixels, "pixels ARRAY<INT>")


def with_restored_pixels(df: DataFrame) -> DataFrame:
    """Replace an image column in any encoding with denormalised integer ``pixels``."""
    return convert_column(
        df,
        "image",
        lambda images: matrix_to_list_array(restore_pixel_matrix(images)),
        "pixels ARRAY<INT>",
    )


def with_pixel_bytes(df: DataFrame) -> DataFrame:
    """Quantise images in any encoding to the nearest bytes under the default normalisation."""
    return convert_column(
        df,
        "image",
        lambda images: matrix_to_binary_array(
            _quantize_to_bytes(feature_matrix(images))
        ),
        "image BINARY",
    )


def with_feature_arrays(df: DataFrame) -> DataFrame:
    """Convert an image column in any encoding to feature arrays."""
    return convert_column(
        df,
        "image",
        lambda images: matrix_to_list_array(feature_matrix(images)),
        "image ARRAY<DOUBLE>",
    )


def with_feature_vectors(df: DataFrame) -> DataFrame:
    """Convert an image column in any encoding to dense MLlib vectors."""
    return with_feature_arrays(df).withColumn("image", array_to_vector("image"))


def _quantize_to_bytes(features: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(denormalize_matrix(features)), 0, 255).astype(np.uint8)


def _pack_pixels(images: pa.Array) -> pa.Array:
    return matrix_to_binary_array(to_matrix(images).astype(np.uint8))


def _unpack_pixels(images: pa.Array) -> pa.Array:
    return matrix_to_list_array(to_matrix(images).astype(np.int32))


def _pack_features(features: np.ndarray) -> pa.Array:
    """Encode rows as bytes if lossless, with a palette if low-cardinality, or else as doubles."""
    pixels = _quantize_to_bytes(features)
    is_lossy = (BYTE_TO_FEATURE[pixels] != features).any(axis=1)
    has_pixels = ~is_lossy
    has_pixels[is_lossy], pixels[is_lossy], doubles = _encode_palettes(
        features[is_lossy]
    )
    return pa.StructArray.from_arrays(
        [
            scatter(matrix_to_binary_array(pixels[has_pixels]), has_pixels),
            scatter(doubles, is_lossy),
        ],
        ["pixels", "doubles"],
    )


def _encode_palettes(features: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return a mask of palette-encoded rows, their codes, and each row's palette or raw values."""
    bits = np.ascontiguousarray(features).view(np.int64)
    sorted_bits = np.sort(bits, axis=1)
    keep_mask = np.ones(bits.shape, bool)
    keep_mask[:, 1:] = sorted_bits[:, 1:] != sorted_bits[:, :-1]
    use_palette = keep_mask.sum(axis=1) <= min(256, bits.shape[1] // 2)
    codes = np.zeros(bits.shape, np.uint8)
    for row in np.flatnonzero(use_palette):
        codes[row] = sorted_bits[row, keep_mask[row]].searchsorted(bits[row])
    sorted_bits[~use_palette], keep_mask[~use_palette] = bits[~use_palette], True
    return (
        use_palette,
        codes,
        to_binary_array(sorted_bits[keep_mask], keep_mask.sum(axis=1)),
    )


def _unpack_features(images: pa.StructArray) -> np.ndarray:
    pixels, doubles = images.flatten()
    if doubles.null_count == len(images):
        return feature_matrix(pixels)
    if not pixels.null_count:
        palette_bytes, lengths = flatten_binary_array(doubles.fill_null(b""))
        lookup = np.concatenate([BYTE_TO_FEATURE, palette_bytes.view(np.float64)])
        offsets = np.where(
            lengths > 0, len(BYTE_TO_FEATURE) + lengths_to_offsets(lengths)[:-1] // 8, 0
        )
        return lookup.take(to_matrix(pixels) + offsets[:, None])
    is_plain = pixels.is_null().to_numpy(zero_copy_only=False)
    plain_features = to_matrix(doubles.filter(is_plain)).view(np.float64)
    features = np.empty((len(images), plain_features.shape[1]))
    features[is_plain] = plain_features
    if not is_plain.all():
        features[~is_plain] = _unpack_features(images.filter(~is_plain))
    return features


def _unpack_vectors(images: pa.StructArray) -> np.ndarray:
    """Decode MLlib vectors from Arrow structs. Only sparse vectors have a size and indices."""
    _, sizes, indices, values = images.flatten()
    if sizes.null_count == len(images):
        return to_matrix(values)
    features = np.zeros((len(images), sizes.drop_null()[0].as_py()))
    for row, row_indices, row_values in zip(features, indices, values):
        row[row_indices.values.to_numpy() if row_indices.is_valid else ...] = (
            row_values.values.to_numpy()
        )
    return features
