"""Row-wise image transform pipelines for both batch and streaming DataFrames."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmill.constants import HEIGHT, PIXEL_MEAN, PIXEL_STD, WIDTH
from inkmill.functions import images
from inkmill.functions.arrow import convert_column, matrix_to_list_array, to_matrix
from inkmill.functions.features import (
    compact_images,
    transform_and_compact,
    with_pixel_arrays,
)

GRID_TYPE = "ARRAY<ARRAY<DOUBLE>>"


@dataclass(frozen=True)
class NumpyStep:
    """Transform step that wraps a matrix-to-matrix NumPy function, such as ``numpy.rot90``."""

    function: Callable[[np.ndarray], np.ndarray]

    def convert(self, grids: pa.Array) -> pa.Array:
        """Apply the function to an Arrow batch of grids with the same shape."""
        rows = to_matrix(grids.flatten())
        return matrix_to_list_array(
            self.on_stack(rows.reshape(len(grids), -1, rows.shape[1]))
        )

    def on_stack(self, batch: np.ndarray) -> np.ndarray:
        """Apply the function to each matrix in a NumPy batch."""
        return np.stack([self.function(grid) for grid in batch.copy()]).astype(
            np.float64
        )


# A step maps a grid of doubles (an array of rows) to another, in NumPy or as a column expression.
Step = NumpyStep | Callable[[Column], Column]


@dataclass(frozen=True)
class Normalize:
    """Transform step that computes ``(x / 255 - mean) / std``."""

    mean: float = PIXEL_MEAN
    std: float = PIXEL_STD

    def __call__(self, grid: Column) -> Column:
        return images.map_grid(
            grid, lambda value: images.normalize(value, self.mean, self.std)
        )

    def on_stack(self, batch: np.ndarray) -> np.ndarray:
        """Normalise a NumPy batch of matrices."""
        return (batch / 255.0 - self.mean) / self.std


def transpose(grid: Column) -> Column:
    """Swap the rows and columns of a grid."""
    return F.transform(
        F.get(grid, 0), lambda _, i: F.transform(grid, lambda row: row[i])
    )


def mirror(grid: Column) -> Column:
    """Flip a grid horizontally."""
    return F.transform(grid, F.reverse)


def binarize(grid: np.ndarray) -> np.ndarray:
    """Threshold values below 128 to 0 and the rest to 255. Use with ``NumpyStep``."""
    return np.where(grid < 128, 0, 255)


def smear(grid: np.ndarray) -> np.ndarray:
    """Average each value with its right neighbour (zero-padded). Use with ``NumpyStep``."""
    return (grid + np.pad(grid[:, 1:], ((0, 0), (0, 1)))) / 2


DEFAULT_TRANSFORMS: tuple[Step, ...] = (Normalize(),)


def apply_transforms(df: DataFrame, column: str, steps: Sequence[Step]) -> DataFrame:
    """Apply ``steps`` in order to a column of grids, producing grids of doubles."""
    df = df.withColumn(column, F.col(column).cast(GRID_TYPE))
    for step in steps:
        if isinstance(step, NumpyStep):
            df = convert_column(df, column, step.convert, f"{column} {GRID_TYPE}")
        else:
            df = df.withColumn(column, images.bind(F.col(column), step))
    return df


def preprocess_images(
    df: DataFrame, steps: Sequence[Step] = DEFAULT_TRANSFORMS
) -> DataFrame:
    """Convert a ``BINARY`` image column to model input by applying ``steps``."""
    if tuple(steps) == DEFAULT_TRANSFORMS:
        # Raw pixels get the default normalisation when they are decoded.
        return df
    if all(type(step) in (NumpyStep, Normalize) for step in steps):
        return transform_and_compact(df, partial(_apply_in_numpy, tuple(steps)))
    grids_df = with_pixel_arrays(df).withColumn(
        "image", images.reshape(F.col("pixels"))
    )
    transformed_df = apply_transforms(grids_df.drop("pixels"), "image", steps)
    return compact_images(transformed_df.withColumn("image", F.flatten("image")))


def _apply_in_numpy(
    steps: Sequence[NumpyStep | Normalize], pixels: pa.Array
) -> np.ndarray:
    """Apply all steps in one call to avoid serialising doubles between the JVM and Python."""
    batch = to_matrix(pixels).reshape(len(pixels), HEIGHT, WIDTH).astype(np.float64)
    for step in steps:
        batch = step.on_stack(batch)
    return batch.reshape(len(pixels), -1)
