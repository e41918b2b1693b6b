"""Native Spark column expressions for flat images (arrays) and grids (arrays of rows)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkmill.constants import HEIGHT, N_PIXELS, PIXEL_MEAN, PIXEL_STD, WIDTH

# Conversion to a byte is undefined for numbers of this magnitude or greater.
CAST_LIMIT = 2**31


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def map_grid(grid: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` element-wise to a grid of any shape, preserving null rows."""
    return F.transform(grid, lambda row: F.transform(row, lambda value: func(value)))


def flatten_grid(grid: Column) -> Column:
    """Flatten a grid of any shape, skipping null rows."""
    return F.flatten(F.array_compact(grid))


def wrap_byte(value: Column) -> Column:
    """Wrap an integer modulo 256, so that -1 becomes 255."""
    return value.bitwiseAND(255)


def is_castable(number: Column) -> Column:
    """Check that a number can be converted to a byte: not null, not NaN and not too large."""
    return F.coalesce(F.abs(number) < float(CAST_LIMIT), F.lit(False))


def to_byte(number: Column) -> Column:
    """Truncate a number toward zero and wrap it modulo 256; return null if it is not castable."""
    return F.when(is_castable(number), wrap_byte(number.try_cast("int")))


def normalize(
    pixel: Column, mean: float = PIXEL_MEAN, std: float = PIXEL_STD
) -> Column:
    """Scale a pixel to [0, 1] and standardise it with the given constants."""
    return (pixel / 255.0 - mean) / std


def denormalize(
    feature: Column, mean: float = PIXEL_MEAN, std: float = PIXEL_STD
) -> Column:
    """Invert ``normalize``. Rounding error may leave the double just below the original pixel."""
    return (feature * std + mean) * 255.0


def restore(
    image: Column,
    mean: float = PIXEL_MEAN,
    std: float = PIXEL_STD,
    nearest: bool = False,
) -> Column:
    """Convert a normalised image back to integer pixels.

    Values are truncated, which leaves fifteen of the 256 pixel values one too low. With
    ``nearest`` they are rounded instead, and every pixel round-trips exactly.
    """

    def restore_pixel(feature: Column) -> Column:
        value = denormalize(feature, mean, std)
        return (F.floor(value + 0.5) if nearest else value).cast("int")

    return F.transform(image, restore_pixel)


def has_length(values: Column, length: int = N_PIXELS) -> Column:
    """Check that an array has exactly ``length`` elements; false for null."""
    return F.array_size(values).eqNullSafe(length)


def has_shape(grid: Column, height: int = HEIGHT, width: int = WIDTH) -> Column:
    """Check that a grid has ``height`` non-null rows of ``width`` values; false for null."""
    return has_length(grid, height) & F.forall(grid, lambda row: has_length(row, width))


def reshape(values: Column, height: int = HEIGHT, width: int = WIDTH) -> Column:
    """Reshape a flat array to ``height`` x ``width``; return null on a length mismatch."""

    def to_grid(flat: Column) -> Column:
        starts = F.sequence(F.lit(1), F.lit(height * width), F.lit(width))
        rows = F.transform(starts, lambda start: F.slice(flat, start, width))
        return F.when(has_length(flat, height * width), rows)

    return bind(values, to_grid)


def flatten(grid: Column, height: int = HEIGHT, width: int = WIDTH) -> Column:
    """Flatten a ``height`` x ``width`` grid; return null on a shape mismatch."""
    return F.when(has_shape(grid, height, width), F.flatten(grid))


def pixel_defect(pixels: Column, length: int = N_PIXELS) -> Column:
    """Return the validation error code for an integer pixel array, or null if it is valid."""
    return (
        F.when(pixels.isNull(), "no_image")
        .when(~has_length(pixels, length), "wrong_length")
        .when(_contains_null(pixels, F.lit(-CAST_LIMIT)), "null_value")
    )


def feature_defect(image: Column, length: int = N_PIXELS) -> Column:
    """Return the validation error code for a normalised feature array, or null if it is valid."""
    infinity = F.lit(float("inf"))
    return (
        F.when(image.isNull(), "no_image")
        .when(~has_length(image, length), "wrong_length")
        .when(_contains_null(image, infinity), "null_value")
        # Spark orders NaN above infinity.
        .when(
            (F.array_max(image) >= infinity) | F.array_contains(image, -infinity),
            "not_finite",
        )
    )


def _contains_null(values: Column, sentinel: Column) -> Column:
    """Check an array for null elements without a lambda, which would disable code generation.

    With no match, ``array_contains`` returns null if and only if the array contains a null. Arrays
    that do contain ``sentinel``, which should be rare, are sorted instead to put nulls first.
    """
    found = F.array_contains(values, sentinel)
    return F.when(found, F.get(F.sort_array(values), 0).isNull()).otherwise(
        found.isNull()
    )
