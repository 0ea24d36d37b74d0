"""Expressions over image structs: `height`, `width`, `channels` and interleaved `pixels`.

The transforms expect a well-formed image or null, and propagate nulls, so they can be chained
after a single `null_if_malformed` check.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from pixelmill.functions.arrays import all_finite, array_sum, bind, int_div, tabulate
from pixelmill.layout import (
    POOLING_WINDOWS,
    RECTIFIER_THRESHOLD,
    STANDARD_SHAPE,
    ImageShape,
    Windows,
)

# ITU-R BT.601 luminance weights of red, green and blue.
LUMINANCE_WEIGHTS = (0.299, 0.587, 0.114)

ColumnFunction = Callable[[Column], Column]


def image_struct(
    height: Column, width: Column, channels: Column, pixels: Column
) -> Column:
    """Build an image struct from its fields."""
    return struct(
        height.alias("height"),
        width.alias("width"),
        channels.alias("channels"),
        pixels.alias("pixels"),
    )


def _parts(image: Column) -> tuple[Column, Column, Column, Column]:
    return image["height"], image["width"], image["channels"], image["pixels"]


def _validation_error(image: Column) -> Column:
    height, width, channels, pixels = _parts(image)
    # Multiply as doubles to avoid overflow; the product is exact for any possible array length.
    declared_size = height.cast("double") * width * channels
    return (
        when(declared_size.isNull() | pixels.isNull(), "missing")
        .when(least(height, width, channels) < 1, "bad_size")
        .when(F.size(pixels) != declared_size, "bad_length")
        .when(~all_finite(pixels), "bad_value")
    )


def declares_shape(image: Column, shape: ImageShape) -> Column:
    """Check whether the declared dimensions match `shape`, without validating the pixels."""
    return (
        (image["height"] == shape.height)
        & (image["width"] == shape.width)
        & (image["channels"] == shape.channels)
    )


def image_status(image: Column, shape: ImageShape = STANDARD_SHAPE) -> Column:
    """Return the first matching status: 'missing', 'bad_size', 'bad_length', 'bad_value',
    'other_shape' or 'ok'."""
    shape_status = when(declares_shape(image, shape), "ok").otherwise("other_shape")
    return coalesce(_validation_error(image), shape_status)


def is_well_formed(image: Column) -> Column:
    """Check for positive dimensions, a matching pixel array length and finite pixel values."""
    return _validation_error(image).isNull()


def null_if_malformed(image: Column) -> Column:
    """Return the image if it is well-formed, otherwise null."""
    return when(is_well_formed(image), image)


def has_shape(image: Column, shape: ImageShape = STANDARD_SHAPE) -> Column:
    """Check whether the image is well-formed and has the given shape. Never returns null."""
    pixels = image["pixels"]
    has_valid_pixels = (F.size(pixels) == shape.size) & all_finite(pixels)
    return (declares_shape(image, shape) & has_valid_pixels).eqNullSafe(True)


def fits_window(image: Column, size: int) -> Column:
    """Check whether at least one square window of this size fits in the image."""
    return (image["height"] >= size) & (image["width"] >= size)


def flatten(image: Column) -> Column:
    """Return the pixels as a feature vector in row, column, channel (HWC) order."""
    return image["pixels"].cast("array<double>")


def _bind_image_arg(transform: Callable[..., Column]) -> Callable[..., Column]:
    """Bind the image argument so chained transforms do not duplicate upstream expressions."""

    @wraps(transform)
    def wrapper(image: Column, *args, **kwargs) -> Column:
        return bind(lambda bound_image: transform(bound_image, *args, **kwargs), image)

    return wrapper


@_bind_image_arg
def to_gray(image: Column) -> Column:
    """Convert RGB to unrounded luminance. Grayscale passes through; other images return null."""
    height, width, channels, pixels = _parts(image)
    red, green, blue = LUMINANCE_WEIGHTS

    def compute_luminance(rgb: Column) -> Column:
        starts = sequence(lit(0), F.size(rgb) - 1, lit(3))
        return F.transform(
            starts, lambda i: red * rgb[i] + green * rgb[i + 1] + blue * rgb[i + 2]
        )

    gray = when(channels == 3, bind(compute_luminance, pixels)).otherwise(
        flatten(image)
    )
    return when(channels.isin(1, 3), image_struct(height, width, lit(1), gray))


@_bind_image_arg
def rectify(
    image: Column, threshold: float = RECTIFIER_THRESHOLD, floor: float = 0.0
) -> Column:
    """Apply a two-sided rectifier, doubling the number of channels.

    The first half of the channels is max(floor, v - threshold), and the second half is
    max(floor, -v - threshold).
    """
    height, width, channels, _ = _parts(image)

    def rectify_pixels(values: Column, depth: Column) -> Column:
        def compute_output(i: Column) -> Column:
            # Each pixel starts at twice its input offset and has `depth` values for each sign.
            doubled_index = i + i % depth
            positive = values[shiftright(doubled_index, 1)]
            negative = -values[shiftright(doubled_index - depth, 1)]
            signed = when(i % (2 * depth) < depth, positive).otherwise(negative)
            return greatest(signed - threshold, lit(floor))

        return tabulate(2 * F.size(values), compute_output)

    rectified = bind(rectify_pixels, flatten(image), channels)
    return when(image.isNotNull(), image_struct(height, width, channels * 2, rectified))


@_bind_image_arg
def pool(
    image: Column,
    windows: Windows = POOLING_WINDOWS,
    per_value: ColumnFunction | None = None,
    reducer: ColumnFunction | None = None,
) -> Column:
    """Pool each window to one value per channel. Return null if no window fits.

    `per_value` maps each value first and defaults to the identity. `reducer` receives a window's
    values as a row-major array and defaults to their sum.
    """
    size, stride = windows.size, windows.stride
    per_value = per_value or (lambda value: value)
    reducer = reducer or array_sum
    height, width, channels, _ = _parts(image)
    out_height, out_width = (
        int_div(length - size, stride) + 1 for length in (height, width)
    )

    def get_window_start(i: Column) -> Column:
        window_idx = int_div(i, channels)
        position = int_div(window_idx, out_width) * width + window_idx % out_width
        return position * stride * channels + i % channels

    def get_offset(i: Column) -> Column:
        return (int_div(i, size) * width + i % size) * channels

    def reduce_windows(values: Column, offsets: Column) -> Column:
        def extract_window(start: Column) -> Column:
            return F.transform(
                offsets, lambda offset: per_value(values[start + offset])
            )

        starts = tabulate(out_height * out_width * channels, get_window_start)
        return F.transform(
            starts, lambda start: reducer(extract_window(start)).cast("double")
        )

    pooled = bind(
        reduce_windows, flatten(image), tabulate(lit(size * size), get_offset)
    )
    return when(
        fits_window(image, size), image_struct(out_height, out_width, channels, pooled)
    )
