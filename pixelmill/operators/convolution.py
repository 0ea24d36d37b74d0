"""Image patch extraction, filter bank convolution and pooled convolution features."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from pixelmill.functions.arrays import int_div
from pixelmill.functions.images import fits_window, is_well_formed
from pixelmill.layout import (
    PATCH_SIZE,
    PATCH_VARIANCE_OFFSET,
    POOLING_WINDOWS,
    RECTIFIER_THRESHOLD,
    STANDARD_SHAPE,
    ImageShape,
    Windows,
)
from pixelmill.operators.featurizers import (
    BLOCK_VALUES,
    RawVectors,
    nondeterministic_udf,
    image_planes,
    list_array,
    map_vectors,
)
from pixelmill.sources.tables import DOUBLE_IMAGE

# Number of filters applied per step, so their responses stay in the CPU cache until pooled.
FILTERS_PER_STEP = 100


@dataclass(frozen=True)
class Patches:
    """Extracts square patches with the given `stride` and no padding.

    Each patch v is normalized to (v - mean(v)) / sqrt(sample variance(v) + variance_offset) to
    remove local brightness and contrast. Set `variance_offset` to None to disable normalization.
    """

    size: int = PATCH_SIZE
    variance_offset: float | None = PATCH_VARIANCE_OFFSET
    stride: int = 1

    def grid(self, shape: ImageShape) -> tuple[int, int]:
        """Return the number of patch rows and columns for an image shape."""
        windows = Windows(self.size, self.stride)
        return len(windows.starts(shape.height)), len(windows.starts(shape.width))

    def of(self, planes: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Extract patches as columns, ordered by image, y and x, with values in pixel order."""
        views = sliding_window_view(planes, (self.size, self.size), axis=(2, 3))
        views = views[:, :, :: self.stride, :: self.stride].transpose(4, 5, 1, 0, 2, 3)
        patch_dim = self.size * self.size * planes.shape[1]
        patches = np.array(views, dtype, order="C").reshape(patch_dim, -1)
        if self.variance_offset is not None:
            patches -= patches.sum(axis=0) / patch_dim
            patches *= self._scales(np.einsum("ij,ij->j", patches, patches), patch_dim)
        return patches

    def raw(self, planes: np.ndarray) -> RawVectors:
        """Extract lazily normalized patches as rows. uint8 images keep their raw pixel values."""
        patch_dim = self.size * self.size * planes.shape[1]
        dtype = np.uint8 if planes.dtype == np.uint8 else np.float64
        pixels = np.stack(list(planes.swapaxes(0, 1)), axis=-1, dtype=dtype)
        views = sliding_window_view(pixels, (self.size, self.size), axis=(1, 2))
        views = views[:, :: self.stride, :: self.stride].transpose(0, 1, 2, 4, 5, 3)
        values = np.array(views, order="C").reshape(-1, patch_dim)
        if dtype == np.uint8:
            # Integer sums are exact, so the subtraction loses no precision.
            sums = self._sums(planes)
            sum_squares = self._sums(np.square(planes, dtype=np.uint16))
            squared_deviations = (patch_dim * sum_squares - sums**2) / patch_dim
        else:
            values -= (values @ np.ones(patch_dim) / patch_dim)[:, None]
            squared_deviations = sum_squares = np.einsum("nf,nf->n", values, values)
        return RawVectors(
            values, np.sqrt(sum_squares), self._scales(squared_deviations, patch_dim)
        )

    def _sums(self, planes: np.ndarray) -> np.ndarray:
        """Sum the values of each patch without materializing the patches."""
        row_mask, col_mask = (
            sliding_window_view(np.eye(length), self.size, axis=0)[:: self.stride].sum(
                axis=2
            )
            for length in planes.shape[2:]
        )
        return (row_mask @ planes.sum(axis=1, dtype=np.float64) @ col_mask.T).reshape(
            -1
        )

    def _scales(self, squared_deviations: np.ndarray, patch_dim: int) -> np.ndarray:
        std = np.sqrt(squared_deviations / max(1, patch_dim - 1) + self.variance_offset)
        return 1 / np.where(std > 0, std, 1)


@dataclass(frozen=True)
class PatchVectors:
    """Featurizer for model fitting that returns one vector per patch instead of per image."""

    patches: Patches = Patches()
    shape: ImageShape = STANDARD_SHAPE
    column: str = "image"
    block_rows: int = 4

    @property
    def width(self) -> int:
        return self.patches.size**2 * self.shape.channels

    def __call__(self, values: pa.Array) -> np.ndarray:
        return self.patches.of(
            image_planes(values, self.shape).astype(np.float64, order="C")
        ).T


@dataclass(frozen=True)
class RawPatchVectors(PatchVectors):
    """Lazily normalized `PatchVectors` for `cluster_totals`, which can work on raw values."""

    block_rows: int = 16

    def __call__(self, values: pa.Array) -> RawVectors | np.ndarray:
        if self.patches.variance_offset is None:
            return super().__call__(values)
        return self.patches.raw(image_planes(values, self.shape))


def patch_table(
    images_df: DataFrame,
    patches: Patches = Patches(),
    shape: ImageShape = STANDARD_SHAPE,
    transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Explode images into one row per patch, with top-left corner `y`, `x` and `patch` values.

    `transform` maps a patch matrix to a matrix of the same shape, e.g. to apply whitening.
    """
    featurizer = PatchVectors(patches, shape)
    _, grid_width = patches.grid(shape)

    def group_by_image(vectors: np.ndarray, block: pa.RecordBatch) -> pa.Array:
        return list_array(transform(vectors).reshape(len(block), -1, featurizer.width))

    patches_col = map_vectors(featurizer, group_by_image, "array<array<double>>")
    exploded_df = images_df.select("*", posexplode(patches_col).alias("place", "patch"))
    y = (int_div(col("place"), grid_width) * patches.stride).alias("y")
    x = (col("place") % grid_width * patches.stride).alias("x")
    return exploded_df.select(*images_df.drop("image").columns, y, x, "patch")


@dataclass(frozen=True, eq=False)
class FilterBank:
    """Convolution filters, each with a row of `weights` in pixel order and an optional `bias`."""

    weights: np.ndarray
    patches: Patches = Patches()
    bias: np.ndarray | None = None

    def __post_init__(self):
        if self.weights.ndim != 2 or self.weights.shape[1] % self.patches.size**2:
            raise ValueError(
                f"filters of shape {self.weights.shape} do not fit {self.patches}"
            )

    @property
    def channels(self) -> int:
        """The required number of input channels."""
        return self.weights.shape[1] // self.patches.size**2

    def accepts(self, image: Column) -> Column:
        """Check that an image is well-formed, has matching channels and fits at least one patch."""
        shape_ok = (image["channels"] == self.channels) & fits_window(
            image, self.patches.size
        )
        return shape_ok & is_well_formed(image)

    def respond(
        self, patches: np.ndarray, filter_slice: slice = slice(None)
    ) -> np.ndarray:
        """Compute the response of each selected filter (rows) to each patch (columns)."""
        responses = (
            self.weights[filter_slice].astype(patches.dtype, copy=False) @ patches
        )
        if self.bias is not None:
            responses += self.bias[filter_slice, None]
        return responses


def response_maps(image: Column, bank: FilterBank) -> Column:
    """Apply a filter bank to an image column, producing one output channel per filter.

    Images may be any size but must satisfy `bank.accepts`. Null inputs return null.
    Filters are not flipped, so this is a cross-correlation.
    """

    def convolve(images: pa.StructArray) -> Iterator[dict | None]:
        for row in images:
            if not row.is_valid:
                yield None
                continue
            shape = ImageShape(
                row["height"].as_py(), row["width"].as_py(), bank.channels
            )
            pixels = (
                row["pixels"]
                .values.to_numpy()
                .reshape(1, shape.height, shape.width, -1)
            )
            values = bank.respond(
                bank.patches.of(pixels.transpose(0, 3, 1, 2))
            ).T.reshape(-1)
            height, width = bank.patches.grid(shape)
            yield dict(
                height=height, width=width, channels=len(bank.weights), pixels=values
            )

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dimensions = dict.fromkeys(("height", "width", "channels"), pa.int32())
        result_type = pa.struct({**dimensions, "pixels": pa.list_(pa.float64())})
        block_rows = max(1, 512 // len(bank.weights))
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                yield pa.array(
                    list(convolve(batch.slice(start, block_rows))), result_type
                )

    return nondeterministic_udf(evaluate, DOUBLE_IMAGE)(image)


@dataclass(frozen=True, eq=False)
class PooledResponses:
    """Featurizer that fuses convolution, rectification and sum pooling.

    Equivalent to chaining `response_maps`, `rectify`, `pool` and `flatten`, but the intermediate
    responses (100x the size of the image) never leave the task. Setting `dtype` to float32 trades
    precision for about twice the speed.
    """

    bank: FilterBank
    threshold: float = RECTIFIER_THRESHOLD
    windows: Windows = POOLING_WINDOWS
    shape: ImageShape = STANDARD_SHAPE
    column: str = "image"
    dtype: type = np.float64

    def __post_init__(self):
        if self.bank.channels != self.shape.channels or not self._corners():
            raise ValueError(
                f"the filters and {self.windows} do not fit into {self.shape}"
            )

    @property
    def width(self) -> int:
        return len(self._corners()) * 2 * len(self.bank.weights)

    @property
    def block_rows(self) -> int:
        return max(1, BLOCK_VALUES // (8 * self.width))

    @property
    def vector_bytes(self) -> int:
        """The size of one image's feature vector in bytes."""
        return self.width * np.dtype(self.dtype).itemsize

    def columns_of(self, filter_slice: slice) -> np.ndarray:
        """Return the feature indices that correspond to a slice of the filter bank."""
        return (
            np.arange(self.width)
            .reshape(-1, len(self.bank.weights))[:, filter_slice]
            .reshape(-1)
        )

    def _corners(self) -> list[tuple[int, int]]:
        height, width = self.bank.patches.grid(self.shape)
        return [
            (y, x)
            for y in self.windows.starts(height)
            for x in self.windows.starts(width)
        ]

    def _window_members(self) -> np.ndarray:
        """Build an indicator matrix mapping patches (rows) to pooling windows (columns)."""
        corners, size = self._corners(), self.windows.size
        masks = np.zeros(
            (len(corners), *self.bank.patches.grid(self.shape)), self.dtype
        )
        for mask, (y, x) in zip(masks, corners):
            mask[y : y + size, x : x + size] = 1
        return masks.reshape(len(corners), -1).T

    def __call__(self, values: pa.Array) -> np.ndarray:
        pool_mask = self._window_members()
        n_filters = len(self.bank.weights)
        planes = image_planes(values, self.shape).astype(self.dtype, order="C")
        sums = np.empty((len(values), 2, n_filters, pool_mask.shape[1]), self.dtype)
        # NumPy compares two arrays several times faster than an array and a scalar.
        upper = np.full(len(pool_mask), self.threshold, self.dtype)
        lower = -upper
        for image, (positive, negative) in zip(planes, sums):
            patches = self.bank.patches.of(image[None], self.dtype)
            for start in range(0, n_filters, FILTERS_PER_STEP):
                filter_slice = slice(start, start + FILTERS_PER_STEP)
                responses = self.bank.respond(patches, filter_slice)
                positive[filter_slice] = np.maximum(responses, upper) @ pool_mask
                negative[filter_slice] = -(
                    np.minimum(responses, lower, out=responses) @ pool_mask
                )
        # max(0, r - t) = max(r, t) - t, so subtract the threshold once per window, not per value.
        features = np.maximum(sums - self.threshold * self.windows.size**2, 0)
        return features.transpose(0, 3, 1, 2).reshape(len(values), self.width)
