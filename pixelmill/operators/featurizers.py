"""Featurizers that convert a column to feature vectors inside a Spark task.

Spark SQL has no matrix multiplication, so fitting and scoring pass Arrow batches to NumPy. Both
accept any featurizer, so wide vectors can stay in the Python worker instead of going to the JVM.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from pixelmill.functions.images import LUMINANCE_WEIGHTS
from pixelmill.layout import STANDARD_SHAPE, ImageShape

# Number of values a task holds per block of vectors, regardless of the Arrow batch size.
BLOCK_VALUES = 2**21


def center_rows(rows: np.ndarray) -> np.ndarray:
    """Subtract each row's mean, in double precision."""
    return rows - rows.mean(axis=1, dtype=np.float64, keepdims=True)


@dataclass(frozen=True, eq=False)
class RawVectors:
    """Lazily normalized vectors: each row of `values` represents (row - mean(row)) * scale.

    Products and sums of the normalized vectors can be computed directly from the raw values.
    `norms` holds the L2 norm of each row of `values`.
    """

    values: np.ndarray
    norms: np.ndarray
    scales: np.ndarray

    def normalized(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Materialize the normalized vectors for the selected rows."""
        return center_rows(self.values[rows]) * self.scales[rows, None]

    def totals(
        self, group_ids: np.ndarray, n_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and double-precision sum of the normalized vectors in each group."""
        counts = np.bincount(group_ids, minlength=n_groups)
        order = group_ids.argsort(kind="stable")
        values = self.values.take(order, axis=0)
        scales = self.scales[order]
        group_bounds = pairwise([0, *counts.cumsum().tolist()])
        sums = [scales[start:end].dot(values[start:end]) for start, end in group_bounds]
        return counts, center_rows(np.array(sums))


class Featurizer(Protocol):
    """Maps up to `block_rows` validated, non-null `column` values to vectors of length `width`."""

    column: str
    width: int
    block_rows: int

    def __call__(self, values: pa.Array) -> np.ndarray: ...


@dataclass(frozen=True)
class StoredVectors:
    """Featurizer that reads precomputed vectors from an array column."""

    width: int
    column: str = "features"
    dtype: type = np.float64
    block_rows: int = 1024

    def __call__(self, values: pa.Array) -> np.ndarray:
        vectors = values.flatten().to_numpy().reshape(len(values), self.width)
        return vectors.astype(self.dtype, copy=False)


@dataclass(frozen=True)
class GrayPixels:
    """Computes the unrounded luminance of an RGB or single-channel image in row-major order."""

    shape: ImageShape = STANDARD_SHAPE
    column: str = "image"

    @property
    def width(self) -> int:
        return self.shape.height * self.shape.width

    @property
    def block_rows(self) -> int:
        return max(1, BLOCK_VALUES // self.shape.size)

    def __call__(self, values: pa.Array) -> np.ndarray:
        weights = (1.0,) if self.shape.channels == 1 else LUMINANCE_WEIGHTS
        planes = image_planes(values, self.shape)
        return np.einsum("ncyx,c->nyx", planes, weights).reshape(
            len(values), self.width
        )


def image_planes(images: pa.StructArray, shape: ImageShape) -> np.ndarray:
    """Convert packed or array images of the same shape to an NCHW NumPy array."""
    count = len(images)
    if images.type.get_field_index("planes") < 0:
        pixels = images.field("pixels").flatten().to_numpy()
        interleaved = pixels.reshape(count, shape.height, shape.width, shape.channels)
        return interleaved.transpose(0, 3, 1, 2)
    planes = images.field("planes").cast(pa.binary(shape.size))
    buffer = np.frombuffer(planes.buffers()[1], np.uint8)[planes.offset * shape.size :]
    return buffer[: count * shape.size].reshape(
        count, shape.channels, shape.height, shape.width
    )


def list_array(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to Arrow, with one level of list nesting per axis after the first."""
    array = pa.array(values.reshape(-1))
    for length in reversed(values.shape[1:]):
        array = pa.ListArray.from_arrays(
            np.arange(0, len(array) + 1, length, np.int32), array
        )
    return array


def _blocks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def iter_vector_blocks(
    batches: Iterable[pa.RecordBatch], featurizer: Featurizer
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Split a partition into bounded-size blocks and yield (vectors, source rows) for each."""
    for block in _blocks(batches, featurizer.block_rows):
        yield featurizer(block[featurizer.column]), block


def nondeterministic_udf(
    func: Callable, result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that is evaluated once per row, regardless of how its result is used.

    Spark inlines a deterministic UDF and its input expressions into every filter on its result.
    Marking it nondeterministic prevents that pushdown, so filter the input before applying it.
    """
    return arrow_udf(func, result_type).asNondeterministic()


def map_vectors(
    featurizer: Featurizer,
    func: Callable[[np.ndarray, pa.RecordBatch], pa.Array],
    result_type: str,
    *extra_cols: Column,
) -> Column:
    """Apply `func` to the feature vectors and named `extra_cols`. Null inputs return null."""

    def evaluate(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _blocks(
            map(pa.RecordBatch.from_struct_array, inputs), featurizer.block_rows
        ):
            values = block[featurizer.column]
            if values.null_count == 0:
                yield func(featurizer(values), block)
                continue
            not_null = values.is_valid().to_numpy(zero_copy_only=False)
            non_null_rows = block.filter(not_null)
            results = func(featurizer(non_null_rows[featurizer.column]), non_null_rows)
            yield results.take(pa.array(not_null.cumsum() - 1, mask=~not_null))

    return nondeterministic_udf(evaluate, result_type)(
        struct(featurizer.column, *extra_cols)
    )


def feature_vectors(featurizer: Featurizer, dtype: type = np.float64) -> Column:
    """Return the feature vectors as a float64 or float32 array column for storage or caching."""
    result_type = "array<float>" if dtype == np.float32 else "array<double>"
    return map_vectors(
        featurizer,
        lambda vectors, _: list_array(vectors.astype(dtype, copy=False)),
        result_type,
    )
