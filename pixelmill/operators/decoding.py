"""Convert between binary records and images with interleaved pixel arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from pixelmill.functions.images import image_struct
from pixelmill.layout import STANDARD_SHAPE, ImageShape
from pixelmill.operators.featurizers import (
    BLOCK_VALUES,
    image_planes,
    list_array,
    map_vectors,
)


@dataclass(frozen=True)
class InterleavedPixels:
    """Featurizer that flattens an image in row, column, channel (HWC) order."""

    shape: ImageShape = STANDARD_SHAPE
    column: str = "image"

    @property
    def width(self) -> int:
        return self.shape.size

    @property
    def block_rows(self) -> int:
        return max(1, BLOCK_VALUES // self.width)

    def __call__(self, values: pa.Array) -> np.ndarray:
        channels = list(image_planes(values, self.shape).swapaxes(0, 1))
        return np.stack(channels, axis=-1).reshape(len(values), self.width)


def decode_images(
    images_df: DataFrame, shape: ImageShape = STANDARD_SHAPE
) -> DataFrame:
    """Decode the packed `image` column to float pixels and add their sum as `pixel_sum`.

    Storing `pixel_sum` lets reports reconcile a table with its source files without reading pixels.
    """

    def decode(pixels: np.ndarray, _: pa.RecordBatch) -> pa.Array:
        fields = [
            list_array(pixels.astype(np.float32)),
            pixels.sum(axis=1, dtype=np.int64),
        ]
        return pa.StructArray.from_arrays(fields, ["pixels", "pixel_sum"])

    decoded = map_vectors(
        InterleavedPixels(shape), decode, "pixels array<float>, pixel_sum bigint"
    )
    dimensions = map(lit, (shape.height, shape.width, shape.channels))
    columns = {
        "image": image_struct(*dimensions, col("decoded.pixels")),
        "pixel_sum": col("decoded.pixel_sum"),
    }
    return images_df.withColumn("decoded", decoded).withColumns(columns).drop("decoded")


def encoded_record(shape: ImageShape = STANDARD_SHAPE) -> Column:
    """Encode a `label` byte and a well-formed `image` of the given shape as a binary record.

    To avoid rounding, returns null unless every pixel is an integer from 0 to 255.
    """

    def encode(pixels: np.ndarray, block: pa.RecordBatch) -> pa.Array:
        values = pixels.clip(0, 255).astype(np.uint8)
        planes = values.reshape(len(block), -1, shape.channels).swapaxes(1, 2)
        labels = block["label"].to_numpy().astype(np.uint8)
        records = np.column_stack([labels, planes.reshape(len(block), -1)])
        return pa.array(
            list(map(bytes, records)), pa.binary(), mask=(values != pixels).any(axis=1)
        )

    return map_vectors(InterleavedPixels(shape), encode, "binary", col("label"))
