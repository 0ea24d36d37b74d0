"""Approximate percentiles per group, from sketches that are merged before the shuffle."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
)

from pixelmill.layout import STANDARD_SHAPE, ImageShape
from pixelmill.operators.convolution import FilterBank, PatchVectors
from pixelmill.operators.featurizers import list_array, iter_vector_blocks
from pixelmill.runtime import get_max_summary_tasks

# Worst-case rank errors, as fractions of the group size.
SKETCH_RANK_ERROR = 0.001
DOWNSAMPLING_RANK_ERROR = 0.005
IMAGES_PER_RUN = 96


def group_percentiles(df: DataFrame, key: str, percents: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles, returning one row per key and `percent`.

    Each row has the count `n` and the percentile `value`, which always occurs in the group.
    """
    fractions = [percent / 100 for percent in percents]
    sketch = percentile_approx("value", fractions, round(1 / SKETCH_RANK_ERROR))
    aggregated = df.groupBy(key).agg(count("value").alias("n"), sketch.alias("value"))
    pairs = arrays_zip(lit(list(percents)).alias("percent"), "value")
    return aggregated.select(key, "n", inline(pairs)).select(
        key, "percent", "n", "value"
    )


def _max_downsampling_step(n_images: int, n_tasks: int, patches_per_image: int) -> int:
    """Return the largest step that stays within `DOWNSAMPLING_RANK_ERROR`.

    Each sorted run contributes up to half a step of rank error.
    """
    n_runs = min(n_images, n_images // IMAGES_PER_RUN + n_tasks)
    error_budget = 2 * DOWNSAMPLING_RANK_ERROR * n_images * patches_per_image
    divisors = (
        step
        for step in range(1, patches_per_image + 1)
        if patches_per_image % step == 0
    )
    return max((step for step in divisors if step * n_runs <= error_budget), default=1)


def compute_response_percentiles(
    images: DataFrame,
    bank: FilterBank,
    percents: Sequence[int],
    shape: ImageShape = STANDARD_SHAPE,
) -> DataFrame:
    """Compute percentiles of each filter's absolute response over all patches of all images.

    There are too many responses to add to a sketch individually. Tasks therefore sort them in runs
    and emit the middle of every `step` consecutive values, which has a known worst-case rank error.
    """
    n_tasks = get_max_summary_tasks(images.sparkSession)
    n_filters = len(bank.weights)
    grid_rows, grid_cols = bank.patches.grid(shape)
    step = _max_downsampling_step(images.count(), n_tasks, grid_rows * grid_cols)
    featurizer = PatchVectors(bank.patches, shape, block_rows=1)

    def downsample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_vector_blocks(batches, featurizer)
        magnitudes = np.empty((n_filters, IMAGES_PER_RUN, grid_rows * grid_cols))
        while True:
            n_buffered = 0
            for n_buffered, (patches, _) in enumerate(
                islice(blocks, IMAGES_PER_RUN), start=1
            ):
                np.abs(bank.respond(patches.T), out=magnitudes[:, n_buffered - 1])
            if not n_buffered:
                return
            run = magnitudes[:, :n_buffered].reshape(n_filters, -1)
            run.sort(axis=1)
            sample = list_array(run[:, step // 2 :: step].copy())
            yield pa.record_batch(
                dict(filter_no=np.arange(n_filters, dtype=np.int32), kept=sample)
            )

    inputs = images.select("image").coalesce(n_tasks)
    runs = inputs.mapInArrow(downsample, "filter_no int, kept array<double>")
    values = runs.select("filter_no", explode("kept").alias("value"))
    return group_percentiles(values, "filter_no", percents).withColumn(
        "n", col("n") * step
    )
