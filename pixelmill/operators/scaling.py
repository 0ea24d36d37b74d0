"""Center and scale features using training set statistics."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    sequence,
    transform,
    when,
)

from pixelmill.functions.arrays import double_array
from pixelmill.functions.vectors import dense_vector
from pixelmill.operators.metrics import group_by_grid, total
from pixelmill.runtime import build_key_grid

# A feature whose standard deviation is at most this is treated as constant and scaled to 0.
CONSTANT_STDDEV_TOLERANCE = 1e-12


def compute_feature_statistics(
    df: DataFrame, width: int, column: str = "features"
) -> DataFrame:
    """Compute count, mean, sample standard deviation and `is_constant` for each feature.

    Vectors must be valid. MLlib's `Summarizer` gives a constant feature exactly zero standard
    deviation regardless of magnitude. It fails on empty input, which grouping by a literal avoids.
    """
    summary = Summarizer.metrics("count", "mean", "std").summary(
        dense_vector(col(column))
    )
    aggregated = df.groupBy(lit(True)).agg(summary.alias("summary")).select("summary.*")
    feature_indices = sequence(lit(0), lit(width - 1)).alias("feature_no")
    stat_cols = [vector_to_array(name).alias(name) for name in ("mean", "std")]
    exploded = aggregated.select(
        "count", inline(arrays_zip(feature_indices, *stat_cols))
    )
    stats = group_by_grid(
        exploded, build_key_grid(df.sparkSession, feature_no=range(width))
    ).agg(
        total("count").alias("n"),
        F.max("mean").alias("mean"),
        F.max(when(col("count") > 1, col("std"))).alias("deviation"),
    )
    is_constant = coalesce("deviation", lit(0.0)) <= CONSTANT_STDDEV_TOLERANCE
    return stats.withColumn("is_constant", is_constant)


@dataclass(frozen=True, eq=False)
class Scaler:
    """Maps a vector x to (x - mean) * scale."""

    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def from_deviation(cls, mean: np.ndarray, stddev: np.ndarray) -> "Scaler":
        """Create a scaler that scales to unit standard deviation, or to 0 for constant features."""
        non_constant = stddev > CONSTANT_STDDEV_TOLERANCE
        return cls(
            mean, np.divide(1, stddev, out=np.zeros(len(mean)), where=non_constant)
        )

    @classmethod
    def fit(cls, df: DataFrame, width: int, column: str = "features") -> "Scaler":
        """Fit a scaler to a column of valid vectors."""
        stats = compute_feature_statistics(df, width, column).fillna(0.0).toArrow()
        ordered = stats.sort_by("feature_no")
        return cls.from_deviation(
            ordered["mean"].to_numpy(), ordered["deviation"].to_numpy()
        )

    def apply(self, features: Column) -> Column:
        """Standardize a vector column. Adding 0.0 turns -0.0 into 0.0 for constant features."""
        mean = double_array(self.mean)
        scale = double_array(self.scale)
        return transform(features, lambda value, i: (value - mean[i]) * scale[i] + 0.0)
