"""Jobs that rectify, pool and flatten stored filter responses. They run entirely in the JVM."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, size

from pixelmill.functions.images import fits_window, is_well_formed
from pixelmill.layout import POOLING_WINDOWS
from pixelmill.operators.stages import CheckImage, Flatten, Pool, Rectify
from pixelmill.runtime import ensure_min_parallelism
from pixelmill.sources.tables import read_table


def _read_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_table(spark, data_dir, "feature_maps").select("map_id", "image")
    )


def _read_poolable_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    image = col("image")
    is_poolable = fits_window(image, POOLING_WINDOWS.size) & is_well_formed(image)
    return _read_feature_maps(spark, data_dir).filter(is_poolable)


def _pool_feature_maps(spark: SparkSession, data_dir: str, stage: Pool) -> DataFrame:
    return stage.transform(_read_poolable_maps(spark, data_dir)).select(
        "map_id", "image.*"
    )


def symmetric_rectify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split responses into thresholded positive and negative parts; null for malformed maps."""
    rectified_df = PipelineModel([CheckImage(), Rectify()]).transform(
        _read_feature_maps(spark, data_dir)
    )
    return rectified_df.select("map_id", "image.*")


def sum_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample feature maps by summing each channel over overlapping windows."""
    return _pool_feature_maps(spark, data_dir, Pool())


def energy_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the squared responses in each window to measure magnitude regardless of sign."""
    return _pool_feature_maps(
        spark, data_dir, Pool(perValue=lambda value: value * value)
    )


def max_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum response in each window."""
    return _pool_feature_maps(spark, data_dir, Pool(reducer=array_max))


def vectorize_feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw feature map into a feature vector; null for malformed maps."""
    maps_df = read_table(spark, data_dir, "feature_maps")
    return (
        PipelineModel([CheckImage(), Flatten()])
        .transform(maps_df)
        .select("map_id", "features")
    )


def feature_map_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rectify, pool and flatten each distinct feature map into a feature vector.

    Deduplication runs last, once each row has been reduced from a full map to a short vector.
    """
    featurizer = PipelineModel([Rectify(), Pool(), Flatten()])
    vectors_df = featurizer.transform(_read_poolable_maps(spark, data_dir)).select(
        "map_id", "features"
    )
    return vectors_df.distinct().select(
        "map_id", size("features").alias("n_features"), "features"
    )
