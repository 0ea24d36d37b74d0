"""Shared readers and filters for the input tables in a data directory."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pixelmill.functions.images import has_shape
from pixelmill.functions.labels import is_valid_class
from pixelmill.functions.vectors import is_valid_vector
from pixelmill.layout import STANDARD_SHAPE
from pixelmill.operators.featurizers import StoredVectors
from pixelmill.operators.linear import LinearModel
from pixelmill.runtime import ensure_min_parallelism, repartition_by_size
from pixelmill.sources.parameters import CENTER_SETS, LINEAR_MODELS
from pixelmill.sources.records import RECORD_KEY, count_records, extract_labeled_images
from pixelmill.sources.tables import VECTOR_WIDTH, read_table

VECTORS = StoredVectors(VECTOR_WIDTH)


def filter_by_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return rows whose split exactly matches one of `splits`, or all rows if none are given."""
    return df.filter(col("split").isin(*splits)) if splits else df


def read_delivered_images(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    """Read packed images from the source files, evenly partitioned regardless of file size.

    Records are counted first so that partitions stay small even for highly compressed files.
    """
    deliveries = filter_by_splits(read_table(spark, data_dir, "image_files"), *splits)
    n_bytes = count_records(deliveries) * STANDARD_SHAPE.record_bytes
    return repartition_by_size(extract_labeled_images(deliveries), n_bytes, *RECORD_KEY)


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all decoded images with enough partitions to fully utilize the cluster."""
    return ensure_min_parallelism(
        read_table(spark, data_dir, "labeled_images"), "image_id"
    )


def read_standard_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded images that are well-formed and have the standard shape."""
    return read_images(spark, data_dir).filter(has_shape(col("image")))


def read_validated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all training rows, replacing invalid feature vectors with null."""
    features = col("features")
    validated_features = when(is_valid_vector(features, VECTOR_WIDTH), features)
    return read_table(spark, data_dir, "training_rows").withColumn(
        "features", validated_features
    )


def filter_valid_features(df: DataFrame) -> DataFrame:
    """Return rows whose feature vector has the expected length and only finite values."""
    return df.filter(is_valid_vector(col("features"), VECTOR_WIDTH))


def filter_labeled_rows(df: DataFrame, *splits: str) -> DataFrame:
    """Return rows in the given splits that have valid features and a valid class label."""
    return filter_valid_features(
        filter_by_splits(df, *splits).filter(is_valid_class(col("label")))
    )


def read_valid_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training rows that pass `filter_valid_features`."""
    return filter_valid_features(read_table(spark, data_dir, "training_rows"))


def read_labeled_rows(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read the training rows that pass `filter_labeled_rows`."""
    return filter_labeled_rows(read_table(spark, data_dir, "training_rows"), *splits)


def load_linear_models(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, LinearModel]:
    """Load the stored linear models with the given names, or all models if none are given."""
    matrices = LINEAR_MODELS.load_all(spark, data_dir, *names)
    return {
        name: LinearModel(weights_by_class.T)
        for name, weights_by_class in matrices.items()
    }


def load_vector_centers(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Load the stored cluster centers for feature vectors."""
    return CENTER_SETS.load(spark, data_dir, "vectors")
