"""Jobs that convert, summarize and standardize feature vectors."""

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pixelmill.functions.vectors import (
    as_non_nullable,
    dense_vector,
    is_valid_vector,
    vector_status,
)
from pixelmill.layout import TRAIN
from pixelmill.operators.scaling import compute_feature_statistics
from pixelmill.operators.stages import AddIntercept, Standardize
from pixelmill.plans.inputs import (
    read_validated_rows,
    filter_by_splits,
    read_valid_feature_rows,
)
from pixelmill.runtime import new_run_folder
from pixelmill.sources.tables import VECTOR_WIDTH, read_table


def build_feature_table(
    rows: DataFrame, quarantine: str, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Return `row_id` and a non-nullable dense MLlib vector for each valid row.

    The IDs of invalid rows are written to `quarantine` with the rejection reason.
    """
    features = col("features")
    is_valid = is_valid_vector(features, width)
    reason = vector_status(features, width)
    rows.filter(~is_valid).select("row_id", reason.alias("reason")).write.parquet(
        quarantine
    )
    vector = as_non_nullable(dense_vector(features))
    return rows.filter(is_valid).select("row_id", vector.alias("features"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense vector table that MLlib expects and return its vectors as arrays."""
    quarantine_path = f"{new_run_folder(spark, 'feature_table')}/quarantine"
    features_df = build_feature_table(
        read_table(spark, data_dir, "training_rows"), quarantine_path
    )
    return features_df.withColumn("features", vector_to_array("features"))


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's training mean and standard deviation, and flag constant features."""
    return compute_feature_statistics(
        filter_by_splits(read_valid_feature_rows(spark, data_dir), TRAIN), VECTOR_WIDTH
    )


def add_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend a constant 1 to each valid vector so that a linear model can learn an intercept."""
    return (
        AddIntercept()
        .transform(read_validated_rows(spark, data_dir))
        .select("row_id", "features")
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all vectors using statistics from the training split, and add an intercept."""
    rows = read_table(spark, data_dir, "training_rows")
    pipeline = Pipeline(stages=[Standardize(width=VECTOR_WIDTH), AddIntercept()])
    return (
        pipeline.fit(filter_by_splits(rows, TRAIN))
        .transform(rows)
        .select("row_id", "features")
    )
