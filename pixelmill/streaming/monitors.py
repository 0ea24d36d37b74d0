"""Streaming jobs that monitor a deployed model or cluster centers as feature rows arrive.

Their state is one row per day or per cluster, so it stays small without a watermark.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    sqrt,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pixelmill.functions.labels import is_valid_class
from pixelmill.functions.times import utc_date
from pixelmill.functions.vectors import is_valid_vector, squared_distance, vector_sum
from pixelmill.operators.centers import assign_clusters, center_table
from pixelmill.operators.linear import LinearModel, class_scores
from pixelmill.operators.metrics import is_misclassified, with_error_rate
from pixelmill.plans.evaluation import CURRENT
from pixelmill.plans.inputs import (
    VECTORS,
    filter_valid_features,
    load_vector_centers,
    load_linear_models,
)
from pixelmill.runtime import new_run_folder, clone_session
from pixelmill.sources.store import TableStore
from pixelmill.sources.tables import read_table
from pixelmill.streaming.landing import read_landing, replay, start_query

DAILY_ERROR_SCHEMA = (
    "capture_day date, n bigint, n_skipped bigint, n_wrong bigint, error double"
)
DRIFT_SCHEMA = "cluster_no int, n bigint, member_mean array<double>, drift double"
# Tasks pre-aggregate their rows, so a few state partitions suffice for any input size. A query
# takes its partition count from the session, so each monitor runs in its own session.
STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


def _read_training_stream(spark: SparkSession, landing: str) -> DataFrame:
    return read_landing(clone_session(spark, STATE_SETTINGS), landing, "training_rows")


def _start_monitor(
    totals: DataFrame,
    publish: Callable[[DataFrame], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Publish the complete aggregates after each micro-batch. Publishing is idempotent."""
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: publish(df)
    )
    return start_query(writer, output, interval)


def get_daily_error_store(spark: SparkSession, output: str) -> TableStore:
    """Return the store for the `figures` metrics table written by `start_daily_error`."""
    return TableStore(spark, f"{output}/tables", figures=DAILY_ERROR_SCHEMA)


def start_daily_error(
    spark: SparkSession,
    landing: str,
    output: str,
    model: LinearModel,
    interval: str | None = None,
) -> StreamingQuery:
    """Track a model's error rate per UTC capture day; late rows count toward their capture day."""
    features = col("features")
    is_valid = is_valid_class(col("label")) & is_valid_vector(features, VECTORS.width)
    outcomes_df = (
        _read_training_stream(spark, landing)
        .filter(col("captured_at").isNotNull())
        .withColumn("features", when(is_valid, features))
        .withColumn("scores", class_scores(VECTORS, model))
        .select(
            utc_date("captured_at").alias("capture_day"),
            is_misclassified().alias("wrong"),
        )
    )
    totals_df = outcomes_df.groupBy("capture_day").agg(
        count("wrong").alias("n"),
        count_if(isnull("wrong")).alias("n_skipped"),
        count_if("wrong").alias("n_wrong"),
    )
    store = get_daily_error_store(spark, output)

    def publish(daily_counts_df: DataFrame) -> None:
        store.replace(figures=with_error_rate(daily_counts_df))

    return _start_monitor(totals_df, publish, output, interval)


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current model's error rate per capture day over a stream of labeled rows."""
    output = new_run_folder(spark, "stream_daily_error")
    landing = f"{output}/landing"
    model = load_linear_models(spark, data_dir, CURRENT)[CURRENT]
    rows_df = read_table(spark, data_dir, "training_rows")
    replay({landing: rows_df}, lambda: start_daily_error(spark, landing, output, model))
    return get_daily_error_store(spark, output).read("figures")


def get_cluster_drift_store(spark: SparkSession, output: str) -> TableStore:
    """Return the store for the `figures` metrics table written by `start_cluster_drift`."""
    return TableStore(spark, f"{output}/tables", figures=DRIFT_SCHEMA)


def start_cluster_drift(
    spark: SparkSession,
    landing: str,
    output: str,
    centers: np.ndarray,
    interval: str | None = None,
) -> StreamingQuery:
    """Track the distance between the mean of each cluster's members and its fixed center."""
    assigned_df = assign_clusters(
        filter_valid_features(_read_training_stream(spark, landing)), VECTORS, centers
    )
    totals_df = assigned_df.groupBy("cluster_no").agg(
        count("*").alias("n"), vector_sum("features", VECTORS.width).alias("total")
    )
    store = get_cluster_drift_store(spark, output)
    member_mean = transform("total", lambda value: value / col("n"))
    metric_cols = [
        "cluster_no",
        coalesce("n", lit(0)).alias("n"),
        member_mean.alias("member_mean"),
        sqrt(squared_distance(member_mean, col("center"))).alias("drift"),
    ]

    def publish(cluster_totals_df: DataFrame) -> None:
        centers_df = cluster_totals_df.sparkSession.createDataFrame(
            center_table(centers)
        )
        store.replace(
            figures=centers_df.join(cluster_totals_df, "cluster_no", "left").select(
                *metric_cols
            )
        )

    return _start_monitor(totals_df, publish, output, interval)


def stream_cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stream of vectors to the stored centers and report each cluster's drift."""
    output = new_run_folder(spark, "stream_cluster_drift")
    landing = f"{output}/landing"
    centers = load_vector_centers(spark, data_dir)
    rows_df = read_table(spark, data_dir, "training_rows")
    replay(
        {landing: rows_df}, lambda: start_cluster_drift(spark, landing, output, centers)
    )
    return get_cluster_drift_store(spark, output).read("figures")
