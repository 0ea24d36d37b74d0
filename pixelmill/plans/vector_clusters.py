"""Jobs that fit k-means to stored feature vectors, assign clusters and evaluate them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, sqrt, when

from pixelmill.functions.vectors import is_valid_vector, cast_to_double
from pixelmill.layout import SPLITS, TRAIN
from pixelmill.operators.centers import assign_clusters, predicted_cluster
from pixelmill.operators.cluster_metrics import (
    cluster_summary,
    majority_label,
    silhouette_scores,
)
from pixelmill.operators.kmeans import (
    DEFAULT_CLUSTERS,
    fit_kmeans_sweep,
    refine_centers,
)
from pixelmill.operators.metrics import (
    group_by_grid,
    total,
    with_error_rate,
    with_share,
)
from pixelmill.operators.quantiles import group_percentiles
from pixelmill.operators.ranking import get_first_n_matching
from pixelmill.plans.inputs import (
    VECTORS,
    read_validated_rows,
    filter_by_splits,
    read_labeled_rows,
    load_vector_centers,
    read_valid_feature_rows,
)
from pixelmill.runtime import (
    cache_scope,
    build_key_grid,
    materialize,
    new_run_folder,
    get_shared_folder,
)
from pixelmill.sources.json_lines import export_json
from pixelmill.sources.tables import read_table


def kmeans_k_sweep(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = (5, 10, 20, 40),
    seed: int = 0,
) -> DataFrame:
    """Fit k-means for each value in `ks`, so that k can be selected by cost."""
    with cache_scope() as caches:
        features_df = caches.keep(
            read_valid_feature_rows(spark, data_dir).select("features")
        )
        center_sets = fit_kmeans_sweep(features_df, VECTORS, ks, seed)
        return cluster_summary(features_df, VECTORS, center_sets)


def kmeans_fit(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Fit k-means to the feature vectors and return each cluster's center, size and cost."""
    return kmeans_k_sweep(spark, data_dir, [k], seed).drop("k")


def kmeans_from_centers(
    spark: SparkSession, data_dir: str, progress_folder: str | None = None
) -> DataFrame:
    """Warm-start k-means on new data from the stored centers. Reuse `progress_folder` to resume."""
    progress_folder = progress_folder or new_run_folder(spark, "kmeans_from_centers")
    initial_centers = load_vector_centers(spark, data_dir)
    with cache_scope() as caches:
        features_df = caches.keep(
            read_valid_feature_rows(spark, data_dir).select("features")
        )
        centers = refine_centers(
            features_df, VECTORS, initial_centers, progress_folder=progress_folder
        )
        return cluster_summary(features_df, VECTORS, {len(centers): centers}).drop("k")


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's nearest stored center and distance, or nulls for invalid vectors."""
    assigned_df = assign_clusters(
        read_validated_rows(spark, data_dir),
        VECTORS,
        load_vector_centers(spark, data_dir),
    )
    prediction = col("cluster_no").alias("prediction")
    distance = sqrt("cost").alias("distance")
    return assigned_df.select("row_id", prediction, distance)


def assignment_json_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export vectors and their cluster assignments as JSON Lines, and read them back losslessly."""
    assigned_df = read_valid_feature_rows(spark, data_dir).select(
        "row_id",
        cast_to_double(col("features")).alias("features"),
        predicted_cluster(VECTORS, load_vector_centers(spark, data_dir)),
    )
    return export_json(
        assigned_df, output or new_run_folder(spark, "assignments"), overwrite
    )


def prediction_preview(
    spark: SparkSession, data_dir: str, n_rows: int = 10_000
) -> DataFrame:
    """Preview predictions, numbering and scoring only the first `n_rows` valid rows by ID."""
    rows = read_table(spark, data_dir, "training_rows")
    preview_df = get_first_n_matching(
        rows, "row_id", is_valid_vector(col("features"), VECTORS.width), n_rows
    )
    numbered_df = preview_df.withColumn(
        "line_no", row_number().over(Window.orderBy("row_id"))
    )
    prediction = predicted_cluster(VECTORS, load_vector_centers(spark, data_dir))
    return numbered_df.select("row_id", "line_no", prediction)


def cluster_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution of each stored cluster and flag its majority label."""
    assigned_df = assign_clusters(
        read_labeled_rows(spark, data_dir),
        VECTORS,
        load_vector_centers(spark, data_dir),
    )
    counts_df = assigned_df.groupBy("cluster_no", "label").agg(F.count("*").alias("n"))
    majority = majority_label(col("n")).over(Window.partitionBy("cluster_no"))
    return with_share(counts_df, "cluster_no").withColumn(
        "is_majority", col("label") == majority
    )


def cluster_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-split error of classifying rows by their cluster's majority training label."""
    get_shared_folder(spark)
    initial_centers = load_vector_centers(spark, data_dir)
    count = col("count")
    labeled_df = read_labeled_rows(spark, data_dir, *SPLITS).select(
        "split", "label", "features"
    )
    with cache_scope() as caches:
        labeled_df = caches.keep(labeled_df)
        centers = refine_centers(
            filter_by_splits(labeled_df, TRAIN), VECTORS, initial_centers
        )
        counts_df = (
            assign_clusters(labeled_df, VECTORS, centers)
            .groupBy("cluster_no", "split", "label")
            .count()
        )

        train_count = when(col("split") == TRAIN, count)
        majority = majority_label(train_count).over(Window.partitionBy("cluster_no"))
        scored_df = counts_df.withColumn(
            "wrong", col("label") != coalesce(majority, lit(0))
        )
        errors_df = group_by_grid(scored_df, build_key_grid(spark, split=SPLITS)).agg(
            total(count).alias("n"), total(when(col("wrong"), count)).alias("n_wrong")
        )
        return materialize(with_error_rate(errors_df))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores, an unsupervised measure of cluster cohesion and separation."""
    return silhouette_scores(
        read_valid_feature_rows(spark, data_dir),
        VECTORS,
        load_vector_centers(spark, data_dir),
    )


def cluster_radius_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance-to-center percentiles to measure the spread of each stored cluster."""
    assigned_df = assign_clusters(
        read_valid_feature_rows(spark, data_dir),
        VECTORS,
        load_vector_centers(spark, data_dir),
    )
    distances_df = assigned_df.select("cluster_no", sqrt("cost").alias("value"))
    return group_percentiles(distances_df, "cluster_no", (50, 90, 95))
