"""Jobs that cluster images by their grayscale pixels or convolution features."""

import logging
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, explode, lit, sqrt, when

from pixelmill.functions.images import has_shape
from pixelmill.functions.labels import (
    one_hot_encode,
    one_hot_positions,
    format_positions,
)
from pixelmill.functions.vectors import as_non_nullable, dense_vector
from pixelmill.layout import STANDARD_SHAPE, ImageShape
from pixelmill.operators.centers import (
    assign_clusters,
    center_table,
    features_and_prediction,
    predicted_cluster,
)
from pixelmill.operators.cluster_metrics import cluster_summary, cluster_purity
from pixelmill.operators.convolution import FilterBank, PooledResponses
from pixelmill.operators.featurizers import GrayPixels, StoredVectors, feature_vectors
from pixelmill.operators.intake import IngestionCounts, ingest_images
from pixelmill.operators.kmeans import DEFAULT_CLUSTERS, fit_kmeans, refine_centers
from pixelmill.operators.ranking import get_top_n_per_group
from pixelmill.operators.stages import GrayVectors, KMeansModel
from pixelmill.plans.inputs import read_delivered_images, read_images
from pixelmill.runtime import (
    cache_scope,
    materialize,
    new_run_folder,
    get_shared_folder,
    small_arrow_batches,
    repartition_by_size,
)
from pixelmill.sources.folders import HadoopFileSystem
from pixelmill.sources.json_lines import export_json
from pixelmill.sources.parameters import CENTER_SETS, FILTER_BANKS
from pixelmill.sources.records import (
    RECORD_KEY,
    count_records,
    extract_labeled_images,
    read_deliveries,
)
from pixelmill.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

PIXEL_CENTER_SET_NAME = "pixels"


@dataclass(frozen=True, eq=False)
class ClusteringRun:
    """A run's fitted centers, exported assignments, ingestion counts and first input image."""

    centers: np.ndarray
    assignments: DataFrame
    counts: IngestionCounts
    first_image: Row | None


def cluster_images(
    spark: SparkSession,
    source: str,
    output: str,
    k: int = DEFAULT_CLUSTERS,
    seed: int = 0,
    shape: ImageShape = STANDARD_SHAPE,
) -> ClusteringRun:
    """Run k-means on the grayscale pixels of images from binary files, ignoring labels.

    `output` must not already exist. Invalid records are written to its `quarantine` subfolder,
    alongside three JSON Lines datasets: `labels` (each image's 1-based label), `centers` and
    `assignments` (each image's key, label, feature vector and cluster). If there are any images,
    `model` is also saved for use with `assign_images`.
    """
    HadoopFileSystem(spark, output).require_new(output)
    featurizer = GrayPixels(shape)
    with cache_scope() as caches:
        deliveries = read_deliveries(spark, source)
        images, counts = ingest_images(
            deliveries, f"{output}/quarantine", caches, shape=shape
        )
        first_image = images.orderBy(*RECORD_KEY).first()
        logger.info(
            "Clustering %d images; the first is %.200s", counts.n_images, first_image
        )
        label_line = format_positions(one_hot_positions(one_hot_encode(col("label"))))
        export_json(
            images.select(*RECORD_KEY, label_line.alias("line")), f"{output}/labels"
        )

        centers = fit_kmeans(images, featurizer, k, seed)
        logger.info("Cluster centers:\n%s", centers)
        export_json(
            spark.createDataFrame(center_table(centers)).coalesce(1),
            f"{output}/centers",
        )

        if len(centers):
            save_cluster_model(centers, f"{output}/model", shape)
        assignments_df = build_assignment_table(images, featurizer, centers)
        exported_df = export_json(assignments_df, f"{output}/assignments")
    return ClusteringRun(centers, exported_df, counts, first_image)


def build_assignment_table(
    images: DataFrame, pixels: GrayPixels, centers: np.ndarray
) -> DataFrame:
    """Return each image's key, label, non-nullable feature vector and predicted cluster."""
    assignments_df = images.withColumn(
        "assigned", features_and_prediction(pixels, centers)
    )
    features = as_non_nullable(dense_vector(col("assigned.features"))).alias("features")
    return assignments_df.select(*RECORD_KEY, "label", features, "assigned.prediction")


def save_cluster_model(
    centers: np.ndarray, model_dir: str, shape: ImageShape = STANDARD_SHAPE
) -> None:
    """Save grayscale cluster centers to a new directory as a Spark ML pipeline model."""
    PipelineModel(
        [GrayVectors(shape=astuple(shape)), KMeansModel(centers=centers)]
    ).save(model_dir)


def assign_images(images: DataFrame, model_dir: str) -> DataFrame:
    """Use a saved model to compute each image's cluster and distance to the cluster center.

    Both are null for images that do not match the shape the model was trained on.
    """
    assignments_df = PipelineModel.load(model_dir).transform(images)
    return assignments_df.select("image_id", "prediction", "distance")


def saved_cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine stored centers on the source images, save the model and apply it to the image table."""
    model_dir = f"{new_run_folder(spark, 'saved_cluster_assignments')}/model"
    initial_centers = CENTER_SETS.load(spark, data_dir, PIXEL_CENTER_SET_NAME)
    with cache_scope() as caches:
        images = caches.keep(read_delivered_images(spark, data_dir).select("image"))
        save_cluster_model(
            refine_centers(images, GrayPixels(), initial_centers), model_dir
        )
    return assign_images(read_images(spark, data_dir), model_dir)


def pixel_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the source images by grayscale pixels and read back the exported assignments."""
    output = new_run_folder(spark, "pixel_clustering")
    run = cluster_images(spark, table_path(data_dir, "image_files"), output)
    return run.assignments.drop("features")


def kmeans_centers(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_CLUSTERS
) -> DataFrame:
    """Fit k-means on grayscale pixels and return each cluster's center, size and cost."""
    featurizer = GrayPixels()
    with cache_scope() as caches:
        images = caches.keep(read_delivered_images(spark, data_dir).select("image"))
        return cluster_summary(
            images, featurizer, {k: fit_kmeans(images, featurizer, k)}
        ).drop("k")


def cluster_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the purity of unsupervised grayscale pixel clusters against the class labels."""
    get_shared_folder(spark)
    featurizer = GrayPixels()
    initial_centers = CENTER_SETS.load(spark, data_dir, PIXEL_CENTER_SET_NAME)
    with cache_scope() as caches:
        images = caches.keep(
            read_delivered_images(spark, data_dir).select("label", "image")
        )
        centers = refine_centers(images, featurizer, initial_centers)
        return materialize(
            cluster_purity(assign_clusters(images, featurizer, centers), len(centers))
        )


def conv_feature_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the source images by their pooled convolution features, in single precision."""
    get_shared_folder(spark)
    bank = FilterBank(FILTER_BANKS.load(spark, data_dir, "base"))
    featurizer = PooledResponses(bank, dtype=np.float32)
    vectors = StoredVectors(featurizer.width)
    features = feature_vectors(featurizer, featurizer.dtype).alias("features")
    deliveries = read_table(spark, data_dir, "image_files")
    n_bytes = count_records(deliveries) * featurizer.vector_bytes
    images = repartition_by_size(
        extract_labeled_images(deliveries), n_bytes, *RECORD_KEY
    )
    with small_arrow_batches(spark), cache_scope() as caches:
        features_df = caches.keep(images.select(*RECORD_KEY, "label", features))
        prediction = predicted_cluster(vectors, fit_kmeans(features_df, vectors))
        return materialize(features_df.select(*RECORD_KEY, "label", prediction))


def _assign_pixel_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign standard-shape images to the stored pixel clusters; too cheap to justify a shuffle."""
    images = read_table(spark, data_dir, "labeled_images").filter(
        has_shape(col("image"))
    )
    return assign_clusters(
        images, GrayPixels(), CENTER_SETS.load(spark, data_dir, PIXEL_CENTER_SET_NAME)
    )


def prediction_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export only the predictions from the stored pixel centers as JSON Lines and read them back."""
    prediction = col("cluster_no").alias("prediction")
    predictions_df = _assign_pixel_clusters(spark, data_dir).select(
        "image_id", prediction
    )
    return export_json(
        predictions_df, output or new_run_folder(spark, "prediction_sink"), overwrite
    )


def cluster_exemplars(
    spark: SparkSession, data_dir: str, per_side: int = 5
) -> DataFrame:
    """Find the images nearest to and farthest from each stored pixel center, for inspection."""
    members_df = _assign_pixel_clusters(spark, data_dir).select(
        "cluster_no",
        explode(lit(["nearest", "farthest"])).alias("side"),
        "image_id",
        "label",
        sqrt("cost").alias("distance"),
    )
    sort_key = when(col("side") == "nearest", col("distance")).otherwise(
        -col("distance")
    )
    ranked_df = get_top_n_per_group(
        members_df, ["cluster_no", "side"], [sort_key, "image_id"], per_side
    )
    return ranked_df.select(
        "cluster_no", "side", "place", "image_id", "label", "distance"
    )
