"""Jobs that generate filters, apply them to decoded images and store the resulting features."""

import hashlib
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pixelmill.functions.images import has_shape
from pixelmill.functions.random import normal_vector
from pixelmill.layout import STANDARD_SHAPE
from pixelmill.operators.convolution import FilterBank, Patches, response_maps
from pixelmill.operators.fetching import filter_by_ids_in_batches
from pixelmill.operators.quantiles import compute_response_percentiles
from pixelmill.operators.stages import PooledConvolution
from pixelmill.plans.inputs import read_images, read_standard_images
from pixelmill.runtime import count_scan_partitions, get_shared_folder, spread
from pixelmill.sources.folders import HadoopFileSystem
from pixelmill.sources.parameters import FILTER_BANKS, filter_length
from pixelmill.sources.tables import read_table

logger = logging.getLogger(__name__)

FEATURE_STORE_SCHEMA = "image_id bigint, label int, features array<double>"


def random_filters(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate standard normal filters for each stored bank, deterministically for a given seed."""
    weights = normal_vector(
        filter_length(STANDARD_SHAPE.channels), seed, "bank_name", "filter_no"
    )
    return read_table(spark, data_dir, "filter_banks").withColumn("weights", weights)


def _compute_filter_responses(
    spark: SparkSession, data_dir: str, patches: Patches
) -> DataFrame:
    bank = FilterBank(FILTER_BANKS.load(spark, data_dir, "small"), patches)
    image = col("image")
    valid_df = read_images(spark, data_dir).filter(bank.accepts(image))
    return valid_df.withColumn("image", response_maps(image, bank)).select(
        "image_id", "image.*"
    )


def convolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convolve each color image with a filter bank, producing one channel per filter."""
    return _compute_filter_responses(spark, data_dir, Patches(variance_offset=None))


def convolve_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a filter bank to contrast-normalized patches for invariance to local brightness."""
    return _compute_filter_responses(spark, data_dir, Patches())


def response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each filter's response magnitude to tune the rectifier threshold."""
    bank = FilterBank(FILTER_BANKS.load(spark, data_dir, "medium"))
    return compute_response_percentiles(
        read_standard_images(spark, data_dir), bank, (10, 25, 50, 75, 90)
    )


def _ensure_feature_table(
    spark: SparkSession, featurizer: PooledConvolution, table: str, location: str
) -> None:
    """Create the table if it does not exist, and raise if it belongs to a different featurizer.

    A hash of the featurizer's params is stored with the data, so the check survives a catalog reset.
    """
    if not spark.catalog.tableExists(table):
        table_dir = HadoopFileSystem(spark, location).create(location)
        schema = StructType.fromDDL(FEATURE_STORE_SCHEMA)
        spark.catalog.createTable(table, table_dir, "parquet", schema)
    metadata = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:table)", {"table": table}
    ).collect()
    table_dir = next(row.data_type for row in metadata if row.col_name == "Location")
    params = {
        param.name: value for param, value in featurizer.extractParamMap().items()
    }
    digest = hashlib.sha256(json.dumps(params, sort_keys=True).encode()).hexdigest()
    fs = HadoopFileSystem(spark, table_dir)
    marker_dir = f"{table_dir}/_featurizer"
    if not fs.names_in(marker_dir):
        fs.write_bytes(f"{marker_dir}/{digest}", b"")
    elif not fs.exists(f"{marker_dir}/{digest}"):
        raise ValueError(f"{table} holds the features of another featurizer")
    spark.catalog.refreshTable(table)


def store_features(
    images: DataFrame, featurizer: PooledConvolution, table: str, location: str
) -> int:
    """Append features for new images to a catalog table and return the number of images excluded.

    The table is created at `location` if it is not in the catalog, and only accepts its original
    featurizer. New images are found with an anti join on IDs alone, so resuming or rerunning the
    job never featurizes or shuffles an image that is already stored.
    """
    spark = images.sparkSession
    _ensure_feature_table(spark, featurizer, table, location)
    batches = filter_by_ids_in_batches(
        images, spark.table(table), "image_id", "left_anti"
    )
    for batch_df in batches:
        pending_df = batch_df.filter(
            has_shape(col("image"), featurizer.featurizer().shape)
        )
        pending_df = spread(
            pending_df,
            "image_id",
            n_partitions=count_scan_partitions(images) // len(batches),
        )
        features_df = featurizer.transform(pending_df).select(
            "image_id", "label", "features"
        )
        features_df.write.insertInto(table)
    n_excluded = (
        images.select("image_id")
        .join(spark.table(table), "image_id", "left_anti")
        .count()
    )
    logger.info("%d images are left out of %s", n_excluded, table)
    return n_excluded


def conv_feature_store(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    location: str | None = None,
    bank_name: str = "base",
) -> DataFrame:
    """Compute pooled convolution features once per image and persist them in a catalog table.

    Reuse the same `table` to append only new images. It is stored in the shared folder unless
    `location` is set. If `table` is omitted, a new table is created.
    """
    featurizer = PooledConvolution(
        filters=FILTER_BANKS.load(spark, data_dir, bank_name)
    )
    table = table or f"conv_features_{uuid.uuid4().hex}"
    location = location or f"{get_shared_folder(spark)}/pixelmill/{table}"
    store_features(
        read_table(spark, data_dir, "labeled_images"), featurizer, table, location
    )
    return spark.table(table)
