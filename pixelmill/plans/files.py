"""Jobs that decode, validate, count and export binary image files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, floor, md5

from pixelmill.functions.images import has_shape
from pixelmill.functions.labels import one_hot_encode, is_valid_class
from pixelmill.layout import SPLITS, STANDARD_SHAPE, TEST, TRAIN, ImageShape
from pixelmill.operators.decoding import decode_images, encoded_record
from pixelmill.operators.featurizers import GrayPixels, feature_vectors
from pixelmill.operators.metrics import with_share
from pixelmill.operators.ranking import get_top_n_per_group, with_running_total
from pixelmill.plans.inputs import filter_by_splits
from pixelmill.runtime import materialize, new_run_folder
from pixelmill.sources.binary_files import write_records
from pixelmill.sources.folders import HadoopFileSystem
from pixelmill.sources.records import (
    INCOMPLETE,
    RECORD_KEY,
    audit_files,
    split_into_records,
    delivery_size,
    extract_labeled_images,
    packed_image,
    read_train_and_test,
    extract_record_labels,
)
from pixelmill.sources.tables import read_table

logger = logging.getLogger(__name__)

FILE_ORDER = ("file_path", "file_id")
# Number of files per split to check for the first image before falling back to a full scan.
NUM_CANDIDATE_FILES = 32


def _decode_complete_records(deliveries: DataFrame, shape: ImageShape) -> DataFrame:
    """Return all complete records with their packed images, including those with invalid labels."""
    records_df = split_into_records(deliveries, shape).filter(
        col("outcome") != INCOMPLETE
    )
    return records_df.withColumn("image", packed_image(col("record"), shape))


def scan_images(
    files: DataFrame, shape: ImageShape = STANDARD_SHAPE
) -> tuple[DataFrame, int]:
    """Decode the listed files and count those that end in an incomplete record.

    `files` comes from `list_files`, or is any manifest of file_id, file_path, address and n_bytes.
    `ordinal` is a zero-based index ordered by path, file ID and record number. It is derived from
    file sizes alone, so the images are never sorted or shuffled.
    """
    n_bytes = col("n_bytes")
    files = materialize(
        files.withColumn("n_records", floor(n_bytes / shape.record_bytes))
    )
    n_incomplete = files.filter(n_bytes % shape.record_bytes > 0).count()
    logger.info("%d files end in an incomplete record", n_incomplete)
    offsets_df = with_running_total(files, FILE_ORDER, "n_records", "first_ordinal")
    records_df = _decode_complete_records(
        offsets_df.select("file_id", "first_ordinal", "address", n_bytes), shape
    )
    ordinal = (col("first_ordinal") + col("record_no")).alias("ordinal")
    images = decode_images(records_df, shape).select(
        ordinal, *RECORD_KEY, "label", "image.*"
    )
    return images, n_incomplete


def image_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source file for missing, incomplete or mislabeled records."""
    return audit_files(read_table(spark, data_dir, "image_files"))


def image_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete records per split and label byte to show dataset size and class balance."""
    labels_df = extract_record_labels(read_table(spark, data_dir, "image_files"))
    return with_share(
        labels_df.groupBy("split", "label").agg(count("*").alias("n")), "split"
    )


def get_first_image_per_split(
    deliveries: DataFrame,
    splits: Sequence[str] = SPLITS,
    shape: ImageShape = STANDARD_SHAPE,
) -> DataFrame:
    """Return the first complete record in each split, ordered by file path and ID.

    Candidate files are selected from metadata alone, and normally only those files are opened.
    """
    deliveries = filter_by_splits(deliveries, *splits)

    def collect_first_files(files: DataFrame, limit: int) -> list[Row]:
        ranked_df = get_top_n_per_group(
            files.select("split", *FILE_ORDER), ["split"], FILE_ORDER, limit
        )
        return ranked_df.collect()

    def filter_by_files(files: list[Row]) -> DataFrame:
        return deliveries.filter(col("file_id").isin([file.file_id for file in files]))

    has_complete_record = delivery_size(deliveries) >= shape.record_bytes
    candidate_files = collect_first_files(deliveries, NUM_CANDIDATE_FILES)
    first_files = collect_first_files(
        filter_by_files(candidate_files).filter(has_complete_record), 1
    )
    if len(first_files) < len({file.split for file in candidate_files}):
        first_files = collect_first_files(deliveries.filter(has_complete_record), 1)
    records_df = _decode_complete_records(filter_by_files(first_files), shape).filter(
        col("record_no") == 0
    )
    images = decode_images(records_df, shape)
    return images.select("split", "file_id", "file_path", "label", "image.pixels")


def first_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first train and test images as a sanity check that the files decode."""
    return get_first_image_per_split(read_table(spark, data_dir, "image_files"))


def pixel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert source files to grayscale pixel vectors and one-hot labels without a shuffle."""
    return extract_labeled_images(read_table(spark, data_dir, "image_files")).select(
        *RECORD_KEY,
        "split",
        feature_vectors(GrayPixels()).alias("features"),
        one_hot_encode(col("label")).alias("indicators"),
    )


def export_images(
    images: DataFrame,
    folder: str,
    overwrite: bool = False,
    shape: ImageShape = STANDARD_SHAPE,
) -> int:
    """Write labeled images as binary files to `<folder>/train` and `<folder>/test`.

    Returns the number of rows skipped because of an unexpected split or shape, an invalid label, or
    a pixel that is not a valid byte value. Fails if the folder exists, unless `overwrite` is set.
    """
    folder = folder.rstrip("/")
    fs = HadoopFileSystem(images.sparkSession, folder)
    valid_df = filter_by_splits(images, *SPLITS).filter(is_valid_class(col("label")))
    valid_df = valid_df.filter(has_shape(col("image"), shape))
    records_df = valid_df.select(
        "split", encoded_record(shape).alias("record")
    ).dropna()
    with fs.publishing(folder, overwrite) as staging_dir:
        for split in SPLITS:
            fs.create(f"{staging_dir}/{split}")
        n_skipped = images.count() - write_records(records_df, staging_dir)
    logger.info("%d rows are left out of %s", n_skipped, folder)
    return n_skipped


def image_file_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export the image table as binary train and test files, then read back and list the records."""
    output = output or new_run_folder(spark, "image_file_export")
    export_images(read_table(spark, data_dir, "labeled_images"), output, overwrite)
    records_df = split_into_records(
        read_train_and_test(spark, f"{output}/{TRAIN}", f"{output}/{TEST}")
    )
    return records_df.select("split", "label", md5("record").alias("record_md5"))
