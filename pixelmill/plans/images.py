"""Jobs that validate, sample, project and convert a table of decoded images."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pixelmill.functions.images import image_status
from pixelmill.functions.labels import label_status
from pixelmill.functions.random import SAMPLE_SEED, in_sample
from pixelmill.layout import STANDARD_SHAPE, ImageShape
from pixelmill.operators.stages import CheckImage, Flatten, ToGray
from pixelmill.plans.inputs import read_images
from pixelmill.runtime import new_run_folder
from pixelmill.sources.tables import read_table


def validate_images(
    images: DataFrame, output_dir: str, shape: ImageShape = STANDARD_SHAPE
) -> DataFrame:
    """Compute `image_status` and `label_status` for every row in one pass over the pixels.

    The statuses are written to `output_dir`. Rows that fail either check go to the
    `verdict=quarantine` partition and retain their image for inspection.
    """
    status_df = images.select(
        "image_id",
        image_status(col("image"), shape).alias("image_status"),
        label_status(col("label")).alias("label_status"),
        "label",
        "image",
    )
    is_invalid = (col("image_status") != "ok") | (col("label_status") != "ok")
    results_df = status_df.withColumns(
        {
            "image": when(is_invalid, col("image")),
            "verdict": when(is_invalid, "quarantine").otherwise("passed"),
        }
    )
    results_df.write.partitionBy("verdict").parquet(output_dir)
    stored_df = images.sparkSession.read.schema(results_df.schema).parquet(output_dir)
    return stored_df.select("image_id", "image_status", "label_status")


def image_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate images and labels against classifier requirements and quarantine invalid rows."""
    images = read_table(spark, data_dir, "labeled_images")
    return validate_images(images, new_run_folder(spark, "image_validation"))


def down_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a deterministic sample of the image table for cheaper training runs."""
    images = read_table(spark, data_dir, "labeled_images").select(
        "image_id", "split", "label"
    )
    return images.filter(in_sample(fraction, "image_id", seed=seed))


def extract_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the images without their labels to prevent label leakage."""
    return read_table(spark, data_dir, "labeled_images").select("image_id", "image.*")


def extract_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the labels without reading any pixel data."""
    return read_table(spark, data_dir, "labeled_images").select("image_id", "label")


def grayscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert color images of any size to one luminance channel; null if not convertible."""
    grayscale_df = PipelineModel([CheckImage(), ToGray()]).transform(
        read_images(spark, data_dir)
    )
    return grayscale_df.select("image_id", "image.*")


def vectorize_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to a flat vector of grayscale pixels; null if not convertible."""
    featurizer = PipelineModel([CheckImage(), ToGray(), Flatten()])
    return featurizer.transform(read_images(spark, data_dir)).select(
        "image_id", "features"
    )
