"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

FLOAT_IMAGE = "struct<height: int, width: int, channels: int, pixels: array<float>>"
DOUBLE_IMAGE = "struct<height: int, width: int, channels: int, pixels: array<double>>"

# Length of a complete feature vector in `training_rows`.
VECTOR_WIDTH = 64

SCHEMAS = {
    "image_files": (
        "file_id bigint, file_path string, source_id bigint, split string, "
        "written_at timestamp, arrived_at timestamp, file_bytes binary"
    ),
    "labeled_images": (
        "image_id bigint, source_id bigint, split string, "
        f"captured_at timestamp, arrived_at timestamp, label int, image {FLOAT_IMAGE}"
    ),
    "feature_maps": f"map_id bigint, source_id bigint, image {DOUBLE_IMAGE}",
    "training_rows": (
        "row_id bigint, source_id bigint, split string, "
        "captured_at timestamp, arrived_at timestamp, label int, features array<float>"
    ),
    "label_feed": (
        "label_id bigint, row_id bigint, labeled_at timestamp, arrived_at timestamp, "
        "indicators array<float>"
    ),
    "filter_banks": "bank_name string, filter_no int, weights array<double>",
    "linear_models": "model_name string, class_no int, weights array<double>",
    "center_sets": "set_name string, cluster_no int, center array<double>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to `<name>.parquet`, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from the file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
