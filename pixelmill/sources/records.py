"""Read binary files and parse their fixed-width records.

A record is one label byte followed by one row-major plane of unsigned bytes per channel. Records
are parsed in the JVM into *packed* images, whose `planes` field stores one byte per value.
All featurizers read packed images directly; `operators.decoding` expands them to pixel arrays.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
)

from pixelmill.functions.arrays import array_sum, bind, int_div, tabulate
from pixelmill.layout import N_CLASSES, SPLITS, STANDARD_SHAPE, TEST, TRAIN, ImageShape
from pixelmill.sources.binary_files import list_files, read_chunks
from pixelmill.sources.tables import SCHEMAS

RECORD_KEY = ("file_id", "record_no")
LOADED = "loaded"
BAD_LABEL = "bad_label"
INCOMPLETE = "incomplete"
QUARANTINE_SCHEMA = "file_id bigint, record_no int, reason string, record binary"


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_deliveries(
    spark: SparkSession, path: str, split: str | None = None
) -> DataFrame:
    """Return one row per binary file from a file path, directory, glob or `.parquet` table.

    For a table, `split` filters the rows; for any other path, it is assigned to every file.
    Content is read only when records are parsed, so earlier filters and joins reduce I/O.
    """
    if not _is_table(path):
        return list_files(spark, path).withColumn("split", lit(split).cast("string"))
    files_df = spark.read.schema(SCHEMAS["image_files"]).parquet(path)
    return files_df if split is None else files_df.filter(col("split") == split)


def read_train_and_test(
    spark: SparkSession,
    train_path: str,
    test_path: str | None,
    shape: ImageShape = STANDARD_SHAPE,
) -> DataFrame:
    """Read the train files and optional test files. A shared table is scanned only once."""
    if train_path == test_path and _is_table(train_path):
        return read_deliveries(spark, train_path).filter(col("split").isin(*SPLITS))
    train_df = read_deliveries(spark, train_path, TRAIN)
    if test_path is None:
        return train_df
    test_df = _with_file_content(read_deliveries(spark, test_path, TEST), shape)
    return _with_file_content(train_df, shape).unionByName(
        test_df, allowMissingColumns=True
    )


def _is_file_listing(files_df: DataFrame) -> bool:
    return "address" in files_df.columns


def delivery_size(files_df: DataFrame) -> Column:
    """Return each file's size in bytes, or null if its content is missing."""
    return col("n_bytes") if _is_file_listing(files_df) else F.length("file_bytes")


def count_records(files_df: DataFrame, shape: ImageShape = STANDARD_SHAPE) -> int:
    """Count complete records; a compressed table's size is a poor proxy for this count."""
    records_per_file = floor(delivery_size(files_df) / shape.record_bytes)
    return files_df.agg(F.sum(records_per_file)).first()[0] or 0


def _with_file_content(files_df: DataFrame, shape: ImageShape) -> DataFrame:
    """Return file chunks with `file_bytes` and `first_record`; a table row is a single chunk."""
    if _is_file_listing(files_df):
        return read_chunks(files_df, shape)
    is_chunked = "first_record" in files_df.columns
    return files_df if is_chunked else files_df.withColumn("first_record", lit(0))


def _unsigned_byte(content: Column, offset: Column | int) -> Column:
    return conv(F.hex(substring(content, offset + 1, 1)), 16, 10).cast("int")


def _map_records(record_size: int, func: Callable[[Column, Column], Column]) -> Column:
    """Return an array of func(file_bytes, offset) for each record offset in a non-empty file."""

    def map_offsets(content: Column) -> Column:
        offsets = sequence(lit(0), F.length(content) - 1, lit(record_size))
        return transform(offsets, lambda offset: func(content, offset))

    return bind(map_offsets, col("file_bytes"))


def split_into_records(
    files_df: DataFrame, shape: ImageShape = STANDARD_SHAPE
) -> DataFrame:
    """Split files into one row per record, with every input byte in exactly one row.

    Replaces `file_bytes` with `record_no`, `record`, `label` and `outcome`. A file's trailing
    bytes form one 'incomplete' record; complete records are marked 'loaded' or 'bad_label'.
    """
    record_size = shape.record_bytes
    # Slice the records before exploding. Otherwise Spark could defer the slicing and copy the
    # entire file into each record's row.
    records = _map_records(
        record_size, lambda content, offset: substring(content, offset + 1, record_size)
    )
    label = _unsigned_byte(col("record"), 0)
    outcome = (
        when(F.length("record") < record_size, INCOMPLETE)
        .when(label >= N_CLASSES, BAD_LABEL)
        .otherwise(LOADED)
    )
    record_no = col("first_record") + col("place")
    return (
        _with_file_content(files_df, shape)
        .filter(F.length("file_bytes") > 0)
        .select("*", posexplode(records).alias("place", "record"))
        .withColumns({"record_no": record_no, "label": label, "outcome": outcome})
        .drop("file_bytes", "first_record", "place")
    )


def sum_pixel_bytes(record: Column) -> Column:
    """Sum a record's unsigned bytes, excluding the label byte. The record may be incomplete."""

    def sum_bytes(content: Column) -> Column:
        values = tabulate(
            F.length(content), lambda offset: _unsigned_byte(content, offset)
        )
        return array_sum(values).cast("bigint") - _unsigned_byte(content, 0)

    return bind(sum_bytes, record)


def packed_image(record: Column, shape: ImageShape = STANDARD_SHAPE) -> Column:
    """Build an image struct (dimensions and unsigned-byte `planes`) from a complete record."""
    return struct(
        lit(shape.height).alias("height"),
        lit(shape.width).alias("width"),
        lit(shape.channels).alias("channels"),
        substring(record, 2, shape.size).alias("planes"),
    )


def decode_valid_records(
    records_df: DataFrame, shape: ImageShape = STANDARD_SHAPE
) -> DataFrame:
    """Return the complete records with a valid label, each decoded to a packed `image`."""
    return (
        records_df.filter(col("outcome") == LOADED)
        .withColumn("image", packed_image(col("record"), shape))
        .drop("record", "outcome")
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their raw bytes and rejection reason."""
    rejected_df = records_df.filter(col("outcome") != LOADED)
    return rejected_df.select(*RECORD_KEY, col("outcome").alias("reason"), "record")


def extract_labeled_images(
    files_df: DataFrame, shape: ImageShape = STANDARD_SHAPE
) -> DataFrame:
    """Return the key, split, label and packed image of every valid record."""
    images_df = decode_valid_records(split_into_records(files_df, shape), shape)
    return images_df.select(*RECORD_KEY, "split", "label", "image")


def _label_bytes(record_size: int) -> Column:
    """Return the first byte of each complete record in `file_bytes`, or null if there are none."""
    length = F.length("file_bytes")
    labels = F.slice(
        _map_records(record_size, _unsigned_byte), 1, int_div(length, record_size)
    )
    return when(length >= record_size, labels)


def extract_record_labels(
    files_df: DataFrame, shape: ImageShape = STANDARD_SHAPE
) -> DataFrame:
    """Return the split and label byte of every complete record, without extracting the records."""
    label = explode(_label_bytes(shape.record_bytes)).alias("label")
    return _with_file_content(files_df, shape).select("split", label)


def audit_files(files_df: DataFrame, shape: ImageShape = STANDARD_SHAPE) -> DataFrame:
    """Report each file's size, invalid label count and status. Only label bytes are inspected."""
    record_size = shape.record_bytes
    length = coalesce(F.length("file_bytes"), lit(0))
    bad_labels = F.filter(_label_bytes(record_size), lambda label: label >= N_CLASSES)
    stats_df = _with_file_content(files_df, shape).select(
        "file_id",
        col("file_bytes").isNull().alias("missing"),
        length.cast("bigint").alias("n_bytes"),
        when(length >= record_size, size(bad_labels))
        .otherwise(0)
        .cast("bigint")
        .alias("n_bad"),
    )
    if _is_file_listing(files_df):
        sum_exprs = [F.sum(name).alias(name) for name in ("n_bytes", "n_bad")]
        stats_df = stats_df.groupBy("file_id", "missing").agg(*sum_exprs)

    n_bytes, n_bad = col("n_bytes"), col("n_bad")
    trailing_bytes = (n_bytes % record_size).cast("int")
    status = (
        when(col("missing"), "missing")
        .when(n_bytes == 0, "empty")
        .when(trailing_bytes > 0, "incomplete")
        .when(n_bad > 0, "bad_labels")
        .otherwise("ok")
    )
    return stats_df.select(
        "file_id",
        n_bytes,
        floor(n_bytes / record_size).alias("n_records"),
        trailing_bytes.alias("leftover_bytes"),
        n_bad.alias("n_bad_labels"),
        status.alias("status"),
    )
