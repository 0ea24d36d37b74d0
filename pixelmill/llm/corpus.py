"""Helpers for reading a data folder's text tables and taking bounded samples of their labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from pixelmill.runtime import materialize
from pixelmill.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table in a data folder, such as `documents` or `labels`."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def sanitize_text(col_name: str = "text") -> Column:
    """Apply `text_or_empty` and replace invalid UTF-8 so that Arrow and Python can read the text."""
    return make_valid_utf8(text_or_empty(col_name))


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256, to shuffle in place of the full text."""
    return unhex(substring(sha2(text, 256), 1, 32))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether CRC-32(`doc_id` as a string) mod `n_folds` equals `fold`. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def in_hash_sample(sample_size: int, n_rows: int, *keys: Column | str) -> Column:
    """Check whether a row is in a key-hashed sample of about `sample_size` out of `n_rows` rows."""
    scale = 2**53
    return pmod(xxhash64(*keys), scale) < scale * (sample_size / max(n_rows, 1))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` already-distinct rows into one partition, in deterministic order."""
    df = materialize(df)
    sampled = df.filter(in_hash_sample(max_rows, df.count(), *df.columns))
    return sampled.orderBy(xxhash64(*df.columns)).limit(max_rows)


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a `bounded_sample` of (doc_id, label) that is small enough to broadcast.

    Only labels 0 and 1 are used. Documents with conflicting labels are excluded, and repeated
    labels are deduplicated.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
    )
    return bounded_sample(
        consistent_labels.select("doc_id", col("label").cast("int")), max_rows
    )
