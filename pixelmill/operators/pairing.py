"""Join feature rows with labels that arrive in a separate feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from pixelmill.functions.labels import one_hot_decode
from pixelmill.operators.ranking import get_latest_per_key
from pixelmill.operators.skew import salted_join

# Sort key for deduplicating a row's labels; the label with the highest key is kept.
LABEL_ORDER = ("labeled_at", "label_id")


def is_valid_label() -> Column:
    """Check that a feed row has a timestamp and indicates exactly one class."""
    return col("labeled_at").isNotNull() & one_hot_decode(col("indicators")).isNotNull()


def get_valid_labels(feed: DataFrame) -> DataFrame:
    """Return the valid feed rows that have a `row_id`, with the decoded class as `label`."""
    valid = feed.filter(col("row_id").isNotNull() & is_valid_label())
    return valid.select(
        "row_id", *LABEL_ORDER, one_hot_decode(col("indicators")).alias("label")
    )


def get_rejected_labels(feed: DataFrame, df: DataFrame) -> DataFrame:
    """Return the feed rows that are invalid or have no match in `df`, deduplicated by `label_id`.

    `reason` is 'invalid' or 'unmatched'. Salting spreads hot and null join keys across all tasks.
    """
    known_ids = df.select("row_id", lit(True).alias("is_known"))
    joined = salted_join(feed, known_ids, ["row_id"], ["label_id"], "left")
    rejected = joined.filter(isnull("is_known") | ~is_valid_label()).select(
        *feed.columns
    )
    reason = when(is_valid_label(), "unmatched").otherwise("invalid")
    return rejected.dropDuplicates(["label_id"]).withColumn("reason", reason)


def get_latest_labels(feed: DataFrame) -> DataFrame:
    """Return the latest valid label per `row_id`, breaking ties by highest `label_id`."""
    return get_latest_per_key(get_valid_labels(feed), "row_id", LABEL_ORDER)


def join_labels(features: DataFrame, feed: DataFrame) -> DataFrame:
    """Inner join feature rows with their latest valid label, adding `label_id` and `label`.

    The feed is deduplicated by `row_id` first, so a row with many labels cannot skew the join.
    """
    return features.join(get_latest_labels(feed).drop("labeled_at"), "row_id")
