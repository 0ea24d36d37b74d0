"""Jobs that encode and decode labels, and join or upsert a label feed into the training rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from pixelmill.functions.labels import (
    one_hot_encode,
    is_valid_class,
    one_hot_positions,
    format_positions,
)
from pixelmill.operators.arrivals import DEFAULT_BATCHES, arrival_windows
from pixelmill.operators.pairing import (
    LABEL_ORDER,
    get_latest_labels,
    join_labels,
    get_rejected_labels,
)
from pixelmill.operators.ranking import get_latest_per_key
from pixelmill.plans.inputs import read_valid_feature_rows
from pixelmill.runtime import materialize, new_run_folder
from pixelmill.sources.store import TableStore
from pixelmill.sources.tables import SCHEMAS, read_table

logger = logging.getLogger(__name__)


def count_invalid_labels(rows: DataFrame) -> int:
    """Count the rows whose `label` is non-null and not a valid class."""
    return rows.filter(~is_valid_class(col("label"))).count()


def label_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode labels as +1/-1 target vectors, and log how many lie outside the classes."""
    labels_df = read_table(spark, data_dir, "labeled_images").select(
        "image_id", "label"
    )
    n_invalid = count_invalid_labels(labels_df)
    level = logging.WARNING if n_invalid else logging.INFO
    logger.log(level, "%d labels lie outside the classes", n_invalid)
    return labels_df.withColumn("indicators", one_hot_encode(col("label")))


def decode_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode indicator vectors to 1-based class indices, as an array and a formatted string."""
    positions = one_hot_positions(col("indicators")).alias("positions")
    decoded_df = read_table(spark, data_dir, "label_feed").select("label_id", positions)
    return decoded_df.withColumn("line", format_positions(col("positions")))


def pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid feature vector to its latest valid label from the feed."""
    features_df = read_valid_feature_rows(spark, data_dir).select("row_id", "features")
    joined_df = join_labels(features_df, read_table(spark, data_dir, "label_feed"))
    return joined_df.select("row_id", "label_id", "label", "features")


class TrainingTable:
    """A merge-on-read copy of the training rows that supports upserting late and corrected labels.

    `merge` appends only labels that are newer than a row's current label, so it never reads or
    rewrites the features. `read` applies these updates to the base rows. `compact` rewrites the
    base rows with the updates applied; run it as a separate step before a series of fits.
    """

    def __init__(self, spark: SparkSession, folder: str):
        version_schema = "labeled_at timestamp, label_id bigint"
        self._store = TableStore(
            spark,
            f"{folder}/table",
            rows=f"{SCHEMAS['training_rows']}, original_label int, {version_schema}",
            labels=f"row_id bigint, {version_schema}, label int",
        )
        quarantine_schema = f"{SCHEMAS['label_feed']}, reason string"
        self._quarantine = TableStore(
            spark, f"{folder}/quarantine", feed=quarantine_schema
        )

    def create(self, rows: DataFrame) -> None:
        """Create the table from the training rows if it does not already exist."""
        if not self._store.holds("rows"):
            tracking_columns = {
                "original_label": col("label"),
                "labeled_at": lit(None).cast("timestamp"),
                "label_id": lit(None).cast("bigint"),
            }
            self._store.replace(rows=rows.withColumns(tracking_columns))

    def read(self) -> DataFrame:
        """Return the rows with their latest `label`; `label_id` is null for original labels."""
        base_df = self._store.read("rows")
        if self._store.is_compact():
            return base_df
        label_columns = (*LABEL_ORDER, "label")
        latest_df = get_latest_per_key(
            self._store.read("labels"), "row_id", LABEL_ORDER
        )
        updates_df = latest_df.select("row_id", struct(*label_columns).alias("update"))
        merged_columns = {
            name: coalesce(f"update.{name}", name) for name in label_columns
        }
        return (
            base_df.join(updates_df, "row_id", "left")
            .withColumns(merged_columns)
            .drop("update")
        )

    def quarantine(self) -> DataFrame:
        """Return the deduplicated rejected feed rows, with `reason` 'invalid' or 'unmatched'."""
        return self._quarantine.read("feed")

    def merge(self, feed: DataFrame) -> None:
        """Upsert a batch of the feed. Idempotent and independent of ordering and batching.

        The stored table is pruned to its ID and label version columns, then joined once to the
        latest incoming label for each ID.
        """
        version = struct(*LABEL_ORDER)
        base_df, updates_df = (
            self._store.read(name).select("row_id", version.alias("current"))
            for name in ("rows", "labels")
        )
        source_df = get_latest_labels(feed)
        matched_df = source_df.join(base_df.union(updates_df), "row_id").groupBy(
            *source_df.columns
        )
        matched_df = materialize(matched_df.agg(F.max("current").alias("current")))
        newer_df = matched_df.filter(version > col("current"))
        rejected_df = get_rejected_labels(feed, matched_df)
        self._quarantine.append(
            feed=rejected_df.join(self.quarantine(), "label_id", "left_anti")
        )
        self._store.append(labels=newer_df.drop("current"))

    def compact(self) -> None:
        """Rewrite the base rows with label updates applied, so fits can read without a join."""
        if not self._store.is_compact():
            self._store.replace(rows=self.read())


def upsert_labels(
    rows: DataFrame, feed: DataFrame, folder: str, n_batches: int = DEFAULT_BATCHES
) -> TrainingTable:
    """Upsert a label feed, in arrival order, into a `TrainingTable` created from `rows`."""
    table = TrainingTable(rows.sparkSession, folder)
    table.create(rows)
    for window in arrival_windows(feed, n_batches):
        table.merge(feed.filter(window))
    return table


def label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected labels into a stored training table and flag changed labels."""
    rows, feed = (
        read_table(spark, data_dir, name) for name in ("training_rows", "label_feed")
    )
    table = upsert_labels(rows, feed, new_run_folder(spark, "label_upsert"))
    is_changed = ~col("label").eqNullSafe(col("original_label"))
    return table.read().select(
        "row_id", "label", "label_id", is_changed.alias("changed")
    )
