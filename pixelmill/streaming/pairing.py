"""Join a stream of feature rows with a stream of labels assigned within 24 hours of capture.

Either side can be arbitrarily late, so a stream-stream join could never evict its state. Instead,
both sides are stored in Parquet by day, and a micro-batch reads only the partitions it can match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pixelmill.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_day_number
from pixelmill.operators.fetching import filter_by_ids
from pixelmill.operators.pairing import get_valid_labels
from pixelmill.operators.skew import salted_join
from pixelmill.plans.inputs import filter_valid_features
from pixelmill.runtime import cache_scope, new_run_folder
from pixelmill.sources.store import TableStore
from pixelmill.sources.tables import read_table
from pixelmill.streaming.history import DailyHistory
from pixelmill.streaming.landing import read_landing, replay, start_query

ROW_COLUMNS = ("day", "row_id", "captured_at", "features")
LABEL_COLUMNS = ("day", "row_id", "labeled_at", "label_id", "label")
ROW_SCHEMA = "day int, row_id bigint, captured_at timestamp, features array<float>"
LABEL_SCHEMA = (
    "day int, row_id bigint, labeled_at timestamp, label_id bigint, label int"
)
PAIR_SCHEMA = "label_id bigint, row_id bigint, label int, delay_seconds bigint, features array<float>"


def get_pairing_store(spark: SparkSession, output: str) -> TableStore:
    """Return the store for the `pairs` table that `start_label_pairing` appends to."""
    return TableStore(spark, f"{output}/tables", pairs=PAIR_SCHEMA)


def join_new_pairs(
    rows: DataFrame, labels: DataFrame, old_rows: DataFrame, old_labels: DataFrame
) -> DataFrame:
    """Join rows to labels assigned 0 to 24 hours after capture, where at least one side is new.

    Old rows are filtered to the new labels' row IDs before their features are read. Every label in
    the window is output, so hot keys cannot be pre-aggregated; labels are salted across all tasks.
    """

    def union_with_flag(
        new_df: DataFrame, old_df: DataFrame, flag_col: str
    ) -> DataFrame:
        return new_df.withColumn(flag_col, lit(True)).unionByName(
            old_df.withColumn(flag_col, lit(False))
        )

    all_rows = union_with_flag(
        rows, filter_by_ids(old_rows, labels, "row_id"), "new_row"
    ).drop("day")
    pairs = salted_join(
        union_with_flag(labels, old_labels, "new_label"),
        all_rows,
        ["row_id"],
        ["label_id"],
    )
    delay_micros = unix_micros("labeled_at") - unix_micros("captured_at")
    in_window = delay_micros.between(0, SECONDS_PER_DAY * MICROS_PER_SECOND)
    delay_seconds = floor(delay_micros / MICROS_PER_SECOND).alias("delay_seconds")
    new_pairs = pairs.filter(in_window & (col("new_row") | col("new_label")))
    return new_pairs.select("label_id", "row_id", "label", delay_seconds, "features")


def _process_batch(batch_df: DataFrame, batch_id: int, output: str) -> None:
    """Commit new pairs before updating the history, so a retried batch never joins with itself."""
    spark = batch_df.sparkSession
    row_history = DailyHistory(spark, f"{output}/history/rows", ROW_SCHEMA)
    label_history = DailyHistory(spark, f"{output}/history/labels", LABEL_SCHEMA)
    is_feature_row = isnull("label_id")
    with cache_scope() as caches:
        batch_df = caches.keep(batch_df)
        day_exprs = (
            collect_set(when(condition, col("day")))
            for condition in (is_feature_row, ~is_feature_row)
        )
        row_days, label_days = map(set, batch_df.agg(*day_exprs).first())
        old_rows = row_history.read(label_days | {day - 1 for day in label_days})
        old_labels = label_history.read(row_days | {day + 1 for day in row_days})

        rows = batch_df.filter(is_feature_row).select(*ROW_COLUMNS)
        labels = batch_df.filter(~is_feature_row).select(*LABEL_COLUMNS).distinct()
        labels = caches.keep(
            labels.join(label_history.read(label_days), "label_id", "left_anti")
        )
        pairs = join_new_pairs(rows, labels, old_rows, old_labels)
        get_pairing_store(spark, output).append(batch_id, pairs=pairs)
        row_history.append(batch_id, rows, row_days)
        label_history.append(batch_id, labels, label_days)


def start_label_pairing(
    spark: SparkSession,
    row_landing: str,
    feed_landing: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each row-label pair in the join window exactly once, when both sides have arrived."""
    rows = filter_valid_features(read_landing(spark, row_landing, "training_rows"))
    rows = rows.filter(isnotnull("captured_at")).withColumn(
        "day", utc_day_number("captured_at")
    )
    labels = get_valid_labels(read_landing(spark, feed_landing, "label_feed"))
    labels = labels.withColumn("day", utc_day_number("labeled_at"))
    combined_df = rows.select(*ROW_COLUMNS).unionByName(
        labels, allowMissingColumns=True
    )
    writer = combined_df.writeStream.foreachBatch(
        lambda df, batch_id: _process_batch(df, batch_id, output)
    )
    return start_query(writer, output, interval)


def stream_label_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the training rows and label feed, joining labels assigned within a day of capture."""
    output = new_run_folder(spark, "stream_label_pairing")
    tables = {
        f"{output}/landing/{name}": read_table(spark, data_dir, name)
        for name in ("training_rows", "label_feed")
    }
    replay(tables, lambda: start_label_pairing(spark, *tables, output))
    return get_pairing_store(spark, output).read("pairs").drop("features")
