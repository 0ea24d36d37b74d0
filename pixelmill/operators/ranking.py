"""Ranking and ordering operators that stay parallel under key skew."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, struct

from pixelmill.runtime import materialize, get_max_summary_tasks


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the highest `order_by` per key. Each task shuffles one row per key."""
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    latest = df.groupBy(key).agg(F.max(struct(*order_by, *other_cols)).alias("newest"))
    return latest.select(key, "newest.*").select(*df.columns)


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number as `place`.

    Spark also applies a small row number limit before the shuffle, so each task shuffles only its
    local top rows for each group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def get_first_n_matching(
    df: DataFrame, key: str, condition: Column, n: int
) -> DataFrame:
    """Return the first `n` rows that match `condition`, ordered by the unique `key`.

    A key-only scan finds a cutoff covering the first `2 * n` rows. If enough of them match, the
    other columns are read only for those rows; otherwise this falls back to a full table scan.
    """
    keys = df.select(key).coalesce(get_max_summary_tasks(df.sparkSession))
    n_candidates, cutoff = (
        keys.orderBy(key).limit(2 * n).agg(count(key), F.max(key)).first()
    )
    matching = df.filter(condition)
    if n_candidates == 2 * n:
        within_cutoff = matching.filter(col(key) <= cutoff)
        matching = within_cutoff if within_cutoff.count() >= n else matching
    return matching.orderBy(key).limit(n)


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over all preceding rows. `order_by` must be unique.

    Rows are range-partitioned, and each partition adds its running sum to the total of the earlier
    partitions. Range bounds come from sampling, so the partitions are materialized to pin them.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    totals = dict(partitioned.groupBy("range_no").agg(F.sum(value_col)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    offset_array = expr(
        "array({})".format(", ".join(f"{offset}L" for offset in offsets))
    )
    window = Window.partitionBy("range_no").orderBy(*order_by)
    total = (
        offset_array[col("range_no")] + F.sum(value_col).over(window) - col(value_col)
    )
    return partitioned.withColumn(output_col, total).drop("range_no")
