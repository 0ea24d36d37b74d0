"""Salted joins and group aggregations for skewed keys.

Each row's salt is a hash of other columns, and a key's data is replicated only to the salt buckets
its rows use. A hot key is thus spread across all tasks, while a rare key is not replicated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import pmod, xxhash64

from pixelmill.runtime import task_slots

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def get_num_salt_buckets(spark: SparkSession) -> int:
    """Return the number of salt buckets to spread a hot key across."""
    return max(task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def _add_salt(rows: DataFrame, salt_cols: Sequence[Column | str]) -> DataFrame:
    salt = pmod(xxhash64(*salt_cols), get_num_salt_buckets(rows.sparkSession))
    return rows.withColumn("salt", salt.cast("int"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join skewed rows to a lookup table with few rows per key. `how` must be inner or left."""
    salted = _add_salt(rows, salt_cols)
    salted_lookup = (
        salted.select(*join_keys, "salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "salt"], how).drop("salt")


def with_group_aggregates(
    rows: DataFrame,
    group_keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    having: Column | None = None,
    **totals: AggregateSpec,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy `having`.

    Each entry in `totals` pairs `F.sum`, `F.min` or `F.max` with a column. Rows with a null key are
    dropped. The final window aggregation reads one row per salt, regardless of group size.
    """
    salted = _add_salt(rows, salt_cols)
    partial_aggs = salted.groupBy(*group_keys, "salt").agg(
        *(agg_func(column).alias(name) for name, (agg_func, column) in totals.items())
    )
    window = Window.partitionBy(*group_keys)
    final_aggs = partial_aggs.withColumns(
        {name: agg_func(name).over(window) for name, (agg_func, _) in totals.items()}
    )
    if having is not None:
        final_aggs = final_aggs.filter(having)
    return salted.join(final_aggs, [*group_keys, "salt"]).drop("salt")
