"""Filter a table of wide rows by ID, using broadcast semi joins to avoid shuffling the rows."""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, broadcast, col, expr, pmod, xxhash64

from pixelmill.runtime import materialize

# Maximum number of IDs per broadcast (about 30 MB).
MAX_BROADCAST_IDS = 2_000_000
# Number of hash buckets for input files. Buckets with no matching rows are pruned.
FILE_GROUPS = 4096


def filter_by_ids_in_batches(
    rows: DataFrame,
    ids: DataFrame,
    key: str,
    how: str = "left_semi",
    min_batches: int = 1,
) -> list[DataFrame]:
    """Return batches of rows whose key is in `ids`, or not in `ids` if `how` is "left_anti".

    Matches are found by joining only the keys. Batches cover whole input files where possible,
    each with few enough keys to broadcast. Returns an empty list if no rows are selected.
    """
    file_bucket = pmod(xxhash64(_source_file_or_key(rows, key)), FILE_GROUPS)
    key_buckets_df = rows.select(key, file_bucket.alias("file_group")).distinct()
    selected_df = materialize(key_buckets_df.join(ids.select(key).distinct(), key, how))
    counts = dict(selected_df.groupBy("file_group").count().collect())
    batch_size = min(MAX_BROADCAST_IDS, math.ceil(sum(counts.values()) / min_batches))

    batches = []
    for buckets in _pack_batches(counts, batch_size):
        bucket_ids = expr(f"array({', '.join(f'{bucket}L' for bucket in buckets)})")
        n_slices = math.ceil(sum(map(counts.get, buckets)) / batch_size)
        for slice_no in range(n_slices):
            in_slice = pmod(F.hash(key), n_slices) == slice_no
            keys_df = selected_df.filter(
                array_contains(bucket_ids, col("file_group")) & in_slice
            )
            pruned_df = rows.filter(array_contains(bucket_ids, file_bucket))
            batches.append(
                pruned_df.join(broadcast(keys_df.select(key)), key, "left_semi")
            )
    return [batch_df.select(*rows.columns) for batch_df in batches]


def filter_by_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Union all batches from `filter_by_ids_in_batches` into one DataFrame."""
    return reduce(
        DataFrame.union, filter_by_ids_in_batches(rows, ids, key), rows.limit(0)
    )


def _source_file_or_key(rows: DataFrame, key: str) -> Column:
    """Return the source file path, which Spark can prune on, or the key if it is unavailable."""
    try:
        return rows.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return col(key)


def _pack_batches(counts: dict[int, int], batch_size: int) -> Iterator[list[int]]:
    """Pack buckets into batches of up to `batch_size` keys; oversized buckets get their own."""
    buckets, total = [], 0
    for bucket, count in sorted(counts.items()):
        if buckets and total + count > batch_size:
            yield buckets
            buckets, total = [], 0
        buckets.append(bucket)
        total += count
    if buckets:
        yield buckets
