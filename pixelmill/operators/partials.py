"""Aggregate a table into a few model-sized matrices.

Each task reduces its rows to partial matrices, so shuffle size depends on the model and the
number of tasks, never on the row count or the distribution of rows across groups.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from pixelmill.runtime import (
    materialize,
    small_arrow_batches,
    repartition_by_size,
    get_max_summary_tasks,
)

MERGE_FAN_IN = 64
MAX_UNMERGED_BYTES = 32 * 2**20
MAX_COLLECTED_BYTES = 48 * 2**20
MAX_RESULT_BYTES = 2**30
# Larger merges are repartitioned by size instead of using the session's shuffle partition count.
LARGE_MERGE_BYTES = 2**30
# Sending a result up to this size is cheap compared with reading one partition.
SMALL_RESULT_BYTES = 2**20

Key = tuple[int, int]
Matrices = dict[Key, np.ndarray]
MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]
SummarizeFunction = Callable[
    [Iterator[pa.RecordBatch]], Iterable[tuple[Key, np.ndarray]]
]

_SCHEMA = (
    "group_no bigint, part_no bigint, lane bigint, n_columns bigint, matrix binary"
)


def _serialize_matrices(
    matrices: Iterable[tuple[Key, np.ndarray]], lane: int
) -> Iterator[pa.RecordBatch]:
    for (group_no, part_no), matrix in matrices:
        payload = matrix.astype(np.float64, copy=False).tobytes()
        keys = dict(group_no=[group_no], part_no=[part_no], lane=[lane])
        yield pa.record_batch(dict(keys, n_columns=[matrix.shape[1]], matrix=[payload]))


def _merge_all(batches: Iterable[pa.RecordBatch], merge: MergeFunction) -> Matrices:
    merged = {}
    for batch in batches:
        for group_no, part_no, _, n_columns, payload in zip(*batch.columns):
            key = (group_no.as_py(), part_no.as_py())
            matrix = np.frombuffer(payload.as_buffer()).reshape(-1, n_columns.as_py())
            merged[key] = merge(merged[key], matrix) if key in merged else matrix
    return merged


def most_tasks(spark: SparkSession, result_bytes: int) -> int:
    """Return the task limit for aggregating a table. Tables with fewer partitions are unaffected.

    For small results, partitioning is mostly preserved so that task retries stay cheap. The limit
    is the most tasks that need no merge stage or, if that is too few, allows one more tree level.
    """
    n_tasks = get_max_summary_tasks(spark)
    if result_bytes > SMALL_RESULT_BYTES:
        return n_tasks
    max_unmerged_tasks = MAX_UNMERGED_BYTES // max(result_bytes, 1024)
    return (
        max_unmerged_tasks if max_unmerged_tasks >= n_tasks else n_tasks * MERGE_FAN_IN
    )


def reduce_partials(
    rows: DataFrame,
    summarize: SummarizeFunction,
    result_bytes: int,
    merge: MergeFunction = np.add,
    max_tasks: int | None = None,
    min_tasks: int = 1,
) -> Matrices:
    """Aggregate each partition and merge the partial matrices by key.

    `result_bytes` bounds the size of the merged result, and therefore of each partial result. While
    the partials are too large to collect, Spark tree-reduces them, grouped by key and `lane` (merge
    bucket) so that no task receives more than `MERGE_FAN_IN` matrices per key. `merge` must be
    associative and commutative. The input is never coalesced below `min_tasks` partitions.
    """
    if result_bytes > MAX_RESULT_BYTES:
        raise ValueError(
            f"a summary of {result_bytes} bytes exceeds {MAX_RESULT_BYTES} bytes"
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _serialize_matrices(summarize(batches), TaskContext.get().partitionId())

    def merge_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _serialize_matrices(_merge_all(batches, merge).items(), key[-1].as_py())

    n_buckets = max(
        min_tasks,
        min(most_tasks(rows.sparkSession, result_bytes), max_tasks or math.inf),
    )
    partials = rows.coalesce(n_buckets).mapInArrow(summarize_partition, _SCHEMA)
    keys = "group_no", "part_no", "lane"
    while n_buckets > 1 and (n_bytes := n_buckets * result_bytes) > MAX_UNMERGED_BYTES:
        n_buckets = math.ceil(n_buckets / MERGE_FAN_IN)
        partials = partials.withColumn("lane", col("lane") % n_buckets)
        if n_bytes > LARGE_MERGE_BYTES:
            partials = repartition_by_size(partials, n_bytes, *keys)
        partials = partials.groupBy(*keys).applyInArrow(merge_bucket, _SCHEMA)
    with small_arrow_batches(rows.sparkSession):
        return _merge_all(_collect_partials(partials, result_bytes), merge)


def _collect_partials(
    partials: DataFrame, result_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Collect partials to the driver, in chunks if large, because the JVM holds several copies."""
    n_chunks = math.ceil(result_bytes / MAX_COLLECTED_BYTES)
    if n_chunks <= 1:
        yield from partials.toArrow().to_batches()
        return
    chunk_col = pmod(F.hash("group_no", "part_no"), n_chunks)
    materialized = materialize(partials)
    for chunk_id in range(n_chunks):
        yield from materialized.filter(chunk_col == chunk_id).toArrow().to_batches()
