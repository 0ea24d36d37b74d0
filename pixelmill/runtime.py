"""Spark session utilities for parallelism, shared working storage and named caches."""

import math
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUMMARY_TASKS_PER_SLOT = 4
# Spark's default scan partition size and maximum row size.
SCAN_PARTITION_BYTES = 128 * 2**20
MAX_ROW_BYTES = 2 * 2**30
PARTITION_BYTES = 64 * 2**20
ARROW_BATCH_BYTES = 4 * 2**20


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently.

    With dynamic allocation, only a few executors may have started, so the shuffle partition count
    is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_max_summary_tasks(spark: SparkSession) -> int:
    """Return the task limit for stages that emit one fixed-size partial aggregate per task: low
    enough to merge the results quickly, and high enough to absorb stragglers and retries.
    """
    return SUMMARY_TASKS_PER_SLOT * task_slots(spark)


def count_scan_partitions(rows: DataFrame) -> int:
    """Return the scan's partition count as a proxy for its size, or 0 for a streaming DataFrame.

    Call this before any join or aggregation, which Spark would execute to determine the count.
    """
    return 0 if rows.isStreaming else rows.rdd.getNumPartitions()


def repartition_by_size(rows: DataFrame, n_bytes: int, *keys: str) -> DataFrame:
    """Repartition an estimated `n_bytes` into small partitions, the same number per task slot."""
    slots = task_slots(rows.sparkSession)
    return rows.repartition(
        slots * max(1, math.ceil(n_bytes / (slots * PARTITION_BYTES))), *keys
    )


def spread(rows: DataFrame, *keys: str, n_partitions: int | None = None) -> DataFrame:
    """Repartition evenly so that one large input file does not skew an expensive stage.

    Uses `n_partitions`, or the scan's partition count by default, with at least one partition per
    task slot. Hash partitioning on a unique key is deterministic across task retries. The shuffle
    is skipped if the scan is too large for any single file to cause significant skew.
    """
    slots = task_slots(rows.sparkSession)
    target_partitions = (
        count_scan_partitions(rows) if n_partitions is None else n_partitions
    )
    if target_partitions * SCAN_PARTITION_BYTES >= slots * MAX_ROW_BYTES:
        return rows
    return rows.repartition(max(slots, target_partitions), *keys)


def ensure_min_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition similarly sized rows only if the scan has fewer partitions than task slots."""
    slots = task_slots(rows.sparkSession)
    return (
        rows if count_scan_partitions(rows) >= slots else rows.repartition(slots, *keys)
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temporary one.

    Jobs that need it should call this before their first pass to fail fast if it is not configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="pixelmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique output path in the shared folder for one job run."""
    return f"{get_shared_folder(spark)}/pixelmill/{job}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows to the shared folder to survive cache eviction and executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone the session with config overrides that are isolated from other queries."""
    session = spark.newSession()
    current_conf = session.conf.getAll
    for name, value in (spark.conf.getAll | settings).items():
        if current_conf.get(name) != value:
            session.conf.set(name, value)
    return session


@contextmanager
def default_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Set a session config value for the duration of the block, unless it is already set.

    The value is visible to other threads, so use this only for settings that do not affect results.
    """
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the size of Arrow batches sent to Python workers for the duration of the block.

    Each task holds several off-heap copies of a batch, in both the JVM and Python. At Spark's
    default batch size, images and feature vectors would use gigabytes of executor memory.
    """
    return default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )


def create_arrow_table(schema: str, **columns: Sequence) -> pa.Table:
    """Create a small Arrow table with a Spark DDL schema. It is empty if no columns are given."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return (
        pa.table(columns, schema=arrow_schema)
        if columns
        else arrow_schema.empty_table()
    )


def create_small_dataframe(
    spark: SparkSession, schema: str, **columns: Sequence
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as model weights or cluster centers."""
    return spark.createDataFrame(create_arrow_table(schema, **columns), schema)


def build_key_grid(spark: SparkSession, **choices: Sequence) -> DataFrame:
    """Build the Cartesian product of key values, so that reports can include empty groups."""
    grid_df = spark.range(1, numPartitions=1)
    for name, values in choices.items():
        if isinstance(values, range):
            array_col = sequence(lit(values[0]), lit(values[-1]), lit(values.step))
        else:
            array_col = lit(list(values))
        grid_df = grid_df.withColumn(name, explode(array_col))
    return grid_df.select(*choices)


class CacheRegistry:
    """Tracks cached DataFrames, exposing named ones as temp views `<prefix><name>` until released.

    The prefix is unique by default. Views created outside this registry are never replaced.
    """

    def __init__(self, prefix: str | None = None):
        self.prefix = f"run_{uuid.uuid4().hex}_" if prefix is None else prefix
        self._cached: list[DataFrame] = []
        self._views: dict[str, SparkSession] = {}

    def keep(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Persist a DataFrame to memory and disk. Lost partitions are recomputed from lineage."""
        self._cached.append(rows.persist())
        return rows if name is None else self.name(rows, name)

    def name(self, rows: DataFrame, name: str) -> DataFrame:
        """Register a cached DataFrame, or a subset of it, as a temp view without caching again."""
        view = self.prefix + name
        (rows.createOrReplaceTempView if view in self._views else rows.createTempView)(
            view
        )
        self._views[view] = rows.sparkSession
        return rows

    def table(self, name: str) -> DataFrame:
        """Return the DataFrame registered under `name`."""
        view = self.prefix + name
        return self._views[view].table(view)

    def release(self) -> None:
        """Unpersist all tracked DataFrames and drop their temp views."""
        while self._cached:
            self._cached.pop().unpersist()
        while self._views:
            name, spark = self._views.popitem()
            spark.catalog.dropTempView(name)


@contextmanager
def cache_scope(caches: CacheRegistry | None = None) -> Iterator[CacheRegistry]:
    """Yield the caller's registry without releasing it, or a new one that is released on exit."""
    local_caches = CacheRegistry()
    try:
        yield caches or local_caches
    finally:
        local_caches.release()
