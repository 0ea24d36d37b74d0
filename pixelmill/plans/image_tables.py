"""Jobs that load and upsert source files into tables of decoded images."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from pixelmill.operators.arrivals import DEFAULT_BATCHES, arrival_windows
from pixelmill.operators.decoding import decode_images
from pixelmill.operators.fetching import (
    MAX_BROADCAST_IDS,
    filter_by_ids,
    filter_by_ids_in_batches,
)
from pixelmill.operators.ranking import get_latest_per_key
from pixelmill.runtime import (
    default_setting,
    materialize,
    new_run_folder,
    count_scan_partitions,
    spread,
)
from pixelmill.sources.folders import HadoopFileSystem
from pixelmill.sources.records import (
    LOADED,
    QUARANTINE_SCHEMA,
    RECORD_KEY,
    split_into_records,
    delivery_size,
    decode_valid_records,
    packed_image,
    sum_pixel_bytes,
)
from pixelmill.sources.store import TableStore
from pixelmill.sources.tables import FLOAT_IMAGE, read_table

logger = logging.getLogger(__name__)

IMAGE_SCHEMA = f"file_id bigint, record_no int, split string, label int, image {FLOAT_IMAGE}, pixel_sum bigint"
# Number of scan partitions per commit, which bounds the work lost if a load is interrupted.
PARTITIONS_PER_COMMIT = 20_000
VERSION_ORDER = ("written_at", "file_id")
# Compact a table once this fraction of its stored versions is deleted, so that the cost of each
# rewrite is amortized over a proportional number of changes.
MAX_DELETED_SHARE = 0.25


def load_images(
    deliveries: DataFrame, folder: str, n_commits: int | None = None
) -> TableStore:
    """Incrementally load new source files into the `images` and `quarantine` tables.

    Each file is read once and committed atomically to both tables and the `files` manifest.
    Resuming or rerunning the job opens only files that have not been loaded yet.

    The tables are append-only. If a loaded file arrives with a new timestamp, it is compared with
    its stored records and the load fails if they differ. Use `upsert_images` for files that change.
    """
    store = TableStore(
        deliveries.sparkSession,
        folder,
        files="written_at timestamp, file_id bigint",
        images=f"{IMAGE_SCHEMA}, record_hash bigint",
        quarantine=f"{QUARANTINE_SCHEMA}, record_hash bigint",
    )
    is_resumed = store.holds("files")
    loaded_files_df = store.read("files")
    n_partitions = count_scan_partitions(split_into_records(deliveries))
    n_commits = n_commits or 1 + n_partitions // PARTITIONS_PER_COMMIT
    batches = [deliveries]
    if is_resumed or n_commits > 1:
        batches = filter_by_ids_in_batches(
            deliveries, loaded_files_df, "file_id", "left_anti", n_commits
        )
    for batch_df in batches:
        _load_batch(store, batch_df, n_partitions // len(batches))
    if is_resumed:
        _validate_files_unchanged(store, deliveries, loaded_files_df)
    return store


def _load_batch(store: TableStore, deliveries: DataFrame, n_partitions: int) -> None:
    """Partition records by validity in one write and commit them with their manifest entries."""
    record = col("record")
    is_valid = col("outcome") == LOADED
    records_df = split_into_records(deliveries).select(
        *RECORD_KEY, "split", "label", "outcome", record
    )
    records_df = spread(records_df, *RECORD_KEY, n_partitions=n_partitions).withColumns(
        {
            "good": is_valid,
            "image": when(is_valid, packed_image(record)),
            "record": when(~is_valid, record),
            "record_hash": xxhash64(record),
        }
    )
    decoded_df = decode_images(records_df).withColumnRenamed("outcome", "reason")
    with HadoopFileSystem(store.spark, store.folder).scratch(
        store.folder
    ) as staging_dir:
        # Each task sorts all its decoded images unless the writer limit exceeds the two it needs.
        with default_setting(
            decoded_df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", 3
        ):
            decoded_df.write.partitionBy("good").parquet(staging_dir)
        staged_paths = {
            "images": f"{staging_dir}/good=true",
            "quarantine": f"{staging_dir}/good=false",
        }
        store.adopt(
            None, False, files=deliveries.select(*VERSION_ORDER), **staged_paths
        )


def _validate_files_unchanged(
    store: TableStore, deliveries: DataFrame, loaded_files_df: DataFrame
) -> None:
    redelivered_df = deliveries.join(loaded_files_df, "file_id", "left_semi").select(
        *VERSION_ORDER
    )
    redelivered_df = materialize(
        redelivered_df.subtract(loaded_files_df).select("file_id")
    )
    if redelivered_df.isEmpty():
        return
    compare_cols = (*RECORD_KEY, "record_hash")
    stored_df = (
        store.read("images")
        .select(*compare_cols)
        .union(store.read("quarantine").select(*compare_cols))
    )
    stored_df = stored_df.join(redelivered_df, "file_id", "left_semi")
    incoming_df = split_into_records(
        filter_by_ids(deliveries, redelivered_df, "file_id")
    )
    combined_df = stored_df.union(incoming_df.select(*RECORD_KEY, xxhash64("record")))
    changed_df = (
        combined_df.groupBy(*compare_cols)
        .count()
        .filter("count = 1")
        .select("file_id")
        .distinct()
    )
    if (
        changed_file := deliveries.select("file_id", "file_path")
        .join(changed_df, "file_id")
        .first()
    ):
        raise ValueError(
            f"files have changed since they were loaded, such as {changed_file.file_path}"
        )


def summarize_load(store: TableStore) -> DataFrame:
    """Return record counts and pixel sums per file and outcome, for source reconciliation."""
    loaded_df = store.read("images").select(
        "file_id", lit(LOADED).alias("outcome"), "pixel_sum"
    )
    byte_sum = sum_pixel_bytes(col("record"))
    return (
        loaded_df.union(store.read("quarantine").select("file_id", "reason", byte_sum))
        .groupBy("file_id", "outcome")
        .agg(count("*").alias("n_records"), F.sum("pixel_sum").alias("pixel_sum"))
    )


def image_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load source files into image and quarantine tables and return a reconciliation summary."""
    deliveries = read_table(spark, data_dir, "image_files")
    return summarize_load(
        load_images(deliveries, new_run_folder(spark, "image_table_load"))
    )


class LatestImageTable:
    """A merge-on-read table of the images from the latest version of each file path.

    A merge writes only the changes: the images of each new version, plus a row in `versions` that
    marks the superseded version as deleted. Reads filter out deleted images, and `compact` rewrites
    the table without them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        version_schema = "written_at timestamp, file_id bigint"
        self._store = TableStore(
            spark,
            folder,
            images=f"file_path string, written_at timestamp, {IMAGE_SCHEMA}",
            versions=f"file_path string, {version_schema}, deleted struct<{version_schema}>",
        )

    def read(self) -> DataFrame:
        """Return the current images. They are not shuffled unless compaction is overdue."""
        images = self._store.read("images")
        deleted_df = self._deleted()
        n_deleted = deleted_df.count()
        if n_deleted == 0:
            return images
        deleted_df = (
            broadcast(deleted_df) if n_deleted <= MAX_BROADCAST_IDS else deleted_df
        )
        return images.join(deleted_df, list(VERSION_ORDER), "left_anti").select(
            *images.columns
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert a batch, skipping files that are no newer than their path's stored version."""
        non_null_df = deliveries.filter(delivery_size(deliveries).isNotNull())
        new_versions_df = materialize(self._newer_versions(non_null_df))
        batches = filter_by_ids_in_batches(deliveries, new_versions_df, "file_id")
        n_partitions = count_scan_partitions(split_into_records(deliveries))
        for batch_df in batches:
            images = decode_valid_records(split_into_records(batch_df))
            images = images.select(
                "file_path", "written_at", *RECORD_KEY, "split", "label", "image"
            )
            images = spread(
                images, *RECORD_KEY, n_partitions=n_partitions // len(batches)
            )
            batch_versions_df = new_versions_df.join(
                batch_df.select("file_id"), "file_id", "left_semi"
            )
            self._store.append(images=decode_images(images), versions=batch_versions_df)

    def needs_compaction(self) -> bool:
        """Return whether deleted versions exceed `MAX_DELETED_SHARE` or the broadcast limit."""
        versions_df = self._store.read("versions")
        n_stored, n_deleted = versions_df.agg(count("*"), count("deleted")).first()
        logger.info("%d of %d stored versions are deleted", n_deleted, n_stored)
        return n_deleted > min(MAX_DELETED_SHARE * n_stored, MAX_BROADCAST_IDS)

    def compact(self) -> None:
        """Rewrite the active files without deleted images, so reads no longer need a join."""
        if not self._deleted().isEmpty():
            self._store.replace(images=self.read(), versions=self._versions())

    def _versions(self) -> DataFrame:
        versions_df = self._store.read("versions").drop("deleted")
        return get_latest_per_key(versions_df, "file_path", VERSION_ORDER)

    def _deleted(self) -> DataFrame:
        return (
            self._store.read("versions")
            .filter(isnotnull("deleted"))
            .select("deleted.*")
        )

    def _newer_versions(self, deliveries: DataFrame) -> DataFrame:
        version = struct(*VERSION_ORDER)
        incoming_df = deliveries.select("file_path", *VERSION_ORDER)
        stored_df = self._versions().select("file_path", version.alias("deleted"))
        return (
            get_latest_per_key(incoming_df, "file_path", VERSION_ORDER)
            .join(stored_df, "file_path", "left")
            .filter(col("deleted").isNull() | (version > col("deleted")))
        )


def upsert_images(
    deliveries: DataFrame, folder: str, n_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Upsert source files into a `LatestImageTable` in arrival order, then compact if needed."""
    table = LatestImageTable(deliveries.sparkSession, folder)
    for window in arrival_windows(deliveries, n_batches):
        table.merge(deliveries.filter(window))
    if table.needs_compaction():
        table.compact()
    return table.read()


def image_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and redelivered files into an image table and return its final state."""
    deliveries = read_table(spark, data_dir, "image_files")
    images = upsert_images(deliveries, new_run_folder(spark, "image_table_upsert"))
    return images.select("file_path", "record_no", "file_id", "label", "pixel_sum")
