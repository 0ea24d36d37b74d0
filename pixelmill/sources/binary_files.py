"""Binary image file I/O. Files are read in record-aligned chunks to support any file size.

Spark's `binaryFile` source cannot split files, is limited to 2 GiB per file and skips empty files,
so tasks list the folders and read byte ranges directly.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from pixelmill.layout import STANDARD_SHAPE, ImageShape
from pixelmill.runtime import (
    SCAN_PARTITION_BYTES,
    materialize,
    create_small_dataframe,
    task_slots,
)
from pixelmill.sources.folders import HadoopFileSystem

CHUNK_BYTES = 4 * 2**20

_URI_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?P<host>//[^/]*)?(?P<path>/.*)", re.DOTALL
)
# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ENTRY_SCHEMA = "address string, n_bytes bigint, modified_micros bigint"


class FileSystemCache(dict):
    """A per-task cache of PyArrow file systems, keyed by root URI."""

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a Hadoop URI to a PyArrow file system and a path within it."""
        scheme, host, path = _URI_PATTERN.fullmatch(uri).groups()
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{host or '//'}/"
        if root_uri not in self:
            self[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, prefix = self[root_uri]
        return filesystem, prefix.rstrip("/") + path


def _expand_directories(entries_df: DataFrame, recursive: bool) -> DataFrame:
    """Replace each entry of unknown size with its file metadata or its directory listing.

    Like Spark, this skips names that start with a dot or an underscore.
    """

    def list_entries(fs_cache: FileSystemCache, uri: str) -> Iterator[tuple]:
        filesystem, path = fs_cache.locate(uri)
        file_infos = [filesystem.get_file_info(path)]
        if not file_infos[0].is_file:
            file_infos = filesystem.get_file_info(
                fs.FileSelector(path, recursive=recursive)
            )
        for info in file_infos:
            relative_path = info.path[len(path) :]
            if re.search("/[._]", relative_path):
                continue
            if info.is_file:
                yield uri + relative_path, info.size, info.mtime_ns // 1000
            elif not recursive:
                yield uri + relative_path, None, None

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for batch in batches:
            yield batch.filter(batch["n_bytes"].is_valid())
            for uri in batch["address"].filter(batch["n_bytes"].is_null()).to_pylist():
                if rows := list(list_entries(fs_cache, uri)):
                    yield pa.record_batch(list(zip(*rows)), schema=batch.schema)

    repartitioned_df = entries_df.repartition(
        task_slots(entries_df.sparkSession), "address"
    )
    return repartitioned_df.mapInArrow(expand_partition, _ENTRY_SCHEMA)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot the listing of a file, folder or glob, one row per file, without reading contents.

    `file_id` is a hash of the fully qualified URI only. Versions of the same file share a
    `file_id` and differ in `written_at`, their modification time.
    """
    root_uris = HadoopFileSystem(spark, path).matches(path)
    nulls = [None] * len(root_uris)
    entries_df = create_small_dataframe(
        spark, _ENTRY_SCHEMA, address=root_uris, n_bytes=nulls, modified_micros=nulls
    )
    files_df = materialize(
        _expand_directories(
            _expand_directories(entries_df, recursive=False), recursive=True
        )
    )
    modified_at = timestamp_micros("modified_micros")
    return files_df.select(
        xxhash64("address").alias("file_id"),
        col("address").alias("file_path"),
        modified_at.alias("written_at"),
        modified_at.alias("arrived_at"),
        "address",
        "n_bytes",
    )


def read_chunks(
    files_df: DataFrame,
    shape: ImageShape = STANDARD_SHAPE,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read files in record-aligned chunks; only a file's last chunk can have trailing bytes.

    An empty file yields one empty chunk. `address` and `n_bytes` are replaced by `file_bytes` and
    `first_record`, the index of the chunk's first record within its file. Only chunk metadata is
    shuffled, never file contents.
    """
    record_bytes = shape.record_bytes
    records_per_chunk = max(1, piece_bytes // record_bytes)
    total_bytes = files_df.agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = max(
        task_slots(files_df.sparkSession), total_bytes // SCAN_PARTITION_BYTES
    )

    last_record = floor(greatest(col("n_bytes") - 1, lit(0)) / record_bytes).cast("int")
    chunk_starts = sequence(lit(0), last_record, lit(records_per_chunk))
    chunks_df = files_df.withColumn("first_record", explode(chunk_starts)).drop(
        "n_bytes"
    )
    metadata_fields = [field for field in chunks_df.schema if field.name != "address"]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for batch in batches:
            metadata = batch.drop_columns("address")
            ranges = zip(
                batch["address"].to_pylist(), batch["first_record"].to_pylist()
            )
            buffer, buffered_bytes = [], 0
            for end, (uri, first_record) in enumerate(ranges, start=1):
                filesystem, path = fs_cache.locate(uri)
                with filesystem.open_input_file(path) as file:
                    offset = first_record * record_bytes
                    length = min(records_per_chunk * record_bytes, file.size() - offset)
                    buffer.append(file.read_at(length, offset))
                buffered_bytes += length
                if buffered_bytes >= piece_bytes or end == len(batch):
                    metadata_slice = metadata[end - len(buffer) : end]
                    yield metadata_slice.append_column(
                        "file_bytes", pa.array(buffer, pa.binary())
                    )
                    buffer, buffered_bytes = [], 0

    schema = StructType([*metadata_fields, StructField("file_bytes", BinaryType())])
    return chunks_df.repartition(n_tasks, "address", "first_record").mapInArrow(
        read_partition, schema
    )


def write_records(records_df: DataFrame, folder: str) -> int:
    """Write each `record` to the existing subfolder for its `split` and return the record count.

    Each task writes one temporary file per split and renames it on completion, so a retried task
    overwrites its own output.
    """
    output_uri = HadoopFileSystem(records_df.sparkSession, folder).create(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystemCache().locate(output_uri)
        temp_name = f"_pending-{uuid.uuid4().hex}"
        streams = {}
        n_records = 0
        with ExitStack() as stack:
            for batch in batches:
                for split, record in zip(batch["split"].to_pylist(), batch["record"]):
                    if split not in streams:
                        stream = filesystem.open_output_stream(
                            f"{root}/{split}/{temp_name}", None, 2**20
                        )
                        streams[split] = stack.enter_context(stream)
                    streams[split].write(record.as_buffer())
                n_records += len(batch)
        final_name = f"part-{TaskContext.get().partitionId():06d}.bin"
        for split in streams:
            filesystem.move(
                f"{root}/{split}/{temp_name}", f"{root}/{split}/{final_name}"
            )
        yield pa.record_batch({"n_records": [n_records]})

    counts_df = records_df.select("split", "record").mapInArrow(
        write_partition, "n_records bigint"
    )
    return counts_df.agg(F.sum("n_records")).first()[0] or 0
