"""Tests for binary file sources, table commits, parameter storage and JSON exports."""

import os

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array_repeat, lit, raise_error, spark_partition_id

from pixelmill.functions.random import in_sample
from pixelmill.layout import ImageShape
from pixelmill.plans import files
from pixelmill.sources import parameters
from pixelmill.sources.binary_files import list_files, read_chunks
from pixelmill.sources.json_lines import export_json
from pixelmill.sources.records import (
    RECORD_KEY,
    audit_files,
    split_into_records,
    read_deliveries,
)
from pixelmill.sources.store import TableStore
from tests.support import made_up


def test_record_decodes_as_label_and_unsigned_byte_planes(spark, tmp_path):
    (tmp_path / "tiny 100% é.bin").write_bytes(bytes.fromhex("07 01 02 03 04 80 FF 09"))
    images_df, n_incomplete = files.scan_images(
        list_files(spark, str(tmp_path)), ImageShape(1, 2, 3)
    )
    assert images_df.select("label", "pixels").collect() == [
        (7, [1, 3, 128, 2, 4, 255])
    ]
    assert n_incomplete == 1


@pytest.mark.parametrize("piece_bytes", [1, 10_000, 10**7])
def test_files_round_trip_at_any_chunk_size(spark, tmp_path, piece_bytes):
    # Two of these synthetic files are intentionally truncated.
    contents = {
        "a.bin": made_up.make_records(9, 0),
        "b.bin": made_up.make_records(7, 9)[:-5],
        "c.bin": b"\1",
    }
    for name, content in (contents | {"empty.bin": b""}).items():
        (tmp_path / name).write_bytes(content)
    chunks_df = read_chunks(list_files(spark, str(tmp_path)), piece_bytes=piece_bytes)
    records = split_into_records(chunks_df).orderBy("record_no").collect()
    for name, content in contents.items():
        file_records = [row for row in records if row.file_path.endswith(name)]
        assert [row.record_no for row in file_records] == list(range(len(file_records)))
        assert b"".join(row.record for row in file_records) == content


def test_large_file_is_split_across_tasks_and_audited_as_one_file(spark, tmp_path):
    # Synthetic file with an invalid label on every tenth record and two trailing bytes.
    content = (made_up.make_records(9, 0) + bytes([77] * 3073)) * 1400 + b"ab"
    (tmp_path / "large.bin").write_bytes(content)
    deliveries_df = read_deliveries(spark, str(tmp_path / "large.bin"))
    assert (
        split_into_records(deliveries_df)
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    audit_rows = audit_files(deliveries_df).drop("file_id").collect()
    assert audit_rows == [(14_000 * 3073 + 2, 14_000, 2, 1400, "incomplete")]


def test_audit_identifies_files_by_full_path_and_includes_empty_files(spark, tmp_path):
    contents = {
        "mon/delivery_1.bin": made_up.make_records(5, 0),
        "tue/late/delivery_1.bin": made_up.make_records(7, 5),
        "empty.bin": b"",
        "_hidden/delivery_1.bin": b"\1",
        "tue/.delivery_1.bin.crc": b"\1",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    audit_df = audit_files(read_deliveries(spark, str(tmp_path))).select(
        "n_records", "status"
    )
    assert sorted(audit_df.collect()) == [(0, "empty"), (5, "ok"), (7, "ok")]
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "wed"))


def test_sample_is_independent_of_file_modification_time(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(made_up.make_records(60, 0))

    def sample_keys() -> list:
        records_df = split_into_records(read_deliveries(spark, str(tmp_path)))
        return sorted(
            records_df.filter(in_sample(0.2, *RECORD_KEY)).select(*RECORD_KEY).collect()
        )

    original_keys = sample_keys()
    os.utime(tmp_path / "a.bin", (1000, 1000))
    assert sample_keys() == original_keys != []


def test_first_image_is_found_after_many_truncated_files(spark):
    truncated = [
        made_up.make_delivery(i, f"a/{i}", b"\1")
        for i in range(2 * files.NUM_CANDIDATE_FILES)
    ]
    valid = [
        made_up.make_delivery(100 + i, f"b/{-i}", made_up.make_records(2, i))
        for i in (3, 4)
    ]
    deliveries_df = spark.createDataFrame(
        made_up.table("image_files", truncated + valid)
    )
    assert files.get_first_image_per_split(deliveries_df).select(
        "file_id", "label"
    ).collect() == [(103, 3)]


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), left="id bigint", right="id bigint")
    failing_df = spark.range(1).select(
        raise_error("stopped").cast("bigint").alias("id")
    )
    with pytest.raises(SparkRuntimeException):
        store.append(0, left=spark.range(5), right=failing_df)
    assert store.read("left").count() == 0

    for commit_id in (0, 0, 1):
        store.append(commit_id, left=spark.range(2), right=spark.range(3))
    assert (store.read("left").count(), store.read("right").count()) == (4, 6)
    snapshot_df = store.read("left")
    store.replace(left=spark.range(1))
    assert (snapshot_df.count(), store.read("left").count(), store.holds("right")) == (
        4,
        1,
        False,
    )


def test_json_export_requires_overwrite_for_existing_directory(spark, tmp_path):
    output_dir = str(tmp_path / "export")
    assert export_json(spark.range(3), output_dir).count() == 3
    with pytest.raises(FileExistsError):
        export_json(spark.range(1), output_dir)
    assert export_json(spark.range(1), output_dir, overwrite=True).collect() == [(0,)]
    (backup_dir,) = tmp_path.glob("export.replaced-*")
    assert spark.read.json(str(backup_dir)).count() == 3


def test_parameters_round_trip_and_enforce_row_limit(spark, tmp_path, monkeypatch):
    filters = parameters.generate_random_filters(spark, 5, seed=3)
    assert np.array_equal(
        parameters.generate_random_filters(spark, 2, seed=3), filters[:2]
    )
    parameters.FILTER_BANKS.save(spark, str(tmp_path), "mine", filters)
    assert np.array_equal(
        parameters.FILTER_BANKS.load(spark, str(tmp_path), "mine"), filters
    )
    with pytest.raises(KeyError):
        parameters.FILTER_BANKS.load(spark, str(tmp_path), "other")
    monkeypatch.setattr(parameters, "MAX_PARAMETER_ROWS", 4)
    with pytest.raises(ValueError, match="limited"):
        parameters.FILTER_BANKS.load(spark, str(tmp_path), "mine")


def test_oversized_parameters_are_rejected_before_collect(spark, monkeypatch):
    df = spark.range(3).select(lit("wide"), "id", array_repeat(lit(1.0), 100))
    monkeypatch.setattr(parameters, "MAX_PARAMETER_BYTES", 2000)
    monkeypatch.setattr(
        type(df), "toArrow", lambda _: pytest.fail("the values were fetched")
    )
    with pytest.raises(ValueError, match="limited"):
        parameters.collect_matrices(df)
