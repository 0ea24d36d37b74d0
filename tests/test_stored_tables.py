"""Tests for jobs that write tables: stored output, crash recovery, idempotency and batching."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import VectorUDT

from pixelmill.operators import fetching
from pixelmill.operators.stages import PooledConvolution
from pixelmill.plans import linear_fits
from pixelmill.plans.filters import conv_feature_store, store_features
from pixelmill.plans.image_tables import LatestImageTable, load_images, upsert_images
from pixelmill.plans.images import validate_images
from pixelmill.plans.labels import TrainingTable, upsert_labels
from pixelmill.plans.vectors import build_feature_table
from pixelmill.sources.folders import HadoopFileSystem
from pixelmill.sources.parameters import FILTER_BANKS
from pixelmill.sources.records import read_deliveries
from pixelmill.sources.tables import read_table
from tests.support import made_up
from tests.support.brute_force import BruteForce
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.executions import watch
from tests.support.made_up import (
    make_timestamp,
    make_delivery,
    make_indicator_vector,
    make_records,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_rows_per_file(base_dir: Path, table_name: str) -> dict[Path, int]:
    """Return the row count of each of a table's Parquet files, across all commits."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in base_dir.rglob(f"{table_name}/*.parquet")
    }


def test_resumed_load_stores_every_byte_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    deliveries_df = read_table(spark, awkward_dir, "image_files")
    original_rename = HadoopFileSystem.rename

    def fail_before_second_commit(fs, source, target):
        if target.endswith("1"):
            raise InterruptedError
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "rename", fail_before_second_commit)
        load_images(deliveries_df, str(tmp_path), n_commits=3)
    load_images(deliveries_df, str(tmp_path))
    store = load_images(deliveries_df, str(tmp_path))

    stored_rows = collect_rows(store.read("quarantine"))
    for row in collect_rows(store.read("images")):
        pixels = np.reshape(row["image"]["pixels"], (32, 32, 3))
        stored_rows.append(row | dict(record=made_up.record(row["label"], pixels)))
    stored_rows.sort(key=lambda row: row["record_no"])
    for delivery in collect_rows(deliveries_df):
        file_records = (
            row["record"]
            for row in stored_rows
            if row["file_id"] == delivery["file_id"]
        )
        assert b"".join(file_records) == (delivery["file_bytes"] or b"")


def test_loads_files_with_same_name_from_different_directories(spark, tmp_path):
    source_dir = tmp_path / "in"
    table_dir = str(tmp_path / "table")

    def load_and_count_images() -> int:
        return (
            load_images(read_deliveries(spark, str(source_dir)), table_dir)
            .read("images")
            .count()
        )

    for day, n_records, expected_total in [("mon", 5, 5), ("tue", 7, 12)]:
        (source_dir / day).mkdir(parents=True)
        (source_dir / day / "delivery_1.bin").write_bytes(make_records(n_records, 0))
        assert load_and_count_images() == expected_total
    os.utime(source_dir / "mon/delivery_1.bin", (1000, 1000))
    assert load_and_count_images() == 12
    (source_dir / "mon/delivery_1.bin").write_bytes(make_records(5, 1))
    with pytest.raises(ValueError, match="changed .* file:.*/mon/delivery_1.bin"):
        load_and_count_images()


def test_load_scans_file_bytes_once_and_never_shuffles_them(
    spark, awkward_dir, tmp_path, session_settings
):
    session_settings(NO_BROADCASTS)
    deliveries_df = read_table(spark, awkward_dir, "image_files")
    load_images(deliveries_df.filter("file_id < 5"), str(tmp_path))
    for expected_scans in (1, 0):
        with watch(spark) as executions:
            load_images(deliveries_df, str(tmp_path))
        assert executions.n_reading("file_bytes") == expected_scans
        assert "file_bytes" not in "".join(executions.steps("(Broadcast)?Exchange"))


def test_filter_by_ids_skips_files_without_matching_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fetching, "MAX_BROADCAST_IDS", 4)
    monkeypatch.setattr(fetching, "FILE_GROUPS", 2**40)
    spark.range(40, numPartitions=4).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    ids_df = spark.range(12, 22)
    batches = fetching.filter_by_ids_in_batches(df, ids_df, "id")
    # Corrupt the files holding IDs 0-9 and 30-39 so that any attempt to read them fails.
    for file in (tmp_path / "rows").glob("part-0000[03]*"):
        file.write_bytes(bytes(file.stat().st_size))
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch.collect()) == list(
        range(12, 22)
    )


def test_image_upsert_writes_only_images_from_modified_file(
    spark, tmp_path, session_settings
):
    session_settings(NO_BROADCASTS)
    source_dir = tmp_path / "in"
    table_dir = tmp_path / "table"
    source_dir.mkdir()
    for file_no in range(6):
        (source_dir / f"{file_no}.bin").write_bytes(make_records(3, file_no))
        os.utime(source_dir / f"{file_no}.bin", (1000, 1000))
    upsert_images(read_deliveries(spark, str(source_dir)), str(table_dir), n_batches=1)
    counts_before = count_rows_per_file(table_dir, "images")

    (source_dir / "0.bin").write_bytes(make_records(2, 8))
    with watch(spark) as executions:
        images = collect_rows(
            upsert_images(read_deliveries(spark, str(source_dir)), str(table_dir), 1)
        )
    assert "file_bytes" not in "".join(executions.steps("Exchange"))
    assert sorted(
        row["label"] for row in images if row["file_path"].endswith("0.bin")
    ) == [8, 9]
    counts_after = count_rows_per_file(table_dir, "images")
    assert counts_before.items() <= counts_after.items()
    assert (len(images), sum(counts_after.values())) == (17, 20)


def test_label_upsert_does_not_rewrite_features(spark, awkward_dir, tmp_path):
    training_df, labels_df = (
        read_table(spark, awkward_dir, name) for name in ("training_rows", "label_feed")
    )
    upsert_labels(training_df, labels_df, str(tmp_path), n_batches=1)
    counts_before = count_rows_per_file(tmp_path, "rows")
    row_id = training_df.first().row_id
    late_label = dict(
        label_id=-77,
        row_id=row_id,
        labeled_at=make_timestamp(10**5),
        indicators=make_indicator_vector(4),
    )
    labels_df = spark.createDataFrame(made_up.table("label_feed", [late_label]))
    with watch(spark) as executions:
        table = upsert_labels(training_df, labels_df, str(tmp_path), n_batches=1)
    assert count_rows_per_file(tmp_path, "rows") == counts_before
    assert executions.n_reading("features") == 0
    relabeled_df = table.read().filter("label_id = -77")
    assert relabeled_df.select("row_id", "label").collect() == [(row_id, 4)]


def test_merge_replaces_images_only_for_newer_file_versions(spark, tmp_path):
    table = LatestImageTable(spark, str(tmp_path))

    def merge_and_collect(*deliveries: dict) -> list[tuple]:
        table.merge(
            spark.createDataFrame(made_up.table("image_files", list(deliveries)))
        )
        return sorted(
            table.read().select("file_path", "file_id", "record_no").collect()
        )

    initial = make_delivery(1, "a", make_records(2, 0), written=5), make_delivery(
        2, "b", make_records(1, 0)
    )
    assert merge_and_collect(*initial) == [("a", 1, 0), ("a", 1, 1), ("b", 2, 0)]
    shorter = make_delivery(3, "a", make_records(1, 7), written=5)
    empty = make_delivery(4, "b", b"", written=1)
    assert merge_and_collect(shorter, empty) == [("a", 3, 0)]
    table.compact()
    (compacted_dir,) = tmp_path.glob("commit-*-full")
    assert spark.read.parquet(str(compacted_dir / "images")).count() == 1

    dirs_before = set(tmp_path.iterdir())
    stale = make_delivery(5, "a", make_records(3, 0), written=4)
    null_bytes = make_delivery(6, "a", None, written=9)
    assert merge_and_collect(*initial, shorter, stale, null_bytes) == [("a", 3, 0)]
    assert set(tmp_path.iterdir()) == dirs_before


def test_label_merge_is_order_independent_and_idempotent(spark, tmp_path):
    rows = [
        dict(row_id=1, label=None, features=[1.0]),
        dict(row_id=2, label=5, features=[2.0]),
    ]
    table = TrainingTable(spark, str(tmp_path))
    table.create(spark.createDataFrame(made_up.table("training_rows", rows)))
    newer_batch = [
        (1, 1, make_timestamp(2), make_indicator_vector(3)),
        (2, 9, make_timestamp(2), make_indicator_vector(3)),
        (3, 2, None, make_indicator_vector(3)),
    ]
    older_batch = [
        (4, 1, make_timestamp(1), make_indicator_vector(7)),
        (5, None, make_timestamp(1), make_indicator_vector(7)),
    ]
    for batch in (newer_batch, older_batch, newer_batch):
        labels = [
            dict(zip(("label_id", "row_id", "labeled_at", "indicators"), row))
            for row in batch
        ]
        table.merge(spark.createDataFrame(made_up.table("label_feed", labels)))

    columns = ("row_id", "label", "label_id", "features")
    expected = [(1, 3, 1, [1.0]), (2, 5, None, [2.0])]
    assert sorted(table.read().select(*columns).collect()) == expected
    table.compact()
    assert sorted(table.read().select(*columns).collect()) == expected
    quarantined = sorted(table.quarantine().select("label_id", "reason").collect())
    assert quarantined == [(2, "unmatched"), (3, "invalid"), (5, "unmatched")]


def test_feature_store_appends_only_new_images(
    spark, awkward_dir, tmp_path, session_settings
):
    session_settings(NO_BROADCASTS)
    images_df = read_table(spark, awkward_dir, "labeled_images")
    valid_ids = BruteForce(awkward_dir).images.keys
    featurizer, other_featurizer = (
        PooledConvolution(filters=np.eye(2, 108, shift)) for shift in (0, 1)
    )
    store_features(
        images_df.filter("image_id < 30"), featurizer, "first_session", str(tmp_path)
    )
    with watch(spark) as executions:
        n_rejected = store_features(
            images_df, featurizer, "second_session", str(tmp_path)
        )
    assert (
        sorted(row.image_id for row in spark.table("second_session").collect())
        == valid_ids
    )
    assert n_rejected == images_df.count() - len(valid_ids)
    # Pixels are shuffled only to repartition the new images, never for a join.
    pixel_shuffles = [
        step for step in executions.steps("Exchange") if " image#" in step
    ]
    assert pixel_shuffles and all(
        "REPARTITION_BY_NUM" in step for step in pixel_shuffles
    )
    with pytest.raises(ValueError, match="another featurizer"):
        store_features(images_df, other_featurizer, "third_session", str(tmp_path))


def test_feature_store_rerun_with_same_table_name_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_run_df = conv_feature_store(
        spark, awkward_dir, "kept_features", str(tmp_path / "features")
    )
    counts_before = count_rows_per_file(tmp_path, "features")
    assert (
        conv_feature_store(spark, awkward_dir, "kept_features").count()
        == first_run_df.count()
        == 29
    )
    assert (
        sum(count_rows_per_file(tmp_path, "features").values())
        == sum(counts_before.values())
        == 29
    )
    with pytest.raises(ValueError, match="another featurizer"):
        conv_feature_store(spark, awkward_dir, "kept_features", bank_name="small")


def test_invalid_images_are_quarantined_with_image_and_label_status(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "checks")
    statuses_df = validate_images(
        read_table(spark, awkward_dir, "labeled_images"), output_dir
    )
    invalid_df = statuses_df.filter("image_status != 'ok' OR label_status != 'ok'")
    quarantine_df = spark.read.parquet(f"{output_dir}/verdict=quarantine")
    assert_same_rows(
        quarantine_df.select(*statuses_df.columns), collect_rows(invalid_df)
    )


def test_valid_and_rejected_vector_counts_sum_to_input_count(
    spark, awkward_dir, tmp_path
):
    training_df = read_table(spark, awkward_dir, "training_rows")
    quarantine_dir = str(tmp_path / "rejected")
    features_df = build_feature_table(training_df, quarantine_dir)
    assert features_df.schema["features"].dataType == VectorUDT()
    assert not features_df.schema["features"].nullable
    counts_by_reason = dict(
        spark.read.parquet(quarantine_dir).groupBy("reason").count().collect()
    )
    assert counts_by_reason == {"missing": 1, "bad_length": 3, "bad_value": 4}
    assert features_df.count() == training_df.count() - 8


def test_daily_refit_handles_long_history_in_multiple_passes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(linear_fits, "DAYS_PER_PASS", 3)
    models_dir = str(tmp_path / "models")
    expected = BruteForce(awkward_dir).ridge_daily_refit()
    report_df = linear_fits.refit_daily(
        read_table(spark, awkward_dir, "training_rows"), models_dir
    )
    assert_same_rows(report_df, expected)
    counts_by_day = dict(
        spark.read.parquet(models_dir).groupBy("capture_day").count().collect()
    )
    assert counts_by_day == {row["capture_day"]: 640 for row in expected}
