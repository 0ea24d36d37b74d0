"""Tests for streaming jobs: restarts, late data and k-means centers that adapt to drift."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, to_date

from pixelmill.plans.inputs import load_vector_centers
from pixelmill.sources.tables import read_table
from pixelmill.streaming import history, models, monitors, pairing
from tests.support import made_up
from tests.support.compare import assert_same_rows, collect_rows


def test_monitor_does_not_modify_caller_session_config(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "set", lambda *_: pytest.fail("a shared setting was changed")
    )
    assert monitors.stream_cluster_drift(spark, awkward_dir).count() == 10


def test_pairing_prunes_day_partitions_and_matches_late_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "MAX_COMMITS_PER_DAY", 1)
    landing_dirs = {name: tmp_path / name for name in ("training_rows", "label_feed")}

    def make_row(row_id: int, day: int) -> dict:
        return dict(
            row_id=row_id,
            captured_at=made_up.make_timestamp(23, days=day),
            features=[1.0] * 64,
        )

    def make_label(row_id: int, day: int) -> dict:
        labeled_at = made_up.make_timestamp(26, days=day)
        return dict(
            label_id=row_id,
            row_id=row_id,
            labeled_at=labeled_at,
            indicators=made_up.make_indicator_vector(1),
        )

    def run_pairing_batch(batch_no: int, *tables: list[dict]) -> list[int]:
        for (name, landing_dir), rows in zip(landing_dirs.items(), tables):
            landing_dir.mkdir(exist_ok=True)
            pq.write_table(
                made_up.table(name, rows), landing_dir / f"{batch_no}.parquet"
            )
        paths = map(str, (*landing_dirs.values(), tmp_path))
        pairing.start_label_pairing(spark, *paths).awaitTermination()
        pairs_df = pairing.get_pairing_store(spark, str(tmp_path)).read("pairs")
        return sorted(pair.row_id for pair in pairs_df.collect())

    assert run_pairing_batch(
        0, [make_row(1, 0), make_row(2, 50)], [make_label(2, 50), make_label(3, 0)]
    ) == [2]
    # Corrupt the latest day partition on each side so that any attempt to read it fails.
    for side in ("rows", "labels"):
        for file in max((tmp_path / "history" / side).glob("day-*")).rglob("*.parquet"):
            file.write_bytes(b"spoiled")
    assert run_pairing_batch(1, [make_row(3, 0)], []) == [2, 3]
    assert list((tmp_path / "history/rows").glob("day-*/commit-*1-full"))
    assert run_pairing_batch(2, [], [make_label(1, 0), make_label(3, 0)]) == [1, 2, 3]


def test_streaming_kmeans_is_independent_of_batching(spark, awkward_dir, tmp_path):
    expected = collect_rows(models.stream_kmeans(spark, awkward_dir, n_batches=1))
    assert_same_rows(models.stream_kmeans(spark, awkward_dir, n_batches=5), expected)

    training_df = read_table(spark, awkward_dir, "training_rows")
    initial_centers = load_vector_centers(spark, awkward_dir)
    assert training_df.select(to_date("arrived_at")).distinct().count() > 2
    for bucket in (1, 0):
        out_of_order_df = training_df.filter(pmod(F.hash("row_id"), 2) == bucket)
        out_of_order_df.write.mode("append").parquet(str(tmp_path / "landing"))
        models.start_kmeans(
            spark, f"{tmp_path}/landing", str(tmp_path), initial_centers
        ).awaitTermination()
    assert_same_rows(
        models.get_kmeans_store(spark, str(tmp_path)).read("centers"), expected
    )


def test_streaming_kmeans_counts_every_valid_row(spark, data_dir, brute_force):
    rows = collect_rows(models.stream_kmeans(spark, data_dir))
    assert sorted(row["cluster_no"] for row in rows) == list(range(10))
    assert sum(row["n"] for row in rows) == len(brute_force.vectors.keys)
    assert np.isfinite([row["center"] for row in rows]).all()


def run_kmeans_stream(
    spark, base_dir: Path, start: list[float], days: list[list[float]]
) -> list[float]:
    """Run streaming k-means on one batch per day and return each center's first coordinate.

    Each value in `start` (initial centers) and `days` (daily batches) becomes a constant vector.
    """
    (base_dir / "landing").mkdir()
    initial_centers = np.outer(start, np.ones(64))
    for day, values in enumerate(days):
        rows = [
            dict(arrived_at=made_up.make_timestamp(days=day), features=[value] * 64)
            for value in values
        ]
        pq.write_table(
            made_up.table("training_rows", rows),
            base_dir / "landing" / f"{day}.parquet",
        )
        paths = str(base_dir / "landing"), str(base_dir)
        models.start_kmeans(
            spark, *paths, initial_centers, timedelta(days=1)
        ).awaitTermination()
    centers_df = (
        models.get_kmeans_store(spark, str(base_dir))
        .read("centers")
        .orderBy("cluster_no")
    )
    return [row.center[0] for row in centers_df.collect()]


def test_vector_weights_decay_by_half_per_half_life(spark, tmp_path):
    centers = run_kmeans_stream(
        spark, tmp_path, start=[0, 100], days=[[1, 100], [4, 100], [8, 100]]
    )
    assert centers == pytest.approx([(1 / 4 + 4 / 2 + 8) / (1 / 4 + 1 / 2 + 1), 100])


def test_empty_cluster_is_reseeded_by_splitting_largest_cluster(spark, tmp_path):
    low, high = sorted(
        run_kmeans_stream(spark, tmp_path, start=[0, 1000], days=[[-5, 5]] * 4)
    )
    assert low < -4 and high > 4
