"""Tests that per-task memory, input size and computation stay bounded as tables grow."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pixelmill import runtime
from pixelmill.jobs import discover_jobs
from pixelmill.operators import featurizers, moments, partials
from pixelmill.operators.featurizers import StoredVectors
from pixelmill.operators.moments import compute_moments
from pixelmill.plans.image_tables import load_images
from pixelmill.sources.tables import read_table
from tests.support.executions import watch

JOBS = discover_jobs()


@pytest.fixture
def cached_partitions(monkeypatch):
    """Record per-partition row counts of cached features, simulating a single task slot."""
    partition_sizes = []
    original_keep = runtime.CacheRegistry.keep

    def cache_and_record_sizes(registry, df, name=None):
        cached_df = original_keep(registry, df, name)
        if "features" in df.columns:
            partition_sizes.extend(
                n for _, n in cached_df.groupBy(spark_partition_id()).count().collect()
            )
        return cached_df

    monkeypatch.setattr(runtime, "task_slots", lambda _: 1)
    monkeypatch.setattr(runtime, "PARTITION_BYTES", 8000)
    monkeypatch.setattr(runtime.CacheRegistry, "keep", cache_and_record_sizes)
    return partition_sizes


def test_default_config_is_unset_on_exit_and_does_not_override_caller(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with pytest.raises(InterruptedError), runtime.small_arrow_batches(session):
        raise InterruptedError
    assert config_key not in session.conf.getAll
    session.conf.set(config_key, "123")
    with runtime.small_arrow_batches(session):
        assert session.conf.get(config_key) == "123"
    assert session.conf.get(config_key) == "123"


def test_large_merge_is_distributed_regardless_of_shuffle_partitions(
    spark, session_settings, monkeypatch
):
    session_settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(partials, "MAX_UNMERGED_BYTES", 0)
    monkeypatch.setattr(partials, "LARGE_MERGE_BYTES", 0)
    df = spark.range(10, numPartitions=2).selectExpr(
        "array_repeat(double(id), 640) features"
    )
    with watch(spark) as executions:
        np.testing.assert_allclose(
            compute_moments(df, StoredVectors(640), n_rows=10).scatter, 82.5
        )
    assert 0 < executions.most_rows_in_a_task() < 40


def test_moments_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(partials, "most_tasks", lambda *_: 2)
    monkeypatch.setattr(moments, "MAX_ROWS_PER_TASK", 10)
    original_blocks = featurizers._blocks

    def enforce_task_row_limit(batches, block_rows):
        batches = list(batches)
        if sum(map(len, batches)) > 10:
            raise ValueError("a task has too many rows")
        return original_blocks(batches, block_rows)

    monkeypatch.setattr(featurizers, "_blocks", enforce_task_row_limit)
    df = spark.range(60, numPartitions=6).selectExpr("array(double(id)) features")
    actual = compute_moments(df, StoredVectors(1), n_rows=60)
    np.testing.assert_allclose(actual.to_matrix(), [[60], [29.5], [17_995]])


def test_column_moments_match_numpy_for_each_column_set(spark):
    vectors = np.random.default_rng(0).normal(5, 2, (700, 300))
    df = spark.createDataFrame(pa.table({"features": list(vectors)})).coalesce(1)
    column_sets = [np.arange(0, 298, 2), np.array([7, 3])]
    shared_columns = (F.slice("features", 299, 2), 2)
    actual = moments.compute_column_moments(
        df, StoredVectors(300, block_rows=50), column_sets, shared_columns
    )
    for columns, subset_moments in zip(column_sets, actual, strict=True):
        subset = vectors[:, [*columns, 298, 299]]
        np.testing.assert_allclose(subset_moments.mean, subset.mean(axis=0), rtol=1e-12)
        np.testing.assert_allclose(
            subset_moments.covariance, np.cov(subset.T), atol=1e-12
        )


def test_load_does_not_sort_decoded_images(spark, awkward_dir, tmp_path):
    with watch(spark) as executions:
        store = load_images(
            read_table(spark, awkward_dir, "image_files"), str(tmp_path)
        )
    assert store.holds("images") and store.holds("quarantine")
    assert executions.steps("WriteFiles") and not executions.steps("Sort")
