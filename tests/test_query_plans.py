"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import numpy as np
import pytest

from pixelmill import runtime
from pixelmill.jobs import discover_jobs
from pixelmill.operators.featurizers import GrayPixels
from pixelmill.plans.image_clusters import build_assignment_table
from pixelmill.plans.inputs import read_delivered_images
from pixelmill.sources.tables import table_path
from tests.support.executions import steps, watch

JOBS = discover_jobs()
JVM_ONLY_JOBS = [
    "grayscale",
    "symmetric_rectify",
    "max_pool",
    "image_file_audit",
    "down_sample",
]
ROW_WISE_JOBS = [
    "pixel_features",
    "convolve_normalized",
    "linear_scores",
    "kmeans_assign",
]
REPORT_JOBS = [
    "classification_error",
    "class_report",
    "error_by_source",
    "worst_mistakes",
    "cluster_exemplars",
    "cluster_label_counts",
    "cluster_silhouette",
    "ridge_cross_validation",
    "ridge_daily_refit",
]


@pytest.fixture
def plan_of(spark, awkward_dir, capsys, monkeypatch):
    """Return a helper that explains a job as if its scan had enough partitions for the cluster."""
    monkeypatch.setattr(runtime, "task_slots", lambda _: 1)

    def explain(job: str) -> str:
        JOBS[job](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", JVM_ONLY_JOBS + ROW_WISE_JOBS)
def test_featurizing_and_scoring_do_not_shuffle(plan_of, job):
    plan = plan_of(job)
    assert not steps(plan, "Exchange")
    assert len(steps(plan, "ArrowEvalPython")) == (job in ROW_WISE_JOBS)


@pytest.mark.parametrize("job", REPORT_JOBS)
def test_reports_score_once_and_do_not_shuffle_vectors(plan_of, job):
    plan = plan_of(job)
    assert len(steps(plan, "Scan parquet")) == len(steps(plan, "ArrowEvalPython")) == 1
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
    assert not re.search(r"(features|image|scores)#", "".join(steps(plan, "Exchange")))


@pytest.mark.parametrize("job", ["pixel_features", "first_image"])
def test_file_bytes_are_pruned_before_decoding(plan_of, job):
    (decode_node,) = steps(plan_of(job), "ArrowEvalPython")
    assert "file_bytes" not in decode_node


@pytest.mark.parametrize("job", ["worst_mistakes", "cluster_exemplars"])
def test_rankings_apply_partial_limit_before_shuffle(plan_of, job):
    assert any("Partial" in node for node in steps(plan_of(job), "WindowGroupLimit"))


@pytest.mark.parametrize("job", ["extract_label", "label_indicators", "down_sample"])
def test_label_jobs_prune_pixels_column(plan_of, job):
    assert "pixels" not in plan_of(job)


def test_split_filter_is_pushed_down(plan_of):
    assert "EqualTo(split,test)" in plan_of("class_report")


def test_spread_shuffles_only_when_under_partitioned(spark, capsys):
    slots = runtime.task_slots(spark)
    for n_partitions, expect_shuffle in [
        (1, True),
        (15 * slots, True),
        (16 * slots, False),
    ]:
        runtime.spread(spark.range(10**6, numPartitions=n_partitions), "id").explain()
        assert ("Exchange" in capsys.readouterr().out) == expect_shuffle


def test_assignments_convert_each_image_once_to_non_nullable_vector(
    spark, awkward_dir, capsys
):
    assignments_df = build_assignment_table(
        read_delivered_images(spark, awkward_dir), GrayPixels(), np.eye(2, 1024)
    )
    assignments_df.explain("formatted")
    (udf_node,) = steps(capsys.readouterr().out, "ArrowEvalPython")
    assert udf_node.count("evaluate(") == 1
    assert not assignments_df.schema["features"].nullable


def test_image_count_does_not_extract_records(plan_of):
    assert "3073)" not in re.sub(
        r"(div|>=) (cast\()?3073|Some\(3073\)", "", plan_of("image_count")
    )


@pytest.mark.parametrize(
    ("job", "n_rows"), [("label_upsert", 2000), ("stream_label_pairing", 20_000)]
)
def test_skewed_join_key_is_split_across_tasks(
    spark, session_settings, tmp_path, job, n_rows
):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    timestamp_exprs = [
        f"timestamp_seconds(0) {name}"
        for name in ("captured_at", "labeled_at", "arrived_at")
    ]
    training_df = spark.range(2000).selectExpr(
        "id row_id", "array_repeat(1F, 64) features", *timestamp_exprs
    )
    label_feed_df = spark.range(20_000).selectExpr(
        "if(id % 10 = 0, id div 10, 7) row_id",
        "id label_id",
        "array_prepend(array_repeat(0F, 9), 1F) indicators",
        *timestamp_exprs,
    )
    training_df.write.parquet(table_path(tmp_path, "training_rows"))
    label_feed_df.write.parquet(table_path(tmp_path, "label_feed"))
    with watch(spark) as executions:
        assert len(JOBS[job](spark, str(tmp_path)).dropna().collect()) == n_rows
    assert 0 < executions.most_rows_in_a_task() < 18_000 / 3
