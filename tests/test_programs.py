"""End-to-end pipeline tests on binary files, using the Python API and the CLI."""

import json
import logging
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel

from pixelmill import runtime
from pixelmill.cli import main
from pixelmill.jobs import discover_jobs
from pixelmill.plans.evaluation import estimate_errors
from pixelmill.plans.inputs import load_linear_models
from pixelmill.plans.labels import label_indicators
from pixelmill.runtime import CacheRegistry
from pixelmill.sources.tables import read_table, table_path
from tests.support import made_up
from tests.support.brute_force import BruteForce, costs, to_gray_vectors
from tests.support.executions import watch


@pytest.fixture
def train_and_test(tmp_path) -> tuple[str, str]:
    """Write synthetic train and test files and return their paths.

    The train file ends with a record with an invalid label and a truncated record.
    """
    train_path = tmp_path / "train.bin"
    test_path = tmp_path / "test.bin"
    train_path.write_bytes(made_up.make_records(60, 0) + bytes([200] * 4000))
    test_path.write_bytes(made_up.make_records(20, 1000))
    return str(train_path), str(test_path)


@pytest.mark.parametrize("option", ["--seed=0", "--whiten"])
def test_commands_train_save_and_predict(
    spark, train_and_test, awkward_dir, tmp_path, capsys, option
):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "predictions")
    main(["pixel-classifier", *train_and_test])
    options = ["--filters=3", "--fraction=1", option]
    main(["conv-classifier", *train_and_test, *options, "--save", model_path])
    assert capsys.readouterr().out.count("n_wrong") == 2
    main(
        ["predict", model_path, table_path(awkward_dir, "labeled_images"), output_path]
    )
    predictions_df = spark.read.parquet(output_path)
    assert (predictions_df.count(), predictions_df.dropna().count()) == (47, 29)
    featurizer, _ = PipelineModel.load(model_path).stages
    assert featurizer.isSet("whiteningMatrix") == (option == "--whiten")


def test_cluster_command_exports_json_and_model(
    spark, train_and_test, awkward_dir, tmp_path
):
    command = ["cluster", train_and_test[0], str(tmp_path / "out"), "-k", "4"]
    main(command)

    def read_json_lines(name: str) -> list[dict]:
        part_files = (tmp_path / "out" / name).glob("*.json")
        return [
            json.loads(line)
            for part in part_files
            for line in part.read_text().splitlines()
        ]

    centers = np.array([row["center"] for row in read_json_lines("centers")])
    assert (centers.shape, len(read_json_lines("assignments"))) == ((4, 1024), 60)
    for assignment in read_json_lines("assignments"):
        distances = np.linalg.norm(centers - assignment["features"]["values"], axis=1)
        assert assignment["prediction"] == distances.argmin()
    assert all(
        row["line"] == f" {row['record_no'] % 10 + 1}"
        for row in read_json_lines("labels")
    )
    with pytest.raises(FileExistsError):
        main(command)

    images_path = table_path(awkward_dir, "labeled_images")
    output_path = str(tmp_path / "assigned")
    main(["assign", str(tmp_path / "out/model"), images_path, output_path])
    assigned_rows = (
        spark.read.parquet(output_path).dropna().orderBy("image_id").collect()
    )
    nearest_clusters = costs(
        to_gray_vectors(BruteForce(awkward_dir).images.values), centers
    ).argmin(axis=1)
    assert [row.prediction for row in assigned_rows] == nearest_clusters.tolist()


def test_out_of_range_labels_log_warning(spark, awkward_dir, caplog):
    labels = [row["label"] for row in BruteForce(awkward_dir).table("labeled_images")]
    n_out_of_range = sum(label not in (None, *range(10)) for label in labels)
    label_indicators(spark, awkward_dir)
    message = f"{n_out_of_range} labels lie outside the classes"
    assert ("pixelmill.plans.labels", logging.WARNING, message) in caplog.record_tuples


@pytest.mark.parametrize(
    "job",
    [
        "cluster_accuracy",
        "conv_feature_clustering",
        "cluster_holdout_error",
        "saved_cluster_assignments",
    ],
)
def test_missing_checkpoint_dir_fails_before_scanning_data(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(runtime, "CHECKPOINT_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with watch(spark) as executions, pytest.raises(
        RuntimeError, match="all executors share"
    ):
        discover_jobs()[job](spark, awkward_dir)
    assert executions.n_reading("(file_bytes|features|pixels)") == 0


def test_scan_command_numbers_complete_records_in_path_order(
    spark, train_and_test, tmp_path
):
    main(["scan", str(tmp_path / "*.bin"), str(tmp_path / "images")])
    images = spark.read.parquet(str(tmp_path / "images")).orderBy("ordinal").collect()
    assert [row.ordinal for row in images] == list(range(81))
    train_bytes, test_bytes = (Path(path).read_bytes() for path in train_and_test)
    encoded = (
        made_up.record(row.label, np.reshape(row.pixels, (32, 32, 3))) for row in images
    )
    assert b"".join(encoded) == test_bytes + train_bytes[: 61 * 3073]


def test_load_and_run_commands(spark, train_and_test, awkward_dir, tmp_path):
    for _ in range(2):
        main(["load", str(tmp_path / "*.bin"), str(tmp_path / "table")])
    assert spark.read.parquet(str(tmp_path / "table/commit-*/images")).count() == 80
    main(["run", "extract_label", awkward_dir, "--output", str(tmp_path / "labels")])
    assert spark.read.parquet(str(tmp_path / "labels")).count() == 47


def test_error_estimate_grows_sample_until_enough_valid_rows(spark, sample_dir):
    df, models = read_table(spark, sample_dir, "training_rows"), load_linear_models(
        spark, sample_dir
    )
    df = df.selectExpr("row_id", "features", "if(row_id % 2 = 0, label, NULL) AS label")
    exact_by_model = {
        row.model_name: row for row in estimate_errors(df, models).collect()
    }
    for row in estimate_errors(df, models, tolerance=0.1, risk=0.01).collect():
        assert 320 <= row.n_scored < exact_by_model[row.model_name].n_scored
        assert row.error == pytest.approx(exact_by_model[row.model_name].error, abs=0.1)
