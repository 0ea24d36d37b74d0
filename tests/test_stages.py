"""Tests for the Spark ML pipeline stages that wrap the operators."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from pixelmill.operators import stages
from tests.support import made_up
from tests.support.brute_force import costs
from tests.support.compare import assert_same_rows, collect_rows


def create_images_df(spark, images: list[dict | None]):
    rows = [
        dict(image_id=i, label=i % 10, image=image) for i, image in enumerate(images)
    ]
    return spark.createDataFrame(made_up.table("labeled_images", rows)).coalesce(2)


@pytest.mark.parametrize(("offset", "response"), [(None, -4), (10.0, -1.095445)])
def test_filters_are_not_flipped(spark, offset, response):
    images_df = create_images_df(
        spark, [made_up.image(np.arange(1, 10).reshape(3, 3, 1)), None]
    )
    stage = stages.Convolve(filters=[[1, 0, 0, -1]], patchSize=2, varianceOffset=offset)
    convolved, null_image = (
        row.image for row in stage.transform(images_df).orderBy("image_id").collect()
    )
    assert convolved == (2, 2, 1, pytest.approx([response] * 4))
    assert null_image is None


def test_fused_stage_matches_unfused_pipeline(spark):
    rng = np.random.default_rng(0)
    images = rng.integers(0, 256, (4, 9, 12, 2))
    malformed = made_up.make_malformed_images(images[0])
    images_df = create_images_df(spark, [*map(made_up.image, images), *malformed])
    conv_params = dict(
        filters=rng.normal(size=(5, 18)), bias=rng.normal(size=5), patchSize=3
    )
    pool_params = dict(poolSize=4, poolStride=3)
    unfused_stages = [
        stages.Convolve(**conv_params),
        stages.Rectify(threshold=0.1),
        stages.Pool(**pool_params),
        stages.Flatten(),
    ]
    fused_stage = stages.PooledConvolution(
        **conv_params, **pool_params, threshold=0.1, shape=[9, 12, 2]
    )
    expected = collect_rows(
        PipelineModel(unfused_stages)
        .transform(images_df)
        .select("image_id", "features")
    )
    assert sum(row["features"] is not None for row in expected) == 4
    assert_same_rows(
        fused_stage.transform(images_df).select("image_id", "features"), expected
    )


def test_filtering_predictions_does_not_recompute_stages(spark, capsys):
    pipeline_stages = [
        stages.ToGray(),
        stages.PooledConvolution(filters=np.eye(1, 36), shape=[32, 32, 1]),
        stages.LinearClassifierModel(weights=np.eye(8, 10)),
    ]
    images_df = create_images_df(spark, [made_up.image(made_up.make_class_image(0, 0))])
    PipelineModel(pipeline_stages).transform(images_df).filter(
        "prediction = label"
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("0.587"), plan.count("ArrowEvalPython")) == (1, 2)


def test_fitted_pipeline_predicts_accurately_after_save_and_load(spark, tmp_path):
    images = [made_up.image(made_up.make_class_image(i, i)) for i in range(80)]
    images_df = create_images_df(spark, [*images, None])
    train_df = images_df.filter("image_id >= 20")
    holdout_df = images_df.filter("image_id < 20")
    pixel_stages = [stages.CheckImage(), stages.ToGray(), stages.Flatten()]
    unfused_stages = [
        stages.Standardize(width=1024),
        stages.AddIntercept(),
        stages.LinearClassifier(width=1025, penalty=2.5),
    ]
    Pipeline(stages=pixel_stages + unfused_stages).fit(train_df).save(
        str(tmp_path / "model")
    )
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(holdout_df)
    assert scored_df.filter("prediction = label").count() >= 19

    fused_stages = [stages.LinearClassifier(width=1024, penalty=2.5, standardize=True)]
    expected_df = (
        Pipeline(stages=pixel_stages + fused_stages).fit(train_df).transform(holdout_df)
    )
    columns = ("image_id", "scores")
    assert_same_rows(
        scored_df.select(*columns), collect_rows(expected_df.select(*columns))
    )


def test_cluster_model_assigns_new_images_after_save_and_load(spark, tmp_path):
    images = [made_up.image(made_up.make_class_image(i % 3, i)) for i in range(36)]
    images_df = create_images_df(spark, [*images, None])
    pipeline_stages = [stages.GrayVectors(), stages.KMeans(width=1024, k=3)]
    Pipeline(stages=pipeline_stages).fit(images_df.filter("image_id >= 6")).save(
        str(tmp_path / "model")
    )
    model = PipelineModel.load(str(tmp_path / "model"))
    *assigned_rows, null_row = model.transform(images_df).orderBy("image_id").collect()
    centers = np.array(model.stages[1].getOrDefault("centers"))
    squared_distances = costs(
        np.array([row.features for row in assigned_rows]), centers
    )
    assert [row.prediction for row in assigned_rows] == squared_distances.argmin(
        axis=1
    ).tolist()
    assert [row.distance for row in assigned_rows] == pytest.approx(
        np.sqrt(squared_distances.min(axis=1))
    )
    assert (null_row.prediction, null_row.distance) == (None, None)
