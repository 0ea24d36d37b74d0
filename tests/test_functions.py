"""Unit tests for column expressions on small inputs."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array_max, col

from pixelmill.functions import images, labels, vectors
from pixelmill.functions.random import in_sample
from pixelmill.layout import Windows
from pixelmill.sources.tables import DOUBLE_IMAGE
from tests.support.made_up import image

IMAGE_3X3 = np.arange(1, 10).reshape(3, 3, 1)


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, value, data_type="array<double>"):
        df = spark.createDataFrame([(value,)], f"value {data_type}").coalesce(1)
        return df.select(column_fn(col("value"))).first()[0]

    return evaluate_expression


def test_to_gray_weights_rgb_channels(evaluate):
    primaries = image(255 * np.eye(3).reshape(1, 3, 3))
    gray = evaluate(images.to_gray, primaries, DOUBLE_IMAGE)
    assert gray.pixels == pytest.approx([76.245, 149.685, 29.07])
    assert evaluate(images.to_gray, gray, DOUBLE_IMAGE) == gray


@pytest.mark.parametrize(
    ("floor", "expected"),
    [(0.0, [0, 0.75, 0, 0, 0.75, 0]), (-1.0, [-1, 0.75, -0.15, -0.35, 0.75, -1])],
)
def test_rectify_doubles_channel_count(evaluate, floor, expected):
    source = image(np.reshape([-1, 0.1, 1], (1, 3, 1)))
    result = evaluate(
        lambda column: images.rectify(column, floor=floor), source, DOUBLE_IMAGE
    )
    assert result[:3] == (1, 3, 2)
    assert result.pixels == pytest.approx(expected)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [12, 16, 24, 28]),
        ({"per_value": lambda value: value * value}, [46, 74, 154, 206]),
        ({"reducer": array_max}, [5, 6, 8, 9]),
        ({"reducer": lambda window: window[1]}, [2, 3, 5, 6]),
    ],
)
def test_pool_applies_custom_transform_and_reducer(evaluate, options, expected):
    def pool(column):
        return images.pool(column, Windows(size=2, stride=1), **options)

    assert evaluate(pool, image(IMAGE_3X3), DOUBLE_IMAGE) == (2, 2, 1, expected)


def test_default_pool_windows_overlap_by_one_row_and_column(evaluate):
    assert (
        evaluate(images.pool, image(np.ones((27, 27, 1))), DOUBLE_IMAGE).pixels
        == [196] * 4
    )


@pytest.mark.parametrize("source", [None, image(IMAGE_3X3)])
def test_pool_returns_null_without_complete_window(evaluate, source):
    assert evaluate(images.pool, source, DOUBLE_IMAGE) is None


def test_one_hot_encode_supports_custom_class_count_and_off_value(evaluate):
    assert evaluate(lambda label: labels.one_hot_encode(label, 4), 2, "int") == [
        -1,
        -1,
        1,
        -1,
    ]
    assert evaluate(lambda label: labels.one_hot_encode(label, 2, off=0), 1, "int") == [
        0,
        1,
    ]
    assert evaluate(lambda label: labels.one_hot_encode(label, 2), 2, "int") is None


@pytest.mark.parametrize(
    ("targets", "line"),
    [
        ([-1.0, -1.0, 1.0], " 3"),
        ([1.0, None, 1.0], " 1 3"),
        ([0.0, 0.0], ""),
        (None, None),
    ],
)
def test_indicators_decode_to_one_based_positions(evaluate, targets, line):
    assert (
        evaluate(
            lambda v: labels.format_positions(labels.one_hot_positions(v)), targets
        )
        == line
    )


def test_score_ties_resolve_to_lowest_class_index(evaluate):
    assert evaluate(vectors.best_class, [1.0, 3.0, 3.0]) == 1
    assert evaluate(lambda scores: vectors.top_classes(scores, 2), [1.0, 3.0, 3.0]) == [
        1,
        2,
    ]
    assert evaluate(vectors.ranked_classes, [-0.0, 0.0, -0.0]) == [0, 1, 2]


def test_dense_vector_upcasts_losslessly_and_rejects_null(evaluate):
    assert list(evaluate(vectors.dense_vector, [0.1], "array<float>")) == [
        0.10000000149011612
    ]
    with pytest.raises(SparkRuntimeException, match="must not be null"):
        evaluate(vectors.dense_vector, None)


def test_samples_are_nested_and_independent_of_partitioning(spark):
    def sample_ids(fraction, n_partitions):
        sampled_df = spark.range(500, numPartitions=n_partitions).filter(
            in_sample(fraction, "id")
        )
        return {row.id for row in sampled_df.collect()}

    assert (
        set()
        == sample_ids(0, 1)
        < sample_ids(0.2, 1)
        < sample_ids(0.5, 3)
        < sample_ids(1, 1)
        == set(range(500))
    )
    assert (len(sample_ids(0.2, 7)), sum(sample_ids(0.2, 7))) == (98, 26_160)
    with pytest.raises(ValueError):
        in_sample(1.5, "id")
