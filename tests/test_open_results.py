"""Check that randomized and approximate jobs satisfy their guarantees."""

import numpy as np
import pytest
from pixelmill.plans.evaluation import sampled_error_estimate
from pixelmill.plans.filters import random_filters, response_quantiles
from pixelmill.plans.image_clusters import (
    conv_feature_clustering,
    kmeans_centers,
    pixel_clustering,
)
from pixelmill.plans.vector_clusters import (
    cluster_radius_quantiles,
    kmeans_fit,
    kmeans_k_sweep,
)
from pixelmill.sources.parameters import generate_random_filters
from tests.support.brute_force import (
    extract_all_patches,
    build_cluster_rows,
    costs,
    to_gray_vectors,
    compute_baseline_lloyd_cost,
    safe_divide,
)
from tests.support.compare import assert_same_rows, collect_rows


def check_centers(rows: list[dict], vectors: np.ndarray, k: int) -> None:
    rows = sorted(rows, key=lambda row: row["cluster_no"])
    assert len(rows) == min(k, len(np.unique(vectors, axis=0)))
    if rows:
        assert_same_rows(
            rows, build_cluster_rows(vectors, np.array([row["center"] for row in rows]))
        )
        assert sum(row["cost"] for row in rows) <= 1.1 * compute_baseline_lloyd_cost(
            vectors, k
        )


def test_kmeans_fit_cost_is_near_lloyd_baseline(spark, data_dir, brute_force):
    check_centers(
        collect_rows(kmeans_fit(spark, data_dir)), brute_force.vectors.values, k=10
    )


def test_pixel_centers_cost_is_near_lloyd_baseline(spark, data_dir, brute_force):
    check_centers(
        collect_rows(kmeans_centers(spark, data_dir)),
        to_gray_vectors(brute_force.files.values),
        k=10,
    )


def test_kmeans_sweep_cost_is_near_lloyd_baseline(spark, data_dir, brute_force):
    sweep_df = kmeans_k_sweep(spark, data_dir)
    for k in (5, 10, 20, 40):
        check_centers(
            collect_rows(sweep_df.filter(sweep_df.k == k).drop("k")),
            brute_force.vectors.values,
            k,
        )


def check_image_clusters(rows: list[dict], brute_force, features: np.ndarray) -> None:
    rows = sorted(rows, key=lambda row: (row["file_id"], row["record_no"]))
    assert [
        (row["file_id"], row["record_no"]) for row in rows
    ] == brute_force.files.keys
    assert [row["label"] for row in rows] == brute_force.files.labels.tolist()
    if not rows:
        return
    assignments = np.array([row["prediction"] for row in rows])
    cluster_ids, cluster_indices = np.unique(assignments, return_inverse=True)
    assert set(cluster_ids) <= set(range(10))
    distances = costs(
        features,
        [
            features[assignments == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ],
    )
    assert (distances.argmin(axis=1) == cluster_indices).mean() >= 0.95
    assert distances[
        np.arange(len(rows)), cluster_indices
    ].sum() <= 1.15 * compute_baseline_lloyd_cost(features, 10)
    image_bytes = [image.tobytes() for image in brute_force.files.values]
    assert len(set(zip(image_bytes, assignments))) == len(set(image_bytes))


def test_pixel_clusters_are_compact_and_converged(spark, data_dir, brute_force):
    rows = collect_rows(pixel_clustering(spark, data_dir))
    check_image_clusters(rows, brute_force, to_gray_vectors(brute_force.files.values))


def test_conv_feature_clusters_are_compact_and_converged(spark, data_dir, brute_force):
    rows = collect_rows(conv_feature_clustering(spark, data_dir))
    check_image_clusters(rows, brute_force, brute_force.file_features())


def test_error_estimate_is_within_tolerance(spark, data_dir, brute_force):
    is_labeled = brute_force.vectors.labels >= 0
    vectors = brute_force.vectors.values[is_labeled]
    labels = brute_force.vectors.labels[is_labeled]
    rows = collect_rows(sampled_error_estimate(spark, data_dir))
    assert sorted(row["model_name"] for row in rows) == [
        "current",
        "previous",
        "starter",
    ]
    for row in rows:
        scores = vectors @ brute_force.matrix("linear_models", row["model_name"]).T
        exact_error = safe_divide((scores.argmax(axis=1) != labels).sum(), len(labels))
        assert min(1, len(labels)) <= row["n_scored"] <= len(labels)
        assert row["error"] == pytest.approx(exact_error, abs=0.01)


def check_percentiles(
    rows: list[dict], group_col: str, groups: dict, percents: list[int]
) -> None:
    groups = {group_id: values for group_id, values in groups.items() if len(values)}
    assert len(rows) == len(groups) * len(percents)
    for group_id, values in groups.items():
        group_rows = sorted(
            (row for row in rows if row[group_col] == group_id),
            key=lambda row: row["percent"],
        )
        assert [(row["percent"], row["n"]) for row in group_rows] == [
            (p, len(values)) for p in percents
        ]
        assert np.all(np.diff([row["value"] for row in group_rows]) >= 0)
        for row in group_rows:
            assert np.mean(values < row["value"] - 1e-6) <= row["percent"] / 100 + 0.01
            assert np.mean(values <= row["value"] + 1e-6) >= row["percent"] / 100 - 0.01


def test_response_quantiles_are_within_one_percent_rank_error(
    spark, data_dir, brute_force
):
    magnitudes = np.abs(
        brute_force.bank("medium") @ extract_all_patches(brute_force.images.values).T
    )
    rows = collect_rows(response_quantiles(spark, data_dir))
    check_percentiles(
        rows, "filter_no", dict(enumerate(magnitudes)), [10, 25, 50, 75, 90]
    )


def test_cluster_radii_are_within_one_percent_rank_error(spark, data_dir, brute_force):
    squared_distances = costs(
        brute_force.vectors.values, brute_force.matrix("center_sets", "vectors")
    )
    radii = {
        i: np.sqrt(squared_distances[squared_distances.argmin(axis=1) == i, i])
        for i in range(10)
    }
    rows = collect_rows(cluster_radius_quantiles(spark, data_dir))
    check_percentiles(rows, "cluster_no", radii, [50, 90, 95])


def test_random_filters_are_standard_normal_and_reproducible(spark, sample_dir):
    filter_rows = collect_rows(random_filters(spark, sample_dir))
    weights = np.array([row["weights"] for row in filter_rows])
    assert weights.shape == (1258, 108)
    assert weights.mean() == pytest.approx(0, abs=0.01)
    assert weights.std() == pytest.approx(1, abs=0.01)
    assert np.mean(np.abs(weights) < 1) == pytest.approx(0.6827, abs=0.005)
    assert len(np.unique(weights)) == weights.size
    assert np.abs(np.corrcoef(weights.T) - np.eye(108)).max() < 0.15
    assert_same_rows(random_filters(spark, sample_dir), filter_rows)
    reseeded_weights = [
        row["weights"]
        for row in collect_rows(random_filters(spark, sample_dir, seed=1))
    ]
    assert not np.isin(reseeded_weights, weights).any()
