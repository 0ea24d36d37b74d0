"""Test one-bit quantization and nearest-neighbour search against exact cosine similarity."""

from pathlib import Path

import numpy as np
import pytest

from pixelmill.llm.jobs import embedding_neighbours
from pixelmill.llm.neighbours import OneBitQuantizer, build_index, nearest_neighbours
from tests.llm import made_up

SCHEMA = "vec_id bigint, embedding array<double>"
NAN, INF = float("nan"), float("inf")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(neighbours: list, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@5, asserting that scores and ranks are exact. IDs are row indices."""
    n_hits, unit_vectors = 0, l2_normalize(vectors)
    assert len(neighbours) == 5 * len(query_ids)
    for query_id in query_ids:
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        _, ranks, ids, scores = zip(
            *sorted(row for row in neighbours if row.query_id == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        np.testing.assert_allclose(scores, cosines[list(ids)], atol=1e-14)
        n_hits += len(set(ids) & set(np.argsort(-cosines)[:5]))
    return n_hits / len(neighbours)


@pytest.mark.parametrize("width", [3, 64, 300])
def test_estimates_are_unbiased_and_within_error_bounds_with_high_probability(width):
    quantizer = OneBitQuantizer()
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, width))
    queries = rng.normal(size=(50, width))
    exact = l2_normalize(queries) @ l2_normalize(vectors).T
    np.testing.assert_allclose(
        quantizer.rotate(queries) @ quantizer.rotate(vectors).T, exact, atol=1e-12
    )
    estimates, error_bounds = quantizer.estimate(queries, *quantizer.encode(vectors))
    assert abs(np.mean(estimates - exact)) < 0.002
    assert (
        np.mean(np.abs(estimates - exact) <= error_bounds) > 0.995
        and error_bounds.max() < 0.2
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    rows = sorted(
        made_up.read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    neighbours = embedding_neighbours(spark, data_dir).collect()
    assert compute_recall(neighbours, vectors, range(0, len(rows), 50)) >= 0.99


def test_recall_on_tight_clusters_across_many_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = (
        5
        + rng.normal(size=(6, 24)).repeat(200, axis=0)
        + 0.1 * rng.normal(size=(1200, 24))
    )
    embeddings = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    queries = embeddings.filter("vec_id % 4 = 0")
    neighbours = nearest_neighbours(build_index(embeddings), queries, block_values=2400)
    assert compute_recall(neighbours.collect(), vectors, range(0, 1200, 4)) >= 0.99


def test_handles_edge_case_vectors_ties_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [INF, 1.0],
        [-INF, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1e-200, 0.0]),
        (None, [1.0, 0.0]),
        *[(2, [1e200, 0.0])] * 2,
    ]
    rows += [
        *enumerate(invalid_vectors, 10),
        *((i, [3.0, 4.0]) for i in range(100, 400)),
    ]
    rows += [(3, [1.0, 0.0, 0.0]), (4, [0.0, 1.0, 0.0]), (5, [1.0])]
    embeddings = made_up.with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    queries = embeddings.filter("vec_id IN (0, 3, 5) OR vec_id BETWEEN 10 AND 20")
    ties = [(0, rank, 98 + rank, 0.6) for rank in range(2, 6)]
    neighbours = nearest_neighbours(build_index(embeddings), queries)
    assert sorted(neighbours.collect()) == [(0, 1, 2, 1.0), *ties, (3, 1, 4, 0.0)]


def test_handles_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(build_index(empty), empty).collect() == []
