"""K-means center initialization, based on Bahmani et al., "Scalable K-Means++" (2012).

Two passes sample a few candidates per cluster, the second favoring vectors far from the first
sample. A third pass weights each candidate by the number of vectors nearest to it, and k-means++
selects among the candidates. Sampling uses hashes of the vectors, so duplicates count once and
the result is independent of partitioning.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ln

from pixelmill.functions.random import uniform
from pixelmill.operators.centers import Centers, cluster_totals, squared_distances
from pixelmill.operators.featurizers import Featurizer, iter_vector_blocks
from pixelmill.operators.partials import Key, reduce_partials

CANDIDATES_PER_CLUSTER = 5
TRIALS_PER_CENTER = 8
CANDIDATE_ITERATIONS = 10


def _sample_candidates(
    df: DataFrame,
    featurizer: Featurizer,
    size: int,
    seed: int,
    away_from: Centers | None = None,
) -> np.ndarray:
    """Sample up to `size` distinct vectors, weighted by squared distance to `away_from` if set."""

    def merge_samples(*samples: np.ndarray) -> np.ndarray:
        combined = np.vstack(samples)
        return combined[np.unique(combined[:, 0], return_index=True)[1][:size]]

    empty_sample = np.empty((0, 1 + featurizer.width))

    def summarize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Key, np.ndarray]]:
        reservoir = empty_sample
        for vectors, block in iter_vector_blocks(batches, featurizer):
            weights = (
                away_from.nearest(vectors)[1] if away_from else np.ones(len(vectors))
            )
            with np.errstate(divide="ignore"):
                sort_keys = block["wait"].to_numpy() / weights
            mask = sort_keys < (reservoir[-1, 0] if len(reservoir) == size else np.inf)
            reservoir = merge_samples(
                reservoir, np.column_stack([sort_keys[mask], vectors[mask]])
            )
        yield (0, 0), reservoir

    # Keeping the smallest exponential random keys gives a weighted sample without replacement.
    random_key = -ln(uniform(seed, featurizer.column))
    inputs = df.select(featurizer.column, random_key.alias("wait"))
    samples = reduce_partials(
        inputs, summarize, 8 * size * empty_sample.shape[1], merge_samples
    )
    return samples.get((0, 0), empty_sample)[:, 1:]


def _cluster_candidates(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Cluster the weighted candidates: greedy k-means++, then a few Lloyd iterations."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng(seed)
    center_indices = []
    scores = weights
    costs = np.full(len(points), np.inf)
    for _ in range(k):
        trials = rng.choice(len(points), TRIALS_PER_CENTER, p=scores / scores.sum())
        trial_costs = np.minimum(
            costs, [squared_distances(points, points[i]) for i in trials]
        )
        best_trial = np.argmin(trial_costs @ weights)
        center_indices.append(trials[best_trial])
        costs = trial_costs[best_trial]
        scores = costs * weights
    centers = points[center_indices]
    for _ in range(CANDIDATE_ITERATIONS):
        member_weights = Centers(centers).membership(points) * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        np.divide(
            member_weights @ points,
            cluster_weights,
            out=centers,
            where=cluster_weights > 0,
        )
    return centers


def initialize_centers(
    df: DataFrame, featurizer: Featurizer, ks: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Return k initial centers for each k, or fewer if there are fewer than k distinct vectors."""
    sample_size = CANDIDATES_PER_CLUSTER * max(ks)
    candidates = _sample_candidates(df, featurizer, sample_size, seed)
    if len(candidates) == 0:
        return [candidates for _ in ks]
    if len(candidates) == sample_size:
        first_sample = Centers(candidates[: max(ks)])
        distant = _sample_candidates(
            df, featurizer, sample_size, seed + 1, away_from=first_sample
        )
        candidates = np.vstack([candidates, distant])
    (totals,) = cluster_totals(df, featurizer, [candidates])
    nonempty = totals.counts > 0
    return [
        _cluster_candidates(totals.means[nonempty], totals.counts[nonempty], k, seed)
        for k in ks
    ]
