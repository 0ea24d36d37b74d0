"""K-means using Lloyd's algorithm, with one table scan per iteration.

MLlib's k-means does not accept initial centers, gives partitioning-dependent results, and requires
materialized vectors. This implementation also accepts packed images or their patches. Callers
should cache the input, since it is scanned several times.
"""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pixelmill.operators.centers import (
    CENTER_SCHEMA,
    ClusterTotals,
    center_table,
    cluster_totals,
)
from pixelmill.operators.featurizers import Featurizer
from pixelmill.operators.seeding import initialize_centers
from pixelmill.sources.parameters import collect_matrices
from pixelmill.sources.store import TableStore

logger = logging.getLogger(__name__)

DEFAULT_CLUSTERS = 10
DEFAULT_ITERATIONS = 20
DEFAULT_TOLERANCE = 1e-4


def lloyd_iterations(
    df: DataFrame, featurizer: Featurizer, centers: np.ndarray, iterations: int
) -> Iterator[ClusterTotals]:
    """Yield each iteration's cluster totals, whose `means` are the next centers.

    Stops early only if the centers are exactly unchanged, as further iterations would be identical.
    """
    for _ in range(iterations):
        (totals,) = cluster_totals(df, featurizer, [centers])
        yield totals
        if np.array_equal(totals.means, centers):
            return
        centers = totals.means


def refine_centers(
    df: DataFrame,
    featurizer: Featurizer,
    centers: np.ndarray,
    iterations: int = DEFAULT_ITERATIONS,
    progress_folder: str | None = None,
) -> np.ndarray:
    """Run a fixed number of Lloyd iterations from `centers` and return the updated centers.

    If `progress_folder` is set, the centers are checkpointed there after each iteration, and a
    later call resumes from the latest checkpoint.
    """
    n_completed, checkpoint = 0, None
    if progress_folder is not None:
        checkpoint = TableStore(df.sparkSession, progress_folder, centers=CENTER_SCHEMA)
        if checkpoint.holds("centers"):
            n_completed = checkpoint.last_commit()
            saved_df = checkpoint.read("centers").select(
                lit("saved"), "cluster_no", "center"
            )
            centers = collect_matrices(saved_df)["saved"]
            logger.info("Resuming after iteration %d", n_completed)
    if n_completed > iterations:
        raise ValueError(f"{progress_folder} is already past iteration {iterations}")
    for totals in lloyd_iterations(df, featurizer, centers, iterations - n_completed):
        n_completed = n_completed + 1
        centers = totals.means
        if checkpoint is not None:
            checkpoint.replace(n_completed, centers=center_table(centers))
    return centers


def fit_kmeans_sweep(
    df: DataFrame,
    featurizer: Featurizer,
    ks: Sequence[int],
    seed: int = 0,
    max_iterations: int = DEFAULT_ITERATIONS,
    tol: float = DEFAULT_TOLERANCE,
) -> dict[int, np.ndarray]:
    """Fit independent centers for each k, sharing table scans across all fits.

    Each fit stops after `max_iterations`, or earlier once no center moves by more than `tol`.
    """
    if min(ks) < 1:
        raise ValueError(f"the number of clusters must be positive: {list(ks)}")
    centers = dict(zip(ks, initialize_centers(df, featurizer, ks, seed)))
    unconverged_ks = [k for k in ks if len(centers[k])]
    for _ in range(max_iterations):
        if not unconverged_ks:
            break
        totals_per_k = cluster_totals(
            df, featurizer, [centers[k] for k in unconverged_ks]
        )
        for k, totals in list(zip(unconverged_ks, totals_per_k)):
            centers[k] = totals.means
            if np.linalg.norm(totals.means - totals.centers, axis=1).max() <= tol:
                unconverged_ks.remove(k)
    return centers


def fit_kmeans(
    df: DataFrame,
    featurizer: Featurizer,
    k: int = DEFAULT_CLUSTERS,
    seed: int = 0,
    max_iterations: int = DEFAULT_ITERATIONS,
    tol: float = DEFAULT_TOLERANCE,
) -> np.ndarray:
    """Fit k centers, or fewer if there are fewer than k distinct vectors."""
    return fit_kmeans_sweep(df, featurizer, [k], seed, max_iterations, tol)[k]
