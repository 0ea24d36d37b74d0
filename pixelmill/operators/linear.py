"""One-vs-rest linear classifiers (least squares and ridge), fitted for all classes at once.

Fitting aggregates the rows into moments in one pass, then solves a system whose size depends only
on the number of features. The moments are reused for other penalties, folds or feature subsets.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, raise_error

from pixelmill.functions.labels import one_hot_encode
from pixelmill.layout import N_CLASSES
from pixelmill.operators.featurizers import Featurizer, list_array, map_vectors
from pixelmill.operators.moments import Moments, compute_moments
from pixelmill.operators.scaling import Scaler
from pixelmill.runtime import create_arrow_table

DEFAULT_PENALTY = 10.0
PENALTY_GRID = (1, 10, 100, 1000, 10_000)
# Without a penalty, eigenvalues of X'X below this fraction of the largest are treated as zero.
EIGENVALUE_CUTOFF = 1e-12
# With a penalty, drop only directions in which even the penalty is lost to rounding error.
ROUNDING_NOISE = 1e-14
BAND_ROWS = 256
WEIGHT_SCHEMA = "feature_no int, class_no int, weight double"


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Linear classifier whose `weights` have one row per feature and one column per class.

    If `scaler` is set, features are standardized first and an extra first row holds the intercept.
    If `columns` is set, the model uses only those feature indices.
    """

    weights: np.ndarray
    scaler: Scaler | None = None
    columns: np.ndarray | None = None

    def affine(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return equivalent per-class weights and intercepts for full-width, unscaled vectors."""
        weights = self.weights
        intercepts = np.zeros(self.weights.shape[1])
        if self.scaler is not None:
            weights = self.weights[1:] * self.scaler.scale[:, None]
            intercepts = self.weights[0] - self.scaler.mean @ weights
        full_weights = np.zeros((weights.shape[1], width))
        full_weights[:, slice(None) if self.columns is None else self.columns] = (
            weights.T
        )
        return full_weights, intercepts

    def to_table(self) -> pa.Table:
        """Return the weights as an Arrow table with `WEIGHT_SCHEMA`."""
        feature_no, class_no = np.indices(self.weights.shape).reshape(2, -1)
        weight = self.weights.reshape(-1)
        return create_arrow_table(
            WEIGHT_SCHEMA, feature_no=feature_no, class_no=class_no, weight=weight
        )


def class_targets(
    label_col: str = "label", n_classes: int = N_CLASSES
) -> tuple[Column, int]:
    """Return targets for `compute_moments` (+1 for the row's class, else -1) and their width."""
    label_error = raise_error(f"training labels must lie between 0 and {n_classes - 1}")
    return coalesce(one_hot_encode(col(label_col), n_classes), label_error), n_classes


def check_penalty(penalty: float) -> None:
    """Validate the penalty, so that a job can fail fast before reading any data."""
    if not 0 <= penalty < np.inf:
        raise ValueError(
            f"the penalty must be a finite number of 0 or more, not {penalty}"
        )


def _inverse_root(matrix: np.ndarray, cutoff: float, at_least: float) -> np.ndarray:
    """Return R such that R R' is the pseudo-inverse of a symmetric positive semi-definite matrix.

    Eigenvalues up to `cutoff` * max(largest eigenvalue, `at_least`) are treated as zero.
    NumPy's LU-based `solve` and `inv` are avoided on purpose: with OpenBLAS 0.3.30 they can
    deadlock in a process that has forked, as PySpark does to start the JVM.
    """
    eigenvalues, vectors = np.linalg.eigh(matrix)
    above_cutoff = eigenvalues > cutoff * max(eigenvalues[-1], at_least)
    return vectors / np.sqrt(np.where(above_cutoff, eigenvalues, np.inf))


def _solve_by_elimination(row_blocks: list[np.ndarray]) -> np.ndarray:
    """Solve the augmented system [A | B], given as row blocks that start at the diagonal.

    A must be positive definite up to rounding error and have a unit diagonal.
    This block Cholesky elimination works in place, in a quarter of the memory of a dense solve.
    """
    pivot, *trailing_blocks = row_blocks
    inv_root = _inverse_root(pivot[:, : len(pivot)], ROUNDING_NOISE, at_least=1)
    off_diag = pivot[:, len(pivot) :]
    off_diag[:] = inv_root.T @ off_diag
    if not trailing_blocks:
        return inv_root @ off_diag
    start = 0
    for block in trailing_blocks:
        block -= off_diag[:, start : start + len(block)].T @ off_diag[:, start:]
        start += len(block)
    x_tail = _solve_by_elimination(trailing_blocks)
    return np.vstack(
        [inv_root @ (off_diag[:, start:] - off_diag[:, :start] @ x_tail), x_tail]
    )


def _solve_weights(
    moments: Moments, width: int, penalty: float, scaler: Scaler | None
) -> np.ndarray:
    """Solve for the weights of the first `width` columns, standardized if `scaler` is set."""
    scale = np.ones(width) if scaler is None else scaler.scale
    offset = moments.mean if scaler is None else np.zeros(len(moments.mean))

    def build_equations(rows: slice, precond: np.ndarray) -> np.ndarray:
        """Build rows of [X'X + penalty * I | X'Y] from the diagonal on, scaling X by `precond`."""
        block = np.outer(moments.count * offset[rows], offset[rows.start :])
        block += moments.scatter[rows, rows.start :]
        block *= (scale * precond)[rows, None]
        block[:, : width - rows.start] *= (scale * precond)[rows.start :]
        block[np.diag_indices(len(block))] += penalty * precond[rows] ** 2
        return block

    if penalty == 0:
        system = build_equations(slice(0, width), np.ones(width))
        inv_root = _inverse_root(system[:, :width], EIGENVALUE_CUTOFF, at_least=0)
        return inv_root @ (inv_root.T @ system[:, width:])

    # Precondition to a unit diagonal so small features stay precise next to very large ones.
    sum_squares = moments.scatter.diagonal() + moments.count * offset**2
    precond = (sum_squares[:width] * scale**2 + penalty) ** -0.5
    slices = (
        slice(start, min(start + BAND_ROWS, width))
        for start in range(0, width, BAND_ROWS)
    )
    return precond[:, None] * _solve_by_elimination(
        [build_equations(rows, precond) for rows in slices]
    )


def solve_ridge(
    moments: Moments,
    penalty: float = 0.0,
    standardize: bool = False,
    n_classes: int = N_CLASSES,
) -> LinearModel:
    """Solve for the W minimizing |XW - Y|^2 + penalty * |W|^2 from the joint moments of X and Y.

    The penalty is not scaled by the row count. With `standardize`, X is standardized and an
    intercept column is prepended, which is penalized like the others. Empty input gives W = 0.
    """
    check_penalty(penalty)
    count = moments.count
    width = len(moments.mean) - n_classes
    if not standardize:
        return LinearModel(_solve_weights(moments, width, penalty, None))
    scaler = Scaler.from_deviation(moments.mean[:width], moments.deviation[:width])
    # Centered features are orthogonal to the constant column, so solve the intercept separately.
    intercept = moments.mean[width:] * (count / (count + penalty) if count else 0.0)
    return LinearModel(
        np.vstack([intercept, _solve_weights(moments, width, penalty, scaler)]), scaler
    )


def fit_linear(
    df: DataFrame,
    featurizer: Featurizer,
    penalty: float = 0.0,
    standardize: bool = False,
    n_rows: int | None = None,
) -> LinearModel:
    """Fit a classifier to rows with a valid `label`; see `solve_ridge`."""
    check_penalty(penalty)
    moments = compute_moments(df, featurizer, class_targets(), n_rows)
    return solve_ridge(moments, penalty, standardize)


class Scorer:
    """Scores fixed-width vectors against several models with a single matrix product.

    Weight rows are deduplicated, so classes with equal weights tie exactly. Equal vectors also get
    identical scores because `einsum`, unlike BLAS, uses the same summation order for every score.
    """

    def __init__(self, models: Sequence[LinearModel], width: int):
        weights, self.offsets = map(
            np.stack, zip(*(model.affine(width) for model in models))
        )
        weight_rows = weights.reshape(-1, width)
        first_index = {}
        row_ids = [
            first_index.setdefault(row.tobytes(), i)
            for i, row in enumerate(weight_rows)
        ]
        unique_ids, self._row_of_class = np.unique(row_ids, return_inverse=True)
        self._rows = weight_rows[unique_ids]

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Return scores with shape (n_vectors, n_models, n_classes)."""
        products = np.einsum(
            "nf,rf->nr", np.ascontiguousarray(vectors, np.float64), self._rows
        )
        return (
            products[:, self._row_of_class].reshape(-1, *self.offsets.shape)
            + self.offsets
        )


def class_scores(featurizer: Featurizer, model: LinearModel) -> Column:
    """Compute each row's scores in class order. Null inputs return null."""
    scorer = Scorer([model], featurizer.width)
    return map_vectors(
        featurizer, lambda x, _: list_array(scorer(x)[:, 0]), "array<double>"
    )


def finite_class_scores(featurizer: Featurizer, model: LinearModel) -> Column:
    """Like `class_scores`, but also return null for vectors that contain NaN or infinity."""
    scorer = Scorer([model], featurizer.width)

    def score_finite(vectors: np.ndarray, _: pa.RecordBatch) -> pa.Array:
        indices = pa.array(
            np.arange(len(vectors)), mask=~np.isfinite(vectors).all(axis=1)
        )
        return list_array(scorer(vectors)[:, 0]).take(indices)

    return map_vectors(featurizer, score_finite, "array<double>")


def scores_per_model(featurizer: Featurizer, models: Sequence[LinearModel]) -> Column:
    """Score each row against several models, computing its feature vector only once."""
    scorer = Scorer(models, featurizer.width)
    return map_vectors(
        featurizer, lambda x, _: list_array(scorer(x)), "array<array<double>>"
    )


def scores_per_group(
    featurizer: Featurizer,
    group_col: Column,
    models: Mapping[int, Sequence[LinearModel]],
) -> Column:
    """Like `scores_per_model`, but with separate models for each value of `group_col`.

    Every group must have the same number of models. Looking them up inside the task avoids a
    join, and therefore any data skew across groups.
    """
    scorers = {
        key: Scorer(group_models, featurizer.width)
        for key, group_models in models.items()
    }
    shape = next(iter(scorers.values())).offsets.shape

    def score_block(vectors: np.ndarray, block: pa.RecordBatch) -> pa.Array:
        group_ids = block["group_no"].to_numpy()
        scores = np.empty((len(vectors), *shape))
        for group_id in np.unique(group_ids):
            mask = group_ids == group_id
            scores[mask] = scorers[group_id](vectors[mask])
        return list_array(scores)

    return map_vectors(
        featurizer, score_block, "array<array<double>>", group_col.alias("group_no")
    )


def explode_scores(
    df: DataFrame, scores: Column, name_col: str, names: Sequence
) -> DataFrame:
    """Explode `scores` into one row per model, with its entry from `names` in `name_col`."""
    exploded_df = df.select("*", posexplode(scores).alias("model_no", "scores"))
    return exploded_df.withColumn(name_col, lit(list(names))[col("model_no")]).drop(
        "model_no"
    )


def score_models(
    df: DataFrame, featurizer: Featurizer, models: Mapping, name_col: str
) -> DataFrame:
    """Return one row per input row and model, with `scores` and the model name in `name_col`."""
    scores = scores_per_model(featurizer, list(models.values()))
    return explode_scores(df, scores, name_col, list(models))
