"""Compute the count, mean and scatter matrix of a table of vectors in a single pass.

These are sufficient statistics for least squares, ridge regression, standardization and whitening.
They are mean-centered, so a constant feature has exactly zero scatter regardless of its magnitude,
and moments of disjoint row sets merge into the moments of their union. Double precision is always
used: rounding errors grow with the row count, and in single precision they exceed a ridge penalty.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from pixelmill.operators.featurizers import Featurizer, iter_vector_blocks
from pixelmill.operators.partials import Key, reduce_partials
from pixelmill.runtime import task_slots

# The symmetric scatter matrix is serialized as panels of this many rows, starting at the diagonal.
# A task holds several copies of a panel, which is 2 MB at 8,000 features.
PANEL_ROWS = 32
# Matrix products reach peak throughput on bands of several panels and about this many vectors.
PRODUCT_ROWS = 4 * PANEL_ROWS
VECTORS_PER_PRODUCT = 512
# With fewer rows per group than this, a task spends longer sending its result than computing it.
MIN_ROWS_PER_TASK = 2000
# Equivalent to 256 MB of stored vectors at 1,600 features.
MAX_ROWS_PER_TASK = 20_000


@dataclass(frozen=True, eq=False)
class Moments:
    """Count, mean and scatter matrix of a set of vectors.

    `scatter` sums the outer products of deviations from `mean`. A panel stores only its first rows.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(width), np.zeros((width, width)))

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Moments":
        """Deserialize moments from the output of `to_matrix`."""
        return cls(int(matrix[0, 0]), matrix[1], matrix[2:])

    def to_matrix(self) -> np.ndarray:
        """Serialize to a matrix: a row repeating the count, the mean row, then the scatter rows."""
        counts = np.full(len(self.mean), self.count)
        return np.vstack([counts, self.mean, self.scatter], dtype=np.float64)

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance; zero for fewer than two rows."""
        return self.scatter / max(1, self.count - 1)

    @property
    def deviation(self) -> np.ndarray:
        """The sample standard deviations; zero for fewer than two rows."""
        return np.sqrt(
            np.maximum(np.diagonal(self.scatter), 0) / max(1, self.count - 1)
        )

    def select(self, columns: np.ndarray) -> "Moments":
        """Return the moments of the given columns."""
        return Moments(
            self.count, self.mean[columns], self.scatter[np.ix_(columns, columns)]
        )

    def __add__(self, other: "Moments") -> "Moments":
        if self.count == 0 or other.count == 0:
            return self if other.count == 0 else other
        count = self.count + other.count
        delta = other.mean - self.mean
        scatter = np.outer(
            delta[: len(self.scatter)] * (self.count * other.count / count), delta
        )
        scatter += self.scatter
        scatter += other.scatter
        return Moments(count, self.mean + delta * (other.count / count), scatter)


class _MomentAccumulator:
    """Accumulates a task's moments, shifting by its first block's mean to keep the sums small."""

    def __init__(self, vectors: np.ndarray):
        width = vectors.shape[1]
        self.pivot = vectors[0] + (vectors - vectors[0]).mean(axis=0)
        self.count = 0
        self.total = np.zeros(width)
        self.waiting = []
        self.products = {
            start: np.zeros((min(PRODUCT_ROWS, width - start), width - start))
            for start in range(0, width, PRODUCT_ROWS)
        }

    def add(self, vectors: np.ndarray) -> None:
        shifted = vectors - self.pivot
        self.count += len(shifted)
        self.total += shifted.sum(axis=0, dtype=np.float64)
        self.waiting.append(shifted)
        if sum(map(len, self.waiting)) >= VECTORS_PER_PRODUCT:
            self._multiply()

    def _multiply(self) -> None:
        shifted = self.waiting[0] if len(self.waiting) == 1 else np.vstack(self.waiting)
        self.waiting = []
        for start, band in self.products.items():
            band += shifted[:, start : start + PRODUCT_ROWS].T @ shifted[:, start:]

    def panels(self) -> Iterator[tuple[int, Moments]]:
        if self.waiting:
            self._multiply()
        offset = self.total / self.count
        for start in range(0, len(offset), PANEL_ROWS):
            row = start % PRODUCT_ROWS
            panel = self.products[start - row][row : row + PANEL_ROWS, row:]
            panel -= np.outer(self.total[start : start + PANEL_ROWS], offset[start:])
            yield start, Moments(self.count, (self.pivot + offset)[start:], panel)


def _merge_panels(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (Moments.from_matrix(left) + Moments.from_matrix(right)).to_matrix()


def _concat_panels(panels: dict[int, Moments]) -> Moments:
    count, mean = panels[0].count, panels[0].mean
    scatter = np.empty((len(mean), len(mean)))
    for start, panel in panels.items():
        scatter[start:, start : start + PANEL_ROWS] = panel.scatter.T
        scatter[start : start + PANEL_ROWS, start:] = panel.scatter
    return Moments(count, mean, scatter)


def _aggregate_moments(
    rows: DataFrame,
    featurizer: Featurizer,
    divide: Callable[[np.ndarray, pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
    widths: dict[int, int],
    targets: tuple[Column, int] | None,
    n_rows: int | None,
    *extra_cols: Column,
) -> dict[int, Moments]:
    """Compute moments per group, where `divide` splits a block of vectors and targets into groups.

    `widths` maps each group ID to its feature count. `divide` can read `extra_cols` from the block.
    """
    target_col, n_targets = targets or (lit(0), 0)
    widths = {group_id: width + n_targets for group_id, width in widths.items()}

    def summarize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Key, np.ndarray]]:
        accumulators = {}
        for vectors, block in iter_vector_blocks(batches, featurizer):
            vectors = vectors.astype(np.float64, copy=False)
            if n_targets:
                target_values = (
                    block["targets"].flatten().to_numpy().reshape(len(block), n_targets)
                )
                vectors = np.hstack([vectors, target_values])
            for group_id, group_vectors in divide(vectors, block):
                if group_id not in accumulators:
                    accumulators[group_id] = _MomentAccumulator(group_vectors)
                accumulators[group_id].add(group_vectors)
        for group_id, accumulator in accumulators.items():
            for start, panel in accumulator.panels():
                yield (group_id, start), panel.to_matrix()

    inputs = rows.select(featurizer.column, *extra_cols, target_col.alias("targets"))
    n_values = (
        sum(width * (width + min(width, PANEL_ROWS)) for width in widths.values()) // 2
    )
    max_tasks, min_tasks = None, 1
    if n_rows is not None:
        # Once all slots are busy, add tasks only while each reads more values than it outputs.
        useful_tasks = max(
            task_slots(rows.sparkSession), n_rows // sum(widths.values())
        )
        max_tasks = max(
            2, min(useful_tasks, n_rows // (MIN_ROWS_PER_TASK * len(widths)))
        )
        min_tasks = 1 + n_rows // MAX_ROWS_PER_TASK
    matrices = reduce_partials(
        inputs, summarize, 8 * n_values, _merge_panels, max_tasks, min_tasks
    )

    panels = {group_id: {} for group_id in widths}
    for (group_id, start), matrix in matrices.items():
        panels[group_id][start] = Moments.from_matrix(matrix)
    return {
        group_id: (
            _concat_panels(group_panels)
            if group_panels
            else Moments.empty(widths[group_id])
        )
        for group_id, group_panels in panels.items()
    }


def compute_grouped_moments(
    rows: DataFrame,
    featurizer: Featurizer,
    group_col: Column,
    group_ids: list[int],
    targets: tuple[Column, int] | None = None,
    n_rows: int | None = None,
) -> dict[int, Moments]:
    """Compute the moments of each group. `group_ids` must list every value of `group_col`.

    `targets` is an array column and its length; its values are appended to each vector. If `n_rows`
    is given, small inputs use fewer tasks, because every task emits a full-size result, and large
    inputs use more, so that the input per task does not grow with the table.
    """

    def split_rows(
        vectors: np.ndarray, block: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray]]:
        row_groups = block["group_no"].to_numpy()
        unique_groups = np.unique(row_groups).tolist()
        for group_id in unique_groups:
            yield group_id, (
                vectors if len(unique_groups) == 1 else vectors[row_groups == group_id]
            )

    widths = dict.fromkeys(group_ids, featurizer.width)
    group_key = group_col.alias("group_no")
    return _aggregate_moments(
        rows, featurizer, split_rows, widths, targets, n_rows, group_key
    )


def compute_column_moments(
    rows: DataFrame,
    featurizer: Featurizer,
    column_sets: Sequence[np.ndarray],
    targets: tuple[Column, int] | None = None,
) -> list[Moments]:
    """Compute the moments of several feature subsets in one pass, appending the targets to each.

    Unlike slicing the moments of all features, this avoids computing products between subsets.
    """

    def split_columns(
        vectors: np.ndarray, _: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray]]:
        target_indices = np.arange(featurizer.width, vectors.shape[1])
        for group_id, columns in enumerate(column_sets):
            yield group_id, vectors.take(
                np.concatenate([columns, target_indices]), axis=1
            )

    widths = dict(enumerate(map(len, column_sets)))
    return list(
        _aggregate_moments(
            rows, featurizer, split_columns, widths, targets, None
        ).values()
    )


def compute_moments(
    rows: DataFrame,
    featurizer: Featurizer,
    targets: tuple[Column, int] | None = None,
    n_rows: int | None = None,
) -> Moments:
    """Compute the moments of all vectors. See `compute_grouped_moments`."""
    return compute_grouped_moments(rows, featurizer, lit(0), [0], targets, n_rows)[0]
