"""Assign vectors to their nearest center and compute per-cluster aggregates."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pixelmill.operators.featurizers import (
    Featurizer,
    RawVectors,
    center_rows,
    list_array,
    map_vectors,
    iter_vector_blocks,
)
from pixelmill.operators.partials import Key, reduce_partials
from pixelmill.runtime import create_arrow_table

CENTER_SCHEMA = "cluster_no int, center array<double>"
# Assumed upper bound on the relative rounding error of distances computed by matrix product.
_ROUNDING_TOLERANCE = 1e-12


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return each vector's squared distance to a single point or to its matching row of `points`.

    Equal vectors produce exactly equal distances.
    """
    differences = np.ascontiguousarray(vectors - points)
    return np.einsum("nf,nf->n", differences, differences)


class Centers:
    """Euclidean nearest-center search, breaking ties by lowest cluster ID."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self._half_norms = np.einsum("kf,kf->k", points, points)[:, None] / 2
        first_id_by_point = {}
        for cluster_id, point in enumerate(points):
            if first_id_by_point.setdefault(point.tobytes(), cluster_id) != cluster_id:
                self._half_norms[cluster_id] = np.inf

    def membership(self, vectors: np.ndarray) -> np.ndarray:
        """Return a boolean matrix with one row per center and exactly one true entry per vector.

        A single matrix product assigns nearly all vectors. Near ties are resolved by computing
        the distances directly.
        """
        scores = self.points @ vectors.T
        scores -= self._half_norms
        best = scores.max(axis=0)
        tolerance = _ROUNDING_TOLERANCE * (
            np.einsum("nf,nf->n", vectors, vectors) + np.abs(best)
        )
        is_member = scores >= best - tolerance
        if np.count_nonzero(is_member) > len(vectors):
            ambiguous = np.flatnonzero(is_member.sum(axis=0) > 1)
            distances = [
                squared_distances(vectors[ambiguous], point) for point in self.points
            ]
            is_member[:, ambiguous] = False
            is_member[np.argmin(distances, axis=0), ambiguous] = True
        return is_member

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cluster ID and its squared distance to that center."""
        cluster_ids = self.membership(vectors).argmax(axis=0).astype(np.int32)
        return cluster_ids, squared_distances(vectors, self.points[cluster_ids])

    def numbers(self, vectors: RawVectors) -> np.ndarray:
        """Return each vector's cluster ID, matching `membership` at half the cost.

        A vector is assigned in float32 if one center leads by more than the worst-case rounding
        error. All others, including overflows, fall back to `membership`.
        """
        finfo = np.finfo(np.float32)
        with np.errstate(over="ignore", invalid="ignore"):
            values = vectors.values.astype(np.float32, copy=False)
            scales = vectors.scales.astype(np.float32)
            scores = center_rows(self.points).astype(np.float32) @ values.T
            scores *= scales
            scores -= self._half_norms.astype(np.float32)
            radius = np.float32(np.linalg.norm(self.points, axis=1).max())
            norms = (vectors.norms * vectors.scales).astype(np.float32)
            # Each score is rounded once per dot product term, plus at most eight more times.
            tolerance = (values.shape[1] + 8) * finfo.eps * (radius * (norms + radius))
            is_close = scores >= scores.max(axis=0) - (tolerance + finfo.tiny)
        indices = np.arange(len(is_close), dtype=np.min_scalar_type(len(is_close)))
        cluster_ids = (is_close.view(np.uint8) * indices[:, None]).max(axis=0)
        ambiguous = np.flatnonzero(
            is_close.view(np.uint8).sum(axis=0, dtype=indices.dtype) != 1
        )
        if len(ambiguous):
            cluster_ids[ambiguous] = self.membership(
                vectors.normalized(ambiguous)
            ).argmax(axis=0)
        return cluster_ids

    def totals(self, vectors: np.ndarray | RawVectors, with_costs: bool) -> np.ndarray:
        """Return one row per center: member count, cost (0 unless `with_costs`) and vector sum."""
        costs = np.zeros(len(self.points))
        if isinstance(vectors, RawVectors):
            if with_costs:
                return self.totals(vectors.normalized(), with_costs)
            counts, sums = vectors.totals(self.numbers(vectors), len(self.points))
            return np.column_stack([counts, costs, sums])
        weights = self.membership(vectors).astype(np.float64)
        if with_costs:
            costs = weights @ squared_distances(vectors, weights.T @ self.points)
        return np.column_stack([weights.sum(axis=1), costs, weights @ vectors])


def nearest_center(featurizer: Featurizer, centers: np.ndarray) -> Column:
    """Return a struct of `cluster_no` and `cost` (squared distance), or null for null input."""
    searcher = Centers(centers)

    def find_nearest(vectors: np.ndarray, _: pa.RecordBatch) -> pa.Array:
        return pa.StructArray.from_arrays(
            searcher.nearest(vectors), ["cluster_no", "cost"]
        )

    return map_vectors(featurizer, find_nearest, "cluster_no int, cost double")


def predicted_cluster(featurizer: Featurizer, centers: np.ndarray) -> Column:
    """Return the cluster ID of the nearest center as a `prediction` column."""
    return nearest_center(featurizer, centers)["cluster_no"].alias("prediction")


def features_and_prediction(featurizer: Featurizer, centers: np.ndarray) -> Column:
    """Return a struct of `features` and `prediction`, computing the features only once."""
    searcher = Centers(centers)

    def predict_with_features(vectors: np.ndarray, _: pa.RecordBatch) -> pa.Array:
        cluster_ids = searcher.membership(vectors).argmax(axis=0).astype(np.int32)
        fields = [list_array(vectors), cluster_ids]
        return pa.StructArray.from_arrays(fields, ["features", "prediction"])

    return map_vectors(
        featurizer, predict_with_features, "features array<double>, prediction int"
    )


def assign_clusters(
    df: DataFrame, featurizer: Featurizer, centers: np.ndarray
) -> DataFrame:
    """Add `cluster_no` and `cost` to every row; see `nearest_center`."""
    with_nearest = df.withColumn("nearest", nearest_center(featurizer, centers))
    return with_nearest.select(*df.columns, "nearest.*")


def center_table(centers: np.ndarray) -> pa.Table:
    """Convert the centers to an Arrow table with `CENTER_SCHEMA`."""
    return create_arrow_table(
        CENTER_SCHEMA, cluster_no=range(len(centers)), center=list(centers)
    )


@dataclass(frozen=True, eq=False)
class ClusterTotals:
    """Per-cluster aggregates from a single pass over the data; see `cluster_totals`."""

    centers: np.ndarray
    counts: np.ndarray
    costs: np.ndarray
    sums: np.ndarray

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster's members; an empty cluster keeps its center."""
        counts = self.counts[:, None]
        return np.divide(
            self.sums, counts, out=self.centers.astype(float), where=counts > 0
        )


def cluster_totals(
    df: DataFrame,
    featurizer: Featurizer,
    center_sets: Sequence[np.ndarray],
    with_costs: bool = False,
) -> list[ClusterTotals]:
    """Compute per-cluster counts and vector sums for several center sets in a single pass.

    If `with_costs` is set, also sum the members' squared distances; otherwise the costs are 0.
    """
    searchers = [Centers(centers) for centers in center_sets]
    shapes = [(len(centers), 2 + featurizer.width) for centers in center_sets]

    def unpack_totals(total: np.ndarray) -> tuple[np.ndarray, ...]:
        return *total[:, :2].T, total[:, 2:]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Key, np.ndarray]]:
        totals = [np.zeros(shape) for shape in shapes]
        for vectors, _ in iter_vector_blocks(batches, featurizer):
            for total, searcher in zip(totals, searchers):
                total += searcher.totals(vectors, with_costs)
        return (((set_idx, 0), total) for set_idx, total in enumerate(totals))

    result_bytes = sum(8 * height * width for height, width in shapes)
    merged = reduce_partials(
        df.select(featurizer.column), aggregate_partition, result_bytes
    )
    results = []
    for set_idx, centers in enumerate(center_sets):
        counts, *costs_and_sums = unpack_totals(
            merged.get((set_idx, 0), np.zeros(shapes[set_idx]))
        )
        results.append(ClusterTotals(centers, counts.astype(np.int64), *costs_and_sums))
    return results
