"""Clustering metrics: size, cost, purity and silhouette score."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from pixelmill.operators.centers import (
    Centers,
    center_table,
    cluster_totals,
    squared_distances,
)
from pixelmill.operators.featurizers import Featurizer, map_vectors
from pixelmill.operators.metrics import group_by_grid, total, with_global_aggregate
from pixelmill.runtime import build_key_grid


def cluster_summary(
    df: DataFrame, featurizer: Featurizer, center_sets: Mapping[int, np.ndarray]
) -> DataFrame:
    """Return each center with its member count `n` and sum of squared distances `cost`.

    The keys of `center_sets` are reported in column `k`. All sets are evaluated in one pass.
    """
    totals_per_set = cluster_totals(
        df, featurizer, list(center_sets.values()), with_costs=True
    )
    tables = [
        center_table(totals.centers)
        .add_column(0, "k", pa.array([k] * len(totals.centers), pa.int32()))
        .append_column("n", pa.array(totals.counts))
        .append_column("cost", pa.array(totals.costs))
        for k, totals in zip(center_sets, totals_per_set)
    ]
    return df.sparkSession.createDataFrame(pa.concat_tables(tables))


def majority_label(count: Column) -> Column:
    """Aggregate to the `label` with the highest non-null count, breaking ties by lowest label."""
    return max_by("label", when(count.isNotNull(), struct(count, -col("label"))))


def cluster_purity(assignments: DataFrame, n_clusters: int) -> DataFrame:
    """Return each cluster's size and majority label, with the overall purity as `accuracy`."""
    clusters = build_key_grid(assignments.sparkSession, cluster_no=range(n_clusters))
    majorities = group_by_grid(
        assignments.groupBy("cluster_no", "label").count(), clusters
    ).agg(
        total("count").alias("n"),
        majority_label(col("count")).alias("majority_label"),
        coalesce(F.max("count"), lit(0)).alias("n_majority"),
    )
    return with_global_aggregate(
        majorities, "accuracy", try_divide(F.sum("n_majority"), F.sum("n"))
    )


def silhouette_scores(
    df: DataFrame, featurizer: Featurizer, centers: np.ndarray
) -> DataFrame:
    """Return the size and mean silhouette (squared Euclidean distance) of each non-empty cluster.

    The mean squared distance from a vector to a cluster's members is its squared distance to their
    mean plus their variance. Two passes therefore give the exact score without pairwise distances.
    """
    searcher = Centers(centers)
    (totals,) = cluster_totals(df, featurizer, [centers], with_costs=True)
    counts, means = totals.counts, totals.means
    mean_costs = np.where(counts > 0, totals.costs / np.maximum(counts, 1), np.inf)
    variances = np.maximum(mean_costs - squared_distances(means, centers), 0)

    def compute_mean_distances(vectors: np.ndarray, _: pa.RecordBatch) -> pa.Array:
        cluster_ids = searcher.nearest(vectors)[0]
        row_idx = np.arange(len(vectors))
        mean_dists = np.column_stack(
            [squared_distances(vectors, mean) for mean in means]
        )
        mean_dists += variances
        within = (
            mean_dists[row_idx, cluster_ids]
            * counts[cluster_ids]
            / np.maximum(counts[cluster_ids] - 1, 1)
        )
        mean_dists[row_idx, cluster_ids] = np.inf
        fields = [cluster_ids, within, mean_dists.min(axis=1)]
        return pa.StructArray.from_arrays(fields, ["cluster_no", "within", "between"])

    result_type = "cluster_no int, within double, between double"
    distances = map_vectors(featurizer, compute_mean_distances, result_type)
    within = col("within")
    between = col("between")
    score = coalesce(try_divide(between - within, greatest(within, between)), lit(0.0))
    mean_score = when(F.count("*") > 1, avg(score)).otherwise(0.0)
    has_multiple_clusters = lit(bool(np.count_nonzero(counts) > 1))
    return (
        df.select(distances.alias("distances"))
        .select("distances.*")
        .groupBy("cluster_no")
        .agg(
            F.count("*").alias("n"),
            when(has_multiple_clusters, mean_score).alias("silhouette"),
        )
    )
