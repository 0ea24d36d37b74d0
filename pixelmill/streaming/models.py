"""Streaming jobs that update a model incrementally as feature rows arrive.

Each micro-batch is reduced to model-sized aggregates. These are merged with the stored aggregates
and committed with the new model under the batch ID, which makes reprocessing idempotent.
"""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pixelmill.functions.times import utc_day_number
from pixelmill.layout import TRAIN
from pixelmill.operators.arrivals import DEFAULT_BATCHES
from pixelmill.operators.centers import cluster_totals, squared_distances
from pixelmill.operators.linear import (
    DEFAULT_PENALTY,
    WEIGHT_SCHEMA,
    class_targets,
    solve_ridge,
)
from pixelmill.operators.moments import Moments, compute_moments
from pixelmill.plans.inputs import (
    VECTORS,
    filter_labeled_rows,
    filter_valid_features,
    load_vector_centers,
)
from pixelmill.runtime import create_arrow_table, cache_scope, new_run_folder
from pixelmill.sources.parameters import LINEAR_MODELS, collect_matrices
from pixelmill.sources.store import TableStore
from pixelmill.sources.tables import SCHEMAS, read_table
from pixelmill.streaming.history import DailyHistory, get_distinct_days
from pixelmill.streaming.landing import read_landing, replay, start_query

STREAMING_CENTER_SCHEMA = (
    "cluster_no int, center array<double>, n bigint, weight double, shift double"
)
DAILY_TOTALS_SCHEMA = "day int, totals array<double>"
DEFAULT_HALF_LIFE = timedelta(days=7)
# A cluster is dying if its weight is below this fraction of the largest cluster weight.
DYING_CLUSTER_THRESHOLD = 1e-3


def get_ridge_store(spark: SparkSession, output: str) -> TableStore:
    """Return the store for the `model` and `moments` tables written by `start_ridge_fit`."""
    matrix_schema = SCHEMAS["linear_models"]
    return TableStore(
        spark, f"{output}/tables", model=WEIGHT_SCHEMA, moments=matrix_schema
    )


def start_ridge_fit(
    spark: SparkSession,
    landing: str,
    output: str,
    penalty: float = DEFAULT_PENALTY,
    interval: str | None = None,
) -> StreamingQuery:
    """After each micro-batch, publish a standardized ridge model fit on all train rows so far."""
    store = get_ridge_store(spark, output)

    def refit(batch_df: DataFrame, batch_id: int) -> None:
        moments = compute_moments(batch_df, VECTORS, class_targets())
        if store.holds("moments"):
            moments += Moments.from_matrix(
                collect_matrices(store.read("moments"))["moments"]
            )
        store.replace(
            batch_id,
            moments=LINEAR_MODELS.to_table("moments", moments.to_matrix()),
            model=solve_ridge(moments, penalty, standardize=True).to_table(),
        )

    train_df = filter_labeled_rows(read_landing(spark, landing, "training_rows"), TRAIN)
    writer = train_df.select("label", "features").writeStream.foreachBatch(refit)
    return start_query(writer, output, interval)


def stream_ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge classifier incrementally over a stream; the result matches a full batch fit."""
    output = new_run_folder(spark, "stream_ridge_fit")
    landing = f"{output}/landing"
    rows_df = read_table(spark, data_dir, "training_rows")
    replay({landing: rows_df}, lambda: start_ridge_fit(spark, landing, output))
    return get_ridge_store(spark, output).read("model")


class StreamingCenters:
    """Cluster centers computed as weighted means, with exponentially decaying member weights."""

    def __init__(self, start: np.ndarray, half_life: timedelta):
        self.centers = start.copy()
        self.counts = np.zeros(len(start), int)
        self.weights = np.zeros(len(start))
        self._start = start
        self._half_life = half_life
        self._day = None

    def to_table(self) -> pa.Table:
        """Return the centers as an Arrow table with `STREAMING_CENTER_SCHEMA`.

        `n` is the cumulative member count and `shift` is the distance from the initial center.
        """
        return create_arrow_table(
            STREAMING_CENTER_SCHEMA,
            cluster_no=range(len(self.centers)),
            center=list(self.centers),
            n=self.counts,
            weight=self.weights,
            shift=np.sqrt(squared_distances(self.centers, self._start)),
        )

    def begin(self, day: int) -> None:
        """Advance to a later day and decay the weights, before assigning that day's rows."""
        if self._day is not None:
            self._revive_dying()
            self.weights *= 0.5 ** (timedelta(days=day - self._day) / self._half_life)
        self._day = day

    def totals_of(self, rows: DataFrame) -> np.ndarray:
        """Assign rows to the nearest center and return each cluster's count and vector sum."""
        (totals,) = cluster_totals(rows, VECTORS, [self.centers])
        return np.column_stack([totals.counts, totals.sums])

    def absorb(self, totals: np.ndarray) -> None:
        """Update each center to the weighted mean of its existing members and a day's new ones."""
        sums = self.centers * self.weights[:, None] + totals[:, 1:]
        self.counts += totals[:, 0].astype(int)
        self.weights += totals[:, 0]
        np.divide(
            sums,
            self.weights[:, None],
            out=self.centers,
            where=self.weights[:, None] > 0,
        )

    def _revive_dying(self) -> None:
        """Reinitialize each dying cluster by splitting the cluster with the largest weight."""
        for dying_idx in np.flatnonzero(
            self.weights < DYING_CLUSTER_THRESHOLD * self.weights.max()
        ):
            largest_idx = self.weights.argmax()
            noise = np.random.default_rng(dying_idx).normal(size=self.centers.shape[1])
            scale = 1e-6 * max(1.0, np.abs(self.centers[largest_idx]).max())
            self.centers[dying_idx] = self.centers[largest_idx] + scale * noise
            self.weights[[dying_idx, largest_idx]] = self.weights[largest_idx] / 2


def get_kmeans_store(spark: SparkSession, output: str) -> TableStore:
    """Return the store for the `centers` and daily `totals` tables written by `start_kmeans`."""
    schemas = {"centers": STREAMING_CENTER_SCHEMA, "totals": DAILY_TOTALS_SCHEMA}
    return TableStore(spark, f"{output}/tables", **schemas)


def start_kmeans(
    spark: SparkSession,
    landing: str,
    output: str,
    start: np.ndarray,
    half_life: timedelta = DEFAULT_HALF_LIFE,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the `start` centers once per UTC arrival day to track drift.

    Each day's rows are assigned to the previous day's final centers, and the published centers
    include the current partial day. Between days, a center below `DYING_CLUSTER_THRESHOLD` times
    the largest cluster's weight is moved next to that cluster, splitting its weight and new members.

    Results do not depend on micro-batch size or order: late rows cause the totals of all later
    days to be recomputed from a copy of the vectors that is partitioned by day.
    """
    store = get_kmeans_store(spark, output)
    history = DailyHistory(spark, f"{output}/history", "day int, features array<float>")

    def update_centers(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_commit(batch_id):
            return
        stored_totals = store.read("totals").collect()
        daily_totals = {
            day: np.reshape(values, (len(start), -1)) for day, values in stored_totals
        }
        state = StreamingCenters(start, half_life)
        with cache_scope() as caches:
            batch_days = get_distinct_days(caches.keep(batch_df))
            history.append(batch_id, batch_df, batch_days)
            for day in sorted({*daily_totals, *batch_days}):
                state.begin(day)
                if batch_days and day == batch_days[0]:
                    daily_totals[day] = daily_totals.get(day, 0) + state.totals_of(
                        batch_df.filter(batch_df.day == day)
                    )
                elif batch_days and day > batch_days[0]:
                    daily_totals[day] = state.totals_of(history.read([day]))
                state.absorb(daily_totals[day])
        flat_totals = [totals.ravel() for totals in daily_totals.values()]
        totals = create_arrow_table(
            DAILY_TOTALS_SCHEMA, day=list(daily_totals), totals=flat_totals
        )
        store.replace(batch_id, centers=state.to_table(), totals=totals)

    valid_df = filter_valid_features(read_landing(spark, landing, "training_rows"))
    features_df = valid_df.select(utc_day_number("arrived_at").alias("day"), "features")
    return start_query(
        features_df.writeStream.foreachBatch(update_centers), output, interval
    )


def stream_kmeans(
    spark: SparkSession, data_dir: str, n_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Run streaming k-means with exponential decay, starting from the stored centers."""
    output = new_run_folder(spark, "stream_kmeans")
    landing = f"{output}/landing"
    initial_centers = load_vector_centers(spark, data_dir)
    rows_df = read_table(spark, data_dir, "training_rows")
    tables = {landing: rows_df}
    replay(
        tables,
        lambda: start_kmeans(spark, landing, output, initial_centers),
        n_batches=n_batches,
    )
    return get_kmeans_store(spark, output).read("centers")
