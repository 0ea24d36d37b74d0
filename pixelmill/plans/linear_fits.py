"""Jobs that fit linear classifiers to stored feature vectors."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    isnotnull,
    lit,
    min_by,
    pmod,
    struct,
)

from pixelmill.functions.times import utc_day_number
from pixelmill.layout import N_CLASSES, TRAIN
from pixelmill.operators.featurizers import StoredVectors
from pixelmill.operators.linear import (
    DEFAULT_PENALTY,
    PENALTY_GRID,
    LinearModel,
    class_targets,
    explode_scores,
    fit_linear,
    scores_per_group,
    solve_ridge,
)
from pixelmill.operators.metrics import error_report, with_global_aggregate
from pixelmill.operators.moments import Moments, compute_grouped_moments
from pixelmill.plans.inputs import VECTORS, filter_labeled_rows, read_labeled_rows
from pixelmill.runtime import build_key_grid, new_run_folder, create_small_dataframe
from pixelmill.sources.folders import HadoopFileSystem
from pixelmill.sources.tables import read_table

# Maximum number of daily models to fit and send to tasks per pass. Longer histories take more passes.
DAYS_PER_PASS = 1000
DAILY_REPORT_SCHEMA = (
    "capture_day date, n_train bigint, n bigint, n_wrong bigint, error double"
)


def ridge_fit(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit a multi-output ridge model to the class targets, with a non-negative L2 penalty."""
    model = fit_linear(read_labeled_rows(spark, data_dir, TRAIN), VECTORS, penalty)
    return spark.createDataFrame(model.to_table())


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares to the class targets, returning the minimum-norm solution."""
    return ridge_fit(spark, data_dir, penalty=0.0)


def cross_validate(
    rows: DataFrame,
    vectors: StoredVectors,
    penalties: Sequence[float] = PENALTY_GRID,
    n_folds: int = 5,
) -> DataFrame:
    """Compute the cross-validation error of standardized ridge for each penalty and flag the best.

    Ties go to the largest penalty. All folds and penalties share two passes over the data: one
    computes per-fold moments, and the other scores each row with its out-of-fold models.
    """
    fold_col = pmod("row_id", lit(n_folds))
    fold_moments = compute_grouped_moments(
        rows, vectors, fold_col, list(range(n_folds)), class_targets()
    )
    models = {}
    for held_out in fold_moments:
        train_folds = (
            moments for fold, moments in fold_moments.items() if fold != held_out
        )
        train_moments = sum(train_folds, Moments.empty(vectors.width + N_CLASSES))
        models[held_out] = [
            solve_ridge(train_moments, p, standardize=True) for p in penalties
        ]

    scored_df = explode_scores(
        rows, scores_per_group(vectors, fold_col, models), "penalty", penalties
    )
    report_df = error_report(
        scored_df, build_key_grid(rows.sparkSession, penalty=penalties)
    )
    best_penalty = min_by("penalty", struct("n_wrong", -col("penalty")))
    is_best = (col("penalty") == col("best")).alias("is_best")
    return with_global_aggregate(report_df, "best", best_penalty).select(
        *report_df.columns, is_best
    )


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ridge penalty by five-fold cross-validation on the training split."""
    return cross_validate(read_labeled_rows(spark, data_dir, TRAIN), VECTORS)


def _save_daily_models(
    spark: SparkSession, models: dict[int, LinearModel], folder: str
) -> None:
    tables = []
    for day, model in models.items():
        weights = model.to_table()
        capture_day = pa.scalar(day, pa.date32())
        tables.append(
            weights.add_column(0, "capture_day", pa.repeat(capture_day, len(weights)))
        )
    spark.createDataFrame(pa.concat_tables(tables)).coalesce(1).write.mode(
        "append"
    ).parquet(folder)


def _compute_daily_errors(
    rows: DataFrame, models: dict[int, LinearModel], n_train: list[int]
) -> DataFrame:
    spark = rows.sparkSession
    models_by_day = {day: [model] for day, model in models.items()}
    scored_df = rows.withColumn(
        "scores", scores_per_group(VECTORS, col("day"), models_by_day)[0]
    )
    days_df = create_small_dataframe(
        spark, "day int, n_train bigint", day=list(models), n_train=n_train
    )
    report_df = error_report(scored_df, days_df.select("day")).join(days_df, "day")
    capture_day = date_from_unix_date("day").alias("capture_day")
    return report_df.select(capture_day, "n_train", "n", "n_wrong", "error")


def refit_daily(
    rows: DataFrame, model_folder: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """For each UTC capture day, fit ridge on all earlier days and evaluate it on that day.

    Each day's moments are computed once and added to a running total, so later fits do not rescan
    earlier rows. The daily model weights are written to a new table in `model_folder`.
    """
    spark = rows.sparkSession
    HadoopFileSystem(spark, model_folder).require_new(model_folder)
    rows = rows.withColumn("day", utc_day_number("captured_at")).filter(
        isnotnull("captured_at")
    )
    all_days = sorted(rows.select("day").distinct().toArrow()["day"].to_pylist())
    cumulative_moments = Moments.empty(VECTORS.width + N_CLASSES)
    reports = [create_small_dataframe(spark, DAILY_REPORT_SCHEMA)]
    for start in range(0, len(all_days), DAYS_PER_PASS):
        days = all_days[start : start + DAYS_PER_PASS]
        labeled_df = filter_labeled_rows(
            rows.filter(col("day").between(days[0], days[-1]))
        )
        daily_moments = compute_grouped_moments(
            labeled_df, VECTORS, col("day"), days, class_targets()
        )
        models, n_train = {}, []
        for day, moments in daily_moments.items():
            if moments.count:
                models[day] = solve_ridge(cumulative_moments, penalty)
                n_train.append(cumulative_moments.count)
                cumulative_moments += moments
        if models:
            _save_daily_models(spark, models, model_folder)
            reports.append(_compute_daily_errors(labeled_df, models, n_train))
    return reduce(DataFrame.union, reports)


def ridge_daily_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and save the ridge classifier for each day, and report its error on that day."""
    model_folder = f"{new_run_folder(spark, 'ridge_daily_refit')}/models"
    return refit_daily(read_table(spark, data_dir, "training_rows"), model_folder)
