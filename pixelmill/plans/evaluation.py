"""Jobs that score feature vectors with stored linear models and report evaluation metrics."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, avg, col, count, count_if, desc

from pixelmill.functions.random import uniform
from pixelmill.functions.vectors import best_class, top_classes
from pixelmill.layout import N_CLASSES, SPLITS, TEST
from pixelmill.operators.linear import (
    LinearModel,
    class_scores,
    score_models,
    scores_per_model,
)
from pixelmill.operators.metrics import (
    error_report,
    is_misclassified,
    precision_recall_report,
    top_k_error_report,
)
from pixelmill.operators.ranking import get_top_n_per_group
from pixelmill.plans.inputs import (
    VECTORS,
    read_validated_rows,
    filter_labeled_rows,
    read_labeled_rows,
    load_linear_models,
    read_valid_feature_rows,
)
from pixelmill.runtime import build_key_grid, materialize
from pixelmill.sources.tables import read_table

CURRENT, PREVIOUS = "current", "previous"


def linear_scores(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT
) -> DataFrame:
    """Compute class scores for each vector with a stored model; null for invalid vectors."""
    model = load_linear_models(spark, data_dir, model_name)[model_name]
    scores = class_scores(VECTORS, model).alias("scores")
    return read_validated_rows(spark, data_dir).select("row_id", scores)


def top_k_classes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return each stored model's top k classes for every valid vector."""
    models = load_linear_models(spark, data_dir)
    scored_df = score_models(
        read_valid_feature_rows(spark, data_dir), VECTORS, models, "model_name"
    )
    return scored_df.select(
        "model_name", "row_id", top_classes(col("scores"), k).alias("classes")
    )


def classification_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-1, top-3 and top-5 error rates per stored model and split."""
    models = load_linear_models(spark, data_dir)
    scored_df = score_models(
        read_labeled_rows(spark, data_dir, *SPLITS), VECTORS, models, "model_name"
    )
    key_grid = build_key_grid(spark, model_name=list(models), split=SPLITS)
    return top_k_error_report(scored_df, key_grid, ks=(1, 3, 5))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each stored model on the test split."""
    models = load_linear_models(spark, data_dir)
    scored_df = score_models(
        read_labeled_rows(spark, data_dir, TEST), VECTORS, models, "model_name"
    )
    key_grid = build_key_grid(spark, model_name=list(models), class_no=range(N_CLASSES))
    return precision_recall_report(scored_df, key_grid)


def error_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current and previous models per source rig to detect regressions."""
    models = list(load_linear_models(spark, data_dir, PREVIOUS, CURRENT).values())
    scored_df = read_labeled_rows(spark, data_dir).withColumn(
        "scores", scores_per_model(VECTORS, models)
    )
    outcomes_df = scored_df.select(
        "source_id",
        is_misclassified(col("scores")[0]).alias("was_wrong"),
        is_misclassified(col("scores")[1]).alias("is_wrong"),
    )
    previous_error = col("was_wrong")
    current_error = col("is_wrong")
    return outcomes_df.groupBy("source_id").agg(
        count("*").alias("n"),
        avg(previous_error.cast("int")).alias("error_previous"),
        avg(current_error.cast("int")).alias("error_current"),
        count_if(previous_error & ~current_error).alias("n_fixed"),
        count_if(current_error & ~previous_error).alias("n_broken"),
    )


def worst_mistakes(
    spark: SparkSession, data_dir: str, per_class: int = 20
) -> DataFrame:
    """List each class's most confident misclassifications under the current model."""
    model = load_linear_models(spark, data_dir, CURRENT)[CURRENT]
    scored_df = read_labeled_rows(spark, data_dir).withColumn(
        "scores", class_scores(VECTORS, model)
    )
    scores, label = col("scores"), col("label")
    misclassified_df = scored_df.filter(is_misclassified()).select(
        "label",
        "row_id",
        best_class(scores).alias("prediction"),
        (array_max(scores) - scores[label]).alias("margin"),
    )
    ranked_df = get_top_n_per_group(
        misclassified_df, ["label"], [desc("margin"), "row_id"], per_class
    )
    return ranked_df.select("label", "place", "row_id", "prediction", "margin")


def estimate_errors(
    rows: DataFrame,
    models: Mapping[str, LinearModel],
    tolerance: float = 0.01,
    risk: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Estimate each model's error rate to within `tolerance`, with confidence at least `1 - risk`.

    The sample size comes from Hoeffding's bound and is independent of the table size. If the sample
    contains too few valid labeled rows, the sampling fraction is increased.
    """
    min_sample_size = math.ceil(math.log(2 * len(models) / risk) / (2 * tolerance**2))
    key_grid = build_key_grid(rows.sparkSession, model_name=list(models))

    def compute_error_rates(sample_df: DataFrame) -> DataFrame:
        scored_df = score_models(
            filter_labeled_rows(sample_df), VECTORS, models, "model_name"
        )
        return (
            error_report(scored_df, key_grid)
            .drop("n_wrong")
            .withColumnRenamed("n", "n_scored")
        )

    oversampling_factor = 1.25
    fraction = oversampling_factor * min_sample_size / max(1, rows.count())
    while fraction < 1:
        estimate_df = materialize(
            compute_error_rates(rows.filter(uniform(seed, "row_id") < fraction))
        )
        n_scored = estimate_df.first().n_scored
        if n_scored >= min_sample_size:
            return estimate_df
        fraction *= oversampling_factor * min_sample_size / max(1, n_scored)
    return compute_error_rates(rows)


def sampled_error_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored model's error to within 0.01 without scoring a large table in full."""
    rows = read_table(spark, data_dir, "training_rows")
    return estimate_errors(rows, load_linear_models(spark, data_dir))
