"""Classifier evaluation metrics. Inputs must have a valid `label` and the model's `scores`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from pixelmill.functions.labels import one_hot_encode
from pixelmill.functions.vectors import best_class, ranked_classes, squared_distance
from pixelmill.layout import N_CLASSES
from pixelmill.runtime import build_key_grid


def group_by_grid(df: DataFrame, grid_df: DataFrame) -> GroupedData:
    """Group by the columns of `grid_df`, including a group for each grid row that has no data.

    Grid rows are unioned in with nulls in all other columns, which aggregates ignore.
    """
    return df.unionByName(grid_df, allowMissingColumns=True).groupBy(*grid_df.columns)


def with_share(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Add `share`: `n` divided by the group total, or null if the total is 0."""
    group_total = F.sum("n").over(Window.partitionBy(*group_cols))
    return counts_df.withColumn("share", try_divide("n", group_total))


def with_global_aggregate(
    report_df: DataFrame, name: str, agg_expr: Column
) -> DataFrame:
    """Add a global aggregate to every row of a fixed-size report."""
    agg_df = report_df.agg(
        collect_list(struct("*")).alias("rows"), agg_expr.alias(name)
    )
    return agg_df.select(inline("rows"), name)


def with_error_rate(counts_df: DataFrame) -> DataFrame:
    """Add `error`: `n_wrong` divided by `n`, or null if `n` is 0."""
    return counts_df.withColumn("error", try_divide("n_wrong", "n"))


def total(col: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(col), lit(0))


def is_misclassified(scores: Column | None = None) -> Column:
    """Check whether the highest-scoring class differs from the label."""
    return best_class(F.col("scores") if scores is None else scores) != F.col("label")


def error_report(
    scored_df: DataFrame, grid_df: DataFrame, mse: bool = False
) -> DataFrame:
    """Compute `n`, `n_wrong` and `error` for each row of `grid_df`.

    Set `mse` to include the mean squared error between the scores and their +1/-1 targets.
    """
    squared_error = (
        squared_distance(F.col("scores"), one_hot_encode(F.col("label"))) / N_CLASSES
    )
    errors_df = scored_df.select(
        *grid_df.columns, is_misclassified().alias("wrong"), squared_error.alias("mse")
    )
    report_df = group_by_grid(errors_df, grid_df).agg(
        count("wrong").alias("n"),
        count_if("wrong").alias("n_wrong"),
        try_divide(count_if("wrong"), count("wrong")).alias("error"),
        avg("mse").alias("mse"),
    )
    return report_df if mse else report_df.drop("mse")


def top_k_error_report(
    scored_df: DataFrame, grid_df: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Compute the top-k error rate for each row of `grid_df` and each k in `ks`."""
    rank = array_position(ranked_classes(F.col("scores")), F.col("label"))
    error_counts = [
        struct(lit(k).alias("k"), count_if(F.col("rank") > k).alias("n_wrong"))
        for k in ks
    ]
    counts_df = group_by_grid(
        scored_df.select(*grid_df.columns, rank.alias("rank")), grid_df
    ).agg(count("rank").alias("n"), array(*error_counts).alias("misses"))
    per_k_df = counts_df.select("*", inline("misses")).select(
        *grid_df.columns, "k", "n", "n_wrong"
    )
    return with_error_rate(per_k_df)


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Compute the count `n` of each (label, prediction) pair and its `share` within the label."""
    classes = range(N_CLASSES)
    grid_df = build_key_grid(scored_df.sparkSession, label=classes, prediction=classes)
    prediction = best_class(F.col("scores")).alias("prediction")
    pairs_df = scored_df.select("label", prediction, lit(1).alias("seen"))
    return with_share(
        group_by_grid(pairs_df, grid_df).agg(count("seen").alias("n")), "label"
    )


def precision_recall_report(scored_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and F1 per row of `grid_df`, which must have `class_no`."""
    group_cols = [name for name in grid_df.columns if name != "class_no"]
    label = F.col("label")
    prediction = F.col("prediction")
    actual_and_predicted = array(
        struct(label.alias("class_no"), lit(True).alias("actual")),
        struct(prediction.alias("class_no"), lit(False).alias("actual")),
    )
    unpivoted_df = scored_df.withColumn(
        "prediction", best_class(F.col("scores"))
    ).select(
        *group_cols,
        (label == prediction).alias("correct"),
        inline(actual_and_predicted)
    )
    counts_df = group_by_grid(unpivoted_df, grid_df).agg(
        count_if("actual").alias("n_actual"),
        count_if(~F.col("actual")).alias("n_predicted"),
        count_if(F.col("actual") & F.col("correct")).alias("n_correct"),
    )
    metric_cols = {
        "class_precision": try_divide("n_correct", "n_predicted"),
        "class_recall": try_divide("n_correct", "n_actual"),
        "f1": try_divide(
            2 * F.col("n_correct"), F.col("n_actual") + F.col("n_predicted")
        ),
    }
    return counts_df.withColumns(metric_cols)
