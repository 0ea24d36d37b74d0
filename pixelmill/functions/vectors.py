"""Expressions over feature vectors and class scores."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    explode,
    expr,
    lit,
    raise_error,
    reverse,
    sequence,
    size,
    sort_array,
    when,
    zip_with,
)

from pixelmill.functions.arrays import all_finite, array_sum


def is_valid_vector(features: Column, dim: int) -> Column:
    """Check whether an array has exactly `dim` elements, all finite. Never returns null."""
    return ((size(features) == dim) & all_finite(features)).eqNullSafe(True)


def vector_status(features: Column, dim: int) -> Column:
    """Return the first validation error ('missing', 'bad_length' or 'bad_value'), or 'ok'."""
    return (
        when(features.isNull(), "missing")
        .when(size(features) != dim, "bad_length")
        .when(~all_finite(features), "bad_value")
        .otherwise("ok")
    )


def cast_to_double(features: Column) -> Column:
    """Cast the elements to double precision without changing their values."""
    return features.cast("array<double>")


def dense_vector(features: Column) -> Column:
    """Convert an array to a dense MLlib vector. A null array fails the job instead of propagating."""
    non_null = coalesce(
        cast_to_double(features), raise_error("a feature vector must not be null")
    )
    return array_to_vector(non_null)


def as_non_nullable(value: Column) -> Column:
    """Make a selected column non-nullable in the schema. Rows where it is null are dropped."""
    return explode(array_compact(array(value)))


def with_intercept(features: Column) -> Column:
    """Prepend a constant 1 to the features as the intercept term."""
    return array_prepend(cast_to_double(features), 1.0)


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two vectors of equal length."""
    return array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def vector_sum(column: str, dim: int, weight: str = "1D") -> Column:
    """Aggregate short vectors into a weighted element-wise sum in double precision."""
    sums = (f"sum({weight} * double(`{column}`[{i}]))" for i in range(dim))
    return expr(f"array({', '.join(sums)})")


def best_class(scores: Column) -> Column:
    """Return the class with the highest score, breaking ties by lowest class index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def ranked_classes(scores: Column) -> Column:
    """Rank all classes by descending score, breaking ties by lowest class index."""
    classes = sequence(lit(0), size(scores) - 1)
    entries = arrays_zip(scores, reverse(classes), classes.alias("class_no"))
    return sort_array(entries, asc=False)["class_no"]


def top_classes(scores: Column, k: int) -> Column:
    """Return the top k classes in `ranked_classes` order."""
    return F.slice(ranked_classes(scores), 1, k)
