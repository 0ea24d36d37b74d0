"""Building blocks for expressions over numeric arrays."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    call_function,
    expr,
    lit,
    map_from_arrays,
    sequence,
    transform,
)


def bind(body: Callable[..., Column], *values: Column) -> Column:
    """Evaluate each of `values` once and pass them to `body`.

    Array lambdas re-evaluate outer expressions for every element; binding avoids the recomputation.
    """
    if not values:
        return body()
    first, *rest = values
    return transform(array(first), lambda bound: bind(partial(body, bound), *rest))[0]


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal from finite doubles without losing precision."""
    return expr("array({})".format(", ".join(f"{float(value)!r}D" for value in values)))


def lookup(key: Column, values: Mapping) -> Column:
    """Look up `key` in a small constant mapping."""
    return map_from_arrays(lit(list(values)), lit(list(values.values())))[key]


def tabulate(length: Column, func: Callable[[Column], Column]) -> Column:
    """Build the array [func(0), ..., func(length - 1)]. `length` must be positive."""
    return transform(sequence(lit(0), length - 1), func)


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient of non-negative values."""
    return call_function("div", dividend, lit(divisor)).cast("int")


def all_finite(values: Column) -> Column:
    """Check whether a non-empty array has no null, NaN or infinite elements.

    Both checks compile to plain loops, unlike a lambda. `array_contains` returns null instead of
    false if there is no match and the array has a null, and `array_max` orders NaN above infinity.
    """
    infinity = float("inf")
    has_neg_inf = array_contains(values, lit(-infinity).cast("float"))
    return has_neg_inf.eqNullSafe(False) & (array_max(values) < infinity)


def array_sum(values: Column) -> Column:
    """Sum the elements left to right in double precision. Return 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
