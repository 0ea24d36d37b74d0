"""Expressions that validate class labels and convert them to and from one-hot vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_insert,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    array_repeat,
    lit,
    size,
    transform,
    when,
)

from pixelmill.layout import N_CLASSES


def is_valid_class(label: Column, n_classes: int = N_CLASSES) -> Column:
    """Check whether a label is a valid class index. Null labels return null, which filters drop."""
    return label.between(0, n_classes - 1)


def label_status(label: Column, n_classes: int = N_CLASSES) -> Column:
    """Return the label's validation status: 'missing', 'out_of_range' or 'ok'."""
    return (
        when(label.isNull(), "missing")
        .when(is_valid_class(label, n_classes), "ok")
        .otherwise("out_of_range")
    )


def one_hot_encode(
    label: Column, n_classes: int = N_CLASSES, off: float = -1.0
) -> Column:
    """Encode one-vs-rest targets: 1 at the label index, `off` elsewhere. Null for invalid labels."""
    off_values = array_repeat(lit(float(off)), n_classes - 1)
    return when(
        is_valid_class(label, n_classes), array_insert(off_values, label + 1, 1.0)
    )


def one_hot_positions(targets: Column) -> Column:
    """Return the 1-based positions of all elements equal to 1, in ascending order."""
    return array_compact(transform(targets, lambda value, i: when(value == 1, i + 1)))


def format_positions(positions: Column) -> Column:
    """Format the positions as a string, each preceded by one space."""
    return array_join(array_prepend(positions.cast("array<string>"), ""), " ")


def one_hot_decode(targets: Column, n_classes: int = N_CLASSES) -> Column:
    """Return the class index, or null unless the array has length `n_classes` and exactly one 1."""
    one = lit(1).cast("float")
    is_one_hot = size(array_remove(targets, one)) == n_classes - 1
    class_idx = (array_position(targets, one) - 1).cast("int")
    return when((size(targets) == n_classes) & is_one_hot, class_idx)
