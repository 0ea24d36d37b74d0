"""Deduplicate lines across documents, such as menus and footers, using built-in functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from pixelmill.functions.arrays import bind
from pixelmill.llm.corpus import text_digest, text_or_empty
from pixelmill.operators.skew import salted_join
from pixelmill.runtime import materialize

WHITESPACE = " \t\n\x0b\x0c\r"


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    keep_last: bool = True,
) -> DataFrame:
    """Remove lines repeated across documents from `text`, and add n_lines and n_dropped.

    Text is split on line feeds. Lines are compared after trimming whitespace and lowercasing A-Z.
    A normalized line of at least `min_length` characters found in at least `min_documents` distinct
    ids is dropped from every document, except the one with the largest id if `keep_last` is set.

    Returns one row per input row. A null or empty text counts as one empty line and is returned as
    an empty string. Rows with the same id count as one document. Rows with a null id do not count
    toward the threshold, but their repeated lines are still removed. Only line hashes and positions
    are shuffled to find duplicates.
    """
    # Rows with the same id may have different text. A struct join key also matches null ids.
    version = struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "version"
    )
    lines = split(text_or_empty(), "\n")

    occurrences = docs.select(version, posexplode(lines).alias("line_no", "line"))
    occurrences = occurrences.withColumn("line", btrim("line", lit(WHITESPACE)))
    occurrences = occurrences.filter(length("line") >= min_length).select(
        "version.*", "line_no", text_digest(_lower_ascii(col("line"))).alias("line_key")
    )
    to_drop = _find_repeated_line_positions(occurrences, min_documents, keep_last)

    rows = docs.select(version, struct("*").alias("row")).join(
        to_drop, "version", "left"
    )
    lines = split(text_or_empty("row.text"), "\n")
    drop_positions = coalesce("line_nos", array().cast("array<int>"))
    rows = rows.select("row", lines.alias("lines"), drop_positions.alias("gone"))
    updated_columns = {
        "text": array_join(bind(_remove_lines_at, col("lines"), col("gone")), "\n"),
        "n_lines": size("lines").cast("bigint"),
        "n_dropped": size("gone").cast("bigint"),
    }
    columns = {name.lower(): col("row")[name].alias(name) for name in docs.columns}
    columns |= {name: column.alias(name) for name, column in updated_columns.items()}
    return rows.select(*columns.values())


def _lower_ascii(line: Column) -> Column:
    """Lowercase A-Z only. On ASCII, `lower` is equivalent to `translate` and much faster."""
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(line) == length(line), lower(line)).otherwise(translated)


def _find_repeated_line_positions(
    occurrences: DataFrame, min_documents: int, keep_last: bool
) -> DataFrame:
    """Return the sorted `line_nos` to drop for each affected document `version`."""
    occurrences = materialize(occurrences)
    line_stats = occurrences.groupBy("line_key").agg(
        count_distinct("doc_id").alias("n_documents"), F.max("doc_id").alias("last_id")
    )
    frequent_lines = line_stats.filter(col("n_documents") >= min_documents)
    repeated = salted_join(
        occurrences, frequent_lines, ["line_key"], ["doc_id", "text_hash"]
    )
    if keep_last:
        repeated = repeated.filter(~col("doc_id").eqNullSafe(col("last_id")))
    by_version = repeated.groupBy(struct("doc_id", "text_hash").alias("version"))
    return by_version.agg(sort_array(collect_set("line_no")).alias("line_nos"))


def _remove_lines_at(lines: Column, gone: Column) -> Column:
    """Remove the lines at the sorted positions in `gone` by joining the slices between them."""

    def slice_after(pos: Column, index: Column) -> Column:
        end = coalesce(get(gone, index), size(lines))
        return F.slice(lines, pos + 2, end - pos - 1)

    return flatten(transform(array_prepend(gone, -1), slice_after))
