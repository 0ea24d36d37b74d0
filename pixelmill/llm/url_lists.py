"""Check each URL capture against the block and allow lists as of its fetch time.

Lists are updated by dated entries, which take effect at the start of their UTC day. A pattern thus
has at most one change per list per day, so its history stays small however many entries it has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    lead,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    try_element_at,
    try_url_decode,
    when,
)

from pixelmill.functions.arrays import bind, tabulate
from pixelmill.functions.times import utc_date
from pixelmill.operators.skew import salted_join
from pixelmill.runtime import materialize

# Captures the host (group 1) and path (group 2), skipping the scheme, user info and port.
_URL_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#]*)"


def _parts(url: Column) -> tuple[Column, Column]:
    """Parse a URL into lowercase host labels and decoded path segments."""
    normalized = lower(btrim(url, lit(" \t\r\n")))
    host, path = (regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2))
    decoded = try_url_decode(replace(path, lit("+"), lit("%2B")))
    segments = split(lower(coalesce(decoded, path)), "/")
    return array_remove(split(host, r"\."), ""), bind(_remove_dot_segments, segments)


def _remove_dot_segments(segments: Column) -> Column:
    """Normalize a path as a server would: resolve `..` and drop `.` and empty segments."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(path, segment))

    filtered = array_remove(array_remove(segments, ""), ".")
    resolved = aggregate(filtered, array().cast("array<string>"), apply_segment)
    return when(array_contains(segments, ".."), resolved).otherwise(filtered)


def _format_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated entries to list_name, pattern, action, valid_from and valid_to (exclusive).

    An entry has list_name, pattern, action (`block`, `allow` or `remove`), and the dates listed_on
    and expires_on (null for no expiry). A pattern is a domain, which also matches its subdomains,
    with an optional path, which matches everything below it. An entry is valid until it expires or
    is superseded by the next one for its list and pattern; valid_to is null if it is open-ended.

    Same-day entries are resolved by precedence (block > allow > remove), then by latest expiry.
    Entries with a null list_name or listed_on, no host or an unknown action are ignored, and
    duplicates have no effect.
    """
    labels, segments = _parts(regexp_replace("pattern", r"^\*\.", ""))
    precedence = array_position(lit(["remove", "allow", "block"]), col("action"))
    is_valid = (
        col("list_name").isNotNull() & col("listed_on").isNotNull() & (size(labels) > 0)
    )
    change = struct(precedence, col("expires_on").isNull(), "expires_on", "action")
    daily_changes = (
        entries.filter(is_valid & (precedence > 0))
        .groupBy(
            "list_name", _format_pattern(labels, segments).alias("pattern"), "listed_on"
        )
        .agg(F.max(change).alias("change"))
    )
    history_window = Window.partitionBy("list_name", "pattern").orderBy("listed_on")
    intervals = daily_changes.select(
        "list_name",
        "pattern",
        "change.action",
        col("listed_on").alias("valid_from"),
        least(lead("listed_on").over(history_window), "change.expires_on").alias(
            "valid_to"
        ),
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def flag_blocked_captures(
    captures: DataFrame, intervals: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Add a `blocked` flag and `listing`, the best matching interval (null if none matches).

    Captures have a url and a fetched_at timestamp. Intervals matching both are ranked by longest
    host, then longest path, then block over allow, then list name. Scheme, port, query and case
    are ignored, and `.` and `..` path segments are resolved before matching.

    Every input row is returned once, including duplicates. Captures without a host or timestamp are
    not blocked. `id_column` is only used to salt the join for frequently fetched URLs.
    """
    intervals = materialize(intervals)
    join_key = struct("url", utc_date(col("fetched_at")).alias("day")).alias("visit")
    keyed_captures = captures.select(join_key, struct("*").alias("row"))
    listings = _match_listings(captures.select(join_key).distinct(), intervals)
    joined = salted_join(
        keyed_captures, listings, ["visit"], [col("row")[id_column]], "left"
    )
    passthrough_cols = [
        name for name in captures.columns if name.lower() not in ("blocked", "listing")
    ]
    return joined.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        col("listing.action").eqNullSafe("block").alias("blocked"),
        "listing",
    )


def _match_listings(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the best interval per matched visit, using an as-of join on its candidate patterns."""
    n_labels = regexp_count(substring_index("pattern", "/", 1), lit(r"\.")) + 1
    n_segments = regexp_count("pattern", lit("/"))
    max_depths = intervals.agg(F.max(n_labels), F.max(n_segments)).first()
    patterns = _covering_patterns(
        col("visit.url"), *(depth or 0 for depth in max_depths)
    )
    candidates = visits.select("visit", explode(patterns).alias("pattern"))

    spans = sort_array(collect_list(struct("valid_from", "valid_to", "action")))
    histories = intervals.groupBy("pattern", "list_name").agg(spans.alias("spans"))
    day, span = col("visit.day"), col("span")
    latest = try_element_at(
        F.filter("spans", lambda s: s["valid_from"] <= day), lit(-1)
    )
    as_of = salted_join(candidates, histories, ["pattern"], ["visit"]).withColumn(
        "span", latest
    )
    active = as_of.filter(
        span.isNotNull() & coalesce(day < span["valid_to"], lit(True))
    )

    listing = struct(
        "list_name", "pattern", "span.action", "span.valid_from", "span.valid_to"
    )
    sort_keys = (-n_labels, -n_segments, span["action"] != "block")
    best_match = F.min(struct(*sort_keys, listing.alias("listing")))["listing"]
    return active.groupBy("visit").agg(best_match.alias("listing"))


def _covering_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return all host suffix and path prefix combinations of a URL, up to the given depths."""

    def build_patterns(labels: Column, segments: Column) -> Column:
        def build_host_patterns(suffix_idx: Column) -> Column:
            host = F.slice(labels, -suffix_idx - 1, suffix_idx + 1)
            n_paths = least(size(segments), lit(max_segments)) + 1
            return tabulate(
                n_paths,
                lambda depth: _format_pattern(host, F.slice(segments, 1, depth)),
            )

        n_hosts = least(coalesce(size(labels), lit(0)), lit(max_labels))
        return when(n_hosts > 0, flatten(tabulate(n_hosts, build_host_patterns)))

    return bind(build_patterns, *_parts(url))
