"""Detect credentials in text and filter out false positives with a random forest.

High-recall regexes generate candidates. A forest trained on labelled findings then scores each by
its length, character transitions, dictionary coverage, path and context words. The trees are
compiled to SQL expressions, so a scan uses only built-in functions.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pixelmill.functions.arrays import bind
from pixelmill.llm.corpus import bounded_sample, text_or_empty
from pixelmill.llm.secret_features import secret_features
from pixelmill.runtime import materialize

CONTEXT_CHARACTERS = 40

_KEYWORD = "(?i:password|passwd|pwd|passphrase|secret|token|(?:api|access|secret|private)[_-]?key)"
_TOKEN = "[A-Za-z0-9+_-]"

# Maps each candidate kind to (leading context, value) regexes. The first match takes precedence.
# Key prefixes are the ones published by each provider.
CANDIDATE_PATTERNS = {
    "private_key": (
        r"BEGIN [A-Z ]{0,12}PRIVATE KEY-----\s*+",
        r"[A-Za-z0-9+/=\s]{39,}[A-Za-z0-9+/=]",
    ),
    "aws_access_key": ("", r"A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])"),
    "github_token": ("", r"(?:gh[opsur]|github_pat)_[A-Za-z0-9_]{30,}+"),
    "slack_token": ("", r"xox[abprs]-[A-Za-z0-9-]{10,}+"),
    "google_api_key": ("", r"AIza[A-Za-z0-9_-]{35}"),
    "stripe_key": ("", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}+"),
    "web_token": ("", r"eyJ[\w-]{8,4096}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    "url_password": (r"[a-z]{2,12}+://[^\s:/@]{1,64}+:", r"[^\s/@]{4,256}+(?=@)"),
    "assignment": (
        _KEYWORD + r"[\"']?[ \t]{0,8}+(?:=>|:=|[=:])[ \t]{0,8}+[\"']?",
        r"[^\s\"',;]{6,}+",
    ),
    "bearer": ("(?i:bearer) ", r"[\w.+/=-]{16,}+"),
    "long_token": (
        "",
        f"(?<!{_TOKEN})(?={_TOKEN}{{20}})(?=[A-Za-z+_-]*+[0-9])(?=[0-9+_-]*+[A-Za-z])"
        f"{_TOKEN}++={{0,2}}",
    ),
}

# A candidate must start at a word boundary or a camelCase boundary.
_ANY_CANDIDATE = r"(?:(?<![A-Za-z0-9])|(?=[A-Z])(?<=[a-z]))(?:{})".format(
    "|".join(prefix + value for prefix, value in CANDIDATE_PATTERNS.values())
)


@dataclass(frozen=True)
class Forest:
    """Decision trees as SQL over `secret_features`. Each leaf is the probability of a secret."""

    trees: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add `score`, the mean tree prediction, to rows with value, path, before and after."""
        features = (feature.alias(name) for name, feature in secret_features().items())
        features_df = findings.drop("score").select(struct("*").alias("row"), *features)
        sum_sql = " + ".join(f"({tree})" for tree in self.trees)
        return features_df.select(
            "row.*", (expr(sum_sql) / len(self.trees)).alias("score")
        )


def fit_forest(
    findings: DataFrame,
    n_trees: int = 24,
    max_depth: int = 8,
    max_examples: int = 20_000,
    seed: int = 0,
) -> Forest:
    """Train a forest on findings with value, path, before, after and label (1 if secret, else 0).

    Uses a hash sample of at most `max_examples` distinct findings; other labels are ignored. With
    no training examples, every candidate scores 1 so that no potential secret goes unflagged.
    """
    labelled = findings.filter(col("label").isin(0, 1))
    labelled = labelled.select(
        "value", "path", "before", "after", col("label").cast("double")
    )
    examples = bounded_sample(labelled.distinct(), max_examples)
    features = secret_features()
    examples = materialize(examples.withColumns(features).select("label", *features))
    if examples.isEmpty():
        return Forest(("1D",))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    # With 0/1 labels, variance splits match Gini impurity and a leaf's mean is a probability.
    regressor = RandomForestRegressor(numTrees=n_trees, maxDepth=max_depth, seed=seed)
    tree_dumps = (
        tree.toDebugString.splitlines()[1:] for tree in regressor.fit(vectors).trees
    )
    return Forest(tuple(_tree_sql(iter(lines), list(features)) for lines in tree_dumps))


def _tree_sql(lines: Iterator[str], feature_names: list[str]) -> str:
    """Convert an MLlib tree dump to SQL. A node is a leaf, or `If`, subtree, `Else`, subtree."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature_idx, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left = _tree_sql(lines, feature_names)
    _ = next(lines)
    right = _tree_sql(lines, feature_names)
    return f"if(`{feature_names[int(feature_idx)]}` <= {threshold}D, {left}, {right})"


def find_candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return one row per candidate: doc_id, text_hash, path, start, kind, value, before and after.

    `start` is a 0-based character offset, and candidates do not overlap. `before` and `after` hold
    the context on the same line. Null and empty texts yield no candidates. Rows with the same id,
    path and text are deduplicated; null ids and paths are preserved. Other columns are ignored.
    """
    path = col(path_column) if path_column else lit(None)
    texts = docs.select(
        "doc_id", path.cast("string").alias("path"), text_or_empty().alias("text")
    )
    hits = regexp_extract_all("text", lit(_ANY_CANDIDATE), 0)

    def attach_context(hits: Column) -> Column:
        gaps = split("text", _ANY_CANDIDATE)
        return when(size(hits) > 0, bind(_with_context, hits, gaps))

    key_columns = ("doc_id", "text_hash", "path")
    matches = texts.withColumn("text_hash", xxhash64("text"))
    matches = matches.select(
        *key_columns, inline(bind(attach_context, hits))
    ).distinct()
    end = F.sum("n_characters").over(Window.partitionBy(*key_columns).orderBy("hit_no"))
    matches = matches.withColumns(
        {"end": end, "read": _parse_match(col("hit"), col("after"))}
    )

    prefix_length = length("hit") - length("read.value")
    before = F.right(
        concat("before", F.left("hit", prefix_length)), lit(CONTEXT_CHARACTERS)
    )
    return matches.select(
        *key_columns,
        (col("end") - length("read.value")).alias("start"),
        "read.kind",
        "read.value",
        substring_index(before, "\n", -1).alias("before"),
        substring_index("after", "\n", 1).alias("after"),
    )


def _with_context(hits: Column, gaps: Column) -> Column:
    """Return each match with its surrounding context and its length including the preceding gap."""
    return transform(
        hits,
        lambda hit, hit_idx: struct(
            hit_idx.alias("hit_no"),
            hit.alias("hit"),
            F.right(gaps[hit_idx], lit(CONTEXT_CHARACTERS)).alias("before"),
            F.left(gaps[hit_idx + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            (length(gaps[hit_idx]) + length(hit)).alias("n_characters"),
        ),
    )


def _parse_match(hit: Column, after: Column) -> Column:
    """Return the `kind` of pattern that matched and the `value` after its leading context."""
    branches = []
    for kind, (prefix, value) in CANDIDATE_PATTERNS.items():
        hit_with_context = concat(hit, after)
        pattern = f"^({prefix})(?:{value})"
        value = substr(hit, length(regexp_extract(hit_with_context, pattern, 1)) + 1)
        parsed = struct(lit(kind).alias("kind"), value.alias("value"))
        branches.append(when(hit_with_context.rlike(pattern), parsed))
    return coalesce(*branches)


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    path_column: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return `find_candidates` rows with the forest's `score` (0 to 1) and an `is_secret` flag."""
    scored = forest.score(find_candidates(docs, path_column))
    return scored.withColumn("is_secret", col("score") >= min_score)


def drop_secret_values(findings: DataFrame) -> DataFrame:
    """Drop raw text from `scan_secrets` rows, replacing each value with its length and SHA-256."""
    return findings.select(
        "doc_id",
        "start",
        length("value").alias("length"),
        "kind",
        sha2("value", 256).alias("value_sha256"),
        "score",
        "is_secret",
    )


def redact_secrets(
    docs: DataFrame, findings: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """Mask the secrets that `scan_secrets` found in `text`, preserving all rows and columns."""
    span = struct("start", (col("start") + length("value")).alias("end"))
    spans = (
        findings.filter("is_secret")
        .groupBy(struct("doc_id", "text_hash").alias("version"))
        .agg(sort_array(collect_set(span)).alias("spans"))
    )
    join_key = struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "version"
    )
    joined = docs.select(join_key, struct("*").alias("row")).join(
        spans, "version", "left"
    )

    def split_on_secrets(characters: Column) -> Column:
        starts = array_prepend(col("spans.end").cast("array<int>"), 0)
        ends = array_append(col("spans.start").cast("array<int>"), size(characters))
        segments = zip_with(
            starts, ends, lambda pos, end: F.slice(characters, pos + 1, end - pos)
        )
        return transform(segments, lambda segment: array_join(segment, ""))

    masked = array_join(bind(split_on_secrets, split("row.text", "")), mask)
    text = when(col("spans").isNull(), col("row.text")).otherwise(masked)
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
