"""Jobs that run the operators on the tables in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    sha2,
    size,
    sort_array,
)

from pixelmill.llm.corpus import in_fold, read_corpus_table
from pixelmill.llm.decontamination import build_completion_items, find_leaks
from pixelmill.llm.license_rules import CORE_RULES
from pixelmill.llm.licenses import scan_licenses
from pixelmill.llm.line_dedup import drop_repeated_lines
from pixelmill.llm.near_duplicates import near_duplicate_classes
from pixelmill.llm.neighbours import build_index, nearest_neighbours
from pixelmill.llm.packing import Tokenizer, plan_batches
from pixelmill.llm.quality import (
    QualityModel,
    extract_text_features,
    fit_quality,
    score_quality,
)
from pixelmill.llm.secret_scan import (
    fit_forest,
    redact_secrets,
    scan_secrets,
    drop_secret_values,
)
from pixelmill.llm.toxicity import fit_lexicon, score_toxicity
from pixelmill.llm.url_lists import flag_blocked_captures, build_validity_intervals
from pixelmill.runtime import task_slots
from pixelmill.sources.folders import HadoopFileSystem
from pixelmill.sources.tables import table_path

MIN_SCORE = 0.3
# (number of folds, index of the fold whose labels are held out for evaluation)
TOXICITY_HOLDOUT = (4, 2)
QUALITY_HOLDOUT = (5, 0)
QUERY_EVERY = 50
# Spark's minimum split size for a file scan task.
MIN_SCAN_BYTES = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning it if the scan is too small to use all task slots."""
    docs = read_corpus_table(spark, data_dir, "documents")
    slots = task_slots(spark)
    location = table_path(data_dir, "documents")
    is_small = HadoopFileSystem(spark, location).is_smaller(
        location, slots * MIN_SCAN_BYTES
    )
    return docs.repartition(slots, "doc_id") if is_small else docs


def _prediction_columns(score: Column, holdout: tuple[int, int]) -> list[Column]:
    return [
        col("doc_id"),
        in_fold(*holdout).alias("held_out"),
        score.alias("score"),
        (score >= MIN_SCORE).cast("int").alias("predicted"),
    ]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic terms, training without held-out labels."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT)
    )
    lexicon = fit_lexicon(docs, labels.select("doc_id", col("toxic").alias("label")))
    prediction_cols = _prediction_columns(col("toxicity.score"), TOXICITY_HOLDOUT)
    return score_toxicity(docs, lexicon).select(*prediction_cols, "toxicity.terms")


def train_quality_model(features: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality model, using documents labelled good outside the holdout as positives."""
    labels = read_corpus_table(features.sparkSession, data_dir, "labels")
    positives = labels.filter((col("quality") == 1) & ~in_fold(*QUALITY_HOLDOUT))
    return fit_quality(features, positives)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without negative or held-out labels."""
    features = extract_text_features(read_documents(spark, data_dir))
    scored = score_quality(features, train_quality_model(features, data_dir))
    return scored.select(*_prediction_columns(col("score"), QUALITY_HOLDOUT))


def batch_plan(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign each sequence of each document to a length bucket, batch and slot."""
    return plan_batches(read_documents(spark, data_dir), Tokenizer.load(vocabulary))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the count and positions of its core phrase matches.

    A core phrase is reported as a base label even when a stronger detection suppresses it.
    """
    docs = read_documents(spark, data_dir)
    scanned = scan_licenses(docs).select("doc_id", "license.*")
    core_matches = F.filter(
        "detections", lambda detection: detection["rule_no"] < len(CORE_RULES)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        col("n_words").cast("bigint"),
        size(core_matches).cast("bigint").alias("n_base"),
        array_min(core_matches["first_word"]).cast("bigint").alias("first_word"),
        array_max(core_matches["first_word"]).cast("bigint").alias("last_word"),
        format_labels(core_matches["label"]).alias("base_labels"),
        format_labels(concat(core_matches["label"], "labels")).alias("labels"),
        "score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the leaked items."""
    items = build_completion_items(read_corpus_table(spark, data_dir, "benchmark"))
    scanned = find_leaks(read_documents(spark, data_dir), items)
    return scanned.select("doc_id", (size("leaks") > 0).alias("contaminated"), "leaks")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is a multiple of `QUERY_EVERY`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(build_index(vectors), queries)


def capture_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each row of `captures` against the `url_entries` lists as of its fetch time."""
    intervals = build_validity_intervals(
        read_corpus_table(spark, data_dir, "url_entries")
    )
    return flag_blocked_captures(
        read_corpus_table(spark, data_dir, "captures"), intervals
    )


def _run_secret_scan(docs: DataFrame, data_dir: str) -> DataFrame:
    forest = fit_forest(read_corpus_table(docs.sparkSession, data_dir, "findings"))
    return scan_secrets(docs, forest, "path" if "path" in docs.columns else None)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of candidate secrets, classified by a forest trained on `findings`."""
    return drop_secret_values(
        _run_secret_scan(read_documents(spark, data_dir), data_dir)
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, redacting the secrets that `secret_report` confirms."""
    docs = read_documents(spark, data_dir)
    return redact_secrets(docs, _run_secret_scan(docs, data_dir))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's total and dropped boilerplate lines, and hash the remaining text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    kept_sha256 = sha2("text", 256).alias("kept_sha256")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", kept_sha256
    )


# DuckDB SQL equivalent of `repeated_line_report`. Expects a view named `documents`.
REPEATED_LINE_REPORT_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS MATERIALIZED (
    SELECT *, translate(
        regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (
        SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM split)
), repeated AS (
    SELECT line_key, max(doc_id) AS last_id
    FROM lines WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, last_id IS NOT NULL AND doc_id IS DISTINCT FROM last_id AS dropped
    FROM lines LEFT JOIN repeated USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""
