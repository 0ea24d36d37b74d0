"""Build training batches from raw documents: filter by quality, deduplicate, decontaminate, pack.

Each stage reads the previous stage's output. All but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from pixelmill.llm.corpus import read_corpus_table
from pixelmill.llm.decontamination import build_completion_items, drop_contaminated
from pixelmill.llm.jobs import MIN_SCORE, train_quality_model, read_documents
from pixelmill.llm.line_dedup import drop_repeated_lines
from pixelmill.llm.near_duplicates import drop_near_duplicates
from pixelmill.llm.packing import Tokenizer, plan_batches
from pixelmill.llm.quality import extract_text_features, filter_by_quality
from pixelmill.runtime import new_run_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a trusted-vs-all quality classifier.

    If there are no trusted documents, every document with words is kept. Duplicate rows get the
    same result.
    """
    return filter_by_quality(
        docs, train_quality_model(extract_text_features(docs), sf_dir), MIN_SCORE
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update `n_chars`. All rows are kept; null text becomes empty."""
    other_cols = struct("*").withField("text", lit("")).alias("others")
    cleaned = drop_repeated_lines(docs.select("doc_id", "text", other_cols))
    row = col("others").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Null and empty texts cluster together."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(
        docs, build_completion_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a batch and slot to every sequence of each row. Empty text yields one sequence."""
    return plan_batches(docs, Tokenizer.load())


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging each result as Parquet in the shared folder."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
