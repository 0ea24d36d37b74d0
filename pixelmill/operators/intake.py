"""Ingestion step for jobs that read binary files: load valid records and quarantine the rest."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if

from pixelmill.layout import STANDARD_SHAPE, TRAIN, ImageShape
from pixelmill.runtime import CacheRegistry, spread
from pixelmill.sources.records import (
    BAD_LABEL,
    INCOMPLETE,
    LOADED,
    RECORD_KEY,
    split_into_records,
    decode_valid_records,
    get_rejected_records,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionCounts:
    """Counts of loaded images, their training subset, and quarantined records by reason."""

    n_images: int
    n_train: int
    n_bad_labels: int
    n_incomplete: int


def ingest_images(
    files_df: DataFrame,
    quarantine_path: str,
    caches: CacheRegistry,
    predicate: Column | None = None,
    shape: ImageShape = STANDARD_SHAPE,
) -> tuple[DataFrame, IngestionCounts]:
    """Cache images matching `predicate`, quarantine all bad records and count both in one pass.

    Records are repartitioned by key, so a large file is distributed across all downstream tasks.
    """
    outcome = col("outcome")
    records_df = split_into_records(files_df, shape)
    records_df = records_df.select(*RECORD_KEY, "split", "label", outcome, "record")
    if predicate is not None:
        records_df = records_df.filter(predicate | (outcome != LOADED))
    records_df = caches.keep(spread(records_df, *RECORD_KEY))

    observation = Observation()
    observed_df = records_df.observe(
        observation,
        count_if(outcome == LOADED).alias("n_images"),
        count_if((outcome == LOADED) & (col("split") == TRAIN)).alias("n_train"),
        count_if(outcome == BAD_LABEL).alias("n_bad_labels"),
        count_if(outcome == INCOMPLETE).alias("n_incomplete"),
    )
    get_rejected_records(observed_df).write.parquet(quarantine_path)
    counts = IngestionCounts(**observation.get)
    logger.info("Took in %s; bad records are in %s", counts, quarantine_path)
    return decode_valid_records(records_df, shape), counts
