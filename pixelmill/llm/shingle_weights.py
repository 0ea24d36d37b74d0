"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

Texts are partitioned into blocks of bounded size, and the hash space into the same number of
ranges. Each block sends its distinct shingles and their counts to the ranges, which sum them and
return the totals in request order. A shingle is therefore shuffled once per block, regardless of
how many texts contain it.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, xxhash64

from pixelmill.llm.words import Words, from_binary, shingles, to_binary
from pixelmill.operators.skew import get_num_salt_buckets
from pixelmill.runtime import get_max_summary_tasks

# The top 24 bits of a hash select its range, and only the other 40 are shuffled. A range holds
# about a million shingles at any corpus size, so about one in a million collides with another.
TAG_BYTES = 5
ROW_BYTES = 64
BLOCKS_PER_TASK = 32

_REQUEST_SCHEMA = "block int, hash_range int, tags binary, counts binary"
_RESPONSE_SCHEMA = "block int, hash_range int, frequencies binary"


@dataclass(frozen=True)
class WeightedShingles:
    """Sparse TF-IDF vectors for one block, with entries sorted by text and then by shingle."""

    text_keys: pa.Array
    text_no: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray
    in_other_text: np.ndarray


class _ShingleCountBlock:
    """Shingle counts for each text assigned to a block."""

    def __init__(self, texts: pa.Table, text_keys: pa.ChunkedArray, shingle_words: int):
        self.text_keys = text_keys.drop_null().combine_chunks()
        row_idx = pc.index_in(
            self.text_keys, value_set=texts["text_key"].combine_chunks()
        )
        text_idx, hashes = shingles(
            Words.of(texts["text"].take(row_idx)), shingle_words
        )
        self.distinct, shingle_idx = np.unique(hashes, return_inverse=True)
        entries, self.count = np.unique(
            (text_idx << 32) | shingle_idx, return_counts=True
        )
        self.text_no = entries >> 32
        self.shingle_no = entries & 0xFFFFFFFF

    def questions(self, block_id: int, n_ranges: int) -> pa.Table:
        """Build one request per hash range with this block's shingles and their document counts."""
        top_bits = (self.distinct >> np.uint64(8 * TAG_BYTES)).astype(np.int64)
        hash_range = (top_bits * n_ranges) >> (64 - 8 * TAG_BYTES)
        starts = np.flatnonzero(np.diff(hash_range, prepend=-1))
        offsets = np.append(starts, len(hash_range))
        tags = self.distinct.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TAG_BYTES]
        return pa.table(
            {
                "block": np.full(len(starts), block_id, np.int32),
                "hash_range": hash_range[starts].astype(np.int32),
                "tags": to_binary(tags, offsets),
                "counts": to_binary(
                    np.bincount(self.shingle_no).astype(np.uint32), offsets
                ),
            }
        )

    def weigh(
        self, responses: pa.Table, n_texts: int, idf_gain: float
    ) -> WeightedShingles:
        """Multiply the counts by the smoothed inverse document frequencies."""
        packed_freqs = responses.sort_by("hash_range")["frequencies"].drop_null()
        doc_freq = from_binary(packed_freqs, np.float32)[0].astype(np.float64)[
            self.shingle_no
        ]
        idf = np.log((1 + n_texts) / doc_freq) / np.log(1 + n_texts)
        weight = self.count * (1 + idf_gain * idf)
        shingle = self.distinct[self.shingle_no]
        return WeightedShingles(
            self.text_keys, self.text_no, shingle, weight, doc_freq > 1
        )


def _compute_document_frequencies(questions: pa.Table) -> pa.Table:
    counts, offsets = from_binary(questions["counts"], np.uint32)
    tags = np.zeros((len(counts), 8), np.uint8)
    tags[:, :TAG_BYTES] = from_binary(questions["tags"], np.uint8)[0].reshape(
        -1, TAG_BYTES
    )
    _, tag_idx = np.unique(tags.view(np.uint64).ravel(), return_inverse=True)
    frequencies = np.bincount(tag_idx, counts).astype(np.float32)[tag_idx]
    request_keys = questions.select(["block", "hash_range"])
    return request_keys.append_column("frequencies", to_binary(frequencies, offsets))


def map_weighted_shingles(
    texts: DataFrame,
    distinct_texts: DataFrame,
    func: Callable[[WeightedShingles], pa.Table],
    schema: str,
    shingle_words: int,
    idf_gain: float,
    block_bytes: int,
) -> DataFrame:
    """Apply `func` to the TF-IDF vectors of all distinct texts, one block at a time.

    `texts` has doc_id, text_key and text. `distinct_texts` has one row per text_key, with a
    representative doc_id and n_bytes, the total size of all copies. A shingle's weight is its count
    in the text times (1 + `idf_gain` * idf). For a shingle in df of the n distinct texts, idf is
    ln((1 + n) / df) normalized by its maximum, ln(1 + n), so every corpus has the same weight range.
    """
    n_texts, n_bytes = distinct_texts.agg(count("*"), F.sum("n_bytes")).first()
    n_blocks = max(
        get_max_summary_tasks(texts.sparkSession),
        math.ceil((n_bytes or 0) / block_bytes),
    )
    n_tasks = min(
        n_blocks,
        max(get_num_salt_buckets(texts.sparkSession), n_blocks // BLOCKS_PER_TASK),
    )
    block_id = pmod(xxhash64("doc_id", "text_key"), n_blocks).cast("int").alias("block")
    assignments = distinct_texts.select(block_id, "text_key")

    def group_by_id(df: DataFrame, id_column: str) -> GroupedData:
        """Partition IDs round-robin and group by them; hashing so few keys would cause skew."""
        # Both passes reuse one shuffle of the texts; toDF only disambiguates their columns.
        return (
            df.toDF(*df.columns)
            .repartitionById(n_tasks, col(id_column))
            .groupBy(id_column)
        )

    def group_texts() -> GroupedData:
        return group_by_id(texts.select(block_id, "text_key", "text"), "block")

    def build_requests(
        key: tuple[pa.Scalar], rows: pa.Table, assigned: pa.Table
    ) -> pa.Table:
        return _ShingleCountBlock(rows, assigned["text_key"], shingle_words).questions(
            key[0].as_py(), n_blocks
        )

    def process_block(rows: pa.Table, block_inputs: pa.Table) -> pa.Table:
        shingle_counts = _ShingleCountBlock(
            rows, block_inputs["text_key"], shingle_words
        )
        return func(shingle_counts.weigh(block_inputs, n_texts, idf_gain))

    requests = (
        group_texts()
        .cogroup(group_by_id(assignments, "block"))
        .applyInArrow(build_requests, _REQUEST_SCHEMA)
    )
    responses = group_by_id(requests, "hash_range").applyInArrow(
        _compute_document_frequencies, _RESPONSE_SCHEMA
    )
    block_inputs = responses.unionByName(assignments, allowMissingColumns=True)
    return (
        group_texts()
        .cogroup(group_by_id(block_inputs, "block"))
        .applyInArrow(process_block, schema)
    )
