"""Bucket token sequences by length to minimise padding, then assign them to batches."""

import base64
import math
import os
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pixelmill.llm.corpus import text_or_empty
from pixelmill.llm.words import map_texts_with
from pixelmill.operators.skew import get_num_salt_buckets
from pixelmill.runtime import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for GPT-2-style byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Encode long texts in chunks, since tiktoken crashes on a million consecutive spaces.
# Chunks end after a word where possible, which leaves the tokenization unchanged.
_TEXT_CHUNK_PATTERN = re.compile(r"(?s).{1,65536}(?:\Z|(?<=\S)(?= ))|.{1,65536}")
ROWS_PER_HASH_RANGE = 2**20


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer, serialized with the job so executors need no vocabulary file."""

    rank_file: bytes
    split_pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a tiktoken rank file, defaulting to `DEFAULT_VOCABULARY` in $TOKENIZER_DIR."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    def encoding(self) -> tiktoken.Encoding:
        """Build the tiktoken encoding. Special-token strings are treated as ordinary text."""
        lines = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "packing",
            pat_str=self.split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def token_counts(self) -> Column:
        """Return the number of tokens in the `text` column."""
        return self._per_text(lambda parts: sum(map(len, parts)), "bigint", pa.int64())

    def tokens(self) -> Column:
        """Return the token ids of the `text` column."""
        return self._per_text(
            lambda parts: list(chain(*parts)), "array<int>", pa.list_(pa.int32())
        )

    def _per_text(
        self,
        combine: Callable[[Iterator[list]], object],
        spark_type: str,
        arrow_type: pa.DataType,
    ) -> Column:
        def make_encoder() -> Callable[[pa.Array], pa.Array]:
            encode = self.encoding().encode_ordinary
            return lambda texts: pa.array(
                [
                    combine(map(encode, _TEXT_CHUNK_PATTERN.findall(text)))
                    for text in texts.to_pylist()
                ],
                arrow_type,
            )

        return map_texts_with(make_encoder, spark_type)


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to `n_buckets` bucket boundaries that minimise padding for a length histogram.

    Uses dynamic programming: `cost[b, j]` is the minimum padded size of the j shortest lengths in
    b buckets. The last bucket starts after some i < j and pads to length j. Ties are broken by
    the earliest start.
    """
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    cum_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.float64
    )
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.inf)
    cost[0, 0] = 0
    start = np.zeros(cost.shape, np.int64)
    for j, length in enumerate(lengths, 1):
        split_costs = cost[:-1, :j] + length * (cum_counts[j] - cum_counts[:j])
        start[1:, j], cost[1:, j] = split_costs.argmin(axis=1), split_costs.min(axis=1)
    boundaries, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = start[bucket, end]
    return boundaries[::-1]


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 32_768,
) -> DataFrame:
    """Assign every document's tokens to batches, returning one row per sequence.

    Each document is split into sequences of `max_length` tokens plus a shorter remainder, with
    columns doc_id, text_hash, piece_no, first_token and n_tokens. Each sequence is assigned a
    batch_id and slot in the smallest bucket whose padded_length fits it. A batch has
    `token_budget // padded_length` slots, and only a bucket's last batch can be partial. Batches
    are numbered from 0 and filled in hash order, which is independent of partitioning.

    A null or empty text yields one empty sequence, so every row appears. Null and duplicate ids
    are kept, and each duplicate gets its own slot. Other columns are ignored.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    doc_sizes = materialize(
        docs.select("doc_id", text_hash, tokenizer.token_counts().alias("size"))
    )
    sequences = _split_into_sequences(doc_sizes, max_length)

    # Safe to collect: the histogram has at most `max_length` rows regardless of corpus size.
    length = greatest("n_tokens", lit(1))
    histogram = dict(sequences.groupBy(length).count().collect())
    boundaries = optimal_boundaries(histogram, n_buckets) or [max_length]
    sizes = np.bincount(
        np.searchsorted(boundaries, list(histogram)), list(histogram.values()), 1
    )
    capacities = [token_budget // boundary for boundary in boundaries]
    batch_offsets = np.cumsum(
        [0, *np.ceil(sizes / capacities)], dtype=np.int64
    ).tolist()

    bucket = size(F.filter(lit(boundaries), lambda boundary: boundary < length))
    n_hash_ranges = max(
        get_num_salt_buckets(docs.sparkSession),
        math.ceil(sizes.max() / ROWS_PER_HASH_RANGE),
    )
    ranked = _with_bucket_rank(sequences.withColumn("bucket", bucket), n_hash_ranges)
    bucket, rank = col("bucket"), col("rank")
    capacity = lit(capacities)[bucket]
    return ranked.select(
        *sequences.columns,
        "bucket",
        lit(boundaries)[bucket].alias("padded_length"),
        (lit(batch_offsets)[bucket] + call_function("div", rank, capacity)).alias(
            "batch_id"
        ),
        (rank % capacity).cast("int").alias("slot"),
    )


def _split_into_sequences(doc_sizes: DataFrame, max_length: int) -> DataFrame:
    last_idx = greatest(ceil(col("size") / max_length) - 1, lit(0)).cast("int")
    sequences = doc_sizes.withColumn("piece_no", explode(sequence(lit(0), last_idx)))
    first_token = col("piece_no").cast("bigint") * max_length
    n_tokens = least(col("size") - first_token, lit(max_length)).cast("int")
    return sequences.withColumns(
        {"first_token": first_token, "n_tokens": n_tokens}
    ).drop("size")


def _with_bucket_rank(sequences: DataFrame, n_hash_ranges: int) -> DataFrame:
    """Add a 0-based rank in hash order within each bucket, sorting each hash range separately."""
    sort_key = xxhash64("doc_id", "text_hash", "piece_no")
    salted = sequences.withColumn(
        "lane", shiftright(sort_key, 64 - n_hash_ranges.bit_length())
    )
    sizes = salted.groupBy("bucket", "lane").count()
    running_total = F.sum("count").over(Window.partitionBy("bucket").orderBy("lane"))
    offsets = sizes.select(
        "bucket", "lane", (running_total - col("count")).alias("start")
    )
    window = Window.partitionBy("bucket", "lane").orderBy(
        sort_key, "doc_id", "piece_no"
    )
    rank = col("start") + row_number().over(window) - 1
    return salted.join(offsets, ["bucket", "lane"]).withColumn("rank", rank)


def materialize_batches(
    plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer, pad_token: int
) -> DataFrame:
    """Build training batches from a plan: batch_id, plus doc_ids, lengths and tokens in slot order.

    `docs` and `tokenizer` must match those used for the plan. Each token list is padded to its
    bucket's padded_length.
    """
    join_key = struct("doc_id", "text_hash").alias("version")
    texts = docs.select("doc_id", xxhash64(text_or_empty()).alias("text_hash"), "text")
    texts = texts.select(join_key, "text").dropDuplicates(["version"])
    tokenized = texts.select("version", tokenizer.tokens().alias("tokens"))
    padded = concat(
        F.slice("tokens", (col("first_token") + 1).cast("int"), col("n_tokens")),
        array_repeat(lit(pad_token), col("padded_length") - col("n_tokens")),
    )
    slot = struct("slot", "doc_id", "n_tokens", padded.alias("tokens"))
    slots = plan.select("*", join_key).join(tokenized, "version")
    batches = slots.groupBy("batch_id").agg(
        sort_array(collect_list(slot)).alias("slots")
    )
    return batches.select(
        "batch_id",
        col("slots.doc_id").alias("doc_ids"),
        col("slots.n_tokens").alias("lengths"),
        col("slots.tokens").alias("tokens"),
    )
