"""Cosine nearest-neighbour search with one-bit quantization (RaBitQ; Gao and Long, SIGMOD 2024).

Each vector is normalised, randomly rotated and encoded as sign bits plus one alignment factor.
Popcounts against a query then give an unbiased estimate of cosine similarity and an error bound.
Exact similarities are computed only for vectors whose upper bound reaches the current top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from pixelmill.functions.arrays import all_finite
from pixelmill.llm.words import bounded_slices, from_binary, mix64, to_binary
from pixelmill.operators.ranking import get_top_n_per_group
from pixelmill.runtime import materialize, get_max_summary_tasks

ROTATION_PASSES = 3
QUERY_BITS = 4
# Maximum number of estimates, or vector elements to rerank, held in memory at once.
MAX_BUFFER_VALUES = 2**18


@dataclass(frozen=True)
class OneBitQuantizer:
    """Quantizes randomly rotated vectors to sign bits and estimates cosine similarity from them.

    Vectors are zero-padded to a power of two, at least `min_bits`. `confidence` is the width of
    the error bound in standard deviations: at 3, about one true neighbour in 1,000 is missed.
    """

    min_bits: int = 256
    confidence: float = 3.0
    seed: int = 0

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise and rotate vectors with repeated random sign flips and Hadamard transforms."""
        n_vectors, dim = vectors.shape
        n_bits = 1 << (max(dim, self.min_bits, 64) - 1).bit_length()
        counters = np.arange(ROTATION_PASSES * n_bits, dtype=np.uint64) + np.uint64(
            self.seed << 40
        )
        signs = np.where(mix64(counters + np.uint64(1)) >> np.uint64(63), 1.0, -1.0)
        rotated = np.zeros((n_bits, n_vectors))
        rotated[:dim] = (vectors / _norms(vectors)[:, None]).T
        for flips in signs.reshape(ROTATION_PASSES, n_bits, 1):
            rotated *= flips / math.sqrt(n_bits)
            for level in range(n_bits.bit_length() - 1):
                pairs = rotated.reshape(-1, 2, n_vectors << level)
                pairs[:, 0], pairs[:, 1] = (
                    pairs[:, 0] + pairs[:, 1],
                    pairs[:, 0] - pairs[:, 1],
                )
        return np.ascontiguousarray(rotated.T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits and its cosine similarity to its quantized form."""
        rotated = self.rotate(vectors)
        return _pack_bits(rotated > 0), np.abs(rotated).sum(axis=1) / math.sqrt(
            rotated.shape[1]
        )

    def estimate(
        self, queries: np.ndarray, codes: np.ndarray, alignment: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated cosine similarities and error bounds for all query-code pairs.

        Queries are quantized to `QUERY_BITS` bit planes, so dot products reduce to popcounts.
        """
        rotated = self.rotate(queries)
        n_bits = rotated.shape[1]
        low = rotated.min(axis=1, keepdims=True)
        step = np.maximum(np.ptp(rotated, axis=1, keepdims=True), 1e-12) / (
            2**QUERY_BITS - 1
        )
        levels = np.rint((rotated - low) / step).astype(np.uint8)
        code_words = np.ascontiguousarray(codes.T)
        level_sums = np.zeros((len(queries), len(codes)), np.int32)
        for bit in reversed(range(QUERY_BITS)):
            level_sums *= 2
            for query_word, code_word in zip(
                _pack_bits(levels & (1 << bit)).T, code_words
            ):
                level_sums += np.bitwise_count(query_word[:, None] & code_word)
        masked_sums = step * level_sums + low * np.bitwise_count(code_words).sum(axis=0)
        query_sums = step * levels.sum(axis=1, keepdims=True) + low * n_bits
        estimates = (2 * masked_sums - query_sums) / (math.sqrt(n_bits) * alignment)
        variance = np.maximum(1 - alignment**2, 0) / (n_bits - 1) + step**2 / 12
        return estimates, self.confidence * np.sqrt(variance) / alignment


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix.

    Each row is scaled by a power of two, which preserves cosine similarity and avoids overflow or
    underflow when squaring.
    """
    values = np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding")
    is_nonzero = (array_max(embedding) > 0) | (array_min(embedding) < 0)
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & all_finite(embedding) & is_nonzero
    )
    by_id = valid_vectors.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.max(embedding).alias("embedding"))


def build_index(
    vectors: DataFrame, quantizer: OneBitQuantizer = OneBitQuantizer()
) -> DataFrame:
    """Build an index to search or persist, with columns vec_id, embedding, code and alignment.

    Rows are dropped if the id is null or the vector is null, empty, zero or contains a null or
    non-finite value. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims):
                group = batch.filter(dims == dim)
                sizes = np.full(len(group), max(dim, quantizer.min_bits))
                for chunk in bounded_slices(sizes, MAX_BUFFER_VALUES):
                    bits, alignment = quantizer.encode(
                        _to_scaled_matrix(group["embedding"][chunk])
                    )
                    code = to_binary(bits, np.arange(len(bits) + 1))
                    encoded = group[chunk].append_column("code", code)
                    yield encoded.append_column("alignment", pa.array(alignment))

    valid_vectors = _clean_vectors(vectors)
    vector_type = valid_vectors.schema["embedding"].dataType.simpleString()
    schema = f"vec_id bigint, embedding {vector_type}, code binary, alignment double"
    return valid_vectors.mapInArrow(encode, schema)


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    quantizer: OneBitQuantizer = OneBitQuantizer(),
    exclude_self: bool = True,
    block_values: int = 2**22,
) -> DataFrame:
    """Return each query's `k` nearest neighbours: query_id, 1-based rank, vec_id and exact score.

    Queries need vec_id and embedding and are cleaned as in `build_index`; other columns are
    ignored. `quantizer` must match the one used to build the index. Only vectors of the same
    dimension are compared, by cosine similarity. Ties are broken by ascending vec_id, and a query
    with fewer than `k` candidates returns all of them.

    Both sides are partitioned into blocks of about `block_values` elements, and each pair of query
    and index blocks is searched in a task, so neither side is broadcast or has to fit in memory.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    index, queries = materialize(index), materialize(_clean_vectors(queries))
    n_index_blocks, n_query_blocks = (
        math.ceil((df.agg(F.sum(size("embedding"))).first()[0] or 1) / block_values)
        for df in (index, queries)
    )
    n_index_blocks = max(
        n_index_blocks, get_max_summary_tasks(index.sparkSession) // n_query_blocks
    )

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), n_blocks).cast("int")

    def replicate(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def group_by_tile(df: DataFrame, index_block: Column, query_block: Column):
        keys = dict(
            width=size("embedding"), index_block=index_block, query_block=query_block
        )
        keyed = df.select("*", *(column.alias(name) for name, column in keys.items()))
        return keyed.toDF(*keyed.columns).groupBy(*keys)

    def search(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return _search_tile(index_table, query_table, k, quantizer, exclude_self)

    candidates = (
        group_by_tile(index, hash_to_block(n_index_blocks), replicate(n_query_blocks))
        .cogroup(
            group_by_tile(
                queries, replicate(n_index_blocks), hash_to_block(n_query_blocks)
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    top_k = get_top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _search_tile(
    index: pa.Table,
    queries: pa.Table,
    k: int,
    quantizer: OneBitQuantizer,
    exclude_self: bool,
) -> pa.Table:
    """Return the top `k` matches in one index block for each query in one query block."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(index) or not len(queries):
        return schema.empty_table()
    ids = index["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(index["embedding"])
    bits = from_binary(index["code"], np.uint64)[0].reshape(len(ids), -1)
    alignment = index["alignment"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_scaled_matrix(queries["embedding"])
    k = min(k, len(ids))

    results = []
    for chunk in bounded_slices(
        np.full(len(queries), len(ids) + bits[0].nbytes * 8), MAX_BUFFER_VALUES
    ):
        chunk_ids = query_ids[chunk]
        chunk_queries = query_vectors[chunk]
        eligible = (chunk_ids[:, None] != ids) | (not exclude_self)
        estimates, error_bounds = quantizer.estimate(chunk_queries, bits, alignment)
        estimates[~eligible] = -np.inf

        # Use the lowest exact similarity among the estimated top k as the reranking cutoff.
        candidates = np.argpartition(estimates, -k, axis=1)[:, -k:].ravel()
        query_idx = np.repeat(np.arange(len(chunk_queries)), k)
        scores = _cosine_similarities(chunk_queries, query_idx, vectors, candidates)
        cutoff = (
            np.where(eligible[query_idx, candidates], scores, -np.inf)
            .reshape(-1, k)
            .min(axis=1)
        )
        rerank_mask = estimates + error_bounds >= cutoff[:, None]
        rerank_mask[query_idx, candidates] = True

        query_idx, vector_idx = np.nonzero(rerank_mask & eligible)
        scores = _cosine_similarities(chunk_queries, query_idx, vectors, vector_idx)
        order = np.lexsort((ids[vector_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = [chunk_ids[query_idx[top_k]], ids[vector_idx[top_k]], scores[top_k]]
        results.append(pa.table(columns, schema=schema))
    return pa.concat_tables(results).combine_chunks()


def _cosine_similarities(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute each pair's cosine similarity, summing per pair so that equal vectors tie exactly."""
    scores = np.empty(len(query_idx))
    for chunk in bounded_slices(
        np.full(len(scores), vectors.shape[1]), MAX_BUFFER_VALUES
    ):
        left = queries[query_idx[chunk]]
        right = vectors[vector_idx[chunk]]
        scores[chunk] = (left * right).sum(axis=1) / (_norms(left) * _norms(right))
    return scores
