"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF shingles.

1. Exact duplicates are collapsed to one text, so their count affects neither weights nor cost.
2. Each text is converted to a TF-IDF vector, and its MinHash signature is split into bands. Texts
   that match in a band share a bucket and become candidates.
3. Candidates are verified by weighted Jaccard similarity. Each connected component is a cluster.

Candidate pairs are never materialized. Texts are assigned to *comparison groups* of bounded size,
where a task compares those that share a band and are not yet connected. A small bucket forms one
group. A large bucket is split into chunks, each grouped with the bucket's leader (its most central
member), which connects most of the bucket at linear cost. Texts left outside its largest cluster
are then compared with every chunk, so no edge between candidates is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pixelmill.llm.components import connected_components
from pixelmill.llm.corpus import text_digest, sanitize_text
from pixelmill.llm.shingle_weights import (
    ROW_BYTES,
    WeightedShingles,
    map_weighted_shingles,
)
from pixelmill.llm.weighted_minhash import band_keys, weighted_minhash_signatures
from pixelmill.llm.words import from_binary, lengths_to_offsets, to_binary
from pixelmill.operators.skew import salted_join, with_group_aggregates
from pixelmill.runtime import materialize

# Weights are stored as float32, and rounding must not reject a pair exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6

_SKETCH_SCHEMA = (
    "text_key binary, total double, shared double, "
    "shingles binary, weights binary, bands array<bigint>"
)
_COMPARISON_GROUP_KEYS = ("leader", "first_chunk", "second_chunk")


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity parameters and per-task memory limits for near-duplicate detection.

    With 25 bands of 5 samples, the false negative probability is 5e-5 at similarity 0.8 and 2e-10
    at 0.9. `block_bytes` and `chunk_bytes` never affect the result.

    The rarest shingle weighs at most 1 + `idf_gain` times the most common one. Without this cap, a
    large cluster of near duplicates would drive its own shingle weights toward zero and fragment.
    At 1.25, an unweighted similarity of 0.9 gives at least 0.8 weighted, in any cluster or corpus.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    idf_gain: float = 1.25
    n_bands: int = 25
    band_samples: int = 5
    seed: int = 0
    block_bytes: int = 2**23
    chunk_bytes: int = 2**21

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must lie in (0, 1], not at {self.threshold}"
            )
        if self.idf_gain < 0:
            raise ValueError(f"idf_gain must not be negative: {self.idf_gain}")

    @property
    def overlap_share(self) -> float:
        """Minimum overlap for two texts to match, as a fraction of their combined weight."""
        return self.threshold / (1 + self.threshold) * (1 - ROUNDING_TOLERANCE)


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return doc_id, class_id, class_size and is_duplicate for each input row.

    class_id is the smallest doc_id in the cluster; documents with any other id are duplicates.
    Texts without words, including empty and null texts, are only clustered with exact duplicates.
    A text shorter than a shingle is treated as one shingle. Each row is clustered by its own text,
    even if its id is null or repeated. A cluster with only null ids has a null class_id. Other
    columns are ignored.
    """
    rows, texts = _cluster_documents(docs, settings)
    aggs = {"class_id": (F.min, "doc_id"), "class_size": (F.sum, "n_rows")}
    clusters = with_group_aggregates(texts, ["root"], ["text_key"], **aggs)
    clustered = salted_join(
        rows, clusters.select("text_key", *aggs), ["text_key"], ["doc_id"]
    )
    is_duplicate = ~col("doc_id").eqNullSafe(col("class_id"))
    return clustered.select("doc_id", *aggs, is_duplicate.alias("is_duplicate"))


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each cluster, preserving all columns.

    Null ids sort last, and repeated rows are deduplicated. See `near_duplicate_classes` for how
    clusters are defined.
    """
    _, texts = _cluster_documents(docs, settings)
    sort_key = struct(
        col("doc_id").isNull(), struct("doc_id", "text_key").alias("copy")
    )
    representatives = texts.groupBy("root").agg(F.min(sort_key)["copy"].alias("copy"))
    dedup_key = struct("doc_id", text_digest(sanitize_text()).alias("text_key"))
    rows = docs.select(
        dedup_key.alias("copy"), struct("*").alias("row")
    ).dropDuplicates(["copy"])
    return rows.join(representatives, "copy", "left_semi").select("row.*")


def _cluster_documents(
    docs: DataFrame, settings: NearDuplicateSettings
) -> tuple[DataFrame, DataFrame]:
    """Cluster the documents and return a per-row and a per-text DataFrame.

    The first has each row's doc_id and text_key. The second has each text_key's smallest doc_id,
    n_rows and cluster `root`.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    texts = texts.withColumn("text_key", text_digest(col("text")))
    n_bytes = octet_length("text").cast("bigint") + ROW_BYTES
    rows = materialize(texts.select("doc_id", "text_key", n_bytes.alias("n_bytes")))
    text_stats = rows.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    text_stats = materialize(text_stats)
    # Texts are partitioned by id and key, so deduplicate heavily repeated rows first to avoid skew.
    duplicate_bytes = (F.sum("n_bytes") - F.max("n_bytes")).alias("surplus")
    duplicate_stats = rows.groupBy("doc_id", "text_key").agg(duplicate_bytes)
    if duplicate_stats.filter(col("surplus") > settings.block_bytes).count():
        texts = texts.dropDuplicates(["doc_id", "text_key"])
    sketches = map_weighted_shingles(
        texts,
        text_stats,
        lambda vectors: _compute_sketches(vectors, settings),
        _SKETCH_SCHEMA,
        settings.shingle_words,
        settings.idf_gain,
        settings.block_bytes,
    )
    return rows.drop("n_bytes"), _with_roots(
        text_stats, _find_duplicate_components(materialize(sketches), settings)
    )


def _compute_sketches(
    vectors: WeightedShingles, settings: NearDuplicateSettings
) -> pa.Table:
    """Return the vector and LSH band keys of each text with enough shared weight to match.

    Shingles unique to a text are collapsed into a single feature with their total weight, which
    preserves all similarities.
    """
    n_texts = len(vectors.text_keys)
    total = np.bincount(vectors.text_no, vectors.weight, n_texts)
    shared = np.bincount(
        vectors.text_no, vectors.weight * vectors.in_other_text, n_texts
    )
    eligible = (shared > 0) & (shared >= settings.overlap_share * (total + shared))
    entry_mask = vectors.in_other_text & eligible[vectors.text_no]
    shingles = vectors.shingle[entry_mask]
    weights = vectors.weight[entry_mask].astype(np.float32)
    offsets = lengths_to_offsets(
        np.bincount(vectors.text_no[entry_mask], minlength=n_texts)[eligible]
    )
    text_keys = vectors.text_keys.filter(eligible)
    total = total[eligible]
    shared = shared[eligible]

    starts = offsets[:-1]
    unique_features = from_binary(text_keys, np.uint64)[0][::2]
    signatures = weighted_minhash_signatures(
        np.insert(shingles, starts, unique_features),
        np.insert(weights, starts, np.maximum(total - shared, ROUNDING_TOLERANCE)),
        starts + np.arange(len(starts)),
        settings.n_bands * settings.band_samples,
        settings.seed,
    )
    keys = band_keys(signatures, settings.n_bands).ravel()
    bands = pa.FixedSizeListArray.from_arrays(keys, settings.n_bands)
    return pa.table(
        {
            "text_key": text_keys,
            "total": pa.array(total, pa.float64()),
            "shared": pa.array(shared, pa.float64()),
            "shingles": to_binary(shingles, offsets),
            "weights": to_binary(weights, offsets),
            "bands": bands.cast(pa.list_(pa.int64())),
        }
    )


def _find_duplicate_components(
    sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the connected components of verified candidate pairs, as (node, root) text keys."""
    members = materialize(_bucket_members(sketches, settings))
    roots = connected_components(
        _verify(_build_leader_groups(members), sketches, settings)
    )
    large_buckets = members.filter(col("n_chunks") > 1)
    if large_buckets.isEmpty():
        return roots
    assignments = materialize(
        _build_unmatched_groups(_with_roots(large_buckets, roots), settings)
    )
    if assignments.isEmpty():
        return roots
    return connected_components(roots.union(_verify(assignments, sketches, settings)))


def _with_roots(texts: DataFrame, roots: DataFrame) -> DataFrame:
    joined = texts.join(roots.toDF("text_key", "root"), "text_key", "left")
    return joined.withColumn("root", coalesce("root", "text_key"))


def _n_chunks(n_bytes: Column, settings: NearDuplicateSettings) -> Column:
    """Return a power-of-two chunk count, so similarly sized buckets are split the same way."""
    exponent = ceil(log2(greatest(n_bytes / settings.chunk_bytes, lit(1.0))))
    return F.pow(2, exponent).cast("bigint")


def _bucket_members(sketches: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return the members of each bucket whose weights allow a match, with the bucket's leader.

    The overlap of two texts is bounded by the shared weight of each. A text's excess shared weight
    (`spare`) must therefore cover the other text's portion of the required overlap (`need`).
    """
    required = settings.overlap_share * col("total")
    n_bytes = octet_length("shingles") + octet_length("weights") + 8 * settings.n_bands
    members = sketches.select(
        "text_key",
        required.alias("need"),
        (col("shared") - required).alias("spare"),
        (col("total") / col("shared")).alias("oddness"),
        (n_bytes + ROW_BYTES).alias("n_bytes"),
        explode("bands").alias("bucket"),
    )
    members = with_group_aggregates(
        members,
        ["bucket"],
        ["text_key"],
        having=col("n_members") > 1,
        n_members=(F.sum, lit(1)),
        bucket_bytes=(F.sum, "n_bytes"),
        least_need=(F.min, "need"),
        most_spare=(F.max, "spare"),
        central=(F.min, struct("oddness", xxhash64("text_key").alias("leader"))),
    )
    can_match = (col("spare") >= col("least_need")) & (col("need") <= col("most_spare"))
    n_chunks = _n_chunks(col("bucket_bytes"), settings).alias("n_chunks")
    return members.filter(can_match).select(
        "bucket", "text_key", "n_bytes", "central.leader", n_chunks
    )


def _build_leader_groups(members: DataFrame) -> DataFrame:
    """Group each chunk with its bucket's leader. Buckets with the same leader share groups."""
    text_hash = xxhash64("text_key")
    n_chunks = col("n_chunks")
    all_chunks = sequence(lit(0).cast("bigint"), n_chunks - 1)
    chunks = when(text_hash == col("leader"), all_chunks)
    chunks = chunks.otherwise(array(pmod(text_hash, n_chunks)))
    assignments = members.select(
        "leader", "text_key", explode(chunks).alias("first_chunk")
    ).distinct()
    return assignments.withColumns(
        {"second_chunk": col("first_chunk"), "root": col("text_key")}
    )


def _build_unmatched_groups(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Pair each chunk of texts outside a bucket's largest cluster with all the bucket's chunks."""
    clusters = members.groupBy("bucket", "root").agg(F.sum("n_bytes").alias("n_bytes"))
    buckets = clusters.groupBy("bucket").agg(
        count("*").alias("n_classes"),
        F.max(struct("n_bytes", "root"))["root"].alias("main_root"),
        _n_chunks(F.max("n_bytes"), settings).alias("n_inner"),
        _n_chunks(F.sum("n_bytes") - F.max("n_bytes"), settings).alias("n_outer"),
    )
    members = salted_join(
        members, buckets.filter(col("n_classes") > 1), ["bucket"], ["text_key"]
    )

    text_hash = xxhash64("text_key")
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    in_main_cluster = col("root") == col("main_root")
    inner_chunk = n_outer + pmod(text_hash, n_inner)
    outer_chunk = pmod(text_hash, n_outer)
    chunk = when(in_main_cluster, inner_chunk).otherwise(outer_chunk)
    n_paired_chunks = when(in_main_cluster, n_outer).otherwise(n_outer + n_inner)
    paired_chunks = sequence(lit(0).cast("bigint"), n_paired_chunks - 1)
    assignments = members.withColumn("partner", explode(paired_chunks)).select(
        "leader",
        least(chunk, "partner").alias("first_chunk"),
        greatest(chunk, "partner").alias("second_chunk"),
        "text_key",
        "root",
    )
    return assignments.distinct()


def _verify(
    seats: DataFrame, sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Join sketches to the group assignments in `seats` and return edges between matching roots."""
    candidates = salted_join(seats, sketches, ["text_key"], _COMPARISON_GROUP_KEYS[1:])
    return candidates.groupBy(*_COMPARISON_GROUP_KEYS).applyInArrow(
        lambda table: _link_duplicates(table, settings.overlap_share),
        "node binary, root binary",
    )


def _link_duplicates(table: pa.Table, overlap_share: float) -> pa.Table:
    """Merge matching clusters in one group and link each merged root to its cluster's smallest."""
    table = table.sort_by("root")
    shingles, offsets = from_binary(table["shingles"], np.uint64)
    weights, _ = from_binary(table["weights"], np.float32)
    required = overlap_share * table["total"].to_numpy()
    excess = table["shared"].to_numpy() - required
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    roots = table["root"].combine_chunks().dictionary_encode()
    root_idx = roots.indices.to_numpy()
    cluster_ids = np.arange(len(roots.dictionary))

    def compute_overlap(i: int, j: int) -> float:
        left, right = (slice(offsets[idx], offsets[idx + 1]) for idx in (i, j))
        positions = np.searchsorted(shingles[right][:-1], shingles[left]) + right.start
        min_weights = np.minimum(weights[left], weights[positions])
        return min_weights[shingles[left] == shingles[positions]].sum(dtype=np.float64)

    # Process texts with the highest relative excess weight first, since they match the most others.
    order = np.argsort(-excess / required)
    for pos, i in enumerate(order[:-1]):
        candidates = order[pos + 1 :]
        candidates = candidates[
            cluster_ids[root_idx[candidates]] != cluster_ids[root_idx[i]]
        ]
        candidates = candidates[
            (excess[candidates] >= required[i]) & (required[candidates] <= excess[i])
        ]
        for j in candidates[(bands[candidates] == bands[i]).any(axis=1)]:
            low, high = sorted(cluster_ids[root_idx[[i, j]]])
            if low != high and compute_overlap(i, j) >= required[i] + required[j]:
                cluster_ids[cluster_ids == high] = low
    relabeled = np.flatnonzero(cluster_ids != np.arange(len(cluster_ids)))
    keys = roots.dictionary
    return pa.table(
        {"node": keys.take(relabeled), "root": keys.take(cluster_ids[relabeled])}
    )
