"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25 weights. Each document passage is a query, and block-max WAND
retrieves all items that score above a threshold. An excerpt can have a very low BM25 score, so a
second index of short phrases retrieves every item that shares enough phrases with a document to be
a leak. A candidate item is reported as leaked only if it has sufficient verbatim overlap.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    concat,
    count,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from pixelmill.functions.arrays import int_div
from pixelmill.llm.block_max_wand import BlockMaxIndex
from pixelmill.llm.corpus import text_or_empty
from pixelmill.llm.words import (
    Words,
    expand_runs,
    map_texts,
    ngram_hashes,
    lengths_to_offsets,
)
from pixelmill.operators.ranking import with_running_total
from pixelmill.operators.skew import with_group_aggregates
from pixelmill.runtime import materialize

BM25_K1 = 1.2
BM25_B = 0.75

_MEASURES = ("score", "question_overlap", "answer_overlap")
_LEAKS_TYPE = "array<struct<item_id: bigint, {}>>".format(
    ", ".join(f"{m}: double" for m in _MEASURES)
)
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64()} | dict.fromkeys(_MEASURES, pa.float64()))
)


@dataclass(frozen=True)
class LeakSettings:
    """Settings for candidate retrieval and leak verification.

    Passages are sliding windows of `2 * stride` words that start every `stride` words. Items are
    indexed in chunks of at most `stride` words, so a copied chunk always fits in some passage.
    `min_score` is a fraction of a chunk's BM25 score against its own text. Passages that reach it
    are verified together. It causes no false negatives, because the remaining passages are
    retrieved individually by shared phrases.

    The overlap of a question or answer is the fraction of its words covered by n-grams of `ngram`
    words found near the matching passages. Only parts that reach `min_overlap` count, and they need
    `min_words` matched words in total, because shorter matches occur by chance. A verbatim match of
    `run_words` consecutive words is sufficient on its own, which detects excerpts of an item.

    The index is serialized with the tasks in shards of at most `shard_words` words plus one item.
    Each additional shard requires another pass over the documents.
    """

    stride: int = 32
    min_score: float = 0.4
    ngram: int = 4
    min_overlap: float = 0.7
    min_words: int = 8
    run_words: int = 13
    shard_words: int = 1_000_000

    @property
    def phrase_words(self) -> int:
        """Phrase length guaranteed in every leak, as one part matches at least half `min_words`."""
        return max(1, min(self.ngram, self.run_words, math.ceil(self.min_words / 2)))


def build_completion_items(benchmark: DataFrame) -> DataFrame:
    """Split texts into (item_id, question, answer) items, using the last third as the answer."""
    words = regexp_extract_all(text_or_empty(), lit(r"\S+"), 0)
    items = benchmark.select("item_id", words.alias("words"))
    n_answer = int_div(F.size("words"), 3)
    n_question = F.size("words") - n_answer
    return items.select(
        "item_id",
        array_join(F.slice("words", 1, n_question), " ").alias("question"),
        array_join(F.slice("words", n_question + 1, n_answer), " ").alias("answer"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a `leaks` array of (item_id, score, question_overlap, answer_overlap) for leaked items.

    `items` has an integer item_id, a question and an answer. A null question or answer is treated
    as empty and has a null overlap. Items are deduplicated, and those shorter than `min_words`
    words are ignored. The array is empty for null or empty texts, and for all texts if there are no
    items. Documents are not shuffled.
    """
    result = docs.withColumn("leaks", array().cast(_LEAKS_TYPE))
    for shard_idx, finder in enumerate(_build_leak_finders(items, settings)):
        result = materialize(result) if shard_idx else result
        result = result.withColumn(
            "leaks", sort_array(concat("leaks", finder.column()))
        )
    return result


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop documents in which `find_leaks` detects a leak, leaving other rows unchanged."""
    rows = docs.select("text", struct("*").alias("row"))
    return (
        find_leaks(rows, items, settings).filter(F.size("leaks") == 0).select("row.*")
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    return pa.ListArray.from_arrays(
        words.offsets.astype(np.int32), words.hashes().view(np.int64)
    )


def _build_leak_finders(
    items: DataFrame, settings: LeakSettings
) -> Iterator["_LeakFinder"]:
    """Yield one finder per shard of items, with BM25 statistics computed across all shards."""
    items = items.select("item_id", "question", "answer").distinct()
    items = items.select(
        col("item_id").cast("bigint"),
        xxhash64(to_json(struct("*"))).alias("item_key"),
        map_texts(_hash_words, "array<bigint>", "question").alias("question"),
        map_texts(_hash_words, "array<bigint>", "answer").alias("answer"),
    )
    n_words = F.size("question") + F.size("answer")
    items = items.withColumns(
        {"n_words": n_words, "n_pieces": ceil(n_words / settings.stride)}
    )
    items = materialize(items.filter(n_words >= max(1, settings.min_words)))
    total_words, total_chunks = items.agg(F.sum("n_words"), F.sum("n_pieces")).first()
    if not total_words:
        return

    n_shards = math.ceil(total_words / settings.shard_words)
    if n_shards == 1:
        items = items.withColumn("shard", lit(0))
    else:
        items = with_running_total(items, ["item_key"], "n_words", "words_before")
        items = items.withColumn(
            "shard", int_div(col("words_before"), settings.shard_words)
        )
    postings = _bm25_postings(items, total_chunks, total_words / total_chunks)
    postings = materialize(postings) if n_shards > 1 else postings
    for shard in range(n_shards):
        tables = [
            df.filter(col("shard") == shard).toArrow() for df in (items, postings)
        ]
        if len(tables[0]):
            yield _LeakFinder(*tables, settings)


def _bm25_postings(items: DataFrame, n_chunks: int, mean_length: float) -> DataFrame:
    """Build postings whose `impact` is a term's fraction of its item chunk's BM25 self-score."""
    words = items.select(
        "*", posexplode(concat("question", "answer")).alias("place", "term")
    )
    chunk_idx = int_div(col("place") * col("n_pieces"), col("n_words")).alias(
        "piece_no"
    )
    counts = words.groupBy("shard", "item_key", chunk_idx, "term").agg(
        count("*").alias("tf")
    )
    counts = with_group_aggregates(counts, ["term"], ["item_key"], df=(F.sum, lit(1)))

    chunk_window = Window.partitionBy("item_key", "piece_no")
    tf = col("tf")
    doc_freq = col("df")
    idf = log(1 + (n_chunks - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.sum(tf).over(chunk_window) / mean_length
    )
    weights = counts.withColumn("weight", idf * tf * (BM25_K1 + 1) / (tf + length_norm))
    impact = col("weight") / F.sum("weight").over(chunk_window)
    return weights.select(
        "shard", "item_key", "piece_no", "term", impact.alias("impact")
    )


def _build_phrase_index(items: pa.Table, settings: LeakSettings) -> BlockMaxIndex:
    """Index each item's phrases, weighted so that any text leaking the item scores at least 1.

    A phrase has weight 1/n, where n is the minimum number of phrases that can form a leak: either
    those in a verbatim run, or non-overlapping ones that cover enough of the question or answer.
    """
    size = settings.phrase_words
    n_words = items["n_words"].to_numpy()
    item_offsets = lengths_to_offsets(n_words)[:-1]
    words = np.empty(n_words.sum(), np.uint64)
    min_phrases = np.repeat(
        np.minimum(n_words, settings.run_words) - size + 1.0, n_words
    )
    start = item_offsets
    for name in ("question", "answer"):
        length = pc.list_value_length(items[name]).to_numpy()
        _, positions = expand_runs(start, length)
        words[positions] = pc.list_flatten(items[name]).to_numpy().view(np.uint64)
        n_required = np.maximum(
            settings.min_overlap * length, settings.min_words - (n_words - length)
        )
        item_idx, positions = expand_runs(start, np.maximum(length - size + 1, 0))
        min_phrases[positions] = np.clip(
            np.ceil(n_required / size)[item_idx], 1, min_phrases[positions]
        )
        start = start + length

    item_idx, positions = expand_runs(item_offsets, n_words - size + 1)
    phrases, phrase_idx = np.unique(
        ngram_hashes(words, size)[positions], return_inverse=True
    )
    pairs, posting_idx = np.unique((phrase_idx << 32) | item_idx, return_inverse=True)
    impact = np.minimum(np.bincount(posting_idx, 1 / min_phrases[positions]), 1)
    return BlockMaxIndex(phrases[pairs >> 32], pairs & 0xFFFFFFFF, impact)


class _LeakFinder:
    """Detects leaks for one shard of items using its BM25 and phrase indexes."""

    def __init__(self, items: pa.Table, postings: pa.Table, settings: LeakSettings):
        self._settings = settings
        self._items = items.sort_by("item_key").combine_chunks()
        item_key, chunk_idx, term, impact = (
            postings[name].to_numpy()
            for name in ("item_key", "piece_no", "term", "impact")
        )
        item_idx = np.searchsorted(self._items["item_key"].to_numpy(), item_key)
        chunk_keys, entry = np.unique((item_idx << 32) | chunk_idx, return_inverse=True)
        self._item_of_entry = chunk_keys >> 32
        self._index = BlockMaxIndex(term.view(np.uint64), entry, impact)
        self._phrases = _build_phrase_index(self._items, settings)

    def column(self) -> Column:
        """Return a column expression that finds leaks of this shard's items in `text`."""
        return map_texts(self._find, _LEAKS_TYPE)

    def _find(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        vocab_hashes = words.vocabulary_hashes()
        hashes = vocab_hashes.take(words.codes)
        candidates = self._retrieve(words, vocab_hashes)
        leaks = [[] for _ in range(len(texts))]
        for text_idx, item_idx in candidates.keys() | self._retrieve_by_phrases(
            words, hashes
        ):
            text = hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            hits = candidates.get((text_idx, item_idx))
            leak = self._verify(text, item_idx, *zip(*hits)) if hits else None
            if leak := leak or self._verify_each_passage(text, item_idx):
                leaks[text_idx].append(leak)
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _retrieve_by_phrases(
        self, words: Words, hashes: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (text, item) index pairs that share enough phrases to be leak candidates."""
        size = self._settings.phrase_words
        term_idx = self._phrases.term_numbers(ngram_hashes(hashes, size))
        positions = np.flatnonzero(term_idx >= 0)
        text_idx = np.searchsorted(words.offsets, positions, "right") - 1
        in_bounds = positions + size <= words.offsets[text_idx + 1]
        text_idx, item_idx, _ = self._phrases.search(
            text_idx[in_bounds], term_idx[positions[in_bounds]], 1
        )
        return set(zip(text_idx, item_idx))

    def _retrieve(
        self, words: Words, vocab_hashes: np.ndarray
    ) -> dict[tuple[int, int], list]:
        """Map (text, item) index pairs to the start offset and score of each matching passage."""
        stride = self._settings.stride
        n_passages = np.maximum((np.diff(words.offsets) - 1) // stride, 1)
        passage_offsets = lengths_to_offsets(n_passages)
        term_idx = self._index.term_numbers(vocab_hashes).take(words.codes)
        positions = np.flatnonzero(term_idx >= 0)
        text_idx = words.text_numbers()[positions]
        step = (positions - words.offsets[text_idx]) // stride
        passages = np.stack(
            [np.maximum(step - 1, 0), np.minimum(step, n_passages[text_idx] - 1)]
        )
        passage, entry, score = self._index.search(
            (passages + passage_offsets[text_idx]).ravel(),
            np.tile(term_idx[positions], 2),
            self._settings.min_score,
        )

        text_idx = np.searchsorted(passage_offsets, passage, "right") - 1
        starts = (passage - passage_offsets[text_idx]) * stride
        candidates = {}
        for pair, hit in zip(
            zip(text_idx, self._item_of_entry[entry]), zip(starts, score)
        ):
            candidates.setdefault(pair, []).append(hit)
        return candidates

    def _parts(self, item_idx: int) -> dict[str, np.ndarray]:
        return {
            name: self._items[name][item_idx].values.to_numpy().view(np.uint64)
            for name in ("question", "answer")
        }

    def _verify_each_passage(self, text: np.ndarray, item_idx: int) -> dict | None:
        """Verify passages individually, regardless of score, and return the first leak or None.

        Passages are ranked by the number of item phrases in their context window, with ties broken
        by the number in the passage itself.
        """
        stride = self._settings.stride
        size = self._settings.phrase_words
        item_words = np.concatenate(list(self._parts(item_idx).values()))
        matches = np.flatnonzero(
            np.isin(ngram_hashes(text, size), ngram_hashes(item_words, size))
        )
        starts = np.arange(max((len(text) - 1) // stride, 1)) * stride
        passage_hits, context_hits = (
            np.searchsorted(matches, starts + 2 * stride + margin - size, "right")
            - np.searchsorted(matches, starts - margin)
            for margin in (0, len(item_words))
        )
        chunks = np.arange(
            *np.searchsorted(self._item_of_entry, [item_idx, item_idx + 1])
        )
        for start in starts[
            np.lexsort((-passage_hits, -context_hits))[: np.count_nonzero(context_hits)]
        ]:
            term_idx = self._index.term_numbers(text[start : start + 2 * stride])
            scores = self._index.scores(term_idx[term_idx >= 0], chunks)
            if leak := self._verify(text, item_idx, (start,), tuple(scores)):
                return leak
        return None

    def _verify(
        self, text: np.ndarray, item_idx: int, starts: tuple, scores: tuple
    ) -> dict | None:
        """Return a leak if the passages' context has enough overlap with the item, else None."""
        settings = self._settings
        margin = self._items["n_words"][item_idx].as_py()
        context = text[
            max(0, min(starts) - margin) : max(starts) + 2 * settings.stride + margin
        ]
        leak = {
            "item_id": self._items["item_id"][item_idx].as_py(),
            "score": min(max(scores), 1.0),
        }
        parts = self._parts(item_idx)
        total_matched = 0
        for name, part in parts.items():
            if len(part):
                n_matched = _count_overlapping_words(part, context, settings.ngram)
                leak[f"{name}_overlap"] = n_matched / len(part)
                total_matched += (
                    n_matched if n_matched >= settings.min_overlap * len(part) else 0
                )
        if total_matched >= settings.min_words:
            return leak
        item_words = np.concatenate(list(parts.values()))
        return (
            leak
            if _count_overlapping_words(item_words, context, settings.run_words)
            else None
        )


def _count_overlapping_words(part: np.ndarray, text: np.ndarray, ngram: int) -> int:
    """Count the words of `part` covered by n-grams that also occur in `text`.

    A part shorter than `ngram` is treated as a single n-gram.
    """
    size = min(ngram, len(part))
    is_match = np.isin(ngram_hashes(part, size), ngram_hashes(text, size))
    return int(np.count_nonzero(np.convolve(is_match, np.ones(size))))
