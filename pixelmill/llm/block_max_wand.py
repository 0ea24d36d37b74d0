"""Inverted index with batched block-max WAND search (Ding and Suel, SIGIR 2011).

Blocks are fixed ranges of entry IDs shared by all terms (Dimopoulos et al., SIGIR 2013). The block
maxima of a query's terms prune most blocks without reading any postings, and WAND pivoting runs on
the rest. Each step is vectorized across all queries in a batch.
"""

from collections.abc import Iterator

import numpy as np

from pixelmill.llm.words import bounded_slices, expand_runs

# Limit on the number of block maxima held in memory at once.
MAX_BUFFER_VALUES = 2**16
SCORE_TOLERANCE = 1e-9

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


class BlockMaxIndex:
    """Index of (term, entry, impact) postings. An entry's score sums its query term impacts."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 8,
    ):
        self.terms, term_ids = np.unique(terms, return_inverse=True)
        order = np.lexsort((entries, term_ids))
        term_ids = term_ids[order]
        self._entry = entries[order]
        self._impact = impacts[order]
        self._n_blocks = int(entries.max()) // block_size + 1
        self._keys_per_term = self._n_blocks * block_size
        self._posting_key = term_ids * self._keys_per_term + self._entry

        # A run is one term's postings within one block.
        self._run_start = np.flatnonzero(
            _run_start_mask(self._posting_key // block_size)
        )
        self._run_end = np.append(self._run_start[1:], len(order))
        self._run_block = self._entry[self._run_start] // block_size
        self._run_max = np.maximum.reduceat(self._impact, self._run_start)
        self._n_runs = np.bincount(term_ids[self._run_start])
        self._first_run = np.cumsum(self._n_runs) - self._n_runs

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's ID (its position in the vocabulary), or -1 if it is not indexed."""
        indices = np.searchsorted(self.terms[:-1], terms)
        return np.where(self.terms[indices] == terms, indices, -1)

    def scores(self, term_ids: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Score the given entries against a single query, without applying a threshold."""
        keys = np.unique(term_ids)[:, None] * self._keys_per_term + entries
        indices = np.searchsorted(self._posting_key[:-1], keys)
        return np.where(
            self._posting_key[indices] == keys, self._impact[indices], 0
        ).sum(axis=0)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Hits:
        """Return the query, entry and score of every pair that scores at least `threshold`.

        Queries are given as (query ID, term ID) pairs in any order; duplicate pairs count once.
        `threshold` must be positive.
        """
        pairs = np.sort((query_ids << 32) | term_ids)
        pairs = pairs[_run_start_mask(pairs)]
        term_ids = pairs & 0xFFFFFFFF
        is_first = _run_start_mask(pairs >> 32)
        queries = pairs[is_first] >> 32
        dense_ids = np.cumsum(is_first) - 1
        offsets = np.append(np.flatnonzero(is_first), len(pairs))
        costs = (
            np.bincount(dense_ids, self._n_runs[term_ids]).astype(np.int64)
            + self._n_blocks
        )

        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for chunk in bounded_slices(costs, MAX_BUFFER_VALUES):
            span = slice(offsets[chunk.start], offsets[chunk.stop])
            candidates = self._live_runs(
                dense_ids[span] - chunk.start,
                term_ids[span],
                threshold - SCORE_TOLERANCE,
            )
            for query_block, entry, score in self._wand(
                *candidates, threshold - SCORE_TOLERANCE
            ):
                hits.append(
                    (queries[chunk][query_block // self._n_blocks], entry, score)
                )
        return tuple(map(np.concatenate, zip(*hits)))

    def _live_runs(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, block) keys whose upper bound meets the threshold, and their runs."""
        pair_idx, run = expand_runs(self._first_run[term_ids], self._n_runs[term_ids])
        query_block = (query_ids * self._n_blocks).take(
            pair_idx
        ) + self._run_block.take(run)
        is_candidate = (
            np.bincount(query_block, self._run_max.take(run)) >= threshold
        ).take(query_block)
        return query_block[is_candidate], run[is_candidate]

    def _wand(
        self, query_block: np.ndarray, run: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Advance one cursor per run, scoring only pivots, until no pivots remain.

        With the cursors of a (query, block) pair sorted by entry, the pivot is the first entry at
        which the cumulative sum of their maxima meets the threshold. No earlier entry can meet it,
        so the cursors skip to the pivot.
        """
        cursor = self._run_start[run]
        while len(cursor):
            order = np.argsort((query_block << 32) | self._entry[cursor])
            query_block = query_block[order]
            run = run[order]
            cursor = cursor[order]
            is_first = _run_start_mask(query_block)
            starts = np.flatnonzero(is_first)
            group = np.cumsum(is_first) - 1
            entry = self._entry[cursor]
            block_max = self._run_max[run]
            upper_bound = np.cumsum(block_max)
            upper_bound -= (upper_bound - block_max)[starts][group]
            no_pivot = np.iinfo(np.int32).max
            pivots = np.minimum.reduceat(
                np.where(upper_bound >= threshold, entry, no_pivot), starts
            )

            pivot = pivots[group]
            lagging = np.flatnonzero((entry < pivot) & (pivot != no_pivot))
            target_key = self._posting_key[cursor[lagging]] + (pivot - entry)[lagging]
            cursor[lagging] = np.searchsorted(self._posting_key, target_key)
            entry = self._entry.take(cursor, mode="clip")
            at_pivot = (cursor < self._run_end[run]) & (entry == pivot)
            scores = np.bincount(
                group[at_pivot], self._impact[cursor[at_pivot]], len(starts)
            )
            is_hit = scores >= threshold
            yield query_block[starts][is_hit], pivots[is_hit], scores[is_hit]

            cursor += at_pivot
            is_active = (cursor < self._run_end[run]) & (pivot != no_pivot)
            query_block = query_block[is_active]
            run = run[is_active]
            cursor = cursor[is_active]
