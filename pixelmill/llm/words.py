"""Tokenize batches of texts into words and word n-grams, stored as flat arrays within a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from pixelmill.llm.corpus import sanitize_text

SLICE_BYTES = 2**21

TextFunction = Callable[[pa.Array], pa.Array]

# Matches a character from a script written without spaces, or a non-ASCII separator.
_UNICODE_BREAK_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x00-\x7f]"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and value of every element in the runs [start, start + length)."""
    run_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        run_idx,
        np.arange(len(run_idx)) + (starts - lengths_to_offsets(lengths)[:-1])[run_idx],
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `limit`; an oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose row i holds the bytes of `values[offsets[i]:offsets[i + 1]]`."""
    width = values.itemsize * int(np.prod(values.shape[1:]))
    arrays = (offsets.astype(np.int64) * width, np.ascontiguousarray(values).ravel())
    buffers = [None, *map(pa.py_buffer, arrays)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column without nulls into flat values and row offsets; inverse of `to_binary`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text i has `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenize texts into lowercase runs of letters, marks and digits.

        Each Chinese or Japanese character is treated as a separate word.
        """
        spaced = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_BREAK_PATTERN, r" \1 "
        )
        terminated = pc.binary_join_element_wise(spaced.cast(pa.string()), "", " ")
        data, text_offsets = from_binary(terminated, np.uint8)
        in_word = _IS_WORD_BYTE.take(data)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        words = to_binary(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            words.dictionary.view(pa.string()), words.indices.to_numpy(), offsets
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across tasks."""
        word_bytes = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word occurrence."""
        return self.vocabulary_hashes().take(self.codes)


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` word hashes; shorter inputs give an empty array."""
    count = max(0, len(word_hashes) - size + 1)
    hashes = np.zeros(count, np.uint64)
    for offset in range(size):
        hashes += word_hashes[offset : offset + count]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return mix64(hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's text index and hash. Texts of 1 to `size` words give one shingle."""
    n_words = np.diff(words.offsets)
    # Insert zeros between texts to pad those shorter than a shingle.
    pad_offsets = np.arange(len(words.offsets)) * (size - 1)
    padded = np.zeros(words.offsets[-1] + pad_offsets[-1], np.uint64)
    padded[np.arange(len(words.codes)) + np.repeat(pad_offsets[:-1], n_words)] = (
        words.hashes()
    )
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    text_idx, positions = expand_runs((words.offsets + pad_offsets)[:-1], n_shingles)
    return text_idx, ngram_hashes(padded, size)[positions]


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices small enough to tokenize at once."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + 1, SLICE_BYTES)


def map_texts(
    func: TextFunction, result_type: str, text_column: str = "text"
) -> Column:
    """Apply `func` to a text column slice by slice, returning one value per text."""
    return map_texts_with(lambda: func, result_type, text_column)


def map_texts_with(
    factory: Callable[[], TextFunction], result_type: str, text_column: str = "text"
) -> Column:
    """Like `map_texts`, but call `factory` once per task to build the function."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = factory()
        for texts in batches:
            yield pa.concat_arrays([func(texts[chunk]) for chunk in text_slices(texts)])

    # Mark the UDF nondeterministic so Catalyst doesn't copy it into every filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(
        sanitize_text(text_column)
    )
