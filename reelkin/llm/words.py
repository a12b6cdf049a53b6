"""Words and word shingles of many texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelkin.functions.runs import concat_ranges, slice_by_total_length

SHINGLE_WORDS = 5
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
ROW_BYTES = 64

# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recut batches into chunks with about ``n_bytes`` of ``text``, which bounds a task's working arrays."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        yield from (
            batch[part] for part in slice_by_total_length(lengths + ROW_BYTES, n_bytes)
        )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive lists starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element of some consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the bounds of each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def normalize_texts(texts: pa.Array, digits: bool = True) -> pa.Array:
    """The texts in lower case, with a space for everything but letters, their accents and, if wanted, digits."""
    other_beyond_ascii = r"[^\x00-\x7F\pL\pM\pN]" if digits else r"[^\x00-\x7F\pL\pM]"
    data, bounds = to_utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), other_beyond_ascii, " ")
    )
    kept = (data >= 0x80) | (data - ord("a") < 26) | (digits & (data - ord("0") < 10))
    return from_utf8_bytes(np.where(kept, data, np.uint8(ord(" "))), bounds)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space of all texts end to end, and the bounds of each text."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(filled).dictionary_encode(),
        lengths_to_bounds(filled)[lists.offsets.to_numpy()],
    )


def hash_shingles(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every ``width`` words in a row, in text order, and the bounds of each text.

    A text with fewer words has one shingle of them all, and a text without words has none.
    """
    words, bounds = split_words(texts)
    spellings = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    n_words = np.diff(bounds)
    starts = lengths_to_bounds(n_words + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
    padded[concat_ranges(starts[:-1], n_words)] = hashes[words.indices.to_numpy()]

    combined = np.zeros(starts[-1], np.uint64)
    for place in range(width):
        combined += padded[place : place + len(combined)]
        combined *= GOLDEN_RATIO_64
        combined ^= combined >> np.uint64(32)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return combined[concat_ranges(starts[:-1], n_shingles)], lengths_to_bounds(
        n_shingles
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The :func:`distinct` :func:`shingles` of each text."""
    hashes, bounds = hash_shingles(texts, width)
    return [distinct(hashes[start:end]) for start, end in pairwise(bounds)]
