"""Helpers for grouping within a task, using runs of equal keys in sorted NumPy arrays and Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the array length."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.concatenate(([True], key_changed, [True])))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def slice_by_total_length(lengths: np.ndarray, target_length: int) -> Iterator[slice]:
    """Yield consecutive slices of ``lengths`` that each sum to about ``target_length``, skipping any that sum to 0."""
    if len(lengths):
        bounds = run_bounds(np.cumsum(lengths) // target_length)
        yield from (
            slice(start, end)
            for start, end in pairwise(bounds)
            if lengths[start:end].any()
        )


def unpack_keys(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack keys of the form ``high << bits | low`` into ``(high, low)``."""
    return keys >> bits, keys & ((1 << bits) - 1)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys and return them with their original indices.

    Packing the indices into the low bits and sorting is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    return unpack_keys(np.sort(keys << index_bits | np.arange(len(keys))), index_bits)


def sum_by_key(
    keys: np.ndarray, value_arrays: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys and the per-key sums of each value array."""
    keys, order = sort_with_indices(keys)
    starts = run_bounds(keys)[:-1]
    return keys[starts], [
        np.add.reduceat(values[order], starts) for values in value_arrays
    ]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches into non-empty chunks of about ``target_rows`` rows."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= target_rows:
            chunk = pa.concat_batches(buffer)
            buffer = []
            n_buffered_rows = 0
            yield chunk
    if n_buffered_rows:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str], target_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input into ``(chunk, group_bounds)`` pairs of about ``target_rows`` rows, never splitting a group."""

    def concat_with_bounds(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        chunk = pa.concat_batches(parts)
        return chunk, run_bounds(*(chunk[name].to_numpy() for name in key_cols))

    buffer, n_new_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_new_rows += len(batch)
        if n_new_rows >= target_rows:
            chunk, bounds = concat_with_bounds(buffer)
            last_group_start = bounds[-2]
            if last_group_start:
                yield chunk[:last_group_start], bounds[:-1]
            buffer, n_new_rows = [chunk[last_group_start:]], 0
    if any(map(len, buffer)):
        yield concat_with_bounds(buffer)
