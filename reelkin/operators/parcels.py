"""Serialize stripes into compressed shuffle blocks, at a few bytes per pair.

A block holds stripes from a single ``bucket``. Partner ids are delta-encoded, and all values are split into
byte planes, most of which are zero, before compression. The encoding is lossless.
Plain numeric rows use the same format, in blocks with no stripes where ``n_pairs`` is the row count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from reelkin.functions.runs import run_bounds

PARCELS = "bucket bigint, n_stripes bigint, n_pairs bigint, packed binary"
HEADS = ("item_a", "size_a", "part")
KINDS = {"bigint": np.int64, "double": np.float64}
PAIRS_PER_LOAD = 1 << 20

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ShuffleBlock(NamedTuple):
    """A compressed block, stored as one row with the ``PARCELS`` schema."""

    bucket: int
    n_stripes: int
    n_pairs: int
    packed: pa.Buffer


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[ShuffleBlock]:
    """Yield each block without copying its payload, since one batch may hold a task's entire input."""
    for batch in batches:
        metadata = (
            batch[name].to_numpy().tolist() for name in ShuffleBlock._fields[:-1]
        )
        yield from map(
            ShuffleBlock,
            *metadata,
            (payload.as_buffer() for payload in batch["packed"]),
        )


def pack_stripes(
    stripes: pa.RecordBatch, buckets: np.ndarray, array_cols: Sequence[str]
) -> pa.RecordBatch:
    """Pack each run of stripes with the same bucket into one block. ``array_cols`` must start with ``item_b``."""
    lengths = stripes["item_b"].value_lengths().to_numpy().astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    partner_ids, *value_cols = (
        stripes[name].flatten().to_numpy() for name in array_cols
    )
    deltas = np.diff(partner_ids, prepend=0)
    deltas[offsets[:-1]] = partner_ids[offsets[:-1]] - stripes["item_a"].to_numpy()
    headers = _to_byte_planes([*(stripes[name].to_numpy() for name in HEADS), lengths])
    pairs = _to_byte_planes([deltas, *value_cols])
    bounds = run_bounds(buckets)
    codec = pa.Codec("zstd")
    payloads = [
        codec.compress(
            headers[:, start:end].tobytes()
            + pairs[:, offsets[start] : offsets[end]].tobytes(),
            asbytes=True,
        )
        for start, end in pairwise(bounds)
    ]
    counts = {"n_stripes": np.diff(bounds), "n_pairs": np.diff(offsets[bounds])}
    return pa.record_batch(
        {
            "bucket": buckets[bounds[:-1]],
            **counts,
            "packed": pa.array(payloads, pa.binary()),
        }
    )


def unpack_stripes(
    blocks: Iterable[ShuffleBlock], array_types: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Decode blocks into stripe batches of bounded size. ``array_types`` maps array columns to SQL element types."""
    buffered, n_pairs = [], 0
    for block in blocks:
        if n_pairs >= PAIRS_PER_LOAD:
            yield _stripes(buffered, array_types)
            buffered, n_pairs = [], 0
        buffered.append(block)
        n_pairs += block.n_pairs
    if buffered:
        yield _stripes(buffered, array_types)


def pack_rows(rows: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack rows into one block per bucket. All columns must be 64-bit numeric, and the first must be an id."""
    order = np.lexsort((rows.column(0).to_numpy(), buckets))
    ids, *value_cols = (column.to_numpy()[order] for column in rows.columns)
    bounds = run_bounds(buckets[order])
    deltas = np.diff(ids, prepend=0)
    starts = bounds[:-1]
    deltas[starts] = ids[starts]
    planes = _to_byte_planes([deltas, *value_cols])
    codec = pa.Codec("zstd")
    payloads = [
        codec.compress(planes[:, start:end].tobytes(), asbytes=True)
        for start, end in pairwise(bounds)
    ]
    counts = {"n_stripes": np.zeros_like(starts), "n_pairs": np.diff(bounds)}
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]],
            **counts,
            "packed": pa.array(payloads, pa.binary()),
        }
    )


def unpack_rows(
    blocks: Sequence[ShuffleBlock], schema: Mapping[str, str]
) -> pa.RecordBatch:
    """Decode the blocks produced by :func:`pack_rows`. ``schema`` maps column names to SQL types."""
    _, columns = _decode_blocks(blocks, len(schema))
    _delta_decode_in_place(
        columns[0], np.cumsum([0, *(block.n_pairs for block in blocks[:-1])])
    )
    return pa.record_batch(
        {
            name: values.view(KINDS[sql_type])
            for (name, sql_type), values in zip(schema.items(), columns)
        }
    )


def _decode_blocks(
    blocks: Sequence[ShuffleBlock], n_arrays: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode blocks into stripe header columns and pair columns, decompressing only one block at a time."""
    headers = np.empty(
        (8 * (len(HEADS) + 1), sum(block.n_stripes for block in blocks)), np.uint8
    )
    pairs = np.empty((8 * n_arrays, sum(block.n_pairs for block in blocks)), np.uint8)
    codec = pa.Codec("zstd")
    stripe_offset = 0
    pair_offset = 0
    for _, n_stripes, n_pairs, payload in blocks:
        header_size = len(headers) * n_stripes
        data = np.frombuffer(
            codec.decompress(payload, header_size + len(pairs) * n_pairs), np.uint8
        )
        headers[:, stripe_offset : stripe_offset + n_stripes] = data[
            :header_size
        ].reshape(len(headers), n_stripes)
        pairs[:, pair_offset : pair_offset + n_pairs] = data[header_size:].reshape(
            len(pairs), n_pairs
        )
        stripe_offset = stripe_offset + n_stripes
        pair_offset = pair_offset + n_pairs
    return _from_byte_planes(headers), _from_byte_planes(pairs)


def _delta_decode_in_place(deltas: np.ndarray, starts: np.ndarray) -> None:
    """Decode delta-encoded ids in place. Each run begins with an absolute id at an index in ``starts``."""
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    np.cumsum(deltas, out=deltas)


def _stripes(
    blocks: list[ShuffleBlock], array_types: Mapping[str, str]
) -> pa.RecordBatch:
    (*header_cols, lengths), (partner_ids, *value_cols) = _decode_blocks(
        blocks, len(array_types)
    )
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    partner_ids[offsets[:-1]] += header_cols[0]
    _delta_decode_in_place(partner_ids, offsets[:-1])
    list_cols = {
        name: pa.ListArray.from_arrays(offsets, values.view(KINDS[sql_type]))
        for (name, sql_type), values in zip(
            array_types.items(), (partner_ids, *value_cols)
        )
    }
    return pa.record_batch(dict(zip(HEADS, header_cols)) | list_cols)


def _to_byte_planes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Split each 64-bit column into eight byte planes, where plane ``i`` holds byte ``i`` of every value."""
    planes = np.empty((len(columns), 8, len(columns[0])), np.uint8)
    for col_idx, column in enumerate(columns):
        planes[col_idx] = column.view(np.uint8).reshape(-1, 8).T
    return planes.reshape(8 * len(columns), -1)


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    """Reassemble the output of :func:`_to_byte_planes` into int64 columns."""
    column_bytes = np.zeros((len(planes) // 8, planes.shape[1], 8), np.uint8)
    for plane_idx in np.flatnonzero(planes.max(axis=1, initial=0)):
        column_bytes[plane_idx // 8, :, plane_idx % 8] = planes[plane_idx]
    return column_bytes.view(np.int64)[:, :, 0]
