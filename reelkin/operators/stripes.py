"""The map and reduce steps of :func:`reelkin.operators.cooccurrence.sum_pair_products`, on Arrow batches.

A stripe is one row that holds a subset of an item's co-occurring items, and their partial sums, as arrays.
Suppose one task has the baskets {1, 2} and {1, 2, 3}, and another has {1, 3}. For item 1::

    StripeMultiplier, first task        item_b [1, 2, 3], count [2, 2, 1]
    StripeMultiplier, second task       item_b [1, 3], count [1, 1]
    StripeReducer, after the shuffle    the rows (1, 1, 3), (1, 2, 2) and (1, 3, 2)

Within a task, items are dictionary-encoded so that two codes pack into one sortable integer. For the shuffle,
stripes are serialized into blocks by :mod:`reelkin.operators.parcels`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from reelkin.functions.runs import (
    concat_ranges,
    coalesce_batches,
    run_bounds,
    slice_by_total_length,
    sort_with_indices,
    sum_by_key,
    unpack_keys,
    rebatch_by_group,
)
from reelkin.operators.parcels import (
    iter_blocks,
    pack_stripes,
    pack_rows,
    unpack_stripes,
    unpack_rows,
)

# These two limits bound a task's memory usage, regardless of partition size.
ENTRIES_PER_CHUNK = 1 << 18
PRODUCTS_PER_STEP = 1 << 18
# An item's co-occurrences are split into one part per this many baskets containing the item.
BASKETS_PER_PART = 8192
HASH_BITS = 31

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _ItemDictionary(NamedTuple):
    """Distinct items sorted by ascending id. An item's code is its index, which fits in ``bits`` bits."""

    ids: np.ndarray
    sizes: np.ndarray
    bits: int


class _Cells(NamedTuple):
    """One entry per tile and item, sorted by both, with each sum's left (``leads``) and right (``trails``) weights."""

    tile: np.ndarray
    code: np.ndarray
    leads: list[np.ndarray]
    trails: list[np.ndarray]


@dataclass(frozen=True)
class BasketGrouper:
    """Hash-partitions entries by basket into shuffle blocks. The ``key`` columns must come first in ``columns``."""

    key: Sequence[str]
    columns: Mapping[str, str]
    n_buckets: int

    def sent(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_batches(batches, ENTRIES_PER_CHUNK):
            hashes = np.zeros(len(entries), np.int64)
            for name in self.key:
                hashes = hash_ids(entries[name].to_numpy() + hashes)
            yield pack_rows(entries, hashes * self.n_buckets >> HASH_BITS)

    def received(
        self, blocks: Iterable[pa.RecordBatch], multiplier: StripeMultiplier
    ) -> Iterator[pa.RecordBatch]:
        """Yield the stripes for each bucket's baskets. ``blocks`` must be sorted by bucket."""
        sort_keys = [(name, "ascending") for name in self.key]
        for _, bucket_blocks in groupby(
            iter_blocks(blocks), lambda block: block.bucket
        ):
            yield from multiplier(
                [unpack_rows(list(bucket_blocks), self.columns).sort_by(sort_keys)]
            )


@dataclass(frozen=True)
class StripeMultiplier:
    """Converts entries, sorted by the ``tile`` columns, into stripes pre-aggregated across the task's tiles.

    An item's parts form a grid of layers with ``width`` columns each. The column depends only on ``item_b``.
    """

    tile: Sequence[str]
    sums: Sequence[str]
    two_sided: bool
    with_sizes: bool
    width: int

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, tile_bounds in rebatch_by_group(
            batches, self.tile, ENTRIES_PER_CHUNK
        ):
            yield from self._stripes(*self._cells(chunk, tile_bounds))

    def _cells(
        self, chunk: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> tuple[_ItemDictionary, _Cells]:
        """Dictionary-encode the items and sum their weights by tile and item."""
        items, code = _encode_items(chunk["item"], chunk["size"])
        tile = np.repeat(np.arange(len(tile_bounds) - 1), np.diff(tile_bounds))
        weights = [
            chunk[f"{side}_{name}"].to_numpy()
            for side in ("lead", "trail")
            for name in self.sums
        ]
        keys, weights = sum_by_key(tile << items.bits | code, weights)
        leads = weights[: len(self.sums)]
        trails = weights[len(self.sums) :]
        check_weight_overflow(leads[0], trails[0])
        return items, _Cells(*unpack_keys(keys, items.bits), leads, trails)

    def _meetings(
        self, cells: _Cells, sort_key: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the left and right cell indices of every product, in chunks of bounded size.

        A left cell pairs with all right cells in its tile or, if one-sided, those with an equal or higher item id.
        Left cells are ordered by their item's ``sort_key``, which groups a pair's products so they can be summed.
        """
        left_idx = np.flatnonzero(cells.leads[0])
        right_idx = np.flatnonzero(cells.trails[0])
        left_idx = left_idx[sort_with_indices(sort_key[left_idx])[1]]
        right_offsets = np.concatenate(([0], np.cumsum(cells.trails[0] != 0)))
        tile_start = run_bounds(cells.tile)
        tile = cells.tile[left_idx]
        starts = right_offsets[tile_start[tile] if self.two_sided else left_idx]
        n_pairs = right_offsets[tile_start[tile + 1]] - starts
        for chunk in slice_by_total_length(n_pairs, PRODUCTS_PER_STEP):
            yield np.repeat(left_idx[chunk], n_pairs[chunk]), right_idx[
                concat_ranges(starts[chunk], n_pairs[chunk])
            ]

    def _stripes(
        self, items: _ItemDictionary, cells: _Cells
    ) -> Iterator[pa.RecordBatch]:
        """Yield stripes, numbered in item hash order to keep stripes of the same bucket together."""
        hashes = hash_ids(items.ids)
        by_hash = np.argsort(hashes)
        n_layers = compute_layer_counts(items.sizes, self.width)
        offsets = self.width * (np.cumsum(n_layers[by_hash]) - n_layers[by_hash])
        base, hashes, n_layers = (
            values[cells.code]
            for values in (offsets[np.argsort(by_hash)], hashes, n_layers)
        )
        column = hashes % self.width
        for left, right in self._meetings(cells, base):
            products = [
                lead[left] * trail[right]
                for lead, trail in zip(cells.leads, cells.trails)
            ]
            stripe = (
                base[left]
                + (hashes[right] * n_layers[left] >> HASH_BITS) * self.width
                + column[right]
            )
            pair_keys, totals = sum_by_key(
                stripe << items.bits | cells.code[right], products
            )
            stripe, code_b = unpack_keys(pair_keys, items.bits)
            bounds = run_bounds(stripe)
            stripe_ids = stripe[bounds[:-1]]
            item_idx = np.searchsorted(offsets, stripe_ids, "right") - 1
            yield self._as_batch(
                items,
                by_hash[item_idx],
                stripe_ids - offsets[item_idx],
                bounds,
                code_b,
                totals,
            )

    def _as_batch(
        self,
        items: _ItemDictionary,
        code_a: np.ndarray,
        part: np.ndarray,
        bounds: np.ndarray,
        code_b: np.ndarray,
        totals: list[np.ndarray],
    ) -> pa.RecordBatch:
        """Build a batch with one row per ``(item_a, part)``, using ``bounds`` as the list offsets."""
        scalars = {
            "item_a": items.ids[code_a],
            "size_a": items.sizes[code_a],
            "part": part,
        }
        arrays = {"item_b": items.ids[code_b], **dict(zip(self.sums, totals))}
        if self.with_sizes:
            arrays["size_b"] = items.sizes[code_b]
        return pa.record_batch(
            scalars
            | {
                name: pa.ListArray.from_arrays(bounds, arr)
                for name, arr in arrays.items()
            }
        )


@dataclass(frozen=True)
class ListToStripeConverter:
    """Splits ``(item_a, item_b, counts)`` list rows into up to ``n_parts`` stripes each.

    Each sum is ``counts`` multiplied by the input column with that sum's name.
    """

    sums: Sequence[str]

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_total_length(
                batch["item_b"].value_lengths().to_numpy(), PRODUCTS_PER_STEP
            ):
                yield self._stripes(batch[chunk])

    def _stripes(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        row = np.repeat(
            np.arange(len(batch)), batch["item_b"].value_lengths().to_numpy()
        )
        item_b, counts = (
            batch[name].flatten().to_numpy() for name in ("item_b", "counts")
        )
        n_parts = batch["n_parts"].to_numpy()
        bits = int(n_parts.max()).bit_length()
        keys, order = sort_with_indices(
            row << bits | hash_ids(item_b) * n_parts[row] >> HASH_BITS
        )
        bounds = run_bounds(keys)
        source_rows, part = unpack_keys(keys[bounds[:-1]], bits)
        scalars = {
            "item_a": batch["item_a"].take(source_rows),
            "size_a": np.zeros_like(part),
            "part": part,
        }
        arrays = {"item_b": item_b[order]} | {
            name: counts[order] * batch[name].to_numpy()[row] for name in self.sums
        }
        return pa.record_batch(
            scalars
            | {
                name: pa.ListArray.from_arrays(bounds, arr)
                for name, arr in arrays.items()
            }
        )


@dataclass(frozen=True)
class StripeReducer:
    """Reduces stripes, sorted by item and part, to one row per pair whose first sum is >= ``at_least``.

    If ``as_lists`` is set, each output row instead holds ``n_pairs`` pairs of one item as arrays.
    """

    sums: Sequence[str]
    at_least: int
    most_similar: int | None
    as_lists: bool = False

    def __call__(
        self, batches: Iterable[pa.RecordBatch], sizes: pa.RecordBatch | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Reduce stripes to pairs.

        ``sizes`` is an optional ``(item, size)`` lookup table, sorted by item, for stripes without ``size_b``.
        """
        pairs = (self._pairs(stripes, sizes) for stripes in self.totals(batches))
        return map(_listed, filter(len, pairs)) if self.as_lists else pairs

    def totals(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one fully aggregated stripe per item and part."""
        # A chunk's last stripe may continue in the next chunk, so carry over its partial aggregate.
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            for chunk in slice_by_total_length(
                batch["item_b"].value_lengths().to_numpy(), PRODUCTS_PER_STEP
            ):
                stripes = self._added(pa.concat_batches([*pending, batch[chunk]]))
                pending = [stripes[-1:]]
                yield stripes[:-1]
        yield from pending

    def _added(self, stripes: pa.RecordBatch) -> pa.RecordBatch:
        """Merge stripes with the same item and part, summing their values per pair."""
        flat = _flatten_list_columns(stripes)
        items, code = _encode_items(flat["item_b"], flat.get("size_b"))
        group_starts = run_bounds(
            stripes["item_a"].to_numpy(), stripes["part"].to_numpy()
        )[:-1]
        lengths = np.add.reduceat(
            stripes["item_b"].value_lengths().to_numpy(), group_starts
        )
        key = np.repeat(np.arange(len(group_starts)) << items.bits, lengths) | code
        pair_keys, totals = sum_by_key(
            key, [flat[name].to_numpy() for name in self.sums]
        )
        stripe, code = unpack_keys(pair_keys, items.bits)
        offsets = run_bounds(stripe)
        arrays = {
            "item_b": items.ids[code],
            "size_b": items.sizes[code],
            **dict(zip(self.sums, totals)),
        }
        columns = [
            (
                pa.ListArray.from_arrays(offsets, arrays[name], column.type)
                if name in flat
                else column.take(group_starts)
            )
            for name, column in zip(stripes.schema.names, stripes.columns)
        ]
        return pa.record_batch(columns, schema=stripes.schema)

    def _pairs(
        self, stripes: pa.RecordBatch, sizes: pa.RecordBatch | None
    ) -> pa.RecordBatch:
        """Explode fully aggregated stripes into one row per pair that meets the minimum support."""
        flat = _flatten_list_columns(stripes)
        frequent_idx = np.flatnonzero(flat[self.sums[0]].to_numpy() >= self.at_least)
        stripe = np.repeat(
            np.arange(len(stripes)), stripes["item_b"].value_lengths().to_numpy()
        )[frequent_idx]
        pairs = pa.record_batch(
            {name: stripes[name].take(stripe) for name in ("item_a", "size_a")}
            | {name: values.take(frequent_idx) for name, values in flat.items()}
        )
        if sizes is not None:
            size_idx = np.searchsorted(
                sizes["item"].to_numpy(), pairs["item_b"].to_numpy()
            )
            pairs = pairs.append_column("size_b", sizes["size"].take(size_idx))
        return (
            pairs.filter(self._may_rank(pairs))
            if self.most_similar and len(pairs)
            else pairs
        )

    def _may_rank(self, pairs: pa.RecordBatch) -> np.ndarray:
        """Return a mask of each item's self-pair and its top pairs by Jaccard similarity, including ties."""
        a, b, n_a, n_b, n = (
            pairs[name].to_numpy()
            for name in ("item_a", "item_b", "size_a", "size_b", self.sums[0])
        )
        union = n_a + n_b - n
        scores = np.where(
            a == b, -np.inf, np.divide(n, union, out=np.zeros(len(n)), where=union != 0)
        )
        bounds = run_bounds(a)
        for _ in range(self.most_similar):
            scores[
                scores
                == np.repeat(np.maximum.reduceat(scores, bounds[:-1]), np.diff(bounds))
            ] = -np.inf
        return scores == -np.inf


@dataclass(frozen=True)
class StripeSerializer:
    """Converts stripes with the list columns ``arrays`` to and from blocks. ``width`` must divide ``n_buckets``."""

    arrays: Mapping[str, str]
    n_buckets: int
    width: int = 1

    def bucket(self, items: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Return the bucket for each item and part, preserving the grid column: ``bucket % width == part % width``."""
        base_bucket = (
            hash_ids(items) * (self.n_buckets // self.width) >> HASH_BITS
        ) * self.width
        return (base_bucket + parts) % self.n_buckets

    def sent(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripes in batches:
            buckets, order = sort_with_indices(
                self.bucket(stripes["item_a"].to_numpy(), stripes["part"].to_numpy())
            )
            yield pack_stripes(stripes.take(order), buckets, list(self.arrays))

    def received(
        self, blocks: Iterable[pa.RecordBatch], reducer: StripeReducer
    ) -> Iterator[pa.RecordBatch]:
        """Yield each bucket's stripes, sorted by item and part.

        ``blocks`` must be sorted by bucket. Large buckets are aggregated incrementally.
        """
        for _, bucket_blocks in groupby(
            iter_blocks(blocks), lambda block: block.bucket
        ):
            pending = []
            for batch in unpack_stripes(bucket_blocks, self.arrays):
                batch = (
                    pa.concat_batches([*reducer.totals(pending), batch])
                    if pending
                    else batch
                )
                batch = batch.sort_by([("item_a", "ascending"), ("part", "ascending")])
                pending = [batch]
            yield from pending


def compute_layer_counts(sizes: np.ndarray, width: int) -> np.ndarray:
    """Return how many layers of ``width`` parts each item's co-occurrences are split into, given its size."""
    return sizes // (BASKETS_PER_PART * width) + 1


def check_weight_overflow(leads: np.ndarray, trails: np.ndarray) -> None:
    """Raise ``OverflowError`` if products of the weights could overflow int64."""
    if int(leads.max()) * int(trails.max()) >= 1 << 62:
        raise OverflowError(
            "a pair's count doesn't fit into 64 bits; count distinct raters instead"
        )


def _listed(pairs: pa.RecordBatch) -> pa.RecordBatch:
    bounds = run_bounds(pairs["item_a"].to_numpy())
    arrays = {
        name: pa.ListArray.from_arrays(bounds, pairs[name])
        for name in pairs.schema.names[2:]
    }
    return pa.record_batch(
        {"item_a": pairs["item_a"].take(bounds[:-1]), "n_pairs": np.diff(bounds)}
        | arrays
    )


def _flatten_list_columns(stripes: pa.RecordBatch) -> dict[str, pa.Array]:
    return {
        field.name: stripes[field.name].flatten()
        for field in stripes.schema
        if pa.types.is_list(field.type)
    }


def _encode_items(
    ids: pa.Array, sizes: pa.Array | None
) -> tuple[_ItemDictionary, np.ndarray]:
    """Dictionary-encode ``ids``, returning the item dictionary and each row's code."""
    encoded = ids.dictionary_encode()
    unique_ids, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    code = inverse[encoded.indices.to_numpy()]
    item_sizes = np.zeros(len(unique_ids), np.int64)
    if sizes is not None:
        item_sizes[code] = sizes.to_numpy()
    return _ItemDictionary(unique_ids, item_sizes, len(unique_ids).bit_length()), code


def hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash each id to ``HASH_BITS`` well-mixed bits using Fibonacci hashing."""
    return (
        ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)
    ).astype(np.int64)
