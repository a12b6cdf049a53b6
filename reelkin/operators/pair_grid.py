"""Large-basket path for :func:`reelkin.operators.cooccurrence.sum_pair_products`: shuffle entries, not their products.

The aggregation tasks form a grid, where a pair's first item determines the row and its second item the column. Each
entry is replicated across its row as the left side (leader) and down its column as the right side (trailer). Each task
thus holds a bounded share of both sides, multiplies them locally, and immediately aggregates the products with the
stripes it receives from small baskets.
Item sizes can also be replicated down the columns, so they are sent once per task instead of once per product.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from reelkin.functions.runs import (
    concat_ranges,
    coalesce_batches,
    run_bounds,
    slice_by_total_length,
    sort_with_indices,
)
from reelkin.operators.parcels import iter_blocks, pack_rows, unpack_rows
from reelkin.operators.stripes import (
    ENTRIES_PER_CHUNK,
    HASH_BITS,
    PRODUCTS_PER_STEP,
    StripeReducer,
    StripeSerializer,
    check_weight_overflow,
    hash_ids,
    compute_layer_counts,
)

# Data that a task keeps in memory throughout uses negative buckets, so it sorts ahead of the stripes.
LEADERS, TRAILERS, SIZES = -1, -2, -3

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class TaskGrid:
    """A grid with ``height`` rows of tasks, to which the buckets of ``shipping`` are assigned round-robin.

    The ``key`` columns identify a basket.
    """

    shipping: StripeSerializer
    add_up: StripeReducer
    height: int
    key: Sequence[str] = ()
    two_sided: bool = False

    @property
    def n_tasks(self) -> int:
        return self.height * self.shipping.width

    def sent_entries(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pack entries into shuffle blocks for every task that needs them. Items must be unique within a basket."""
        width = self.shipping.width
        for chunk in coalesce_batches(batches, ENTRIES_PER_CHUNK):
            yield from self._down_columns(TRAILERS, self._side(chunk, "trail"))
            leaders = self._side(chunk, "lead")
            # A frequent item's layers span consecutive grid rows. Tag each replica with its row's first layer.
            n_rows = np.minimum(
                compute_layer_counts(leaders["size"].to_numpy(), width), self.height
            )
            for step in slice_by_total_length(n_rows, ENTRIES_PER_CHUNK):
                source_idx, layer = _replication_indices(n_rows[step])
                replicas = (
                    leaders[step]
                    .take(source_idx)
                    .append_column("layer", pa.array(layer))
                )
                row_starts = (
                    self.shipping.bucket(replicas["item"].to_numpy(), layer * width)
                    % self.n_tasks
                )
                yield from self._addressed(
                    LEADERS, pack_rows(replicas, row_starts), range(width)
                )

    def sent_sizes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack ``(item, size)`` rows into shuffle blocks for every task where the item can be second in a pair."""
        for chunk in coalesce_batches(batches, ENTRIES_PER_CHUNK):
            yield from self._down_columns(SIZES, chunk)

    def added_up(self, blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate one task's pairs from its shuffle blocks, which must be sorted by bucket."""
        side_inputs, blocks = self._held(iter(blocks))
        stripes = self.shipping.received(blocks, self.add_up)
        if LEADERS in side_inputs and TRAILERS in side_inputs:
            stripes = self._interleaved(
                stripes, self._multiplied(side_inputs[LEADERS], side_inputs[TRAILERS])
            )
        yield from self.add_up(
            stripes,
            side_inputs.pop(SIZES).sort_by("item") if SIZES in side_inputs else None,
        )

    def _side(self, entries: pa.RecordBatch, side: str) -> pa.RecordBatch:
        weight_cols = [f"{side}_{name}" for name in self.add_up.sums]
        return entries.select(["item", "size", *self.key, *weight_cols]).filter(
            entries[weight_cols[0]].to_numpy() != 0
        )

    def _down_columns(
        self, kind: int, rows: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        if len(rows):
            blocks = pack_rows(
                rows, hash_ids(rows["item"].to_numpy()) % self.shipping.width
            )
            yield from self._addressed(
                kind, blocks, range(0, self.n_tasks, self.shipping.width)
            )

    def _addressed(
        self, kind: int, blocks: pa.RecordBatch, offsets: range
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each block to the tasks at the given ``offsets`` from the task identified by its bucket."""
        for offset in offsets:
            yield blocks.set_column(
                0,
                "bucket",
                pa.array(blocks["bucket"].to_numpy() + offset + kind * self.n_tasks),
            )

    def _held(
        self, batches: Iterator[pa.RecordBatch]
    ) -> tuple[dict[int, pa.RecordBatch], Iterator[pa.RecordBatch]]:
        """Return the decoded rows of the negative buckets, keyed by kind, and the remaining blocks."""
        buffered, remaining = [], []
        for batch in batches:
            split_idx = int(np.searchsorted(batch["bucket"].to_numpy(), 0))
            buffered.append(batch[:split_idx])
            if split_idx < len(batch):
                remaining.append(batch[split_idx:])
                break
        size_schema = {"item": "bigint", "size": "bigint"}
        entry_schema = size_schema | dict.fromkeys(self.key, "bigint")
        entry_schema |= {name: self.shipping.arrays[name] for name in self.add_up.sums}
        schemas = {
            LEADERS: entry_schema | {"layer": "bigint"},
            TRAILERS: entry_schema,
            SIZES: size_schema,
        }
        by_kind = groupby(
            iter_blocks(buffered), lambda block: block.bucket // self.n_tasks
        )
        return {
            kind: unpack_rows(list(blocks), schemas[kind]) for kind, blocks in by_kind
        }, chain(remaining, batches)

    def _multiplied(
        self, leaders: pa.RecordBatch, trailers: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Join leaders to trailers on basket and multiply their weights.

        Yields one stripe per leader and part in this task, in the same sort order as the shuffled stripes.
        """
        width = self.shipping.width
        sum_cols = self.add_up.sums
        lead, trail = (
            {name: rows[name].to_numpy() for name in rows.schema.names}
            for rows in (leaders, trailers)
        )
        check_weight_overflow(lead[sum_cols[0]], trail[sum_cols[0]])
        lead_basket, trail_basket = self._numbered_baskets(leaders, trailers)
        trail_keys, trail_order = sort_with_indices(
            trail_basket << HASH_BITS | hash_ids(trail["item"])
        )

        n_layers = compute_layer_counts(lead["size"], width)
        source_idx, replica_idx = _replication_indices(
            (n_layers - 1 - lead["layer"]) // self.height + 1
        )
        layer = lead["layer"][source_idx] + replica_idx * self.height
        part = layer * width + hash_ids(trail["item"][:1]) % width
        # A layer is a hash range, so its trailers are contiguous in the sorted keys.
        start, end = (
            np.searchsorted(
                trail_keys,
                (lead_basket[source_idx] << HASH_BITS)
                - (-(bound << HASH_BITS) // n_layers[source_idx]),
            )
            for bound in (layer, layer + 1)
        )
        order = self._order(lead["item"][source_idx], part)
        n_matches = end - start
        for step in slice_by_total_length(n_matches[order], PRODUCTS_PER_STEP):
            idx = order[step]
            stripe_idx, trail_idx = (
                np.repeat(idx, n_matches[idx]),
                trail_order[concat_ranges(start[idx], n_matches[idx])],
            )
            if not self.two_sided:
                is_ascending = (
                    np.repeat(lead["item"][source_idx[idx]], n_matches[idx])
                    <= trail["item"][trail_idx]
                )
                stripe_idx, trail_idx = (
                    stripe_idx[is_ascending],
                    trail_idx[is_ascending],
                )
            if len(stripe_idx):
                bounds, lead_idx = run_bounds(stripe_idx), source_idx[stripe_idx]
                headers = {
                    f"{name}_a": lead[name][lead_idx[bounds[:-1]]]
                    for name in ("item", "size")
                }
                flat_cols = {
                    f"{name}_b": trail[name][trail_idx] for name in ("item", "size")
                }
                flat_cols |= {
                    name: lead[name][lead_idx] * trail[name][trail_idx]
                    for name in sum_cols
                }
                list_cols = {
                    name: pa.ListArray.from_arrays(bounds, flat_cols[name])
                    for name in self.shipping.arrays
                }
                yield pa.record_batch(
                    headers | {"part": part[stripe_idx[bounds[:-1]]]} | list_cols
                )

    def _numbered_baskets(
        self, leaders: pa.RecordBatch, trailers: pa.RecordBatch
    ) -> list[np.ndarray]:
        """Dictionary-encode the basket keys across both sides and return each side's dense integer ids."""
        basket_ids = np.zeros(len(leaders) + len(trailers), np.int64)
        for name in self.key:
            codes = (
                pa.concat_arrays([leaders[name], trailers[name]])
                .dictionary_encode()
                .indices.to_numpy()
            )
            basket_ids = (
                pa.array(basket_ids << 32 | codes)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        return np.split(basket_ids, [len(leaders)])

    def _interleaved(
        self, *streams: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge streams of non-empty batches whose stripes are sorted by bucket, item and part."""
        heads = {stream: head for stream in streams if (head := next(stream, None))}
        while heads:
            cutoff_key = min(
                self._place(head, len(head) - 1) for head in heads.values()
            )
            ready = []
            for stream, head in heads.items():
                split_idx = bisect_right(
                    range(len(head)), cutoff_key, key=partial(self._place, head)
                )
                ready.append(head[:split_idx])
                heads[stream] = head[split_idx:] or next(stream, None)
            heads = {stream: head for stream, head in heads.items() if head}
            stripes = pa.concat_batches(ready)
            yield stripes.take(
                self._order(stripes["item_a"].to_numpy(), stripes["part"].to_numpy())
            )

    def _order(self, items: np.ndarray, parts: np.ndarray) -> np.ndarray:
        return np.lexsort((parts, items, self.shipping.bucket(items, parts)))

    def _place(self, stripes: pa.RecordBatch, row_idx: int) -> tuple[int, int, int]:
        item, part = (
            stripes[name][row_idx : row_idx + 1].to_numpy()
            for name in ("item_a", "part")
        )
        return self.shipping.bucket(item, part)[0], item[0], part[0]


def _replication_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given a replica count per row, return each replica's source row index and zero-based replica index."""
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        np.zeros_like(counts), counts
    )
