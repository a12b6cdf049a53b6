"""Detect benchmark items in documents to keep evaluation data from leaking into the training set.

A document contains an item if it has a large enough fraction of the item's word shingles. MinHash estimates Jaccard
similarity, which is near zero between a short item and a long document. Following Zhu et al. ("LSH Ensemble"), items
are therefore partitioned by size, and each partition is compared with document windows of a matching size. This
turns the containment threshold into a lower bound on the MinHash collision probability between an item and a window,
which determines how many hash functions the partition needs. Every candidate is then verified against the shingles
of the whole document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from reelkin.functions.runs import concat_ranges, run_bounds, unpack_keys
from reelkin.llm.corpus import cache_per_worker, select_texts, filter_by_text
from reelkin.llm.words import (
    SHINGLE_WORDS,
    lengths_to_bounds,
    distinct,
    parent_indices,
    normalize_texts,
    shingle_sets,
    hash_shingles,
    rebatch_by_text_bytes,
)
from reelkin.workspace import (
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
    release,
)

MATCH_SCHEMA = "doc_id long, item_id long, n_shared long, n_shingles long"
MAX_WINDOW_BITS = 6
INDEX_BYTES_PER_ITEM = 512


@dataclass(frozen=True)
class ContainmentRules:
    """Settings for deciding whether a document contains a benchmark item.

    Attributes:
        shingle_words: words per shingle. Words are runs of letters and digits; case and punctuation are ignored.
        min_percent: minimum percentage of the item's distinct shingles that must appear anywhere in the document.
        miss_rate: maximum false negative probability for an item exactly at the ``min_percent`` threshold.
        index_bytes: approximate memory budget per item index. A larger benchmark is sharded across several
            indexes, and the documents are scanned once per shard.
    """

    shingle_words: int = SHINGLE_WORDS
    min_percent: int = 75
    miss_rate: float = 1e-6
    index_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError(
                f"min_percent must be from 1 to 100, got {self.min_percent}"
            )

    def hash_functions(self, n_shingles: int, window_size: int) -> int:
        """Return the number of hash functions needed to detect an item with at least ``n_shingles`` shingles.

        A hash function detects the item if a shared shingle has the minimum hash over the union of the item and
        that shingle's window. This holds regardless of how the shared shingles are distributed across windows.
        """
        collision_prob = (
            self.min_percent / 100 * n_shingles / (n_shingles + window_size - 1)
        )
        return (
            math.ceil(math.log(self.miss_rate, 1 - collision_prob))
            if collision_prob < 1
            else 1
        )


def find_contained_items(
    docs: DataFrame, items: DataFrame, rules: ContainmentRules = ContainmentRules()
) -> DataFrame:
    """Return ``(doc_id, item_id, n_shared, n_shingles, containment)`` for each item contained in a row of ``docs``.

    Documents are searched without a shuffle. Documents and items whose text is null or has no words never match.
    An item shorter than one shingle matches only a document consisting of exactly those words. Items are
    deduplicated, duplicate documents each produce their own rows, and null IDs are passed through.
    """
    shard_matches = [
        _search_index(select_texts(docs), get_index)
        for get_index in _iter_index_loaders(items, rules)
    ]
    return reduce(DataFrame.union, shard_matches).withColumn(
        "containment", expr("n_shared / n_shingles")
    )


def build_contamination_report(
    docs: DataFrame, items: DataFrame, rules: ContainmentRules = ContainmentRules()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, containment)`` for each row of ``docs``.

    ``item_id`` is the item with the highest containment, with ties broken by lowest ID. A clean document has a null
    ``item_id`` and a containment of 0.
    """
    doc_ids = docs.select("doc_id")
    top_matches = materialize_lookup_table(
        find_contained_items(docs, items, rules)
        .distinct()
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            min_by("item_id", struct(-col("containment"), "item_id")).alias("item_id"),
            F.max("containment").alias("containment"),
        )
    )
    return doc_ids.join(
        top_matches, doc_ids["doc_id"].eqNullSafe(top_matches["doc_id"]), "left"
    ).select(
        doc_ids["doc_id"],
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "item_id",
        zeroifnull("containment").alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: ContainmentRules = ContainmentRules()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns and without shuffling ``docs``."""
    for shard_id, get_index in enumerate(_iter_index_loaders(items, rules)):
        docs = filter_by_text(
            materialize(docs) if shard_id else docs,
            lambda texts, get_index=get_index: get_index().are_clean(texts),
        )
    return docs


def _iter_index_loaders(
    items: DataFrame, rules: ContainmentRules
) -> Iterator[Callable[[], _ItemIndex]]:
    """Shard the items to fit ``index_bytes`` and yield, per shard, a function that tasks call to get its index."""
    items, metrics = materialize_with_metrics(
        select_texts(items, "item_id").distinct(),
        n_bytes=zeroifnull(
            F.sum(2 * octet_length("text").cast("long") + INDEX_BYTES_PER_ITEM)
        ),
    )
    n_shards = metrics["n_bytes"] // rules.index_bytes + 1
    for shard_id in range(n_shards):
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), n_shards) == shard_id
        ).toArrow()
        yield cache_per_worker(items.sparkSession, partial(_ItemIndex, shard, rules))
    release(items)


def _search_index(texts: DataFrame, get_index: Callable[[], _ItemIndex]) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            text_idx, item_idx, n_shared, n_shingles = get_index().matches(
                batch["text"]
            )
            ids = {
                "doc_id": batch["doc_id"].take(text_idx),
                "item_id": get_index().item_ids.take(item_idx),
            }
            yield pa.record_batch(
                {**ids, "n_shared": n_shared, "n_shingles": n_shingles}
            )

    return materialize(texts.mapInArrow(search_batches, MATCH_SCHEMA))


def _hash_multipliers(n_functions: int) -> np.ndarray:
    """Return one odd multiplier per hash function. Multiplying by an odd number permutes the 64-bit shingle hashes."""
    return np.random.PCG64(0).random_raw(n_functions) | np.uint64(1)


class _SizePartition:
    """MinHash signatures of similarly sized items, stored as a single sorted lookup table."""

    def __init__(
        self,
        item_idx: np.ndarray,
        item_shingles: list[np.ndarray],
        window_size: int,
        rules: ContainmentRules,
    ) -> None:
        sizes = np.array([len(item_shingles[i]) for i in item_idx])
        hashes = np.concatenate([item_shingles[i] for i in item_idx])
        starts = lengths_to_bounds(sizes)[:-1]
        self.n_functions = rules.hash_functions(int(sizes.min()), window_size)
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in _hash_multipliers(self.n_functions)
            ]
        )
        order = np.argsort(minhashes)
        self._minima = minhashes[order]
        self._items = item_idx.astype(np.int32)[order % len(item_idx)]
        self._sieve = np.zeros(1 << min(len(minhashes).bit_length() + 6, 24), bool)
        self._sieve[self._holes(minhashes)] = True

    def collisions(self, minhashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Return packed ``text_idx << 32 | item_idx`` keys for items that share a MinHash value with a window.

        ``text_idx`` maps each window to its text.
        """
        windows = np.flatnonzero(self._sieve[self._holes(minhashes)])
        positions = np.searchsorted(self._minima, minhashes[windows]) % len(
            self._minima
        )
        hits = distinct(
            (text_idx[windows] << 32 | positions)[
                self._minima[positions] == minhashes[windows]
            ]
        )
        starts = hits & 0xFFFFFFFF
        n_items = np.searchsorted(self._minima, self._minima[starts], "right") - starts
        return (
            np.repeat(hits - starts, n_items)
            | self._items[concat_ranges(starts, n_items)]
        )

    def _holes(self, minhashes: np.ndarray) -> np.ndarray:
        return minhashes.view(np.int64) & (len(self._sieve) - 1)


class _ItemIndex:
    """LSH index of items, partitioned by window size: the shingle count rounded down to a power of two, with a cap."""

    def __init__(self, items: pa.Table, rules: ContainmentRules) -> None:
        self._rules = rules
        self.item_ids = items["item_id"].combine_chunks()
        text_batches = (
            normalize_texts(batch["text"])
            for batch in rebatch_by_text_bytes(items.to_batches())
        )
        item_shingles = [
            shingles
            for texts in text_batches
            for shingles in shingle_sets(texts, rules.shingle_words)
        ]
        self._sizes = np.array([len(shingles) for shingles in item_shingles], np.int64)
        self._hashes, self._starts = np.concatenate(
            [np.empty(0, np.uint64), *item_shingles]
        ), lengths_to_bounds(self._sizes)
        levels = np.array(
            [
                min(len(shingles).bit_length() - 1, MAX_WINDOW_BITS)
                for shingles in item_shingles
            ],
            np.int64,
        )
        self._partitions = {
            level: _SizePartition(
                np.flatnonzero(levels == level), item_shingles, 1 << level, rules
            )
            for level in distinct(levels[levels >= 0]).tolist()
        }

    def are_clean(self, texts: pa.Array) -> np.ndarray:
        return np.bincount(self.matches(texts)[0], minlength=len(texts)) == 0

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Find candidate items for each text and verify them against all of the text's shingles.

        Returns an array with four rows: text index, item index, shared shingle count and item shingle count.
        """
        hashes, bounds = hash_shingles(
            normalize_texts(texts), self._rules.shingle_words
        )
        candidates = (
            self._candidates(hashes, bounds)
            if self._partitions
            else np.empty(0, np.int64)
        )
        text_idx, item_idx = unpack_keys(candidates, 32)
        sizes = self._sizes[item_idx]
        n_shared = np.zeros(len(candidates), np.int64)
        for start, end in pairwise(run_bounds(text_idx) if len(text_idx) else []):
            text_hashes = np.sort(
                hashes[bounds[text_idx[start]] : bounds[text_idx[start] + 1]]
            )
            item_hashes = self._hashes[
                concat_ranges(self._starts[item_idx[start:end]], sizes[start:end])
            ]
            is_shared = (
                text_hashes[
                    np.searchsorted(text_hashes, item_hashes) % len(text_hashes)
                ]
                == item_hashes
            )
            n_shared[start:end] = np.diff(
                lengths_to_bounds(is_shared)[lengths_to_bounds(sizes[start:end])]
            )
        return np.stack([text_idx, item_idx, n_shared, sizes])[
            :, 100 * n_shared >= self._rules.min_percent * sizes
        ]

    def _candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the distinct text-item pairs that collide in any window, as packed keys.

        Each text is padded to a multiple of the largest window size by repeating its last shingle.
        """
        max_level = max(self._partitions)
        sizes = np.diff(bounds)
        padded_sizes = sizes + -sizes % (1 << max_level)
        text_idx = parent_indices(lengths_to_bounds(padded_sizes))
        padded_hashes = hashes[
            np.minimum(
                concat_ranges(bounds[:-1], padded_sizes), bounds[1:][text_idx] - 1
            )
        ]
        collisions = []
        for hash_idx, multiplier in enumerate(
            _hash_multipliers(
                max(part.n_functions for part in self._partitions.values())
            )
        ):
            minhashes = padded_hashes * multiplier
            for level in range(max_level + 1):
                minhashes = (
                    np.minimum(minhashes[::2], minhashes[1::2]) if level else minhashes
                )
                if (
                    level in self._partitions
                    and hash_idx < self._partitions[level].n_functions
                ):
                    collisions.append(
                        self._partitions[level].collisions(
                            minhashes, text_idx[:: 1 << level]
                        )
                    )
        return distinct(np.concatenate(collisions))
