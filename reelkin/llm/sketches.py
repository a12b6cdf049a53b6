"""Bottom-k sketches of shingle sets, used to link near-duplicate documents within a task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelkin.functions.runs import concat_ranges, run_bounds
from reelkin.llm.words import (
    SHINGLE_WORDS,
    lengths_to_bounds,
    parent_indices,
    shingle_sets,
)

SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, sketch array<long>"
SHINGLE_DOC_RANGE_SCHEMA = (
    "bucket long, holders array<struct<value: long, low: long, high: long>>"
)
LINK_SCHEMA = "component long, joins long"


@dataclass(frozen=True)
class DuplicateRules:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle. Words are split on ASCII whitespace, with A to Z lowercased.
        min_percent: minimum Jaccard similarity of two linked documents' shingle sets, as a percentage.
        sketch_size: number of smallest shingle hashes kept in a document's sketch.
        miss_rate: maximum false negative rate of the sketch filter for a pair exactly at ``min_percent``.
        block_documents: number of documents compared at once in a task; fewer if they are long.
    """

    shingle_words: int = SHINGLE_WORDS
    min_percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-6
    block_documents: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError(
                f"min_percent must be from 1 to 100, got {self.min_percent}"
            )
        if not self.min_shared:
            raise ValueError(
                f"a sketch of {self.sketch_size} is too small for this similarity and miss rate"
            )

    @cached_property
    def min_shared(self) -> int:
        """Minimum number of hashes a candidate pair must share among the ``sketch_size`` smallest of their union."""
        size = self.sketch_size
        similarity = self.min_percent / 100
        pmf = (
            math.comb(size, n) * similarity**n * (1 - similarity) ** (size - n)
            for n in range(size + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def sets_of(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, in ascending order."""
        return shingle_sets(pc.ascii_lower(texts), self.shingle_words)


def compute_sketches(chunk: pa.RecordBatch, rules: DuplicateRules) -> pa.RecordBatch:
    """Compute :data:`SKETCH_SCHEMA` rows for a chunk of documents. Equal shingle sets have equal fingerprints."""
    hash_sets = rules.sets_of(chunk["text"])
    sizes = np.array([len(hashes) for hashes in hash_sets], np.int64)
    sketch_values = np.concatenate(
        [hashes[: rules.sketch_size] for hashes in hash_sets]
    ).view(np.int64)
    offsets = pa.array(
        lengths_to_bounds(np.minimum(sizes, rules.sketch_size)), pa.int32()
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_shingles": sizes,
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(hashes) for hashes in hash_sets], pa.binary()
            ),
            "sketch": pa.ListArray.from_arrays(offsets, sketch_values),
        }
    )


def bucket_shingle_doc_ranges(
    chunk: pa.RecordBatch, n_buckets: int, rules: DuplicateRules
) -> pa.RecordBatch:
    """Return each distinct shingle's min and max document id, bucketed into :data:`SHINGLE_DOC_RANGE_SCHEMA` rows."""
    hash_sets = rules.sets_of(chunk["text"])
    doc_ids = np.repeat(
        chunk["doc_id"].to_numpy(), [len(hashes) for hashes in hash_sets]
    )
    ranges = _merged(
        pa.table(
            {
                "value": np.concatenate(hash_sets).view(np.int64),
                "low": doc_ids,
                "high": doc_ids,
            }
        )
    )
    buckets = ranges["value"].to_numpy() % n_buckets
    order = np.argsort(buckets)
    offsets = run_bounds(buckets[order])
    lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), ranges.take(order).to_struct_array().combine_chunks()
    )
    return pa.record_batch({"bucket": buckets[order[offsets[:-1]]], "holders": lists})


def count_unshared(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count shingles unique to each document in a :data:`SHINGLE_DOC_RANGE_SCHEMA` bucket, as ``(doc_id, n_own)``."""
    acc: list[pa.Table] = []
    for batch in bucket:
        acc = [
            _merged(
                pa.concat_tables(
                    [*acc, pa.Table.from_struct_array(batch["holders"].flatten())]
                )
            )
        ]
    ids, counts = np.unique(
        acc[0].filter(pc.field("low") == pc.field("high"))["low"].to_numpy(),
        return_counts=True,
    )
    yield pa.record_batch({"doc_id": ids, "n_own": counts})


def _merged(ranges: pa.Table) -> pa.Table:
    merged = ranges.group_by("value", use_threads=False).aggregate(
        [("low", "min"), ("high", "max")]
    )
    return merged.select(["value", "low_min", "high_max"]).rename_columns(
        ranges.column_names
    )


def link_tile(tile: pa.Table, rules: DuplicateRules) -> pa.Table:
    """Match ``leads`` rows against ``trails`` rows and map each merged ``component`` to the smallest connected one.

    Documents already known to be connected aren't compared. Pairs aren't emitted, so there are fewer links than rows.
    """
    components, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
    is_left, is_right = (tile[name].to_numpy() for name in ("leads", "trails"))
    roots = np.arange(len(components))
    index = _TileShingleIndex(rules.sets_of(tile["text"].combine_chunks()), rules)
    pending = is_right.copy()
    for row in np.flatnonzero(is_left):
        pending[row] = False
        eligible = pending & (roots[labels] != roots[labels[row]])
        if eligible.any() and len(matches := index.partners(row, eligible)):
            merged_roots = roots[labels[[row, *matches]]]
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table({"component": components, "joins": components[roots]}).filter(
        components != components[roots]
    )


class _TileShingleIndex:
    """A tile's shingle sets, with each hash encoded as its rank, and an inverted index of their sketches."""

    def __init__(self, hash_sets: list[np.ndarray], rules: DuplicateRules) -> None:
        self._rules = rules
        self._sizes = np.array([len(hashes) for hashes in hash_sets], np.int64)
        self._starts = lengths_to_bounds(self._sizes)
        unique_hashes, self._values = np.unique(
            np.concatenate(hash_sets), return_inverse=True
        )
        self._marks = np.zeros(len(unique_hashes), np.int32)
        self._n_retained = np.minimum(self._sizes, rules.sketch_size)
        sketch_values = self._values[concat_ranges(self._starts[:-1], self._n_retained)]
        self._listed = parent_indices(lengths_to_bounds(self._n_retained))[
            np.argsort(sketch_values)
        ]
        self._list_sizes = np.bincount(sketch_values, minlength=len(unique_hashes))
        self._list_starts = lengths_to_bounds(self._list_sizes)

    def partners(self, row: int, eligible: np.ndarray) -> np.ndarray:
        """Find eligible near duplicates of ``row``: filter by sketch overlap, estimated Jaccard, then exact Jaccard."""
        sketch = self._values[self._starts[row] :][: self._n_retained[row]]
        postings = self._listed[
            concat_ranges(self._list_starts[sketch], self._list_sizes[sketch])
        ]
        overlaps = np.bincount(postings, minlength=len(eligible))
        hits = np.flatnonzero(
            eligible & (overlaps > 0) & self._is_plausible(overlaps, len(sketch))
        )
        if len(hits):
            hits = hits[self._estimate_passes(row, hits, overlaps[hits])]
        if len(hits):
            positions, offsets = self._places(row, hits, self._sizes)
            n_shared = np.diff(lengths_to_bounds(positions > 0)[offsets])
            hits = hits[
                100 * n_shared
                >= self._rules.min_percent
                * (self._sizes[row] + self._sizes[hits] - n_shared)
            ]
        return hits

    def _is_plausible(
        self, n_shared: np.ndarray, n_sampled: np.ndarray | int
    ) -> np.ndarray:
        return n_shared * self._rules.sketch_size >= self._rules.min_shared * n_sampled

    def _estimate_passes(
        self, row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        """Check that a pair shares enough of their sketches' smallest hashes, which uniformly sample their union."""
        positions, offsets = self._places(row, candidates, self._n_retained)
        cum_unmatched = lengths_to_bounds(positions == 0)
        union_ranks = (
            positions
            + cum_unmatched[1:]
            - np.repeat(cum_unmatched[offsets[:-1]], np.diff(offsets))
        )
        n_shared = np.diff(
            lengths_to_bounds(
                (positions > 0) & (union_ranks <= self._rules.sketch_size)
            )[offsets]
        )
        n_union = self._n_retained[row] + self._n_retained[candidates] - overlaps
        return self._is_plausible(
            n_shared, np.minimum(n_union, self._rules.sketch_size)
        )

    def _places(
        self, row: int, candidates: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate hash's 1-based position in ``row`` (0 if absent), and each candidate's offsets.

        Only the smallest ``lengths`` hashes of each document are considered.
        """
        row_values = self._values[self._starts[row] :][: lengths[row]]
        self._marks[row_values] = np.arange(1, len(row_values) + 1)
        positions = self._marks[
            self._values[concat_ranges(self._starts[candidates], lengths[candidates])]
        ]
        self._marks[row_values] = 0
        return positions, lengths_to_bounds(lengths[candidates])
