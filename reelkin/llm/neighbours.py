"""Approximate nearest neighbour search by Euclidean distance, using an index of learned partitions.

Each vector is assigned to its most probable partition. A query probes several of its most probable partitions and
ranks their vectors by exact distance. The number of probes required depends on how clustered the vectors are, so it
is calibrated against brute-force search when the index is built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    sequence,
    size,
    xxhash64,
)

from reelkin.llm.corpus import bounded_sample
from reelkin.llm.routing import Router, train_router
from reelkin.operators.ranking import top_k
from reelkin.workspace import (
    materialize,
    materialize_with_metrics,
    release,
    repartition_for_fanout,
)

FOUND = "query_id long, vec_id long, score double, part int"
SAMPLED_PER_PARTITION = 32
BLOCK_NUMBERS = 1 << 19
DISTANCES_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``rows`` of ``(vec_id, embedding, part)``, with the ``recall`` measured at ``n_probes`` probes."""

    rows: DataFrame
    router: Router
    k: int
    n_probes: int
    recall: float

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each ``(vec_id, embedding)`` query.

        The result is ``(query_id, rank, vec_id, score)``, where ``score`` is the distance in double precision and
        ties go to the lower id. A query never matches its own id, and matches all other vectors if there are ``k``
        or fewer. Invalid queries are dropped. Partitions with many vectors or queries are split into tiles of
        bounded size.
        """
        width, k = len(self.router.centre), self.k
        sizes = _partition_sizes(self.rows, self.router)
        valid_queries = _clean_embeddings(queries).filter(size("embedding") == width)
        routed = materialize(
            _route_to_partitions(
                valid_queries, self.router, self.n_probes, sizes, k + 1
            )
        )
        probes = routed.select("vec_id", "embedding", explode("parts").alias("part"))

        block_size = max(BLOCK_NUMBERS // width, 1)
        shape = {
            "n_across": -(-sizes // block_size),
            "n_down": -(-_partition_sizes(probes, self.router) // block_size),
        }
        grids = queries.sparkSession.createDataFrame(
            pa.table({"part": np.arange(len(sizes), dtype=np.int32), **shape})
        )
        grids = broadcast(grids.filter("n_across > 0 AND n_down > 0"))

        def group_by_tile(rows: DataFrame, salt_col: str, replica_col: str):
            salted = rows.join(grids, "part").withColumn(
                salt_col, pmod(xxhash64("vec_id"), f"n_{salt_col}")
            )
            replicated = salted.withColumn(
                replica_col, explode(sequence(lit(0), col(f"n_{replica_col}") - 1))
            )
            keys = ("part", "down", "across")
            return repartition_for_fanout(
                replicated.select(*keys, "vec_id", "embedding"), *keys
            ).groupBy(*keys)

        tiles = group_by_tile(probes, "down", "across").cogroup(
            group_by_tile(self.rows, "across", "down")
        )
        candidates = tiles.applyInArrow(
            lambda tile_queries, tile_rows: _exact_knn(tile_queries, tile_rows, k),
            FOUND,
        )
        return _top_k_per_query(candidates, k).select(
            "query_id", "rank", "vec_id", "score"
        )


def build_index(
    embeddings: DataFrame,
    k: int = 10,
    target_recall: float = 0.98,
    sample_size: int = 16_384,
    n_trials: int = 500,
) -> VectorIndex:
    """Build a ``k``-nearest-neighbour index over the valid ``(vec_id, embedding)`` rows.

    Partitions are learned from at most ``sample_size`` vectors. The partition count is half the square root of the
    row count, capped so that the sample has ``SAMPLED_PER_PARTITION`` vectors per partition. A brute-force search of
    all rows for ``n_trials`` sampled queries determines the fewest probes that reach ``target_recall``.

    A row is invalid if its id is null, or if its vector is null, empty or all zeros, contains a null or non-finite
    value, or doesn't have the most common dimension. Rows are deduplicated by id, keeping the lexicographically
    smallest vector.
    """
    cleaned, metrics = materialize_with_metrics(
        _clean_embeddings(embeddings), n_rows=count("*")
    )
    width = cleaned.agg(mode(size("embedding"), deterministic=True)).first()[0] or 1
    vectors = cleaned.filter(size("embedding") == width)
    sample = _to_embedding_matrix(
        bounded_sample(vectors, "vec_id", sample_size).toArrow(), width
    )
    router = train_router(
        sample,
        min(math.isqrt(metrics["n_rows"]) // 2, len(sample) // SAMPLED_PER_PARTITION),
    )
    routed = _route_to_partitions(vectors, router, 1, np.ones(len(router.biases)), 1)
    rows = materialize(routed.selectExpr("vec_id", "embedding", "parts[0] AS part"))
    release(cleaned)
    required_probes = _count_required_probes(rows, router, k, n_trials)
    n_probes = int(np.quantile(required_probes, target_recall, method="higher"))
    return VectorIndex(
        rows, router, k, n_probes, float(np.mean(required_probes <= n_probes))
    )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    rows = embeddings.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .cast(pa.float64())
        .to_numpy()
        .reshape(len(rows), width)
    )


def _route_to_partitions(
    vectors: DataFrame, router: Router, n_probes: int, sizes: np.ndarray, min_rows: int
) -> DataFrame:
    """Add a ``parts`` column of the top ``n_probes`` partitions, extended until their ``sizes`` reach ``min_rows``."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(
                max(BLOCK_NUMBERS // len(sizes), 1)
            ):
                ranked = router.ranked(_to_embedding_matrix(chunk, len(router.centre)))
                rows_before = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
                probe_mask = (np.arange(len(sizes)) < n_probes) | (
                    rows_before < min_rows
                )
                offsets = pa.array([0, *np.cumsum(probe_mask.sum(axis=1))], pa.int32())
                yield chunk.append_column(
                    "parts", pa.ListArray.from_arrays(offsets, ranked[probe_mask])
                )

    return vectors.mapInArrow(
        route,
        f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, parts array<int>",
    )


def _partition_sizes(rows: DataFrame, router: Router) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array(
        [counts.get(part, 0) for part in range(len(router.biases))], np.int64
    )


def _count_required_probes(
    rows: DataFrame, router: Router, k: int, n_trials: int
) -> np.ndarray:
    """Return the number of probes needed to find each true neighbour of a sample of query vectors."""
    queries = (
        bounded_sample(rows, "vec_id", n_trials, seed=1).toArrow().sort_by("vec_id")
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(queries, pa.table(batch), k).to_batches()

    ground_truth = _top_k_per_query(rows.mapInArrow(search_batches, FOUND), k).toArrow()
    partition_ranks = (
        np.argsort(
            router.ranked(_to_embedding_matrix(queries, len(router.centre))), axis=1
        )
        + 1
    )
    query_indices = np.searchsorted(
        queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    return (
        partition_ranks[query_indices, ground_truth["part"].to_numpy()]
        if len(ground_truth)
        else np.ones(1)
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_k(candidates, ["query_id"], ["score", "vec_id"], k)


def _exact_knn(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the exact ``k`` nearest rows for each query.

    A matrix product selects candidates, allowing for rounding error. Exact distances are computed only for those.
    """
    query_ids = queries["vec_id"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    matches = [(np.empty(0, np.int64), np.empty(0, np.intp), np.empty(0))]
    if len(queries) and len(rows):
        query_vectors = _to_embedding_matrix(queries, -1)
        vectors = _to_embedding_matrix(rows, -1)
        sq_norms = np.square(vectors).sum(axis=1)
        kth = min(k, len(ids) - 1)
        step = DISTANCES_AT_ONCE // len(ids) + 1
        for start in range(0, len(query_vectors), step):
            block = query_vectors[start : start + step]
            approx = sq_norms - 2 * block @ vectors.T
            cutoffs = np.partition(approx, kth, axis=1)[:, kth] + 1e-10 * (
                sq_norms.max() + np.square(block).sum(axis=1)
            )
            for query_id, vector, is_candidate in zip(
                query_ids[start:], block, approx <= cutoffs[:, None]
            ):
                candidates = np.flatnonzero(is_candidate & (ids != query_id))
                distances = np.sqrt(np.square(vectors[candidates] - vector).sum(axis=1))
                nearest = np.lexsort((ids[candidates], distances))[:k]
                matches.append(
                    (
                        np.full(len(nearest), query_id),
                        candidates[nearest],
                        distances[nearest],
                    )
                )
    qids, indices, scores = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "query_id": qids,
            "vec_id": ids[indices],
            "score": scores,
            "part": rows["part"].take(indices),
        }
    )
