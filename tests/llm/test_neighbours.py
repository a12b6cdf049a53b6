"""Test the approximate nearest-neighbour index against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelkin.llm import neighbours, queries
from reelkin.llm.neighbours import build_index
from reelkin.llm.routing import partition_graph, build_knn_graph
from tests.comparison import assert_same_rows
from tests.llm.helpers import read_table_rows, with_conflicting_columns


def make_embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


def generate_clustered_vectors(n_points: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return (
        4 * rng.normal(size=(20, 16))[np.arange(n_points) % 20]
        + rng.normal(size=(n_points, 16))
    ).astype("f4")


def compute_recall(results, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@10, asserting that each list is complete, sorted and has exact distances. IDs are row indices."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        ranks, ids, scores = zip(
            *sorted(row[1:] for row in results if row["query_id"] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and sorted(zip(scores, ids)) == list(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    assert len(results) == 10 * len(query_ids)
    return hits / len(results)


def test_recall_on_sample_embeddings(spark, small_tables):
    vectors = np.array(
        [row["embedding"] for row in read_table_rows(small_tables, "embeddings")]
    )
    results = queries.embedding_neighbours(spark, small_tables).collect()
    assert compute_recall(results, vectors, range(0, len(vectors), 100)) >= 0.9


def test_high_recall_with_few_probes_on_skewed_clusters(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", 16 * 60)
    vectors = generate_clustered_vectors(3_000)
    vectors[::3] = vectors[0]
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings, sample_size=1_500)
    assert (
        index.rows.count() == 3_000
        and index.n_probes <= len(index.router.biases) / 4
        and index.recall >= 0.98
    )
    assert (
        compute_recall(
            index.search(embeddings.filter("vec_id % 10 = 0")).collect(),
            vectors,
            range(0, 3_000, 10),
        )
        >= 0.95
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = generate_clustered_vectors(2_000)
    graph = build_knn_graph(points)
    partition_ids = partition_graph(points, graph, 10)
    assert (
        190
        <= np.bincount(partition_ids).min()
        <= np.bincount(partition_ids).max()
        <= 210
    )
    assert (partition_ids[graph] == partition_ids[:, None]).mean() >= 0.95


def test_search_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings = with_conflicting_columns(
        make_embeddings(spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)])
    )
    assert_same_rows(
        build_index(embeddings).search(embeddings.filter("vec_id NOT IN (2, 3)")),
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_empty_when_index_has_no_other_vectors(spark, rows):
    assert (
        build_index(make_embeddings(spark, rows))
        .search(make_embeddings(spark, [(0, [1.0])]))
        .isEmpty()
    )
