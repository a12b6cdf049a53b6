"""Graph algorithm tests on topologies missing from the sample tables: long chains, cycles and hubs."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np

from reelkin.operators import graph
from tests.builders import make_links, make_means, make_ratings, make_watched_pairs
from tests.comparison import assert_same_rows


def test_long_chain_with_random_ids_is_one_connected_component(spark):
    chain = random.Random(0).sample(range(100, 160), 60)
    links = {a: [b] for a, b in pairwise(chain)} | {1: [1], 7: [5, 6], 5: [7]}
    expected = [(movie, 100, 60) for movie in chain] + [
        (1, 1, 1),
        (5, 5, 3),
        (6, 5, 3),
        (7, 5, 3),
    ]
    assert_same_rows(graph.connected_components(make_links(spark, links)), expected)


def test_pagerank_matches_exact_solution_with_cycles_and_dangling_nodes(spark):
    links = {0: [1, 2], 1: [2, 1], 2: [0, 3], 4: [4], 5: [2]}
    transition_matrix = np.full((6, 6), 1 / 6)
    for source, targets in links.items():
        if successors := [target for target in targets if target != source]:
            transition_matrix[:, source] = np.isin(range(6), successors) / len(
                successors
            )
    scores = np.linalg.solve(np.eye(6) - 0.3 * transition_matrix, np.full(6, 0.7 / 6))
    expected = zip(range(6), [1, 1, 3, 1, 0, 0], scores.tolist())
    assert_same_rows(graph.pagerank(make_links(spark, links), damping=0.3), expected)


def test_traversal_crosses_uncatalogued_movies_and_terminates_on_cycles(spark):
    links_df = make_links(spark, {1: [2], 2: [3], 3: [4, 5, 1], 5: [6], 6: [5, 7]})
    means_df = make_means(
        spark,
        [
            (1, 1.0, "a"),
            (4, None, "b"),
            (5, 2.0, "c"),
            (5, 2.0, "d"),
            (6, 3.0, "e"),
            (7, 5.0, "f"),
        ],
    )
    result_df = graph.recommend_by_hops(
        make_watched_pairs(spark, {1: [1], 2: [5, 7], 3: [9]}), links_df, means_df, k=3
    )
    assert_same_rows(
        result_df,
        [(1, 1, 5, 3, 2.0), (1, 2, 4, 3, None), (1, 3, 6, 4, 3.0), (2, 1, 6, 1, 3.0)],
    )


def test_pruning_cascades_along_chain_and_preserves_bipartite_core(spark):
    core = [(user, movie) for user in (1, 2) for movie in (1, 2)]
    chain = [(3, 2), (3, 3), (4, 3), (4, 4), (5, 4), (5, 4)]
    result_df = graph.find_bipartite_core(
        make_ratings(spark, core + chain), min_movies=2, min_users=2
    )
    assert_same_rows(
        result_df, [("user", 1, 2), ("user", 2, 2), ("movie", 1, 2), ("movie", 2, 2)]
    )
