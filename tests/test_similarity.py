"""Check similarity scores and neighbour lists against hand-computed cases and a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin import SimilarityRules, workspace
from reelkin.operators import cooccurrence, lookups, stripes
from reelkin.operators.bundles import find_frequent_itemsets
from reelkin.operators.similarity import (
    from_wide,
    neighbours,
    compute_rating_correlations,
    scored_pairs,
    to_wide,
)
from tests.builders import make_ratings
from tests.comparison import assert_same_rows

# User 5 rates movie 10 twice.
HISTORIES = {
    1: [10, 20, 30],
    2: [10, 20, 30],
    3: [10, 20, 40],
    4: [20, 30, 40],
    5: [10, 10, 30],
    6: [50],
}
SMALL_INTERACTIONS = [
    (user, movie) for user, movies in HISTORIES.items() for movie in movies
]


def brute_force_pairs(rows: list[tuple], rules: SimilarityRules) -> list[tuple]:
    """Compute ``(a, b, n_a, n_b, n_common, jaccard)`` for each qualifying movie pair by brute force."""
    rows = [row for row in rows if None not in row]
    rows = rows if rules.count_repeats else list(set(rows))
    counts = Counter(movie for _, movie in rows)
    histories = defaultdict(list)
    for user, movie in sorted(rows):
        histories[user].append(movie)
    pair_counts = Counter(
        pair for movies in histories.values() for pair in combinations(movies, 2)
    )
    if rules.two_sided:
        pair_counts.update({(b, a): n for (a, b), n in pair_counts.items() if a != b})
    return [
        (
            a,
            b,
            counts[a],
            counts[b],
            n,
            n / (counts[a] + counts[b] - n) if counts[a] + counts[b] != n else 0.0,
        )
        for (a, b), n in pair_counts.items()
        if counts[a] >= rules.min_ratings and n >= rules.min_common
    ]


def brute_force_neighbours(rows: list[tuple], rules: SimilarityRules) -> list[tuple]:
    links_by_movie = defaultdict(list)
    for a, b, _, _, n, score in sorted(
        brute_force_pairs(rows, rules), key=lambda pair: (-pair[5], pair[1])
    ):
        links_by_movie[a].append((a, len(links_by_movie[a]) + 1, b, n, score))
    return [
        link for links in links_by_movie.values() for link in links[: rules.neighbours]
    ]


def make_edge_case_rows(seed: int) -> list[tuple]:
    """Generate rows with a hot movie, a heavy user, many duplicates, 64-bit boundary ids and null ids."""
    rng = random.Random(seed)
    movies = [-(2**63), -7, 0, *range(1, 40), 2**40, 2**63 - 1]
    rows = [
        (rng.randrange(60), rng.choice(movies[: rng.randrange(3, 45)]))
        for _ in range(400)
    ]
    rows += (
        [(user, 3) for user in range(200)]
        + [(-1, movie) for movie in movies]
        + [(7, 5)] * 150
    )
    return rows + [(None, 3), (4, None), (None, None)]


def test_duplicates_are_counted_and_pairs_are_keyed_by_lower_id(spark):
    links_df = neighbours(
        make_ratings(spark, SMALL_INTERACTIONS),
        SimilarityRules(min_ratings=3, min_common=2, neighbours=2),
    )
    assert_same_rows(
        links_df,
        [
            (10, 1, 30, 4, 0.8),
            (10, 2, 20, 3, 0.5),
            (20, 1, 30, 3, 0.6),
            (20, 2, 40, 2, 0.5),
        ],
    )


def test_ties_break_by_lower_id_with_distinct_raters(spark):
    links_df = neighbours(
        make_ratings(spark, SMALL_INTERACTIONS),
        SimilarityRules(3, 2, 2, count_repeats=False),
    )
    assert_same_rows(
        links_df,
        [
            (10, 1, 20, 3, 0.6),
            (10, 2, 30, 3, 0.6),
            (20, 1, 30, 3, 0.6),
            (20, 2, 40, 2, 0.5),
        ],
    )


def test_duplicates_create_self_pairs_that_can_score_outside_unit_interval(spark):
    rows = [(1, 4)] * 4 + [(2, 5)] * 5 + [(3, 6)] * 6
    pairs_df = scored_pairs(make_ratings(spark, rows), SimilarityRules(min_ratings=4))
    assert_same_rows(
        pairs_df, [(4, 4, 4, 4, 6, 3.0), (5, 5, 5, 5, 10, 0.0), (6, 6, 6, 6, 15, -5.0)]
    )


def test_wide_format_pads_with_nulls_and_converts_back_to_long(spark):
    links_df = neighbours(
        make_ratings(spark, SMALL_INTERACTIONS),
        SimilarityRules(min_ratings=3, min_common=2, neighbours=4),
    )
    wide_df = to_wide(links_df, 4).cache()
    assert wide_df.columns == ["popular_id", "item_1", "item_2", "item_3", "item_4"]
    assert_same_rows(
        wide_df,
        [
            (10, (30, 0.8), (20, 0.5), None, None),
            (20, (30, 0.6), (40, 0.5), None, None),
        ],
    )
    assert_same_rows(
        from_wide(wide_df),
        [(10, 1, 30, 0.8), (10, 2, 20, 0.5), (20, 1, 30, 0.6), (20, 2, 40, 0.5)],
    )


@pytest.mark.parametrize("rows", [SMALL_INTERACTIONS, []])
def test_no_neighbours_when_no_movie_meets_min_ratings(spark, rows):
    assert neighbours(make_ratings(spark, rows)).isEmpty()


@pytest.mark.parametrize(
    "rules",
    [
        SimilarityRules(min_ratings=12, min_common=2),
        SimilarityRules(
            min_ratings=1,
            min_common=1,
            neighbours=5,
            count_repeats=False,
            two_sided=True,
        ),
    ],
)
def test_splitting_hot_keys_preserves_results(spark, monkeypatch, configure, rules):
    monkeypatch.setattr(workspace, "BROADCAST_NUMBERS", 0)
    monkeypatch.setattr(lookups, "MOST_RATED", 5)
    monkeypatch.setattr(cooccurrence, "TILE_SIDE", 6)
    monkeypatch.setattr(cooccurrence, "PARTNERS_PER_PART", 20)
    for name, limit in {
        "ENTRIES_PER_CHUNK": 25,
        "PRODUCTS_PER_STEP": 16,
        "BASKETS_PER_PART": 30,
    }.items():
        monkeypatch.setattr(stripes, name, limit)
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rows = make_edge_case_rows(seed=1)
    assert_same_rows(
        scored_pairs(make_ratings(spark, rows), rules), brute_force_pairs(rows, rules)
    )
    assert_same_rows(
        neighbours(make_ratings(spark, rows), rules),
        brute_force_neighbours(rows, rules),
    )


@settings(max_examples=200, deadline=None)
@given(
    entries=st.lists(
        st.tuples(
            st.integers(0, 5), st.integers(-4, 8), st.integers(0, 3), st.integers(0, 3)
        )
    ),
    two_sided=st.booleans(),
    batch_size=st.integers(1, 9),
    parts=st.integers(1, 4),
)
def test_stripe_multiplier_and_reducer_match_brute_force(
    entries, two_sided, batch_size, parts
):
    expected = Counter()
    for basket_a, a, left_weight, _ in entries:
        for basket_b, b, _, right_weight in entries:
            expected[a, b] += (
                left_weight
                * right_weight
                * (basket_a == basket_b and (two_sided or a <= b))
            )

    column_names = ["basket", "item", "lead_n", "trail_n"]
    columns = np.array(sorted(entries), np.int64).reshape(-1, 4).T
    table = pa.table(
        {**dict(zip(column_names, columns)), "size": np.ones(len(entries), np.int64)}
    )
    partial_stripes = list(
        stripes.StripeMultiplier(["basket"], ["n"], two_sided, False, parts)(
            table.to_batches(batch_size)
        )
    )
    result = []
    if partial_stripes:
        sorted_stripes = pa.Table.from_batches(partial_stripes).sort_by(
            [("item_a", "ascending"), ("part", "ascending")]
        )
        batches = stripes.StripeReducer(["n"], 2, None)(
            sorted_stripes.to_batches(batch_size)
        )
        result = [
            (row["item_a"], row["item_b"], row["n"])
            for batch in batches
            for row in batch.to_pylist()
        ]
    assert sorted(result) == sorted(
        (*pair, n) for pair, n in expected.items() if n >= 2
    )


def test_correlation_uses_latest_ratings_and_is_null_for_zero_variance(spark):
    rows = [(user, 1, float(user), 5) for user in (1, 2, 3)] + [
        (user, 2, 5.0 - user, 5) for user in (1, 2, 3)
    ]
    rows += [(user, 3, 3.3, 5) for user in (1, 2, 3)] + [
        (1, 2, 0.5, 4),
        (1, 2, 0.5, None),
        (2, 2, 9.0, 6),
    ]
    result_df = compute_rating_correlations(
        make_ratings(spark, rows), SimilarityRules(min_ratings=3)
    )
    assert_same_rows(result_df, [(1, 2, 3, -1.0), (1, 3, 3, None), (2, 3, 3, None)])


@pytest.mark.parametrize("size", [2, 4])
def test_frequent_itemsets_match_brute_force(spark, size):
    rows = [row for row in make_edge_case_rows(seed=2) if None not in row]
    counts = Counter(movie for _, movie in rows)
    histories = defaultdict(set)
    for user, movie in rows:
        if counts[movie] >= 10:
            histories[user].add(movie)
    itemset_counts = Counter(
        itemset
        for movies in histories.values()
        for itemset in combinations(sorted(movies), size)
    )
    expected = [(itemset, n) for itemset, n in itemset_counts.items() if n >= 3]
    assert expected
    assert_same_rows(
        find_frequent_itemsets(
            make_ratings(spark, rows), size, min_users=3, min_ratings=10
        ),
        expected,
    )
