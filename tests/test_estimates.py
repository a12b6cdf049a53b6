"""Test the error bounds of approximate aggregations and similarity searches against exact DuckDB results."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from reelkin.operators import lookalikes
from reelkin.operators.lookalikes import find_account_rings, find_similar_sets
from reelkin.operators.sketches import (
    estimate_activity_quantiles,
    estimate_audience_sizes,
    build_audience_sketches,
    find_frequent_pairs,
)
from reelkin.plans import estimates
from reelkin.plans.inputs_sql import EVENTS, RATINGS_WITH_IDS, WATCHED_PAIRS
from tests.builders import make_ratings
from tests.comparison import assert_same_rows, connect


def exact_similar_sets(
    data_dir: str, set_id_col: str, element_col: str, min_size: int, threshold: float
) -> dict:
    rows = connect(data_dir).sql(
        f"""
        WITH members AS (
            SELECT *, count(*) OVER (PARTITION BY {set_id_col}) AS size FROM {WATCHED_PAIRS} QUALIFY size >= {min_size})
        SELECT a.{set_id_col}, b.{set_id_col}, count(*), count(*) / (a.size + b.size - count(*)) AS jaccard
        FROM members a JOIN members b ON a.{element_col} = b.{element_col} AND a.{set_id_col} < b.{set_id_col}
        GROUP BY a.{set_id_col}, b.{set_id_col}, a.size, b.size HAVING jaccard >= {threshold}"""
    )
    return {(a, b): (n_common, jaccard) for a, b, n_common, jaccard in rows.fetchall()}


def test_finds_similar_movies_with_high_recall(spark, small_tables):
    expected = exact_similar_sets(small_tables, "movie_id", "user_id", 20, 0.3)
    actual = estimates.approx_similar_pairs(spark, small_tables).collect()
    assert all(
        expected[a, b][1] == pytest.approx(estimate) for a, b, estimate in actual
    )
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected) > 0


def test_finds_lookalike_users_with_high_recall(spark, small_tables):
    expected = exact_similar_sets(small_tables, "user_id", "movie_id", 10, 0.8)
    actual = estimates.approx_lookalike_users(spark, small_tables).collect()
    assert all(
        expected[a, b] == (n_common, jaccard) for a, b, n_common, jaccard in actual
    )
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected) > 0


def test_similar_sets_include_exact_and_near_duplicate_pairs(spark):
    base = set(range(20))
    sets = {-5: base, 3: base, 2**40: base, 7: base | {99}, 1: base | {99}}
    sets |= {8: set(range(50, 70)), 9: {1, 2}, 10: {1, 2}}
    members = spark.createDataFrame(
        [(i, e) for i, s in sets.items() for e in s], "set_id bigint, element bigint"
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations([-5, 1, 3, 7, 2**40], 2)
    ]
    assert_same_rows(
        find_similar_sets(members, min_size=10, threshold=0.8, band_size=8), expected
    )


def test_account_rings_include_exact_and_transitive_near_duplicates(spark):
    histories = {
        5: range(20),
        2**40: range(20),
        -3: range(1, 21),
        8: range(2, 22),
        9: range(3, 23),
    }
    histories |= {
        20: range(50, 60),
        21: [*range(50, 60), 50],
        22: range(55, 65),
        30: [1, 2],
        31: [1, 2],
    }
    rows = [(user, movie) for user, movies in histories.items() for movie in movies] + [
        (None, 1),
        (22, None),
    ]
    expected = [(user, -3, 5) for user in (5, 2**40, -3, 8, 9)] + [
        (20, 20, 2),
        (21, 20, 2),
    ]
    assert_same_rows(find_account_rings(make_ratings(spark, rows)), expected)


def test_near_duplicate_accounts_form_one_ring_with_linear_candidate_count(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = lookalikes._verify
    monkeypatch.setattr(
        lookalikes,
        "_verify",
        lambda candidates, *args: candidate_counts.append(candidates.count())
        or original_verify(candidates, *args),
    )
    movie_id_expr = "explode(array_append(sequence(1L, 20L), id + 99)) AS movie_id"
    ratings = spark.range(5_000).selectExpr("id AS user_id", movie_id_expr)
    assert_same_rows(
        find_account_rings(ratings).groupBy("ring_id", "n_accounts").count(),
        [(0, 5_000, 5_000)],
    )
    assert sum(candidate_counts) <= 6 * 5_000


def test_account_rings_group_only_lookalike_accounts(spark, small_tables):
    expected = exact_similar_sets(small_tables, "user_id", "movie_id", 10, 0.8)
    ring_by_user = {
        user: ring
        for user, ring, _ in estimates.lookalike_account_rings(
            spark, small_tables
        ).collect()
    }
    assert set(ring_by_user) <= {user for pair in expected for user in pair}
    assert (
        sum(ring_by_user.get(a, a) == ring_by_user.get(b, b) for a, b in expected)
        >= 0.97 * len(expected)
        > 0
    )


def test_frequent_pairs_match_exact_counts(spark, small_tables):
    expected = connect(small_tables).sql(
        f"""
        SELECT a.movie_id, b.movie_id, count(*)
        FROM {WATCHED_PAIRS} a JOIN {WATCHED_PAIRS} b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
        GROUP BY ALL HAVING count(*) * 500 >= (SELECT count(DISTINCT user_id) FROM {RATINGS_WITH_IDS})"""
    )
    assert_same_rows(
        estimates.approx_heavy_pairs(spark, small_tables), expected.fetchall()
    )


def test_frequent_pairs_support_threshold_is_inclusive(spark):
    ratings = make_ratings(
        spark,
        [
            (1, 5),
            (1, 5),
            (1, 6),
            (1, 7),
            (2, 5),
            (2, 6),
            (3, 7),
            (4, 8),
            (None, 5),
            (9, None),
        ],
    )
    assert_same_rows(find_frequent_pairs(ratings, min_share=0.5), [(5, 6, 2)])


def test_audience_estimates_are_within_tolerance(spark, small_tables):
    exact_counts = connect(small_tables).sql(f"""
        SELECT movie_id, count(DISTINCT user_id) FILTER (NOT live), count(DISTINCT user_id) FILTER (live),
            count(DISTINCT user_id)
        FROM (
            SELECT user_id, movie_id, false AS live FROM {RATINGS_WITH_IDS}
            UNION ALL SELECT user_id, movie_id, true FROM {EVENTS})
        GROUP BY movie_id ORDER BY movie_id""")
    expected = np.array(exact_counts.fetchall())
    actual = np.array(
        sorted(estimates.approx_distinct_raters(spark, small_tables).collect())
    )
    assert (actual[:, 0] == expected[:, 0]).all()
    assert (np.abs(actual - expected) <= 0.05 * expected + (expected > 0)).all()


def test_audience_union_deduplicates_users_across_sources(spark):
    sources = {
        "old": make_ratings(spark, [(1, 5), (1, 5), (2, 5), (None, 6)]),
        "new": make_ratings(spark, [(2, 5), (0, 7)]),
    }
    assert_same_rows(
        estimate_audience_sizes(build_audience_sketches(sources), list(sources)),
        [(5, 2, 1, 2), (7, 0, 1, 1)],
    )


def test_quantiles_are_within_rank_error_bound(spark, small_tables):
    rows = estimates.approx_activity_quantiles(spark, small_tables).collect()
    assert len(rows) == 14
    for entity_type, per_mille, n_members, value in rows:
        exact_counts = connect(small_tables).sql(
            f"SELECT count(*) AS n FROM {RATINGS_WITH_IDS} GROUP BY {entity_type}_id ORDER BY n"
        )
        counts = np.array(exact_counts.fetchall()).ravel()
        ranks = np.flatnonzero(counts == value) + 1
        assert n_members == len(counts)
        assert (
            np.abs(ranks - n_members * per_mille / 1000).min() <= n_members / 10_000 + 1
        )
        assert per_mille < 1000 or value == counts[-1]


def test_quantiles_ignore_rows_with_null_user_or_movie_id(spark):
    assert estimate_activity_quantiles(
        make_ratings(spark, [(None, 1), (1, None)])
    ).isEmpty()
