"""Tests for generating recommendations from watch lists and updating stored user state."""

from __future__ import annotations

import contextlib
import io
import random
import re

from reelkin.operators import recommend, state
from reelkin.operators.catalog import compute_movie_means
from reelkin.operators.evaluation import compute_exposure, compute_ranking_metrics
from reelkin.operators.timeline import build_recommendation_timeline
from reelkin.workspace import materialize, repartition_for_fanout
from tests.builders import (
    timestamp_at,
    make_events,
    make_links,
    make_means,
    make_movies,
    make_ratings,
    make_state,
    make_viewers,
    make_watched_pairs,
)
from tests.comparison import assert_same_rows

RANKED_SCHEMA = "user_id bigint, rank int, movie_id bigint"
NEIGHBOURS = {10: [30, 20], 20: [30, 40], 60: [99]}
MEAN_RATINGS = [
    (10, 4.0, "A"),
    (20, 3.5, "B"),
    (30, 3.625, "C"),
    (40, 2.75, "D"),
    (50, 4.0, "E"),
]


def test_means_count_every_rating_once_per_distinct_title(spark):
    ratings_df = make_ratings(
        spark,
        [
            (1, 1, 4.0),
            (1, 1, 4.0),
            (None, 1, 7.0),
            (2, 2, None),
            (3, 3, 1.0),
            (4, None, 1.0),
        ],
    )
    movies_df = make_movies(
        spark,
        [
            (1, "x"),
            (1, "x"),
            (1, "X"),
            (1, None),
            (2, "y"),
            (4, "unrated"),
            (None, "no id"),
        ],
    )
    assert_same_rows(
        compute_movie_means(ratings_df, movies_df),
        [(1, 5.0, "x"), (1, 5.0, "X"), (1, 5.0, None), (2, None, "y")],
    )


def test_top_k_is_applied_after_excluding_watched_movies(spark):
    watched_df = make_watched_pairs(spark, {1: [10], 2: [10, 20], 3: [10, 20, 30]})
    result_df = recommend.recommend(
        watched_df, make_links(spark, NEIGHBOURS), make_means(spark, MEAN_RATINGS), k=1
    )
    assert_same_rows(
        result_df,
        [(1, 1, 30, "C", 3.625), (2, 1, 30, "C", 3.625), (3, 1, 40, "D", 2.75)],
    )


def test_ties_and_nulls_are_ordered_deterministically(spark):
    titles = [(3, 1.0, None), (3, 1.0, "é"), (3, 1.0, "Z")]
    means_df = make_means(
        spark, [(2, None, "a"), *titles, (4, 1.0, "a"), (5, 2.0, "z")]
    )
    result_df = recommend.recommend(
        make_watched_pairs(spark, {1: [1]}),
        make_links(spark, {1: [2, 3, 4, 5, 6]}),
        means_df,
        k=9,
    )
    ranked = [(row.movie_id, row.title) for row in result_df.orderBy("rank").collect()]
    assert ranked == [(5, "z"), (3, "Z"), (3, "é"), (3, None), (4, "a"), (2, "a")]


def test_refresh_replaces_empties_or_keeps_recommendation_lists(spark):
    state_df = make_state(
        spark,
        [
            (1, [10, None, 10], [7]),
            (2, [10, 20, 30, 40], [7]),
            (3, [50], [7, None]),
            (4, [60], None),
            (5, None, [7]),
        ],
    )
    new_lists_df = recommend.build_recommendation_lists(
        state.explode_watch_lists(state_df),
        make_links(spark, NEIGHBOURS),
        make_means(spark, MEAN_RATINGS),
    )
    assert_same_rows(
        state.refresh_recommend_lists(state_df, new_lists_df, "m").select(
            "user_id", "recommend_list", "model", "outcome"
        ),
        [
            (1, [30, 20], "m", "replaced"),
            (2, [], "m", "emptied"),
            (3, [7, None], None, "kept"),
            (4, None, None, "kept"),
            (5, [7], None, "kept"),
        ],
    )


def test_extend_watch_lists_appends_in_arrival_order_and_is_idempotent(spark):
    state_df = make_state(spark, [(1, [5, None, 4, 5], [9]), (2, None, None)])
    events_df = make_events(
        spark,
        [
            (3, 1, 7, None, 0, 2),
            (2, 1, 8, 1.0, 0, 2),
            (9, 1, 6, 1.0, 0, 1),
            (4, 1, 4, 1.0, 0, 0),
            (5, 1, 6, 1.0, 0, 3),
        ]
        + [(6, 1, None, 1.0, 0, 0), (7, 3, 1, 1.0, 0, 0)],
    )
    merged_df = state.extend_watch_lists(
        state_df, state.collect_incoming_movies(events_df, "event_id"), "left"
    )
    assert_same_rows(merged_df, [(1, [5, 4, 6, 8, 7], [9], 3), (2, [], None, 0)])
    replayed_df = state.extend_watch_lists(
        merged_df, state.collect_incoming_movies(events_df, "event_id"), "left"
    )
    assert_same_rows(replayed_df, [(1, [5, 4, 6, 8, 7], [9], 0), (2, [], None, 0)])


def test_enrol_preserves_existing_state(spark):
    enrolled_df = state.enrol(
        make_state(spark, [(1, [2, None], None), (7, [], [3])]),
        make_viewers(spark, [1, 2]),
    )
    assert_same_rows(
        enrolled_df,
        [(1, [2, None], None, False), (7, [], [3], False), (2, [], [], True)],
    )


def test_fallback_ranking_fills_lists_even_when_mostly_watched(spark):
    ranking_df = spark.createDataFrame(
        [(100 + rank, rank) for rank in range(1, 31)], "movie_id bigint, place bigint"
    )
    watched_df = make_watched_pairs(
        spark, {1: range(101, 128), 2: range(101, 130), 3: [102]}
    )
    personalized_df = spark.createDataFrame([(3, 1, 101), (3, 2, 101)], RANKED_SCHEMA)
    filled_df = recommend.fill_from_ranking(
        make_viewers(spark, [1, 2, 3]), personalized_df, watched_df, ranking_df
    )
    assert_same_rows(
        filled_df,
        [
            (1, 1, 128, "chart"),
            (1, 2, 129, "chart"),
            (1, 3, 130, "chart"),
            (2, 1, 130, "chart"),
        ]
        + [(3, 1, 101, "similar"), (3, 2, 103, "chart"), (3, 3, 104, "chart")],
    )


def test_timeline_matches_recomputing_recommendations_after_each_batch(spark):
    rng = random.Random(3)
    links = {movie: rng.sample(range(45), 3) for movie in range(30)}
    means = {movie: rng.randrange(5) / 2 for movie in range(40)}
    messages = [
        (rng.choice([1, 1, 1, 2, 3]), rng.randrange(45), rng.randrange(900))
        for _ in range(260)
    ]
    expected = []
    for user, batch in {(user, second // 5) for user, _, second in messages}:
        watched = {
            movie
            for sender, movie, second in messages
            if sender == user and second // 5 <= batch
        }
        candidates = {
            neighbour for movie in watched for neighbour in links.get(movie, [])
        } & set(means)
        top_movies = sorted(
            candidates - watched, key=lambda movie: (-means[movie], movie)
        )[:3]
        if candidates:
            expected.append(
                (
                    timestamp_at(batch * 5),
                    user,
                    len(watched),
                    [(movie, f"#{movie}") for movie in top_movies],
                )
            )

    events_df = make_events(
        spark,
        [
            (n, user, movie, 1.0, 0, second)
            for n, (user, movie, second) in enumerate(messages)
        ],
    )
    means_df = make_means(
        spark, [(movie, mean, f"#{movie}") for movie, mean in means.items()]
    )
    assert_same_rows(
        build_recommendation_timeline(events_df, make_links(spark, links), means_df),
        expected,
    )


def test_ranking_metrics_include_users_without_recommendations(spark):
    recommendations_df = spark.createDataFrame(
        [(1, 2, 5), (1, 3, 5), (1, 1, 9), (4, 1, 5)], RANKED_SCHEMA
    )
    assert_same_rows(
        compute_ranking_metrics(
            recommendations_df, make_watched_pairs(spark, {1: [5, 6], 2: [5, 7]})
        ),
        [(2, 1, 0.5, 1 / 6, 0.25, 0.25)],
    )
    assert_same_rows(
        compute_ranking_metrics(recommendations_df, make_watched_pairs(spark, {})),
        [(0, 0, None, None, None, None)],
    )


def test_exposure_shares_are_null_without_recommendations(spark):
    empty_df = spark.createDataFrame([], RANKED_SCHEMA)
    movies_df = make_movies(spark, [(2, "a"), (2, "b"), (1, None), (None, "c")])
    assert_same_rows(
        compute_exposure(empty_df, movies_df), [(1, 0, 0, 1, None), (2, 0, 0, 2, None)]
    )


def test_prospects_exclude_existing_viewers_and_rank_by_summed_similarity(spark):
    watched_df = make_watched_pairs(spark, {1: [10], 2: [10, 20], 3: [10, 30], 4: [20]})
    result_df = recommend.rank_prospects(
        watched_df, make_links(spark, NEIGHBOURS), k=2
    ).filter("movie_id = 30")
    assert_same_rows(result_df, [(30, 1, 2, 1.0, 2), (30, 2, 1, 0.5, 1)])


def test_watch_lists_partitioned_by_user_are_not_reshuffled(spark):
    state_df = repartition_for_fanout(
        make_state(spark, [(1, [10], None), (2, [10, 20, 30], None)]), "user_id"
    )
    links_df = materialize(make_links(spark, NEIGHBOURS))
    means_df = materialize(make_means(spark, MEAN_RATINGS))
    result_df = recommend.recommend(
        state.explode_watch_lists(state_df), links_df, means_df, k=1
    )
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        result_df.explain()
    assert not re.search(
        r"Exchange hashpartitioning\(user_id.*ENSURE_REQUIREMENTS", plan.getvalue()
    )
    assert_same_rows(result_df, [(1, 1, 30, "C", 3.625), (2, 1, 40, "D", 2.75)])
