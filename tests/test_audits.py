"""Test the data quality audits reviewed before training or publishing."""

from __future__ import annotations

from reelkin.operators import audits
from tests.builders import (
    START,
    make_events,
    make_movies,
    make_ratings,
    make_state,
    make_viewers,
)
from tests.comparison import assert_same_rows


def ranked(spark, movies_by_user: dict[int, list[int]]):
    rows = [
        (user, rank, movie)
        for user, movies in movies_by_user.items()
        for rank, movie in enumerate(movies, 1)
    ]
    return spark.createDataFrame(rows, "user_id bigint, rank int, movie_id bigint")


def test_rating_can_fail_multiple_checks(spark):
    rows = [
        (1, 1, 4.0, 5),
        (1, 1, 4.0, 5),
        (1, 1, 4.25, 0),
        (None, 9, None, None),
        (7, None, float("nan"), 5),
    ]
    actual = audits.audit_ratings(
        make_ratings(spark, rows),
        make_movies(spark, [(1, "a")] * 2),
        make_viewers(spark, [1]),
    )
    failed_once = [
        "null_user",
        "null_movie",
        "null_rating",
        "unlisted_movie",
        "unknown_user",
        "exact_repeat",
    ]
    failed_twice = ["off_scale", "no_time", "repeat_pair"]
    assert_same_rows(
        actual,
        [(check, 1, 0.2) for check in failed_once]
        + [(check, 2, 0.4) for check in failed_twice],
    )


def test_audit_state_reports_only_invalid_users(spark):
    state = make_state(
        spark, [(1, [1], [2]), (2, [1, 1, None], [1, 9, 9, None]), (3, None, None)]
    )
    assert_same_rows(
        audits.audit_state(
            state, make_viewers(spark, [1, 2]), make_movies(spark, [(1, "a"), (2, "b")])
        ),
        [
            (2, "null_entry", 2),
            (2, "repeat_watched", 1),
            (2, "recommends_watched", 1),
            (2, "recommends_unlisted", 1),
        ]
        + [(3, "not_viewer", 1), (3, "null_list", 2)],
    )


def test_compare_recommendations_classifies_each_change_type(spark):
    old = ranked(spark, {1: [5, 6], 2: [5, 6], 3: [5, 6], 4: [5]})
    new = ranked(spark, {1: [5, 6], 2: [6, 5], 3: [7, 7, 5], 5: [8]})
    assert_same_rows(
        audits.compare_recommendations(old, new),
        [
            (1, [5, 6], [5, 6], 0, 0, "same"),
            (2, [5, 6], [6, 5], 0, 0, "reordered"),
            (3, [5, 6], [7, 7, 5], 1, 1, "changed"),
            (4, [5], [], 0, 1, "lost"),
            (5, [], [8], 1, 0, "gained"),
        ],
    )


def test_rating_shift_alert_requires_min_distinct_users(spark):
    history = make_ratings(
        spark, [(user, movie, 4.0) for user in range(8) for movie in (1, 2, 3)]
    )
    new_ratings = (
        [(user, 1, 1.0) for user in range(8)]
        + [(0, 2, 1.0)] * 8
        + [(user, 3, 3.5) for user in range(8)]
    )
    new_ratings += [(None, 3, 1.0), (9, 3, None), (9, 3, 7.0)]
    events = make_events(
        spark, [(index, *row, 0, index) for index, row in enumerate(new_ratings)]
    )
    assert_same_rows(
        audits.detect_rating_shifts(history, events, min_users=5),
        [
            (1, START.date(), 8, 1.0, 4.0, -12.0, True),
            (3, START.date(), 8, 3.5, 4.0, -2.0, False),
        ],
    )
