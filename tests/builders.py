"""Builders that create small input DataFrames from literal rows. All test data is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from reelkin.sources import tables
from reelkin.sources.models import MOVIE_MEANS_SCHEMA

START = datetime(2024, 1, 15, tzinfo=UTC)
START_SECONDS = int(START.timestamp())


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_ratings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ratings DataFrame from ``(user_id, movie_id[, rating[, rated_at]])`` tuples."""
    return spark.createDataFrame(
        [(*row, *(None, None, 3.0, 1)[len(row) :]) for row in rows], tables.RATINGS
    )


def make_movies(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), tables.MOVIES_SCHEMA)


def make_means(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), MOVIE_MEANS_SCHEMA)


def make_state(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), tables.WATCH_STATE_SCHEMA)


def make_viewers(spark: SparkSession, user_ids: Iterable[int]) -> DataFrame:
    return spark.createDataFrame(
        [(user, None) for user in user_ids], tables.VIEWERS_SCHEMA
    )


def make_watched_pairs(
    spark: SparkSession, movies_by_user: dict[int, Iterable[int]]
) -> DataFrame:
    rows = [
        (user, movie) for user, movies in movies_by_user.items() for movie in movies
    ]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint")


def make_links(spark: SparkSession, neighbours: dict[int, Iterable[int]]) -> DataFrame:
    """Build a links DataFrame from a mapping of each popular movie to its neighbours in rank order."""
    rows = [
        (source, rank, movie, 0.5)
        for source, movies in neighbours.items()
        for rank, movie in enumerate(movies, 1)
    ]
    return spark.createDataFrame(
        rows, "popular_id bigint, rank int, movie_id bigint, jaccard double"
    )


def make_messages(
    spark: SparkSession, rows: Iterable[tuple[float, str | None]]
) -> DataFrame:
    """Build a messages DataFrame from ``(seconds after START, payload)`` tuples, assigning IDs in row order."""
    messages = [
        (message_id, timestamp_at(seconds), payload)
        for message_id, (seconds, payload) in enumerate(rows)
    ]
    return spark.createDataFrame(messages, tables.LIVE_MESSAGES_SCHEMA)


def make_events(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an events DataFrame from ``(event_id, user_id, movie_id, rating, rated_at, received_at)`` tuples.

    Both times are given in seconds after START.
    """
    events = [
        (
            *row[:4],
            None if row[4] is None else START_SECONDS + row[4],
            timestamp_at(row[5]),
        )
        for row in rows
    ]
    return spark.createDataFrame(events, tables.LIVE_RATINGS_SCHEMA)
