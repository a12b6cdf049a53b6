"""Queries that run the auxiliary streaming jobs, each over a replay of its input feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.training import train
from reelkin.plans.inputs import create_store_path
from reelkin.sources.replay import Replay
from reelkin.sources.tables import read_table, read_tables
from reelkin.streaming.activity import FeedHealth, TrendingMovies, ViewingSessions
from reelkin.streaming.landing import (
    InstantSimilar,
    MessageArchiver,
    MessageDecoder,
    RetryFilter,
)
from reelkin.streaming.recommender import WatchListUpdater
from reelkin.streaming.statistics import LiveMeans, LivePairCounts, NewlyPopular
from reelkin.workspace import run_concurrently


def _create_message_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.evenly(read_table(spark, data_dir, "live_messages"))


def _create_rating_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.evenly(read_table(spark, data_dir, "live_ratings"))


def _seed_and_consume(
    job: WatchListUpdater | LiveMeans | NewlyPopular, data_dir: str, seed_table: str
) -> DataFrame:
    seed = read_table(job.spark, data_dir, seed_table)
    _, replay = run_concurrently(
        job.spark,
        lambda: job.seed(seed),
        lambda: _create_rating_replay(job.spark, data_dir),
    )
    return job.consume(replay)


def live_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the user and movie ids from each message, or mark it as rejected."""
    return MessageDecoder(spark, create_store_path(spark)).consume(
        _create_message_replay(spark, data_dir)
    )


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive accepted messages as typed ratings and read them back from their daily partitions."""
    return MessageArchiver(spark, create_store_path(spark)).consume(
        _create_message_replay(spark, data_dir)
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, ignored and applied messages per five-second window."""
    job = FeedHealth(
        spark, create_store_path(spark), read_table(spark, data_dir, "viewers")
    )
    return job.consume(_create_message_replay(spark, data_dir))


def stream_instant_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to its movie's neighbours in the published model."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    store = create_store_path(spark)
    _, replay = run_concurrently(
        spark,
        lambda: train(ratings, movies, store),
        lambda: _create_message_replay(spark, data_dir),
    )
    return InstantSimilar(spark, store).consume(replay)


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live ratings, dropping client retries and replays."""
    return RetryFilter(spark, create_store_path(spark)).consume(
        _create_rating_replay(spark, data_dir)
    )


def stream_watch_list_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert watch lists from the stream, creating state for unknown users."""
    return _seed_and_consume(
        WatchListUpdater(spark, create_store_path(spark)), data_dir, "watch_state"
    )


def stream_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating over the historical and live ratings."""
    return _seed_and_consume(
        LiveMeans(spark, create_store_path(spark)), data_dir, "ratings"
    )


def stream_newly_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live rating event at which each movie reached the popularity threshold."""
    return _seed_and_consume(
        NewlyPopular(spark, create_store_path(spark)), data_dir, "ratings"
    )


def stream_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and Jaccard similarity from the live ratings only."""
    return LivePairCounts(spark, create_store_path(spark)).consume(
        _create_rating_replay(spark, data_dir)
    )


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most watched movies in each 24-hour sliding window."""
    return TrendingMovies(spark, create_store_path(spark)).consume(
        _create_rating_replay(spark, data_dir)
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's live ratings into sessions."""
    return ViewingSessions(spark, create_store_path(spark)).consume(
        _create_rating_replay(spark, data_dir)
    )
