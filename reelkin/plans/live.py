"""Streaming job scenarios replayed from the message log: a normal run, restarts, and a model swap."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.training import train, train_from_csv
from reelkin.operators.ratings import append_live_events
from reelkin.operators.state import STATE_COLUMNS, explode_recommendations_with_titles
from reelkin.plans.inputs import prepare_csv_folder, create_store_path
from reelkin.sources.replay import Replay
from reelkin.sources.tables import read_table, read_tables
from reelkin.sources.users import UserStore
from reelkin.streaming.recommender import LiveRecommender, serve
from reelkin.workspace import run_concurrently

SECOND_DAY = datetime(2024, 1, 16, tzinfo=UTC)


def live_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed all viewers, process the full message log and return the final user state."""
    store, replay = _train_and_load_log(spark, data_dir)
    return _serve_all(replay, store, read_table(spark, data_dir, "viewers")).select(
        *STATE_COLUMNS
    )


def live_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final user state after starting from the stored state, stopping mid-stream and resuming."""
    store, replay = _train_and_load_log(spark, data_dir)
    UserStore(spark, store).overwrite(read_table(spark, data_dir, "watch_state"))
    return LiveRecommender(spark, store).consume(replay).select(*STATE_COLUMNS)


def live_restart_reseed(
    spark: SparkSession, data_dir: str, restart_at: datetime = SECOND_DAY
) -> DataFrame:
    """Return the final user state after a restart that resets all lists without reprocessing messages."""
    store, replay = _train_and_load_log(spark, data_dir, restart_at)
    viewers = read_table(spark, data_dir, "viewers")
    for _ in replay:
        with serve(
            replay.stream, store, batch_seconds=None, seed_viewers=viewers
        ) as query:
            query.wait()
    return UserStore(spark, store).read().select(*STATE_COLUMNS)


def live_model_swap(
    spark: SparkSession, data_dir: str, swap_at: datetime = SECOND_DAY
) -> DataFrame:
    """Publish a new model mid-stream and return the final user state, including the model that produced each list."""
    ratings, live_ratings, movies, viewers = read_tables(
        spark, data_dir, "ratings", "live_ratings", "movies", "viewers"
    )
    store, replay = _train_and_load_log(spark, data_dir, swap_at, model_name="old")
    with serve(replay.stream, store, batch_seconds=0, seed_viewers=viewers) as query:
        next(replay)
        query.drain()
        train(append_live_events(ratings, live_ratings), movies, store, name="new")
        next(replay)
        query.drain()
    return UserStore(spark, store).read()


def train_then_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the raw CSV files, process the message log and return recommendations with titles."""
    messages, viewers = read_tables(spark, data_dir, "live_messages", "viewers")
    store = create_store_path(spark)
    paths = [
        prepare_csv_folder(spark, data_dir, table)
        for table in ("rating_lines", "movie_lines")
    ]
    model, replay = run_concurrently(
        spark,
        lambda: train_from_csv(spark, *paths, store),
        lambda: Replay.evenly(messages),
    )
    return explode_recommendations_with_titles(
        _serve_all(replay, store, viewers), model.movies
    )


def _train_and_load_log(
    spark: SparkSession,
    data_dir: str,
    cut: datetime | None = None,
    model_name: str | None = None,
) -> tuple[str, Replay]:
    """Train a model on the rating history and return its store path and a replay of the message log."""
    ratings, movies, messages = read_tables(
        spark, data_dir, "ratings", "movies", "live_messages"
    )
    store = create_store_path(spark)
    _, replay = run_concurrently(
        spark,
        lambda: train(ratings, movies, store, name=model_name),
        lambda: Replay.cut_at(messages, [cut]) if cut else Replay.evenly(messages),
    )
    return store, replay


def _serve_all(replay: Replay, store: str, viewers: DataFrame) -> DataFrame:
    with serve(replay.stream, store, batch_seconds=0, seed_viewers=viewers) as query:
        for _ in replay:
            query.drain()
    return UserStore(viewers.sparkSession, store).read()
