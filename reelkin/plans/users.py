"""Queries that seed, merge, look up, refresh and audit stored user state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs import maintenance
from reelkin.jobs.training import train
from reelkin.operators.audits import audit_state
from reelkin.operators.state import look_up
from reelkin.plans.inputs import create_store_path
from reelkin.sources.messages import get_accepted_messages
from reelkin.sources.tables import read_tables
from reelkin.sources.users import UserStore


def state_enrol_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored state, adding empty state for viewers who have none."""
    state, viewers = read_tables(spark, data_dir, "watch_state", "viewers")
    return maintenance.enrol_viewers(
        state, viewers, UserStore(spark, create_store_path(spark))
    )


def watch_list_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored watch lists with the backlog of live ratings appended."""
    state, live_ratings = read_tables(spark, data_dir, "watch_state", "live_ratings")
    return maintenance.merge_backlog(
        state, live_ratings, UserStore(spark, create_store_path(spark))
    )


def active_user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored state of users who appear in the pending messages."""
    state, messages = read_tables(spark, data_dir, "watch_state", "live_messages")
    return look_up(state, get_accepted_messages(messages))


def recommend_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model and refresh the stored recommendation lists, marking each as replaced, emptied or kept."""
    state, ratings, movies = read_tables(
        spark, data_dir, "watch_state", "ratings", "movies"
    )
    store_path = create_store_path(spark)
    model = train(ratings, movies, store_path)
    return maintenance.refresh_recommendations(
        state, model, UserStore(spark, store_path)
    ).drop("model")


def recommend_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill recommendations for every user in the rating history and save them as user state."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    store_path = create_store_path(spark)
    return maintenance.backfill(
        ratings, train(ratings, movies, store_path), UserStore(spark, store_path)
    )


def state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the stored state for each user."""
    return audit_state(
        *read_tables(spark, data_dir, "watch_state", "viewers", "movies")
    )
