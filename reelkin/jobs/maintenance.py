"""Offline table maintenance: batch upserts and bulk updates to the streaming job's user state.

Each job overwrites its table and returns the new rows with a column recording the outcome for each row.
Tables support only a single writer, so stop the streaming job before changing its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import size, when

from reelkin.operators import deliveries, state
from reelkin.operators.recommend import (
    limit_titles_per_movie,
    recommend,
    build_recommendation_lists,
)
from reelkin.settings import LIST_LENGTH
from reelkin.sources.models import Model
from reelkin.sources.store import Table
from reelkin.sources.users import UserStore
from reelkin.workspace import materialize, repartition_for_fanout


def upsert_ratings_batch(
    existing: DataFrame, updates: DataFrame, store_path: str
) -> DataFrame:
    """Upsert a batch into the ``ratings`` table, keeping the latest rating per user and movie."""
    return Table(existing.sparkSession, f"{store_path}/ratings").overwrite(
        deliveries.merge_ratings(existing, updates)
    )


def upsert_catalog_batch(
    existing: DataFrame, updates: DataFrame, store_path: str
) -> DataFrame:
    """Upsert a batch into the ``catalog`` table, replacing existing titles with incoming ones."""
    return Table(existing.sparkSession, f"{store_path}/catalog").overwrite(
        deliveries.merge_catalog(existing, updates)
    )


def enrol_viewers(
    user_state: DataFrame, viewers: DataFrame, user_store: UserStore
) -> DataFrame:
    """Initialize empty state for new viewers so that the streaming job stops ignoring them."""
    return user_store.overwrite(state.enrol(user_state, viewers))


def merge_backlog(
    user_state: DataFrame, events: DataFrame, user_store: UserStore
) -> DataFrame:
    """Merge a backlog of rating events into the watch lists of existing users."""
    return user_store.overwrite(
        state.extend_watch_lists(
            user_state, state.collect_incoming_movies(events, "event_id"), "left"
        )
    )


def refresh_recommendations(
    user_state: DataFrame, model: Model, user_store: UserStore, k: int = LIST_LENGTH
) -> DataFrame:
    """Recompute every stored recommendation list with a retrained model."""
    user_state = repartition_for_fanout(user_state, "user_id")
    new_lists = build_recommendation_lists(
        state.explode_watch_lists(user_state),
        model.links,
        limit_titles_per_movie(model.movies, k),
        k,
    )
    return user_store.overwrite(
        state.refresh_recommend_lists(user_state, new_lists, model.name).drop(
            "recommendations"
        )
    )


def backfill(
    ratings: DataFrame, model: Model, user_store: UserStore, k: int = LIST_LENGTH
) -> DataFrame:
    """Write the initial state for every user in the rating history, and return their ranked recommendations."""
    user_state = repartition_for_fanout(
        materialize(state.build_watch_lists(ratings)), "user_id"
    )
    recommendations = materialize(
        recommend(state.explode_watch_lists(user_state), model.links, model.movies, k)
    )
    user_state = state.with_recommend_lists(user_state, recommendations)
    user_store.overwrite(
        user_state.withColumn("model", when(size("recommend_list") > 0, model.name))
    )
    return recommendations
