"""User state: one row ``(user_id, movie_list, recommend_list)`` per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    size,
    when,
)

from reelkin.functions.lists import (
    collect_in_order,
    empty_id_array,
    or_empty,
    concat_distinct,
)
from reelkin.operators.ranking import top_k
from reelkin.operators.ratings import PAIR, get_first_ratings_by_user, drop_null_ids
from reelkin.operators.recommend import limit_titles_per_movie
from reelkin.settings import LIST_LENGTH

STATE_COLUMNS = ["user_id", "movie_list", "recommend_list"]


def create_empty_state(viewers: DataFrame) -> DataFrame:
    """Create a state row with empty watch and recommendation lists for each viewer."""
    return viewers.select(
        "user_id",
        empty_id_array().alias("movie_list"),
        empty_id_array().alias("recommend_list"),
    )


def enrol(state: DataFrame, viewers: DataFrame) -> DataFrame:
    """Append empty state for viewers missing from ``state``, flagging the new rows as ``seeded``."""
    new_users = create_empty_state(
        viewers.join(state, "user_id", "left_anti")
    ).withColumn("seeded", lit(True))
    return state.withColumn("seeded", lit(False)).unionByName(
        new_users, allowMissingColumns=True
    )


def explode_watch_lists(state: DataFrame) -> DataFrame:
    """Explode the watch lists into distinct, non-null ``(user_id, movie_id)`` rows.

    Partition ``state`` by user first to avoid another shuffle when recommending with a broadcast model.
    """
    return state.select(
        "user_id", explode(concat_distinct("movie_list")).alias("movie_id")
    )


def look_up(state: DataFrame, events: DataFrame) -> DataFrame:
    """Return the state of each user in ``events``, with their event count as ``n_messages``."""
    return state.join(
        events.groupBy("user_id").agg(count("*").alias("n_messages")), "user_id"
    )


def collect_incoming_movies(events: DataFrame, tie_breaker: str) -> DataFrame:
    """Return ``(user_id, arrived)``: each user's distinct movies, ordered by first ``received_at`` and ``tie_breaker``.

    Events are deduplicated before aggregation, so the array is never larger than the merged watch list.
    """
    order_cols = ["received_at", tie_breaker]
    first_events = top_k(
        drop_null_ids(events).select(*PAIR, *order_cols), PAIR, order_cols, 1
    )
    return first_events.groupBy("user_id").agg(
        collect_in_order(col("movie_id"), *order_cols).alias("arrived")
    )


def extend_watch_lists(state: DataFrame, incoming: DataFrame, how: str) -> DataFrame:
    """Append the output of :func:`collect_incoming_movies` to the watch lists and deduplicate them.

    ``n_added`` counts the new movies. ``how`` is the join type: ``left`` returns all existing users,
    ``inner`` only those with incoming movies, and ``right`` all users with incoming movies, existing or new.
    """
    merged = concat_distinct("movie_list", "arrived")
    n_added = (size(merged) - size(concat_distinct("movie_list"))).cast("bigint")
    return (
        state.join(incoming, "user_id", how)
        .withColumns({"movie_list": merged, "n_added": n_added})
        .drop("arrived")
    )


def refresh_recommend_lists(
    state: DataFrame, updates: DataFrame, model: str
) -> DataFrame:
    """Update the stored movie ids from ``(user_id, recommendations)`` rows and record the ``model`` used.

    ``outcome`` is ``replaced``, ``emptied``, or ``kept`` if the user has no update.
    """
    movie_ids = col("recommendations.movie_id")
    stored_model = col("model") if "model" in state.columns else lit(None)
    updated_cols = {
        "recommend_list": coalesce(movie_ids, "recommend_list"),
        "model": when(movie_ids.isNull(), stored_model).otherwise(model),
        "outcome": when(movie_ids.isNull(), "kept")
        .when(size(movie_ids) == 0, "emptied")
        .otherwise("replaced"),
    }
    return state.join(updates, "user_id", "left").withColumns(updated_cols)


def build_watch_lists(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_list)`` with each user's distinct movies, ordered by first rating time."""
    movies = collect_in_order(col("movie_id"), "first_at")
    return (
        get_first_ratings_by_user(ratings)
        .groupBy("user_id")
        .agg(movies.alias("movie_list"))
    )


def with_recommend_lists(
    watch_lists: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Add ``recommend_list``: the user's recommended movie ids in rank order, or an empty array if there are none."""
    ids = recommendations.groupBy("user_id").agg(
        collect_in_order(col("movie_id"), "rank").alias("recommend_list")
    )
    return watch_lists.join(ids, "user_id", "left").withColumn(
        "recommend_list", or_empty("recommend_list")
    )


def explode_recommendations_with_titles(
    state: DataFrame, means: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Explode the stored recommendations into ``(user_id, rank, movie_id, title, rating_avg)`` rows.

    A repeated id represents a movie with multiple titles, so its n-th occurrence is joined to its n-th title.
    """
    entries = state.select(
        "user_id",
        "recommend_list",
        posexplode("recommend_list").alias("place", "movie_id"),
    )
    rank = col("place") + 1
    title_no = size(
        F.filter(F.slice("recommend_list", 1, rank), lambda x: x == col("movie_id"))
    )
    return (
        entries.withColumn("title_no", title_no)
        .join(limit_titles_per_movie(means, k), ["movie_id", "title_no"])
        .select("user_id", rank.alias("rank"), "movie_id", "title", "rating_avg")
    )
