"""Filter the rating history and aggregate it by movie, by user or by both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from reelkin.functions.lists import collect_sorted
from reelkin.functions.scores import is_in_rating_range
from reelkin.operators.lookups import MovieCountLookup
from reelkin.operators.ranking import top_k, with_lead, with_running_totals
from reelkin.operators.tiles import compute_group_stats
from reelkin.settings import DEFAULT_RULES
from reelkin.workspace import materialize, run_concurrently, compute_num_partitions

PAIR = ["user_id", "movie_id"]
# Maximum number of ratings per user to sort in a single task.
ROWS_PER_SEQUENCE = 100_000
# Each task groups, sorts and counts its rows at once, which needs many times more memory than Spark's size estimate.
SEQUENCED_ROWS_PER_TASK = 500_000


def drop_null_ids(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``movie_id``."""
    return ratings.filter("user_id IS NOT NULL AND movie_id IS NOT NULL")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a rating within the valid range."""
    return drop_null_ids(ratings).filter(is_in_rating_range(col("rating")))


def get_watched_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs."""
    return drop_null_ids(ratings).select(*PAIR).distinct()


def count_ratings_per_movie(ratings: DataFrame) -> DataFrame:
    """Return ``(movie_id, n_ratings)``, counting all rows with non-null ids, including duplicates."""
    return drop_null_ids(ratings).groupBy("movie_id").agg(count("*").alias("n_ratings"))


def popular_movies(
    ratings: DataFrame, min_ratings: int = DEFAULT_RULES.min_ratings
) -> DataFrame:
    """Return the rating counts of movies with enough ratings to get a neighbour list."""
    return count_ratings_per_movie(ratings).filter(col("n_ratings") >= min_ratings)


def append_live_events(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Append deduplicated live events to the history. They are materialized because training reads them repeatedly."""
    return ratings.unionByName(
        materialize(
            events.select("event_id", *ratings.columns).distinct().drop("event_id")
        )
    )


def get_latest_per_user(ratings: DataFrame, limit: int) -> DataFrame:
    """Return each user's ``limit`` most recent rows, treating null timestamps as the oldest."""
    order_by = [desc_nulls_last("rated_at"), "movie_id"]
    return top_k(drop_null_ids(ratings), ["user_id"], order_by, limit).drop("rank")


def build_user_histories(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, n_entries, history)``: all of a user's ratings, each with its movie's rating count."""
    return (
        MovieCountLookup(count_ratings_per_movie(ratings))
        .attach_to(drop_null_ids(ratings))
        .groupBy("user_id")
        .agg(
            count("*").alias("n_entries"),
            collect_sorted("movie_id", "rating", "n_ratings").alias("history"),
        )
    )


def build_rater_blocks(ratings: DataFrame, block_size: int = 1000) -> DataFrame:
    """Return ``(movie_id, block_no, n_ratings, raters)``: each movie's ratings sorted by user and split into blocks.

    No group exceeds ``block_size``. Most movies fit in one block; the rest use a distributed sort.
    """
    movie_counts = MovieCountLookup(count_ratings_per_movie(ratings))
    entries = movie_counts.attach_to(
        drop_null_ids(ratings).select("movie_id", "user_id", "rating")
    )
    fits_in_block = col("n_ratings") <= block_size
    single_blocks = (
        entries.filter(fits_in_block)
        .groupBy("movie_id", lit(0).alias("block_no"), "n_ratings")
        .agg(collect_sorted("user_id", "rating").alias("raters"))
    )
    split_blocks = _split_into_blocks(
        entries.filter(~fits_in_block).drop("n_ratings"),
        movie_counts.table.filter(~fits_in_block),
        block_size,
    )
    return single_blocks.unionByName(split_blocks)


def _split_into_blocks(
    entries: DataFrame, movies: DataFrame, block_size: int
) -> DataFrame:
    """Split each movie's entries into blocks of at most ``block_size``.

    Duplicates are run-length encoded for the shuffle, and a running total gives each run's offset within its movie.
    """
    runs = entries.groupBy(*entries.columns).count()
    runs, movies = run_concurrently(
        entries.sparkSession,
        lambda: with_running_totals(runs, entries.columns, run_end="count"),
        lambda: materialize(
            with_running_totals(movies, ["movie_id"], movie_end="n_ratings")
        ),
    )
    end = col("run_end") - (col("movie_end") - col("n_ratings"))
    start = end - col("count")
    block_start = col("block_no").cast("bigint") * block_size
    n_copies = (
        (least(end, block_start + block_size) - greatest(start, block_start))
        .cast("int")
        .alias("copies")
    )
    block_numbers = sequence(
        floor(start / block_size), floor((end - 1) / block_size)
    ).cast("array<int>")
    raters_expr = "flatten(transform(runs, run -> array_repeat(struct(run.user_id, run.rating), run.copies))) AS raters"
    return (
        runs.join(movies, "movie_id")
        .withColumn("block_no", explode(block_numbers))
        .groupBy("movie_id", "block_no", "n_ratings")
        .agg(collect_sorted("user_id", "rating", n_copies).alias("runs"))
        .selectExpr("movie_id", "block_no", "n_ratings", raters_expr)
    )


def get_first_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, first_at)``: each distinct pair with its earliest rating timestamp."""
    return (
        drop_null_ids(ratings).groupBy(*PAIR).agg(F.min("rated_at").alias("first_at"))
    )


def get_first_ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Return :func:`get_first_ratings` partitioned by user, using one shuffle.

    Only users with very many ratings are deduplicated before that shuffle.
    """
    df = drop_null_ids(ratings).select(*PAIR, "rated_at")
    user_stats = compute_group_stats(df, ["user_id"], ROWS_PER_SEQUENCE)
    if user_stats.any_large:
        df = user_stats.small(df).union(get_first_ratings(user_stats.large(df)))
    n_partitions = compute_num_partitions(
        ratings.sparkSession, user_stats.n_rows / SEQUENCED_ROWS_PER_TASK
    )
    return get_first_ratings(df.repartition(n_partitions, "user_id"))


def rank_next_movies(ratings: DataFrame, min_users: int = 3, k: int = 3) -> DataFrame:
    """Return ``(movie_id, rank, next_id, n_users, share)``: the movies most often rated directly after each movie.

    Each movie appears once in a user's sequence, at its earliest timestamped rating. ``share`` is relative to all
    transitions from the movie, including rare ones.
    """
    user_transitions = _with_next_movie(
        drop_null_ids(ratings).filter("rated_at > 0")
    ).filter("next_id IS NOT NULL")
    transitions = user_transitions.groupBy("movie_id", "next_id").agg(
        count("*").alias("n_users")
    )
    # Rare transitions only count towards the total, so they are merged into one row per movie.
    frequent_next_id = when(col("n_users") >= min_users, col("next_id")).alias(
        "next_id"
    )
    transitions = materialize(
        transitions.groupBy("movie_id", frequent_next_id).agg(
            F.sum("n_users").alias("n_users")
        )
    )
    totals = transitions.groupBy("movie_id").agg(F.sum("n_users").alias("n_departures"))
    return (
        top_k(
            transitions.filter("next_id IS NOT NULL"),
            ["movie_id"],
            [desc("n_users"), "next_id"],
            k,
        )
        .join(totals, "movie_id")
        .selectExpr(
            "movie_id", "rank", "next_id", "n_users", "n_users / n_departures AS share"
        )
    )


def _with_next_movie(dated_ratings: DataFrame) -> DataFrame:
    """Return :func:`get_first_ratings` with a ``next_id`` column.

    Typical users need one shuffle; users with very many ratings are spread across tasks to avoid skew.
    """
    user_stats = compute_group_stats(dated_ratings, ["user_id"], ROWS_PER_SEQUENCE)
    order_by = ["first_at", "movie_id"]
    next_id = lead("movie_id").over(Window.partitionBy("user_id").orderBy(*order_by))
    n_partitions = compute_num_partitions(
        dated_ratings.sparkSession, user_stats.n_rows / SEQUENCED_ROWS_PER_TASK
    )
    transitions = get_first_ratings(
        user_stats.small(dated_ratings).repartition(n_partitions, "user_id")
    ).withColumn("next_id", next_id)
    if user_stats.any_large:
        transitions = transitions.unionByName(
            with_lead(
                get_first_ratings(user_stats.large(dated_ratings)),
                "user_id",
                order_by,
                "movie_id",
                "next_id",
            )
        )
    return transitions
