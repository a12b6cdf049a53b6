"""Evaluate the catalog coverage and predictive accuracy of recommendations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    try_divide,
)

from reelkin.functions.lists import or_empty, concat_distinct
from reelkin.operators.catalog import distinct_catalog_ids
from reelkin.operators.ranking import with_rank, with_running_totals
from reelkin.operators.ratings import (
    PAIR,
    drop_null_ids,
    count_ratings_per_movie,
    filter_valid_ratings,
    get_watched_pairs,
)
from reelkin.operators.recommend import (
    select_unseen_from_ranking,
    join_neighbours,
    recommend,
)
from reelkin.operators.similarity import neighbours
from reelkin.settings import DEFAULT_RULES, LIST_LENGTH, SimilarityRules
from reelkin.workspace import (
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

PREDICTION_RULES = replace(
    DEFAULT_RULES, neighbours=20, count_repeats=False, two_sided=True
)


def compute_exposure(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank all catalog movies by users reached, with their cumulative share of recommendation slots."""
    exposure = (
        recommendations.groupBy(*PAIR)
        .agg(F.min("rank").alias("best"))
        .groupBy("movie_id")
        .agg(count("*").alias("n_users"), count_if(col("best") == 1).alias("n_first"))
    )
    counts, metrics = materialize_with_metrics(
        distinct_catalog_ids(movies).join(exposure, "movie_id", "left").fillna(0),
        places=expr("zeroifnull(sum(n_users))"),
    )
    ranked = with_running_totals(
        counts, [desc("n_users"), "movie_id"], rank=lit(1), places="n_users"
    )
    return ranked.withColumn(
        "cumulative_share", try_divide("places", lit(metrics["places"]))
    ).drop("places")


def uptake(state: DataFrame, events: DataFrame) -> DataFrame:
    """For each movie, count the users who had it as a stored, unwatched recommendation and how many then watched it."""
    unwatched = array_except(concat_distinct("recommend_list"), or_empty("movie_list"))
    return (
        state.select("user_id", explode(unwatched).alias("movie_id"))
        .join(get_watched_pairs(events).withColumn("taken", lit(True)), PAIR, "left")
        .groupBy("movie_id")
        .agg(count("*").alias("n_offered"), count("taken").alias("n_taken"))
        .withColumn("uptake", col("n_taken") / col("n_offered"))
    )


def compute_ranking_metrics(
    recommendations: DataFrame, targets: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return one row with hit rate, precision, recall and mean reciprocal rank over the users who have targets."""
    best_ranks = recommendations.groupBy(*PAIR).agg(F.min("rank").alias("rank"))
    user_stats = (
        targets.join(best_ranks, PAIR, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("targets"),
            count("rank").alias("hits"),
            F.min("rank").alias("best"),
        )
    )
    n_users = count("*")
    n_hits = coalesce(F.sum("hits"), lit(0))
    return user_stats.agg(
        n_users.alias("n_users"),
        n_hits.alias("n_hits"),
        try_divide(count("best"), n_users).alias("hit_rate"),
        try_divide(n_hits, k * n_users).alias(f"precision_at_{k}"),
        try_divide(n_hits, F.sum("targets")).alias(f"recall_at_{k}"),
        avg(coalesce(1 / col("best"), lit(0.0))).alias("mrr"),
    )


def evaluate_holdout(
    history: DataFrame,
    later: DataFrame,
    links: DataFrame,
    mean_ratings: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Evaluate the recommender (``similar``) and a ``most_rated`` baseline on known users' later, held-out ratings."""
    active_users = materialize(drop_null_ids(later).select("user_id").distinct())
    watched, popularity_ranking = run_concurrently(
        history.sparkSession,
        lambda: materialize(
            get_watched_pairs(history.join(active_users, "user_id", "left_semi"))
        ),
        lambda: with_rank(
            count_ratings_per_movie(history), [desc("n_ratings"), "movie_id"], "place"
        ).drop("n_ratings"),
    )
    known_users = materialize(watched.select("user_id").distinct())
    targets = materialize(
        get_watched_pairs(later.join(known_users, "user_id", "left_semi")).join(
            watched, PAIR, "left_anti"
        )
    )
    recommendations_by_method = {
        "similar": recommend(watched, links, mean_ratings, k),
        "most_rated": select_unseen_from_ranking(
            known_users.withColumn("n_wanted", lit(k)), watched, popularity_ranking, k
        ),
    }
    model_metrics, baseline_metrics = (
        compute_ranking_metrics(recommendations, targets, k).select(
            lit(method).alias("method"), "*"
        )
        for method, recommendations in recommendations_by_method.items()
    )
    return model_metrics.unionByName(baseline_metrics)


def predict_from_neighbours(
    ratings: DataFrame,
    query_pairs: DataFrame,
    rules: SimilarityRules = PREDICTION_RULES,
) -> DataFrame:
    """Return ``(user_id, movie_id, n_used, predicted)`` for each distinct pair in ``query_pairs``.

    The prediction is the similarity-weighted average of the user's mean ratings of the movie's neighbours.
    It falls back to the movie's mean rating if the user rated none of them.
    """
    query_pairs = get_watched_pairs(query_pairs)
    links = materialize(
        neighbours(ratings, rules).select("popular_id", "movie_id", "jaccard")
    )
    user_ratings = (
        filter_valid_ratings(ratings).groupBy(*PAIR).agg(avg("rating").alias("opinion"))
    )
    weighted_avg = try_divide(F.sum(col("opinion") * col("jaccard")), F.sum("jaccard"))
    # Users rate few of a movie's neighbours, so filter to those before joining the similarity scores.
    personalized = (
        join_neighbours(query_pairs, links.drop("jaccard"))
        .join(user_ratings, PAIR)
        .join(links, ["popular_id", "movie_id"])
        .groupBy("user_id", col("popular_id").alias("movie_id"))
        .agg(count("*").alias("n_used"), weighted_avg.alias("personal"))
    )
    mean_ratings = materialize_lookup_table(
        filter_valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(avg("rating").alias("general"))
    )
    return (
        query_pairs.join(personalized, PAIR, "left")
        .join(mean_ratings, "movie_id", "left")
        .select(*PAIR, "n_used", coalesce("personal", "general").alias("predicted"))
        .fillna({"n_used": 0})
    )
