"""Queries that generate and evaluate recommendations for stored users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.training import train
from reelkin.operators import audits, evaluation, recommend
from reelkin.operators.ratings import PAIR, popular_movies, append_live_events
from reelkin.operators.similarity import from_wide
from reelkin.operators.timeline import build_recommendation_timeline
from reelkin.plans.inputs import (
    train_links_and_means,
    create_store_path,
    load_watched_pairs,
    train_links,
)
from reelkin.plans.offline import similar_table_publish
from reelkin.sources.messages import get_accepted_messages
from reelkin.sources.tables import read_table, read_tables
from reelkin.workspace import run_concurrently


def recommendation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate distinct candidates for each watch list from the published ``similar`` table."""
    links = from_wide(similar_table_publish(spark, data_dir))
    return recommend.generate_candidates(
        load_watched_pairs(spark, data_dir), links
    ).select(*PAIR, "n_sources", "watched")


def recommend_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the three highest-rated unwatched neighbours of each stored user's watched movies."""
    return recommend.recommend(
        load_watched_pairs(spark, data_dir), *train_links_and_means(spark, data_dir)
    )


def recommend_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each stored user's top three unwatched candidates by summed similarity."""
    movies = read_table(spark, data_dir, "movies")
    return recommend.recommend_by_similarity(
        load_watched_pairs(spark, data_dir), train_links(spark, data_dir), movies
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three movies per viewer, falling back to the highest-rated popular movies."""
    viewers, ratings = read_tables(spark, data_dir, "viewers", "ratings")
    watched = load_watched_pairs(spark, data_dir)
    links, means = train_links_and_means(spark, data_dir)
    fallback_ranking = recommend.rank_popular_by_rating(popular_movies(ratings), means)
    return recommend.fill_from_ranking(
        viewers, recommend.recommend(watched, links, means), watched, fallback_ranking
    )


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each recommendation with the most similar movie the user has watched."""
    return recommend.explain_recommendations(
        load_watched_pairs(spark, data_dir), *train_links_and_means(spark, data_dir)
    )


def recommendation_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the streaming job's recommendations after each five-second micro-batch from the message log."""
    messages, viewers = read_tables(spark, data_dir, "live_messages", "viewers")
    events = get_accepted_messages(messages).join(viewers, "user_id", "left_semi")
    return build_recommendation_timeline(
        events, *train_links_and_means(spark, data_dir)
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by how often they are recommended, including those with no exposure."""
    return evaluation.compute_exposure(
        recommend_top3(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each movie was watched in the live feed after being recommended."""
    return evaluation.uptake(
        *read_tables(spark, data_dir, "watch_state", "live_ratings")
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the recommender against a most-rated baseline, using the later live ratings as the holdout set."""
    ratings, live_ratings = read_tables(spark, data_dir, "ratings", "live_ratings")
    return evaluation.evaluate_holdout(
        ratings, live_ratings, *train_links_and_means(spark, data_dir)
    )


def neighbour_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the live ratings from each user's own ratings of similar movies."""
    return evaluation.predict_from_neighbours(
        *read_tables(spark, data_dir, "ratings", "live_ratings")
    )


def movie_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the top 100 stored users who have not watched it, ranked by summed similarity."""
    return recommend.rank_prospects(
        load_watched_pairs(spark, data_dir), train_links(spark, data_dir)
    )


def recommendation_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored user's recommendations before and after retraining with the live ratings."""
    ratings, live_ratings, movies = read_tables(
        spark, data_dir, "ratings", "live_ratings", "movies"
    )
    models = run_concurrently(
        spark,
        lambda: train(ratings, movies, create_store_path(spark)),
        lambda: train(
            append_live_events(ratings, live_ratings), movies, create_store_path(spark)
        ),
    )
    watched = load_watched_pairs(spark, data_dir)
    return audits.compare_recommendations(
        *(recommend.recommend(watched, model.links, model.movies) for model in models)
    )
