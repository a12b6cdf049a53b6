"""Movie catalog transformations for titles and mean ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, struct, try_divide

from reelkin.functions.lists import collect_in_order
from reelkin.functions.scores import round_score, is_in_rating_range
from reelkin.operators.ranking import with_rank
from reelkin.workspace import materialize, materialize_with_metrics


def distinct_catalog_ids(movies: DataFrame) -> DataFrame:
    """Return the catalog's distinct non-null movie ids."""
    return movies.select("movie_id").filter(isnotnull("movie_id")).distinct()


def compute_movie_means(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, rating_avg, title)`` for each distinct title of each rated movie in the catalog.

    Ratings are aggregated before the catalog join to avoid skew from heavily rated movies.
    """
    means = ratings.groupBy("movie_id").agg(avg("rating").alias("rating_avg"))
    return means.join(movies.select("movie_id", "title").distinct(), "movie_id")


def deduplicate_titles(means: DataFrame) -> DataFrame:
    """Deduplicate the means to one row per movie, keeping the lexicographically smallest non-null title."""
    return means.groupBy("movie_id").agg(
        F.max("rating_avg").alias("rating_avg"), F.min("title").alias("title")
    )


def enrich_catalog_links(links: DataFrame, means: DataFrame) -> DataFrame:
    """Add each neighbour's ``rating_avg`` and ``title``, dropping self-links and movies not in the catalog."""
    return links.filter(col("movie_id") != col("popular_id")).join(
        materialize(deduplicate_titles(means)), "movie_id"
    )


def build_neighbour_lists(links: DataFrame, means: DataFrame) -> DataFrame:
    """Return ``(popular_id, title, shelf)``, where ``shelf`` lists the movie's valid neighbours in rank order."""
    neighbour = struct("movie_id", "title", "rating_avg", "jaccard")
    neighbour_lists = (
        enrich_catalog_links(links, means)
        .groupBy("popular_id")
        .agg(collect_in_order(neighbour, "rank").alias("shelf"))
    )
    titles = deduplicate_titles(means).select(
        col("movie_id").alias("popular_id"), "title"
    )
    return neighbour_lists.join(titles, "popular_id", "left").select(
        "popular_id", "title", "shelf"
    )


def rank_by_damped_mean(ratings: DataFrame, prior_weight: float = 25) -> DataFrame:
    """Rank all movies by Bayesian average, adding ``prior_weight`` pseudo-ratings at the global mean."""
    valid_ratings = ratings.filter(
        isnotnull("movie_id") & is_in_rating_range(col("rating"))
    )
    movie_totals, global_stats = materialize_with_metrics(
        valid_ratings.groupBy("movie_id").agg(
            count("*").alias("n_ratings"), F.sum("rating").alias("total")
        ),
        mean=try_divide(F.sum("total"), F.sum("n_ratings")),
    )
    total = col("total")
    n_ratings = col("n_ratings")
    damped_means = movie_totals.select(
        "movie_id",
        "n_ratings",
        (total / n_ratings).alias("rating_avg"),
        (
            (total + prior_weight * lit(global_stats["mean"]))
            / (n_ratings + prior_weight)
        ).alias("damped_avg"),
    )
    return with_rank(damped_means, [round_score("damped_avg").desc(), "movie_id"])
