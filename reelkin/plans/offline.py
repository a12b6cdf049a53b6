"""Queries for the offline training job, its published tables, and the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelkin.jobs.training import train_from_csv
from reelkin.operators import catalog, ratings
from reelkin.operators.similarity import neighbours, to_wide
from reelkin.plans.inputs import (
    prepare_csv_folder,
    train_links_and_means,
    create_store_path,
)
from reelkin.sources.models import ModelStore
from reelkin.sources.tables import read_table, read_tables


def offline_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the CSV files and return the union of both published tables, tagged with ``table_name``."""
    paths = [
        prepare_csv_folder(spark, data_dir, table)
        for table in ("rating_lines", "movie_lines")
    ]
    model = train_from_csv(spark, *paths, create_store_path(spark))
    movies = model.movies.select(
        lit("movies").alias("table_name"), "movie_id", "title", "rating_avg"
    )
    similar = model.similar.withColumnRenamed("popular_id", "movie_id").withColumn(
        "table_name", lit("similar")
    )
    return movies.unionByName(similar, allowMissingColumns=True)


def movie_means_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``movies`` table with the mean rating and title of each rated movie in the catalog."""
    means = catalog.compute_movie_means(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
    return ModelStore(spark, create_store_path(spark)).publish_movies(means)


def similar_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``similar`` table with each popular movie's neighbours in wide format."""
    similar = to_wide(neighbours(read_table(spark, data_dir, "ratings")))
    return ModelStore(spark, create_store_path(spark)).publish_similar(similar)


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a list of similar movies for each popular movie, with titles and mean ratings."""
    return catalog.build_neighbour_lists(*train_links_and_means(spark, data_dir))


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that meet the minimum rating count for a neighbour list."""
    return ratings.popular_movies(read_table(spark, data_dir, "ratings"))


def movie_damped_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by damped mean (Bayesian average), which shrinks small samples towards the global mean."""
    return catalog.rank_by_damped_mean(read_table(spark, data_dir, "ratings"))


def movie_rater_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each movie to its raters, in blocks of 1,000."""
    return ratings.build_rater_blocks(read_table(spark, data_dir, "ratings"))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating history, including each movie's total rating count."""
    return ratings.build_user_histories(read_table(spark, data_dir, "ratings"))


def next_movie_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that users most often rate immediately after each movie."""
    return ratings.rank_next_movies(read_table(spark, data_dir, "ratings"))
