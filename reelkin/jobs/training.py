"""Offline training job that builds and publishes a model from ratings and a movie catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.catalog import compute_movie_means
from reelkin.operators.similarity import neighbours, to_wide
from reelkin.settings import DEFAULT_RULES, SimilarityRules
from reelkin.sources.csv_files import (
    MOVIES_CSV,
    RATINGS_CSV,
    CsvLayout,
    get_rejected_lines,
)
from reelkin.sources.models import Model, ModelStore
from reelkin.sources.store import Table
from reelkin.workspace import materialize


def train(
    ratings: DataFrame,
    movies: DataFrame,
    store_path: str,
    rules: SimilarityRules = DEFAULT_RULES,
    name: str | None = None,
) -> Model:
    """Train, publish and return a model, overwriting the ``movies`` and ``similar`` tables in ``store_path``."""
    similar = to_wide(neighbours(ratings, rules), rules.neighbours)
    return ModelStore(ratings.sparkSession, store_path).publish(
        compute_movie_means(ratings, movies), similar, name
    )


def train_from_csv(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    store_path: str,
    rules: SimilarityRules = DEFAULT_RULES,
    name: str | None = None,
    catalog_layout: CsvLayout = MOVIES_CSV,
    archived_ratings: DataFrame | None = None,
) -> Model:
    """Train on CSV files, skipping malformed lines, plus any ``archived_ratings`` from the stream.

    The ratings are parsed once and reused for both tables.
    """
    ratings = materialize(RATINGS_CSV.read(spark, ratings_path).drop("rated_at"))
    if archived_ratings is not None:
        ratings = ratings.union(archived_ratings.select(*ratings.columns))
    return train(
        ratings, catalog_layout.read(spark, movies_path), store_path, rules, name
    )


def quarantine_lines(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    store_path: str,
    catalog_layout: CsvLayout = MOVIES_CSV,
) -> DataFrame:
    """Overwrite ``quarantine/csv`` with the lines that training rejects and the reason for each."""
    quarantine = Table(rating_lines.sparkSession, f"{store_path}/quarantine/csv")
    return quarantine.overwrite(
        get_rejected_lines(rating_lines, movie_lines, catalog_layout)
    )
