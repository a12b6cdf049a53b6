"""Approximate aggregations and similarity searches that trade a bounded error for much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import lookalikes, sketches
from reelkin.plans.inputs import create_store_path
from reelkin.sources.store import Table
from reelkin.sources.tables import read_table, read_tables


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per movie in the historical, live and combined ratings from stored sketches."""
    sources = dict(
        zip(
            ("history", "live"), read_tables(spark, data_dir, "ratings", "live_ratings")
        )
    )
    stored = Table(spark, f"{create_store_path(spark)}/audiences").overwrite(
        sketches.build_audience_sketches(sources)
    )
    return sketches.estimate_audience_sizes(stored, list(sources))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the rating count per user and per movie."""
    return sketches.estimate_activity_quantiles(read_table(spark, data_dir, "ratings"))


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs co-rated by at least 0.2% of users."""
    return sketches.find_frequent_pairs(read_table(spark, data_dir, "ratings"))


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly similar movies across the catalog, including less popular ones."""
    return lookalikes.find_similar_movies(read_table(spark, data_dir, "ratings"))


def approx_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that rated nearly identical sets of movies."""
    return lookalikes.find_lookalike_users(read_table(spark, data_dir, "ratings"))


def lookalike_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate accounts so that all but one per cluster can be excluded from training."""
    return lookalikes.find_account_rings(read_table(spark, data_dir, "ratings"))
