"""Input helpers shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.catalog import compute_movie_means
from reelkin.operators.similarity import neighbours
from reelkin.operators.state import explode_watch_lists
from reelkin.sources.csv_files import restore_files
from reelkin.sources.tables import read_table, read_tables
from reelkin.workspace import (
    materialize,
    run_concurrently,
    repartition_for_fanout,
    create_work_path,
)


def create_store_path(spark: SparkSession) -> str:
    """Return a new directory path for the tables written by a single query run."""
    return create_work_path(spark, "store")


def prepare_csv_folder(spark: SparkSession, data_dir: str, lines_table: str) -> str:
    """Restore CSV files from a table of raw lines and return their directory."""
    return restore_files(read_table(spark, data_dir, lines_table))


def load_watched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored watch lists into ``(user_id, movie_id)`` pairs."""
    return explode_watch_lists(
        repartition_for_fanout(read_table(spark, data_dir, "watch_state"), "user_id")
    )


def train_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the neighbour table from the rating history, materialized to provide size statistics for join planning."""
    return materialize(neighbours(read_table(spark, data_dir, "ratings")))


def train_links_and_means(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Build the neighbour and mean-rating tables concurrently from the rating history."""
    return run_concurrently(
        spark,
        lambda: train_links(spark, data_dir),
        lambda: materialize(
            compute_movie_means(*read_tables(spark, data_dir, "ratings", "movies"))
        ),
    )
