"""Ingestion, upserts and data quality checks for the input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs import maintenance, training
from reelkin.operators import audits
from reelkin.plans.inputs import prepare_csv_folder, create_store_path
from reelkin.sources.csv_files import MOVIES_CSV, RATINGS_CSV
from reelkin.sources.tables import read_tables


def ratings_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed lines of the ratings CSV files as typed rows."""
    return RATINGS_CSV.read(spark, prepare_csv_folder(spark, data_dir, "rating_lines"))


def movies_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed lines of the catalog CSV files as typed rows."""
    return MOVIES_CSV.read(spark, prepare_csv_folder(spark, data_dir, "movie_lines"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV line that training rejects, with the rejection reason."""
    lines = read_tables(spark, data_dir, "rating_lines", "movie_lines")
    return training.quarantine_lines(*lines, create_store_path(spark))


def ratings_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming CSV batch into the existing ratings, keeping one row per user and movie."""
    existing, lines = read_tables(spark, data_dir, "ratings", "rating_lines")
    return maintenance.upsert_ratings_batch(
        existing, RATINGS_CSV.accepted(lines), create_store_path(spark)
    )


def catalog_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming CSV batch into the existing catalog and report the changes."""
    existing, lines = read_tables(spark, data_dir, "movies", "movie_lines")
    return maintenance.upsert_catalog_batch(
        existing, MOVIES_CSV.accepted(lines), create_store_path(spark)
    )


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that fail each data quality check."""
    return audits.audit_ratings(
        *read_tables(spark, data_dir, "ratings", "movies", "viewers")
    )


def catalog_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report movies that are missing from or duplicated in the mean-rating table, with the reason."""
    return audits.audit_catalog_join(*read_tables(spark, data_dir, "ratings", "movies"))


def rating_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each movie's daily live ratings deviate from its historical baseline."""
    return audits.detect_rating_shifts(
        *read_tables(spark, data_dir, "ratings", "live_ratings")
    )
