"""Upsert an incoming batch of ratings or titles into the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, every, isnotnull, lit, struct, when

from reelkin.operators.ratings import PAIR, drop_null_ids


def _union_with_source_flag(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    return existing.withColumn("delivered", lit(False)).unionByName(
        incoming.withColumn("delivered", lit(True))
    )


def merge_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ratings, keeping the latest per user and movie. Ties prefer the incoming row, then the higher rating.

    ``action`` is ``inserted`` for a new pair, ``updated`` if an incoming row is selected, and ``kept`` otherwise.
    """
    merged = (
        drop_null_ids(_union_with_source_flag(existing, incoming))
        .groupBy(*PAIR)
        .agg(
            F.max(struct("rated_at", "delivered", "rating")).alias("winner"),
            every("delivered").alias("is_new"),
        )
    )
    action = (
        when(col("is_new"), "inserted")
        .when(col("winner.delivered"), "updated")
        .otherwise("kept")
    )
    return merged.select(
        *PAIR, "winner.rating", "winner.rated_at", action.alias("action")
    )


def merge_catalog(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert and deduplicate titles, replacing all existing titles for each incoming movie id.

    ``action`` is set per id to ``inserted``, ``kept`` (not in the batch), ``unchanged`` or ``updated``.
    """
    titles = (
        _union_with_source_flag(existing, incoming)
        .filter(isnotnull("movie_id"))
        .groupBy("movie_id", "title")
        .agg(
            bool_or("delivered").alias("in_delivery"),
            bool_or(~col("delivered")).alias("in_store"),
        )
    )
    action = (
        when(~bool_or("in_store"), "inserted")
        .when(~bool_or("in_delivery"), "kept")
        .when(every(col("in_store") & col("in_delivery")), "unchanged")
        .otherwise("updated")
    )
    return (
        titles.join(titles.groupBy("movie_id").agg(action.alias("action")), "movie_id")
        .filter(col("in_delivery") | (col("action") == "kept"))
        .select("movie_id", "title", "action")
    )
