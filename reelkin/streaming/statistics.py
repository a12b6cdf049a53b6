"""Streaming jobs that keep the model's statistics up to date between offline runs.

Duplicate events can arrive arbitrarily late, so the deduplication state never expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, when, zeroifnull

from reelkin.jobs.incremental import StoredCoRatings
from reelkin.operators.ranking import top_k
from reelkin.operators.ratings import PAIR, drop_null_ids, count_ratings_per_movie
from reelkin.settings import DEFAULT_RULES, SimilarityRules
from reelkin.sources.store import KeyedTable
from reelkin.streaming.job import TableUpdatingJob
from reelkin.streaming.novelty import aggregate_first_seen


class LiveMeans(TableUpdatingJob):
    """Maintains each movie's mean rating across historical and streaming ratings."""

    name = "live_means"
    output_mode = "update"

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        schema = "movie_id bigint, n_rated bigint, n_live bigint, total double"
        self.sums = KeyedTable(spark, f"{store}/{self.name}", schema, ["movie_id"])

    def seed(self, ratings: DataFrame) -> None:
        self.sums.overwrite(
            _merge_partial_sums(_to_partial_sums(ratings, live=False)), "seed"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _to_partial_sums(
            aggregate_first_seen(stream, ["event_id", "movie_id", "rating"]), live=True
        )

    def update(self, batch: DataFrame, label: str) -> None:
        self.sums.apply(
            _merge_partial_sums(
                batch.unionByName(self.sums.look_up(batch, before=label))
            ),
            label,
        )

    def result(self) -> DataFrame:
        return (
            self.sums.read()
            .withColumn("rating_avg", try_divide("total", "n_rated"))
            .drop("total")
        )


def _to_partial_sums(ratings: DataFrame, live: bool) -> DataFrame:
    has_rating = isnotnull("rating").cast("bigint")
    return ratings.filter("movie_id IS NOT NULL").select(
        "movie_id",
        has_rating.alias("n_rated"),
        (has_rating * int(live)).alias("n_live"),
        zeroifnull("rating").alias("total"),
    )


def _merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in ("n_rated", "n_live", "total"))
    )


class NewlyPopular(TableUpdatingJob):
    """Reports the event at which a movie reaches ``min_ratings`` and qualifies for neighbour computation."""

    name = "newly_popular"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        min_ratings: int = DEFAULT_RULES.min_ratings,
    ) -> None:
        super().__init__(spark, store)
        self.min_ratings = min_ratings
        schema = "movie_id bigint, start_count bigint, n_ratings bigint, event_id bigint, received_at timestamp"
        self.counts = KeyedTable(spark, f"{store}/{self.name}", schema, ["movie_id"])

    def seed(self, ratings: DataFrame) -> None:
        self.counts.overwrite(
            count_ratings_per_movie(ratings).withColumn(
                "start_count", col("n_ratings")
            ),
            "seed",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return aggregate_first_seen(
            drop_null_ids(stream), ["event_id", "movie_id", "received_at"]
        )

    def update(self, batch: DataFrame, label: str) -> None:
        """Update rating counts, capped at the threshold so that a movie's row is final once it is reported."""
        previous_counts = self.counts.look_up(batch, before=label).select(
            "movie_id", "start_count", "n_ratings"
        )
        running_count = col("n_ratings") + col("rank")
        at_threshold = running_count == self.min_ratings
        threshold_aggs = [
            F.max(when(at_threshold, col(name))).alias(name)
            for name in ("event_id", "received_at")
        ]
        updated_counts = (
            top_k(batch, ["movie_id"], ["received_at", "event_id"], self.min_ratings)
            .join(previous_counts, "movie_id", "left")
            .fillna({"start_count": 0, "n_ratings": 0})
            .filter(running_count <= self.min_ratings)
            .groupBy("movie_id", "start_count")
            .agg(F.max(running_count).alias("n_ratings"), *threshold_aggs)
        )
        self.counts.apply(updated_counts, label)

    def result(self) -> DataFrame:
        return self.counts.read().filter(isnotnull("event_id")).drop("n_ratings")


class LivePairCounts(TableUpdatingJob):
    """Maintains stream-only co-watch counts. Each batch only pairs its new movies with the same users' other movies."""

    name = "pair_counts"

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        min_common: int = DEFAULT_RULES.min_common,
    ) -> None:
        super().__init__(spark, store)
        rules = SimilarityRules(
            min_ratings=1, min_common=min_common, count_repeats=False
        )
        self.co_ratings = StoredCoRatings(spark, f"{store}/{self.name}", rules)

    def transform(self, stream: DataFrame) -> DataFrame:
        return drop_null_ids(stream).select(*PAIR)

    def update(self, batch: DataFrame, label: str) -> None:
        self.co_ratings.add(batch, label)

    def result(self) -> DataFrame:
        return self.co_ratings.scored_pairs()
