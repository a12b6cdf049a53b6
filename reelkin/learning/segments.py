"""Audience segmentation: k-means over the popular movies that each user rated.

Each user is an L2-normalized vector with one dimension per popular movie. Vectors are stored as ``(user_id, movie_id)``
rows and centroids as a table keyed by movie, so the full catalog never has to fit in memory.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from reelkin.functions.vectors import vector_of
from reelkin.learning.histories import Histories
from reelkin.operators.lookups import MovieCountLookup
from reelkin.operators.ratings import drop_null_ids, popular_movies
from reelkin.settings import DEFAULT_RULES
from reelkin.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    release,
)

# Distances are summed in fixed point, so identical vectors get identical results regardless of row order.
FIXED_POINT_SCALE = 2**52
# Placeholder for the squared norm of an empty segment's centroid; exceeds any distance between real vectors.
SENTINEL_DISTANCE = 9.0
MAX_ITERATIONS = 100


class Segments(NamedTuple):
    """``users`` holds ``(user_id, n_popular, segment, distance)``; ``centres`` ``(segment, movie_id, weight)``."""

    users: DataFrame
    centres: DataFrame


def cluster_users_by_taste(
    ratings: DataFrame,
    k: int = 8,
    tolerance: float = 0.02,
    min_ratings: int = DEFAULT_RULES.min_ratings,
) -> Segments:
    """Run k-means until the fraction of users that would be reassigned is at most ``tolerance``.

    Centroids are initialized from the most frequent vectors, and empty segments are reseeded with the vectors
    farthest from their centroids. The returned centroids are the exact segment means. Fewer than ``k`` segments
    are returned only if there are fewer than ``k`` distinct vectors.
    """
    popular_lookup = MovieCountLookup(popular_movies(ratings, min_ratings))
    with Histories(popular_lookup.attach_to(drop_null_ids(ratings))) as histories:
        seed_users = _top_distinct_vector_users(histories.cells, count("*"), k)
        k = max(len(seed_users), 1)
        kmeans = _KMeansState(histories, k)
        kmeans.reseed(dict(enumerate(seed_users)))
        for _ in range(MAX_ITERATIONS):
            if not seed_users or kmeans.step(tolerance):
                return kmeans.segments()
            if kmeans.empty:
                cells = histories.cells.join(kmeans.segments().users, "user_id")
                farthest_users = _top_distinct_vector_users(
                    cells, F.max("distance"), len(kmeans.empty), "distance"
                )
                kmeans.reseed(dict(zip(kmeans.empty, farthest_users)))
    raise ArithmeticError(f"the segments didn't settle within {MAX_ITERATIONS} passes")


def _top_distinct_vector_users(
    cells: DataFrame, score: Column, n: int, *user_cols: str
) -> list[int]:
    """Return one representative user ID for each of the top ``n`` distinct vectors by the aggregate ``score``."""
    users = cells.groupBy("user_id", *user_cols).agg(
        bit_xor(xxhash64("movie_id")).alias("digest")
    )
    vectors = users.groupBy("digest").agg(
        score.alias("merit"), F.min("user_id").alias("user_id")
    )
    return [row["user_id"] for row in vectors.orderBy(desc("merit"), "digest").take(n)]


class _KMeansState:
    """Centroids of two consecutive iterations: ``old`` determines the assignments, and ``new`` holds their means."""

    def __init__(self, histories: Histories, k: int) -> None:
        self.histories = histories
        self.k = k
        zeros = vector_of("0D", k)
        self.centres, metrics = materialize_with_metrics(
            histories.cells.select("movie_id")
            .distinct()
            .withColumns({"old": zeros, "new": zeros}),
            n=count("*"),
        )
        self.n_movies = metrics["n"]
        self.squares = {"old": [SENTINEL_DISTANCE] * k, "new": [SENTINEL_DISTANCE] * k}
        self.are_means = False

    @property
    def empty(self) -> list[int]:
        return [
            segment
            for segment, sq_norm in enumerate(self.squares["new"])
            if sq_norm == SENTINEL_DISTANCE
        ]

    def reseed(self, seed_users: dict[int, int]) -> None:
        """Set the centroids of empty segments to user vectors, given a mapping from segment to user ID."""
        weight = 1 / sqrt("user_movies")
        weights = [
            when(col("user_id") == seed_users.get(segment), weight)
            for segment in range(self.k)
        ]
        seeds = self.histories.cells.filter(
            col("user_id").isin(list(seed_users.values()))
        ).groupBy("movie_id")
        seeds = seeds.agg(array(*map(F.max, weights)).alias("seed"))
        merged = vector_of("coalesce(seed[{i}], new[{i}])", self.k)
        self.centres = materialize(
            self.centres.join(seeds, "movie_id", "left")
            .withColumn("new", merged)
            .drop("seed")
        )
        self.squares["new"] = [
            1.0 if i in seed_users else sq_norm
            for i, sq_norm in enumerate(self.squares["new"])
        ]
        self.are_means = False

    def step(self, tolerance: float) -> bool:
        """Run one k-means iteration and return whether the clustering has converged.

        On convergence (at most a ``tolerance`` fraction of users would be reassigned), the state is left unchanged.
        """
        k = self.k
        movie_sums, metrics = materialize_with_metrics(
            self._placed(
                self.histories.with_user_sums(self._lookup(), self._distance_terms())
            )
            .groupBy("movie_id")
            .agg(
                vector_of("sum(if(nearest = {i}, 1 / sqrt(user_movies), 0))", k).alias(
                    "total"
                ),
                vector_of("sum(if(nearest = {i}, 1 / user_movies, 0))", k).alias(
                    "users"
                ),
                expr(
                    "sum(if(new[segment] > new[nearest], 1 / user_movies, 0)) AS movers"
                ),
            ),
            sizes=vector_of("round(sum(users[{i}]))", k),
            squares=vector_of("sum(total[{i}] * total[{i}])", k),
            movers=F.sum("movers"),
        )
        if self.are_means and metrics["movers"] <= tolerance * sum(metrics["sizes"]):
            return True
        means = array(
            *(
                col("total")[segment] / max(size, 1)
                for segment, size in enumerate(metrics["sizes"])
            )
        )
        updated = self.centres.join(movie_sums, "movie_id").select(
            "movie_id", col("new").alias("old"), means.alias("new")
        )
        sq_norms = [
            sum_sq / size**2 if size else SENTINEL_DISTANCE
            for sum_sq, size in zip(metrics["squares"], metrics["sizes"])
        ]
        previous_centroids, self.centres = self.centres, materialize(updated)
        release(previous_centroids, movie_sums)
        self.squares = {"old": self.squares["new"], "new": sq_norms}
        self.are_means = True
        return False

    def segments(self) -> Segments:
        users = self._placed(
            self.histories.user_sums(self._lookup(), self._distance_terms())
        ).selectExpr(
            "user_id",
            "user_movies AS n_popular",
            "segment",
            f"sqrt(greatest(1 + new[segment] / {FIXED_POINT_SCALE}, 0)) AS distance",
        )
        weights = self.centres.select(
            "movie_id", posexplode("new").alias("segment", "weight")
        )
        return Segments(
            materialize(users),
            weights.filter("weight > 0").select("segment", "movie_id", "weight"),
        )

    def _lookup(self) -> DataFrame:
        """Return the centroid lookup table with squared norms attached.

        Passing the norms as columns instead of inlining them keeps the generated code the same across iterations.
        """
        norm_cols = {
            f"{version}_square": lit(sq_norms)
            for version, sq_norms in self.squares.items()
        }
        return broadcast_if_small(
            self.centres.withColumns(norm_cols), self.n_movies, width=4 * self.k
        )

    def _distance_terms(self) -> dict[str, str]:
        """Return one SQL expression per centroid that sums over a user's movies to the squared distance minus 1."""
        template = "bigint(({age}_square[{i}] / user_movies - 2 * {age}[{i}] / sqrt(user_movies)) * {unit})"
        centroids = product(self.squares, range(self.k))
        return {
            f"{version}_{i}": template.format(age=version, i=i, unit=FIXED_POINT_SCALE)
            for version, i in centroids
        }

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add ``segment`` (nearest old centroid), ``nearest`` (nearest new centroid) and the distance arrays."""
        distances = {
            version: vector_of(f"{version}_{{i}}", self.k) for version in self.squares
        }
        argmin = "int(array_position({0}, array_min({0}))) - 1"
        return df.withColumns(distances).selectExpr(
            "*",
            f"{argmin.format('old')} AS segment",
            f"{argmin.format('new')} AS nearest",
        )
