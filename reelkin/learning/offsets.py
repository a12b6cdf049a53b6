"""Mean ratings adjusted for user and movie bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from reelkin.learning.histories import Histories
from reelkin.operators.ratings import filter_valid_ratings
from reelkin.workspace import (
    IterationCheckpoint,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

MAX_ITERATIONS = 1000

# Aggregates needed by each conjugate gradient iteration, collected while the per-movie state is written.
ITERATION_METRICS = {
    "worst": "zeroifnull(max(abs(residual)))",
    "dp": "sum(direction * product)",
    "rr": "sum(residual * residual / diagonal)",
    "rp": "sum(residual * product / diagonal)",
    "pp": "sum(product * product / diagonal)",
}


def fit_rating_biases(
    ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-7
) -> DataFrame:
    """Return ``(kind, member_id, n_ratings, adjusted_avg)`` with the global mean plus each user's or movie's bias.

    The biases minimise the squared error of ``mean + user bias + movie bias`` with L2 regularization weighted by
    ``penalty``, to within ``tolerance``. User biases have a closed form given the movie biases, so only the movie
    biases are solved for, using conjugate gradients. This takes a fraction of the passes that alternating updates
    would need, and only slightly more on skewed data where one user and one movie account for most rows.
    """
    with Histories(filter_valid_ratings(ratings), total="sum(rating)") as histories:
        system = _MovieNormalEquations(histories, penalty)
        movies = system.solve(tolerance).withColumn(
            "adjusted_avg", system.mean + col("offset")
        )
        movie_means = broadcast_if_small(
            movies.select("movie_id", "adjusted_avg"), system.n_movies
        )
        user_residuals = materialize(
            histories.user_sums(
                movie_means, {"surplus": "total - copies * adjusted_avg"}
            )
        )
    users = user_residuals.withColumn(
        "adjusted_avg", system.mean + col("surplus") / (col("user_ratings") + penalty)
    )
    users = users.selectExpr(
        "'user' AS kind",
        "user_id AS member_id",
        "user_ratings AS n_ratings",
        "adjusted_avg",
    )
    return users.union(
        movies.selectExpr("'movie'", "movie_id", "n_ratings", "adjusted_avg")
    )


class _MovieNormalEquations:
    """Normal equations for the movie biases, with the user biases eliminated."""

    def __init__(self, histories: Histories, penalty: float) -> None:
        self.histories = histories
        self.penalty = penalty
        # Fraction of a user's sums that each (user, movie) entry contributes to its movie.
        self.share = col("copies") / (col("user_ratings") + penalty)
        movie_sums, metrics = materialize_with_metrics(
            histories.with_user_sums(None, {"user_total": "total"})
            .groupBy("movie_id")
            .agg(
                F.sum("copies").alias("n_ratings"),
                F.sum("total").alias("total"),
                F.sum(col("total") - self.share * col("user_total")).alias("own_total"),
                F.sum(self.share * penalty).alias("own_count"),
            ),
            n_movies=count("*"),
            mean=expr("zeroifnull(try_divide(sum(total), sum(n_ratings)))"),
        )
        self.n_movies = metrics["n_movies"]
        self.mean = metrics["mean"]
        self.movies = movie_sums.select(
            "movie_id",
            "n_ratings",
            (col("n_ratings") + penalty).alias("diagonal"),
            (col("own_total") - self.mean * col("own_count")).alias("residual"),
        )

    def solve(self, tolerance: float) -> DataFrame:
        """Return the movies with their bias in ``offset``. Each iteration makes one pass over the histories."""
        offset, residual, direction, product = map(
            col, ("offset", "residual", "direction", "product")
        )
        metric_exprs = {name: expr(sql) for name, sql in ITERATION_METRICS.items()}
        state = self.movies.selectExpr(
            "*", "0D AS offset", "residual / diagonal AS direction"
        )
        checkpoint = IterationCheckpoint()
        for _ in range(MAX_ITERATIONS):
            state, metrics = checkpoint.advance(
                self._with_product(state), **metric_exprs
            )
            alpha = metrics["rr"] / metrics["dp"] if metrics["dp"] else 0.0
            state = state.withColumns(
                {
                    "offset": offset + alpha * direction,
                    "residual": residual - alpha * product,
                }
            )
            # The matrix is diagonally dominant by a margin equal to the penalty, which bounds the error.
            if metrics["worst"] <= tolerance * self.penalty:
                return state
            beta = max(
                1 - alpha * (2 * metrics["rp"] - alpha * metrics["pp"]) / metrics["rr"],
                0.0,
            )
            state = state.withColumn(
                "direction", residual / col("diagonal") + beta * direction
            )
        raise ArithmeticError(
            f"the offsets didn't settle within {MAX_ITERATIONS} steps"
        )

    def _with_product(self, state: DataFrame) -> DataFrame:
        """Set ``product`` to the system matrix multiplied by the ``direction`` vector."""
        directions = broadcast_if_small(
            state.select("movie_id", "direction"), self.n_movies
        )
        coupling_terms = (
            self.histories.with_user_sums(
                directions, {"user_direction": "copies * direction"}
            )
            .groupBy("movie_id")
            .agg(F.sum(self.share * col("user_direction")).alias("echo"))
        )
        return (
            state.join(coupling_terms, "movie_id")
            .withColumn("product", expr("diagonal * direction - echo"))
            .drop("echo")
        )
