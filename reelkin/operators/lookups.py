"""Join ratings to a movie lookup table while avoiding skew from heavily rated movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc, struct

from reelkin.workspace import fits_broadcast, materialize_with_metrics

# Number of most-rated movies to broadcast. Any other movie has at most 1 / MOST_RATED of all ratings.
MOST_RATED = 100_000


class MovieCountLookup:
    """A materialized lookup ``table`` with one ``(movie_id, n_ratings)`` row per included movie."""

    def __init__(self, counts: DataFrame) -> None:
        self.table, metrics = materialize_with_metrics(counts, n_movies=count("*"))
        self.n_movies = metrics["n_movies"]
        self._is_small = fits_broadcast(self.n_movies)

    def attach_to(self, ratings: DataFrame) -> DataFrame:
        """Inner-join ``ratings`` to the lookup table to add ``n_ratings``.

        A small table is broadcast in full. For a large table, only the most-rated movies are broadcast, so their
        ratings avoid the shuffle and the rest shuffle evenly. In that case, ``ratings`` is read twice.
        """
        if self._is_small:
            return ratings.join(broadcast(self.table), "movie_id")
        most_rated = broadcast(
            self.table.orderBy(desc("n_ratings"), "movie_id").limit(MOST_RATED)
        )
        long_tail_ratings = ratings.join(most_rated, "movie_id", "left_anti").join(
            self.table, "movie_id"
        )
        return ratings.join(most_rated, "movie_id").unionByName(long_tail_ratings)


def distinct_values(rows: DataFrame, *key: str) -> DataFrame:
    """Return the distinct ``key`` values for a semi-join or anti-join whose other side may be skewed.

    Spark can't split skewed partitions in a join that reuses the shuffle of a ``distinct``. Wrapping the key
    in a struct forces a separate shuffle.
    """
    return rows.select(struct(*key).alias("wrapped")).distinct().select("wrapped.*")
