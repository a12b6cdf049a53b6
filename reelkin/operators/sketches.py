"""Rating summaries that avoid exact distinct counts, full sorts or counting every pair."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from reelkin.operators.cooccurrence import pair_counts
from reelkin.operators.lookups import MovieCountLookup
from reelkin.operators.ratings import (
    drop_null_ids,
    count_ratings_per_movie,
    get_watched_pairs,
)
from reelkin.workspace import materialize

# 2**13 registers give a standard error of about 1.2% in at most 8 KiB.
SKETCH_BITS = 13
QUANTILE_ACCURACY = 10_000
QUANTILES_PER_MILLE = (250, 500, 750, 900, 990, 999, 1000)


def build_audience_sketches(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(movie_id, source, sketch)`` with a HyperLogLog sketch of the users per movie and source."""
    source_dfs = (
        drop_null_ids(ratings).select("movie_id", lit(name).alias("source"), "user_id")
        for name, ratings in sources.items()
    )
    sketch = hll_sketch_agg("user_id", SKETCH_BITS)
    return (
        reduce(DataFrame.unionByName, source_dfs)
        .groupBy("movie_id", "source")
        .agg(sketch.alias("sketch"))
    )


def estimate_audience_sizes(sketches: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Estimate distinct users per movie from sketches: ``<source>_users`` per source and ``all_users`` overall."""
    sketch_by_source = {
        source: when(col("source") == source, col("sketch")) for source in sources
    }
    estimates = [
        coalesce(hll_sketch_estimate(hll_union_agg(sketch)), lit(0)).alias(
            f"{name}_users"
        )
        for name, sketch in {**sketch_by_source, "all": col("sketch")}.items()
    ]
    return sketches.groupBy("movie_id").agg(*estimates)


def estimate_activity_quantiles(
    ratings: DataFrame, per_mille: Sequence[int] = QUANTILES_PER_MILLE
) -> DataFrame:
    """Estimate quantiles of the rating count per user and per movie.

    Returns ``(kind, per_mille, n_members, n_ratings)``. The rank error is at most ``n_members / 10000``;
    the maximum is exact.
    """
    members = drop_null_ids(ratings).selectExpr(
        "stack(2, 'user', user_id, 'movie', movie_id) AS (kind, member_id)"
    )
    quantiles = percentile_approx(
        "count", [level / 1000 for level in per_mille], QUANTILE_ACCURACY
    )
    n_ratings = when(col("per_mille") == 1000, col("most")).otherwise(col("quantile"))
    return (
        members.groupBy("kind", "member_id")
        .count()
        .groupBy("kind")
        .agg(
            count("*").alias("n_members"),
            F.max("count").alias("most"),
            quantiles.alias("quantiles"),
        )
        .select(
            "*",
            inline(arrays_zip(lit(list(per_mille)), "quantiles")).alias(
                "per_mille", "quantile"
            ),
        )
        .select("kind", "per_mille", "n_members", n_ratings.alias("n_ratings"))
    )


def find_frequent_pairs(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return ``(movie_a, movie_b, users_estimate)`` for pairs co-rated by at least ``min_share`` of all users.

    Uses Apriori pruning: both movies must meet the support threshold individually. At most
    (mean history length / ``min_share``) movies do, regardless of table size, so their pairs can be counted exactly.
    """
    watched = materialize(get_watched_pairs(ratings))
    min_users = max(
        math.ceil(min_share * watched.select("user_id").distinct().count() - 1e-9), 1
    )
    frequent_movies = MovieCountLookup(
        count_ratings_per_movie(watched).filter(col("n_ratings") >= min_users)
    )
    pairs = pair_counts(
        frequent_movies.attach_to(watched),
        ["user_id"],
        "movie_id",
        col("n_ratings"),
        min_users,
    )
    return pairs.toDF("movie_a", "movie_b", "users_estimate")
