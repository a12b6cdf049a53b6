"""Compute item-item similarity from co-ratings and find each popular movie's nearest neighbours."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    posexplode,
    signum,
    sqrt,
    struct,
    when,
)

from reelkin.functions.scores import jaccard
from reelkin.operators.cooccurrence import compute_basket_sizes, sum_pair_products
from reelkin.operators.lookups import MovieCountLookup
from reelkin.operators.ranking import top_k
from reelkin.operators.ratings import (
    PAIR,
    drop_null_ids,
    count_ratings_per_movie,
    filter_valid_ratings,
    get_watched_pairs,
)
from reelkin.settings import DEFAULT_RULES, SimilarityRules
from reelkin.workspace import materialize, run_concurrently

ITEM_PREFIX = "item_"
# Maximum rating counts held in memory per task, at 16 bytes each. Above this, counts are shuffled with their pairs.
COUNTS_PER_TASK = 5_000_000
# Parquet v2 delta-encodes the sorted ids.
BY_USER = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#user_id": "false",
    "compression": "zstd",
}


def co_ratings(
    rows: DataFrame,
    rules: SimilarityRules,
    most_similar: int | None = None,
    as_lists: bool = False,
    **extra_sums: tuple[Column, Column],
) -> DataFrame:
    """Return ``(movie_a, movie_b, n_a, n_b, product)`` for pairs with a popular ``movie_a``.

    ``product`` is the product of a user's row counts for the two movies, summed over users.
    ``rows`` must have non-null ids and should be cheap to scan. ``extra_sums`` defines additional sums over the
    common users; see :func:`sum_pair_products` for these, ``most_similar`` and ``as_lists``.
    List output omits ``n_a`` and ``n_b``.
    """
    movie_counts, basket_sizes = run_concurrently(
        rows.sparkSession,
        lambda: MovieCountLookup(count_ratings_per_movie(rows)),
        lambda: compute_basket_sizes(rows, ["user_id"]),
    )
    n_ratings = col("n_ratings")
    products = sum_pair_products(
        movie_counts.attach_to(rows),
        basket_sizes,
        item="movie_id",
        sums={
            "product": ((n_ratings >= rules.min_ratings).cast("int"), lit(1)),
            **extra_sums,
        },
        size=n_ratings,
        at_least=rules.min_common,
        two_sided=rules.two_sided,
        with_sizes=not as_lists,
        most_similar=most_similar,
        as_lists=as_lists,
        sizes=(
            None
            if as_lists or movie_counts.n_movies > COUNTS_PER_TASK
            else movie_counts.table
        ),
    )
    return products.withColumnsRenamed(
        {"item_a": "movie_a", "item_b": "movie_b", "size_a": "n_a", "size_b": "n_b"}
    )


def compute_co_rating_deltas(
    histories: DataFrame, two_sided: bool = False
) -> DataFrame:
    """Compute the increments that new ratings add to the :func:`co_ratings` lists, skipping unchanged rating pairs.

    ``histories`` holds all movies of the affected users, with their ``old`` and ``added`` weights. ``n_ratings`` is
    set for movies eligible as ``movie_a``, and ``counted`` indicates whether a movie's old pairs are already stored.
    The delta of ``a * b`` has two terms: ``(uncounted a) * (all b)`` and ``(counted a) * (added b)``.
    """
    entries = histories.selectExpr(
        *PAIR,
        "zeroifnull(n_ratings) AS n_ratings",
        "stack(2, 1, if(counted, added, old + added), old + added, 2, if(counted, old, 0L), added) AS (term, a, b)",
    )
    entries = entries.withColumn("a", expr("if(n_ratings > 0, a, 0)")).filter(
        "a > 0 OR b > 0"
    )
    deltas = sum_pair_products(
        entries,
        compute_basket_sizes(entries, ["user_id", "term"]),
        item="movie_id",
        sums={"product": (col("a"), col("b"))},
        size=col("n_ratings"),
        two_sided=two_sided,
        as_lists=True,
    )
    return deltas.toDF("movie_a", "n_pairs", "movie_b", "product")


def score_co_ratings(products: DataFrame, min_common: int) -> DataFrame:
    """Return ``(movie_a, movie_b, n_a, n_b, n_common, jaccard)`` for :func:`co_ratings` pairs with enough support."""
    # On the diagonal the product is the sum of d*d, but d duplicate ratings form d*(d-1)/2 pairs.
    n_common_expr = "if(movie_a = movie_b, (product - n_a) div 2, product) AS n_common"
    return (
        products.selectExpr("movie_a", "movie_b", "n_a", "n_b", n_common_expr)
        .filter(col("n_common") >= min_common)
        .withColumn("jaccard", jaccard())
    )


def select_counted_rows(ratings: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Return the non-null ``(user_id, movie_id)`` rows, deduplicated unless ``rules.count_repeats`` is set."""
    if rules.count_repeats:
        return drop_null_ids(ratings).select(*PAIR)
    return materialize(
        get_watched_pairs(ratings).sortWithinPartitions("user_id"), **BY_USER
    )


def scored_pairs(
    ratings: DataFrame, rules: SimilarityRules = DEFAULT_RULES
) -> DataFrame:
    """Score every pair that has a popular ``movie_a`` and meets the minimum support.

    Returns ``(movie_a, movie_b, n_a, n_b, n_common, jaccard)``.
    """
    return score_co_ratings(
        co_ratings(select_counted_rows(ratings, rules), rules), rules.min_common
    )


def get_top_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    """Return ``(popular_id, rank, movie_id, n_common, jaccard)``: the ``k`` highest-scoring pairs per ``movie_a``."""
    top_pairs = top_k(pairs, ["movie_a"], [desc("jaccard"), "movie_b"], k)
    return top_pairs.selectExpr(
        "movie_a AS popular_id", "rank", "movie_b AS movie_id", "n_common", "jaccard"
    )


def neighbours(ratings: DataFrame, rules: SimilarityRules = DEFAULT_RULES) -> DataFrame:
    """Return each popular movie's nearest neighbours, one row per link, breaking ties by lowest id."""
    candidate_pairs = co_ratings(
        select_counted_rows(ratings, rules), rules, most_similar=rules.neighbours
    )
    return get_top_neighbours(
        score_co_ratings(candidate_pairs, rules.min_common), rules.neighbours
    )


def to_wide(links: DataFrame, k: int = DEFAULT_RULES.neighbours) -> DataFrame:
    """Pivot links to the lookup format ``(popular_id, item_1 .. item_k)``; items are ``(movie_id, jaccard)`` or null."""
    item = struct("movie_id", "jaccard")
    item_cols = [
        F.max(when(col("rank") == rank, item)).alias(f"{ITEM_PREFIX}{rank}")
        for rank in range(1, k + 1)
    ]
    return links.groupBy("popular_id").agg(*item_cols)


def build_wide_schema(k: int) -> str:
    """Build the DDL schema string for the output of :func:`to_wide`."""
    item_fields = (
        f"{ITEM_PREFIX}{rank} struct<movie_id: bigint, jaccard: double>"
        for rank in range(1, k + 1)
    )
    return ", ".join(["popular_id bigint", *item_fields])


def from_wide(similar: DataFrame) -> DataFrame:
    """Unpivot the non-null items to ``(popular_id, rank, movie_id, jaccard)``, ignoring other columns."""
    k = sum(name.startswith(ITEM_PREFIX) for name in similar.columns)
    items = array(*(f"{ITEM_PREFIX}{rank}" for rank in range(1, k + 1)))
    return (
        similar.select("popular_id", posexplode(items).alias("place", "item"))
        .filter(isnotnull("item"))
        .select(
            "popular_id",
            (col("place") + 1).alias("rank"),
            "item.movie_id",
            "item.jaccard",
        )
    )


def compute_association_scores(
    ratings: DataFrame, rules: SimilarityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute cosine, both confidences and lift for pairs with enough support, always counting distinct raters."""
    n_users = drop_null_ids(ratings).agg(count_distinct("user_id")).scalar()
    n_common, n_a, n_b = (
        col(name).cast("double") for name in ("n_common", "n_a", "n_b")
    )
    return scored_pairs(ratings, replace(rules, count_repeats=False)).select(
        "movie_a",
        "movie_b",
        "n_common",
        (n_common / sqrt(n_a * n_b)).alias("cosine"),
        (n_common / n_a).alias("confidence_ab"),
        (n_common / n_b).alias("confidence_ba"),
        (n_common * n_users / (n_a * n_b)).alias("lift"),
    )


def compute_rating_correlations(
    ratings: DataFrame, rules: SimilarityRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``(movie_a, movie_b, n_common, correlation)``: Pearson's r over the common users' latest ratings.

    The correlation is null if those users' ratings of either movie have zero variance.
    """
    latest_ratings = top_k(
        filter_valid_ratings(ratings),
        PAIR,
        [desc_nulls_last("rated_at"), desc("rating")],
        1,
    )
    # Centring on the scale's midpoint keeps the sums small, and exact for half-point ratings.
    centred, one = col("rating") - 3, lit(1)
    moments = co_ratings(
        materialize(latest_ratings.select(*PAIR, "rating")),
        rules,
        a=(centred, one),
        b=(one, centred),
        aa=(centred * centred, one),
        bb=(one, centred * centred),
        ab=(centred, centred),
    )

    def scaled_cov(x: str, y: str) -> Column:
        return col("product") * col(x + y) - col(x) * col(y)

    def has_variance(x: str) -> Column:
        return scaled_cov(x, x) > 1e-13 * col("product") * col(x + x)

    r = when(
        has_variance("a") & has_variance("b"),
        scaled_cov("a", "b") / sqrt(scaled_cov("a", "a") * scaled_cov("b", "b")),
    )
    return moments.filter(col("movie_a") != col("movie_b")).select(
        "movie_a",
        "movie_b",
        col("product").alias("n_common"),
        when(F.abs(r) < 1e-9, 0.0)
        .when(F.abs(r) > 1, signum(r))
        .otherwise(r)
        .alias("correlation"),
    )
