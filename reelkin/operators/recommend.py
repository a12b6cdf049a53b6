"""Generate recommendations from watched movies.

Throughout this module, ``watched`` holds distinct ``(user_id, movie_id)`` pairs, ``links`` is the neighbour
table with one row per link, and ``mean_ratings`` is the mean-rating table. The same functions process both
the full history offline and a single batch of the live job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from reelkin.functions.lists import collect_in_order, or_empty
from reelkin.functions.scores import round_score
from reelkin.operators.catalog import deduplicate_titles
from reelkin.operators.lookups import distinct_values
from reelkin.operators.ranking import top_k, with_rank
from reelkin.operators.ratings import PAIR
from reelkin.settings import LIST_LENGTH
from reelkin.workspace import materialize_lookup_table, materialize


def get_rating_sort_order() -> list[Column]:
    """Return the sort order for recommendation lists. Similarity selects the candidates but doesn't rank them."""
    return [desc_nulls_last("rating_avg"), asc("movie_id"), asc_nulls_last("title")]


def join_neighbours(watched: DataFrame, links: DataFrame) -> DataFrame:
    """Join watched movies to their neighbours: the watched movie becomes ``popular_id``, its neighbour ``movie_id``."""
    return watched.withColumnRenamed("movie_id", "popular_id").join(links, "popular_id")


def generate_candidates(watched: DataFrame, links: DataFrame) -> DataFrame:
    """Return one candidate row per user and neighbour of a watched movie.

    ``n_sources`` counts the watched movies that link to the candidate, and ``score`` sums their similarities.
    ``because_id`` is the most similar of them, and ``jaccard`` its similarity. ``watched`` flags candidates the user
    has already seen. Watched movies are unioned into the same aggregation to avoid an anti-join.
    """
    candidates = join_neighbours(
        watched, links.select("popular_id", "movie_id", "jaccard")
    )
    source_sort_key = struct((-col("jaccard")).alias("distance"), "popular_id")
    return (
        candidates.unionByName(watched, allowMissingColumns=True)
        .groupBy(*PAIR)
        .agg(
            count("popular_id").alias("n_sources"),
            bool_or(isnull("popular_id")).alias("watched"),
            F.sum("jaccard").alias("score"),
            F.min(when(isnotnull("popular_id"), source_sort_key))["popular_id"].alias(
                "because_id"
            ),
            F.max("jaccard").alias("jaccard"),
        )
        .filter(col("n_sources") > 0)
    )


def limit_titles_per_movie(mean_ratings: DataFrame, k: int) -> DataFrame:
    """Keep each movie's first ``k`` titles, numbered in ``title_no``, since no others can reach a top-``k`` list.

    Joining to the result drops movies missing from the catalog and yields two rows for a movie with two titles.
    It is materialized so Spark can broadcast it if it is small, or otherwise split skewed join partitions when
    a movie is a candidate for most users.
    """
    return materialize(
        top_k(mean_ratings, ["movie_id"], get_rating_sort_order(), k, rank="title_no")
    )


def build_link_lookup(links: DataFrame) -> DataFrame:
    """Store the links with :func:`materialize_lookup_table`. Lists ranked by rating read only the two id columns."""
    return materialize_lookup_table(
        links.select("popular_id", "movie_id", "jaccard"), 2
    )


def build_linked_title_lookup(
    mean_ratings: DataFrame, links: DataFrame, k: int
) -> DataFrame:
    """Apply :func:`build_title_lookup` to link targets only, with titles capped as in :func:`limit_titles_per_movie`.

    These are a small subset of the catalog, so they can often be broadcast when the full catalog can't,
    which keeps the candidates partitioned by user.
    """
    linked_movies = mean_ratings.join(
        distinct_values(links, "movie_id"), "movie_id", "left_semi"
    )
    return build_title_lookup(
        top_k(linked_movies, ["movie_id"], get_rating_sort_order(), k, rank="title_no")
    )


def build_title_lookup(df: DataFrame) -> DataFrame:
    """Store ``df`` with :func:`materialize_lookup_table`, including ``title`` length in the row size estimate."""
    return materialize_lookup_table(
        df, len(df.columns) + expr("zeroifnull(octet_length(title)) div 8")
    )


def _get_top_unseen(
    watched: DataFrame, links: DataFrame, titles: DataFrame, k: int
) -> DataFrame:
    unseen = generate_candidates(watched, links).filter(~col("watched"))
    return top_k(
        unseen.join(titles, "movie_id"), ["user_id"], get_rating_sort_order(), k
    )


def recommend(
    watched: DataFrame, links: DataFrame, mean_ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return ``(user_id, rank, movie_id, title, rating_avg)``: each user's ``k`` highest-rated unseen candidates."""
    links = build_link_lookup(links)
    top_candidates = _get_top_unseen(
        watched, links, build_linked_title_lookup(mean_ratings, links, k), k
    )
    return top_candidates.select("user_id", "rank", "movie_id", "title", "rating_avg")


def build_recommendation_lists(
    watched: DataFrame, links: DataFrame, titles: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return ``(user_id, recommendations)``: :func:`recommend` as an array of ``(movie_id, title)`` per user.

    ``titles`` is the mean-rating table or, preferably, the output of :func:`limit_titles_per_movie`. The array is
    empty if the user has watched all their candidates in the catalog. Users with no candidates in the catalog get
    no row, which tells the caller to keep their existing list.
    """
    candidates = generate_candidates(watched, links).join(titles, "movie_id")
    top_candidates = top_k(
        candidates, ["user_id"], ["watched", *get_rating_sort_order()], k
    )
    entry = when(~col("watched"), struct("movie_id", "title"))
    return top_candidates.groupBy("user_id").agg(
        array_compact(collect_in_order(entry, "rank")).alias("recommendations")
    )


def recommend_by_similarity(
    watched: DataFrame, links: DataFrame, movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank unseen candidates in the catalog by summed similarity instead of mean rating."""
    catalog_links = links.join(
        distinct_values(movies, "movie_id"), "movie_id", "left_semi"
    )
    unseen = generate_candidates(watched, catalog_links).filter(~col("watched"))
    top_candidates = top_k(
        unseen, ["user_id"], [round_score("score").desc(), "movie_id"], k
    )
    return top_candidates.select("user_id", "rank", "movie_id", "score", "n_sources")


def rank_prospects(watched: DataFrame, links: DataFrame, k: int = 100) -> DataFrame:
    """Return ``(movie_id, rank, user_id, score, n_sources)``: the target audience for each movie.

    These are the ``k`` users who haven't seen it and whose watched movies have the highest summed similarity to it.
    """
    unseen = generate_candidates(watched, links).filter(~col("watched"))
    top_users = top_k(unseen, ["movie_id"], [round_score("score").desc(), "user_id"], k)
    return top_users.select("movie_id", "rank", "user_id", "score", "n_sources")


def explain_recommendations(
    watched: DataFrame, links: DataFrame, mean_ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the most similar watched movie for each recommendation ("because you watched ...")."""
    titles = limit_titles_per_movie(mean_ratings, k)
    return (
        _get_top_unseen(watched, links, titles, k)
        .select(*PAIR, "because_id", "jaccard", "n_sources")
        .distinct()
        .join(
            titles.filter("title_no = 1").selectExpr("movie_id AS because_id", "title"),
            "because_id",
            "left",
        )
        .withColumnRenamed("title", "because_title")
        .select(*PAIR, "because_id", "because_title", "jaccard", "n_sources")
    )


def select_unseen_from_ranking(
    quotas: DataFrame, seen: DataFrame, ranking: DataFrame, k: int
) -> DataFrame:
    """Return ``(user_id, rank, movie_id)``: the top movies in ``ranking`` that each user hasn't seen.

    ``quotas`` holds ``(user_id, n_wanted)`` with ``1 <= n_wanted <= k``, and ``ranking`` numbers its
    movies from 1 in ``place``. A user who has seen ``s`` ranked movies only needs the first ``s + n_wanted``
    positions, so the cost scales with ``seen`` rather than with a cross join of users and ranked movies.
    """
    seen_positions = materialize(
        seen.join(ranking, "movie_id")
        .join(quotas, "user_id", "left_semi")
        .select("user_id", "place")
    )
    max_position = col("n_wanted") + coalesce("count", lit(0))
    unseen_positions = (
        quotas.join(seen_positions.groupBy("user_id").count(), "user_id", "left")
        .withColumn("place", explode(sequence(lit(1), max_position)))
        .join(seen_positions, ["user_id", "place"], "left_anti")
    )
    top_positions = top_k(unseen_positions, ["user_id"], ["place"], k).filter(
        col("rank") <= col("n_wanted")
    )
    return top_positions.join(ranking, "place").select(
        *quotas.columns, "rank", "movie_id"
    )


def rank_popular_by_rating(popular: DataFrame, mean_ratings: DataFrame) -> DataFrame:
    """Return ``(movie_id, place)`` for popular movies in the catalog, ranked by descending mean rating."""
    popular_ratings = (
        deduplicate_titles(mean_ratings)
        .join(popular, "movie_id", "left_semi")
        .select("movie_id", "rating_avg")
    )
    return with_rank(
        popular_ratings, [desc_nulls_last("rating_avg"), "movie_id"], "place"
    ).drop("rating_avg")


def fill_from_ranking(
    users: DataFrame,
    recommendations: DataFrame,
    watched: DataFrame,
    ranking: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return ``(user_id, rank, movie_id, source)``: ``k`` movies per user, padding short lists from ``ranking``."""
    recommended_ids = recommendations.groupBy("user_id").agg(
        array_distinct(collect_in_order(col("movie_id"), "rank")).alias("ids")
    )
    user_lists = materialize(
        users.join(recommended_ids, "user_id", "left").select(
            "user_id", or_empty("ids").alias("ids")
        )
    )
    personalized = user_lists.select(
        "user_id", posexplode("ids").alias("place", "movie_id")
    )
    quotas = user_lists.select("user_id", (k - size("ids")).alias("n_wanted")).filter(
        col("n_wanted") > 0
    )
    fallback = select_unseen_from_ranking(
        quotas, watched.unionByName(personalized.select(*PAIR)), materialize(ranking), k
    )

    def select_output(df: DataFrame, rank: Column, source: str) -> DataFrame:
        return df.select(
            "user_id", rank.alias("rank"), "movie_id", lit(source).alias("source")
        )

    fallback_rank = k - col("n_wanted") + col("rank")
    return select_output(personalized, col("place") + 1, "similar").unionByName(
        select_output(fallback, fallback_rank, "chart")
    )
