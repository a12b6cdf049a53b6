"""Data quality checks on the inputs, stored state and model, for review before training or publishing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_intersect,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from reelkin.functions.clock import utc_date
from reelkin.functions.lists import collect_in_order, or_empty, concat_distinct
from reelkin.functions.scores import round_score, is_valid_rating_step
from reelkin.operators.catalog import distinct_catalog_ids
from reelkin.operators.ranking import top_k
from reelkin.operators.ratings import (
    PAIR,
    count_ratings_per_movie,
    filter_valid_ratings,
)
from reelkin.operators.similarity import scored_pairs
from reelkin.settings import DEFAULT_RULES, RATING_STEP, SimilarityRules
from reelkin.workspace import materialize_lookup_table, materialize


def _flag_in_catalog(df: DataFrame, movies: DataFrame) -> DataFrame:
    catalog_ids = materialize_lookup_table(distinct_catalog_ids(movies)).withColumn(
        "listed", lit(True)
    )
    return df.join(catalog_ids, "movie_id", "left").fillna({"listed": False})


def audit_ratings(
    ratings: DataFrame, movies: DataFrame, viewers: DataFrame
) -> DataFrame:
    """Return ``(check_name, n_rows, share)`` for nine data issues that bias means and similarities, in one scan."""
    rating = col("rating")
    row_count = col("copies")
    has_user = isnotnull("user_id")
    has_movie = isnotnull("movie_id")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count))

    pair_stats = (
        ratings.groupBy(*PAIR, "rating", "rated_at")
        .agg(count("*").alias("copies"))
        .groupBy(*PAIR)
        .agg(
            count_rows_where(rating.isNull()).alias("null_rating"),
            count_rows_where(~is_valid_rating_step(rating)).alias("off_scale"),
            count_rows_where(coalesce("rated_at", lit(0)) <= 0).alias("no_time"),
            F.sum(row_count - 1).alias("exact_repeat"),
            F.sum(row_count).alias("copies"),
        )
    )
    checks = {
        "null_user": count_rows_where(~has_user),
        "null_movie": count_rows_where(~has_movie),
        "null_rating": F.sum("null_rating"),
        "off_scale": F.sum("off_scale"),
        "no_time": F.sum("no_time"),
        "unlisted_movie": count_rows_where(has_movie & ~col("listed")),
        "unknown_user": count_rows_where(has_user & isnull("registered")),
        "exact_repeat": F.sum("exact_repeat"),
        "repeat_pair": F.sum(when(has_user & has_movie, row_count - 1)),
    }
    return (
        _flag_in_catalog(pair_stats, movies)
        .join(
            viewers.select("user_id", lit(True).alias("registered")), "user_id", "left"
        )
        .agg(
            F.sum(row_count).alias("total"),
            *(coalesce(n, lit(0)).alias(name) for name, n in checks.items()),
        )
        .unpivot("total", list(checks), "check_name", "n_rows")
        .select("check_name", "n_rows", try_divide("n_rows", "total").alias("share"))
    )


def audit_catalog_join(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return a status per movie id: ``ok``, or why it is missing, duplicated or untitled in the mean-rating table."""
    rating_counts = ratings.groupBy("movie_id").agg(count("*").alias("n_ratings"))
    title_counts = (
        movies.groupBy("movie_id", "title")
        .count()
        .groupBy("movie_id")
        .agg(
            F.sum("count").alias("catalog_rows"),
            count("*").alias("n_titles"),
            count("title").alias("n_named"),
        )
    )
    status = (
        when(col("catalog_rows") == 0, "unlisted")
        .when(col("n_ratings") == 0, "unrated")
        .when(col("n_titles") > 1, "many_titles")
        .when(col("n_named") == 0, "no_title")
        .otherwise("ok")
    )
    return (
        rating_counts.join(title_counts, "movie_id", "full")
        .filter(isnotnull("movie_id"))
        .fillna(0)
        .select(
            "movie_id", "n_ratings", "catalog_rows", "n_titles", status.alias("status")
        )
    )


def audit_state(state: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(user_id, fault, n)`` for each check that a user's stored lists fail."""
    entries = concat(or_empty("movie_list"), or_empty("recommend_list"))
    watched = concat_distinct("movie_list")
    recommended = concat_distinct("recommend_list")
    checks = {
        "not_viewer": isnull("registered").cast("int"),
        "null_list": isnull("movie_list").cast("int")
        + isnull("recommend_list").cast("int"),
        "null_entry": size(entries) - size(array_compact(entries)),
        "repeat_watched": size(array_compact(or_empty("movie_list"))) - size(watched),
        "recommends_watched": size(array_intersect(watched, recommended)),
    }
    row_violations = (
        state.join(
            viewers.select("user_id", lit(True).alias("registered")), "user_id", "left"
        )
        .select(
            "user_id", *(n.cast("bigint").alias(name) for name, n in checks.items())
        )
        .unpivot("user_id", list(checks), "fault", "n")
        .filter(col("n") > 0)
    )
    catalog_violations = (
        state.select("user_id", explode(recommended).alias("movie_id"))
        .join(
            materialize_lookup_table(distinct_catalog_ids(movies)),
            "movie_id",
            "left_anti",
        )
        .groupBy("user_id")
        .agg(lit("recommends_unlisted").alias("fault"), count("*").alias("n"))
    )
    return row_violations.unionByName(catalog_violations)


def audit_links(popular: DataFrame, links: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the total, invalid and usable neighbour links of each popular movie."""
    is_self_link = col("movie_id") == col("popular_id")
    link_counts = (
        _flag_in_catalog(links, movies)
        .groupBy("popular_id")
        .agg(
            count("*").alias("n_neighbours"),
            count_if(is_self_link).alias("n_self"),
            count_if(~col("listed")).alias("n_unlisted"),
            count_if((col("jaccard") <= 0) | (col("jaccard") > 1)).alias(
                "n_out_of_range"
            ),
            count_if(col("listed") & ~is_self_link).alias("n_usable"),
        )
    )
    return (
        popular.select(col("movie_id").alias("popular_id"))
        .join(link_counts, "popular_id", "left")
        .fillna(0)
    )


def compare_links(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two models' links, returning both ranks and scores and whether each was added, dropped or moved."""

    def prefix_columns(links: DataFrame, version: str) -> DataFrame:
        return links.withColumnsRenamed(
            {"rank": f"{version}_rank", "jaccard": f"{version}_jaccard"}
        )

    status = (
        when(isnull("old_rank"), "added")
        .when(isnull("new_rank"), "dropped")
        .when(col("old_rank") != col("new_rank"), "moved")
        .otherwise("same")
    )
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), ["popular_id", "movie_id"], "full")
        .select(
            "popular_id",
            "movie_id",
            "old_rank",
            "new_rank",
            "old_jaccard",
            "new_jaccard",
            status.alias("status"),
        )
    )


def sweep_thresholds(
    ratings: DataFrame,
    min_ratings: Sequence[int] = (50, 100, 200, 400, 800),
    min_common: Sequence[int] = (3, 10, 30),
    rules: SimilarityRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute model size and coverage for every combination of the two thresholds.

    Pairs are counted once, at the lowest thresholds; stricter models are derived by filtering that result.
    """

    def explode_thresholds(
        df: DataFrame,
        threshold_col: str,
        values: Sequence[int],
        count_col: str | None = None,
    ) -> DataFrame:
        exploded = df.withColumn(threshold_col, explode(lit(sorted(set(values)))))
        return (
            exploded.filter(col(count_col) >= col(threshold_col))
            if count_col
            else exploded
        )

    grid_keys = ["min_ratings", "min_common"]
    candidate_pairs = scored_pairs(
        ratings,
        replace(rules, min_ratings=min(min_ratings), min_common=min(min_common)),
    )
    pairs = explode_thresholds(
        materialize(candidate_pairs.drop("n_b")), "min_common", min_common, "n_common"
    )
    links = top_k(
        pairs, ["min_common", "movie_a"], [desc("jaccard"), "movie_b"], rules.neighbours
    )

    popular = explode_thresholds(
        count_ratings_per_movie(ratings), "min_ratings", min_ratings, "n_ratings"
    )
    popular_counts = popular.groupBy("min_ratings").agg(count("*").alias("n_popular"))
    pair_counts = (
        explode_thresholds(pairs, "min_ratings", min_ratings, "n_a")
        .groupBy(*grid_keys)
        .agg(count("*").alias("n_pairs"))
    )
    link_counts = (
        explode_thresholds(links, "min_ratings", min_ratings, "n_a")
        .groupBy(*grid_keys)
        .agg(
            count("*").alias("n_links"),
            count_if(col("rank") == 1).alias("n_sources"),
            count_distinct("movie_b").alias("n_neighbours"),
        )
    )
    grid = explode_thresholds(
        explode_thresholds(ratings.sparkSession.range(1), "min_ratings", min_ratings),
        "min_common",
        min_common,
    )
    return (
        grid.select(*grid_keys)
        .join(popular_counts, "min_ratings", "left")
        .join(pair_counts, grid_keys, "left")
        .join(link_counts, grid_keys, "left")
        .fillna(0)
    )


def compare_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return both ranked recommendation lists and their differences for each user covered by either model.

    ``status`` is ``gained`` or ``lost`` if only one model has a list, else ``same``, ``reordered`` or ``changed``.
    """
    combined = old.withColumn("age", lit("old")).unionByName(
        new.withColumn("age", lit("new"))
    )

    def collect_ranked_movies(version: str) -> Column:
        movie_id = when(col("age") == version, col("movie_id"))
        return array_compact(collect_in_order(movie_id, "rank")).alias(
            f"{version}_list"
        )

    status = (
        when(size("old_list") == 0, "gained")
        .when(size("new_list") == 0, "lost")
        .when(col("old_list") == col("new_list"), "same")
        .when(col("n_added") + col("n_dropped") == 0, "reordered")
        .otherwise("changed")
    )
    return (
        combined.groupBy("user_id")
        .agg(collect_ranked_movies("old"), collect_ranked_movies("new"))
        .withColumn("n_added", size(array_except("new_list", "old_list")))
        .withColumn("n_dropped", size(array_except("old_list", "new_list")))
        .withColumn("status", status)
    )


def detect_rating_shifts(
    ratings: DataFrame, events: DataFrame, min_users: int = 10, z_threshold: float = 3.0
) -> DataFrame:
    """Measure drift between live and historical ratings per movie and UTC arrival date to flag possible manipulation.

    Every list is ordered by mean rating, so check this before training on the feed. Ratings are averaged per user
    first, and both samples need at least ``min_users``. ``z_score`` is the difference between the two means in
    standard errors, using the historical standard deviation with a floor of one rating step.
    """

    def compute_rating_stats(df: DataFrame, *group_cols: str) -> DataFrame:
        user_means = df.groupBy("user_id", *group_cols).agg(
            avg("rating").alias("opinion")
        )
        moments = (
            count("*").alias("n"),
            avg("opinion").alias("mean"),
            stddev_pop("opinion").alias("spread"),
        )
        return (
            user_means.groupBy(*group_cols).agg(*moments).filter(col("n") >= min_users)
        )

    dated_events = (
        filter_valid_ratings(events)
        .select("event_id", *PAIR, "rating", utc_date("received_at").alias("day"))
        .distinct()
    )
    live_stats = compute_rating_stats(dated_events, "movie_id", "day").selectExpr(
        "movie_id", "day", "n AS n_users", "mean AS live_avg"
    )
    history_stats = compute_rating_stats(
        filter_valid_ratings(ratings), "movie_id"
    ).withColumnRenamed("mean", "history_avg")
    standard_error = greatest("spread", lit(RATING_STEP)) * sqrt(
        1 / col("n_users") + 1 / col("n")
    )
    return (
        live_stats.join(history_stats, "movie_id")
        .withColumn("z_score", (col("live_avg") - col("history_avg")) / standard_error)
        .withColumn("alert", F.abs(round_score("z_score")) >= z_threshold)
        .drop("n", "spread")
    )
