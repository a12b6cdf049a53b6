"""Frequent itemset mining over popular movies rated by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from reelkin.operators.cooccurrence import PRODUCTS_PER_TASK, pair_counts
from reelkin.operators.lookups import MovieCountLookup
from reelkin.operators.ratings import drop_null_ids, popular_movies
from reelkin.operators.tiles import assign_tiles
from reelkin.settings import DEFAULT_RULES
from reelkin.workspace import materialize, compute_num_partitions

BASKET_KEY = ["user_id", "family"]
SETS_PER_ROW = 1024


def find_frequent_itemsets(
    ratings: DataFrame,
    size: int = 3,
    min_users: int = 20,
    min_ratings: int = DEFAULT_RULES.min_ratings,
) -> DataFrame:
    """Return ``(movie_ids, n_users)`` for each set of ``size`` popular movies co-rated by at least ``min_users``.

    Itemsets are built level by level (Zaki, "Scalable Algorithms for Association Mining"). Two frequent
    itemsets with the same parent merge into a larger one, so each level is a pair count within each
    equivalence class (``family``), and infrequent itemsets are never extended. The itemset with lower
    support becomes the parent, which keeps the classes of very popular movies small.
    """
    if size < 2:
        raise ValueError(f"a set holds at least two movies, got {size}")
    popular = MovieCountLookup(popular_movies(ratings, min_ratings))
    itemsets = popular.table.selectExpr(
        "movie_id AS set_id", "n_ratings AS n_users", "array(movie_id) AS movie_ids"
    )
    popular_ratings = popular.attach_to(drop_null_ids(ratings))
    user_itemsets = popular_ratings.selectExpr(
        "user_id", "0 AS family", "movie_id AS set_id", "n_ratings AS n_users"
    ).distinct()
    for level in range(2, size + 1):
        user_itemsets = materialize(user_itemsets)
        itemsets = _next_level_itemsets(user_itemsets, itemsets, min_users)
        if level < size:
            by_parent = itemsets.repartition("parent").sortWithinPartitions("parent")
            itemsets = materialize(
                by_parent.withColumn("set_id", monotonically_increasing_id())
            )
            user_itemsets = _find_supporting_users(itemsets, user_itemsets)
    return itemsets.select("movie_ids", "n_users")


def _next_level_itemsets(
    user_itemsets: DataFrame, itemsets: DataFrame, min_users: int
) -> DataFrame:
    """Return ``(parent, sibling, movie_ids, n_users)`` for frequent pairwise unions within each equivalence class."""
    pairs = pair_counts(user_itemsets, BASKET_KEY, "set_id", col("n_users"), min_users)
    for side in ("a", "b"):
        itemset = struct("n_users", "set_id", "movie_ids").alias(side)
        pairs = pairs.join(
            itemsets.select(col("set_id").alias(f"item_{side}"), itemset),
            f"item_{side}",
        )
    return pairs.select(
        least("a", "b")["set_id"].alias("parent"),
        greatest("a", "b")["set_id"].alias("sibling"),
        sort_array(array_union("a.movie_ids", "b.movie_ids")).alias("movie_ids"),
        col("n_common").alias("n_users"),
    )


def _find_supporting_users(itemsets: DataFrame, user_itemsets: DataFrame) -> DataFrame:
    """Find each itemset's supporting users by intersecting those of its parent and sibling on the previous level."""
    tile_key = [*BASKET_KEY, "tile"]
    items = user_itemsets.selectExpr(*BASKET_KEY, "set_id AS item")
    tiled = assign_tiles(
        items, BASKET_KEY, leads=lit(True), trails=lit(True), side=SETS_PER_ROW
    )
    user_parents = (
        tiled.rows.repartition(
            compute_num_partitions(
                itemsets.sparkSession, tiled.n_meetings / PRODUCTS_PER_TASK
            ),
            *tile_key,
        )
        .groupBy(*tile_key)
        .agg(
            *(
                collect_list(when(col(role), col("item"))).alias(role)
                for role in ("leads", "trails")
            )
        )
        .select("user_id", "trails", explode("leads").alias("parent"))
    )
    siblings = itemsets.groupBy("parent", floor(col("set_id") / SETS_PER_ROW)).agg(
        collect_list("sibling").alias("siblings")
    )
    return (
        user_parents.join(siblings, "parent")
        .select(
            "user_id",
            "parent",
            explode(array_intersect("siblings", "trails")).alias("sibling"),
        )
        .join(itemsets, ["parent", "sibling"])
        .select("user_id", col("parent").alias("family"), "set_id", "n_users")
    )
