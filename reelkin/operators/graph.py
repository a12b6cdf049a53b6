"""Iterative algorithms on the neighbour graph and the bipartite user-movie graph.

Each iteration runs joins and aggregations and checkpoints the result to shared storage, so query plans stay short
and a lost executor costs at most one iteration. Only a few metrics per iteration are collected to the driver.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from reelkin.operators.catalog import deduplicate_titles
from reelkin.operators.ranking import top_k
from reelkin.operators.ratings import PAIR, get_watched_pairs
from reelkin.operators.recommend import join_neighbours
from reelkin.workspace import (
    IterationCheckpoint,
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
    release,
)

PAGERANK_HOPS_PER_PASS = 8
# Rewrite the edge checkpoint once at most this fraction of its edges remains.
SURVIVING_SHARE = 0.8


def explode_both_directions(src_col: str, dst_col: str) -> Column:
    """Explode an edge into two ``(node, partner)`` rows, one per direction."""
    directions = [(src_col, dst_col), (dst_col, src_col)]
    return inline(
        array(
            *(
                struct(col(a).alias("node"), col(b).alias("partner"))
                for a, b in directions
            )
        )
    )


def _nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct nodes of a two-column edge list."""
    return edges.select(explode(array(*edges.columns)).alias("node")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return the :func:`components` of the neighbour table as ``(movie_id, component_id, n_movies)``."""
    return components(links.select("popular_id", "movie_id")).toDF(
        "movie_id", "component_id", "n_movies"
    )


def components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for a two-column edge list, labelling each component by its minimum id."""
    labels = lowest_reachable(pairs)
    members = (
        _nodes(pairs)
        .join(labels, "node", "left")
        .selectExpr("node", "coalesce(lowest, node) AS component")
    )
    sizes = materialize_lookup_table(
        labels.groupBy(col("lowest").alias("component")).agg(F.count("*").alias("size"))
    )
    return members.join(sizes, "component", "left").selectExpr(
        "node", "component", "coalesce(size, 1L) AS size"
    )


def lowest_reachable(pairs: DataFrame) -> DataFrame:
    """Return ``(node, lowest)``, the minimum id reachable from each node of a two-column edge list.

    Nodes with only self-loops are omitted. Large-star and small-star steps (Kiveris et al., "Connected Components
    in MapReduce and Beyond") flatten every component into a star, in a number of iterations logarithmic in its size.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = edges.filter(col("high") != col("low"))
    while True:
        nodes, metrics = materialize_with_metrics(
            edges.select(explode_both_directions("high", "low"))
            .groupBy("node")
            .agg(
                least("node", F.min("partner")).alias("lowest"),
                F.max("partner").alias("highest"),
            ),
            unsettled=expr("count_if(lowest < node AND lowest < highest)"),
        )
        if not metrics["unsettled"]:
            release(edges)
            return nodes.select("node", "lowest")
        large_star_edges = edges.join(
            nodes.withColumnRenamed("node", "low"), "low"
        ).select("high", "lowest")
        roots = materialize_lookup_table(
            large_star_edges.groupBy("high").agg(F.min("lowest").alias("low"))
        )
        new_high = when(col("lowest") == col("low"), col("high")).otherwise(
            col("lowest")
        )
        previous_edges = edges
        edges = materialize(
            large_star_edges.join(roots, "high")
            .select(new_high.alias("high"), "low")
            .distinct()
        )
        release(previous_edges, nodes, roots)


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute PageRank over the links, ignoring self-loops, and return ``(movie_id, n_in, score)``.

    Teleports and dangling nodes both distribute mass uniformly, so a score is proportional to the visits of random
    walks that start once from every movie and decay by ``damping`` per hop. This avoids a global sum between hops.
    One-sided links only point to higher ids, so the walks terminate and the result is exact.
    """
    transitions = materialize(_build_transitions(links, damping))
    scores = transitions.filter("node = target").selectExpr(
        "node", "1D AS visits", "1D AS moving"
    )
    checkpoint = IterationCheckpoint()
    while True:
        for _ in range(PAGERANK_HOPS_PER_PASS):
            scores = _propagate_scores(scores, transitions)
        scores, metrics = checkpoint.advance(
            scores, moving=F.max("moving"), visits=F.sum("visits")
        )
        if (metrics["moving"] or 0.0) < tolerance:
            normalized_score = col("visits") / lit(metrics["visits"])
            return scores.select(
                col("node").alias("movie_id"), "n_in", normalized_score.alias("score")
            )


def _build_transitions(links: DataFrame, damping: float) -> DataFrame:
    """Return ``(node, target, share)`` per link, plus zero-weight self-loops so propagation retains every movie."""
    edges = links.selectExpr("popular_id AS node", "movie_id AS target")
    weighted_edges = edges.filter("node != target").withColumn(
        "share", damping / F.count("*").over(Window.partitionBy("node"))
    )
    return weighted_edges.union(_nodes(edges).selectExpr("node", "node", "0D"))


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Propagate scores by one hop; ``moving`` is the resulting increase in ``visits``.

    Both sides of the join are already partitioned by node, so each hop needs only one shuffle of partial sums.
    """
    return (
        scores.hint("merge")
        .join(transitions, "node")
        .groupBy(col("target").alias("node"))
        .agg(
            expr("1 + sum(visits * share) AS visits"),
            expr("sum(moving * share) AS moving"),
            expr("count(*) - 1 AS n_in"),
        )
    )


def recommend_by_hops(
    watched: DataFrame, links: DataFrame, mean_ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's ``k`` nearest unseen catalog movies as ``(user_id, rank, movie_id, hops, rating_avg)``.

    Ties in distance prefer the higher rating. A single breadth-first search runs for all users. Users are dropped
    once they have ``k`` movies or reach no new ones, so later iterations process fewer users.
    """
    catalog = materialize_lookup_table(
        deduplicate_titles(mean_ratings).select(
            "movie_id", "rating_avg", lit(True).alias("listed")
        )
    )
    links = materialize(
        links.select("popular_id", "movie_id").join(catalog, "movie_id", "left")
    )
    visited = watched.withColumn("hops", lit(0))
    candidates_by_hop = []
    visited_checkpoint = IterationCheckpoint()
    user_checkpoint = IterationCheckpoint()
    for hops in count(1):
        frontier = visited.filter(col("hops") == hops - 1).select(*PAIR)
        visited, metrics = visited_checkpoint.advance(
            join_neighbours(frontier, links)
            .withColumn("hops", lit(hops))
            .unionByName(visited, allowMissingColumns=True)
            .groupBy(*PAIR)
            .agg(
                F.min("hops").alias("hops"),
                F.max("listed").alias("listed"),
                F.max("rating_avg").alias("rating_avg"),
            ),
            new=count_if(col("hops") == hops),
        )
        candidates_by_hop.append(
            materialize(visited.filter((col("hops") == hops) & col("listed")))
        )
        if not metrics["new"]:
            break
        is_unfinished = (F.max("hops") == hops) & (
            count_if((col("hops") > 0) & col("listed")) < k
        )
        active_users = (
            visited.groupBy("user_id")
            .agg(is_unfinished.alias("unfinished"))
            .filter("unfinished")
        )
        visited = visited.join(
            user_checkpoint.advance(active_users, n=F.count("*"))[0],
            "user_id",
            "left_semi",
        )

    sort_order = ["hops", desc_nulls_last("rating_avg"), "movie_id"]
    recommendations = top_k(
        reduce(DataFrame.unionByName, candidates_by_hop), ["user_id"], sort_order, k
    )
    return recommendations.select("user_id", "rank", "movie_id", "hops", "rating_avg")


def find_bipartite_core(
    ratings: DataFrame, min_movies: int = 5, min_users: int = 20
) -> DataFrame:
    """Return ``(kind, member_id, degree)`` for the largest subgraph whose users and movies meet their minimum degree.

    Each iteration only subtracts the edges of newly pruned nodes, and the edge checkpoint shrinks with the core.
    """
    node_key = ["is_user", "member_id"]
    node_checkpoint = IterationCheckpoint()
    edge_checkpoint = IterationCheckpoint()
    edges, edge_metrics = edge_checkpoint.advance(
        get_watched_pairs(ratings), n=F.count("*")
    )

    def get_bidirectional_edges() -> DataFrame:
        return edges.selectExpr(
            "stack(2, true, user_id, movie_id, false, movie_id, user_id)"
        ).toDF(*node_key, "partner")

    below_min_degree = col("degree") < when(col("is_user"), min_movies).otherwise(
        min_users
    )
    nodes = (
        get_bidirectional_edges().groupBy(*node_key).agg(F.count("*").alias("degree"))
    )
    while True:
        nodes, node_metrics = node_checkpoint.advance(
            nodes, fallen=count_if(below_min_degree), edges=F.sum("degree") / 2
        )
        if not node_metrics["fallen"]:
            return nodes.selectExpr(
                "if(is_user, 'user', 'movie') AS kind", "member_id", "degree"
            )
        if node_metrics["edges"] <= SURVIVING_SHARE * edge_metrics["n"]:
            for join_key, side_filter in zip(PAIR, (col("is_user"), ~col("is_user"))):
                edges = edges.join(
                    nodes.filter(side_filter).select(col("member_id").alias(join_key)),
                    join_key,
                    "left_semi",
                )
            edges, edge_metrics = edge_checkpoint.advance(edges, n=F.count("*"))
        pruned_nodes = broadcast_if_small(
            nodes.filter(below_min_degree).select(*node_key), node_metrics["fallen"]
        )
        degree_decrements = (
            get_bidirectional_edges()
            .join(pruned_nodes, node_key, "left_semi")
            .groupBy(
                (~col("is_user")).alias("is_user"), col("partner").alias("member_id")
            )
            .agg(F.count("*").alias("lost"))
        )
        nodes = (
            nodes.filter(~below_min_degree)
            .join(degree_decrements, node_key, "left")
            .select(
                *node_key, (col("degree") - coalesce("lost", lit(0))).alias("degree")
            )
        )
