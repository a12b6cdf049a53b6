"""Find pairs of similar sets using MinHash locality-sensitive hashing (LSH), followed by exact verification.

See Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets", chapter 3. The hash functions are fixed,
so results are deterministic, and the only possible errors are false negatives.
"""

from __future__ import annotations

import math
import random
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from reelkin.functions.scores import jaccard
from reelkin.operators.cooccurrence import (
    compute_basket_sizes,
    pair_counts,
    sum_pair_products,
)
from reelkin.operators.graph import components, lowest_reachable
from reelkin.operators.lookups import distinct_values
from reelkin.operators.ratings import get_watched_pairs
from reelkin.workspace import (
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
    compute_num_partitions,
)

# False negative probability for a pair exactly at the threshold. It is lower for more similar pairs.
MISS_CHANCE = 0.01
# MinHash values per aggregation row; above roughly this many, Spark disables whole-stage codegen.
HASHES_PER_ROW = 32
# Bands in a row share its MinHash values. Beyond this many, adding a row gives better recall for the same cost.
BANDS_PER_ROW = 32
MEMBERS_PER_TASK = 2_000_000
# MinHash values per band. Larger bands need more hashes but reduce false positives; high thresholds allow larger bands.
MOVIE_BAND_SIZE = 3
USER_BAND_SIZE = 8


class _LshIndex(NamedTuple):
    """Sets with their canonical id (``original``), the canonical sets' members and shared buckets, and the partition count."""

    sets: DataFrame
    members: DataFrame
    buckets: DataFrame
    tasks: int


def find_similar_movies(
    ratings: DataFrame, min_users: int = 20, threshold: float = 0.3
) -> DataFrame:
    """Return ``(movie_a, movie_b, jaccard_estimate)`` for movies with similar audiences, popular or not."""
    members = get_watched_pairs(ratings).select(
        col("movie_id").alias("set_id"), col("user_id").alias("element")
    )
    pairs = find_similar_sets(members, min_users, threshold, MOVIE_BAND_SIZE)
    return pairs.drop("n_common").toDF("movie_a", "movie_b", "jaccard_estimate")


def find_lookalike_users(
    ratings: DataFrame, min_movies: int = 10, threshold: float = 0.8
) -> DataFrame:
    """Return ``(user_a, user_b, n_common, jaccard)`` for accounts that rated nearly the same movies."""
    members = get_watched_pairs(ratings).toDF("set_id", "element")
    return find_similar_sets(members, min_movies, threshold, USER_BAND_SIZE).toDF(
        "user_a", "user_b", "n_common", "jaccard"
    )


def find_account_rings(
    ratings: DataFrame, min_movies: int = 10, threshold: float = 0.8
) -> DataFrame:
    """Return the connected components of :func:`find_lookalike_users` as ``(user_id, ring_id, n_accounts)``.

    Each ring is labelled by its minimum user id. Keeping one account per ring removes an account farm's effect on
    the model. Accounts in a bucket are first verified against a single pivot, then only against accounts outside
    their ring, so the work is linear in the size of a farm.
    """
    lsh_index = _build_lsh_index(
        get_watched_pairs(ratings).toDF("set_id", "element"),
        min_movies,
        threshold,
        USER_BAND_SIZE,
    )

    def filter_similar_pairs(candidates: DataFrame) -> DataFrame:
        return _verify(candidates, lsh_index, threshold).select("item_a", "item_b")

    pivots = materialize_lookup_table(
        lsh_index.buckets.groupBy("bucket").agg(F.min("set_id").alias("item_a"))
    )
    pivot_candidates = (
        lsh_index.buckets.join(pivots, "bucket")
        .selectExpr("item_a", "set_id AS item_b")
        .filter("item_a < item_b")
    )
    pivot_matches = materialize(filter_similar_pairs(pivot_candidates.distinct()))
    cross_ring_matches = filter_similar_pairs(
        _cross_ring_candidates(
            lsh_index.buckets, lowest_reachable(pivot_matches).toDF("set_id", "ring")
        )
    )
    duplicates = lsh_index.sets.filter("set_id != original").select(
        "set_id", "original"
    )
    return components(
        materialize(duplicates.union(pivot_matches).union(cross_ring_matches))
    ).toDF("user_id", "ring_id", "n_accounts")


def _cross_ring_candidates(buckets: DataFrame, rings: DataFrame) -> DataFrame:
    """Return ``(item_a, item_b)`` sharing a bucket but not a ring. Pairs within a bucket's largest ring are never generated."""
    bucket_members = materialize(
        buckets.join(rings, "set_id", "left").withColumn(
            "ring", coalesce("ring", "set_id")
        )
    )
    ring_sizes = bucket_members.groupBy("bucket", "ring").count()
    largest_rings = ring_sizes.groupBy("bucket").agg(
        F.max(struct("count", "ring")).alias("top")
    )
    entries = bucket_members.join(
        materialize_lookup_table(
            largest_rings.selectExpr("bucket", "top.ring AS largest")
        ),
        "bucket",
    )
    weights = {"n": ((col("ring") != col("largest")).cast("int"), lit(1))}
    pairs = sum_pair_products(
        entries,
        compute_basket_sizes(bucket_members, ["bucket"]),
        "set_id",
        weights,
        lit(1),
        two_sided=True,
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            rings.toDF(f"item_{side}", f"ring_{side}"), f"item_{side}", "left"
        )
    cross_ring_pairs = pairs.filter(
        "coalesce(ring_a, item_a) != coalesce(ring_b, item_b)"
    )
    return cross_ring_pairs.selectExpr(
        "least(item_a, item_b) AS item_a", "greatest(item_a, item_b) AS item_b"
    ).distinct()


def find_similar_sets(
    members: DataFrame, min_size: int, threshold: float, band_size: int
) -> DataFrame:
    """Return similar pairs ``(set_a, set_b, n_common, jaccard)``, lower id first, from distinct ``(set_id, element)`` rows."""
    lsh_index = sets, _, buckets, n_partitions = _build_lsh_index(
        members, min_size, threshold, band_size
    )
    matches = _verify(
        pair_counts(buckets, ["bucket"], "set_id", size=lit(1)).drop("n_common"),
        lsh_index,
        threshold,
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        duplicates = sets.select(
            col("original").alias(f"item_{side}"), col("set_id").alias("copy")
        )
        matches = matches.repartition(
            n_partitions, f"item_{side}", f"item_{other_side}"
        ).join(duplicates, f"item_{side}")
        matches = matches.withColumn(f"item_{side}", col("copy")).drop("copy")
    similar_pairs = matches.select(
        least("item_a", "item_b"), greatest("item_a", "item_b"), "n_common", "jaccard"
    )

    identical_pairs = (
        pair_counts(
            sets.filter(col("n_copies") > 1), ["original"], "set_id", size=lit(1)
        )
        .join(sets.withColumnRenamed("set_id", "item_a"), "item_a")
        .select("item_a", "item_b", "size", lit(1.0))
    )
    return similar_pairs.union(identical_pairs).toDF(
        "set_a", "set_b", "n_common", "jaccard"
    )


def _build_lsh_index(
    members: DataFrame, min_size: int, threshold: float, band_size: int
) -> _LshIndex:
    """Build the LSH index, deduplicating identical sets to their minimum id so that they don't skew the buckets."""
    members, metrics = materialize_with_metrics(members, n=F.count("*"))
    n_partitions = compute_num_partitions(
        members.sparkSession, metrics["n"] / MEMBERS_PER_TASK
    )
    sets = materialize(_group_identical_sets(members, min_size))
    canonical_sets = sets.filter(col("set_id") == col("original"))
    # Co-locate each set's members so that its MinHash values are aggregated before the shuffle.
    members = materialize(
        members.join(canonical_sets, "set_id", "left_semi").repartitionByRange(
            n_partitions, "set_id", "element"
        )
    )
    return _LshIndex(
        sets, members, _shared_buckets(members, threshold, band_size), n_partitions
    )


def _group_identical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return ``(set_id, size, original, n_copies)`` for sets of at least ``min_size``, matching duplicates by 128-bit digest."""
    digests = [
        bit_xor(xxhash64(lit(digest_col), "element")).alias(digest_col)
        for digest_col in ("digest_1", "digest_2")
    ]
    sets = (
        members.groupBy("set_id")
        .agg(F.count("*").alias("size"), *digests)
        .filter(col("size") >= min_size)
    )
    sets = materialize(sets)
    dedup_key = ["size", "digest_1", "digest_2"]
    groups = materialize_lookup_table(
        sets.groupBy(*dedup_key).agg(
            F.min("set_id").alias("original"), F.count("*").alias("n_copies")
        )
    )
    return sets.join(groups, dedup_key).select("set_id", "size", "original", "n_copies")


def plan_lsh_bands(threshold: float, band_size: int) -> tuple[int, list[list[int]]]:
    """Return the number of signature rows and the MinHash indices that make up each band of a row.

    Bands are randomly sampled from a row and overlap, so a few MinHash values yield many bands. The number of values
    that two sets share in a row is binomially distributed, which gives the probability that no band matches.
    """

    def compute_row_miss_probability(n_bands: int) -> float:
        return sum(
            math.comb(HASHES_PER_ROW, n_matches)
            * threshold**n_matches
            * (1 - threshold) ** (HASHES_PER_ROW - n_matches)
            * (
                1
                - math.comb(n_matches, band_size) / math.comb(HASHES_PER_ROW, band_size)
            )
            ** n_bands
            for n_matches in range(HASHES_PER_ROW + 1)
        )

    n_rows = next(
        n
        for n in count(1)
        if compute_row_miss_probability(BANDS_PER_ROW) ** n <= MISS_CHANCE
    )
    n_bands = next(
        n for n in count(1) if compute_row_miss_probability(n) ** n_rows <= MISS_CHANCE
    )
    rng = random.Random(0)
    return n_rows, [
        rng.sample(range(HASHES_PER_ROW), band_size) for _ in range(n_bands)
    ]


def _shared_buckets(members: DataFrame, threshold: float, band_size: int) -> DataFrame:
    """Return ``(bucket, set_id)`` for each band in which a set matches another on all MinHash values.

    MinHash values are plain aggregates, so the signature of a very large set can be computed across many tasks.
    """
    n_rows, bands = plan_lsh_bands(threshold, band_size)
    minhashes = [
        expr(f"min(xxhash64(seed, {i})) AS minimum_{i}") for i in range(HASHES_PER_ROW)
    ]
    signatures = (
        members.selectExpr("*", f"explode(sequence(1, {n_rows})) AS row")
        .withColumn("seed", xxhash64("row", "element"))
        .groupBy("set_id", "row")
        .agg(*minhashes)
    )
    # The values in a band are already hashes, so their XOR can serve as the bucket key.
    bucket_keys = ", ".join(" ^ ".join(f"minimum_{i}" for i in band) for band in bands)
    signatures = materialize(
        signatures.selectExpr("set_id", f"array({bucket_keys}) AS buckets")
    )
    buckets = signatures.select("set_id", explode("buckets").alias("bucket"))
    # Nearly all buckets contain a single set and can be dropped.
    shared_buckets = materialize(
        buckets.groupBy("bucket").count().filter("count > 1").drop("count")
    )
    return materialize(buckets.join(shared_buckets, "bucket", "left_semi"))


def _verify(candidates: DataFrame, search: _LshIndex, threshold: float) -> DataFrame:
    """Filter candidates by exact Jaccard similarity, looking up the smaller set's elements in the larger set."""
    sets, members = search.sets, search.members
    for side in ("a", "b"):
        set_sizes = sets.select(
            col("set_id").alias(f"item_{side}"), struct("size", "set_id").alias(side)
        )
        candidates = candidates.join(set_sizes, f"item_{side}")
    smaller = least("a", "b")
    larger = greatest("a", "b")
    pairs = materialize(
        candidates.select(
            smaller["set_id"], smaller["size"], larger["set_id"], larger["size"]
        )
        .toDF("item_a", "n_a", "item_b", "n_b")
        .filter(col("n_a") / col("n_b") >= threshold)
    )
    larger_set_members = members.toDF("item_b", "element").join(
        distinct_values(pairs, "item_b"), "item_b", "left_semi"
    )
    return (
        pairs.join(members.toDF("item_a", "element"), "item_a")
        .join(larger_set_members, ["item_b", "element"], "left_semi")
        .groupBy("item_a", "item_b", "n_a", "n_b")
        .agg(F.count("*").alias("n_common"))
        .select("item_a", "item_b", "n_common", jaccard().alias("jaccard"))
        .filter(col("jaccard") >= threshold)
    )
