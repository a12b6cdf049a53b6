"""Check that global and per-group orderings give the same result regardless of partitioning."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from reelkin import workspace
from reelkin.operators import lookups, ratings
from reelkin.operators.ranking import with_rank, with_running_totals
from reelkin.operators.tiles import assign_tiles
from tests.builders import make_ratings
from tests.comparison import assert_same_rows


@pytest.fixture(autouse=True)
def many_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("n_rows", [0, 3, 500])
def test_ranks_and_running_totals_span_range_partitions(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id", "id % 7 AS amount")
    ids = range(n_rows - 1, -1, -1)
    assert_same_rows(with_rank(df, [desc("id")]), [(i, i % 7, n_rows - i) for i in ids])
    totals = accumulate(i % 7 for i in ids)
    expected = [(i, i % 7, total) for i, total in zip(ids, totals)]
    assert_same_rows(with_running_totals(df, [desc("id")], total="amount"), expected)


def test_rater_blocks_split_runs_of_duplicate_entries(spark):
    entries_by_movie = {
        1: [(5, None)] * 3 + [(5, 2.0)] * 23 + [(user, 1.0) for user in range(6, 40)],
        2: [(1, None), (1, 3.0), (2, 1.0), (2, 1.0)],
        3: [(user, 4.0) for user in range(5)],
    }
    rows = [
        (user, movie, rating)
        for movie, entries in entries_by_movie.items()
        for user, rating in entries
    ] + [(None, 1, 1.0)]
    random.Random(0).shuffle(rows)
    expected = [
        (movie, start // 4, len(entries), entries[start : start + 4])
        for movie, entries in entries_by_movie.items()
        for start in range(0, len(entries), 4)
    ]
    assert_same_rows(
        ratings.build_rater_blocks(make_ratings(spark, rows), block_size=4), expected
    )


def test_heavy_user_sequence_spans_partitions(spark, monkeypatch):
    monkeypatch.setattr(ratings, "ROWS_PER_SEQUENCE", 20)
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 1, rng.randrange(30)]),
            rng.randrange(25),
            3.0,
            rng.randrange(9),
        )
        for _ in range(500)
    ]
    sequences = defaultdict(dict)
    for user, movie, _, _ in sorted(
        (row for row in rows if row[3] > 0), key=lambda row: (row[3], row[1])
    ):
        sequences[user].setdefault(movie)
    transition_counts = Counter(
        transition for movies in sequences.values() for transition in pairwise(movies)
    )
    expected = []
    for movie in range(25):
        successors = sorted(
            (-n, next_movie)
            for (source, next_movie), n in transition_counts.items()
            if source == movie
        )
        total = -sum(n for n, _ in successors)
        top_successors = [(next_movie, -n) for n, next_movie in successors if -n >= 2][
            :3
        ]
        expected += [
            (movie, rank, next_movie, n, n / total)
            for rank, (next_movie, n) in enumerate(top_successors, 1)
        ]
    assert_same_rows(
        ratings.rank_next_movies(make_ratings(spark, rows), min_users=2), expected
    )


def test_each_pair_occurs_in_exactly_one_bounded_tile(spark):
    df = spark.range(300).selectExpr("if(id < 290, 0, 1) AS basket", "id AS item")
    tiled = assign_tiles(
        df, ["basket"], expr("item % 3 = 0"), expr("item % 2 = 0"), side=16
    )
    tiles = defaultdict(list)
    for row in tiled.rows.collect():
        tiles[row.basket, row.tile].append(row)
    pairs = [
        (a.item, b.item)
        for tile in tiles.values()
        for a in tile
        if a.leads
        for b in tile
        if b.trails
    ]
    expected = [
        (a, b)
        for a in range(0, 300, 3)
        for b in range(0, 300, 2)
        if (a < 290) == (b < 290)
    ]
    assert sorted(pairs) == expected and tiled.n_meetings == len(expected)
    assert max(map(len, tiles.values())) <= 3 * 16


def test_hot_key_does_not_skew_join_when_counts_exceed_broadcast_limit(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(workspace, "BROADCAST_NUMBERS", 0)
    monkeypatch.setattr(lookups, "MOST_RATED", 3)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    ratings_df = spark.range(0, 3000, 1, 8).selectExpr(
        "id AS user_id", "if(id % 3 = 0, -1, id div 3) AS movie_id"
    )
    with_counts_df = lookups.MovieCountLookup(
        ratings.count_ratings_per_movie(ratings_df)
    ).attach_to(ratings_df)
    result = with_counts_df.withColumn("task", spark_partition_id()).collect()
    assert Counter((row.movie_id < 0, row.n_ratings) for row in result) == {
        (True, 1000): 1000,
        (False, 2): 2000,
    }
    assert max(Counter(row.task for row in result).values()) < 400
