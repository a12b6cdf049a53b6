"""Shuffle size, storage and memory usage of the expensive jobs. All ratings are synthetic."""

from __future__ import annotations

import random
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from reelkin import SimilarityRules, workspace
from reelkin.operators import (
    cooccurrence,
    evaluation,
    pair_grid,
    parcels,
    ratings,
    similarity,
    stripes,
)
from reelkin.operators.recommend import recommend
from reelkin.operators.similarity import compute_rating_correlations
from reelkin.operators.state import build_watch_lists
from reelkin.operators.timeline import build_recommendation_timeline
from reelkin.sources import store as store_module
from reelkin.sources.outside import FileStore
from reelkin.streaming.statistics import LivePairCounts
from tests.builders import make_events, make_links, make_means, make_ratings, make_state
from tests.comparison import assert_same_rows


@pytest.fixture
def shuffled(spark):
    """Return a function that reports the total bytes of shuffle files created since the test started."""
    local_dirs = [
        Path(local_dir.getPath())
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def get_file_sizes() -> dict[Path, int]:
        try:
            return {
                file: file.stat().st_size
                for local_dir in local_dirs
                for file in local_dir.glob("*/shuffle_*.data")
            }
        except FileNotFoundError:
            return get_file_sizes()

    existing_files = get_file_sizes()
    return lambda: sum(
        size for file, size in get_file_sizes().items() if file not in existing_files
    )


@pytest.fixture
def as_if_large(monkeypatch, configure):
    """Disable broadcasts and partition coalescing, and retain shuffle files so they can be measured."""
    monkeypatch.setattr(workspace, "BROADCAST_NUMBERS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false",
        }
    )


def make_random_ratings(spark, n_users: int, ratings_per_user: int, n_movies: int):
    rng = np.random.default_rng(0)
    movie_ids = np.concatenate(
        [rng.choice(n_movies, ratings_per_user, replace=False) for _ in range(n_users)]
    )
    id_columns = {
        "user_id": np.arange(n_users).repeat(ratings_per_user),
        "movie_id": movie_ids,
    }
    return spark.createDataFrame(
        pa.table(
            id_columns
            | {"rating": rng.integers(1, 11, len(movie_ids)) / 2, "rated_at": movie_ids}
        )
    )


def test_materialize_removes_shuffle_files_and_restores_config(spark, shuffled):
    workspace.materialize(spark.range(10_000).repartition(3))
    deadline = time.monotonic() + 10
    while shuffled() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled()
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_SETTING, None) is None


def test_correlation_sums_shuffle_few_bytes_per_pair(spark, as_if_large, shuffled):
    assert compute_rating_correlations(
        make_random_ratings(spark, 40, 300, 3_000), SimilarityRules(min_ratings=1)
    ).count()
    assert shuffled() < 9 * (40 * 300 * 299 // 2)


def test_packed_stripes_preserve_extreme_ids_and_aggregate_across_chunks(monkeypatch):
    monkeypatch.setattr(parcels, "PAIRS_PER_LOAD", 2)
    ids = [-(2**63), -1, 2**63 - 1]
    key_columns = {"item_a": [2**63 - 1], "size_a": [5], "part": [0]}
    stripe = pa.record_batch(
        key_columns | {"item_b": [ids], "n": [[1, 2**40, 3]], "x": [[0.1, -1e300, 0.0]]}
    )
    serializer = stripes.StripeSerializer(
        {"item_b": "bigint", "n": "bigint", "x": "double"}, n_buckets=3
    )
    reducer = stripes.StripeReducer(["n", "x"], 1, None)
    result = pa.Table.from_batches(
        reducer(serializer.received(serializer.sent([stripe] * 4), reducer))
    ).to_pydict()
    assert (result["item_b"], result["n"], result["x"]) == (
        ids,
        [4, 2**42, 12],
        [0.4, -4e300, 0.0],
    )


def test_multiplier_peak_memory_is_independent_of_partition_size():
    def measure_peak_memory(n_entries: int) -> int:
        items = np.random.default_rng(0).integers(0, 50_000, n_entries)
        ones = np.ones(n_entries, np.int64)
        weights = dict.fromkeys(("size", "lead_n", "trail_n"), ones)
        batches = pa.table(
            {"basket": np.arange(n_entries) // 5, "item": items} | weights
        ).to_batches(10_000)
        tracemalloc.start()
        try:
            assert sum(
                map(
                    len,
                    stripes.StripeMultiplier(["basket"], ["n"], False, True, 1)(
                        batches
                    ),
                )
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(3_000_000) < 1.25 * measure_peak_memory(300_000)


def test_sequences_are_partitioned_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(ratings, "SEQUENCED_ROWS_PER_TASK", 1_000)
    transitions_df = ratings._with_next_movie(make_random_ratings(spark, 2_000, 6, 500))
    partition_sizes = (
        transitions_df.selectExpr("spark_partition_id() AS task", "next_id")
        .toPandas()
        .groupby("task")
        .size()
    )
    assert partition_sizes.sum() == 12_000 and partition_sizes.max() < 1_500


def test_streaming_state_for_heavy_user_has_one_row_per_movie_not_per_pair(
    spark, store
):
    job = LivePairCounts(spark, store)
    job.update(make_ratings(spark, [(1, movie) for movie in range(200)]), "first")
    assert job.co_ratings.products.read().count() == 200
    assert job.result().isEmpty()


def make_packed_batch(n_pairs: int) -> pa.RecordBatch:
    ids = np.sort(np.random.default_rng(0).integers(0, 2**60, n_pairs))
    stripe = pa.record_batch(
        {"item_a": [1], "size_a": [5], "part": [0], "item_b": [ids]}
    )
    return parcels.pack_stripes(stripe, np.zeros(1, np.int64), ["item_b"])


def test_unpack_peak_memory_is_independent_of_batch_size(monkeypatch):
    monkeypatch.setattr(parcels, "PAIRS_PER_LOAD", 20_000)

    def measure_peak_memory(n_blocks: int) -> int:
        batch = pa.concat_batches([make_packed_batch(5_000)] * n_blocks)
        tracemalloc.start()
        try:
            assert (
                sum(
                    map(
                        len,
                        parcels.unpack_stripes(
                            parcels.iter_blocks([batch]), {"item_b": "bigint"}
                        ),
                    )
                )
                == n_blocks
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(200) < 1.25 * measure_peak_memory(20)


def test_long_histories_shuffle_ratings_instead_of_pairs(spark, as_if_large, shuffled):
    ratings_df = make_random_ratings(spark, 30, 400, 2_000)
    pairs = cooccurrence.pair_counts(
        ratings_df, ["user_id"], "movie_id", lit(1), at_least=7
    ).collect()
    assert shuffled() < 40 * 30 * 400
    interactions = np.zeros((30, 2_000))
    ratings_pdf = ratings_df.toPandas()
    interactions[ratings_pdf["user_id"], ratings_pdf["movie_id"]] = 1
    expected_counts = np.triu(interactions.T @ interactions, 1)
    assert pairs and sorted(map(tuple, pairs)) == [
        (a, b, expected_counts[a, b]) for a, b in np.argwhere(expected_counts >= 7)
    ]


@pytest.mark.parametrize("two_sided", [False, True])
def test_mixed_size_baskets_aggregate_across_layers_and_buckets(
    spark, monkeypatch, two_sided
):
    for name, limit in {
        "TILE_SIDE": 12,
        "PARTNERS_PER_PART": 150,
        "PRODUCTS_PER_BUCKET": 100,
    }.items():
        monkeypatch.setattr(cooccurrence, name, limit)
    monkeypatch.setattr(stripes, "BASKETS_PER_PART", 2)
    monkeypatch.setattr(pair_grid, "PRODUCTS_PER_STEP", 30)
    rng = np.random.default_rng(0)
    in_basket = rng.random((50, 40)) < np.repeat([0.6, 0.15], [10, 40])[:, None]
    left_weights = in_basket * rng.integers(0, 3, in_basket.shape)
    right_weights = in_basket * rng.integers(1, 3, in_basket.shape)
    basket_ids, item_ids = np.nonzero(in_basket)
    columns = {
        "user_id": basket_ids // 2,
        "term": basket_ids % 2,
        "movie_id": item_ids,
        "n": in_basket.sum(axis=0)[item_ids],
    }
    entries_df = spark.createDataFrame(
        pa.table(
            columns | {"a": left_weights[in_basket], "b": right_weights[in_basket]}
        )
    )
    basket_sizes_df = cooccurrence.compute_basket_sizes(entries_df, ["user_id", "term"])
    sums = {"product": (col("a"), col("b")), "half": (col("a") / 2, col("b"))}
    result = cooccurrence.sum_pair_products(
        entries_df, basket_sizes_df, "movie_id", sums, col("n"), two_sided=two_sided
    ).collect()
    products = (
        left_weights.T @ right_weights
        if two_sided
        else np.triu(left_weights.T @ right_weights)
    )
    assert sorted(map(tuple, result)) == [
        (a, b, products[a, b], products[a, b] / 2) for a, b in np.argwhere(products)
    ]


def test_external_store_writes_large_seed_in_one_commit(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "BYTES_PER_BUCKET", 500)
    external_store = FileStore(spark, "json", store)
    seed_rows = [(user, [], []) for user in range(30)]
    external_store.replace("recommend", make_state(spark, seed_rows))
    assert len(external_store.tables["recommend"].commits()) == 1
    assert_same_rows(external_store.tables["recommend"].read(), seed_rows)


def test_unpack_peak_memory_is_about_twice_the_chunk_size():
    batches = [make_packed_batch(5_000)] * 100
    tracemalloc.start()
    try:
        (chunk,) = parcels.unpack_stripes(
            parcels.iter_blocks(batches), {"item_b": "bigint"}
        )
        assert tracemalloc.get_traced_memory()[1] < 2.5 * 8 * len(
            chunk["item_b"].flatten()
        )
    finally:
        tracemalloc.stop()


def test_rating_counts_are_shuffled_with_pairs_only_above_lookup_limit(
    spark, monkeypatch, as_if_large, shuffled
):
    ratings_df = make_random_ratings(spark, 100, 200, 3_000)
    rules = SimilarityRules(min_ratings=1, min_common=5)
    via_lookup_df = similarity.scored_pairs(ratings_df, rules)
    pairs = sorted(via_lookup_df.collect())
    lookup_shuffle_bytes = shuffled()
    monkeypatch.setattr(similarity, "COUNTS_PER_TASK", 0)
    via_shuffle_df = similarity.scored_pairs(ratings_df, rules)
    assert pairs and pairs == sorted(via_shuffle_df.collect())
    assert lookup_shuffle_bytes < 0.8 * (shuffled() - lookup_shuffle_bytes)


def test_joining_neighbours_to_ratings_shuffles_only_ids(
    spark, monkeypatch, configure, as_if_large, shuffled
):
    configure({"spark.sql.shuffle.partitions": "32"})
    links_df = spark.range(10_000).selectExpr(
        "id div 20 AS popular_id", "id + 500 AS movie_id", "rand(0) AS jaccard"
    )
    monkeypatch.setattr(evaluation, "neighbours", lambda *_: links_df)
    targets_df = spark.range(10_000).selectExpr("id AS user_id", "id % 500 AS movie_id")
    predictions = evaluation.predict_from_neighbours(
        make_ratings(spark, [(0, 500, 4.0), (0, 520, 1.0)]), targets_df
    ).collect()
    assert [tuple(row) for row in predictions if row["n_used"]] == [(0, 0, 1, 4.0)]
    assert shuffled() < 17 * 20 * 10_000


def test_each_bucket_is_reduced_before_the_next_is_unpacked():
    batches = [
        make_packed_batch(100_000).set_column(0, "bucket", pa.array([bucket]))
        for bucket in range(2)
    ]
    deserialized = stripes.StripeSerializer({"item_b": "bigint"}, n_buckets=2).received(
        batches, stripes.StripeReducer([], 1, None)
    )
    tracemalloc.start()
    try:
        assert len(next(deserialized)["item_b"].flatten()) == 100_000
        assert tracemalloc.get_traced_memory()[0] < 8 * 100_000
    finally:
        tracemalloc.stop()
    assert len(list(deserialized)) == 1


def test_timeline_does_not_shuffle_a_title_per_candidate(spark, configure, shuffled):
    configure({workspace.SHUFFLE_CLEANUP_SETTING: "false"})
    rng = random.Random(0)
    means_df = make_means(
        spark, [(movie, 3.0, rng.randbytes(1_000).hex()) for movie in range(100)]
    )
    links_df = make_links(
        spark, {movie: rng.sample(range(100), 3) for movie in range(100)}
    )
    events_df = make_events(
        spark, [(n, n % 250, rng.randrange(100), 1.0, 0, n) for n in range(2_000)]
    )
    assert (
        len(build_recommendation_timeline(events_df, links_df, means_df).collect())
        == 2_000
    )
    assert shuffled() < 2_000 * 1_000


def test_deduplicated_ratings_use_little_more_storage_than_movie_ids(spark):
    deduplicated_df = similarity.select_counted_rows(
        make_random_ratings(spark, 8_000, 5, 200), SimilarityRules(count_repeats=False)
    )
    assert deduplicated_df.count() == 40_000
    assert (
        sum(
            Path(file.removeprefix("file:")).stat().st_size
            for file in deduplicated_df.inputFiles()
        )
        < 1.5 * 40_000
    )


def test_partitioning_by_user_shuffles_few_bytes_per_rating(
    spark, as_if_large, shuffled
):
    pairs = cooccurrence.pair_counts(
        make_random_ratings(spark, 1_000, 50, 60), ["user_id"], "movie_id", lit(1)
    ).collect()
    assert sum(pair["n_common"] for pair in pairs) == 1_000 * (50 * 49 // 2)
    assert shuffled() < 3 * 50_000
