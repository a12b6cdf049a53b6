"""Tests for streaming jobs across micro-batch boundaries, restarts and batch retries."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr
from reelkin.operators.similarity import to_wide
from reelkin.sources import store as store_module
from reelkin.sources.messages import open_messages
from reelkin.sources.models import ModelStore
from reelkin.sources.replay import Replay
from reelkin.sources.tables import read_tables
from reelkin.streaming.activity import FeedHealth, TrendingMovies, ViewingSessions
from reelkin.streaming.job import ForeachBatchJob
from reelkin.streaming.landing import (
    InstantSimilar,
    MessageArchiver,
    MessageDecoder,
    RetryFilter,
)
from reelkin.streaming.recommender import LiveRecommender
from reelkin.streaming.statistics import LiveMeans, LivePairCounts, NewlyPopular
from tests.builders import (
    START,
    START_SECONDS,
    timestamp_at,
    make_events,
    make_links,
    make_means,
    make_messages,
    make_ratings,
    make_viewers,
)
from tests.comparison import assert_matches_sql, assert_same_rows, get_reference_sql

HOUR, DAY = 3600, 86_400


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def make_batched_replay(df, *boundaries: float) -> Replay:
    return Replay.cut_at(df, [timestamp_at(boundary) for boundary in boundaries])


def consume_with_batch_retry(job: ForeachBatchJob, replay: Replay):
    """Consume the replay, failing the second batch after its writes so that it is retried on restart."""
    original_write, labels = job.write, []

    def write_then_fail(batch_df, label):
        original_write(batch_df, label)
        labels.append(label)
        if len(labels) == 2:
            raise OSError("lost")

    job.write = write_then_fail
    for batch_index in replay:
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="lost"):
                job.catch_up(replay.stream)
        job.catch_up(replay.stream)
    assert labels[1] == labels[2] and len(set(labels)) == len(labels) - 1
    return job.result()


def publish(spark, store: str, links: dict, model_name: str) -> None:
    means_df = make_means(
        spark,
        [(movie_id, movie_id / 10, f"#{movie_id}") for movie_id in (10, 20, 30, 40)],
    )
    ModelStore(spark, store).publish(
        means_df, to_wide(make_links(spark, links)), model_name
    )


def test_replay_delivers_all_rows_across_extreme_timestamp_range(spark, store):
    messages_df = make_messages(
        spark, [(-60 * 365 * DAY, "1,1"), (0, "1,2"), (7000 * 365 * DAY, "1,3")]
    )
    decoded_df = MessageDecoder(spark, store).consume(Replay.evenly(messages_df))
    assert_same_rows(decoded_df.select("movie_id"), [(1,), (2,), (3,)])


def test_live_recommender_handles_edge_case_batches_and_batch_retry(spark, store):
    publish(spark, store, {10: [20, 30], 20: [40, 99]}, "m")
    job = LiveRecommender(spark, store, shown_users=0)
    job.seed(make_viewers(spark, [1, 2, 3]))
    rows = [
        (0, "9,10"),
        (0, "bad"),
        (10, "1,10"),
        (11, "1,50"),
        (12, None),
        (20, "2,50"),
        (40, "1,20"),
        (41, "1,10"),
    ]
    state_df = consume_with_batch_retry(
        job, make_batched_replay(make_messages(spark, rows), 10, 20, 30, 40)
    )
    assert_same_rows(
        state_df,
        [(1, [10, 50, 20], [40, 30], "m"), (2, [50], [], None), (3, [], [], None)],
    )
    assert_same_rows(
        job.quarantine.read(),
        [(1, timestamp_at(0), "bad"), (4, timestamp_at(12), None)],
    )


def test_new_model_applies_to_later_batches_and_preserves_other_recommendations(
    spark, store
):
    publish(spark, store, {10: [20], 30: [40]}, "old")
    job = LiveRecommender(spark, store, shown_users=0, admit_unknown=True)
    replay = make_batched_replay(
        make_messages(
            spark, [(0, "1,10"), (0, "2,10"), (0, "3,30"), (9, "1,50"), (9, "3,50")]
        ),
        5,
    )
    with job.start(replay.stream, batch_seconds=0) as running_job:
        next(replay)
        running_job.drain()
        publish(spark, store, {10: [40]}, "new")
        next(replay)
        running_job.drain()
    assert_same_rows(
        job.result(),
        [
            (1, [10, 50], [40], "new"),
            (2, [10], [20], "old"),
            (3, [30, 50], [40], "old"),
        ],
    )


def test_new_batches_are_not_treated_as_retries_after_checkpoint_loss(spark, store):
    publish(spark, store, {10: [20]}, "m")
    job = LiveRecommender(spark, store, shown_users=0, admit_unknown=True)
    job.consume(make_batched_replay(make_messages(spark, [(0, "1,10")])))
    Path(store, "progress").rename(Path(store, "lost"))
    assert_same_rows(
        job.consume(make_batched_replay(make_messages(spark, [(0, "1,30")]))),
        [(1, [10, 30], [20], "m")],
    )


def test_similar_movies_are_emitted_exactly_once_per_message(spark, store):
    publish(spark, store, {10: [10, 99, 30]}, "m")
    messages_df = make_messages(
        spark, [(0, "1,10"), (0, "1,20"), (9, "1,10"), (9, "x,10")]
    )
    similar_df = consume_with_batch_retry(
        InstantSimilar(spark, store), make_batched_replay(messages_df, 5)
    )
    assert_same_rows(
        similar_df, [(0, 3, 1, 10, 30, "#30", 3.0), (2, 3, 1, 10, 30, "#30", 3.0)]
    )


def test_archive_is_partitioned_by_utc_date(spark, store):
    job = MessageArchiver(spark, store)
    archive_df = job.consume(
        make_batched_replay(
            make_messages(spark, [(-1, "1,2,3.5,4"), (0, "1,2,x"), (1, "1")]), 0
        )
    )
    assert_same_rows(
        archive_df,
        [
            (0, 1, 2, 3.5, 4, timestamp_at(-DAY).date()),
            (1, 1, 2, None, None, START.date()),
        ],
    )
    assert len(list(Path(store, "archive").glob("received_date=*"))) == 2
    assert_same_rows(job.quarantined(), [(2, timestamp_at(1), "1")])


def test_retried_events_are_deduplicated_regardless_of_delay(spark, store):
    events_df = make_events(
        spark,
        [
            (2, 1, 1, None, None, 0),
            (1, 1, 1, None, None, 0),
            (3, 1, 1, 2.0, None, 1),
            (4, None, 1, 1.0, 0, 1),
        ]
        + [
            (5, 1, 1, None, None, 90 * DAY),
            (6, 1, 2, 1.0, 0, 90 * DAY),
            (6, 1, 2, 1.0, 0, 90 * DAY),
        ],
    )
    deduplicated_df = consume_with_batch_retry(
        RetryFilter(spark, store), make_batched_replay(events_df, DAY)
    )
    assert sorted(row.event_id for row in deduplicated_df.collect()) == [1, 3, 6]


def test_live_means_count_duplicate_events_once(spark, store):
    job = LiveMeans(spark, store)
    job.seed(
        make_ratings(spark, [(1, 1, 1.0), (None, 1, 2.0), (1, 2, None), (1, None, 5.0)])
    )
    first_batch = [(1, None, 1, 6.0, 0, 0), (2, 1, 3, None, 0, 0)]
    events_df = make_events(
        spark,
        [*first_batch, *first_batch, (3, 1, 1, 3.0, 0, 9), (4, 1, None, 1.0, 0, 9)],
    )
    consume_with_batch_retry(job, make_batched_replay(events_df, 5))
    assert_same_rows(job.result(), [(1, 4, 2, 3.0), (2, 0, 0, None), (3, 0, 0, None)])


def test_movie_is_emitted_with_event_that_reaches_popularity_threshold(spark, store):
    job = NewlyPopular(spark, store, min_ratings=3)
    job.seed(make_ratings(spark, [(1, 1)] * 3 + [(1, 2)]))
    rows = [
        (1, 1, 0),
        (2, 2, 0),
        (2, 2, 0),
        (3, 3, 0),
        (5, 2, 9),
        (4, 2, 9),
        (6, 3, 9),
        (7, 2, 19),
        (8, 3, 19),
    ]
    events_df = make_events(
        spark,
        [
            (event_id, 1, movie_id, 1.0, 0, received_at)
            for event_id, movie_id, received_at in rows
        ],
    )
    assert_same_rows(
        consume_with_batch_retry(job, make_batched_replay(events_df, 5, 15)),
        [(2, 1, 4, timestamp_at(9)), (3, 0, 8, timestamp_at(19))],
    )


def test_movie_pairs_are_counted_once_across_batches(spark, store):
    rows = [
        (1, 1, 0),
        (2, 1, 0),
        (2, 2, 0),
        (1, 2, 9),
        (1, 1, 9),
        (2, 2, 9),
        (3, 2, 9),
        (1, 3, 9),
        (None, 1, 9),
    ]
    events_df = make_events(
        spark,
        [
            (i, user_id, movie_id, 1.0, 0, received_at)
            for i, (user_id, movie_id, received_at) in enumerate(rows)
        ],
    )
    pairs_df = consume_with_batch_retry(
        LivePairCounts(spark, store, min_common=2), make_batched_replay(events_df, 5)
    )
    assert_same_rows(pairs_df, [(1, 2, 2, 3, 2, 2 / 3)])


def test_feed_health_window_can_span_batches(spark, store):
    messages_df = make_messages(
        spark,
        [
            (0, "1,1"),
            (1, "9,1"),
            (1, "x"),
            (3, "1,1"),
            (4, "2,1"),
            (4.999, None),
            (5, "1,1"),
        ],
    )
    health_df = consume_with_batch_retry(
        FeedHealth(spark, store, make_viewers(spark, [1, 2])),
        make_batched_replay(messages_df, 2),
    )
    assert_same_rows(
        health_df, [(timestamp_at(0), 6, 2, 1, 3, 2), (timestamp_at(5), 1, 0, 0, 1, 1)]
    )


def test_late_event_updates_ranking_of_its_event_time_window(spark, store):
    rows = [
        (1, 7, 0, 0),
        (1, 7, 1, 1),
        (1, 8, 2, 2),
        (1, 9, DAY, DAY),
        (2, 8, 5, DAY + 5),
        (3, 9, 4, DAY + 5),
    ]
    events_df = make_events(
        spark,
        [
            (i, user_id, movie_id, 1.0, *times)
            for i, (user_id, movie_id, *times) in enumerate(rows)
        ],
    )
    job = TrendingMovies(spark, store, slide="24 hours", k=1)
    rankings_df = consume_with_batch_retry(
        job, make_batched_replay(events_df, HOUR, DAY + 1)
    )
    assert_same_rows(
        rankings_df, [(timestamp_at(0), 1, 8, 2), (timestamp_at(DAY), 1, 9, 1)]
    )


def test_late_event_merges_two_sessions(spark, store):
    rows = [
        (1, 7, 0, 0),
        (1, 8, HOUR, HOUR),
        (2, 7, 0, 0),
        (2, 7, 1801, 1801),
        (2, 7, 9 * HOUR, 0),
        (2, 7, None, 0),
    ]
    rows += [(1, 7, 1800, 5 * HOUR), (2, 9, -10, 5 * HOUR), (2, 9, 900 - DAY, DAY)]
    events_df = make_events(
        spark,
        [
            (i, user_id, movie_id, 1.0, *times)
            for i, (user_id, movie_id, *times) in enumerate(rows)
        ],
    )
    sessions_df = consume_with_batch_retry(
        ViewingSessions(spark, store),
        make_batched_replay(events_df.union(events_df), 2 * HOUR),
    )
    expected = [(1, 0, HOUR, 3, 2), (2, -10, 0, 2, 2), (2, 1801, 1801, 1, 1)]
    assert_same_rows(
        sessions_df,
        [
            (user_id, START_SECONDS + start, START_SECONDS + end, *counts)
            for user_id, start, end, *counts in expected
        ],
    )


@pytest.mark.parametrize(
    "query", ["stream_feed_health", "stream_sessions", "stream_trending_movies"]
)
def test_windowed_jobs_match_reference_sql_when_batches_arrive_in_reverse(
    spark, tiny_tables, store, monkeypatch, query
):
    monkeypatch.setattr(store_module, "CHANGES_PER_COMPACTION", 2)
    monkeypatch.setattr(store_module, "BYTES_PER_BUCKET", 3_000)
    messages_df, events_df, viewers_df = read_tables(
        spark, tiny_tables, "live_messages", "live_ratings", "viewers"
    )
    source_df, job = {
        "stream_feed_health": (messages_df, FeedHealth(spark, store, viewers_df)),
        "stream_sessions": (events_df, ViewingSessions(spark, store)),
        "stream_trending_movies": (events_df, TrendingMovies(spark, store)),
    }[query]
    reversed_batch_index = expr("ntile(5) OVER (ORDER BY received_at DESC) - 1")
    assert_matches_sql(
        job.consume(Replay(source_df, reversed_batch_index, 5)),
        get_reference_sql(query),
        tiny_tables,
    )


def test_large_message_file_is_split_across_tasks_and_preserves_line_order(
    spark, tmp_path, store, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.csv").write_text(
        "".join(f"1,{movie_id},3.5,9\r\n" for movie_id in range(2_000)) + "\n1,2000"
    )
    decoder = MessageDecoder(spark, store)
    decoder.catch_up(open_messages(spark, f"text:{tmp_path}/inbox"))
    rows = sorted(decoder.result().collect())
    assert [row["movie_id"] for row in rows] == [*range(2_000), None, 2_000]
    assert (
        len({row["msg_id"] for row in rows}) == len(rows)
        and len(decoder.result().inputFiles()) > 5
    )
