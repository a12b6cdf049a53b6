"""Reconstruct the streaming job's recommendations after each micro-batch from the message log in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from reelkin.functions.clock import interval_start
from reelkin.functions.lists import collect_in_order
from reelkin.operators.ranking import top_k, with_rank
from reelkin.operators.ratings import PAIR
from reelkin.operators.recommend import (
    get_rating_sort_order,
    join_neighbours,
    build_link_lookup,
    build_linked_title_lookup,
    build_title_lookup,
)
from reelkin.settings import BATCH_SECONDS, LIST_LENGTH
from reelkin.workspace import materialize

SPAN_KEY = ["user_id", "width", "span"]


def build_recommendation_timeline(
    events: DataFrame,
    links: DataFrame,
    means: DataFrame,
    batch_seconds: int = BATCH_SECONDS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return ``(batch_start, user_id, n_watched, recommendations)`` for each batch in which a user was served a list.

    Each user's batches are indexed by ``step``. A candidate is eligible from the step that first generates
    it until the step in which it is watched. Joining every step to every candidate would be quadratic for
    highly active users, so the intervals are indexed in a segment tree: each is split into a few aligned spans of
    1, 2, 4, ... steps, each span keeps its top ``k``, and each step is joined to the few spans that contain it.
    Candidates carry only their global rank among recommendable titles (``place``); titles are joined back last.
    """
    steps = materialize(_build_batch_steps(events, batch_seconds))
    links = build_link_lookup(links)
    ranking = with_rank(
        build_linked_title_lookup(means, links, k), get_rating_sort_order(), "place"
    )
    ranking = build_title_lookup(ranking.select("place", "movie_id", "title"))
    intervals = materialize(
        _build_candidate_intervals(steps, links)
        .join(ranking, "movie_id")
        .drop("movie_id", "title")
    )
    batches = steps.filter(isnull("movie_id")).drop("movie_id")
    first_candidate_steps = intervals.groupBy("user_id").agg(
        F.min("since").alias("since")
    )
    served_batches = batches.join(first_candidate_steps, "user_id").filter(
        col("step") >= col("since")
    )

    candidates = (
        served_batches.withColumn("width", _explode_span_widths(col("n_steps")))
        .withColumn("span", floor(col("step") / col("width")))
        .join(
            top_k(_split_into_aligned_spans(intervals), SPAN_KEY, ["place"], k).drop(
                "rank"
            ),
            SPAN_KEY,
            "left",
        )
    )
    group_cols = ["batch_start", "user_id", "n_watched"]
    recommendation = when(isnotnull("movie_id"), struct("movie_id", "title"))
    return (
        top_k(candidates, group_cols, [asc_nulls_last("place")], k)
        .join(ranking, "place", "left")
        .groupBy(*group_cols)
        .agg(
            array_compact(collect_in_order(recommendation, "rank")).alias(
                "recommendations"
            )
        )
    )


def _build_batch_steps(events: DataFrame, batch_seconds: int) -> DataFrame:
    """Return one row with a null ``movie_id`` per user and batch, plus one per movie first watched in that batch.

    Window partitions have one row per batch, so their size is bounded by the log's duration, not by event volume.
    """
    batched = materialize(
        events.select(
            *PAIR, interval_start("received_at", batch_seconds).alias("batch_start")
        )
    )
    batch_key = ["user_id", "batch_start"]
    first_watches = batched.groupBy(*PAIR).agg(
        F.min("batch_start").alias("batch_start")
    )
    user_window = Window.partitionBy("user_id").orderBy("batch_start")
    batches = (
        first_watches.unionByName(batched.drop("movie_id"), allowMissingColumns=True)
        .groupBy(*batch_key)
        .agg(count("movie_id").alias("n_new"))
        .select(
            *batch_key,
            (row_number().over(user_window) - 1).alias("step"),
            count("*").over(Window.partitionBy("user_id")).alias("n_steps"),
            F.sum("n_new").over(user_window).alias("n_watched"),
        )
    )
    return first_watches.join(batches, batch_key).unionByName(
        batches, allowMissingColumns=True
    )


def _build_candidate_intervals(steps: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, since, until)``, the step interval in which a movie is an unwatched candidate."""
    watched = steps.filter(isnotnull("movie_id")).select(*PAIR, "n_steps", "step")
    candidates = join_neighbours(
        watched, links.select("popular_id", "movie_id")
    ).withColumnRenamed("step", "since")
    return (
        candidates.unionByName(watched, allowMissingColumns=True)
        .groupBy(*PAIR)
        .agg(
            F.min("since").alias("since"),
            coalesce(F.min("step"), F.max("n_steps")).alias("until"),
        )
        .filter(isnotnull("since"))
    )


def _split_into_aligned_spans(intervals: DataFrame) -> DataFrame:
    """Split each interval into the fewest aligned spans: those it covers without covering their parent."""
    start = ceil(col("since") / col("width"))
    end = floor(col("until") / col("width"))
    boundary_spans = array(when(start % 2 == 1, start), when(end % 2 == 1, end - 1))
    return (
        intervals.filter(col("since") < col("until"))
        .withColumn("width", _explode_span_widths(col("until") - col("since")))
        .filter(start < end)
        .withColumn("span", explode(boundary_spans))
        .filter(isnotnull("span"))
        .select(*SPAN_KEY, "place")
    )


def _explode_span_widths(length: Column) -> Column:
    """Generate one row for each power of two that doesn't exceed ``length``."""
    powers = lit([1 << level for level in range(31)])
    return explode(F.slice(powers, 1, F.length(F.bin(length))))
