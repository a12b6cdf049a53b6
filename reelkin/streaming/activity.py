"""Windowed streaming jobs for feed health, trending movies and viewing sessions.

These jobs persist both open and closed windows. Late rows from lagging partitions or backfilled files are still
counted, so there is no watermark and the deduplication state never expires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from reelkin.functions.clock import DAY_SECONDS, floor_to_multiple, interval_start
from reelkin.operators.ranking import top_k
from reelkin.operators.ratings import PAIR, drop_null_ids
from reelkin.settings import BATCH_SECONDS
from reelkin.sources.messages import parse_messages
from reelkin.sources.store import CounterTable, KeyedTable
from reelkin.streaming.job import TableUpdatingJob
from reelkin.streaming.novelty import aggregate_first_seen
from reelkin.workspace import materialize, run_concurrently

# How far a device's event time may lag or lead the arrival time and still be considered valid.
MAX_LATENESS_SECONDS = DAY_SECONDS
MAX_CLOCK_SKEW_SECONDS = 600


def filter_timely_events(events: DataFrame) -> DataFrame:
    """Keep events with non-null IDs and a ``rated_at`` within the lateness and clock skew limits."""
    arrival = unix_seconds("received_at")
    return drop_null_ids(events).filter(
        col("rated_at").between(
            arrival - MAX_LATENESS_SECONDS, arrival + MAX_CLOCK_SKEW_SECONDS
        )
    )


class FeedHealth(TableUpdatingJob):
    """Counts rejected, unknown-user and applied messages per arrival-time interval."""

    name = "feed_health"
    output_mode = "update"
    counters = {
        "n_messages": "sum(n)",
        "n_rejected": "sum(if(user_id IS NULL, n, 0))",
        "n_unknown": "sum(if(user_id IS NOT NULL AND registered IS NULL, n, 0))",
        "n_applied": "sum(if(registered, n, 0))",
        "n_users": "count_if(registered AND is_new)",
    }

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        viewers: DataFrame,
        seconds: int = BATCH_SECONDS,
    ) -> None:
        super().__init__(spark, store)
        self.viewers = viewers.selectExpr("user_id", "true AS registered")
        self.seconds = seconds
        schema = "batch_start timestamp, " + ", ".join(
            f"{name} bigint" for name in self.counters
        )
        self.intervals = CounterTable(
            spark, f"{store}/{self.name}", schema, ["batch_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Emit a row per message plus a first-seen row per user and interval, since distinct counts aren't additive."""
        interval = interval_start("received_at", self.seconds).alias("batch_start")
        messages = parse_messages(stream).select(interval, "user_id")
        first_seen_df = aggregate_first_seen(messages, ["batch_start", "user_id"])
        return messages.withColumn("is_new", lit(False)).union(
            first_seen_df.withColumn("is_new", lit(True))
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        # Pre-aggregate so hot keys (a very active user, or an interval's rejected messages) don't skew the join.
        return batch.groupBy("batch_start", "user_id").agg(
            expr("count_if(NOT is_new) AS n"), expr("bool_or(is_new) AS is_new")
        )

    def update(self, batch: DataFrame, label: str) -> None:
        """Update the interval counters, semi-joining viewers first so only the batch's users are shuffled."""
        registered_users = self.viewers.join(
            batch.select("user_id"), "user_id", "left_semi"
        )
        counts = (
            expr(expression).alias(name) for name, expression in self.counters.items()
        )
        self.intervals.apply(
            batch.join(registered_users, "user_id", "left")
            .groupBy("batch_start")
            .agg(*counts),
            label,
        )

    def result(self) -> DataFrame:
        return self.intervals.read()


class TrendingMovies(TableUpdatingJob):
    """Ranks the top ``k`` movies by distinct users in each sliding event-time window."""

    name = "trending"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        window_duration: str = "24 hours",
        slide: str = "6 hours",
        k: int = 10,
    ) -> None:
        super().__init__(spark, store)
        self.length = window_duration
        self.slide = slide
        self.k = k
        self.audiences = CounterTable(
            spark,
            f"{store}/{self.name}/audiences",
            "window_start timestamp, movie_id bigint, n_users bigint",
            ["window_start", "movie_id"],
        )
        self.charts = KeyedTable(
            spark,
            f"{store}/{self.name}/charts",
            "window_start timestamp, rank int, movie_id bigint, n_users bigint",
            ["window_start", "rank"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Emit a row the first time each user-movie pair appears in a window."""
        windows = window(timestamp_seconds("rated_at"), self.length, self.slide)
        windowed_df = filter_timely_events(stream).select(windows, *PAIR)
        return aggregate_first_seen(windowed_df, ["window", *PAIR]).selectExpr(
            "window.start AS window_start", "movie_id"
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("window_start", "movie_id").agg(
            count("*").alias("n_users")
        )

    def update(self, batch: DataFrame, label: str) -> None:
        """Increment the stored user counts and re-rank the affected windows."""
        self.audiences.apply(batch, label)
        user_counts = self.audiences.look_up(batch)
        self.charts.apply(
            top_k(user_counts, ["window_start"], [desc("n_users"), "movie_id"], self.k),
            label,
        )

    def result(self) -> DataFrame:
        return self.charts.read()


class ViewingSessions(TableUpdatingJob):
    """Sessionizes each user's ratings, starting a new session after more than ``gap_seconds`` of inactivity.

    Spark's session windows emit a session only once it closes, which would take a day here, so sessions are
    maintained in a table. A late event may extend a stored session backwards or merge two sessions; the
    superseded session remains as a tombstone with zero events. Events in the same ``gap_seconds`` time slot
    always share a session, so its movies are looked up in ``viewings``, which has a row per user, slot and movie.
    """

    name = "sessions"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, store: str, gap_seconds: int = 1800
    ) -> None:
        super().__init__(spark, store)
        self.gap_seconds = gap_seconds
        schema = "user_id bigint, first_at bigint, last_at bigint, n_events bigint, n_movies bigint"
        self.sessions = KeyedTable(
            spark, f"{store}/{self.name}", schema, ["user_id", "first_at"]
        )
        schema = "user_id bigint, slot bigint, movie_id bigint, n_events bigint"
        self.viewings = CounterTable(
            spark,
            f"{store}/{self.name}_viewings",
            schema,
            ["user_id", "slot", "movie_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = aggregate_first_seen(
            filter_timely_events(stream), ["event_id", *PAIR, "rated_at"]
        )
        return events.select(*PAIR, "rated_at", self._slot("rated_at").alias("slot"))

    def update(self, batch: DataFrame, label: str) -> None:
        viewings = batch.groupBy(*self.viewings.key).agg(count("*").alias("n_events"))
        sessions, _ = run_concurrently(
            self.spark,
            lambda: materialize(self._changed(batch, label)),
            lambda: self.viewings.apply(viewings, label),
        )
        slots = sequence(
            self._slot("first_at"), self._slot("last_at"), lit(self.gap_seconds)
        )
        session_stats = (
            sessions.filter("n_events > 0")
            .withColumn("slot", explode(slots))
            .join(self.viewings.increments(batch).drop("n_events"), ["user_id", "slot"])
            .groupBy(*sessions.columns)
            .agg(count_distinct("movie_id").alias("n_movies"))
        )
        self.sessions.apply(
            session_stats.union(
                sessions.filter("n_events = 0").withColumn("n_movies", lit(0))
            ),
            label,
        )

    def _slot(self, time_col: str) -> Column:
        return floor_to_multiple(col(time_col), self.gap_seconds)

    def _changed(self, batch: DataFrame, label: str) -> DataFrame:
        """Recompute the sessions the batch may affect, pre-aggregating by slot to limit skew in window functions."""
        slots = batch.groupBy("user_id", "slot").agg(
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
            count("*").alias("n_events"),
        )
        lower_bounds = batch.groupBy("user_id").agg(
            (F.min("rated_at") - self.gap_seconds).alias("reach")
        )
        existing_sessions = (
            self.sessions.look_up(batch, before=label)
            .join(lower_bounds, "user_id")
            .filter((col("n_events") > 0) & (col("last_at") >= col("reach")))
            .withColumn("stored_at", col("first_at"))
        )
        return self._merged(
            slots.unionByName(existing_sessions, allowMissingColumns=True)
        )

    def _merged(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals into sessions, emitting a tombstone for each superseded stored session."""
        user_window = Window.partitionBy("user_id").orderBy("first_at")
        previous_end = F.max("last_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = coalesce(
            col("first_at") - previous_end > self.gap_seconds, lit(True)
        )
        is_current = col("first_at") == col("start")
        return (
            intervals.withColumn("opening", when(is_session_start, col("first_at")))
            .withColumn("start", F.max("opening").over(user_window))
            .groupBy("user_id", "start")
            .agg(
                F.max("last_at").alias("last_at"),
                F.sum("n_events").alias("n_events"),
                collect_list("stored_at").alias("stored_at"),
            )
            .withColumn("first_at", explode(array_union(array("start"), "stored_at")))
            .select(
                "user_id",
                "first_at",
                "last_at",
                (col("n_events") * is_current.cast("int")).alias("n_events"),
            )
        )

    def result(self) -> DataFrame:
        return self.sessions.read().filter(col("n_events") > 0)
