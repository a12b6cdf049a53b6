"""Streaming jobs that update watch lists and recommendations from rating messages."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from reelkin.functions.lists import concat_distinct
from reelkin.operators.ratings import PAIR, drop_null_ids
from reelkin.operators.recommend import (
    build_link_lookup,
    build_linked_title_lookup,
    build_recommendation_lists,
)
from reelkin.operators.state import (
    STATE_COLUMNS,
    collect_incoming_movies,
    create_empty_state,
    extend_watch_lists,
    refresh_recommend_lists,
    explode_watch_lists,
)
from reelkin.settings import BATCH_SECONDS, LIST_LENGTH, SHOWN_USERS
from reelkin.sources.messages import parse_messages, rejected
from reelkin.sources.models import ModelStore, PerModelCache
from reelkin.sources.outside import ExternalStore
from reelkin.sources.store import BatchFolders, KeyedTable
from reelkin.sources.tables import LIVE_MESSAGES_SCHEMA
from reelkin.sources.users import UserStore
from reelkin.streaming.job import RunningQueries, TableUpdatingJob
from reelkin.workspace import materialize_with_metrics, run_concurrently

# Target watch list entries per task, sized so that tasks finish well within the trigger interval.
ENTRIES_PER_TASK = 50_000


class LiveRecommender(TableUpdatingJob):
    """Maintains the ``recommend`` table from a message stream.

    Every accepted message counts as a view, regardless of its rating. Recommendations for the batch's users
    are recomputed from their full watch lists and the latest published model, so retraining takes effect
    without a restart. Only those users' rows are upserted. Users without state are ignored unless
    ``admit_unknown`` is set, and rejected messages are written to ``quarantine/messages``. An optional
    external store (``outside``) receives the initial state and then each batch's updated rows.
    """

    name = "recommender"

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        k: int = LIST_LENGTH,
        shown_users: int = SHOWN_USERS,
        admit_unknown: bool = False,
        outside: ExternalStore | None = None,
    ) -> None:
        super().__init__(spark, store)
        self.k = k
        self.shown_users = shown_users
        self.admit_unknown = admit_unknown
        self.outside = outside
        self.models = ModelStore(spark, store)
        self._links = PerModelCache(lambda model: build_link_lookup(model.links))
        self._titles = PerModelCache(
            lambda model: build_linked_title_lookup(
                model.movies, self._links.of(model), k
            )
        )
        self.users = UserStore(spark, store)
        self.quarantine = BatchFolders(
            spark, f"{store}/quarantine/messages", LIVE_MESSAGES_SCHEMA
        )

    def seed(self, viewers: DataFrame) -> None:
        """Reset all user state to empty watch and recommendation lists for ``viewers``, preserving stream offsets."""
        initial_state = self.users.overwrite(create_empty_state(viewers), "seed")
        if self.outside:
            self.outside.replace("recommend", initial_state)

    def transform(self, stream: DataFrame) -> DataFrame:
        payload = when(~col("accepted"), col("payload")).alias("payload")
        return parse_messages(stream).select(
            "msg_id", "received_at", "accepted", *PAIR, payload
        )

    def update(self, batch: DataFrame, label: str) -> None:
        model = self.models.current()
        watch_lists, titles, _ = run_concurrently(
            self.spark,
            lambda: self._extended_lists(batch, label),
            lambda: self._titles.of(model),
            lambda: self._set_aside(rejected(batch), label),
        )
        recommendations = build_recommendation_lists(
            explode_watch_lists(watch_lists), self._links.of(model), titles, self.k
        )
        committed_df = self.users.apply(
            refresh_recommend_lists(watch_lists, recommendations, model.name).drop(
                "outcome"
            ),
            label,
        )
        if self.outside:
            self.outside.pass_on(committed_df.select(*STATE_COLUMNS), label)
        if self.shown_users:
            preview_df = committed_df.filter("recommendations IS NOT NULL").select(
                "user_id", "recommendations"
            )
            preview_df.show(self.shown_users, truncate=False)

    def result(self) -> DataFrame:
        return self.users.read()

    def _set_aside(self, messages: DataFrame, label: str) -> None:
        if not messages.isEmpty():
            self.quarantine.write(messages, label)

    def _extended_lists(self, batch: DataFrame, label: str) -> DataFrame:
        """Return the state of the batch's users with new movies appended, partitioned by user."""
        previous_state = self.users.look_up(batch, before=label)
        updated_state = extend_watch_lists(
            previous_state,
            collect_incoming_movies(batch, "msg_id"),
            "right" if self.admit_unknown else "inner",
        )
        watch_lists, metrics = materialize_with_metrics(
            updated_state.drop("n_added"), n_entries=F.sum(size("movie_list"))
        )
        return watch_lists.repartition(
            math.ceil((metrics["n_entries"] or 1) / ENTRIES_PER_TASK), "user_id"
        )


def serve(
    messages: DataFrame,
    store: str,
    batch_seconds: float | None = BATCH_SECONDS,
    seed_viewers: DataFrame | None = None,
    **options: int | bool | ExternalStore | None,
) -> RunningQueries:
    """Start the recommender on a message stream, passing ``options`` to :class:`LiveRecommender`.

    The job resumes from the stored state. If ``seed_viewers`` is given, it starts with empty state for those viewers.
    """
    job = LiveRecommender(messages.sparkSession, store, **options)
    job.models.current()
    if seed_viewers is not None:
        job.seed(seed_viewers)
    return job.start(messages, batch_seconds)


class WatchListUpdater(TableUpdatingJob):
    """Maintains watch lists from decoded ratings; ``created`` marks users first seen in the stream."""

    name = "watch_lists"

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        schema = "user_id bigint, movie_list array<bigint>, created boolean"
        self.lists = KeyedTable(spark, f"{store}/watch_lists", schema, ["user_id"])

    def seed(self, state: DataFrame) -> None:
        """Initialize the table from existing watch lists, removing null and duplicate entries."""
        initial_state = state.select(
            "user_id",
            concat_distinct("movie_list").alias("movie_list"),
            lit(False).alias("created"),
        )
        self.lists.overwrite(initial_state, "seed")

    def transform(self, stream: DataFrame) -> DataFrame:
        return drop_null_ids(stream).select(*PAIR, "received_at", "event_id")

    def update(self, batch: DataFrame, label: str) -> None:
        updated_state = extend_watch_lists(
            self.lists.look_up(batch, before=label),
            collect_incoming_movies(batch, "event_id"),
            "right",
        )
        self.lists.apply(updated_state.fillna({"created": True}).drop("n_added"), label)

    def result(self) -> DataFrame:
        return self.lists.read()
