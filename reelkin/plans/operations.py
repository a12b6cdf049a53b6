"""Production operations for the recommender: user erasure, external store sync, and model release gating."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from reelkin.functions.lists import collect_in_order
from reelkin.jobs.erasure import erase_users
from reelkin.jobs.incremental import IncrementalTrainer
from reelkin.jobs.release import release_if_no_worse
from reelkin.jobs.training import train
from reelkin.operators.ratings import append_live_events
from reelkin.operators.similarity import from_wide
from reelkin.plans.inputs import create_store_path
from reelkin.plans.live import SECOND_DAY
from reelkin.plans.similarity import SECOND_DELIVERY_FROM
from reelkin.sources.messages import get_accepted_messages
from reelkin.sources.outside import FileStore
from reelkin.sources.replay import Replay
from reelkin.sources.tables import read_table, read_tables
from reelkin.sources.users import UserStore
from reelkin.streaming.recommender import serve
from reelkin.workspace import run_concurrently, create_work_path


def user_erasure(
    spark: SparkSession, data_dir: str, cut: datetime = SECOND_DELIVERY_FROM
) -> DataFrame:
    """Apply erasure requests in two batches split at ``cut`` and return the ``similar`` and ``recommend`` tables."""
    ratings, state, requests = read_tables(
        spark, data_dir, "ratings", "watch_state", "erasure_requests"
    )
    store = create_store_path(spark)
    trainer = IncrementalTrainer(spark, store)
    user_store = UserStore(spark, store)
    run_concurrently(
        spark, lambda: trainer.build(ratings), lambda: user_store.overwrite(state)
    )
    is_before_cutoff = col("requested_at") < lit(cut)
    erase_users(requests.filter(is_before_cutoff), "first", trainer, user_store)
    links = erase_users(
        requests.filter(~is_before_cutoff), "second", trainer, user_store
    ).links
    return _union_tables(
        similar=_collect_neighbour_lists(links, "n_common", "jaccard"),
        recommend=user_store.read().drop("model"),
    )


def outside_store_sync(
    spark: SparkSession,
    data_dir: str,
    file_format: str = "json",
    location: str | None = None,
) -> DataFrame:
    """Sync an external store during training, serving, retraining and further serving, then return its contents."""
    ratings, live_ratings, movies, viewers = read_tables(
        spark, data_dir, "ratings", "live_ratings", "movies", "viewers"
    )
    store = create_store_path(spark)
    external_store = FileStore(
        spark, file_format, location or create_work_path(spark, "outside")
    )
    _, replay = run_concurrently(
        spark,
        lambda: external_store.replace_model(train(ratings, movies, store, name="old")),
        lambda: Replay.cut_at(
            read_table(spark, data_dir, "live_messages"), [SECOND_DAY]
        ),
    )
    with serve(
        replay.stream,
        store,
        batch_seconds=0,
        seed_viewers=viewers,
        outside=external_store,
    ) as query:
        next(replay)
        query.drain()
        external_store.replace_model(
            train(append_live_events(ratings, live_ratings), movies, store, name="new")
        )
        next(replay)
        query.drain()
    tables = {name: table.read() for name, table in external_store.tables.items()}
    return _union_tables(
        movies=tables["movies"].select("movie_id", "title", "rating_avg"),
        similar=_collect_neighbour_lists(from_wide(tables["similar"]), "jaccard"),
        recommend=tables["recommend"],
    )


def model_release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the live ratings and release the model if it is no worse than the current one on later messages."""
    ratings, live_ratings, movies, messages = read_tables(
        spark, data_dir, "ratings", "live_ratings", "movies", "live_messages"
    )
    store = create_store_path(spark)
    train(ratings, movies, store, name="old")
    return release_if_no_worse(
        append_live_events(ratings, live_ratings),
        movies,
        get_accepted_messages(messages),
        store,
        name="new",
    )


def _collect_neighbour_lists(links: DataFrame, *score_columns: str) -> DataFrame:
    return links.groupBy("popular_id").agg(
        collect_in_order(struct("movie_id", *score_columns), "rank").alias("neighbours")
    )


def _union_tables(**tables: DataFrame) -> DataFrame:
    """Union the tables, tagging rows with ``table_name`` and renaming each table's first column to ``id``."""
    tagged_dfs = (
        df.toDF("id", *df.columns[1:]).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
