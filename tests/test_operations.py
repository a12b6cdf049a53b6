"""Tests for user data deletion, writes to external stores and model release gating."""

from __future__ import annotations

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from reelkin import SimilarityRules
from reelkin.jobs.release import release_if_no_worse
from reelkin.jobs.training import train
from reelkin.sources.models import ModelStore
from reelkin.sources.outside import ConnectorStore, FileStore
from reelkin.sources.published import export_table
from reelkin.sources.users import UserStore
from reelkin.streaming.recommender import LiveRecommender
from tests.builders import (
    make_messages,
    make_movies,
    make_ratings,
    make_state,
    make_viewers,
)
from tests.comparison import assert_same_rows
from tests.test_streaming import consume_with_batch_retry, make_batched_replay, publish


def test_purge_reports_versions_from_previous_run_without_deleting_them(spark, store):
    UserStore(spark, store).overwrite(make_state(spark, [(1, [5], [])]))
    reopened_store = UserStore(spark, store)
    reopened_store.overwrite(make_state(spark, []))
    (retained_path,) = reopened_store.purge()
    assert_same_rows(spark.read.parquet(retained_path), [(1, [5], [])])


def test_file_store_receives_seed_and_incremental_updates_exactly_once(
    spark, store, tmp_path
):
    publish(spark, store, {10: [20]}, "m")
    external_store = FileStore(spark, "json", str(tmp_path / "outside"))
    job = LiveRecommender(spark, store, shown_users=0, outside=external_store)
    for viewers in ([7], [1, 2, 3]):
        job.seed(make_viewers(spark, viewers))
    consume_with_batch_retry(
        job,
        make_batched_replay(
            make_messages(spark, [(0, "1,30"), (0, "2,10"), (9, "1,10"), (9, "9,10")]),
            5,
        ),
    )
    table = external_store.tables["recommend"]
    assert_same_rows(table.read(), [(1, [30, 10], [20]), (2, [10], [20]), (3, [], [])])
    users_per_commit = [
        sorted(row["user_id"] for row in table.read_commits(commit).collect())
        for commit in table.commits()
    ]
    assert users_per_commit == [[7], [1, 2, 3], [1, 2], [1]]


def test_export_supersedes_previous_export_without_deleting_files(
    spark, store, tmp_path
):
    target = tmp_path / "outside" / "similar"
    for name, neighbour in (("old", 20), ("new", 30)):
        publish(spark, store, {10: [neighbour]}, name)
        export_table(
            spark, store, "similar", "json", {"path": str(target)}, "overwrite"
        )
        (target / f"notes on {name}").touch()
    exported = FileStore(spark, "json", str(target.parent)).tables["similar"]
    assert_same_rows(exported.read(), [(10, (30, 0.5), None, None)])
    assert (target / "notes on old").exists()
    with pytest.raises(ValueError, match="would delete"):
        ConnectorStore("json", {"path": str(target)})


def test_connector_overwrites_model_tables_and_appends_batches(spark, store, tmp_path):
    class Journal(DataSource):
        """Fake connector that only logs the collection and overwrite flag of each write."""

        def writer(self, schema, overwrite):
            with open(self.options["journal"], "a") as log_file:
                print(
                    json.dumps([self.options["collection"], overwrite]), file=log_file
                )
            return type(
                "Writer",
                (DataSourceWriter,),
                {"write": lambda self, rows: WriterCommitMessage()},
            )()

    spark.dataSource.register(Journal)
    publish(spark, store, {10: [20]}, "m")
    external_store = ConnectorStore(
        "Journal", {"journal": str(tmp_path / "journal"), "collection": "live_{table}"}
    )
    external_store.replace_model(ModelStore(spark, store).current())
    external_store.pass_on(make_state(spark, [(1, [10], [20])]), "batch")
    logged_writes = list(
        map(json.loads, dict.fromkeys((tmp_path / "journal").read_text().splitlines()))
    )
    assert logged_writes == [
        ["live_movies", True],
        ["live_similar", True],
        ["live_recommend", False],
    ]


@pytest.mark.parametrize(("watched_later", "winner"), [(2, "old"), (3, "new")])
def test_model_is_published_only_if_it_does_not_regress(
    spark, store, watched_later, winner
):
    rules = SimilarityRules(2, 2, neighbours=1)
    movies_df = make_movies(spark, [(1, "a"), (2, "b"), (3, "c")])
    history = [(user, movie) for user in (1, 2) for movie in (1, 2)] + [(9, 1)]
    extended_history = history + [
        (user, movie) for user in (3, 4, 5) for movie in (1, 3)
    ]
    train(make_ratings(spark, history), movies_df, store, rules, "old")
    holdout_df = make_ratings(
        spark, [(9, watched_later), (9, watched_later), (9, 1), (77, 2)]
    )
    report_df = release_if_no_worse(
        make_ratings(spark, extended_history),
        movies_df,
        holdout_df,
        store,
        rules,
        name="new",
    )
    assert_same_rows(
        report_df,
        [
            (name, 1, 1, 1, int(name == winner), name == winner)
            for name in ("old", "new")
        ],
    )
    assert ModelStore(spark, store).current().name == winner
