"""Tests for table storage: atomic writes, idempotent batch retries, compaction and model publishing."""

from __future__ import annotations

from pathlib import Path
from threading import Event
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from reelkin import workspace
from reelkin.operators import graph
from reelkin.operators.similarity import to_wide
from reelkin.sources import store as store_module
from reelkin.sources.models import ModelStore
from reelkin.sources.store import BatchFolders, CounterTable, KeyedTable, Table
from tests.builders import make_links, make_means, make_ratings
from tests.comparison import assert_same_rows

SCHEMA = "id bigint, n bigint"


def make_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


def test_failed_overwrite_leaves_table_unchanged(spark, store):
    table = Table(spark, store, SCHEMA)
    assert table.read().isEmpty()
    table.overwrite(make_df(spark, (1, 1)))
    with pytest.raises(Exception, match="broken"):
        table.overwrite(
            spark.range(0, 8, 1, 4).withColumn(
                "n", expr("if(id < 7, id, raise_error('broken'))")
            )
        )
    assert_same_rows(table.read(), [(1, 1)])
    assert_same_rows(table.overwrite(make_df(spark, (2, 2))), [(2, 2)])
    assert_same_rows(Table(spark, store).read(), [(2, 2)])


def test_apply_is_idempotent_and_preserves_prior_snapshot(spark, store):
    table = CounterTable(spark, store, SCHEMA, ["id"])
    for label in ("a", "b", "b"):
        table.apply(make_df(spark, (1, 10), (ord(label), 1)), label)
    assert_same_rows(table.read(), [(1, 20), (97, 1), (98, 1)])
    assert_same_rows(table.read(before="b"), [(1, 10), (97, 1)])
    assert table.read(before="a").isEmpty()


def test_compaction_preserves_rows_and_removes_only_own_old_commits(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "CHANGES_PER_COMPACTION", 2)
    KeyedTable(spark, store, SCHEMA, ["id"]).overwrite(
        make_df(spark, (0, 0), (9, 9)), "earlier"
    )
    table = KeyedTable(spark, store, SCHEMA, ["id"])
    for batch_id in range(1, 6):
        table.apply(
            make_df(spark, (0, batch_id), (batch_id, batch_id)), f"batch-{batch_id}"
        )
        table.settle()
    assert_same_rows(
        table.read(), [(0, 5), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (9, 9)]
    )
    labels = [commit.label.partition(".")[0] for commit in table.commits()]
    assert labels == [
        "earlier",
        "~compacted",
        "batch-3",
        "batch-4",
        "~compacted",
        "batch-5",
    ]


@pytest.mark.parametrize(
    ("kind", "latest"), [(KeyedTable, 4), (CounterTable, 7 + 1 + 2 + 3 + 4)]
)
def test_small_changes_merge_in_background_without_rewriting_snapshot(
    spark, store, monkeypatch, kind, latest
):
    monkeypatch.setattr(store_module, "CHANGES_PER_COMPACTION", 2)
    table = kind(spark, store, SCHEMA, ["id"])
    merge_started = Event()
    resume_merge = Event()
    table.overwrite(spark.range(0, 5_000, 1, 1).withColumn("n", col("id")))
    original_fold = table._fold
    monkeypatch.setattr(
        table,
        "_fold",
        lambda commits: merge_started.set()
        or (resume_merge.wait(60) and original_fold(commits)),
    )
    for batch_id in range(1, 5):
        table.apply(make_df(spark, (7, batch_id)), f"batch-{batch_id}")
        assert batch_id < 2 or merge_started.wait(60)
    assert [commit.kind for commit in table.commits()] == ["full"] + ["change"] * 4
    resume_merge.set()
    table.settle()
    assert [commit.kind for commit in table.commits()] == [
        "full",
        "change",
        "change",
        "merged",
        "change",
        "change",
    ]
    assert_same_rows(
        table.look_up(make_df(spark, (7, 0), (8, 0))), [(7, latest), (8, 8)]
    )


def test_large_table_lookup_prunes_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "BYTES_PER_BUCKET", 30_000)
    monkeypatch.setattr(store_module, "BYTES_PER_ROW_GROUP", 2_000)
    table = KeyedTable(spark, str(tmp_path / "a store"), SCHEMA, ["id"])
    table.overwrite(spark.range(0, 20_000, 1, 1).withColumn("n", col("id")))
    table.apply(spark.range(0, 5_000, 1, 1).withColumn("n", 2 * col("id")), "many")
    table.compact()
    table.apply(make_df(spark, (5, -5), (6, -6)), "few")
    expected_sum = sum(range(20_000)) + sum(range(5_000)) - 33
    assert_same_rows(table.read().agg(count("*"), F.sum("n")), [(20_000, expected_sum)])
    assert table.look_up(make_df(spark)).isEmpty()

    expected = {5: -5, 7: 14, **{key: key for key in range(9_000, 19_000, 500)}}
    row_group_needed = []
    for path in tmp_path.glob("*/*buckets*/*/*.parquet"):
        metadata, n_buckets = pq.read_metadata(path), len(
            list(path.parents[1].glob("_bucket=*"))
        )
        bucketed_df = make_df(spark, *expected.items()).withColumn(
            "_bucket", expr(f"pmod(xxhash64(id), {n_buckets})")
        )
        keys = [row["id"] for row in bucketed_df.filter(path.parent.name).collect()]
        with path.open("r+b") as file:
            for id_chunk in (
                metadata.row_group(i).column(0) for i in range(metadata.num_row_groups)
            ):
                row_group_needed.append(
                    any(
                        id_chunk.statistics.min <= key <= id_chunk.statistics.max
                        for key in keys
                    )
                )
                if not row_group_needed[-1]:
                    file.seek(id_chunk.data_page_offset)
                    file.write(b"damaged for the test, so that reading it fails")
    assert sum(row_group_needed) < len(row_group_needed) / 4
    assert_same_rows(
        table.look_up(make_df(spark, *expected.items(), (7, 1))), expected.items()
    )


def test_retried_batch_overwrites_its_own_directory(spark, store):
    output = BatchFolders(spark, store, SCHEMA)
    assert output.read().isEmpty()
    for label, row in (("a", (1, 1)), ("b", (2, 2)), ("b", (2, 2))):
        output.write(make_df(spark, row), label)
    assert_same_rows(output.read(), [(1, 1), (2, 2)])


def test_partially_published_model_is_not_served(spark, store):
    model_store = ModelStore(spark, store)
    with pytest.raises(FileNotFoundError):
        model_store.current()
    model_store.publish(
        make_means(spark, [(2, 1.0, "old")]),
        to_wide(make_links(spark, {1: [2]})),
        "v1.0",
    )
    failing_links_df = to_wide(make_links(spark, {1: [3]})).filter(
        "raise_error('broken') IS NULL"
    )
    with pytest.raises(Exception, match="broken"):
        model_store.publish(
            make_means(spark, [(3, 1.0, "new")]), failing_links_df, "v2.0"
        )
    current = ModelStore(spark, store).current()
    assert current.name == "v1.0"
    assert_same_rows(current.movies, [(2, 1.0, "old")])
    assert_same_rows(current.links, [(1, 1, 2, 0.5)])


def test_materialize_uses_shared_directory_and_scratch_files_are_removed(spark):
    retained_files = workspace.materialize(spark.range(3)).inputFiles()
    with workspace.scratch_space(spark):
        scratch_files = workspace.run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3))
        )[0].inputFiles()
    shared_root = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or workspace.get_shared_root(spark)
    assert (
        retained_files
        and scratch_files
        and all(
            urlparse(shared_root).path in file
            for file in retained_files + scratch_files
        )
    )
    assert all(Path(urlparse(file).path).exists() for file in retained_files)
    assert not any(Path(urlparse(file).path).exists() for file in scratch_files)


def test_retained_directory_count_is_independent_of_iteration_count(spark):
    work_dir = Path(urlparse(workspace.create_work_path(spark, "any")).path).parent
    retained_counts = []
    for length in (3, 9):
        existing_dirs = set(work_dir.glob("step-*"))
        chain_df = make_ratings(
            spark,
            [
                (user_id, user_id + offset)
                for user_id in range(length)
                for offset in (0, 1)
            ],
        )
        graph.find_bipartite_core(chain_df, min_movies=2, min_users=2)
        graph.components(chain_df.select("user_id", "movie_id"))
        retained_counts.append(len(set(work_dir.glob("step-*")) - existing_dirs))
    assert retained_counts[0] == retained_counts[1]
