"""Test the CLI end to end, from CSV inputs and streamed message files to stored recommendations."""

from __future__ import annotations

import json

import pytest

from reelkin import cli
from reelkin.plans.registry import QUERIES
from reelkin.sources.models import ModelStore
from reelkin.sources.outside import FileStore
from reelkin.sources.users import UserStore
from tests.builders import make_watched_pairs
from tests.comparison import assert_same_rows

# Synthetic test data. The last line is intentionally malformed.
RATINGS = """userId,movieId,rating,timestamp
1,10,4.0,1\n1,20,3.0,1\n1,30,5.0,1\n2,10,5.0,1\n2,20,4.0,1\n2,30,2.5,1\n3,10,3.0,1\n3,20,5.0,1\n3,40,4.5,1
4,20,2.0,1\n4,30,4.0,1\n4,40,1.0,1\n5,10,4.5,1\n5,10,3.5,1\n5,30,3.0,1\n6,50,4.0,1\n7,ten,1.0,1
"""
MOVIES = 'movieId,title\n10,A\n20,B\n30,"C, The"\n40,D\n50,E\n60,F\n'


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.fixture
def run(tmp_path, store, capsys):
    """Write both input CSVs and return a function that runs a CLI command on the store and returns its stdout."""
    (tmp_path / "ratings.csv").write_text(RATINGS)
    (tmp_path / "movies.csv").write_text(MOVIES)

    def run_command(command: str, *extra_args: str) -> str:
        cli.main([*command.split(), *extra_args, "--store", store])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


def test_train_serve_retrain_and_export(spark, tmp_path, store, run, inbox):
    train_command = f"train --ratings {tmp_path}/ratings.csv --movies {tmp_path}/movies.csv --min-ratings 3 --min-common 2"
    serve_command = f"serve --source text:{inbox} --once --list-length 2"
    run(f"{train_command} --neighbours 2 --name first --quarantine")
    assert [
        row.reason for row in spark.read.parquet(f"{store}/quarantine/csv/*").collect()
    ] == ["bad_id"]

    payloads = "1,10,3.5,9\n2,20,1,9\n2,10\n2,20\n3,50\n4,10\n4,20\n4,30\n4,40\n9,10\n"
    (inbox / "1.csv").write_text(payloads, newline="\r\n")
    assert "{30, C, The}" in run(f"{serve_command} --seed-users 5")
    (inbox / "2.csv").write_text("1,20,5,9\nbad\n3,50,5,9")
    run(serve_command)
    user_store = UserStore(spark, store)
    expected = [
        (0, [], [], None),
        (1, [10, 20], [30, 40], "first"),
        (2, [20, 10], [30, 40], "first"),
        (3, [50], [], None),
        (4, [10, 20, 30, 40], [], "first"),
    ]
    assert_same_rows(user_store.read(), expected)

    run("enrol --users 6")
    assert_same_rows(user_store.read(), [*expected, (5, [], [], None)])
    run(f"{train_command} --neighbours 1 --name second")
    assert "replaced" in run("refresh")
    query = "SELECT user_id, title FROM recommend JOIN movies ON movie_id = get(recommend_list, 0)"
    run(f"sql --output {tmp_path}/titles", f"{query} WHERE model = 'second'")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/titles"), [(1, "C, The"), (2, "C, The")]
    )

    run(f"export similar --format json --option path={tmp_path}/similar")
    exported = spark.read.json(f"{tmp_path}/similar")
    assert_same_rows(
        exported.select("popular_id", "item_1.movie_id"), [(10, 30), (20, 30)]
    )


def test_retraining_and_incremental_update_include_streamed_ratings(
    spark, tmp_path, store, run, inbox
):
    model_args = "--min-ratings 3 --min-common 2 --neighbours 1"
    ratings_path = f"{tmp_path}/ratings.csv"
    expected = [(10, 1, 30, 0.8), (20, 1, 30, 0.6), (40, 1, 50, 0.4)]
    (inbox / "1.csv").write_text("7,40,1,9\n7,50,5,9\n8,40,1,9\n8,50,3,9\n")
    run(f"stream archive --source text:{inbox} --once")
    run(
        f"train --ratings {ratings_path} --movies {tmp_path}/movies.csv --with-archive {model_args}"
    )
    assert_same_rows(ModelStore(spark, store).current().links, expected)

    run(f"update --build-from {ratings_path} {model_args}")
    assert_same_rows(ModelStore(spark, store).current().links, expected[:2])
    run(f"stream distinct_ratings --source text:{inbox} --once")
    run(f"update --add monday {store}/distinct_ratings {model_args}")
    assert_same_rows(ModelStore(spark, store).current().links, expected)

    run(f"backfill --ratings {ratings_path}")
    assert_same_rows(
        UserStore(spark, store).read().filter("user_id = 3").drop("model"),
        [(3, [10, 20, 40], [50, 30])],
    )


def test_release_sync_to_external_store_and_erase(spark, tmp_path, store, run, inbox):
    input_args = f"--ratings {tmp_path}/ratings.csv --movies {tmp_path}/movies.csv"
    model_args = "--min-ratings 3 --min-common 2"
    external_store_args = f"--outside-format json --outside-location {tmp_path}/outside"
    make_watched_pairs(spark, {3: [30]}).write.parquet(f"{tmp_path}/later")
    run(f"train {input_args} --name first {external_store_args}")
    run(
        f"release {input_args} --name second --later {tmp_path}/later {model_args} {external_store_args}"
    )
    (inbox / "1.csv").write_text("3,20\n")
    run(f"serve --source text:{inbox} --once --seed-users 4 {external_store_args}")
    tables = FileStore(spark, "json", f"{tmp_path}/outside").tables
    assert_same_rows(tables["similar"].read().select("popular_id"), [(10,), (20,)])
    assert_same_rows(
        tables["recommend"].read().filter("user_id > 1"),
        [(2, [], []), (3, [20], [30, 40])],
    )

    run(f"update --build-from {tmp_path}/ratings.csv {model_args}")
    assert f"{store}/recommend/0000000001-full-seed" in run(
        f"erase monday {tmp_path}/later {model_args}"
    )
    run(
        f"export recommend --format json --option path={tmp_path}/outside/recommend --overwrite"
    )
    assert_same_rows(tables["recommend"].read().select("user_id"), [(0,), (1,), (2,)])


def test_streaming_job_accepts_seed_ratings_only_if_supported(
    spark, tmp_path, run, inbox
):
    (inbox / "1.csv").write_text("1,50,2,9\n")
    stream_args = f"--source text:{inbox} --once --seed-ratings {tmp_path}/ratings.csv"
    run(f"stream live_means {stream_args} --output {tmp_path}/means")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/means").filter("movie_id = 50"),
        [(50, 2, 1, 3.0)],
    )
    with pytest.raises(SystemExit, match="no history"):
        run(f"stream trending {stream_args}")


def test_serve_resumes_from_imported_model_and_state(
    spark, tmp_path, store, run, inbox
):
    documents = {
        "movies": [
            {"movie_id": 2, "rating_avg": 3, "title": "B"},
            {"movie_id": 3, "rating_avg": 4, "title": "C"},
        ],
        "similar": [
            {
                "_id": {"oid": "a"},
                "popular_id": 1,
                "item_1": {"_1": 2, "_2": 0.5},
                "item_2": {"_1": 4, "_2": 0.2},
            },
            {"_id": {"oid": "b"}, "popular_id": 7, "item_1": {"_1": 3, "_2": 0.5}},
        ],
        "recommend": [
            {
                "_id": {"oid": "c"},
                "user_id": 5,
                "movie_list": [1],
                "recommend_list": [2],
            }
        ],
    }
    for table, rows in documents.items():
        (tmp_path / f"{table}.json").write_text("\n".join(map(json.dumps, rows)))
    for component in ("model", "state"):
        run(f"adopt {component} --format json --option path={tmp_path}/{{table}}.json")
    (inbox / "1.csv").write_text("5,7\n")
    run(f"serve --source text:{inbox} --once")
    assert_same_rows(
        UserStore(spark, store).read().drop("model"), [(5, [1, 7], [3, 2])]
    )


def test_serve_trigger_interval_defaults_to_five_seconds_unless_once_is_set():
    argv = ["serve", "--source", "text:inbox", "--store", "store"]
    assert cli.build_parser().parse_args(argv).batch_seconds == 5
    assert cli.build_parser().parse_args([*argv, "--once"]).batch_seconds is None


def test_serve_without_model_fails_before_resetting_state(spark, tmp_path, store):
    with pytest.raises(FileNotFoundError, match="no model"):
        cli.main(
            [
                "serve",
                "--source",
                f"text:{tmp_path}",
                "--store",
                store,
                "--seed-users",
                "3",
            ]
        )
    assert not UserStore(spark, store).commits()


def test_queries_are_listed_and_run_by_name(tiny_tables, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    cli.main(["query", "popular_movies", "--data", tiny_tables])
    assert "n_ratings" in capsys.readouterr().out
