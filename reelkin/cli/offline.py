"""Commands that train the model or bulk-update user state."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from reelkin.cli.arguments import (
    LIST_LENGTH_ARG,
    EXTERNAL_STORE_ARGS,
    SIMILARITY_RULE_ARGS,
    STORE_ARG,
    argument,
    command,
    mutually_exclusive_group,
    build_external_store,
    build_similarity_rules,
    load_viewers,
)
from reelkin.jobs import maintenance, training
from reelkin.jobs.erasure import erase_users
from reelkin.jobs.incremental import IncrementalTrainer
from reelkin.jobs.release import release_if_no_worse
from reelkin.operators.ratings import PAIR
from reelkin.sources.csv_files import (
    MOVIES_CSV,
    MOVIES_HEADER,
    RATINGS_CSV,
    RATINGS_HEADER,
    build_catalog_layout,
    read_lines,
)
from reelkin.sources.models import ModelStore
from reelkin.sources.tables import LIVE_RATINGS_SCHEMA
from reelkin.sources.users import UserStore
from reelkin.streaming.landing import MessageArchiver
from reelkin.workspace import materialize

RATINGS = argument("--ratings", required=True, help=f"CSV files with {RATINGS_HEADER}")
MOVIES_ARG = argument("--movies", required=True, help=f"CSV files with {MOVIES_HEADER}")
NAME = argument("--name", help="name of the model; by default the time of publishing")


@command(
    STORE_ARG,
    RATINGS,
    MOVIES_ARG,
    argument(
        "--more-movie-columns",
        nargs="+",
        default=[],
        help="columns that follow the title, such as genres",
    ),
    argument(
        "--with-archive",
        action="store_true",
        help="also train on the live ratings in the store's archive",
    ),
    argument(
        "--quarantine", action="store_true", help="keep the dropped lines, with reasons"
    ),
    NAME,
    *SIMILARITY_RULE_ARGS,
    *EXTERNAL_STORE_ARGS,
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train on CSV files and publish the movies and similar tables."""
    catalog_layout = build_catalog_layout(*args.more_movie_columns)
    archived_ratings = (
        MessageArchiver(spark, args.store).result() if args.with_archive else None
    )
    model = training.train_from_csv(
        spark,
        args.ratings,
        args.movies,
        args.store,
        build_similarity_rules(args),
        args.name,
        catalog_layout,
        archived_ratings,
    )
    if args.quarantine:
        training.quarantine_lines(
            read_lines(spark, args.ratings),
            read_lines(spark, args.movies),
            args.store,
            catalog_layout,
        )
    if external_store := build_external_store(spark, args):
        external_store.replace_model(model)
    print(f"published model {model.name} to {args.store}")


@command(
    STORE_ARG,
    RATINGS,
    MOVIES_ARG,
    argument(
        "--later",
        required=True,
        help="Parquet files with the user_id and movie_id of later viewings",
    ),
    NAME,
    LIST_LENGTH_ARG,
    *SIMILARITY_RULE_ARGS,
    *EXTERNAL_STORE_ARGS,
)
def release(spark: SparkSession, args: Namespace) -> None:
    """Train a candidate model and publish it only if it scores no worse than the current model on holdout views."""
    ratings = materialize(RATINGS_CSV.read(spark, args.ratings))
    movies = MOVIES_CSV.read(spark, args.movies)
    holdout_views = spark.read.parquet(args.later)
    release_if_no_worse(
        ratings,
        movies,
        holdout_views,
        args.store,
        build_similarity_rules(args),
        args.list_length,
        args.name,
    ).show()
    if external_store := build_external_store(spark, args):
        external_store.replace_model(ModelStore(spark, args.store).current())


@command(
    STORE_ARG,
    mutually_exclusive_group(
        argument(
            "--build-from",
            metavar="RATINGS",
            help="CSV files of the whole history; needed once",
        ),
        argument(
            "--add",
            nargs=2,
            metavar=("NAME", "EVENTS"),
            help="a delivery's name and its Parquet files",
        ),
        required=True,
    ),
    *SIMILARITY_RULE_ARGS,
)
def update(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the similar table from a batch of live ratings, without retraining."""
    trainer = IncrementalTrainer(spark, args.store, build_similarity_rules(args))
    if args.add:
        batch_name, path = args.add
        links = trainer.add(
            spark.read.schema(LIVE_RATINGS_SCHEMA).parquet(
                path, recursiveFileLookup=True
            ),
            batch_name,
        )
    else:
        links = trainer.build(
            materialize(RATINGS_CSV.read(spark, args.build_from).select(*PAIR))
        )
    print(f"published {links.count()} neighbours to {args.store}")


@command(
    argument("name", help="name of this delivery of requests"),
    argument("requests", help="Parquet files with a user_id column"),
    STORE_ARG,
    *SIMILARITY_RULE_ARGS,
)
def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase users from the user state and from the counts maintained by the update command. Stop serving first."""
    trainer = IncrementalTrainer(spark, args.store, build_similarity_rules(args))
    user_store = UserStore(spark, args.store)
    result = erase_users(
        spark.read.parquet(args.requests), args.name, trainer, user_store
    )
    print(f"published {result.links.count()} neighbours to {args.store}")
    if result.left_behind:
        print(
            "to complete the erasure, delete these versions from earlier runs:",
            *result.left_behind,
            sep="\n",
        )


@command(STORE_ARG, RATINGS, LIST_LENGTH_ARG)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all user state and recommendations from the rating history. Stop serving first."""
    user_store = UserStore(spark, args.store)
    model = ModelStore(spark, args.store).current()
    maintenance.backfill(
        RATINGS_CSV.read(spark, args.ratings), model, user_store, args.list_length
    )


@command(
    STORE_ARG,
    mutually_exclusive_group(
        argument("--viewers", help="Parquet table with a user_id column"),
        argument("--users", type=int, help="the ids from 0 to USERS - 1"),
        required=True,
    ),
)
def enrol(spark: SparkSession, args: Namespace) -> None:
    """Initialize empty state for new viewers. Stop serving first."""
    user_store = UserStore(spark, args.store)
    maintenance.enrol_viewers(user_store.read(), load_viewers(spark, args), user_store)


@command(STORE_ARG, LIST_LENGTH_ARG)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute all stored recommendations with the latest model. Stop serving first."""
    user_store = UserStore(spark, args.store)
    model = ModelStore(spark, args.store).current()
    maintenance.refresh_recommendations(
        user_store.read(), model, user_store, args.list_length
    ).groupBy("outcome").count().show()
