"""Commands that consume the stream of rating messages."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from reelkin.cli.arguments import (
    LIST_LENGTH_ARG,
    OPTION_ARG,
    OUTPUT_ARG,
    EXTERNAL_STORE_ARGS,
    STORE_ARG,
    argument,
    command,
    write_or_show,
    mutually_exclusive_group,
    build_external_store,
    load_viewers,
)
from reelkin.settings import BATCH_SECONDS, SHOWN_USERS
from reelkin.sources.csv_files import RATINGS_CSV
from reelkin.sources.messages import to_events, open_messages
from reelkin.sources.users import UserStore
from reelkin.streaming import recommender
from reelkin.streaming.activity import FeedHealth, TrendingMovies, ViewingSessions
from reelkin.streaming.job import StreamJob
from reelkin.streaming.landing import (
    InstantSimilar,
    MessageArchiver,
    MessageDecoder,
    RetryFilter,
)
from reelkin.streaming.statistics import LiveMeans, LivePairCounts, NewlyPopular
from reelkin.streaming.tastes import LiveTastes
from reelkin.workspace import materialize

MESSAGE_JOBS = (MessageDecoder, MessageArchiver, InstantSimilar, FeedHealth)
EVENT_JOBS = (
    RetryFilter,
    recommender.WatchListUpdater,
    LivePairCounts,
    TrendingMovies,
    ViewingSessions,
)
HISTORY_AND_EVENT_JOBS = (LiveMeans, NewlyPopular, LiveTastes)
JOBS = {job.name: job for job in (*MESSAGE_JOBS, *EVENT_JOBS, *HISTORY_AND_EVENT_JOBS)}

SOURCE_ARG = argument(
    "--source",
    required=True,
    help="kafka://BROKERS[/TOPIC], text:FOLDER or parquet:FOLDER",
)
TRIGGER_ARG = mutually_exclusive_group(
    argument(
        "--batch-seconds",
        type=float,
        default=BATCH_SECONDS,
        help="time between batches",
    ),
    argument(
        "--once",
        dest="batch_seconds",
        action="store_const",
        help="process the waiting messages and stop",
    ),
)


@command(
    STORE_ARG,
    SOURCE_ARG,
    OPTION_ARG,
    TRIGGER_ARG,
    LIST_LENGTH_ARG,
    argument(
        "--admit-unknown", action="store_true", help="create state for unknown users"
    ),
    argument("--show", type=int, default=SHOWN_USERS, help="users to print per batch"),
    mutually_exclusive_group(
        argument(
            "--seed-viewers",
            dest="viewers",
            help="wipe all state and start with this Parquet table's user_id",
        ),
        argument(
            "--seed-users",
            dest="users",
            type=int,
            help="likewise, with the ids from 0 to USERS - 1",
        ),
    ),
    *EXTERNAL_STORE_ARGS,
)
def serve(spark: SparkSession, args: Namespace) -> None:
    """Keep the recommend table up to date from a stream of rating messages."""
    running_job = recommender.serve(
        open_messages(spark, args.source, dict(args.option)),
        args.store,
        batch_seconds=args.batch_seconds,
        seed_viewers=load_viewers(spark, args),
        k=args.list_length,
        shown_users=args.show,
        admit_unknown=args.admit_unknown,
        outside=build_external_store(spark, args),
    )
    with running_job:
        running_job.wait()


@command(
    argument("job", choices=JOBS),
    STORE_ARG,
    SOURCE_ARG,
    OPTION_ARG,
    TRIGGER_ARG,
    argument(
        "--seed-ratings",
        help="CSV files of a history that replaces what the job has counted or learned",
    ),
    OUTPUT_ARG,
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run one of the other streaming jobs. They can share a store with each other and with serve."""
    job = _build_job(spark, args)
    messages = open_messages(spark, args.source, dict(args.option))
    if args.seed_ratings:
        if not isinstance(job, HISTORY_AND_EVENT_JOBS):
            raise SystemExit(f"the job {job.name} takes no history")
        job.seed(RATINGS_CSV.read(spark, args.seed_ratings))
    with job.start(
        messages if isinstance(job, MESSAGE_JOBS) else to_events(messages),
        args.batch_seconds,
    ) as running_job:
        running_job.wait()
    write_or_show(job.result(), args)


def _build_job(spark: SparkSession, args: Namespace) -> StreamJob:
    if args.job == FeedHealth.name:
        known_users = materialize(UserStore(spark, args.store).read().select("user_id"))
        return FeedHealth(spark, args.store, known_users)
    return JOBS[args.job](spark, args.store)
