"""Helpers for declaring CLI arguments next to their command, and arguments shared between commands."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelkin.settings import DEFAULT_RULES, LIST_LENGTH, SimilarityRules
from reelkin.sources.outside import ConnectorStore, FileStore, ExternalStore

Argument = Callable[[ArgumentParser], Any]
Action = Callable[[SparkSession, Namespace], None]


class Command(NamedTuple):
    """A handler and its arguments. The handler's name and docstring become the command's name and help text."""

    run: Action
    arguments: tuple[Argument, ...]


def command(*arguments: Argument) -> Callable[[Action], Command]:
    """Return a decorator that turns a function into a command with the given arguments."""
    return lambda handler: Command(handler, arguments)


def argument(name: str, **kwargs: Any) -> Argument:
    """Declare an argument. ``kwargs`` are passed to ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(name, **kwargs)


def mutually_exclusive_group(*arguments: Argument, required: bool = False) -> Argument:
    """Declare a group of mutually exclusive arguments."""

    def add_group(parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=required)
        for add_argument in arguments:
            add_argument(group)

    return add_group


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


STORE_ARG = argument(
    "--store", required=True, help="folder of the published tables and the user state"
)
LIST_LENGTH_ARG = argument(
    "--list-length", type=int, default=LIST_LENGTH, help="recommendations per user"
)
OPTION_ARG = argument(
    "--option",
    type=_parse_key_value,
    action="append",
    default=[],
    help="KEY=VALUE for the data source",
)
OUTPUT_ARG = argument(
    "--output",
    help="new folder for the result as Parquet; by default its first rows are shown",
)
EXTERNAL_STORE_ARGS = (
    argument(
        "--outside-format",
        help="Spark data source of a serving store that is to be kept current too",
    ),
    mutually_exclusive_group(
        argument("--outside-location", help="its folder, if it is files"),
        argument(
            "--outside-option",
            type=_parse_key_value,
            action="append",
            help="KEY=VALUE for its connector",
        ),
    ),
)
SIMILARITY_RULE_ARGS = (
    argument(
        "--min-ratings",
        type=int,
        default=DEFAULT_RULES.min_ratings,
        help="ratings that make a movie popular",
    ),
    argument(
        "--min-common",
        type=int,
        default=DEFAULT_RULES.min_common,
        help="common ratings that a pair needs",
    ),
    argument(
        "--neighbours",
        type=int,
        default=DEFAULT_RULES.neighbours,
        help="neighbours per popular movie",
    ),
    argument(
        "--distinct-raters",
        action="store_true",
        help="count a user's repeated ratings of a movie once",
    ),
    argument(
        "--two-sided", action="store_true", help="allow neighbours with lower ids"
    ),
)


def build_similarity_rules(args: Namespace) -> SimilarityRules:
    """Build the similarity rules configured by ``SIMILARITY_RULE_ARGS``."""
    return SimilarityRules(
        args.min_ratings,
        args.min_common,
        args.neighbours,
        not args.distinct_raters,
        args.two_sided,
    )


def build_external_store(spark: SparkSession, args: Namespace) -> ExternalStore | None:
    """Build the external store configured by ``EXTERNAL_STORE_ARGS``, if any."""
    if args.outside_location:
        return FileStore(spark, args.outside_format or "parquet", args.outside_location)
    if args.outside_option and not args.outside_format:
        raise SystemExit("--outside-option needs --outside-format")
    return (
        ConnectorStore(args.outside_format, dict(args.outside_option or []))
        if args.outside_format
        else None
    )


def load_viewers(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Return distinct user ids from a Parquet table or an id range, or ``None`` if neither was specified."""
    if args.viewers is not None:
        return (
            spark.read.parquet(args.viewers)
            .selectExpr("bigint(user_id) AS user_id")
            .dropna()
            .distinct()
        )
    return None if args.users is None else spark.range(args.users).toDF("user_id")


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write the result as Parquet if ``OUTPUT_ARG`` is set; otherwise show its first rows."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)
