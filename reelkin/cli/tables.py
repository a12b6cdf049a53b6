"""Commands that query tables, or copy them to and from other systems."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from reelkin.cli.arguments import (
    OPTION_ARG,
    OUTPUT_ARG,
    STORE_ARG,
    argument,
    command,
    write_or_show,
    mutually_exclusive_group,
)
from reelkin.plans.registry import QUERIES
from reelkin.sources import published

FORMAT_ARG = argument("--format", required=True, help="name of the Spark data source")


@command(argument("statement"), STORE_ARG, OUTPUT_ARG)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the movies, similar and recommend tables."""
    published.register_views(spark, args.store)
    write_or_show(spark.sql(args.statement), args)


@command(
    argument("table", choices=published.TABLES),
    STORE_ARG,
    FORMAT_ARG,
    OPTION_ARG,
    mutually_exclusive_group(
        argument(
            "--append",
            dest="mode",
            action="store_const",
            const="append",
            help="add to what the target holds",
        ),
        argument(
            "--overwrite",
            dest="mode",
            action="store_const",
            const="overwrite",
            help="replace an earlier export",
        ),
    ),
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the movies, similar or recommend table to another Spark data source."""
    published.export_table(
        spark,
        args.store,
        args.table,
        args.format,
        dict(args.option),
        args.mode or "error",
    )


@command(
    argument("part", choices=("model", "state")), STORE_ARG, FORMAT_ARG, OPTION_ARG
)
def adopt(spark: SparkSession, args: Namespace) -> None:
    """Import a model or user state from another Spark data source. {table} in an option expands to the table name."""

    def read_table(table_name: str) -> DataFrame:
        options = {
            key: value.replace("{table}", table_name) for key, value in args.option
        }
        return spark.read.format(args.format).options(**options).load()

    if args.part == "model":
        published.import_model(read_table("movies"), read_table("similar"), args.store)
    else:
        published.import_state(read_table("recommend"), args.store)


@command(
    argument("name", choices=QUERIES, metavar="NAME", help="see the command list"),
    argument("--data", required=True, help="folder of the input tables"),
    OUTPUT_ARG,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a directory of input tables."""
    write_or_show(QUERIES[args.name](spark, args.data), args)
