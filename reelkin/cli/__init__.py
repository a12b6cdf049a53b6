"""Command-line interface: ``reelkin <command>``, or ``python -m reelkin <command>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from reelkin.cli import live, offline, tables
from reelkin.plans.registry import QUERIES
from reelkin.session import build_session
from reelkin.workspace import scratch_space

COMMANDS = (
    offline.train,
    offline.release,
    offline.update,
    offline.erase,
    offline.backfill,
    offline.enrol,
    offline.refresh,
    live.serve,
    live.stream,
    tables.sql,
    tables.export,
    tables.adopt,
    tables.query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each of ``COMMANDS``, plus ``list``, which needs no Spark session."""
    parser = argparse.ArgumentParser(
        prog="reelkin", description="Item-to-item movie recommendations on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    subparsers = parser.add_subparsers(
        title="commands", required=True, metavar="COMMAND"
    )
    for handler, arguments in COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_argument in arguments:
            add_argument(subparser)
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its intermediate results."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:30}{query_fn.__doc__}")
        return
    spark = build_session(master=args.master)
    with scratch_space(spark):
        args.run(spark, args)
