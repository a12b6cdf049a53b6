"""Registry of built-in queries, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelkin.plans import (
    estimates,
    feeds,
    ingest,
    live,
    offline,
    operations,
    recommendations,
    users,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    offline,
    users,
    recommendations,
    live,
    operations,
    feeds,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
