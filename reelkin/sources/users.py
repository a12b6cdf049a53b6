"""The ``recommend`` table, which stores each user's watch list and current recommendations."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelkin.sources.store import KeyedTable
from reelkin.sources.tables import WATCH_STATE_SCHEMA

# ``model`` identifies the model that generated the recommendations, and is null until they are first generated.
USER_STATE_SCHEMA = f"{WATCH_STATE_SCHEMA}, model string"


class UserStore(KeyedTable):
    """A store's ``recommend`` table, keyed by ``user_id``."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, f"{store}/recommend", USER_STATE_SCHEMA, ["user_id"])
