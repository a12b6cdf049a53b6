"""External serving stores, kept in sync through full table overwrites and per-batch upserts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.similarity import build_wide_schema
from reelkin.settings import DEFAULT_RULES
from reelkin.sources.models import MOVIE_MEANS_SCHEMA, Model
from reelkin.sources.store import KeyedTable, Table
from reelkin.sources.tables import WATCH_STATE_SCHEMA


class ExternalStore(ABC):
    """A sink for the ``movies``, ``similar`` and ``recommend`` tables. Retrying the latest write is idempotent."""

    @abstractmethod
    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table."""

    @abstractmethod
    def pass_on(self, updated_users: DataFrame, label: str) -> None:
        """Upsert the ``recommend`` rows changed by the batch identified by ``label``."""

    def replace_model(self, model: Model) -> None:
        self.replace("movies", model.movies)
        self.replace("similar", model.similar)


class ConnectorStore(ExternalStore):
    """A store written through a Spark connector. ``{table}`` in an option value is replaced with the table name.

    Each batch's users are written in append mode, so configure the connector to upsert on ``user_id``.
    """

    def __init__(self, data_source: str, options: Mapping[str, str]) -> None:
        if "path" in map(str.lower, options):
            raise ValueError(
                "overwriting a path would delete whatever it holds; give a location for files instead"
            )
        self.data_source = data_source
        self.options = options

    def replace(self, table: str, df: DataFrame) -> None:
        self._save(table, df, "overwrite")

    def pass_on(self, updated_users: DataFrame, label: str) -> None:
        self._save("recommend", updated_users, "append")

    def _save(self, table: str, df: DataFrame, mode: str) -> None:
        options = {
            key: value.replace("{table}", table) for key, value in self.options.items()
        }
        df.write.format(self.data_source).options(**options).mode(mode).save()


class FileStore(ExternalStore):
    """A file-based store in any format, with one numbered directory per write under ``<location>/<table>``.

    Readers load the latest ``full`` directory with a ``_SUCCESS`` marker and, for ``recommend``, each user's latest row
    from that snapshot onward. They never see a partial write, and pre-existing files in the location are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        file_format: str,
        location: str,
        neighbours: int = DEFAULT_RULES.neighbours,
    ) -> None:
        self.tables = {
            "movies": Table(
                spark, f"{location}/movies", MOVIE_MEANS_SCHEMA, file_format
            ),
            "similar": Table(
                spark, f"{location}/similar", build_wide_schema(neighbours), file_format
            ),
            "recommend": KeyedTable(
                spark,
                f"{location}/recommend",
                WATCH_STATE_SCHEMA,
                ["user_id"],
                file_format,
            ),
        }
        # This store serves no point lookups, so it doesn't need a second, sorted copy.
        self.tables["recommend"].sorts_at_once = False

    def replace(self, table: str, df: DataFrame) -> None:
        self.tables[table].overwrite(df)

    def pass_on(self, updated_users: DataFrame, label: str) -> None:
        self.tables["recommend"].apply(updated_users, label)
