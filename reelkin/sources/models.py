"""Storage for the model tables ``movies`` and ``similar``, the only data shared by training and serving."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import Context
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.similarity import from_wide
from reelkin.sources.store import Commit, Table
from reelkin.workspace import release, run_concurrently

MOVIE_MEANS_SCHEMA = "movie_id bigint, rating_avg double, title string"
INITIAL_MODEL_NAME = "first"


@dataclass(frozen=True, eq=False)
class Model:
    """The two tables produced by a training run."""

    name: str
    movies: DataFrame
    similar: DataFrame

    @cached_property
    def links(self) -> DataFrame:
        """The ``similar`` table in long format, with one row per neighbour."""
        return from_wide(self.similar)


class PerModelCache:
    """Caches a derived DataFrame so that a stream materializes it once per model instead of once per micro-batch."""

    def __init__(self, derive: Callable[[Model], DataFrame]) -> None:
        self._derive = derive
        self._derived: dict[Model, DataFrame] = {}

    def of(self, model: Model) -> DataFrame:
        if model not in self._derived:
            release(*self._derived.values())
            # Use a fresh context so the DataFrame isn't tied to the scratch space of the first batch to request it.
            self._derived = {model: Context().run(self._derive, model)}
        return self._derived[model]


class ModelStore:
    """Publishes models to a directory and loads the latest one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.movies = Table(spark, f"{path}/movies", MOVIE_MEANS_SCHEMA)
        self.similar = Table(spark, f"{path}/similar")
        self._opened: dict[tuple[Commit, Commit], Model] = {}

    def publish(
        self, movies: DataFrame, similar: DataFrame, name: str | None = None
    ) -> Model:
        """Overwrite both tables. ``name`` defaults to the current UTC timestamp."""
        name = name or datetime.now(UTC).strftime("%Y%m%dT%H%M%SZ")
        label = f"{name}.{uuid.uuid4().hex[:8]}"
        published_dfs = run_concurrently(
            self.spark,
            lambda: self.movies.overwrite(movies, label),
            lambda: self.similar.overwrite(similar, label),
        )
        return Model(name, *published_dfs)

    def publish_movies(self, movies: DataFrame) -> DataFrame:
        """Overwrite only the current model's mean ratings."""
        return self.movies.overwrite(movies, self._current_label())

    def publish_similar(self, similar: DataFrame) -> DataFrame:
        """Overwrite only the current model's neighbours."""
        return self.similar.overwrite(similar, self._current_label())

    def current(self) -> Model:
        """Return the latest model with both tables committed. Tables from different models are never mixed."""
        commits = self._newest_pair()
        if not commits:
            raise FileNotFoundError(f"no model has been published to {self.path}")
        if commits not in self._opened:
            movies_commit, similar_commit = commits
            name = similar_commit.label.rsplit(".", 1)[0]
            self._opened = {
                commits: Model(
                    name,
                    self.movies.read_commits(movies_commit),
                    self.similar.read_commits(similar_commit),
                )
            }
        return self._opened[commits]

    def _newest_pair(self) -> tuple[Commit, Commit] | None:
        movies_commits = {commit.label: commit for commit in self.movies.commits()}
        commit_pairs = [
            (movies_commits[commit.label], commit)
            for commit in self.similar.commits()
            if commit.label in movies_commits
        ]
        return commit_pairs[-1] if commit_pairs else None

    def _current_label(self) -> str:
        commits = self._newest_pair()
        return commits[0].label if commits else INITIAL_MODEL_NAME
