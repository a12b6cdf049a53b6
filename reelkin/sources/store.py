"""File-based tables that support a single writer and concurrent readers.

A table is a directory of numbered commits. Each is a snapshot (``full``), a delta (``change``), or a compaction of
all deltas since the last snapshot (``merged``), and becomes visible only once Spark writes its success marker.
Commits are immutable, so readers never see a partial write and a failed job leaves the table unchanged.
"""

from __future__ import annotations

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reelkin.operators.lookups import distinct_values
from reelkin.operators.ranking import top_k
from reelkin.sources.folders import Folders
from reelkin.sources.point_reads import fetch_rows
from reelkin.workspace import freeing_shuffles

CHANGE, FULL, MERGED = "change", "full", "merged"
NUMBERED = "[0-9]*-*-*"
CHANGES_PER_COMPACTION = 24
# Rewrite the snapshot once the deltas reach this fraction of its size; until then, compact only the deltas.
REWRITE_SHARE = 0.5
BYTES_PER_BUCKET = 32 << 20
BYTES_PER_ROW_GROUP = 128 << 10


class Commit(NamedTuple):
    """A completed write to a table."""

    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.label}"

    @property
    def n_buckets(self) -> int:
        """The number of hash buckets written by compaction, or 0 if the commit is not bucketed."""
        return (
            int(match[1]) if (match := re.match(r"~buckets-(\d+)", self.label)) else 0
        )

    @property
    def is_compaction(self) -> bool:
        return self.label.startswith("~")

    def age(self) -> tuple[int, bool]:
        """Return the commit's sort key. A compaction sorts after the commit whose number it shares."""
        return self.number, self.is_compaction

    @classmethod
    def from_folder(cls, folder: str) -> Commit:
        number, kind, label = folder.split("-", 2)
        return cls(int(number), kind, label)


class Table:
    """A table whose deltas append rows. If ``schema`` is omitted, it is inferred from the data files."""

    write_options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self._folders = Folders(spark, path)
        self._own_commits: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return sorted(
            map(Commit.from_folder, self._folders.complete(NUMBERED)), key=Commit.age
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or the version preceding the commit labelled ``before``.

        A batch that passes its own label reads the same version on every retry.
        """
        return self.read_commits(*self._live(before))

    def read_commits(self, *commits: Commit) -> DataFrame:
        """Read the raw rows of the given commits without merging them."""
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return create_empty_frame(self.spark, self.schema)
        return self._load(commits, self.schema)

    def overwrite(self, rows: DataFrame, label: str = "overwrite") -> DataFrame:
        """Atomically replace all rows and read them back, including any columns outside the table schema."""
        return self._load([self._write(rows, self._next(FULL, label))], rows.schema)

    def apply(self, delta_df: DataFrame, label: str) -> DataFrame:
        """Commit a delta and read it back. The write is skipped if ``label`` is already committed."""
        return self._load(
            [self.labelled(label) or self._write(delta_df, self._next(CHANGE, label))],
            delta_df.schema,
        )

    def labelled(self, label: str) -> Commit | None:
        """Return the latest commit with this label, if any."""
        return next(
            (commit for commit in reversed(self.commits()) if commit.label == label),
            None,
        )

    def purge(self) -> list[str]:
        """Delete this instance's superseded and failed writes, and return the paths of those left by other writers."""
        live = self._live()
        self._remove_own(keep=live)
        superseded = set(self._folders.names(NUMBERED)) - {
            commit.folder for commit in live
        }
        return [f"{self.path}/{folder}" for folder in sorted(superseded)]

    def _live(self, before: str | None = None) -> list[Commit]:
        """Return the latest snapshot and subsequent deltas, using compacted deltas where available."""
        live: list[Commit] = []
        for commit in takewhile(lambda commit: commit.label != before, self.commits()):
            retained_kinds = {
                FULL: (),
                MERGED: (FULL,),
                CHANGE: (FULL, MERGED, CHANGE),
            }[commit.kind]
            live = [
                *(previous for previous in live if previous.kind in retained_kinds),
                commit,
            ]
        return live

    def _next(self, kind: str, label: str) -> Commit:
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-' only, got {label!r}"
            )
        # Incomplete writes keep their numbers, so a retry never collides with their files.
        used_numbers = [
            Commit.from_folder(folder).number
            for folder in self._folders.names(NUMBERED)
        ]
        return Commit(max(used_numbers, default=0) + 1, kind, label)

    def _write(self, rows: DataFrame, commit: Commit) -> Commit:
        self._own_commits.append(commit)
        writer = rows.write.format(self.file_format).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.options(**self.write_options)
        if commit.n_buckets:
            writer = writer.partitionBy("_bucket").option(
                "parquet.block.size", BYTES_PER_ROW_GROUP
            )
        with freeing_shuffles(rows.sparkSession):
            writer.save(f"{self.path}/{commit.folder}")
        return commit

    def _load(
        self, commits: Sequence[Commit], schema: StructType | str | None
    ) -> DataFrame:
        return self.spark.read.load(
            [f"{self.path}/{commit.folder}" for commit in commits],
            self.file_format,
            schema,
        )

    def _remove_own(self, keep: list[Commit]) -> None:
        for commit in [
            own
            for own in self._own_commits
            if keep and own.age() < keep[-1].age() and own not in keep
        ]:
            self._own_commits.remove(commit)
            self._folders.remove(commit.folder)


class _MergedTable(Table, ABC):
    """A merge-on-read table with one row per key. Lookup and update costs scale with the keys accessed.

    Compaction runs in the background without blocking batches. It buckets large outputs by a hash of the first
    key column and sorts them, so a lookup reads about one small row group per key. Large snapshots are sorted
    immediately after being written unless ``sorts_at_once`` is disabled.
    """

    sorts_at_once = True
    # Size multiplier: how much the rows expand when read, relative to a typical table.
    density = 1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None,
        key: Sequence[str],
        file_format: str = "parquet",
    ) -> None:
        super().__init__(spark, path, schema, file_format)
        self.key = list(key)
        self._files: dict[Commit, tuple[DataFrame, StructType]] = {}
        self._background = ThreadPoolExecutor(1)
        self._compaction: Future | None = None

    def read(self, before: str | None = None) -> DataFrame:
        return self.look_up(None, before)

    def look_up(
        self, keys_df: DataFrame | None, before: str | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return only rows whose first key column matches ``keys_df``."""
        base, later = self._parts(keys_df, before, self.key[:1])
        return base if later is None else self._merged(base, later)

    def overwrite(self, rows: DataFrame, label: str = "overwrite") -> DataFrame:
        self.settle()
        committed_df = super().overwrite(rows, label)
        if self.sorts_at_once:
            self.sort_copy()
        return committed_df

    def sort_copy(self) -> None:
        """Bucket and sort a large snapshot for lookups, provided it is the latest commit."""
        live = self._live()
        is_uncompacted_snapshot = (
            len(live) == 1 and live[0].kind == FULL and not live[0].is_compaction
        )
        if is_uncompacted_snapshot and self._size(live[0]) > BYTES_PER_BUCKET:
            self._fold(live)

    def apply(self, delta_df: DataFrame, label: str) -> DataFrame:
        committed_df = super().apply(delta_df, label)
        if self._compaction and self._compaction.done():
            self.settle()
        if (
            not self._compaction
            and sum(commit.kind == CHANGE for commit in self._live())
            >= CHANGES_PER_COMPACTION
        ):
            self._compaction = self._background.submit(self.compact)
        return committed_df

    def purge(self) -> list[str]:
        self.settle()
        return super().purge()

    def settle(self) -> None:
        """Wait for a running compaction, and raise its error if it failed."""
        compaction, self._compaction = self._compaction, None
        if compaction:
            compaction.result()

    def compact(self) -> None:
        """Compact the live commits. Readers may still use them, so delete only this instance's older commits."""
        live = self._live()
        if live and not live[-1].is_compaction:
            self._fold(live)
            self._remove_own(keep=live)

    def _fold(self, live: list[Commit]) -> None:
        """Merge the deltas into one commit, including the snapshot if they are large relative to it.

        The result reuses the number of the last commit it covers, so concurrent deltas are still applied after it.
        """
        sizes = [self._size(commit) for commit in live]
        keep_snapshot = (
            len(live) > 1
            and live[0].kind == FULL
            and sum(sizes[1:]) < REWRITE_SHARE * sizes[0]
        )
        base, later = self._rows_of(live[keep_snapshot:], None)
        rows = base if later is None else self._merged(base, later)
        n_buckets = math.ceil(sum(sizes[keep_snapshot:]) / BYTES_PER_BUCKET)
        label = "compacted"
        if n_buckets > 1 and not rows.isEmpty():
            rows = rows.withColumn("_bucket", self._bucket(n_buckets))
            label = f"buckets-{n_buckets}"
            rows = rows.hint("rebalance", "_bucket").sortWithinPartitions(
                "_bucket", *self.key
            )
        self._write(
            rows,
            Commit(
                live[-1].number,
                MERGED if keep_snapshot else FULL,
                f"~{label}.{uuid4().hex[:8]}",
            ),
        )

    def _size(self, commit: Commit) -> int:
        return self.density * self._folders.size(commit.folder)

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(self.key[0]), lit(n_buckets))

    def _parts(
        self, keys_df: DataFrame | None, before: str | None, key_cols: list[str]
    ) -> tuple[DataFrame, DataFrame | None]:
        live = self._live(before)
        self._files = {
            commit: files for commit, files in self._files.items() if commit in live
        }
        return self._rows_of(
            live, None if keys_df is None else distinct_values(keys_df, *key_cols)
        )

    def _rows_of(
        self, commits: list[Commit], keys_df: DataFrame | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return matching rows from the base commit and from later commits, whose ``_file`` sorts in commit order."""

        def read_rows(*selected: Commit) -> DataFrame:
            if keys_df is not None and selected[0].n_buckets:
                return self._fetched(selected[0], keys_df).withColumn("_file", lit(""))
            scanned_df = (
                self.read_commits(*selected)
                .selectExpr("*", "_metadata.file_path AS _file")
                .drop("_bucket")
            )
            return (
                scanned_df
                if keys_df is None
                else scanned_df.join(keys_df, keys_df.columns, "left_semi")
            )

        if not commits:
            return self.read_commits(), None
        unbucketed = [commit for commit in commits[1:] if not commit.n_buckets]
        later = [read_rows(commit) for commit in commits[1:] if commit.n_buckets] + (
            [read_rows(*unbucketed)] if unbucketed else []
        )
        return read_rows(commits[0]).drop("_file"), (
            reduce(DataFrame.unionByName, later) if later else None
        )

    def _fetched(self, commit: Commit, keys_df: DataFrame) -> DataFrame:
        if not (cached := self._files.get(commit)):
            rows = self.read_commits(commit)
            paths = rows.inputFiles()
            buckets = [
                int(re.search(r"_bucket=(\d+)/[^/]+$", path)[1]) for path in paths
            ]
            files = self.spark.createDataFrame(
                pa.table({"_bucket": buckets, "file": paths})
            )
            cached = self._files[commit] = files, rows.drop("_bucket").schema
        files, schema = cached
        typed_keys = keys_df.select(
            *(col(key).cast(schema[key].dataType) for key in keys_df.columns)
        )
        return fetch_rows(
            typed_keys.join(files, self._bucket(commit.n_buckets) == col("_bucket")),
            keys_df.columns,
            schema,
        )

    @abstractmethod
    def _merged(self, base: DataFrame, later: DataFrame) -> DataFrame:
        """Merge the base rows and later deltas into one row per key."""


class KeyedTable(_MergedTable):
    """A table whose deltas are upserts: reads return the latest row for each key."""

    def _merged(self, base: DataFrame, later: DataFrame) -> DataFrame:
        latest_df = top_k(later, self.key, [desc("_file")], 1, rank="_age").drop(
            "_age", "_file"
        )
        return latest_df.unionByName(base.join(later, self.key, "left_anti"))


class CounterTable(_MergedTable):
    """A table whose deltas are increments: reads sum all non-key columns by key."""

    def increments(
        self,
        keys_df: DataFrame | None = None,
        before: str | None = None,
        exact: bool = False,
    ) -> DataFrame:
        """Like :meth:`look_up`, but skip aggregation to avoid a shuffle. If ``exact``, match on the full key."""
        base, later = self._parts(keys_df, before, self.key if exact else self.key[:1])
        return base if later is None else base.unionByName(later.drop("_file"))

    def _merged(self, base: DataFrame, later: DataFrame) -> DataFrame:
        counters = [
            F.sum(name).alias(name) for name in base.columns if name not in self.key
        ]
        return base.unionByName(later.drop("_file")).groupBy(*self.key).agg(*counters)


class BatchFolders:
    """A streaming sink with one directory per batch. A retried batch overwrites its own directory.

    Write cost is independent of the number of earlier batches, and any Parquet reader can read the full output.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, rows: DataFrame, label: str) -> None:
        rows.write.parquet(f"{self.path}/{label}", mode="overwrite")

    def read(self) -> DataFrame:
        if not Folders(self.spark, self.path).exists():
            return create_empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )


def create_empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
