"""Skew handling: detect large groups and split their pairwise work into tiles for separate tasks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr

from reelkin.workspace import materialize_with_metrics


class GroupStats(NamedTuple):
    """The keys of the large groups, plus the total row count and pair count (``n_meetings``) of the other groups."""

    key: list[str]
    large_keys: DataFrame
    any_large: bool
    n_rows: int
    n_meetings: float

    def small(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups small enough to process in a single task."""
        return df.join(self.large_keys, self.key, "left_anti") if self.any_large else df

    def large(self, df: DataFrame) -> DataFrame:
        return df.join(self.large_keys, self.key, "left_semi")


def compute_group_stats(
    df: DataFrame, group_cols: Sequence[str], limit: int
) -> GroupStats:
    """Find the groups with more than ``limit`` rows, and count the rows and pairs in the other groups."""
    large_groups, metrics = materialize_with_metrics(
        df.groupBy(*group_cols).count(),
        where=expr(f"count > {limit}"),
        any_large=expr(f"count_if(count > {limit}) > 0"),
        n_rows=expr(f"zeroifnull(sum(if(count > {limit}, 0, count)))"),
        n_meetings=expr(f"zeroifnull(sum(if(count > {limit}, 0, pow(count, 2))))"),
    )
    return GroupStats(list(group_cols), large_groups.drop("count"), **metrics)


class TiledRows(NamedTuple):
    """Rows assigned to tiles, and the total number of left-right pairs (``n_meetings``)."""

    rows: DataFrame
    n_meetings: float


def assign_tiles(
    df: DataFrame, group_cols: Sequence[str], leads: Column, trails: Column, side: int
) -> TiledRows:
    """Split each group's cross product of left (``leads``) and right (``trails``) rows into a grid of tiles.

    Adds ``tile``, ``leads`` and ``trails``. Based on the hash of ``item``, left rows are replicated across one
    grid row and right rows across one grid column, so each pair occurs in exactly one tile and a tile has about
    ``side`` rows per side. Groups that fit in a single tile aren't replicated. ``df`` is scanned twice.
    """
    df = df.withColumns({"leads": leads, "trails": trails}).filter("leads OR trails")
    sizes = df.groupBy(*group_cols).agg(
        count_if("leads").alias("n_leaders"), count_if("trails").alias("n_trailers")
    )
    large_groups, metrics = materialize_with_metrics(
        sizes,
        where=expr(f"greatest(n_leaders, n_trailers) > {side}"),
        n_meetings=expr("zeroifnull(sum(double(n_leaders) * n_trailers))"),
    )
    # `move` is a tile offset: positive along the grid row, negative along the grid column.
    tiled = (
        df.join(large_groups, list(group_cols), "left")
        .selectExpr(
            "*",
            f"greatest(ceil(n_leaders / {side}), 1) AS height",
            f"greatest(ceil(n_trailers / {side}), 1) AS width",
        )
        .selectExpr(
            "*",
            "explode(sequence(if(trails, 1 - height, 0), if(leads, width - 1, 0))) AS move",
        )
        .selectExpr(
            *(name for name in df.columns if name not in ("leads", "trails")),
            "pmod(hash(item) + least(move, 0), height) * width + pmod(hash(item) + greatest(move, 0), width) AS tile",
            "leads AND move >= 0 AS leads",
            "trails AND move <= 0 AS trails",
        )
    )
    return TiledRows(tiled, **metrics)
