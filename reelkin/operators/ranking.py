"""Ranking and window operations that never shuffle a large group, or a whole table, into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from reelkin.workspace import materialize, materialize_with_metrics

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark limits each group to ``k`` rows per task before the shuffle, so hot keys don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(f"{rank} <= {k}")


def with_rank(df: DataFrame, order_by: SortOrder, rank: str = "rank") -> DataFrame:
    """Add a consecutive global row number starting at 1. Rows are materialized to keep the numbering stable.

    Each task numbers its own range partition. Only one row per partition is gathered to compute the offsets.
    """
    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
    )
    indexed = materialize(partitioned.withColumn("_id", monotonically_increasing_id()))
    range_stats = indexed.groupBy("_range").agg(
        F.min("_id").alias("_first"), count("*").alias("_rows")
    )
    offsets = range_stats.select(
        "_range",
        (_sum_preceding_ranges("_rows", ()) + 1 - col("_first")).alias("_shift"),
    )
    return indexed.join(broadcast(offsets), "_range").select(
        *df.columns, expr("_id + _shift").alias(rank)
    )


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
    **amounts: Column | str,
) -> DataFrame:
    """Add a running total for each amount, per group or over the whole table, including the current row.

    The table is range-partitioned and each partition is summed by its own task, so groups can be of any size.
    Spark samples the range boundaries, so the partitions are materialized to keep them stable. Only a partition's
    first group can carry over a total from earlier partitions, so the broadcast has at most one row per partition.
    """
    partitioned, metrics = materialize_with_metrics(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        n_ranges=expr("zeroifnull(max(_range)) + 1"),
    )
    subtotals = partitioned.groupBy(*group_cols, "_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = subtotals.select(
        "_range",
        struct(
            *group_cols,
            *(_sum_preceding_ranges(name, group_cols).alias(name) for name in amounts),
        ).alias("_carried"),
        _sum_preceding_ranges(lit(1), group_cols).alias("_earlier"),
    ).filter("_earlier > 0")
    is_same_group = reduce(
        and_,
        (col(key).eqNullSafe(col("_carried")[key]) for key in group_cols),
        lit(True),
    )
    running_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(running_window)
        + zeroifnull(when(is_same_group, col("_carried")[name]))
        for name, amount in amounts.items()
    }
    repartitioned = partitioned.repartitionById(metrics["n_ranges"], col("_range"))
    return (
        repartitioned.join(broadcast(offsets), "_range", "left")
        .withColumns(totals)
        .drop("_range", "_carried", "_earlier")
    )


def with_lead(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the next row's ``value_col`` as ``output_col``, or null for a group's last row. Groups can be of any size."""
    ranked = with_rank(df, [group_col, *order_by], "_place")
    next_rows = ranked.selectExpr(
        group_col, "_place - 1 AS _place", f"{value_col} AS {output_col}"
    )
    return ranked.join(next_rows, [group_col, "_place"], "left").select(
        *df.columns, output_col
    )


def _sum_preceding_ranges(amount: Column | str, group_cols: Sequence[str]) -> Column:
    """Sum a subtotal over the group's preceding range partitions."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(amount).over(preceding_window))
