"""Exact co-occurrence sums over items that share a basket, such as movies rated by the same user.

This is a sparse matrix product using the stripes pattern (Lin and Dyer, "Data-Intensive Text
Processing with MapReduce", chapter 3). Baskets are never exploded into pair rows: tasks aggregate the
products of many baskets and shuffle one packed array of partial sums per item. Only pairs that meet the
minimum support become rows. Three kinds of key skew are handled:

* duplicate rows are pre-aggregated before the shuffle;
* long baskets are multiplied in tiles on the reduce side, so their products are never shuffled;
* a frequent item's partners are split into partitions that are aggregated by different tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, pmod, zeroifnull

from reelkin.operators import stripes
from reelkin.operators.pair_grid import TaskGrid
from reelkin.operators.parcels import PARCELS
from reelkin.operators.tiles import GroupStats, compute_group_stats
from reelkin.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    compute_num_partitions,
)

# Maximum basket length multiplied in a single task, which also caps the products shuffled per entry.
TILE_SIDE = 256
PRODUCTS_PER_TASK = 50_000_000
UNSHUFFLED_PRODUCTS_PER_TASK = 500_000_000
ENTRIES_PER_TASK = 1_000_000
PRODUCTS_PER_BUCKET = 1_500_000
PARTNERS_PER_PART = 1_000_000


class _LongBasketStats(NamedTuple):
    """Total lead entries, trail entries and lead-trail pairs across all long baskets."""

    n_leaders: int = 0
    n_trailers: int = 0
    n_meetings: float = 0.0


def compute_basket_sizes(entries: DataFrame, key: Sequence[str]) -> GroupStats:
    """Count rows per basket to identify the few that are too long for their products to be shuffled."""
    return compute_group_stats(entries, key, TILE_SIDE)


def sum_pair_products(
    entries: DataFrame,
    basket_stats: GroupStats,
    item: str,
    sums: Mapping[str, tuple[Column, Column]],
    size: Column,
    at_least: int = 1,
    two_sided: bool = False,
    with_sizes: bool = False,
    most_similar: int | None = None,
    as_lists: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """For items ``item_a <= item_b``, sum ``lead(item_a) * trail(item_b)`` over the baskets containing both.

    Self-pairs are included.

    Args:
        entries: rows whose basket and item are non-null integers. Weights of duplicate items are summed.
        sums: the ``(lead, trail)`` weights for each output column. The first column is an integer count; an
            entry with a 0 or null count weight is excluded from that side. The other columns are doubles.
        size: number of baskets containing the item; must be the same on all of its rows.
        at_least: minimum count for a pair to be returned.
        two_sided: also return the pairs with ``item_a > item_b``.
        with_sizes: return ``size_a`` and ``size_b``, which avoids joining the pairs to the items twice.
        most_similar: prune pairs that can't rank in this many top matches for ``item_a`` by Jaccard
            similarity. The caller applies the final top-k filter. Requires ``with_sizes``.
        as_lists: return ``item_a`` and ``n_pairs``, and the other columns as arrays of that length. An item with
            many pairs spans multiple rows.
        sizes: one ``(item, size)`` row per item, if the table fits in a task's memory. Used to look up ``size_b``
            instead of shuffling it with each product. Requires ``with_sizes``.
    """
    sum_cols = list(sums)
    sum_types = {name: "double" if i else "bigint" for i, name in enumerate(sum_cols)}
    weights = {
        f"{side}_{name}": zeroifnull(weight).cast(sum_types[name])
        for name in sum_cols
        for side, weight in zip(("lead", "trail"), sums[name])
    }
    key = basket_stats.key
    id_cols = {name: col(name) for name in key} | {"item": col(item), "size": size}
    weighted = entries.withColumns(
        {name: column.cast("bigint") for name, column in id_cols.items()} | weights
    )
    weighted = weighted.select(*id_cols, *weights)
    long_entries, long_stats = (
        _aggregate_long_baskets(weighted, basket_stats, list(weights))
        if basket_stats.any_large
        else (None, _LongBasketStats())
    )

    partner_types = {
        "item_b": "bigint",
        **sum_types,
        **({"size_b": "bigint"} if with_sizes and sizes is None else {}),
    }
    serializer, grid_height = _plan_shuffle(
        entries, partner_types, basket_stats.n_meetings, long_stats
    )
    grid = TaskGrid(
        serializer,
        stripes.StripeReducer(sum_cols, at_least, most_similar, as_lists),
        grid_height,
        key,
        two_sided,
    )
    multiplier = stripes.StripeMultiplier(
        key, sum_cols, two_sided, "size_b" in partner_types, serializer.width
    )
    blocks = _multiplied(
        basket_stats.small(weighted), basket_stats, multiplier, serializer
    )
    if long_entries is not None:
        blocks = blocks.union(
            long_entries.mapInArrow(lambda batches: grid.sent_entries(batches), PARCELS)
        )
    if sizes is not None:
        sizes = sizes.toDF("item", "size").selectExpr(
            "bigint(item) AS item", "bigint(size) AS size"
        )
        blocks = blocks.union(
            sizes.mapInArrow(lambda batches: grid.sent_sizes(batches), PARCELS)
        )
    pairs = _aggregate_blocks(blocks, grid, with_sizes)
    return pairs if with_sizes else pairs.drop("size_a")


def sum_pair_lists(
    pair_lists: DataFrame,
    sums: Mapping[str, Column],
    at_least: int = 1,
    as_lists: bool = False,
) -> DataFrame:
    """Sum ``(item_a, n_pairs, item_b, counts)`` lists by pair without exploding them into rows.

    Each column in ``sums`` multiplies a list's counts by an integer weight for that list. See
    :func:`sum_pair_products` for ``at_least`` and ``as_lists``. The first two columns of ``pair_lists`` are read twice.
    """
    n_parts = expr(f"sum(n_pairs) div {PARTNERS_PER_PART} + 1 AS n_parts")
    skewed_items, metrics = materialize_with_metrics(
        pair_lists.groupBy("item_a").agg(F.sum("n_pairs").alias("total"), n_parts),
        where=col("n_parts") > 1,
        n_long=expr("count_if(n_parts > 1)"),
        n_pairs=expr("zeroifnull(sum(total))"),
    )
    weighted_lists = pair_lists.join(
        broadcast_if_small(skewed_items, metrics["n_long"]), "item_a", "left"
    ).select(
        "item_a",
        "item_b",
        "counts",
        coalesce("n_parts", lit(1)).alias("n_parts"),
        *(weight.cast("bigint").alias(name) for name, weight in sums.items()),
    )
    sum_cols = list(sums)
    serializer, grid_height = _plan_shuffle(
        pair_lists,
        dict.fromkeys(["item_b", *sum_cols], "bigint"),
        2 * metrics["n_pairs"],
        _LongBasketStats(),
    )
    to_stripes = stripes.ListToStripeConverter(sum_cols)
    blocks = weighted_lists.mapInArrow(
        lambda batches: serializer.sent(to_stripes(batches)), PARCELS
    )
    return _aggregate_blocks(
        blocks,
        TaskGrid(
            serializer,
            stripes.StripeReducer(sum_cols, at_least, None, as_lists),
            grid_height,
        ),
    ).drop("size_a")


def pair_counts(
    entries: DataFrame,
    basket: Sequence[str],
    item: str,
    size: Column,
    at_least: int = 1,
) -> DataFrame:
    """Return ``(item_a, item_b, n_common)``, the number of baskets shared by each pair with ``item_a < item_b``.

    ``entries`` must be unique by basket and item, and is read more than once.
    """
    unit_weights = {"n_common": (lit(1), lit(1))}
    return sum_pair_products(
        entries,
        compute_basket_sizes(entries, basket),
        item,
        unit_weights,
        size,
        at_least,
    ).filter("item_a != item_b")


def _aggregate_long_baskets(
    weighted: DataFrame, basket_stats: GroupStats, weight_cols: Sequence[str]
) -> tuple[DataFrame, _LongBasketStats]:
    """Return the long baskets summed per item, and their stats. The first two ``weight_cols`` are the count weights."""
    long_entries = basket_stats.large(weighted).groupBy(
        *basket_stats.key, "item", "size"
    )
    long_entries = materialize(
        long_entries.agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
    )
    side_counts = (
        count_if(col(weight) != 0).alias(side)
        for weight, side in zip(weight_cols, ("leaders", "trailers"))
    )
    totals = (
        f"zeroifnull(sum({term}))"
        for term in ("leaders", "trailers", "double(leaders) * trailers")
    )
    return long_entries, _LongBasketStats(
        *long_entries.groupBy(*basket_stats.key)
        .agg(*side_counts)
        .selectExpr(*totals)
        .first()
    )


def _plan_shuffle(
    rows: DataFrame,
    partner_types: Mapping[str, str],
    n_products: float,
    long_stats: _LongBasketStats,
) -> tuple[stripes.StripeSerializer, int]:
    """Return a stripe serializer and task grid height, sized to bound the work per bucket and task.

    ``n_products`` is the number of products to shuffle, counting each pair in both directions.
    """
    grid_width = max(math.ceil(long_stats.n_trailers / PARTNERS_PER_PART), 1)
    estimated_tasks = (
        n_products / PRODUCTS_PER_TASK
        + long_stats.n_meetings / UNSHUFFLED_PRODUCTS_PER_TASK
    )
    grid_height = math.ceil(
        max(
            compute_num_partitions(rows.sparkSession, estimated_tasks) / grid_width,
            long_stats.n_leaders / ENTRIES_PER_TASK,
        )
    )
    n_tasks = grid_height * grid_width
    n_buckets = n_tasks * max(math.ceil(n_products / PRODUCTS_PER_BUCKET / n_tasks), 1)
    return stripes.StripeSerializer(partner_types, n_buckets, grid_width), grid_height


def _multiplied(
    short_entries: DataFrame,
    basket_stats: GroupStats,
    multiplier: stripes.StripeMultiplier,
    serializer: stripes.StripeSerializer,
) -> DataFrame:
    """Group the entries of short baskets by basket and return their stripes as serialized blocks."""
    estimated_tasks = max(
        basket_stats.n_meetings / PRODUCTS_PER_TASK,
        basket_stats.n_rows / ENTRIES_PER_TASK,
    )
    n_partitions = compute_num_partitions(short_entries.sparkSession, estimated_tasks)
    n_buckets = n_partitions * max(
        math.ceil(basket_stats.n_rows / stripes.ENTRIES_PER_CHUNK / n_partitions), 1
    )
    grouper = stripes.BasketGrouper(
        basket_stats.key, dict(short_entries.dtypes), n_buckets
    )
    entry_blocks = _shuffle_blocks(
        short_entries.mapInArrow(lambda batches: grouper.sent(batches), PARCELS),
        n_partitions,
    )
    return entry_blocks.mapInArrow(
        lambda batches: serializer.sent(grouper.received(batches, multiplier)), PARCELS
    )


def _aggregate_blocks(
    blocks: DataFrame, grid: TaskGrid, with_sizes: bool = False
) -> DataFrame:
    partner_types = {
        **grid.shipping.arrays,
        **({"size_b": "bigint"} if with_sizes else {}),
    }
    count_col, type_template = (
        ("n_pairs", "array<{}>") if grid.add_up.as_lists else ("size_a", "{}")
    )
    schema = f"item_a bigint, {count_col} bigint, {_format_schema(partner_types, type_template)}"
    return _shuffle_blocks(blocks, grid.n_tasks).mapInArrow(
        lambda batches: grid.added_up(batches), schema
    )


def _shuffle_blocks(blocks: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition blocks by bucket and sort them so that each task reads one bucket at a time."""
    return blocks.repartitionById(
        n_partitions, pmod("bucket", lit(n_partitions)).cast("int")
    ).sortWithinPartitions("bucket")


def _format_schema(column_types: Mapping[str, str], type_template: str = "{}") -> str:
    return ", ".join(
        f"{name} {type_template.format(dtype)}" for name, dtype in column_types.items()
    )
