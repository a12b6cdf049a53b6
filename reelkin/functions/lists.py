"""Column expressions for arrays of movie ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)


def empty_id_array() -> Column:
    """Return an empty array of ids."""
    return array().cast("array<bigint>")


def or_empty(ids: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(ids, empty_id_array())


def concat_distinct(*arrays: Column | str) -> Column:
    """Concatenate arrays, dropping nulls and keeping the first occurrence of each id. Null arrays count as empty."""
    return array_except(concat(*map(or_empty, arrays)), array(lit(None).cast("bigint")))


def collect_sorted(*fields: Column | str) -> Column:
    """Aggregate a group's rows into an array of structs, sorted ascending by ``fields`` with nulls first."""
    return sort_array(collect_list(struct(*fields)))


def collect_in_order(value: Column, *sort_keys: Column | str) -> Column:
    """Aggregate a group's values into an array, sorted ascending by ``sort_keys``."""
    return collect_sorted(*sort_keys, value.alias("value"))["value"]
