"""Stateful stream deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr


def aggregate_first_seen(
    stream: DataFrame, key_cols: list[str], **aggregates: Column
) -> DataFrame:
    """Emit one row per distinct key in the batch where it first appears, with ``aggregates`` computed over that batch.

    Unlike ``dropDuplicates``, aggregation combines duplicates before the shuffle and can choose which of a
    batch's duplicates to keep. The query must run in update mode. State for a key is retained until the
    watermark passes its event-time column, or indefinitely if ``key_cols`` has no watermarked column.
    """
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across retries. An updated
    # group is new if and only if all its rows have the same batch timestamp.
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*key_cols)
        .agg(expr("min(_batch) = max(_batch) AS _new"), *agg_exprs)
        .filter("_new")
        .drop("_new")
    )
