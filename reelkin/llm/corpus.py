"""Corpus table schemas and shared helpers for reading, filtering and sampling rows."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from reelkin.llm.words import BATCH_BYTES, rebatch_by_text_bytes
from reelkin.workspace import set_default_conf

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",  # 0/1 labels for a subset of the documents
    "benchmark": "item_id bigint, text string",  # evaluation items that must be excluded from the training data
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

Built = TypeVar("Built")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory with at least the columns in :data:`SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def limit_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's default size limit for Arrow batches sent to Python, and return ``df`` unchanged.

    Spark holds several copies of each batch in memory, and by default a batch can be up to 64 MB.
    """
    set_default_conf(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    return df


def select_texts(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select the ID column and the text, cleaned with :func:`sanitize_text`."""
    return limit_batch_size(df).select(
        col(id_col).cast("long").alias(id_col), sanitize_text("text").alias("text")
    )


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter ``docs`` by a vectorized predicate on the sanitized text, without modifying or shuffling rows."""

    def apply_predicate(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_bytes([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [np.empty(0, bool), *(predicate(batch["text"]) for batch in batches)]
            )
        )

    return limit_batch_size(docs).filter(
        arrow_udf(apply_predicate, "boolean")(sanitize_text("text"))
    )


def uniform_hash(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1) that is deterministic across reruns and task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Return the ``size`` rows with the lowest :func:`uniform_hash`, or all rows if there are fewer.

    A map-side filter drops rows well above the expected cutoff, so only about ``2 * size`` rows need to be ranked.
    """
    candidates = df.filter(
        uniform_hash(key, seed) < (2 * size + 100) / max(df.count(), 1)
    )
    return candidates.orderBy(uniform_hash(key, seed), key).limit(size)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that calls ``factory`` once per Python worker and caches the result.

    The result is stored in a broadcast variable because a worker reuses its local copy across the tasks of a job.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
