"""Streaming sources and parsing for live rating messages.

Every source produces ``(msg_id, received_at, payload)``. Arrival order is ``received_at``, then ``msg_id``.
A payload is the headerless text ``user_id,movie_id,rating,timestamp``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, isnotnull, shiftleft, split, when

from reelkin.functions import text
from reelkin.functions.runs import concat_ranges, run_bounds
from reelkin.settings import RATINGS_TOPIC
from reelkin.sources.tables import LIVE_MESSAGES_SCHEMA


def open_messages(
    spark: SparkSession, source: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Open a message stream, passing ``options`` to Spark's reader.

    ``source`` is ``kafka://<brokers>[/<topic>]``, which needs Spark's Kafka package; ``text:<folder>``
    for files with one payload per line; or ``parquet:<folder>`` for files of logged messages.
    """
    source_type, _, location = source.partition(":")
    reader = spark.readStream.options(**(options or {}))
    if source_type == "kafka":
        return from_kafka_records(
            reader.format("kafka").options(**build_kafka_options(location)).load()
        )
    if source_type == "text":
        return _from_text_files(reader.text(location, lineSep="\n"))
    if source_type == "parquet":
        return reader.schema(LIVE_MESSAGES_SCHEMA).parquet(location)
    raise ValueError(
        f"a message source starts with 'kafka://', 'text:' or 'parquet:', got {source!r}"
    )


def build_kafka_options(location: str) -> dict[str, str]:
    """Build Kafka reader options from ``//<brokers>[/<topic>]``."""
    brokers, _, topic = location.removeprefix("//").partition("/")
    return {"kafka.bootstrap.servers": brokers, "subscribe": topic or RATINGS_TOPIC}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``msg_id`` is unique in the topic and increases within a partition."""
    return records.select(
        (shiftleft("offset", 16) + col("partition")).alias("msg_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def _from_text_files(lines: DataFrame) -> DataFrame:
    """Convert text file lines to messages. Arrival order is file modification time, then line order.

    A file may be split across any number of tasks. Each numbers its lines starting from its split's offset, which
    streaming SQL can't express. Ids therefore increase in line order, with gaps between splits.
    """

    def assign_message_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_ids: dict[int, int] = {}
        for batch in filter(len, batches):
            base_ids = batch["msg_id"].to_numpy()
            bounds = run_bounds(base_ids)
            ids = concat_ranges(
                np.array(
                    [
                        next_ids.get(base_id, base_id)
                        for base_id in base_ids[bounds[:-1]]
                    ]
                ),
                np.diff(bounds),
            )
            next_ids = {base_ids[-1]: ids[-1] + 1}
            yield batch.set_column(0, "msg_id", pa.array(ids))

    return lines.select(
        expr(
            "shiftrightunsigned(xxhash64(_metadata.file_path), 2) + 2 * _metadata.file_block_start AS msg_id"
        ),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("payload"),
    ).mapInArrow(assign_message_ids, LIVE_MESSAGES_SCHEMA)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``accepted``, ``user_id``, ``movie_id``, ``rating`` and ``rated_at`` to a batch or streaming DataFrame.

    A message is accepted if its first two fields are integers; otherwise both ids are null. The other
    fields are optional, and null if they can't be parsed.
    """
    raw_user_id, raw_movie_id, raw_rating, raw_timestamp = (
        get("fields", index) for index in range(4)
    )
    fields_df = messages.withColumn("fields", split("payload", ",", 5))
    ids = text.pushdown_barrier(
        text.parse_padded_integer(raw_user_id).alias("user"),
        text.parse_padded_integer(raw_movie_id).alias("movie"),
    )
    is_accepted = isnotnull("user") & isnotnull("movie")
    return fields_df.select("*", ids).select(
        *messages.columns,
        is_accepted.alias("accepted"),
        when(is_accepted, col("user")).alias("user_id"),
        when(is_accepted, col("movie")).alias("movie_id"),
        text.parse_padded_decimal(raw_rating).alias("rating"),
        text.parse_padded_integer(raw_timestamp).alias("rated_at"),
    )


def get_accepted_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and return those with valid user and movie ids."""
    return parse_messages(messages).filter("accepted").drop("accepted", "payload")


def to_events(messages: DataFrame) -> DataFrame:
    """Convert accepted messages to the schema of the decoded event feed."""
    return get_accepted_messages(messages).withColumnRenamed("msg_id", "event_id")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected messages in their raw form."""
    return parsed_df.filter(~col("accepted")).select("msg_id", "received_at", "payload")
