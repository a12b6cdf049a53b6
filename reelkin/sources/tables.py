"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
MOVIES_SCHEMA = "movie_id bigint, title string"
CSV_LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"
LIVE_MESSAGES_SCHEMA = "msg_id bigint, received_at timestamp, payload string"
LIVE_RATINGS_SCHEMA = f"event_id bigint, {RATINGS}, received_at timestamp"
VIEWERS_SCHEMA = "user_id bigint, joined_at timestamp"
WATCH_STATE_SCHEMA = (
    "user_id bigint, movie_list array<bigint>, recommend_list array<bigint>"
)
ERASURE_REQUESTS_SCHEMA = "request_id bigint, user_id bigint, requested_at timestamp"

SCHEMAS = {
    "ratings": RATINGS,  # rating history
    "movies": MOVIES_SCHEMA,  # movie catalog
    "rating_lines": CSV_LINES_SCHEMA,  # raw ratings CSV files, one row per line
    "movie_lines": CSV_LINES_SCHEMA,  # raw catalog CSV files, one row per line
    "live_messages": LIVE_MESSAGES_SCHEMA,  # message log of the rating queue
    "live_ratings": LIVE_RATINGS_SCHEMA,  # decoded live feed
    "viewers": VIEWERS_SCHEMA,  # registered users
    "watch_state": WATCH_STATE_SCHEMA,  # per-user watch and recommendation lists
    "erasure_requests": ERASURE_REQUESTS_SCHEMA,  # user data erasure requests
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
