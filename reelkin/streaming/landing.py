"""Streaming jobs that append rows to an output directory with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelkin.functions.clock import utc_date
from reelkin.operators.catalog import enrich_catalog_links
from reelkin.operators.ratings import PAIR, drop_null_ids
from reelkin.sources.messages import get_accepted_messages, parse_messages, rejected
from reelkin.sources.models import Model, ModelStore, PerModelCache
from reelkin.sources.store import BatchFolders
from reelkin.sources.tables import LIVE_MESSAGES_SCHEMA, LIVE_RATINGS_SCHEMA, RATINGS
from reelkin.streaming.job import ForeachBatchJob, StreamJob
from reelkin.streaming.novelty import aggregate_first_seen
from reelkin.workspace import materialize_with_cleanup


class _FolderSinkJob(StreamJob):
    """A job that appends rows matching ``schema`` to a Parquet sink at ``<store>/<name>``."""

    schema: str

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.store}/{self.name}")

    def _append(self, df: DataFrame) -> DataStreamWriter:
        df = df.select(*StructType.fromDDL(self.schema).names)
        return df.writeStream.format("parquet").option(
            "path", f"{self.store}/{self.name}"
        )


class _QuarantiningJob(_FolderSinkJob):
    """A file sink job that quarantines rejected messages with their raw payloads."""

    def quarantined(self) -> DataFrame:
        return self.spark.read.schema(LIVE_MESSAGES_SCHEMA).parquet(
            f"{self.store}/quarantine/{self.name}"
        )

    def _quarantine(self, parsed_df: DataFrame) -> DataStreamWriter:
        return (
            rejected(parsed_df)
            .writeStream.format("parquet")
            .option("path", f"{self.store}/quarantine/{self.name}")
        )


class MessageDecoder(_QuarantiningJob):
    """Records each message's acceptance status, user ID and movie ID."""

    name = "decoded"
    schema = "msg_id bigint, accepted boolean, user_id bigint, movie_id bigint"

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        parsed_df = parse_messages(stream)
        return {
            "rows": self._append(parsed_df),
            "quarantine": self._quarantine(parsed_df),
        }


class MessageArchiver(_QuarantiningJob):
    """Archives accepted messages as typed ratings, partitioned by UTC date, for the next offline run."""

    name = "archive"
    schema = f"msg_id bigint, {RATINGS}, received_date date"

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        parsed_df = parse_messages(stream)
        ratings = parsed_df.filter("accepted").withColumn(
            "received_date", utc_date("received_at")
        )
        return {
            "rows": self._append(ratings).partitionBy("received_date"),
            "quarantine": self._quarantine(parsed_df),
        }


class RetryFilter(ForeachBatchJob):
    """Deduplicates events by user, movie, rating and rating time, keeping the first occurrence.

    Duplicates may arrive arbitrarily late, so the state never expires.
    """

    name = "distinct_ratings"
    output_mode = "update"

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        self.kept = BatchFolders(spark, f"{store}/{self.name}", LIVE_RATINGS_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        dedup_cols = [*PAIR, "rating", "rated_at"]
        first_seen_df = aggregate_first_seen(
            drop_null_ids(stream),
            dedup_cols,
            first=F.min(struct("received_at", "event_id")),
        )
        return first_seen_df.select("first.event_id", *dedup_cols, "first.received_at")

    def write(self, batch: DataFrame, label: str) -> None:
        self.kept.write(batch, label)

    def result(self) -> DataFrame:
        return self.kept.read()


class InstantSimilar(ForeachBatchJob):
    """Looks up similar movies for each message in the latest published model, without any user state."""

    name = "answers"
    schema = "msg_id bigint, rank int, user_id bigint, movie_id bigint, neighbour_id bigint, title string, rating_avg double"

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        self.models = ModelStore(spark, store)
        self.answers = BatchFolders(spark, f"{store}/{self.name}", self.schema)
        self._links = PerModelCache(_materialize_links_with_titles)

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_accepted_messages(stream).select("msg_id", *PAIR)

    def write(self, batch: DataFrame, label: str) -> None:
        similar_movies = batch.join(
            self._links.of(self.models.current()), col("movie_id") == col("popular_id")
        )
        self.answers.write(
            similar_movies.select(*StructType.fromDDL(self.schema).names), label
        )

    def result(self) -> DataFrame:
        return self.answers.read()


def _materialize_links_with_titles(model: Model) -> DataFrame:
    def build_links() -> DataFrame:
        return enrich_catalog_links(model.links, model.movies).withColumnRenamed(
            "movie_id", "neighbour_id"
        )

    return materialize_with_cleanup(model.movies.sparkSession, build_links)
