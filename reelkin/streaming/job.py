"""Base classes for streaming jobs: checkpointing, triggers and idempotent batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelkin.settings import BATCH_SECONDS
from reelkin.sources.replay import Replay
from reelkin.workspace import materialize_with_metrics, scratch_space


class RunningQueries:
    """A job's streaming queries. Stops them on exit when used as a context manager."""

    def __init__(self) -> None:
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> RunningQueries:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def drain(self) -> None:
        """Block until all available data is processed, leaving the queries running."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until all queries terminate, raising the error of any query that fails."""
        while not all([query.awaitTermination(1) for query in self.queries]):
            continue

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


class StreamJob(ABC):
    """A resumable streaming job that keeps its tables and checkpoints under the ``store`` directory."""

    name: str

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.spark = spark
        self.store = store

    @abstractmethod
    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers by sink name. Names must be stable across restarts."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream: DataFrame, batch_seconds: float | None = BATCH_SECONDS
    ) -> RunningQueries:
        """Start the job with a trigger interval of ``batch_seconds``. If ``None``, process available data and stop."""
        if batch_seconds is None:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": f"{int(batch_seconds * 1000)} milliseconds"}
        running = RunningQueries()
        try:
            with _apply_stream_defaults(stream.sparkSession):
                for sink, writer in self.writers(stream).items():
                    checkpoint_path = f"{self.store}/progress/{self.name}/{sink}"
                    running.queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=checkpoint_path
                        )
                    )
        except BaseException:
            running.stop()
            raise
        return running

    def catch_up(self, stream: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        with self.start(stream, batch_seconds=None) as running:
            running.wait()

    def consume(self, replay: Replay) -> DataFrame:
        """Process a replayed log, restarting from the checkpoint for each delivery, and return the result."""
        for _ in replay:
            self.catch_up(replay.stream)
        return self.result()


class ForeachBatchJob(StreamJob):
    """A job that processes each micro-batch as a static DataFrame using ``foreachBatch``."""

    output_mode = "append"

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""

    @abstractmethod
    def write(self, batch: DataFrame, label: str) -> None:
        """Write one transformed micro-batch. Evaluate it exactly once, since that commits Spark's streaming state.

        A failed batch is retried with the same ``label`` and must be evaluated again. To keep retries idempotent,
        read the table versions preceding that label and commit under it.
        """

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "tables": self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        }

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Batch IDs reset if the checkpoint is lost, but the query ID changes too, so labels stay unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.write(batch, f"{self.name}-{query_id[:8]}-{batch_id}")


class TableUpdatingJob(ForeachBatchJob):
    """A job that updates stored tables by joining them with each micro-batch."""

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a batch to the data :meth:`update` needs. By default, return it unchanged."""
        return batch

    @abstractmethod
    def update(self, batch: DataFrame, label: str) -> None:
        """Like :meth:`write`, but for a reduced, non-empty batch that is materialized and safe to read repeatedly."""

    def write(self, batch: DataFrame, label: str) -> None:
        with scratch_space(self.spark):
            # Materialize the batch so stateful operators run once and joins have size statistics.
            materialized_df, metrics = materialize_with_metrics(
                self.condense(batch), n_rows=count("*")
            )
            if metrics["n_rows"]:
                self.update(materialized_df, label)


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults to unset session configs, for queries started within the context."""
    defaults = {
        # The number of state partitions is fixed permanently when a query first starts.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # No job emits output when the watermark advances, so state eviction can wait for the next non-empty batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        # Keep unbounded per-event state off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking state row counts for progress metrics would add a read before every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
