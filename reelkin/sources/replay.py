"""Replay a stored log as a stream, for backfills and for testing a job against historical traffic."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros

from reelkin.sources.folders import Folders
from reelkin.workspace import create_work_path


class Replay:
    """Replays a log with a ``received_at`` column, partitioned into batches by the ``batch_index`` expression.

    Each iteration makes the next batch available to ``stream``. Every row is delivered exactly once
    and unchanged.
    """

    def __init__(self, log_df: DataFrame, batch_index: Column, n_batches: int) -> None:
        spark = log_df.sparkSession
        root = create_work_path(spark, "replay")
        log_df.withColumn("delivery", batch_index).write.partitionBy(
            "delivery"
        ).parquet(f"{root}/waiting")
        self._folders = Folders(spark, root)
        self._folders.create("released")
        self._waiting = iter(range(n_batches))
        self.stream = spark.readStream.schema(log_df.schema).parquet(
            f"{root}/released", recursiveFileLookup=True
        )

    @classmethod
    def evenly(cls, log_df: DataFrame, n_batches: int = 2) -> Replay:
        """Split the log into batches covering equal time intervals."""
        received_micros = unix_micros("received_at")
        min_micros, max_micros = log_df.agg(
            F.min(received_micros), F.max(received_micros)
        ).first()
        if min_micros is None:
            return cls(log_df, lit(0), n_batches)
        interval_micros = (max_micros - min_micros) // n_batches + 1
        return cls(
            log_df,
            expr(f"(unix_micros(received_at) - {min_micros}) div {interval_micros}"),
            n_batches,
        )

    @classmethod
    def cut_at(cls, log_df: DataFrame, cutoffs: Sequence[datetime]) -> Replay:
        """Split the log so that a new batch starts at each cutoff timestamp."""
        cutoff_flags = (
            (col("received_at") >= lit(cutoff)).cast("int") for cutoff in cutoffs
        )
        return cls(log_df, sum(cutoff_flags, lit(0)), len(cutoffs) + 1)

    def __iter__(self) -> Iterator[int]:
        return self

    def __next__(self) -> int:
        batch_index = next(self._waiting)
        if self._folders.exists(f"waiting/delivery={batch_index}"):
            self._folders.rename(
                f"waiting/delivery={batch_index}", f"released/{batch_index}"
            )
        return batch_index
