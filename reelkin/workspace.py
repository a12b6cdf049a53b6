"""Utilities for managing work directories and materializing intermediate results on shared cluster storage."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, zeroifnull

from reelkin.sources.folders import Folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_NUMBERS = 2_000_000

_scratch_context: ContextVar[tuple[SparkSession, str] | None] = ContextVar(
    "scratch", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_cleanup_sessions: list[SparkSession] = []
_cleanup_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Local sessions default to a temp directory deleted at exit."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder on shared storage"
            )
        root = tempfile.mkdtemp(prefix="reelkin-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_root(spark)}/reelkin/{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to shared storage with the given Parquet ``options`` and read it back.

    The result survives executor loss, has no lineage, and has size statistics that Spark uses to decide
    whether to broadcast it.
    """
    spark, scratch_dir = _scratch_context.get() or (frame.sparkSession, None)
    # Intermediate results are often joined on hot keys. Optimize skewed joins even at the cost of an extra shuffle.
    set_default_conf(
        frame.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"
    )
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else create_work_path(spark, "step")
    )
    with freeing_shuffles(frame.sparkSession):
        frame.write.options(**options).parquet(path)
    materialized = spark.read.schema(frame.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes, instead of waiting for garbage collection.

    Otherwise shuffle files from every step of a job accumulate on disk. Cleanup is enabled only during these writes,
    since a DataFrame that is collected twice reuses its shuffle files. An explicit session setting takes precedence.
    """
    with _cleanup_lock:
        if (
            owns_setting := spark in _cleanup_sessions
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        ):
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _cleanup_sessions.append(spark)
    try:
        yield
    finally:
        if owns_setting:
            with _cleanup_lock:
                _cleanup_sessions.remove(spark)
                if spark not in _cleanup_sessions:
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def set_default_conf(spark: SparkSession, setting: str, value: str) -> None:
    """Set a config value that an operator relies on, unless it is already set on the session."""
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, value)


def release(*frames: DataFrame) -> None:
    """Delete the directories that :func:`materialize` wrote for these DataFrames. Other DataFrames are ignored."""
    for frame in frames:
        if path := _materialized_paths.pop(frame, None):
            _remove_path(frame.sparkSession, path)


def _remove_path(spark: SparkSession, path: str) -> None:
    parent, name = path.rsplit("/", 1)
    Folders(spark, parent).remove(name)


def materialize_with_metrics(
    frame: DataFrame, where: Column | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the named aggregate ``metrics`` in the same pass.

    If ``where`` is given, only matching rows are written, but the metrics still cover all input rows.
    """
    observation = Observation()
    observed = frame.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return (
        materialize(observed if where is None else observed.filter(where)),
        observation.get,
    )


class IterationCheckpoint:
    """Checkpoints the result of an iterative computation, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._kept: list[DataFrame] = []

    def advance(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Run :func:`materialize_with_metrics`, then release the previous checkpoint, which ``frame`` may read."""
        materialized, metric_values = materialize_with_metrics(frame, **metrics)
        release(*self._kept)
        self._kept = [materialized]
        return materialized, metric_values


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Scope materialized DataFrames to this block: they are read back with ``spark`` and deleted on exit.

    Each block gets a new directory and deletes only that one. This keeps long-running jobs from filling storage.
    """
    scratch_dir = create_work_path(spark, "scratch")
    token = _scratch_context.set((spark, scratch_dir))
    try:
        yield
    finally:
        _scratch_context.reset(token)
        _remove_path(spark, scratch_dir)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete any intermediate results it materialized."""
    outer_context = copy_context()
    with scratch_space(spark):
        return outer_context.run(materialize, build())


def fits_broadcast(n_rows: int, width: int = 2) -> bool:
    """Return whether ``n_rows`` rows of ``width`` numeric values each are small enough to broadcast."""
    return n_rows * width <= BROADCAST_NUMBERS


def broadcast_if_small(frame: DataFrame, n_rows: int, width: int = 2) -> DataFrame:
    """Add a broadcast hint if the size passes :func:`fits_broadcast`; otherwise fall back to a shuffle join."""
    return broadcast(frame) if fits_broadcast(n_rows, width) else frame


def materialize_lookup_table(
    frame: DataFrame, width: Column | int | None = None
) -> DataFrame:
    """Materialize the lookup side of a join whose other side may have hot keys.

    ``width`` is the row size in numeric values and defaults to the number of columns.
    A small table is broadcast. Otherwise both join inputs come directly from a shuffle, which
    Spark requires for skew join optimization: an aggregate or a window in between prevents it.
    """
    width = lit(len(frame.columns) if width is None else width)
    materialized, metric_values = materialize_with_metrics(
        frame, n_numbers=zeroifnull(F.sum(width))
    )
    lookup_table = broadcast_if_small(materialized, metric_values["n_numbers"], 1)
    _materialized_paths[lookup_table] = _materialized_paths.pop(materialized)
    return lookup_table


def compute_num_partitions(spark: SparkSession, taskfuls: float) -> int:
    """Return a partition count by rounding the estimated task count, ``taskfuls``, up to a multiple of the core count.

    Use this when the workload is known and Spark would misjudge it from the input size in bytes.
    """
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(taskfuls / n_cores), 1)


def repartition_for_fanout(frame: DataFrame, *key: str) -> DataFrame:
    """Repartition before a row fan-out. The explicit count stops AQE from coalescing the small partitions."""
    spark = frame.sparkSession
    n_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return frame.repartition(int(n_partitions), *key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
