"""Spark session utilities for shared scratch space, caching and concurrent writes."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderhouse.folders import Folder

_CLEAN_CHECKPOINTS_CONF = "spark.cleaner.referenceTracking.cleanCheckpoints"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder that every executor can reach, under ``spark.checkpoint.dir``.

    Like Spark's own checkpoints, scratch folders outlive the application unless it has Spark's
    ``cleanCheckpoints`` setting on. A session on a single machine may leave the folder unset; it
    then gets a temporary one that goes away with the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return f"{_scratch_root(spark.sparkContext, checkpoint_dir)}/{label}-{uuid.uuid4().hex[:12]}"


@cache
def _scratch_root(context: SparkContext, shared: str | None) -> str:
    if shared:
        cleanup_enabled = (
            context.getConf().get(_CLEAN_CHECKPOINTS_CONF, "false").lower() == "true"
        )
        return Folder(context, shared).new_subfolder(
            "orderhouse", remove_at_exit=cleanup_enabled
        )
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = Folder(context, f"file:{tempfile.gettempdir()}")
    return temp_dir.new_subfolder("orderhouse", remove_at_exit=True)


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``rows`` to shared scratch space, with the given Parquet options, and read them back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``. For a plain scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Call :func:`materialize` if ``rows`` exceeds the broadcast threshold; otherwise keep it lazy.

    The planner estimates a filter or aggregate at about its input size until it is materialized.
    """
    return rows if is_broadcastable(rows) else materialize(rows, label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files as soon as each write finishes.

    Otherwise they remain until garbage collection, so successive large shuffles accumulate on disk.
    """
    return session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so none keeps writing in the background.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or None) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
