"""Spark session utilities: configuration, shared scratch space and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# For single-session applications. Builds and recursive passes run many similar queries, so compile
# their generated code once, with a single class loader, and keep plan descriptions short.
SESSION_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": 2000,
    "spark.sql.artifact.isolation.enabled": False,
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": False,
}

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


@cache
def _create_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="labelgraph-")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _create_temp_folder()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    parent = _temporary_folder.get() or f"{shared_folder(spark)}/labelgraph/{app_id}"
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect the block's scratch tables to a new temporary directory that is deleted on exit.

    Results that must outlive the block have to be written to paths chosen before entering it.
    """
    scratch_dir = scratch_folder(spark, "temporary")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    token = _temporary_folder.set(scratch_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        file_system.delete(hadoop_path, True)


def materialize(
    df: DataFrame,
    purpose: str,
    partition_by: str | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write `df` to shared scratch space as Parquet and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. `codec` overrides the session's Parquet compression.
    """
    scratch_dir = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(scratch_dir, partitionBy=partition_by, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def materialize_measured(
    df: DataFrame,
    purpose: str,
    measure: Column,
    partition_by: str | None = None,
    codec: str | None = None,
) -> tuple[DataFrame, Any]:
    """Materialize `df` and also return the aggregate `measure`, observed during the write."""
    observation = Observation()
    observed = df.observe(observation, measure.alias("measure"))
    return (
        materialize(observed, purpose, partition_by, codec),
        observation.get["measure"],
    )


def side_by_side(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        tasks = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, task) for task in tasks]
        return [future.result() for future in futures]
