"""Shared scratch storage and lineage truncation that tolerates executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from roadtally.sinks.folders import Folder
from roadtally.sinks.parquet import write_partitions, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STEPS_AT_ONCE = 8
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHIPPING = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session that runs on one machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadtally-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/roadtally-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique folder path in shared storage."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read it back, so that several steps can reuse the result.

    Uses Parquet rather than a cache or checkpoint, so that each step benefits from column pruning
    and Spark picks join strategies and task counts based on the actual data size.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_partitioned(rows: DataFrame, partition_by: str) -> DataFrame:
    """Like `materialize`, but partitioned by one column so that later steps can prune partitions."""
    path = new_scratch_path(rows.sparkSession, "step")
    write_partitions(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute global aggregates in the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *aliased_metrics)), observation.get


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so that long-running jobs do not accumulate them."""
    spark = rows.sparkSession
    with Folder(spark, get_shared_root(spark)).staging() as staging_dir:
        yield write_table(rows, f"{staging_dir.path}/rows")


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Enable a boolean session config for the actions in the block, then restore its previous value."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete a query's shuffle files when it ends, rather than at a later garbage collection.

    Peak local disk usage for a chain of materialized steps is then that of the largest step, not their sum.
    """
    return switched_on(spark, _SHUFFLE_CLEANUP)


def _iter_module_sources(
    package: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, even on executors where it is not installed."""
    folder = Folder(spark, get_shared_root(spark))
    archive_name = f"{__package__}.zip"
    with _SHIPPING:
        if any(
            file_path.endswith(f"/{archive_name}")
            for file_path in spark.sparkContext.listFiles
        ):
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for path, source in _iter_module_sources(
                resources.files(__package__), __package__
            ):
                archive.writestr(path, source)
        folder.publish_bytes(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small stages do not leave the cluster idle.

    Returns the results in input order. An exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(_STEPS_AT_ONCE) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
