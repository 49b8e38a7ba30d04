"""Cluster runtime utilities: shared scratch storage, reliable checkpoints and concurrent actions."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_session_lock = threading.Lock()
_contexts_with_library = WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/tallyhouse-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_and_clean_shuffle(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` and have Spark delete the shuffle files written to compute it.

    They would otherwise stay on the executors' disks until the next garbage collection.
    """
    conf = frame.sparkSession.conf
    with _session_lock:
        previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            # A DataFrame captures this setting when it is created.
            frame = frame.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
    return materialize(frame)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers, even if only the driver has it."""
    package_dir = Path(__file__).parent
    with _session_lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{scratch_folder(spark)}/{package_dir.name}.zip"
        Files(spark).create(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_library.add(spark.sparkContext)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Checkpoint several DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def repartition_to_cores(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a stored table across all cores by ``id_column`` if a third or more would idle.

    Use before expensive per-row work. Large tables have enough partitions and are left unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = df.rdd.getNumPartitions() <= cores * 2 / 3
    return df.repartition(cores, id_column) if is_underpartitioned else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
