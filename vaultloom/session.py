"""Spark session configuration and concurrent execution of independent jobs."""

from __future__ import annotations

import sys
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_PACKAGE_DIR = Path(__file__).parent
_PACKAGE_UPLOAD_LOCK = threading.Lock()


def build_session(
    cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session from the ``spark-submit`` configuration, or in local mode if ``cores`` is given."""
    options = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Writes are committed through table metadata, so _SUCCESS markers are never read.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    if cores is not None:
        options |= _get_local_mode_options(cores)
    options |= overrides or {}
    return configure(
        SparkSession.builder.appName("vaultloom").config(map=options).getOrCreate()
    )


def _get_local_mode_options(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "4000",
        # Without its native library, Hadoop spawns a process to set the permissions of each local file.
        "spark.driver.extraJavaOptions": (
            "-Djdk.lang.Process.launchMechanism=VFORK"
            if sys.platform == "linux"
            else ""
        ),
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime config defaults that the jobs rely on, preserving any values set by the user."""
    defaults = {
        # Split skewed join partitions even if that adds a shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Run partition discovery in a single wave of tasks instead of one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        # Keep file splits identical across scans, even if executors are added or removed in between.
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        # Keep Arrow batches small, since the Python workers and the executor each buffer several at a time.
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def prepare_python_workers(spark: SparkSession) -> SparkSession:
    """Configure the session and ship this package to the executors so it does not need to be installed there."""
    sc = configure(spark).sparkContext
    archive_name = f"{_PACKAGE_DIR.name}.zip"
    with _PACKAGE_UPLOAD_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(f"/{archive_name}") for path in sc.listFiles
        ):
            archive_path = Path(SparkFiles.getRootDirectory(), "outgoing", archive_name)
            archive_path.parent.mkdir(exist_ok=True)
            with zipfile.ZipFile(
                archive_path, "w", strict_timestamps=False
            ) as zip_file:
                for source in _PACKAGE_DIR.rglob("*.py"):
                    zip_file.write(source, source.relative_to(_PACKAGE_DIR.parent))
            sc.addPyFile(str(archive_path))
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent jobs concurrently so that small jobs can use the cores that large ones leave idle.

    Returns the results keyed by job name. Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
