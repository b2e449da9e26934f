"""Helpers for creating Spark sessions, shipping code to executors and running concurrent jobs."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from shelfcast.sources.workspace import new_folder

# Performance tuning only; no job needs these for correctness. They make wide plans cheaper to
# build and compile, and let AQE optimize skewed joins even when that adds a shuffle.
SPARK_TUNING_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

_MAX_CONCURRENT_ACTIONS = 8

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def session_builder() -> SparkSession.Builder:
    """Return a tuned session builder with the Spark UI disabled.

    Master, memory and directory settings are left to the deployment.
    """
    builder = SparkSession.builder.appName("shelfcast").config(map=SPARK_TUNING_CONF)
    return builder.config("spark.ui.enabled", "false")


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so Python tasks can import it without installation."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        # A package imported from a zip file has already been distributed via --py-files.
        if package_dir.is_dir():
            archive_path = new_folder(spark, "code") / f"{package_dir.name}-tasks.zip"
            archive_path.write_bytes(_zip_package(package_dir))
            archive_path.parent.remove_at_exit()
            sc.addPyFile(str(archive_path))
        _shipped_app_ids.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_path in package_dir.rglob("*.py"):
            archive.write(source_path, source_path.relative_to(package_dir.parent))
    return buffer.getvalue()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run ``actions`` concurrently and return their results in input order.

    This lets small jobs use the cores that large jobs leave idle. Each action inherits the
    caller's job group and tags, so cancelling the caller cancels it too.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
