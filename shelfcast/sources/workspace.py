"""Shared storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import Location

logger = logging.getLogger(__name__)

# Without this, a cached DataFrame keeps all shuffle partitions, even empty ones, on every pass.
_COALESCE_CACHED_PARTITIONS = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_CACHED_BYTES_PER_TASK = 512 << 20

_settings_lock = RLock()


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return Location(spark, sc.getCheckpointDir())


def new_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique path under the shared directory."""
    return shared_folder(spark) / f"{label}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None, job: str) -> Location:
    """Return a job's output path: ``output_dir`` if set, else a new path in shared storage."""
    path = Location(spark, output_dir) if output_dir else new_folder(spark, job)
    logger.info("%s writes to %s", job, path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table that is deleted when the application exits.

    This truncates the lineage: downstream plans start from a scan with accurate size statistics.
    """
    path = new_folder(rows.sparkSession, label)
    rows.write.parquet(str(path))
    path.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    with _settings_lock:
        previous = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous)


@contextmanager
def cached(rows: DataFrame, n_bytes: int = 0) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context; lost blocks are recomputed.

    Spark coalesces partitions based on their size in the last shuffle. If the data expands after
    that shuffle, pass its total size as ``n_bytes`` so that the shuffle gets enough partitions for
    the expanded rows. They are then cached in place, without another shuffle.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(n_bytes / _CACHED_BYTES_PER_TASK)
    num_partitions = max(num_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
    with (
        session_setting(
            spark, _COALESCE_CACHED_PARTITIONS, "false" if num_tasks > 1 else "true"
        ),
        session_setting(spark, _SHUFFLE_PARTITIONS, str(num_partitions)),
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def save_table(rows: DataFrame, target: Location) -> DataFrame:
    """Overwrite ``target`` with ``rows`` as Parquet and read the table back."""
    rows.write.parquet(target.for_overwrite(), mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(str(target))


def write_once(target: Location, write_fn: Callable[[Location], object]) -> None:
    """Call ``write_fn`` unless ``target`` exists, so that reruns skip completed stages.

    ``write_fn`` writes to a hidden staging directory that is renamed to ``target`` on success, so
    an interrupted run never leaves partial output at ``target``.
    """
    if target.exists():
        logger.info("keeping the finished %s", target)
        return
    staging_dir = target.parent / f"_unfinished-{uuid.uuid4().hex}"
    try:
        write_fn(staging_dir / target.name)
        (staging_dir / target.name).rename(target)
    finally:
        staging_dir.remove()


def table_once(target: Location, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the Parquet table at ``target``, building it with :func:`write_once` if missing."""
    write_once(target, lambda path: build().write.parquet(str(path)))
    return target.spark.read.parquet(str(target))
