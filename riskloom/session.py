"""Spark session utilities for checkpointing, staging, size estimation and concurrent actions."""

from __future__ import annotations

import logging
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources.files import HadoopFileStore

log = logging.getLogger("riskloom")

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 16
ROW_GROUP_BYTES = 128 * 1024 * 1024

_checkpoint_setup_lock = threading.Lock()
_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def build_session(
    app_name: str = "riskloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master, memory and parallelism through ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Data is partitioned by day, and listing a few hundred directories on the driver is faster than launching a job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="riskloom-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` like :func:`checkpoint`, but as Parquet for column pruning and accurate join size estimates."""
    staging_dir = new_scratch_path(frame.sparkSession, "staged")
    _staged_in_scope.get([]).append(staging_dir)
    frame.write.parquet(staging_dir)
    return frame.sparkSession.read.schema(frame.schema).parquet(staging_dir)


@contextmanager
def freeing_staged_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that :func:`stage` created inside this context."""
    staging_dirs: list[str] = []
    token = _staged_in_scope.set(staging_dirs)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for staging_dir in staging_dirs:
            HadoopFileStore(spark, staging_dir).remove_root()


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a table scan is based on file sizes."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether ``frame`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(frame) <= threshold


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return a lower bound on the total storage memory of the executors."""
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    memory_sizes = sorted(info.totalOnHeapStorageMemory() for info in executor_infos)
    # On a cluster the list includes the driver, which caches nothing and may be the largest entry.
    return sum(memory_sizes[:-1] or memory_sizes)


def repartition_for_parallelism(frame: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition before expensive per-row work if ``frame`` has too few files and row groups to use most cores."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    has_few_splits = (
        estimate_size_bytes(frame) < ROW_GROUP_BYTES * cores / 2
        and len(frame.inputFiles()) < cores / 2
    )
    return frame.repartition(cores, *partition_columns) if has_few_splits else frame


def collect_bounded(
    frame: DataFrame, limit: int, description: str
) -> list[dict[str, Any]]:
    """Collect ``frame`` to the driver. If it exceeds ``limit`` rows, raise ``ValueError`` without collecting the rest."""
    rows = frame.limit(limit + 1).toArrow().to_pylist()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small driver-side data such as model parameters or metadata."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions in a thread pool to keep executors busy between stages."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def logged_job(name: str) -> Iterator[None]:
    """Log a job's start and duration, or the traceback if it fails."""
    start_time = time.monotonic()
    log.info("%s started", name)
    try:
        yield
    except Exception:
        log.exception("%s failed", name)
        raise
    log.info("%s finished in %.1f s", name, time.monotonic() - start_time)
