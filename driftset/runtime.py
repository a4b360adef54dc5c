"""Cluster utilities: shared scratch space, parallelism and shipping Python code to executors."""

from __future__ import annotations

import io
import tempfile
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftset.sources.folders import Folder, RunFolder

_CONCURRENT_JOBS = 8

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_cleanup_scopes: list[ExitStack] = []
_setup_lock = threading.RLock()


def get_scratch_folder(spark: SparkSession) -> Folder:
    """Return the scratch folder set by ``spark.checkpoint.dir``, which survives executor loss.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if configured_dir is None and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="driftset-"))
    return Folder(sc.getCheckpointDir())


def run_folder(spark: SparkSession, purpose: str) -> RunFolder:
    """Create a new folder in the shared scratch space."""
    folder = RunFolder(get_scratch_folder(spark), purpose)
    return _cleanup_scopes[-1].enter_context(folder) if _cleanup_scopes else folder


@contextmanager
def tidying_up() -> Iterator[None]:
    """On exit, delete the scratch folders that this process created inside the block.

    DataFrames are lazy and may still read from those folders, so wrap the whole program in this.
    """
    with ExitStack() as scope:
        _cleanup_scopes.append(scope)
        scope.callback(_cleanup_scopes.pop)
        yield


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it as a reliable checkpoint in the shared scratch space."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame, scratch: Folder | None = None) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared scratch space and read it back.

    Unlike a :func:`checkpoint`, the table supports column pruning downstream and gives the planner
    the actual data size rather than an estimate.

    Args:
        scratch: An empty folder for the table, if the caller needs to manage its lifetime.
    """
    table = (scratch or run_folder(df.sparkSession, "step")) / "rows"
    df.write.parquet(table.uri)
    return df.sparkSession.read.schema(df.schema).parquet(table.pattern)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)


def task_count(spark: SparkSession) -> int:
    """Return the task count for work dominated by file I/O or pixel processing, not row size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions to use the cluster. Others are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per Spark application."""
    with _setup_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        # A package imported from an archive was already distributed with --py-files.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
                for module in package_dir.rglob("*.py"):
                    archive.write(module, module.relative_to(package_dir.parent))
            # Not registered for cleanup: executors that start later still fetch from this folder.
            folder = RunFolder(get_scratch_folder(spark), "code")
            folder.write("driftset.zip", buffer.getvalue())
            spark.sparkContext.addPyFile(f"{folder.uri}/driftset.zip")
        _shipped_contexts.add(spark.sparkContext)
