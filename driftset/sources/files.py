"""List, read and write individual files on the executors.

Spark's ``binaryFile`` source is unsuitable here: it holds the full listing in one process, skips
empty files and names that start with ``_`` or ``.``, and cannot take its input paths from a
DataFrame. Every step in this module is idempotent, so task retries are safe.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

from driftset.batches import BatchStep, Columns, Step, apply_steps, map_batches
from driftset.runtime import materialise, task_count
from driftset.sources.folders import Folder

# Bytes of file content that a task buffers before emitting a batch.
_BATCH_BYTES = 32 << 20
# Concurrent requests per task to a remote store, where latency dominates transfer time.
_MAX_CONCURRENT_FILES = 32
# Below this many files, the overhead of another task outweighs the benefit.
_FILES_PER_TASK = 10_000
_CHECKSUM_SCHEMA = "length bigint, sha256 string"


def file_task_count(df: DataFrame) -> int:
    """Return the task count for one file per row: one task per core, or more for large inputs."""
    spark = df.sparkSession
    min_tasks = spark.sparkContext.defaultParallelism
    max_tasks = task_count(spark)
    return (
        max_tasks
        if max_tasks == min_tasks
        else min(max_tasks, max(min_tasks, df.count() // _FILES_PER_TASK))
    )


def repartition_for_file_io(df: DataFrame, key: str) -> DataFrame:
    """Repartition small per-file rows, which Spark would otherwise pack into too few partitions."""
    return df.repartition(file_task_count(df), key)


def limit_batch_bytes(
    read_fn: Callable[[pa.RecordBatch], Columns], batch_bytes: int = _BATCH_BYTES
) -> Callable[[pa.RecordBatch], Columns]:
    """Wrap a ``content`` reader so that it stops mid-batch once it has read ``batch_bytes``."""

    def read_limited(batch: pa.RecordBatch) -> Columns:
        columns, n_bytes = defaultdict(list), 0
        for start in range(0, len(batch), _MAX_CONCURRENT_FILES):
            chunk = read_fn(batch.slice(start, _MAX_CONCURRENT_FILES))
            for name, values in chunk.items():
                columns[name] += values
            n_bytes += sum(map(len, filter(None, chunk["content"])))
            if n_bytes >= batch_bytes:
                break
        return columns

    return read_limited


def _map_batch_rows(
    folder: Folder, func: Callable[..., Any], *columns: pa.Array
) -> list[Any]:
    rows = zip(*(column.to_numpy(zero_copy_only=False) for column in columns))
    return _map_rows(folder, func, rows)


def _map_rows(
    folder: Folder, func: Callable[..., Any], rows: Iterable[tuple]
) -> list[Any]:
    """Apply ``func`` to each row, returning ``None`` for rows that contain a null."""

    def apply(row: tuple[Any, ...]) -> Any:
        return None if None in row else func(*row)

    if folder.is_mounted:
        return [apply(row) for row in rows]
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        return list(pool.map(apply, rows))


def with_lengths(
    df: DataFrame, folder: Folder, path_col: str = "relative_path"
) -> DataFrame:
    """Add a ``length`` column with each file's size, or null if the file is missing."""

    def get_lengths(batch: pa.RecordBatch) -> Columns:
        return {"length": _map_batch_rows(folder, folder.length, batch[path_col])}

    return apply_steps(df, BatchStep(get_lengths, "length bigint"))


def read_files_step(folder: Folder, path_col: str) -> BatchStep:
    """Build the :func:`read_files` step, to run directly before steps that consume the content."""

    def read_batch(batch: pa.RecordBatch) -> Columns:
        return {"content": _map_batch_rows(folder, folder.read, batch[path_col])}

    return BatchStep(limit_batch_bytes(read_batch), "content binary")


def read_files(
    df: DataFrame, folder: Folder, path_col: str = "relative_path"
) -> DataFrame:
    """Add a ``content`` column with each file's bytes, or null if the file is missing."""
    return apply_steps(df, read_files_step(folder, path_col))


def _hash_batch(batch: pa.RecordBatch) -> Columns:
    contents = batch["content"].to_numpy(zero_copy_only=False)
    return {
        "sha256": [
            None if c is None else hashlib.sha256(c).hexdigest() for c in contents
        ]
    }


HASH_STEP = BatchStep(_hash_batch, "sha256 string")


def write_task_files(folder: Folder, files: Iterable[tuple[str, bytes]]) -> None:
    """Write ``(path, content)`` pairs from within a task."""
    _map_rows(folder, folder.write, files)


@dataclass(frozen=True)
class _FileWriteStep:
    """Write all of a task's files through a single staging directory.

    Images arrive in batches of a few dozen, so creating and deleting a staging directory per batch
    would cause lock contention on their class directory.
    """

    folder: Folder
    path: str
    content: str
    in_place: bool

    def schema_after(self, input_schema: StructType) -> StructType:
        return self._through(None).schema_after(input_schema)

    def run(
        self, batches: Iterable[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        with ExitStack() as exit_stack:
            staging = None
            for batch in batches:
                if staging is None:
                    paths = (
                        batch[self.path]
                        .filter(batch[self.content].is_valid())
                        .drop_null()
                    )
                    if len(paths):
                        staging = exit_stack.enter_context(
                            self.folder.staging_near(paths[0].as_py())
                        )
                yield from self._through(staging).run([batch], schema)

    def _through(self, staging: Folder | None) -> BatchStep:
        def write_file(relative_path: str, data: bytes) -> int:
            if not (self.in_place and self.folder.overwrite(relative_path, data)):
                self.folder.write(relative_path, data, staging)
            return len(data)

        def write_batch(batch: pa.RecordBatch) -> Columns:
            columns = batch[self.path], batch[self.content]
            return {"length": _map_batch_rows(self.folder, write_file, *columns)}

        return BatchStep(write_batch, "length bigint", drop=[self.content])


def write_files_step(
    folder: Folder, path_col: str, content_col: str, in_place: bool = False
) -> Step:
    """Build the :func:`write_files` step, to run directly after the step that produces the content.

    Args:
        in_place: Overwrite existing small files in place; see :meth:`Folder.overwrite`.
    """
    return _FileWriteStep(folder, path_col, content_col, in_place)


def write_files(
    df: DataFrame,
    folder: Folder,
    path_col: str = "relative_path",
    content_col: str = "content",
) -> DataFrame:
    """Write each row's content to its path and replace the content column with ``length``.

    Rows with a null path or content write no file. This is a lazy transformation: the files are
    written only when the result is evaluated.
    """
    return apply_steps(df, write_files_step(folder, path_col, content_col))


def compute_checksum(
    chunks: Iterable[bytes], also: Callable[[bytes], Any] = len
) -> tuple[int, str]:
    """Return the total length and SHA-256 digest of ``chunks``, calling ``also`` on each chunk."""
    length, digest = 0, hashlib.sha256()
    for chunk in chunks:
        length += len(chunk)
        digest.update(chunk)
        also(chunk)
    return length, digest.hexdigest()


def with_checksums(df: DataFrame, folder: Folder) -> DataFrame:
    """Add ``length`` and ``sha256`` for each ``relative_path``, streaming files of any size."""

    def checksum_batch(batch: pa.RecordBatch) -> Columns:
        checksums = _map_batch_rows(
            folder,
            lambda path: compute_checksum(folder.pieces(path)),
            batch["relative_path"],
        )
        return dict(zip(("length", "sha256"), zip(*checksums)))

    return apply_steps(df, BatchStep(checksum_batch, _CHECKSUM_SCHEMA))


def copy_files(
    df: DataFrame, source: Folder, target: Folder, link_subdir: str | None = None
) -> DataFrame:
    """Lazily copy each ``source_path`` to its ``relative_path``, adding ``length`` and ``sha256``.

    Content is streamed between stores in chunks, so files can be of any size.

    Args:
        link_subdir: Subdirectory of ``source`` whose files are hard-linked where supported.
    """

    def copy_file(
        staging: Folder, source_path: str, relative_path: str
    ) -> tuple[int, str]:
        can_link = link_subdir and source_path.startswith(f"{link_subdir}/")
        if can_link and target.link(relative_path, source, source_path):
            return compute_checksum(target.pieces(relative_path))
        with target.creating(relative_path, staging) as file:
            return compute_checksum(source.pieces(source_path), also=file.write)

    def copy_batch(batch: pa.RecordBatch) -> Columns:
        paths = batch["source_path"], batch["relative_path"]
        with target.staging_near(batch["relative_path"][0].as_py()) as staging:
            checksums = _map_batch_rows(target, partial(copy_file, staging), *paths)
        return dict(zip(("length", "sha256"), zip(*checksums)))

    return apply_steps(
        df, BatchStep(copy_batch, _CHECKSUM_SCHEMA, drop=["source_path"])
    )


def list_paths(
    spark: SparkSession,
    folder: Folder,
    pattern: str = "*",
    *,
    subdir: str = "",
    skip: Callable[[str], bool] | None = None,
    entries_per_task: int = 20_000,
) -> DataFrame:
    """Recursively list the ``relative_path`` of every file whose name matches ``pattern``.

    Each task traverses its directories breadth-first until it has seen ``entries_per_task``
    entries, then defers the remaining subdirectories to the next pass. A small tree is listed in
    one pass, while a large one fans out across the cluster.

    Args:
        subdir: List only this subdirectory. A missing directory is treated as empty.
        skip: Predicate on a relative path. Matching files are excluded and matching directories
            are not traversed.
    """

    def walk(roots: list[str]) -> Iterator[tuple[str, bool]]:
        queue, n_listed, n_seen = deque(roots), 0, 0
        while queue and (n_listed < len(roots) or n_seen < entries_per_task):
            parent = queue.popleft()
            n_listed += 1
            for name, is_folder in (folder / parent if parent else folder).entries():
                n_seen += 1
                path = posixpath.join(parent, name)
                if skip and skip(path):
                    continue
                if is_folder and n_seen < entries_per_task:
                    queue.append(path)
                elif is_folder or fnmatchcase(name, pattern):
                    yield path, is_folder
        yield from ((path, True) for path in queue)

    def walk_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        entries = walk(batch["relative_path"].to_pylist())
        while chunk := list(islice(entries, 10_000)):
            yield dict(zip(("relative_path", "is_folder"), zip(*chunk)))

    pending_df = spark.createDataFrame(pa.table({"relative_path": [subdir]}))
    listings = []
    while True:
        observation = Observation()
        entries_df = map_batches(
            pending_df, walk_batch, "relative_path string, is_folder boolean"
        )
        listings.append(
            materialise(
                entries_df.observe(observation, count_if("is_folder").alias("n"))
            )
        )
        if not observation.get["n"]:
            return (
                reduce(DataFrame.union, listings)
                .filter("not is_folder")
                .drop("is_folder")
            )
        pending_df = repartition_for_file_io(
            listings[-1].filter("is_folder"), "relative_path"
        )


def list_files(spark: SparkSession, folder: Folder, pattern: str = "*") -> DataFrame:
    """Return the :func:`list_paths` result with each file's ``length``, including empty files."""
    return with_lengths(
        repartition_for_file_io(list_paths(spark, folder, pattern), "relative_path"),
        folder,
    )
