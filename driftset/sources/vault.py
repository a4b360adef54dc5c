"""Storage backends for original image files: a table, a mounted folder or a web store.

To avoid shuffling file content, Spark partitions only the small object rows. Each task then reads
the content it needs.
"""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache
from http.client import HTTPException
from itertools import accumulate
from typing import Any
from urllib.error import HTTPError, URLError
from urllib.parse import quote, unquote
from urllib.request import urlopen

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from driftset.batches import BatchStep, Columns, Step, apply_steps
from driftset.functions.paths import is_safe_relative_path
from driftset.operators.joins import join_salted
from driftset.runtime import task_count
from driftset.sources.files import (
    read_files_step,
    repartition_for_file_io,
    file_task_count,
    limit_batch_bytes,
)
from driftset.sources.folders import Folder

# HTTP status codes for a missing file, and for transient errors that should be retried.
_NOT_FOUND_STATUSES = (404, 410)
_RETRYABLE_STATUSES = (408, 425, 429, 500, 502, 503, 504)
# Chunk limits for reading a vault table. Rows are capped too, because the encoded size
# underestimates the decoded size of duplicate files.
_PIECE_BYTES, _PIECE_ROWS = 1 << 20, 1024


class Vault(ABC):
    """A file store keyed by ``img_file_name``. Multiple objects may reference the same file."""

    def attach(self, objects: DataFrame, *steps: Step) -> DataFrame:
        """Add each object's original file as ``content``, or null if it is unavailable.

        Also adds a ``failure`` column with the error for files that may exist but were not fetched.

        Args:
            steps: Steps that process the content in the same task that reads it.
        """
        prepared_df, read_step = self._prepare(
            objects.withColumn("failure", expr("string(null)"))
        )
        return apply_steps(prepared_df, read_step, *steps)

    def copied_to(self, folder: Folder) -> Vault:
        """Return the vault for a job that copies each file to its ``source`` path in ``folder``."""
        return self

    @abstractmethod
    def _prepare(self, objects: DataFrame) -> tuple[DataFrame, BatchStep]:
        """Return the objects partitioned for reading, and the step that reads their content."""


def _with_safe_name(objects: DataFrame, name_col: str) -> DataFrame:
    """Add ``_name``, set to null if the path escapes the store, since file names are untrusted."""
    return objects.withColumn(
        "_name", when(is_safe_relative_path(name_col), col(name_col))
    )


def file_positions(files: DataFrame) -> DataFrame:
    """Return each file's ``part`` and ``row`` in a Parquet scan of ``path`` and ``content``."""
    return files.selectExpr(
        "path as img_file_name",
        "_metadata.file_path as part",
        "_metadata.row_index as row",
    )


@dataclass(frozen=True)
class TableVault(Vault):
    """Files stored as rows of a Parquet table, located through :func:`file_positions`.

    A plain join would shuffle the content of the whole vault, even to fetch a few files, so only
    names are joined. The objects are then range-partitioned evenly by position, which also spreads
    out objects that share a file, and each task reads only the row groups in its range.
    """

    positions: DataFrame

    def _prepare(self, objects: DataFrame) -> tuple[DataFrame, BatchStep]:
        df = (
            join_salted(objects, self.positions, ["img_file_name"])
            .repartitionByRange(file_task_count(objects), "part", "row", "objid")
            .sortWithinPartitions("part", "row")
        )
        return df, BatchStep(
            limit_batch_bytes(_RowReader()), "content binary", drop=["part", "row"]
        )


class _RowReader:
    """Reads ``content`` by ascending position, buffering a few MB regardless of row group size."""

    def __init__(self) -> None:
        self._part: str | None = None
        self._pieces: Iterator[pa.Array] = iter(())
        self._group_end = 0
        self._rows = range(0)
        self._content = pa.array([], pa.binary())

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        positions = zip(
            batch["part"].to_numpy(zero_copy_only=False), batch["row"].to_pylist()
        )
        return {
            "content": [
                part and self._read(part, row_index) for part, row_index in positions
            ]
        }

    def _read(self, part: str, row_index: int) -> bytes | None:
        if part != self._part or not self._rows.start <= row_index < self._group_end:
            self._open_group(part, row_index)
        while row_index >= self._rows.stop:
            self._content = next(self._pieces)
            self._rows = range(self._rows.stop, self._rows.stop + len(self._content))
        return self._content[row_index - self._rows.start].as_py()

    def _open_group(self, part: str, row_index: int) -> None:
        folder, name = unquote(part).rsplit("/", 1)
        file = Folder(folder).open(name)
        reader = pq.ParquetFile(file, buffer_size=_PIECE_BYTES, pre_buffer=False)
        row_groups = [
            reader.metadata.row_group(i) for i in range(reader.num_row_groups)
        ]
        offsets = list(accumulate((group.num_rows for group in row_groups), initial=0))
        index = bisect_right(offsets, row_index) - 1
        batch_size = (
            _PIECE_BYTES
            * row_groups[index].num_rows
            // max(row_groups[index].total_byte_size, 1)
        )
        batch_size = min(batch_size + 1, _PIECE_ROWS)
        batches = reader.iter_batches(
            batch_size, [index], ["content"], use_threads=False
        )
        self._part, self._pieces = part, (batch["content"] for batch in batches)
        self._rows, self._group_end = (
            range(offsets[index], offsets[index]),
            offsets[index + 1],
        )


@dataclass(frozen=True)
class FolderVault(Vault):
    """Files stored under a folder. ``name`` is the column that holds their relative paths."""

    folder: Folder
    name: str = "img_file_name"

    def _prepare(self, objects: DataFrame) -> tuple[DataFrame, BatchStep]:
        df = _with_safe_name(repartition_for_file_io(objects, "objid"), self.name)
        return df, replace(read_files_step(self.folder, "_name"), drop=["_name"])


@dataclass(frozen=True)
class WebVault(Vault):
    """Files served under a base URL.

    Attributes:
        connections: Maximum number of concurrent requests across the cluster.
        attempts: Maximum attempts per request before it is deferred to the next run.
        pause: Initial backoff in seconds; doubles with each retry.
        timeout: Seconds to wait for a response.
        opener: A callable compatible with ``urllib.request.urlopen``. Override to add credentials.
        copies: The folder that downloaded files are written to. A retried task reuses the files
            stored by its earlier attempt and requests only the rest.
    """

    base_url: str
    connections: int = 64
    attempts: int = 4
    pause: float = 0.5
    timeout: float = 60.0
    opener: Callable[..., Any] = urlopen
    copies: Folder | None = None

    def copied_to(self, folder: Folder) -> Vault:
        return replace(self, copies=folder)

    def _prepare(self, objects: DataFrame) -> tuple[DataFrame, BatchStep]:
        def download(batch: pa.RecordBatch) -> Columns:
            cached_get, results = cache(self.get), []
            for row in batch.to_pylist():
                if row["_name"] is None:
                    results.append((None, None))
                elif self.copies and (
                    stored_content := self.copies.read(row["source"])
                ):
                    results.append((stored_content, None))
                else:
                    results.append(cached_get(row["_name"]))
            return dict(zip(("content", "failure"), zip(*results)))

        num_partitions = min(self.connections, task_count(objects.sparkSession))
        # Sorting by name groups objects that share a file, which reduces duplicate requests.
        df = _with_safe_name(
            objects.repartition(num_partitions, "objid"), "img_file_name"
        )
        # Emit small batches so files are written promptly and a task failure loses little work.
        download_in_batches = limit_batch_bytes(download, batch_bytes=1)
        step = BatchStep(
            download_in_batches, "content binary, failure string", drop=["_name"]
        )
        return df.sortWithinPartitions("_name"), step

    def get(self, name: str) -> tuple[bytes | None, str | None]:
        """Download one file and return ``(content, failure)``; both are ``None`` if not found."""
        url = f"{self.base_url.rstrip('/')}/{quote(name)}"
        failure = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause * 2 ** (attempt - 1))
            try:
                with self.opener(url, timeout=self.timeout) as response:
                    return response.read(), None
            except (OSError, HTTPException) as error:
                if _is_not_found_error(error):
                    return None, None
                failure = f"{type(error).__name__}: {error}"
                if (
                    isinstance(error, HTTPError)
                    and error.code not in _RETRYABLE_STATUSES
                ):
                    break
        return None, failure


def _is_not_found_error(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code in _NOT_FOUND_STATUSES
    not_found_errors = (FileNotFoundError, NotADirectoryError, IsADirectoryError)
    return isinstance(error, URLError) and isinstance(error.reason, not_found_errors)


def resolve_vault(folder: Folder, base_url: str) -> Vault:
    """Return a folder vault if ``folder`` is mounted, otherwise fall back to the web store."""
    return FolderVault(folder) if folder.exists() else WebVault(base_url)
