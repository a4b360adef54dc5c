"""Versioned outputs, where each write adds a numbered version and never deletes the previous one.

A version is committed by its marker file, which is written last. A job can therefore read the
table it is about to replace, and a failure at any point leaves the last committed version as the
current one. Each output assumes a single writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, max_by, struct
from pyspark.sql.types import StructType

from driftset.operators.joins import union_by_name
from driftset.runtime import empty_dataframe
from driftset.sources.folders import Folder
from driftset.sources.formats import infer_format

COMPLETE_MARKER = "_COMPLETE"
SCHEMA_FILE = "_schema.json"

_VERSION_PATTERN = re.compile(r"v\d{6,}")


def write_table(
    df: DataFrame, folder: Folder, name: str, compression: str | None = None
) -> None:
    """Write ``df`` in the format inferred from ``name``, along with a schema sidecar file."""
    infer_format(name, compression).write(df, folder)
    folder.write(SCHEMA_FILE, df.schema.json().encode())


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    """Read a table written by :func:`write_table`, using its stored schema."""
    if (schema_json := folder.read(SCHEMA_FILE)) is None:
        raise FileNotFoundError(f"the schema of {name} is missing from {folder.uri}")
    return read_tables(
        spark, [folder], name, StructType.fromJson(json.loads(schema_json))
    )


def read_tables(
    spark: SparkSession, folders: Sequence[Folder], name: str, schema: StructType
) -> DataFrame:
    """Read zero or more tables with the same name and schema in a single scan."""
    return (
        infer_format(name).read(spark, folders, schema)
        if folders
        else empty_dataframe(spark, schema)
    )


class Versions:
    """The numbered subfolders ``v000001``, ``v000002``, ... of one output."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def complete(self) -> Iterator[Folder]:
        """Yield the committed versions, newest first."""
        for number in sorted(self._numbers(), reverse=True):
            if self._version(number).length(COMPLETE_MARKER) is not None:
                yield self._version(number)

    def exists(self) -> bool:
        return any(self.complete())

    def current(self) -> Folder:
        for version in self.complete():
            return version
        raise FileNotFoundError(f"{self.folder.uri} has not been written yet")

    @contextmanager
    def next_version(self) -> Iterator[Folder]:
        """Yield the path of a new version and commit it if the block exits without an error."""
        version = self._version(max(self._numbers(), default=0) + 1)
        yield version
        version.write(COMPLETE_MARKER, b"")

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name, _ in self.folder.entries()
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def _version(self, number: int) -> Folder:
        return self.folder / f"v{number:06d}"


class VersionedTable(Versions):
    """A table that each write replaces. The format is inferred from the folder's extension."""

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        super().__init__(folder)
        self.spark = spark

    def write(self, df: DataFrame, compression: str | None = None) -> None:
        with self.next_version() as version:
            write_table(df, version, self.folder.path, compression)

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        return self._read(self.current())

    def _read(self, version: Folder) -> DataFrame:
        return read_table(self.spark, version, self.folder.path)


def save(df: DataFrame, folder: Folder) -> DataFrame:
    """Write ``df`` as the next version of the table in ``folder`` and read it back."""
    table = VersionedTable(df.sparkSession, folder)
    table.write(df)
    return table.read()


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads merge the upserts into the last full version. Once there are ``max_upserts`` of them,
    they are compacted into a new full version. Keys must not be null.
    """

    _UPSERT = "_UPSERT"
    _REMOVED = "_removed"

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        keys: Sequence[str],
        max_upserts: int = 16,
    ) -> None:
        super().__init__(spark, folder)
        self.keys = list(keys)
        self.max_upserts = max_upserts

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert the rows of ``df`` and delete the keys in ``removed``.

        Keys must be unique across both inputs. The operation is idempotent.
        """
        if not self.exists():
            self.write(df)
            return
        if removed is not None:
            tombstones = removed.select(*self.keys, lit(True).alias(self._REMOVED))
            df = union_by_name([df, tombstones])
        with self.next_version() as version:
            write_table(df, version, self.folder.path)
            version.write(self._UPSERT, b"")
        if len(self._layers()) > self.max_upserts:
            self.write(self.read())

    def read(self) -> DataFrame:
        base_df, *upserts = map(self._read, self._layers())
        if not upserts:
            return base_df
        changed_keys = reduce(DataFrame.union, (df.select(self.keys) for df in upserts))
        latest_df = self._newest(upserts)
        if self._REMOVED in latest_df.columns:
            latest_df = latest_df.filter(isnull(self._REMOVED)).drop(self._REMOVED)
        return latest_df.unionByName(base_df.join(changed_keys, self.keys, "left_anti"))

    def _newest(self, upserts: list[DataFrame]) -> DataFrame:
        if len(upserts) == 1:
            return upserts[0]
        indexed_dfs = (
            df.withColumn("_layer", lit(index)) for index, df in enumerate(upserts)
        )
        latest_record = max_by(struct("*"), "_layer").alias("_newest")
        latest_df = union_by_name(indexed_dfs).groupBy(self.keys).agg(latest_record)
        return latest_df.select("_newest.*").drop("_layer")

    def _layers(self) -> list[Folder]:
        """Return the last full version and all subsequent upserts, oldest first."""
        layers = []
        for version in self.complete():
            layers.insert(0, version)
            if version.length(self._UPSERT) is None:
                return layers
        raise FileNotFoundError(f"{self.folder.uri} has not been written yet")
