"""Incremental upserts from the label change feed into a stored extraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftset.operators.changes import (
    LABEL_COLUMNS,
    VERSION_COLUMNS,
    get_latest_changes,
)
from driftset.operators.joins import join_salted
from driftset.operators.objects import validated
from driftset.operators.taxonomy import build_lineage_lookup
from driftset.runtime import run_concurrently
from driftset.sources.folders import Folder
from driftset.sources.versions import KeyedTable

_COLUMNS = ("objid", *LABEL_COLUMNS, "img_file_name", "lineage", *VERSION_COLUMNS)


class LiveExtraction:
    """An extraction that merges batches of label changes idempotently and in any order.

    Each stored row records the version of the change that produced it. An object that is no longer
    validated is kept as a tombstone, so that a late-arriving older change cannot restore it.
    """

    def __init__(self, folder: Folder, objects: DataFrame, taxonomy: DataFrame) -> None:
        self._spark = objects.sparkSession
        self._objects = objects
        self._lineages = build_lineage_lookup(taxonomy)
        self._table = KeyedTable(self._spark, folder / "extraction.parquet", ["objid"])
        self.quarantine = KeyedTable(
            self._spark, folder / "unknown_objects.parquet", ["change_id"]
        )

    def initialise(self) -> None:
        """Create or overwrite the table with a snapshot of the catalogue's validated objects."""
        snapshot = validated(self._objects).selectExpr(
            "*",
            "cast(null as timestamp_ntz) as changed_at",
            "bigint(null) as change_id",
        )
        self._table.write(self._lineages.join_to(snapshot).select(*_COLUMNS))

    def merge(self, changes: DataFrame) -> None:
        """Upsert the changes newer than the stored version. Only affected rows are written."""
        version_expr = f"struct({', '.join(VERSION_COLUMNS)})"
        stored = self._table.read().filter("change_id is not null")
        updates = (
            get_latest_changes(changes)
            .join(
                stored.selectExpr("objid", f"{version_expr} as stored"), "objid", "left"
            )
            .filter(f"stored is null or {version_expr} > stored")
            .join(self._objects.select("objid", "img_file_name"), "objid")
        )
        run_concurrently(
            self._spark,
            lambda: self._table.upsert(
                self._lineages.join_to(updates).select(*_COLUMNS)
            ),
            lambda: self.quarantine.upsert(self._to_unknown_objects(changes)),
        )

    def read(self) -> DataFrame:
        """Return the currently validated objects, each with its latest ``change_id``, if any."""
        return validated(self._table.read()).drop("status", "changed_at")

    def _to_unknown_objects(self, changes: DataFrame) -> DataFrame:
        known_ids = self._objects.select("objid")
        return join_salted(
            changes.distinct(), known_ids, ["objid"], "left_anti", spread_by="change_id"
        )


def split_into_batches(changes: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split changes into ``num_batches`` equal intervals of ``received_at``, oldest first."""
    min_ts, max_ts = changes.agg(F.min("received_at"), F.max("received_at")).first()
    if min_ts is None:
        return
    bounds = [
        f"timestamp_ntz'{min_ts + (max_ts - min_ts) * i / num_batches}'"
        for i in range(1, num_batches)
    ]
    for start, stop in pairwise(["null", *bounds, "null"]):
        yield changes.filter(
            f"({start} is null or received_at >= {start})"
            f" and ({stop} is null or received_at < {stop})"
        )
