"""Access to a catalogue's input tables and their commonly used derived views."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from driftset.operators import objects
from driftset.operators.changes import apply_changes
from driftset.operators.free_fields import FieldDeclarations, FreeField
from driftset.operators.grouping import assign_classes
from driftset.runtime import repartition_if_small
from driftset.sources.folders import Folder
from driftset.sources.schemas import SCHEMAS
from driftset.sources.vault import TableVault, file_positions


class Catalogue:
    """A directory of input tables, each stored as a ``<name>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike[str]) -> None:
        self.spark = spark
        self.folder = Folder(location)
        self._replaced: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._replaced:
            return self._replaced[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._pattern(name))

    def with_objects(self, objects_df: DataFrame) -> Catalogue:
        """Return a copy with ``catalogue_objects`` overridden, for example by saved responses."""
        catalogue = Catalogue(self.spark, self.folder.uri)
        catalogue._replaced = {"catalogue_objects": objects_df}
        return catalogue

    def relabelled(self) -> Catalogue:
        """Return a copy with each object's latest label change applied."""
        return self.with_objects(
            apply_changes(self["catalogue_objects"], self["label_changes"])
        )

    def validated(self) -> DataFrame:
        """Return the objects with a human-validated label."""
        return objects.validated(self["catalogue_objects"])

    def sampled(self) -> DataFrame:
        """Return the validated objects whose sample is listed in ``project_samples``."""
        return objects.filter_by_samples(self.validated(), self["project_samples"])

    def labelled(self, level: str = "level1") -> DataFrame:
        """Return the validated objects that have a class at ``level``, stored in ``taxon``."""
        return assign_classes(self.validated(), self["grouping_sheet"], level)

    def free_fields(self, project_ids: Iterable[int] | None = None) -> list[FreeField]:
        """Return the free fields declared by the given projects (all projects by default)."""
        fields_df = self["project_columns"]
        if project_ids is not None:
            fields_df = fields_df.filter(fields_df["project_id"].isin(*project_ids))
        return FieldDeclarations(fields_df).fields()

    def vault(self) -> TableVault:
        return TableVault(file_positions(self["vault_files"]))

    def pictures(self, name: str = "image_rasters") -> DataFrame:
        """Read an image table, repartitioning it if it is small.

        Images cost far more to process than their compressed size suggests.
        """
        return repartition_if_small(self[name])

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream that picks up newly added files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The file stream source rejects a single-file path but accepts a glob that matches one.
        glob = self._pattern(name).removesuffix("parquet") + "{parquet}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(glob)

    def _pattern(self, name: str) -> str:
        return (self.folder / f"{name}.parquet").pattern
