"""Layout of the dataset folder, which holds the inputs and outputs of the pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from driftset.operators.reconcile import with_file_length
from driftset.runtime import materialise, run_folder
from driftset.sources.files import repartition_for_file_io, with_lengths
from driftset.sources.folders import Folder
from driftset.sources.versions import KeyedTable, VersionedTable, Versions

EXTRACTION = "orig_extraction.parquet"
RAW_INVENTORY = "orig_inventory.tsv"
LABEL_TABLE = "taxa.csv.gz"
NATIVE_TABLE = "features_native.csv.gz"
SHAPE_TABLE = "features_shape.csv.gz"
PROJECT_FOLDER = "project_%d"


class Dataset:
    """The tables of one dataset. Tables prefixed with ``orig_`` are excluded from releases.

    Releases are written to ``releases``, by default the sibling folder ``<folder>-releases``.
    """

    def __init__(
        self, spark: SparkSession, folder: Folder, releases: Folder | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder

        self.extraction = self.table(EXTRACTION)
        self.raw_inventory = self.table(RAW_INVENTORY)

        self.fetch_report = self.table("orig_fetch_report.parquet")

        self.refreshed_sheet = self.table("orig_sheet.tsv")
        self.sheet_problems = self.table("orig_sheet_problems.tsv")
        self.classes = self.table("orig_classes.parquet")
        self.labels = self.table(LABEL_TABLE)
        self.native_features = self.table(NATIVE_TABLE)

        self.measurements = KeyedTable(
            spark, folder / "orig_measurements.parquet", ["objid"]
        )
        self.journals = folder / "orig_journals"
        self.orphans = self.table("orig_orphans.tsv")
        self.shape_features = self.table(SHAPE_TABLE)

        self.sites = self.table("sites.csv")
        self.inventory = self.table("inventory.tsv")
        self.releases = Versions(releases or Folder(f"{folder.uri}-releases"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Dataset:
        """Create an empty dataset, owned by this run, in the shared scratch space."""
        return cls(spark, run_folder(spark, "dataset"), run_folder(spark, "releases"))

    @classmethod
    def of_project(cls, spark: SparkSession, root: Folder, project_id: int) -> Dataset:
        return cls(spark, root / (PROJECT_FOLDER % project_id))

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.folder / name)

    def with_presence(
        self,
        df: DataFrame,
        path_col: str,
        subfolder: str,
        listing: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``is_stored``: whether each row's file in ``subfolder`` exists and is not empty.

        Files are checked individually across executors, since listing a huge flat folder would
        run in a single task. The result is materialised so that later file writes cannot change it.

        Args:
            listing: Additional files to treat as stored, such as those of an archived earlier run.
        """
        df = df.withColumn("is_stored", lit(False))
        is_stored = expr("is_stored or (length > 0) is true")
        if listing is not None:
            listing = listing.filter(col("relative_path").startswith(f"{subfolder}/"))
            df = with_file_length(df, listing, path_col).withColumn(
                "is_stored", is_stored
            )
        if (self.folder / subfolder).exists():
            lengths_df = with_lengths(
                repartition_for_file_io(df, "objid"), self.folder, path_col
            )
            df = lengths_df.withColumn("is_stored", is_stored)
        return materialise(df.drop("length")) if "length" in df.columns else df
