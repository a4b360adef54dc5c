"""Stage 5: write the dataset's summary tables and publish it as a release."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, regexp_replace, when

from driftset.functions import paths
from driftset.functions.shape import SHAPE_FEATURES
from driftset.operators.inventory import sort_by_lineage, sampling_sites
from driftset.operators.joins import union_by_name
from driftset.plans.dataset import LABEL_TABLE, SHAPE_TABLE, Dataset
from driftset.plans.journal import open_journals
from driftset.runtime import checkpoint, run_concurrently
from driftset.sources.files import (
    copy_files,
    list_paths,
    repartition_for_file_io,
    with_checksums,
)
from driftset.sources.folders import Folder
from driftset.sources.versions import (
    COMPLETE_MARKER,
    SCHEMA_FILE,
    Versions,
    read_table,
    write_table,
)

logger = logging.getLogger(__name__)

MANIFEST = "MANIFEST.csv"
# Session config key. Set it to "false" to copy images into each release instead of hard-linking.
LINK_IMAGES = "spark.driftset.linkImages"


def table_names(folder: Folder) -> list[str]:
    """List the tables in a release folder, excluding the manifest."""
    names = (name for name, is_folder in folder.entries() if is_folder)
    return sorted(
        name
        for name in names
        if name != MANIFEST and folder.length(f"{name}/{SCHEMA_FILE}")
    )


class Release:
    """A published dataset: plain folders of table part files and images, plus a file manifest."""

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        if folder.length(COMPLETE_MARKER) is None:
            raise FileNotFoundError(f"{folder.uri} is not a complete release")
        self.spark = spark
        self.folder = folder

    def table_names(self) -> list[str]:
        return table_names(self.folder)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder / name, name)

    def manifest(self) -> DataFrame:
        """Return ``relative_path``, ``length`` and ``sha256`` of every file at publish time."""
        return self.table(MANIFEST)

    def images(self) -> DataFrame:
        """Return the ``relative_path`` of every image."""
        return self.manifest().filter(paths.is_image_path()).select("relative_path")

    def contents(self) -> DataFrame:
        """Scan the release to compute each table's ``n_records`` and each image's ``sha256``."""
        n_records = count("*").alias("n_records")
        table_counts = [
            self.table(name).select(lit(name).alias("relative_path"), n_records)
            for name in self.table_names()
        ]
        checksums_df = with_checksums(
            repartition_for_file_io(self.images(), "relative_path"), self.folder
        )
        return union_by_name([*table_counts, checksums_df.drop("length")])

    def class_summary(self) -> DataFrame:
        """Return per-class counts of objects by split, measured objects and images, and total area."""
        areas_df = self.table(SHAPE_TABLE).select("objid", "area")
        images_by_folder = self.images().groupBy(
            expr("split_part(relative_path, '/', 2) as folder")
        )
        split_counts = [
            f"count_if(set = '{name}') as n_{name}" for name in ("train", "val", "test")
        ]
        agg_exprs = [
            "count(*) as n",
            *split_counts,
            "count(area) as n_measured",
            "sum(area) as area",
        ]
        return (
            self.table(LABEL_TABLE)
            .join(areas_df, "objid", "left")
            .groupBy("taxon", "lineage")
            .agg(*map(expr, agg_exprs))
            .withColumn("folder", paths.class_folder())
            .join(images_by_folder.count(), "folder", "left")
            .selectExpr(
                "*", "zeroifnull(count) as n_images", "zeroifnull(area) as total_area"
            )
            .drop("folder", "count", "area")
        )


def finalise_dataset(dataset: Dataset) -> Release:
    """Write the sampling sites, the class inventory and any shape features, then :func:`publish`.

    Shape features are exported to CSV only here, which keeps incremental measurement cheap.
    """
    jobs = [
        lambda: dataset.sites.write(sampling_sites(dataset.extraction.read())),
        lambda: _validate_and_write_inventory(dataset),
    ]
    if dataset.measurements.exists():
        features_df = dataset.measurements.read().selectExpr(
            "objid", "error", *SHAPE_FEATURES
        )
        jobs.append(lambda: dataset.shape_features.write(features_df.orderBy("objid")))
    run_concurrently(dataset.spark, *jobs)
    return publish(dataset)


def _validate_and_write_inventory(dataset: Dataset) -> None:
    """Write class counts, validating the labels against the measurements in the same scan.

    A release must not combine new labels with stale images and features.
    """
    labels_df = dataset.labels.read().select("objid", "lineage", "taxon")
    row_count = count("*").alias("n")
    if dataset.measurements.exists():
        measured_df = dataset.measurements.read().selectExpr(
            "objid", "taxon as measured_as"
        )
        is_stale = expr("taxon is distinct from measured_as")
        by_class = labels_df.join(measured_df, "objid", "full").groupBy(
            "lineage", "taxon"
        )
        counts_df = checkpoint(
            by_class.agg(row_count, count_if(is_stale).alias("n_stale"))
        )
        if n_stale := counts_df.agg(F.sum("n_stale")).first()[0]:
            raise ValueError(
                f"{n_stale} objects are not measured as labelled; measure again first"
            )
    else:
        counts_df = labels_df.groupBy("lineage", "taxon").agg(row_count)
    dataset.inventory.write(sort_by_lineage(counts_df.drop("n_stale")))


def publish(dataset: Dataset) -> Release:
    """Copy the dataset into a new release, marking it complete only after writing its manifest.

    Each release starts from an empty folder, so no files carry over from earlier releases. If the
    release is on the same mount as the dataset, images are hard-linked: they use no extra storage
    and are unaffected when the dataset is remeasured or deleted.
    """
    if open_journals(dataset.journals):
        raise ValueError(
            "measuring was stopped, so images may not match features; measure again"
        )
    files_df = repartition_for_file_io(_files_to_release(dataset), "relative_path")
    link_images = dataset.spark.conf.get(LINK_IMAGES, "true").lower() != "false"
    with dataset.releases.next_version() as folder:
        manifest_df = copy_files(
            files_df, dataset.folder, folder, paths.IMAGES_DIR if link_images else None
        )
        write_table(manifest_df, folder / MANIFEST, MANIFEST)
    logger.info("published %s", folder.uri)
    return Release(dataset.spark, folder)


def _files_to_release(dataset: Dataset) -> DataFrame:
    """Return the ``source_path`` of each file to release and its ``relative_path`` in the release.

    Intermediate data is skipped during listing. Only the current version of each table is included,
    with the version folder stripped from its paths. For a measured dataset, image paths come from
    the measurements table, which excludes orphans and avoids listing the class folders.
    """
    is_measured = dataset.measurements.exists()
    current_versions = {}
    for name, is_folder in dataset.folder.entries():
        if is_folder and not name.startswith(paths.WORKING_PREFIX):
            if (versions := Versions(dataset.folder / name)).exists():
                current_versions[name] = posixpath.basename(versions.current().path)

    def should_skip(path: str) -> bool:
        top_level, *subpath = path.split("/")
        if top_level in current_versions and subpath:
            is_metadata = (
                subpath[-1].startswith((".", "_")) and subpath[-1] != SCHEMA_FILE
            )
            return subpath[0] != current_versions[top_level] or is_metadata
        return top_level.startswith(paths.WORKING_PREFIX) or (
            is_measured and top_level == paths.IMAGES_DIR
        )

    files_df = list_paths(dataset.spark, dataset.folder, skip=should_skip)
    if is_measured:
        files_df = files_df.union(
            dataset.measurements.read().filter("error is null").select("dest")
        )

    path = col("relative_path")
    unversioned_path = regexp_replace(path, r"\A([^/]*)/[^/]*", "$1")
    target_path = when(
        paths.top_level_name(path).isin(*current_versions), unversioned_path
    ).otherwise(path)
    return files_df.select(
        path.alias("source_path"), target_path.alias("relative_path")
    )
