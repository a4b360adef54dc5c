"""Queries that find pending work in a dataset folder from its listing, without file access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftset.catalogue import Catalogue
from driftset.operators import reconcile
from driftset.operators.particles import particle_features
from driftset.runtime import checkpoint, run_folder
from driftset.sources.versions import save


def image_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the original and processed image paths of every labelled object."""
    return reconcile.build_image_manifest(Catalogue(spark, sf_dir).labelled())


def pending_downloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find validated objects whose original image has not been downloaded yet."""
    tables = Catalogue(spark, sf_dir)
    return reconcile.find_pending_downloads(tables.validated(), tables["stored_files"])


def missing_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find labelled objects with no original image, which would fail a run in strict mode."""
    listing = Catalogue(spark, sf_dir)["stored_files"]
    return reconcile.find_missing_sources(image_manifest(spark, sf_dir), listing)


def pending_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find labelled objects that are missing a processed image or a feature row."""
    tables = Catalogue(spark, sf_dir)
    return reconcile.find_pending_images(
        image_manifest(spark, sf_dir),
        tables["stored_files"],
        tables["earlier_features"],
    )


def orphan_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find processed images that are no longer referenced by any labelled object."""
    listing = Catalogue(spark, sf_dir)["stored_files"]
    return reconcile.find_orphan_images(listing, image_manifest(spark, sf_dir))


def duplicate_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find objects with more than one saved feature row and log their count as a warning."""
    saved_features = Catalogue(spark, sf_dir)["earlier_features"]
    duplicates = checkpoint(reconcile.find_duplicate_features(saved_features))
    reconcile.warn_of_duplicates(duplicates)
    return duplicates


def merge_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the measurements of rescans into the saved features of the labelled objects."""
    tables = Catalogue(spark, sf_dir)
    merged = reconcile.merge_features(
        tables["earlier_features"],
        particle_features(tables.pictures()),
        tables.labelled(),
    )
    stored = save(merged, run_folder(spark, "features") / "features.parquet")
    return stored.select("objid", "origin", "area", "mean_intensity")


def release_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the files that a release would include, with the size of each entry."""
    return reconcile.list_release_files(Catalogue(spark, sf_dir)["stored_files"])


def reconcile_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the folder's image and feature counts against its labels."""
    tables = Catalogue(spark, sf_dir)
    return reconcile.reconcile_counts(
        tables.validated(),
        image_manifest(spark, sf_dir),
        tables["stored_files"],
        tables["earlier_features"],
    )
