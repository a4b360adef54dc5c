"""Baseline models for a dataset. Each query saves its model and reports alongside its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftset.catalogue import Catalogue
from driftset.operators.grouping import build_class_lookup
from driftset.plans import training
from driftset.runtime import run_folder


def classify_native_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on native instrument features and score every labelled object."""
    tables = Catalogue(spark, sf_dir)
    return training.classify_by_native_features(
        tables.labelled(), tables.free_fields(), run_folder(spark, "model")
    )


def classify_shape_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on re-measured shape features and score every labelled particle."""
    tables = Catalogue(spark, sf_dir)
    folder = run_folder(spark, "model")
    scored = training.classify_by_shape(tables.labelled(), tables.pictures(), folder)
    return scored.drop("project_id")


def predict_unvalidated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a class for every unvalidated object."""
    tables = Catalogue(spark, sf_dir)
    class_lookup = build_class_lookup(tables["grouping_sheet"], "level1")
    return training.propose_classes(
        tables["catalogue_objects"],
        class_lookup,
        tables.free_fields(),
        run_folder(spark, "model"),
    )


def cluster_particles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group particles into eight shape clusters, as an unsupervised cross-check for curators."""
    images = Catalogue(spark, sf_dir).pictures()
    return training.cluster_particles(images, run_folder(spark, "model"))


def shape_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project every particle onto the first three principal components of its shape features."""
    images = Catalogue(spark, sf_dir).pictures()
    return training.shape_components(images, run_folder(spark, "model"))
