"""Queries for particle features measured from rasters and native features from instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftset.catalogue import Catalogue
from driftset.functions.shape import get_feature_family
from driftset.operators import free_fields, profiles
from driftset.operators.particles import particle_features
from driftset.plans import training
from driftset.plans.dataset import NATIVE_TABLE
from driftset.runtime import run_folder
from driftset.settings import USELESS_FEATURES
from driftset.sources.versions import save


def _measure_catalogue_images(
    spark: SparkSession, sf_dir: str, *features: str
) -> DataFrame:
    return particle_features(Catalogue(spark, sf_dir).pictures(), features)


def size_intensity_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the size and intensity (darkness) of each raster's particle."""
    intensity_cols = ("min_intensity", "mean_intensity", "max_intensity")
    return _measure_catalogue_images(
        spark, sf_dir, "area", "equivalent_diameter", *intensity_cols
    )


def ellipse_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each particle's inertia tensor and its equivalent ellipse's axes and eccentricity."""
    ellipse_cols = ("major_axis_length", "minor_axis_length", "eccentricity")
    return _measure_catalogue_images(
        spark, sf_dir, *get_feature_family("inertia_tensor"), *ellipse_cols
    )


def normalized_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each particle's scale-invariant central moments, up to order three per axis."""
    return _measure_catalogue_images(
        spark, sf_dir, *get_feature_family("moments_normalized")
    )


def hu_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each particle's seven Hu moments, invariant to translation, scale and rotation."""
    return _measure_catalogue_images(spark, sf_dir, *get_feature_family("moments_hu"))


def weighted_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each particle's normalized and Hu moments, weighted by pixel intensity (darkness)."""
    return _measure_catalogue_images(
        spark, sf_dir, *get_feature_family("weighted_moments")
    )


def particle_perimeter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each particle's perimeter, including the boundaries of holes."""
    return _measure_catalogue_images(spark, sf_dir, "n_border", "perimeter")


def hole_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each particle's Euler number and its area with holes filled."""
    return _measure_catalogue_images(
        spark, sf_dir, "area", "euler_number", "filled_area"
    )


def convexity_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each particle's convex hull area and solidity (area divided by hull area)."""
    return _measure_catalogue_images(spark, sf_dir, "area", "convex_area", "solidity")


def class_shape_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile particle size, intensity and eccentricity per class, to identify mixed classes."""
    particles = _measure_catalogue_images(
        spark, sf_dir, "area", "mean_intensity", "eccentricity"
    )
    labels = Catalogue(spark, sf_dir).labelled().select("objid", "taxon")
    return profiles.class_shape_profile(particles.join(labels, "objid"))


def native_measured_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each instrument's native particle area with the re-measured area."""
    objects = Catalogue(spark, sf_dir).validated()
    return profiles.area_agreement(
        objects, _measure_catalogue_images(spark, sf_dir, "area")
    )


def native_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the native features of labelled objects and return the non-null values, unpivoted."""
    tables = Catalogue(spark, sf_dir)
    sorted_df = tables.labelled().orderBy("objid")
    native_df = free_fields.native_features(
        free_fields.expand_free_fields(sorted_df, tables.free_fields())
    )
    return free_fields.unpivot_features(
        save(native_df, run_folder(spark, "native") / NATIVE_TABLE)
    )


def approx_feature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate per-class quantiles of the numeric native features not in ``USELESS_FEATURES``."""
    tables = Catalogue(spark, sf_dir)
    numeric_fields = free_fields.FieldDeclarations(
        tables["project_columns"].filter("kind = 'number'")
    ).fields()
    selected_fields = [
        field for field in numeric_fields if field.name not in USELESS_FEATURES
    ]
    return profiles.feature_quantiles(tables.labelled(), selected_fields)


def feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the combined feature table for model training and return a subset of its columns."""
    tables = Catalogue(spark, sf_dir)
    table = training.write_feature_table(
        tables.labelled(),
        tables.free_fields(),
        tables.pictures(),
        run_folder(spark, "training"),
    )
    native_cols = [
        free_fields.as_number(table, name) for name in ("native_area", "native_mean")
    ]
    shape_cols = ("area", "mean_intensity", "eccentricity", "solidity")
    return table.select("objid", "taxon", "set", *native_cols, *shape_cols)
