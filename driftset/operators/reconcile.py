"""Reconcile the expected contents of a dataset folder with its actual contents.

A *manifest* has one row per labelled object with the paths of its files. A *listing* has the
``relative_path`` and ``length`` of the files that exist. Only keys and paths are compared, and
all join keys are unique in the manifest.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, zeroifnull

from driftset.functions import paths
from driftset.operators.joins import LookupTable, join_salted, union_by_name

logger = logging.getLogger(__name__)


class MissingOriginalsError(RuntimeError):
    """Raised in strict mode when labelled objects are missing their original image."""


def build_image_manifest(labelled_df: DataFrame) -> DataFrame:
    """Return each object with its original (``source``) and processed (``dest``) image paths."""
    return labelled_df.select(
        "objid",
        "taxon",
        "img_file_name",
        paths.file_extension("img_file_name").alias("ext"),
        paths.original_path().alias("source"),
        paths.image_path().alias("dest"),
    )


def with_file_length(df: DataFrame, listing_df: DataFrame, path_col: str) -> DataFrame:
    """Add the file ``length`` for each row's path, or null if the path is not in the listing.

    Null paths would all hash to one partition, so they get a per-object placeholder join key to
    avoid skew.
    """
    lengths_df = listing_df.selectExpr("relative_path as _path", "length")
    join_key = expr(f"coalesce({path_col}, concat('\\u0000', objid))")
    return (
        df.withColumn("_path", join_key).join(lengths_df, "_path", "left").drop("_path")
    )


def _filter_missing_originals(
    objects_df: DataFrame, listing_df: DataFrame
) -> DataFrame:
    reason_sql = "case when source is null then 'no_file_name' when length is null then 'absent' end"
    return (
        with_file_length(objects_df, listing_df, "source")
        .filter("(length > 0) is not true")
        .withColumn("reason", expr(f"coalesce({reason_sql}, 'empty')"))
    )


def find_pending_downloads(objects_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Return objects that have a file name but whose original is ``absent`` or ``empty``."""
    sources_df = objects_df.filter("img_file_name is not null").withColumn(
        "source", paths.original_path()
    )
    return _filter_missing_originals(sources_df, listing_df).select(
        "objid", "img_file_name", "source", "reason"
    )


def find_missing_sources(manifest_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Return labelled objects that have no original image to measure, with the ``reason``."""
    return _filter_missing_originals(manifest_df, listing_df).select(
        "objid", "taxon", "source", "reason"
    )


def require_sources(manifest_df: DataFrame, listing_df: DataFrame) -> None:
    """Raise an error with the missing count if :func:`find_missing_sources` returns any rows."""
    if n_missing := find_missing_sources(manifest_df, listing_df).count():
        raise MissingOriginalsError(
            f"{n_missing} originals are missing; fetch them first"
        )


def _with_processing_status(
    manifest_df: DataFrame, listing_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    feature_counts_df = features_df.groupBy("objid").agg(count("*").alias("n_rows"))
    images_df = listing_df.filter(paths.is_image_path())
    return (
        with_file_length(manifest_df, images_df, "dest")
        .join(feature_counts_df, "objid", "left")
        .selectExpr(
            "*",
            "(length > 0) is not true as needs_image",
            "n_rows is null as needs_features",
        )
    )


def find_pending_images(
    manifest_df: DataFrame, listing_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Return labelled objects that are missing their processed image, feature row or both."""
    return (
        _with_processing_status(manifest_df, listing_df, features_df)
        .filter("needs_image or needs_features")
        .select("objid", "taxon", "dest", "needs_image", "needs_features")
    )


def find_orphan_images(listing_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return listed images whose path does not match any ``dest`` in the manifest.

    ``current_dest`` is the path the manifest now expects for that file name, or null if none.
    """
    dests_df = manifest_df.select(
        paths.file_name("dest").alias("_name"), expr("dest as current_dest")
    )
    images_df = listing_df.filter(paths.is_image_path())
    keyed_df = images_df.withColumn("_name", paths.file_name("relative_path"))
    joined_df = join_salted(keyed_df, dests_df, ["_name"], spread_by="relative_path")
    return joined_df.filter("relative_path is distinct from current_dest").drop("_name")


def find_duplicate_features(features_df: DataFrame) -> DataFrame:
    """Return objects with duplicate feature rows.

    ``n_extra`` counts the rows beyond the first, and ``n_runs`` the distinct measurement runs.
    """
    return (
        features_df.groupBy("objid")
        .agg(
            (count("*") - 1).alias("n_extra"),
            count_distinct("measured_at").alias("n_runs"),
        )
        .filter("n_extra > 0")
    )


def warn_of_duplicates(duplicates_df: DataFrame) -> int:
    """Return the total ``n_extra`` from :func:`find_duplicate_features`, warning if nonzero."""
    n_extra = duplicates_df.agg(zeroifnull(F.sum("n_extra"))).first()[0]
    if n_extra:
        logger.warning("%d feature rows repeat an object that already has one", n_extra)
    return n_extra


def get_latest_features(features_df: DataFrame) -> DataFrame:
    """Return the most recently measured row for each object, preserving its null values."""
    latest_row = expr("max_by(struct(*), measured_at) as row")
    return features_df.groupBy("objid").agg(latest_row).select("row.*")


def merge_features(
    existing_df: DataFrame, new_df: DataFrame, labelled_df: DataFrame
) -> DataFrame:
    """Upsert new features into existing ones, keeping at most one row per labelled object.

    A new row takes precedence; otherwise the latest existing row is kept. Columns are matched by
    name, and ``origin`` records which input each row came from.
    """
    tagged_dfs = [
        new_df.withColumn("origin", lit("new")),
        existing_df.withColumn("origin", lit("earlier")),
    ]
    preferred_row = expr(
        "max_by(struct(*), struct(origin = 'new', measured_at)) as row"
    )
    return (
        union_by_name(tagged_dfs)
        .groupBy("objid")
        .agg(preferred_row)
        .join(labelled_df.select("objid"), "objid", "left_semi")
        .select("row.*")
    )


def list_release_files(listing_df: DataFrame) -> DataFrame:
    """Return the files to release, each with its top-level ``entry`` and that entry's size."""
    release_df = listing_df.filter(
        ~col("relative_path").startswith(paths.WORKING_PREFIX)
    )
    release_df = release_df.withColumn("entry", paths.top_level_name("relative_path"))
    entry_sizes_df = release_df.groupBy("entry").agg(
        F.sum("length").alias("entry_bytes")
    )
    return (
        LookupTable(entry_sizes_df, ["entry"])
        .join_to(release_df, spread_by="relative_path")
        .select("relative_path", "entry", "length", "entry_bytes")
    )


def reconcile_counts(
    extracted_df: DataFrame,
    manifest_df: DataFrame,
    listing_df: DataFrame,
    features_df: DataFrame,
) -> DataFrame:
    """Return counts comparing a folder's files and features to its labels: ``metric`` and ``n``."""

    def aggregate_metrics(df: DataFrame, **metrics: str) -> DataFrame:
        totals_df = df.selectExpr(
            *(f"zeroifnull({sql}) as {name}" for name, sql in metrics.items())
        )
        return totals_df.unpivot([], list(metrics), "metric", "n")

    # Count orphans as all listed images minus those matching the manifest to avoid a second join.
    metric_dfs = [
        aggregate_metrics(extracted_df, validated="count(*)"),
        aggregate_metrics(
            listing_df.withColumn("is_image", paths.is_image_path()),
            originals=f"count_if(startswith(relative_path, '{paths.ORIGINALS_DIR}/'))",
            orphans="count_if(is_image)",
        ),
        aggregate_metrics(
            _with_processing_status(manifest_df, listing_df, features_df),
            objects="count(*)",
            pending="count_if(needs_image or needs_features)",
            feature_rows="sum(n_rows)",
            duplicate_rows="sum(n_rows - 1)",
            images="count(length)",
            orphans="-count(length)",
        ),
    ]
    return union_by_name(metric_dfs).groupBy("metric").agg(F.sum("n").alias("n"))
