"""Stage 4: incrementally segment and measure the particle of each labelled object."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, expr, lit

from driftset.functions.cells import literal
from driftset.functions.paths import IMAGES_DIR, ORIGINALS_DIR, is_safe_relative_path
from driftset.functions.shape import SHAPE_FEATURES
from driftset.operators import reconcile
from driftset.operators.joins import union_by_name
from driftset.plans import sweep
from driftset.plans.dataset import Dataset
from driftset.plans.journal import Journal
from driftset.plans.originals import process_originals
from driftset.runtime import configured, materialise, run_folder
from driftset.settings import ImageSettings
from driftset.sources.files import repartition_for_file_io, with_lengths
from driftset.sources.vault import FolderVault, Vault

logger = logging.getLogger(__name__)

_WIDE_TABLE_CONF = {
    # A single generated method with all feature expressions exceeds the JVM's JIT size limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Measurements are high-cardinality, so Parquet should abandon dictionary encoding early.
    "parquet.dictionary.page.size": "16384",
}


@dataclass(frozen=True)
class MeasureSummary:
    """Counts of unchanged, newly measured and failed objects.

    Attributes:
        orphans: Number of stored images that are no longer referenced by any object.
    """

    kept: int
    measured: int
    failed: int
    orphans: int = 0


def dataset_manifest(dataset: Dataset) -> DataFrame:
    """Build the image manifest from the labels and extraction written by earlier stages."""
    file_names_df = dataset.extraction.read().select("objid", "img_file_name")
    label_table = dataset.classes if dataset.classes.exists() else dataset.labels
    labelled_df = (
        label_table.read().select("objid", "taxon").join(file_names_df, "objid", "left")
    )
    return reconcile.build_image_manifest(materialise(labelled_df))


def require_originals(dataset: Dataset, manifest: DataFrame) -> None:
    """Raise an error with the count of labelled objects lacking a stored original, if any."""
    stored_df = dataset.with_presence(manifest, "source", ORIGINALS_DIR).filter(
        "is_stored"
    )
    reconcile.require_sources(
        manifest, stored_df.selectExpr("source as relative_path", "1 as length")
    )


def measure_dataset(
    dataset: Dataset,
    manifest: DataFrame,
    settings: ImageSettings = ImageSettings(),
    *,
    vault: Vault | None = None,
    earlier: DataFrame | None = None,
    listing: DataFrame | None = None,
    delete_orphans: bool = False,
) -> MeasureSummary:
    """Reconcile the dataset's images and shape features with the manifest and settings.

    An object is skipped if its image exists and it has an error-free feature row computed with these
    settings, either in the table or in the :class:`Journal` of an interrupted run. All other objects
    are processed, and rows for objects no longer in the manifest are deleted. Only changes are
    written, and the current table version stays readable until the write completes.

    Afterwards, ``dataset.measurements`` and the images it references match a full rebuild.
    Unreferenced images are listed in ``dataset.orphans`` and never released, but kept by default.

    Args:
        vault: Source of the original images. Defaults to those stored by stage 2.
        earlier: Features computed elsewhere with these settings, including ``measured_at``, used to
            seed a dataset that has no measurements yet. Their ``action`` is ``kept``.
        listing: Files to treat as stored even though they are not in the dataset folder.
        delete_orphans: Also delete orphaned images. Only allowed in a folder created by this run.
    """
    if delete_orphans:
        sweep.require_own(dataset.folder)
    table, spark = dataset.measurements, dataset.spark
    existing_df = table.read() if table.exists() else None
    journal = Journal(dataset.journals, settings)

    candidate_dfs = [
        _to_processed_records(df, settings) for df in journal.finished(spark)
    ]
    if existing_df is None and earlier is not None and not journal.images_are_mixed:
        candidate_dfs.append(_to_reused_records(earlier, settings))

    pending = manifest.select("objid", "taxon", "img_file_name", "source", "dest")
    n_unchanged = 0
    can_reuse_table = existing_df is not None and not journal.images_are_mixed
    can_reuse_table = (
        can_reuse_table
        and not _filter_valid_for_settings(existing_df, settings).isEmpty()
    )
    if can_reuse_table or candidate_dfs:
        pending = dataset.with_presence(pending, "dest", IMAGES_DIR, listing)
    if can_reuse_table:
        pending, n_unchanged = _exclude_up_to_date(pending, existing_df, settings)
    reused_dfs = (
        [_select_reusable_records(union_by_name(candidate_dfs), pending)]
        if candidate_dfs
        else []
    )
    for df in reused_dfs:
        pending = materialise(pending.join(df.select("objid"), "objid", "left_anti"))

    vault = vault or FolderVault(dataset.folder, "source")
    pending = pending.drop("is_stored")
    metrics = Observation()
    with run_folder(spark, "measured") as scratch, configured(spark, _WIDE_TABLE_CONF):
        options = {
            "then": [journal.recording],
            "scratch": scratch,
            "in_place": existing_df is not None,
        }
        processed_df = process_originals(
            pending, vault, dataset.folder, settings, **options
        )
        new_df = _to_processed_records(processed_df, settings).selectExpr(
            "*", "1 as new"
        )
        updates_df = union_by_name([new_df, *reused_dfs])
        updates_df = updates_df.observe(
            metrics,
            expr(f"{n_unchanged} + count_if(new is null) as kept"),
            expr("count(new) - count(error) as measured"),
            expr("count(error) as failed"),
        ).drop("new")
        if n_unchanged:
            table.upsert(
                updates_df, removed=existing_df.join(manifest, "objid", "left_anti")
            )
        else:
            table.write(updates_df)

    previous_dfs = journal.written(spark) + (
        [] if existing_df is None else [existing_df.filter("error is null")]
    )
    n_orphans = _reconcile_orphans(dataset, previous_dfs, listing, delete_orphans)
    journal.close()

    summary = MeasureSummary(**metrics.get, orphans=n_orphans)
    logger.info("measured %s: %s", dataset.folder.uri, summary)
    return summary


def _to_processed_records(
    processed_df: DataFrame, settings: ImageSettings
) -> DataFrame:
    return processed_df.selectExpr(
        "objid",
        "taxon",
        "dest",
        "'processed' as action",
        f"{literal(settings.to_json())} as settings",
        f"timestamp_ntz'{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}' as measured_at",
        "error",
        *SHAPE_FEATURES,
    )


def _to_reused_records(earlier: DataFrame, settings: ImageSettings) -> DataFrame:
    return reconcile.get_latest_features(earlier).selectExpr(
        "*",
        "string(null) as dest",
        "'kept' as action",
        f"{literal(settings.to_json())} as settings",
    )


def _filter_valid_for_settings(saved: DataFrame, settings: ImageSettings) -> DataFrame:
    return saved.filter(f"error is null and settings = {literal(settings.to_json())}")


def _exclude_up_to_date(
    objects_df: DataFrame, saved: DataFrame, settings: ImageSettings
) -> tuple[DataFrame, int]:
    """Return the objects that need processing and the count of those already up to date.

    A saved row must match the object's current ``dest``, because an object can be relabelled back
    to a class whose folder still holds its image from older settings.
    """
    valid_df = _filter_valid_for_settings(saved, settings)
    joined_df = objects_df.join(
        valid_df.selectExpr("objid", "dest as saved_dest"), "objid", "left"
    )
    is_up_to_date = expr("is_stored and saved_dest <=> dest")
    metrics = Observation()
    stale_df = joined_df.observe(metrics, count_if(is_up_to_date).alias("n")).filter(
        ~is_up_to_date
    )
    return materialise(stale_df.drop("saved_dest")), metrics.get["n"]


def _select_reusable_records(candidates_df: DataFrame, pending: DataFrame) -> DataFrame:
    """Return the latest matching candidate for each pending object whose image already exists."""
    stored_df = pending.filter("is_stored").select("objid", "taxon", "dest")
    joined_df = (
        candidates_df.withColumnRenamed("dest", "saved_dest")
        .drop("taxon")
        .join(stored_df, "objid")
    )
    reusable_df = joined_df.filter("coalesce(saved_dest, dest) = dest").drop(
        "saved_dest"
    )
    return reconcile.get_latest_features(reusable_df)


def _reconcile_orphans(
    dataset: Dataset,
    previous_dfs: list[DataFrame],
    listing: DataFrame | None,
    delete: bool,
) -> int:
    """Record orphans among previous images, without listing folders, and return how many remain."""
    if dataset.orphans.exists():
        known_orphans_df = dataset.orphans.read().filter(f"action = '{sweep.LISTED}'")
        previous_dfs = [
            *previous_dfs,
            known_orphans_df.selectExpr("relative_path as dest"),
        ]
    if not previous_dfs and listing is None:
        return 0

    referenced_df = dataset.measurements.read().filter("error is null")
    report_dfs = []
    if previous_dfs:
        paths_df = union_by_name(
            df.selectExpr("dest as relative_path") for df in previous_dfs
        )
        orphans_df = reconcile.find_orphan_images(
            paths_df.filter(is_safe_relative_path("relative_path")), referenced_df
        )
        orphans_df = repartition_for_file_io(
            materialise(orphans_df.distinct()), "relative_path"
        )
        lengths_df = with_lengths(orphans_df, dataset.folder)
        stored_df = materialise(lengths_df.filter("length is not null").drop("length"))
        report_dfs.append(sweep.dispose_of(stored_df, dataset.folder, delete))
    if listing is not None:
        external_df = listing.select("relative_path")
        for stored_df in report_dfs:
            external_df = external_df.join(stored_df, "relative_path", "left_anti")
        external_orphans_df = reconcile.find_orphan_images(external_df, referenced_df)
        report_dfs.append(external_orphans_df.withColumn("action", lit(sweep.LISTED)))

    metrics = Observation()
    is_remaining = col("action") == sweep.LISTED
    dataset.orphans.write(
        union_by_name(report_dfs).observe(metrics, count_if(is_remaining).alias("n"))
    )
    if n_remaining := metrics.get["n"]:
        report_uri = dataset.orphans.current().uri
        logger.warning(
            "%d stored images belong to no object; they are listed in %s",
            n_remaining,
            report_uri,
        )
    return n_remaining
