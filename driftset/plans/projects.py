"""Build one dataset per project, each with its own settings, in a single pass over all images."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, format_string, struct, when

from driftset.catalogue import Catalogue
from driftset.functions.paths import image_path
from driftset.functions.shape import SHAPE_FEATURES
from driftset.operators.grouping import assign_project_classes, curated_levels
from driftset.operators.split import stratified_split
from driftset.plans.dataset import LABEL_TABLE, PROJECT_FOLDER, SHAPE_TABLE
from driftset.plans.originals import process_originals
from driftset.plans.per_project import (
    OWNER,
    MultiProjectTable,
    with_project_owner,
    write_per_project,
)
from driftset.settings import DatasetSettings
from driftset.sources.folders import Folder
from driftset.sources.vault import Vault
from driftset.sources.versions import VersionedTable

logger = logging.getLogger(__name__)

SHARES = ("val_share", "test_share")
_NUMERIC_SETTINGS = (*SHARES, "crop", "threshold", "dilate_erode")
_IMAGE_SETTINGS = ("crop", "decorner", "threshold", "dilate_erode", "save_particle")


def project_settings(
    catalogue: Catalogue, project_id: int, defaults: DatasetSettings = DatasetSettings()
) -> DatasetSettings:
    """Return settings for a full build of one project: ``defaults`` overridden by its settings row."""
    row = catalogue["project_settings"].filter(col("project_id") == project_id).first()
    if row is None:
        raise ValueError(f"project {project_id} has no settings")
    return replace(
        defaults,
        projects=(project_id,),
        level=row.grouping_level,
        val_share=row.val_share,
        test_share=row.test_share,
        images=replace(
            defaults.images, **{name: row[name] for name in _IMAGE_SETTINGS}
        ),
    )


def validate_settings(
    settings_df: DataFrame,
    sheet_df: DataFrame,
    numeric_cols: Sequence[str] = _NUMERIC_SETTINGS,
) -> DataFrame:
    """Add ``problem``: the first failed check on the grouping level or ``numeric_cols``, or null."""
    problem = when(
        ~col("grouping_level").isin(*curated_levels(sheet_df)), "unknown_level"
    )
    for name in numeric_cols:
        problem = problem.when(expr(f"{name} < 0 or isnan({name})"), f"bad_{name}")
    return settings_df.withColumn("problem", problem)


def split_by_project(
    objects_df: DataFrame, sheet_df: DataFrame, settings_df: DataFrame, seed: int = 1
) -> DataFrame:
    """Add each object's project settings, ``taxon`` at the project's grouping level, and ``set``.

    The split is stratified by project and class, using each project's validation and test fractions.
    """
    labelled_df = assign_project_classes(objects_df, sheet_df, settings_df)
    return stratified_split(labelled_df, ["project_id", "taxon"], *SHARES, seed=seed)


def build_project_datasets(
    catalogue: Catalogue, root: Folder, vault: Vault | None = None, seed: int = 1
) -> DataFrame:
    """Write each project's labels, images and shape features under ``root``; return a class summary.

    Settings are joined onto each row, so work is balanced across the cluster despite project skew.
    Projects with invalid settings are skipped and listed in ``settings_review.tsv``. Unlike a
    single-dataset build, this is not incremental: use an empty ``root`` for each run.
    """
    spark = catalogue.spark
    sheet_df = catalogue["grouping_sheet"]
    validation_df = validate_settings(catalogue["project_settings"], sheet_df)
    VersionedTable(spark, root / "settings_review.tsv").write(validation_df)
    valid_settings_df = validation_df.filter("problem is null").drop(
        "problem", "dataset"
    )
    project_ids = (
        valid_settings_df.select("project_id").toArrow()["project_id"].to_pylist()
    )
    if n_skipped := validation_df.filter("problem is not null").count():
        logger.warning(
            "%d projects are skipped; settings_review.tsv says why", n_skipped
        )

    project_prefix = format_string(PROJECT_FOLDER + "/", "project_id")
    dest = concat(project_prefix, image_path()).alias("dest")
    pending_df = split_by_project(
        catalogue.validated(), sheet_df, valid_settings_df, seed
    ).select(
        "objid", "project_id", "taxon", "set", "img_file_name", dest, *_IMAGE_SETTINGS
    )
    measured_df = process_originals(
        pending_df,
        vault or catalogue.vault(),
        root,
        struct(*_IMAGE_SETTINGS),
        [*SHAPE_FEATURES, "saved_pixels"],
    )

    # Rebalance by project; otherwise every measurement task would write a small file per project.
    rebalanced_df = (
        with_project_owner(measured_df)
        .hint("rebalance", OWNER)
        .sortWithinPartitions(OWNER, "objid")
    )
    labels_df = rebalanced_df.select(OWNER, "objid", "taxon", "set")
    shapes_df = rebalanced_df.selectExpr(OWNER, "objid", "error", *SHAPE_FEATURES)
    write_per_project(
        spark,
        root,
        [
            MultiProjectTable(LABEL_TABLE, labels_df, project_ids),
            MultiProjectTable(SHAPE_TABLE, shapes_df, project_ids),
        ],
    )
    return measured_df.groupBy("project_id", "taxon").agg(
        expr("count(*) as n"),
        *(
            expr(f"count_if(set = '{name}') as n_{name}")
            for name in ("train", "val", "test")
        ),
        expr("count(area) as n_measured"),
        expr("zeroifnull(sum(area)) as total_area"),
        expr("zeroifnull(sum(saved_pixels)) as saved_pixels"),
    )
