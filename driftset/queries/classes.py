"""Queries that apply the grouping sheet to the catalogue: classes, lineages and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from driftset.catalogue import Catalogue
from driftset.operators import changes, grouping, inventory
from driftset.operators.split import quotas
from driftset.operators.taxonomy import taxon_counts
from driftset.plans import projects
from driftset.plans.regroup import label_table
from driftset.runtime import run_folder
from driftset.settings import DatasetSettings
from driftset.sources.versions import save

_DEFAULTS = DatasetSettings()


def refresh_grouping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a new grouping sheet from the current inventory, preserving the curated columns."""
    tables = Catalogue(spark, sf_dir)
    counts = taxon_counts(tables.validated(), tables["taxonomy"], "txo_display_name")
    sheet = grouping.refresh_grouping(
        inventory.raw_inventory(counts), tables["grouping_sheet"]
    )
    return save(
        inventory.sort_by_lineage(sheet), run_folder(spark, "sheet") / "sheet.tsv"
    )


def apply_grouping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every validated object with its class at each level, or null if unassigned."""
    tables = Catalogue(spark, sf_dir)
    sheet = tables["grouping_sheet"]
    grouped = grouping.apply_grouping(tables.validated(), sheet)
    return grouped.select("objid", "txo_id", *grouping.curated_levels(sheet))


def unassigned_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the validated objects that regrouping would drop, by project, level and reason."""
    tables = Catalogue(spark, sf_dir)
    return grouping.unassigned_report(tables.validated(), tables["grouping_sheet"])


def grouping_nesting_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find classes that are split at the next level, which should only merge classes."""
    tables = Catalogue(spark, sf_dir)
    return grouping.find_nesting_conflicts(tables.validated(), tables["grouping_sheet"])


def class_lineages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each class's lineage at every level from the lowest common ancestor of its taxa."""
    tables = Catalogue(spark, sf_dir)
    classes = grouping.classes_by_level(tables["grouping_sheet"]).dropna()
    members = taxon_counts(tables.validated(), tables["taxonomy"]).join(
        classes, "txo_id"
    )
    return inventory.class_inventory(members, "level").drop("n")


def split_quotas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute split sizes per level and class, flagging classes too small to evaluate."""
    tables = Catalogue(spark, sf_dir)
    return (
        tables.validated()
        .groupBy("txo_id")
        .count()
        .join(grouping.classes_by_level(tables["grouping_sheet"]).dropna(), "txo_id")
        .groupBy("level", "taxon")
        .agg(F.sum("count").alias("n"))
        .withColumns(quotas(_DEFAULTS.val_share, _DEFAULTS.test_share))
        .withColumn("train_only", expr("n_train = n"))
    )


def split_by_project(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each object a class and a split using its project's level and split fractions."""
    tables = Catalogue(spark, sf_dir)
    sheet = tables["grouping_sheet"]
    checked_settings = projects.validate_settings(
        tables["project_settings"], sheet, projects.SHARES
    )
    split = projects.split_by_project(
        tables.validated(), sheet, checked_settings.filter("problem is null")
    )
    return split.select("objid", "project_id", "taxon", "set")


def class_split_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label and split the raw objects, then count them by class and split."""
    tables = Catalogue(spark, sf_dir)
    objects = tables.validated()
    class_lookup = grouping.build_class_lookup(
        tables["grouping_sheet"], _DEFAULTS.level
    )
    labels = label_table(
        objects, taxon_counts(objects, tables["taxonomy"]), class_lookup, _DEFAULTS
    )
    return labels.groupBy("taxon", "set", "lineage").agg(count("*").alias("n"))


def final_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the dataset's object count per class, sorted by lineage."""
    tables = Catalogue(spark, sf_dir)
    counts = taxon_counts(tables.validated(), tables["taxonomy"])
    members = counts.join(
        grouping.classes_at(tables["grouping_sheet"], _DEFAULTS.level), "txo_id"
    )
    classes = inventory.class_inventory(members).select("lineage", "taxon", "n")
    folder = run_folder(spark, "inventory") / "inventory.tsv"
    return inventory.with_position(save(inventory.sort_by_lineage(classes), folder))


def inventory_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how the label change feed affects each class between two releases."""
    tables = Catalogue(spark, sf_dir)
    return changes.inventory_changes(
        tables["catalogue_objects"], tables["label_changes"], tables["grouping_sheet"]
    )


def site_class_composition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each site's labelled object count and dominant class, to show geographic bias."""
    return inventory.site_composition(Catalogue(spark, sf_dir).labelled())


def approx_class_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct samples and sites per class, to identify classes with low coverage."""
    return inventory.class_coverage(Catalogue(spark, sf_dir).labelled())
