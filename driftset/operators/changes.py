"""Label change feed. Events may be late or duplicated; the latest change per object wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
    struct,
)

from driftset.operators.grouping import build_class_lookup
from driftset.operators.objects import VALIDATED, validated

# Columns that order an object's changes, and columns that a change overwrites.
VERSION_COLUMNS = ("changed_at", "change_id")
LABEL_COLUMNS = ("status", "txo_id", "txo_display_name")


def latest_by_version(*columns: str) -> Column:
    """Aggregate a group to a struct of the version and ``columns`` of its latest change."""
    return F.max(struct(*VERSION_COLUMNS, *columns))


def get_latest_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest change per object, with ``columns`` (the label columns by default).

    Uses an aggregation instead of a ranking window, so hot keys benefit from map-side partial
    aggregation.
    """
    latest_change = latest_by_version(*columns or LABEL_COLUMNS).alias("change")
    return changes.groupBy("objid").agg(latest_change).select("objid", "change.*")


def apply_changes(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite each object's label with its latest change, even if the new label is null."""
    latest_changes = changes.groupBy("objid").agg(
        latest_by_version(*LABEL_COLUMNS).alias("_change")
    )
    labels = {
        name: expr(f"if(_change is null, {name}, _change.{name})")
        for name in LABEL_COLUMNS
    }
    return (
        objects.join(latest_changes, "objid", "left")
        .withColumns(labels)
        .drop("_change")
    )


def diff_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two label tables, returning ``old_taxon``, ``new_taxon`` and ``action`` per object."""
    action = """
        case
            when old_taxon is null then 'added'
            when new_taxon is null then 'dropped'
            when old_taxon = new_taxon then 'kept'
            else 'moved'
        end
    """
    return (
        before.selectExpr("objid", "taxon as old_taxon")
        .join(after.selectExpr("objid", "taxon as new_taxon"), "objid", "full")
        .withColumn("action", expr(action))
    )


def inventory_changes(
    objects: DataFrame,
    changes: DataFrame,
    grouping_sheet: DataFrame,
    level: str = "level1",
) -> DataFrame:
    """Count each class's objects before and after the changes, and how many it gained and lost."""
    validated_taxon_id = f"if(status = '{VALIDATED}', txo_id, null)"
    before = objects.selectExpr("objid", f"{validated_taxon_id} as old_id")
    after = get_latest_changes(changes, "status", "txo_id").selectExpr(
        "objid", "change_id", f"{validated_taxon_id} as changed_id"
    )
    class_lookup = build_class_lookup(grouping_sheet, level).rows
    exploded_taxa = (
        "explode(array_distinct(array_compact(array(old_taxon, new_taxon))))"
    )
    return (
        before.join(after, "objid", "left")
        .groupBy("old_id", expr("if(change_id is null, old_id, changed_id) as new_id"))
        .agg(count("*").alias("n"))
        .join(class_lookup.toDF("old_id", "old_taxon"), "old_id", "left")
        .join(class_lookup.toDF("new_id", "new_taxon"), "new_id", "left")
        .withColumn("taxon", expr(exploded_taxa))
        .selectExpr(
            "taxon",
            "n",
            "taxon <=> old_taxon as was_in",
            "taxon <=> new_taxon as is_in",
        )
        .groupBy("taxon")
        .agg(
            expr("sum(if(was_in, n, 0)) as n_before"),
            expr("sum(if(is_in, n, 0)) as n_after"),
            expr("sum(if(was_in, 0, n)) as n_gained"),
            expr("sum(if(is_in, 0, n)) as n_lost"),
        )
    )


def rank_annotators(changes: DataFrame, objects: DataFrame) -> DataFrame:
    """Rank annotators within each project by their number of validations not since superseded."""
    current_validations = validated(
        get_latest_changes(changes, "status", "txo_id", "annotator_id")
    )
    project_window = Window.partitionBy("project_id")
    rank_window = project_window.orderBy(desc("n_objects"), "annotator_id")
    return (
        current_validations.filter("annotator_id is not null")
        .join(objects.select("objid", "project_id"), "objid")
        .groupBy("project_id", "annotator_id")
        .agg(count("*").alias("n_objects"), count_distinct("txo_id").alias("n_taxa"))
        .withColumns(
            {
                "share": col("n_objects") / F.sum("n_objects").over(project_window),
                "position": row_number().over(rank_window),
            }
        )
    )
