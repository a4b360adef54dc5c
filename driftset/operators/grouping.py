"""Map fine-grained taxa to classes using the curators' grouping sheet.

The sheet has a row per taxon ``id`` and a column per grouping level. It is edited by hand, so it
can contain padded cells and duplicate ids. A taxon has a class at a level only if its rows
contain exactly one distinct class for that level.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from driftset.functions.cells import (
    identifier,
    literal,
    struct_array_sql,
    clean_cell_sql,
)
from driftset.operators.joins import LookupTable
from driftset.settings import LEVEL_NAME

# Sheet columns that are copied from the inventory rather than edited by curators.
_INVENTORY_COLUMNS = ("lineage", "id", "level0", "n0")


def curated_levels(sheet: DataFrame) -> list[str]:
    """Return the sheet's grouping levels from finest to coarsest, excluding ``level0``."""
    levels = filter(LEVEL_NAME.fullmatch, set(sheet.columns) - set(_INVENTORY_COLUMNS))
    return sorted(levels, key=lambda level: int(level.removeprefix("level")))


def require_level(sheet: DataFrame, level: str) -> None:
    if level not in sheet.columns or not LEVEL_NAME.fullmatch(level):
        raise ValueError(
            f"unknown grouping level {level!r}; the sheet has {curated_levels(sheet)}"
        )


def _unanimous_class(level: str) -> Column:
    cell_sql = clean_cell_sql(level)
    return expr(f"if(min({cell_sql}) = max({cell_sql}), min({cell_sql}), null)")


def _has_conflict_sql(level: str) -> str:
    cell_sql = clean_cell_sql(level)
    return f"min({cell_sql}) is distinct from max({cell_sql})"


def validate_sheet(sheet: DataFrame) -> DataFrame:
    """Return one row per id with its class at each level, ``n_rows`` and a ``verdict``."""
    levels = curated_levels(sheet)
    conflict_sql = " or ".join(map(_has_conflict_sql, levels)) or "false"
    verdict_sql = f"if({conflict_sql}, 'conflict', if(count(*) > 1, 'repeated', 'ok'))"
    return (
        sheet.filter("id is not null")
        .groupBy("id")
        .agg(
            *(_unanimous_class(level).alias(level) for level in levels),
            count("*").alias("n_rows"),
            expr(verdict_sql).alias("verdict"),
        )
    )


def sheet_problems(sheet: DataFrame) -> DataFrame:
    """Return the raw sheet rows with a missing id or a conflict, flagged in ``problem``."""
    conflicts = (
        validate_sheet(sheet).filter("verdict = 'conflict'").select("id", "verdict")
    )
    problem = expr("if(id is null, 'no_id', verdict)")
    flagged = (
        sheet.drop("verdict")
        .join(conflicts, "id", "left")
        .withColumn("problem", problem)
    )
    return flagged.filter("problem is not null").drop("verdict")


def require_unique_ids(sheet: DataFrame) -> None:
    """Raise ``ValueError`` if the sheet has duplicate ids, even if their classes agree."""
    duplicate_stats = (
        validate_sheet(sheet).filter("n_rows > 1").agg(count("*"), F.min("id"))
    )
    n_duplicates, example_id = duplicate_stats.first()
    if n_duplicates:
        raise ValueError(
            f"the grouping sheet repeats {n_duplicates} ids, such as {example_id}"
        )


def classes_by_level(sheet: DataFrame) -> DataFrame:
    """Unpivot to one row per ``txo_id`` and ``level``, with ``taxon`` and a ``disputed`` flag."""
    cells = sheet.filter("id is not null").unpivot(
        "id", curated_levels(sheet), "level", "cell"
    )
    return cells.groupBy(col("id").alias("txo_id"), "level").agg(
        _unanimous_class("cell").alias("taxon"),
        expr(_has_conflict_sql("cell")).alias("disputed"),
    )


def classes_at(sheet: DataFrame, level: str) -> DataFrame:
    """Return ``txo_id`` and ``taxon`` for the taxa that have a class at ``level``."""
    require_level(sheet, level)
    classes = sheet.groupBy(col("id").alias("txo_id")).agg(
        _unanimous_class(level).alias("taxon")
    )
    return classes.dropna()


def build_class_lookup(sheet: DataFrame, level: str) -> LookupTable:
    """Build a lookup table from ``txo_id`` to its ``taxon`` at ``level``."""
    return LookupTable(classes_at(sheet, level), ["txo_id"])


def assign_classes(
    objects: DataFrame, sheet: DataFrame, level: str = "level1"
) -> DataFrame:
    """Add each object's class at ``level`` as ``taxon``, dropping objects that have none."""
    return build_class_lookup(sheet, level).join_to(objects, "inner")


def apply_grouping(objects: DataFrame, sheet: DataFrame) -> DataFrame:
    """Add a nullable class column per level, without dropping or duplicating objects."""
    classes = validate_sheet(sheet).selectExpr("id as txo_id", *curated_levels(sheet))
    return LookupTable(classes, ["txo_id"]).join_to(objects)


def assign_project_classes(
    objects: DataFrame, sheet: DataFrame, settings: DataFrame
) -> DataFrame:
    """Join objects to their project's ``settings`` and the ``taxon`` at its ``grouping_level``."""
    classes = classes_by_level(sheet).selectExpr(
        "txo_id", "level as grouping_level", "taxon"
    )
    with_settings = LookupTable(settings, ["project_id"]).join_to(objects, "inner")
    return LookupTable(classes.dropna(), ["txo_id", "grouping_level"]).join_to(
        with_settings, "inner"
    )


def refresh_grouping(inventory: DataFrame, sheet: DataFrame) -> DataFrame:
    """Rebuild the sheet from a new inventory, carrying over the curated columns.

    New taxa get empty cells, and taxa missing from the inventory are dropped. Duplicate rows are
    kept so that curators can review and fix them.
    """
    curated_cols = [
        identifier(name) for name in sheet.columns if name not in _INVENTORY_COLUMNS
    ]
    cells = sheet.selectExpr(
        "id", *(f"{clean_cell_sql(name)} as {name}" for name in curated_cols)
    )
    return inventory.join(cells, "id", "left").select(
        *_INVENTORY_COLUMNS, *curated_cols
    )


def unassigned_report(objects: DataFrame, sheet: DataFrame) -> DataFrame:
    """Count the objects that regrouping keeps and drops, by project, level and drop reason."""
    counts = objects.groupBy("project_id", "txo_id").agg(count("*").alias("n"))
    conditions = {
        "n_before": "true",
        "n_after": "taxon is not null",
        "n_not_in_sheet": "disputed is null",
        "n_blank": "taxon is null and not disputed",
        "n_conflict": "disputed",
    }
    return (
        counts.withColumn("level", explode(lit(curated_levels(sheet))))
        .join(classes_by_level(sheet), ["txo_id", "level"], "left")
        .groupBy("project_id", "level")
        .agg(
            *(
                expr(f"sum(if({cond}, n, 0)) as {name}")
                for name, cond in conditions.items()
            )
        )
    )


def find_nesting_conflicts(objects: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return classes whose objects span multiple classes at the next level, with object counts."""
    level_pairs_sql = struct_array_sql(
        "level string, taxon string, coarser_taxon string",
        (
            (literal(finer), finer, coarser)
            for finer, coarser in pairwise(curated_levels(sheet))
        ),
    )
    return (
        objects.groupBy(col("txo_id").alias("id"))
        .count()
        .join(validate_sheet(sheet), "id")
        .selectExpr(f"inline({level_pairs_sql})", "count")
        .dropna()
        .groupBy("level", "taxon", "coarser_taxon")
        .agg(F.sum("count").alias("n"))
        .withColumn("_parents", count("*").over(Window.partitionBy("level", "taxon")))
        .filter("_parents > 1")
        .drop("_parents")
    )
