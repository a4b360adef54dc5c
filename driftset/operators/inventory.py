"""Inventories of a dataset's taxa, classes and sampling sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    row_number,
    when,
    xxhash64,
)

from driftset.functions.cells import is_not_null_or_nan
from driftset.functions.lineage import class_lineage, lowest_common_ancestor

# 2 ** 14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_SKETCH_LG_K = 14


def raw_inventory(counts: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the inventory used to define classes: ``lineage``, ``id``, ``level0`` and ``n0``.

    Args:
        counts: Object counts ``n`` by ``lineage``, ``txo_id`` and ``txo_display_name``. Rows with
            a null in any of the three are dropped.
        extra_cols: Additional columns to keep.
    """
    return counts.selectExpr(
        *extra_cols, "lineage", "txo_id as id", "txo_display_name as level0", "n as n0"
    ).dropna()


def class_inventory(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Return the count ``n``, lowest ``common`` ancestor and class ``lineage`` per ``taxon``.

    Args:
        counts: Object counts ``n`` by ``taxon`` and original ``lineage``, or at a finer grain.
        group_cols: Additional columns to group by.
    """
    return (
        counts.groupBy(*group_cols, "taxon")
        .agg(F.sum("n").alias("n"), lowest_common_ancestor("lineage").alias("common"))
        .withColumn("lineage", class_lineage(col("common"), "taxon"))
    )


def sort_by_lineage(inventory: DataFrame) -> DataFrame:
    """Sort a class or taxon inventory by lineage in one partition, for single-file output."""
    tiebreaker = "taxon" if "taxon" in inventory.columns else "id"
    return inventory.repartition(1).sortWithinPartitions("lineage", tiebreaker)


def with_position(inventory: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` in lineage order.

    The unpartitioned window is safe because there are no more classes than sheet rows.
    """
    return inventory.withColumn(
        "position", row_number().over(Window.orderBy("lineage", "taxon"))
    )


def _has_coordinates() -> Column:
    return is_not_null_or_nan("obj_latitude") & is_not_null_or_nan("obj_longitude")


def _with_site_coordinates(objects: DataFrame) -> DataFrame:
    geolocated = objects.filter(_has_coordinates())
    return geolocated.withColumnsRenamed(
        {"obj_latitude": "lat", "obj_longitude": "lon"}
    )


def sampling_sites(objects: DataFrame) -> DataFrame:
    """Return the distinct ``lat`` and ``lon`` pairs of objects that have both coordinates."""
    return _with_site_coordinates(objects).select("lat", "lon").distinct()


def count_by_grid_cell(objects: DataFrame, cells_per_degree: int) -> DataFrame:
    """Count sites and objects per cell of a global grid with its origin in the north-west.

    Out-of-range coordinates are excluded.
    """
    row_sql = f"int(least(floor((90 - lat) * {cells_per_degree}), {180 * cells_per_degree - 1})) as map_row"
    col_sql = f"int(least(floor((lon + 180) * {cells_per_degree}), {360 * cells_per_degree - 1})) as map_col"
    return (
        _with_site_coordinates(objects)
        .filter("abs(lat) <= 90 and abs(lon) <= 180")
        .groupBy("lat", "lon")
        .count()
        .groupBy(expr(row_sql), expr(col_sql))
        .agg(count("*").alias("n_sites"), F.sum("count").alias("n"))
    )


def site_composition(labelled: DataFrame) -> DataFrame:
    """Return each site's object count, class count and top class, breaking ties by name."""
    return (
        _with_site_coordinates(labelled)
        .groupBy("lat", "lon", "taxon")
        .count()
        .groupBy("lat", "lon")
        .agg(
            F.sum("count").alias("n"),
            count("*").alias("n_classes"),
            expr("min_by(taxon, struct(-count, taxon))").alias("top_taxon"),
            expr("max(count) / sum(count)").alias("top_share"),
        )
    )


def class_coverage(labelled: DataFrame) -> DataFrame:
    """Estimate the distinct samples and sites per class using fixed-size HyperLogLog sketches."""

    def approx_distinct(column: Column | str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_LG_K))

    site_hash = when(_has_coordinates(), xxhash64("obj_latitude", "obj_longitude"))
    return labelled.groupBy("taxon").agg(
        count("*").alias("n"),
        approx_distinct("sample_id").alias("n_samples"),
        approx_distinct(site_hash).alias("n_sites"),
    )
