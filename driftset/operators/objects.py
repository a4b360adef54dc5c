"""Filter, count and check catalogue objects before extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from driftset.functions.cells import is_not_null_or_nan
from driftset.operators.joins import LookupTable, join_salted
from driftset.runtime import checkpoint

VALIDATED = "V"

# Up to this rank, Spark applies the window group limit within each task, before the shuffle.
_SHALLOW_PAGE_LIMIT = 1_000


def validated(
    objects: DataFrame, project_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return objects with a human-validated label, optionally filtered by project."""
    if project_ids is not None:
        objects = objects.filter(col("project_id").isin(*project_ids))
    return objects.filter(col("status") == VALIDATED)


def list_samples(
    samples: DataFrame, project_id: int | None = None, pattern: str = "%"
) -> DataFrame:
    """Filter samples by project and ``LIKE`` name pattern, treating null names as empty."""
    if project_id is not None:
        samples = samples.filter(col("project_id") == project_id)
    return samples.filter(coalesce("name", lit("")).like(pattern))


def filter_by_samples(objects: DataFrame, samples: DataFrame) -> DataFrame:
    """Keep the objects that match a sample on both ``project_id`` and ``sample_id``."""
    join_keys = ["project_id", "sample_id"]
    return LookupTable(samples.select(join_keys), join_keys).join_to(
        objects, "left_semi"
    )


def sample_object_counts(
    samples: DataFrame,
    objects: DataFrame,
    project_id: int | None = None,
    pattern: str = "%",
) -> DataFrame:
    """Return each listed sample with its object counts and its project's validated total.

    The total includes objects without a listed sample, so it shows what fetching sample by sample
    would miss.
    """
    if project_id is not None:
        objects = objects.filter(col("project_id") == project_id)
    sample_counts = checkpoint(
        objects.groupBy("project_id", "sample_id").agg(
            count("*").alias("n_objects"),
            count_if(col("status") == VALIDATED).alias("n_validated"),
        )
    )
    project_counts = sample_counts.groupBy("project_id").agg(
        F.sum("n_validated").alias("project_validated")
    )
    listed_samples = list_samples(samples, project_id, pattern)
    count_cols = ["n_objects", "n_validated", "project_validated"]
    return (
        LookupTable(project_counts, ["project_id"])
        .join_to(listed_samples, spread_by="sample_id")
        .join(sample_counts, ["project_id", "sample_id"], "left")
        .fillna(0, count_cols)
        .select("sample_id", "project_id", "name", *count_cols)
    )


def paginate_objects(objects: DataFrame, start: int, size: int) -> DataFrame:
    """Return a page of each project's objects in objid order, with ``position`` and ``total``.

    The page holds up to ``size`` rows from the zero-based position ``start``.

    This avoids sorting a whole project in one task. For a shallow page, each task emits only its
    top rows. For a deep page, the objects are range-partitioned and only the partitions that
    overlap the page are ranked, each offset by the row count of the preceding ones.
    """
    if start < 0 or size < 0:
        raise ValueError("start and size must not be negative")
    stop = start + size
    if stop <= _SHALLOW_PAGE_LIMIT:
        rank = row_number().over(Window.partitionBy("project_id").orderBy("objid"))
        top_rows = objects.withColumn("_rank", rank).filter(col("_rank") <= stop)
        totals = objects.groupBy("project_id").agg(count("*").alias("total"))
        ranked = top_rows.join(totals, "project_id")
    else:
        keys = ["project_id", "_range"]
        partitioned = objects.repartitionByRange("project_id", "objid")
        partitioned = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
        project_window = Window.partitionBy("project_id")
        range_counts = partitioned.groupBy(keys).count()
        offsets = range_counts.withColumns(
            {
                "_before": F.sum("count").over(project_window.orderBy("_range"))
                - col("count"),
                "total": F.sum("count").over(project_window),
            }
        )
        page_ranges = offsets.filter(
            f"_before < {stop} and _before + count > {start}"
        ).drop("count")
        rank = col("_before") + row_number().over(
            Window.partitionBy(keys).orderBy("objid")
        )
        ranked = (
            LookupTable(page_ranges, keys)
            .join_to(partitioned, "inner")
            .withColumn("_rank", rank)
        )
    other_cols = [name for name in objects.columns if name != "project_id"]
    return ranked.filter(col("_rank").between(start + 1, stop)).select(
        "project_id", expr("_rank - 1L as position"), *other_cols, "total"
    )


def find_catalogue_problems(
    objects: DataFrame, samples: DataFrame, taxonomy: DataFrame, vault_files: DataFrame
) -> DataFrame:
    """Return one row per object and ``problem`` that would make a later stage drop it or fail."""
    taxon_lookup = LookupTable(
        taxonomy.selectExpr("txo_id", "true as has_taxon"), ["txo_id"]
    )
    sample_lookup = LookupTable(
        samples.selectExpr("project_id", "sample_id", "true as has_sample"),
        ["project_id", "sample_id"],
    )
    files = vault_files.selectExpr("path as img_file_name", "true as has_file")
    joined = sample_lookup.join_to(
        taxon_lookup.join_to(join_salted(objects, files, ["img_file_name"]))
    )

    has_coordinates = is_not_null_or_nan("obj_latitude") & is_not_null_or_nan(
        "obj_longitude"
    )
    in_bounds = expr("abs(obj_latitude) <= 90 and abs(obj_longitude) <= 180")
    checks = {
        "no_taxon": expr("txo_id is null"),
        "unknown_taxon": expr("txo_id is not null and has_taxon is null"),
        "unlisted_sample": expr("has_sample is null"),
        "no_file_name": expr("img_file_name is null"),
        "not_in_vault": expr("img_file_name is not null and has_file is null"),
        "no_position": ~has_coordinates,
        "bad_position": has_coordinates & ~in_bounds,
    }
    problems = array(*(when(failed, name) for name, failed in checks.items()))
    exploded = joined.select("objid", explode(problems).alias("problem"), "project_id")
    return exploded.filter("problem is not null")


def find_dominant_taxa(objects: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find taxa with roughly ``min_share`` or more of a project's objects using a top-k sketch.

    The estimation error is less than a quarter of ``min_share`` times the project's object count.
    No taxon that reaches ``min_share`` is missed, and none below half of it is reported.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(20 / min_share)
    return (
        objects.filter("txo_id is not null")
        .groupBy("project_id")
        .agg(
            expr(f"approx_top_k(txo_id, {top_k}, {max_items_tracked})").alias("top"),
            count("*").alias("n_project"),
        )
        .selectExpr("project_id", "inline(top) as (txo_id, n_estimate)", "n_project")
        .filter(col("n_estimate") >= col("n_project") * (0.75 * min_share))
    )
