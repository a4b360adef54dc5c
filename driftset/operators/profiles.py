"""Summary statistics for a dataset's native and measured features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from driftset.functions.cells import literal, number, struct_array_sql
from driftset.operators.free_fields import FreeField


def class_shape_profile(particles: DataFrame) -> DataFrame:
    """Summarise particle area, intensity and eccentricity per class.

    Areas are integers bounded by the image size, so a class of any size aggregates to a small
    histogram. The exact median is computed from the histogram, without sorting the particles.

    Args:
        particles: Rows of ``taxon``, ``area``, ``mean_intensity`` and ``eccentricity``.
    """
    histogram = particles.groupBy("taxon", "area").agg(
        count("*").alias("size"),
        F.sum("mean_intensity").alias("intensity"),
        F.sum("eccentricity").alias("eccentricity"),
    )
    window = Window.partitionBy("taxon")
    cumulative = histogram.withColumns(
        {
            "total": F.sum("size").over(window),
            "last_rank": F.sum("size").over(window.orderBy("area")),
            "centre": expr("sum(size * double(area))").over(window)
            / F.sum("size").over(window),
        }
    )
    lower_median = "min(area) filter (where 2 * last_rank >= total)"
    upper_median = "min(area) filter (where 2 * last_rank > total)"
    return cumulative.groupBy("taxon").agg(
        expr("sum(size) as n"),
        expr("max(centre) as mean_area"),
        expr(
            "sqrt(try_divide(sum(size * pow(area - centre, 2)), sum(size) - 1)) as sd_area"
        ),
        expr(f"({lower_median} + {upper_median}) / 2 as median_area"),
        expr("sum(intensity) / sum(size) as mean_intensity"),
        expr("sum(eccentricity) / sum(size) as mean_eccentricity"),
    )


def area_agreement(
    objects: DataFrame, particles: DataFrame, field: str = "area"
) -> DataFrame:
    """Compare the instrument's area in ``free[field]`` with the measured ``area``, per project.

    A pair is discordant if one value exceeds twice the other.
    """
    with_native_area = objects.withColumn("native", number(f"free[{literal(field)}]"))
    correlation_sql = """
        if(min(native) < max(native) and min(area) < max(area),
           try_divide(covar_pop(native, area), stddev_pop(native) * stddev_pop(area)),
           null)
    """
    return (
        with_native_area.filter("native > 0")
        .join(particles.select("objid", "area"), "objid")
        .groupBy("project_id")
        .agg(
            count("*").alias("n"),
            expr("sum(area) / sum(native)").alias("area_ratio"),
            expr(correlation_sql).alias("correlation"),
            expr("count_if(native > 2 * area or area > 2 * native)").alias(
                "n_discordant"
            ),
        )
    )


def feature_quantiles(
    labelled: DataFrame, fields: Sequence[FreeField], accuracy: int = 1000
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of each numeric field within each class.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    Every field has its own sketch in one row per class, so the values are never exploded.
    """
    values = labelled.selectExpr(
        "taxon", *(f"{f.sql} as value_{i}" for i, f in enumerate(fields))
    )
    percentile_args = f"array(0.05d, 0.5d, 0.95d), {accuracy}"
    summaries = (
        (
            literal(field.name),
            f"count(value_{i})",
            f"percentile_approx(value_{i}, {percentile_args})",
        )
        for i, field in enumerate(fields)
    )
    return (
        values.groupBy("taxon")
        .agg(
            expr(
                struct_array_sql("name string, n bigint, at array<double>", summaries)
            ).alias("fields")
        )
        .selectExpr("taxon", "inline(fields)")
        .filter("n > 0")
        .selectExpr(
            "taxon", "name", "n", "at[0] as p05", "at[1] as p50", "at[2] as p95"
        )
    )
