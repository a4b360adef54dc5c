"""Compute features and output images from original files. Used by every job that measures files.

PNG files are decoded and measured in a single pass, which also stages any JPEG files. Extra passes
through the JVM decoder run only if JPEG files were found. Each input row yields one output row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, isnotnull, isnull

from driftset.batches import Step, apply_steps
from driftset.functions.shape import SHAPE_FEATURES
from driftset.operators.particles import MeasurementPlan
from driftset.operators.rasters import (
    DECODE_AND_CROP_STEP,
    crop_images,
    settings_column,
)
from driftset.runtime import run_folder
from driftset.settings import ImageSettings
from driftset.sources.files import write_files_step
from driftset.sources.folders import Folder, RunFolder
from driftset.sources.jpeg import (
    BGR_TO_RGB_STEP,
    STAGING_KEY_COLUMNS,
    decode_in_rounds,
    stage_jpegs_step,
)
from driftset.sources.vault import Vault


def measure_files(
    files_df: DataFrame,
    settings: ImageSettings | Column = ImageSettings(),
    features: Sequence[str] = SHAPE_FEATURES,
    *,
    read: Callable[..., DataFrame] = apply_steps,
    then: Sequence[Step] = (),
    scratch: Folder | None = None,
) -> DataFrame:
    """Replace each PNG or JPEG ``content`` with ``error`` and the features of its largest particle.

    Null content is reported as ``missing``; empty, truncated or unsupported content as ``unreadable``.
    The result is backed by materialised pixel aggregates, so reusing it does not reprocess images.

    Args:
        read: Applies steps to the rows, first loading their content if it is not already present.
        then: Additional steps to apply once the pixel aggregates have been computed.
        scratch: An empty folder for the result. Defaults to a new one in the shared scratch space.
    """
    spark = files_df.sparkSession
    plan = MeasurementPlan(features)
    scratch = scratch or run_folder(spark, "measured")
    output_dir = scratch / "rows"
    metrics = Observation()

    with RunFolder(scratch, "jpeg") as staging:
        steps = stage_jpegs_step(staging), DECODE_AND_CROP_STEP, plan.step, *then
        first_pass_df = read(
            files_df.withColumn("settings", settings_column(settings)), *steps
        )
        first_pass_df.observe(
            metrics, count(STAGING_KEY_COLUMNS[0]).alias("jpegs")
        ).write.parquet(output_dir.uri)

        def read_output() -> DataFrame:
            return spark.read.schema(first_pass_df.schema).parquet(output_dir.pattern)

        if metrics.get["jpegs"]:
            jpegs_df = (
                read_output()
                .filter(isnotnull(STAGING_KEY_COLUMNS[0]))
                .drop("error", *plan.sums)
            )
            for rasters_df in decode_in_rounds(jpegs_df, staging):
                steps = BGR_TO_RGB_STEP, plan.step, *then
                sums_df = apply_steps(crop_images(rasters_df, settings), *steps)
                sums_df.write.mode("append").parquet(output_dir.uri)
    return plan.finish(
        read_output().filter(isnull(STAGING_KEY_COLUMNS[0])).drop(*STAGING_KEY_COLUMNS)
    )


def process_originals(
    pending: DataFrame,
    vault: Vault,
    folder: Folder,
    settings: ImageSettings | Column,
    features: Sequence[str] = SHAPE_FEATURES,
    then: Sequence[Step] = (),
    scratch: Folder | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Measure each row's original and write its output image to ``dest`` under ``folder``.

    Args:
        in_place: Overwrite existing image files in place. The caller must track interrupted writes.
    """
    steps = [write_files_step(folder, "dest", "png", in_place), *then]
    measured_df = measure_files(
        pending,
        settings,
        [*features, "png"],
        read=vault.attach,
        then=steps,
        scratch=scratch,
    )
    return measured_df.drop("failure", "length")
