"""Jobs that write image tables and image folders outside the five pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from driftset.batches import apply_steps
from driftset.functions.paths import image_path
from driftset.operators.joins import LookupTable
from driftset.operators.rasters import decode_step, encode_whole_images
from driftset.settings import ImageSettings
from driftset.sources.files import (
    read_files_step,
    repartition_for_file_io,
    file_task_count,
    write_files,
)
from driftset.sources.folders import Folder
from driftset.sources.versions import Versions, save

# Exported files use no PNG row filters, so larger batches would not speed up decoding.
_READ_BACK_PIXELS = 1 << 20


def save_with_quarantine(images: DataFrame, folder: Folder) -> DataFrame:
    """Write rows in one pass, partitioning those with an ``error`` under ``verdict=quarantined``.

    Returns all rows, read back from storage.
    """
    flagged = images.withColumn(
        "verdict", expr("if(error is null, 'usable', 'quarantined')")
    )
    with Versions(folder).next_version() as version:
        flagged.write.partitionBy("verdict").parquet(version.uri)
    return images.sparkSession.read.schema(flagged.schema).parquet(version.pattern)


def prune_rasters(objects: DataFrame, rasters: DataFrame) -> DataFrame:
    """Filter rasters to the given objects, unless that would need a costly shuffle of pixels."""
    return LookupTable(objects.select("objid"), ["objid"]).thin_out(rasters)


def export_whole_images(
    labelled: DataFrame,
    rasters: DataFrame,
    folder: Folder,
    settings: ImageSettings = ImageSettings(),
) -> DataFrame:
    """Write each labelled object's cropped image to its class folder.

    Returns ``objid``, ``taxon``, ``dest`` and ``length`` of the files. Images are encoded before
    they are joined to the labels, so that only compressed bytes are shuffled. That shuffle also
    keeps encoding and writing in separate tasks, each with a single Python worker.
    """
    files = (
        encode_whole_images(
            prune_rasters(labelled, rasters).select("objid", "image"), settings
        )
        .filter("error is null")
        .repartition(file_task_count(labelled), "objid")
        .join(labelled.select("objid", "taxon"), "objid")
        .select("objid", "taxon", image_path().alias("dest"), "png")
    )
    return save(
        write_files(files, folder, "dest", "png"), folder / "orig_exported.parquet"
    )


def read_exported(exported: DataFrame, folder: Folder) -> DataFrame:
    """Read and decode the file at each ``dest`` in one task, adding ``image`` and ``error``."""
    steps = read_files_step(folder, "dest"), decode_step(_READ_BACK_PIXELS)
    return apply_steps(repartition_for_file_io(exported, "objid"), *steps)
