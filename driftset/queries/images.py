"""Queries that run each step from image decoding to particle extraction on a table of images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from driftset.catalogue import Catalogue
from driftset.functions.shape import SHAPE_FEATURES
from driftset.operators import particles, rasters
from driftset.plans import rasters as raster_jobs
from driftset.plans.originals import measure_files
from driftset.runtime import run_folder
from driftset.settings import ImageSettings
from driftset.sources.versions import save


def decode_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every vault file and store its raster, quarantining files that fail to decode."""
    files = Catalogue(spark, sf_dir).pictures("vault_files").select("path", "content")
    stored = raster_jobs.save_with_quarantine(
        rasters.decode_images(files), run_folder(spark, "decoded")
    )
    height, width, digest = rasters.image_fingerprint()
    return stored.select("path", "error", height, width, "image.channels", digest)


def clean_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store rasters preprocessed for segmentation: one channel, cropped, decornered, inverted."""
    images = Catalogue(spark, sf_dir).pictures()
    cleaned = rasters.clean_images(images, ImageSettings(decorner=True))
    stored = raster_jobs.save_with_quarantine(cleaned, run_folder(spark, "cleaned"))
    height, width, digest = rasters.image_fingerprint()
    valid_df = stored.filter("verdict = 'usable'")
    return valid_df.select("objid", height, width, "n_whitened", "pixel_sum", digest)


def threshold_masks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dimensions, pixel count and digest of each valid raster's foreground mask."""
    masks = rasters.compute_foreground_masks(
        Catalogue(spark, sf_dir).pictures()
    ).filter("error is null")
    height, width, digest = rasters.image_fingerprint("mask", "mask_sha256")
    return masks.select("objid", height, width, "n_foreground", digest)


def close_masks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a morphological closing of radius 2 to each foreground mask to reconnect thin parts."""
    images = Catalogue(spark, sf_dir).pictures()
    masks = rasters.compute_foreground_masks(
        images, ImageSettings(dilate_erode=2)
    ).filter("error is null")
    digest = sha2("mask.data", 256).alias("mask_sha256")
    return masks.select("objid", "n_foreground", "n_dilated", "n_closed", digest)


def particle_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the area and bounding box of every connected foreground region in each raster."""
    return particles.particle_regions(Catalogue(spark, sf_dir).pictures())


def largest_particle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raster's largest region and its fraction of the foreground."""
    features = ["label", "area", "n_regions", "foreground_share"]
    return particles.particle_features(Catalogue(spark, sf_dir).pictures(), features)


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare segmentation results for five candidate thresholds on each project's rasters."""
    tables = Catalogue(spark, sf_dir)
    return particles.threshold_sweep(
        tables.pictures(), tables["catalogue_objects"], thresholds=(2, 4, 10, 20, 40)
    )


def particle_cutouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store each particle as a PNG on a white background and fingerprint the decoded output."""
    cutouts = particles.particle_features(Catalogue(spark, sf_dir).pictures(), ["png"])
    stored = save(cutouts, run_folder(spark, "cutouts") / "cutouts.parquet")
    decoded = rasters.decode_images(stored.withColumnRenamed("png", "content"))
    return decoded.select("objid", *rasters.image_fingerprint())


def export_whole_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each labelled object's cropped image to its class folder and read it back."""
    tables = Catalogue(spark, sf_dir)
    folder = run_folder(spark, "pictures")
    exported = raster_jobs.export_whole_images(
        tables.labelled(), tables.pictures(), folder
    )
    decoded = raster_jobs.read_exported(exported, folder)
    return decoded.select("objid", "taxon", "dest", *rasters.image_fingerprint())


def measure_colour_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment, measure and extract the particle in every vault file, keeping all channels.

    A pixel's intensity comes from its darkest channel, so a particle that is pale in red is still
    detected. ``mean_red``, ``mean_green`` and ``mean_blue`` give its darkness in each channel.
    """
    files = Catalogue(spark, sf_dir).pictures("vault_files").select("path", "content")
    colour_cols = ["mean_red", "mean_green", "mean_blue"]
    features = [*SHAPE_FEATURES, *colour_cols, "png", "channels", "saved_pixels"]
    measured = measure_files(files, ImageSettings(grayscale=False), features)
    stored = raster_jobs.save_with_quarantine(measured, run_folder(spark, "colour"))
    output_cols = [
        "area",
        "perimeter",
        "solidity",
        "mean_intensity",
        *colour_cols,
        "saved_pixels",
    ]
    return stored.select("path", "error", "channels", *output_cols)
