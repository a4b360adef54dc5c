"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftset.catalogue import Catalogue
from driftset.runtime import run_folder
from driftset.streaming.jobs import stream_job


def _run_stream_to_completion(name: str, spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_job(
        name, Catalogue(spark, sf_dir), run_folder(spark, "stream")
    ).catch_up()


def stream_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append validated objects to a table as they arrive, enriched with lineage and class."""
    return _run_stream_to_completion("extraction", spark, sf_dir)


def stream_class_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each class's object count and lineage as objects arrive."""
    return _run_stream_to_completion("class_inventory", spark, sf_dir)


def stream_current_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each object's latest label, handling late and duplicate events."""
    return _run_stream_to_completion("current_labels", spark, sf_dir)


def stream_daily_validations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count validations per day and class, to monitor class growth before the next release."""
    return _run_stream_to_completion("daily_validations", spark, sf_dir)


def stream_fetch_originals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store each validated object's original image once, whether object or image arrives first."""
    return _run_stream_to_completion("fetch_originals", spark, sf_dir)


def stream_measure_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure files as they arrive in the vault, so that features are ready before labelling."""
    measured = _run_stream_to_completion("measure_images", spark, sf_dir)
    return measured.select(
        "path", "error", "area", "mean_intensity", "perimeter", "solidity"
    )
