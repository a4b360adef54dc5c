"""Segment and measure the particle in each image, in one pass and without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from driftset.batches import BatchStep, Columns, apply_steps, map_batches
from driftset.functions.cells import identifier
from driftset.functions.shape import FORMULAS, MOMENT_ORDERS, SHAPE_FEATURES
from driftset.operators.rasters import crop_images, mosaic_step
from driftset.pixels.mosaic import Mosaic, compatible_groups
from driftset.pixels.regions import Particles, Regions
from driftset.settings import ImageSettings


def _bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


# Output columns and SQL types of each pixel aggregation.
_PIXEL_AGGREGATES: dict[Callable[[Particles], Columns], dict[str, str]] = {
    Particles.size: {
        "label": "int",
        "n_regions": "int",
        **_bigint_columns("n_pixels", "n_foreground"),
    },
    Particles.intensity: _bigint_columns(
        "darkness_sum", "darkness_min", "darkness_max"
    ),
    Particles.colour: {
        "channels": "int",
        **_bigint_columns("red_sum", "green_sum", "blue_sum"),
    },
    Particles.moments: {f"mu_{p}_{q}": "double" for p, q in MOMENT_ORDERS},
    Particles.weighted_moments: {
        f"weighted_mu_{p}_{q}": "double" for p, q in MOMENT_ORDERS
    },
    Particles.outline: _bigint_columns(
        "n_border", "n_straight", "n_diagonal", "n_bent"
    ),
    Particles.holes: _bigint_columns("n_holes", "n_enclosed"),
    Particles.hull: _bigint_columns("n_in_hull"),
    Particles.saved_image: {"png": "binary", "saved_pixels": "bigint"},
}
_AGGREGATE_TYPES = {
    name: dtype
    for columns in _PIXEL_AGGREGATES.values()
    for name, dtype in columns.items()
}


def _resolve_dependencies(features: Iterable[str]) -> set[str]:
    """Return the known features and all formulas and pixel aggregates they depend on."""
    required = set()
    for name in features:
        if name in FORMULAS or name in _AGGREGATE_TYPES:
            required |= {name} | _resolve_dependencies(
                re.findall(r"\w+", FORMULAS.get(name, ""))
            )
    return required


class MeasurementPlan:
    """The minimal set of pixel aggregations and formulas needed for the requested features.

    Args:
        features: Names from :data:`driftset.functions.shape.FORMULAS`; ``label``, ``n_regions``,
            ``n_foreground`` and ``n_border``; ``png``, the image that a dataset stores, with its
            ``channels`` and ``saved_pixels``.
    """

    def __init__(self, features: Sequence[str]) -> None:
        required = _resolve_dependencies([*features, "n_pixels"])
        if unknown := [name for name in features if name not in required]:
            raise ValueError(f"unknown features: {', '.join(unknown)}")
        self._features = list(features)
        self._looks = [
            agg_fn
            for agg_fn, columns in _PIXEL_AGGREGATES.items()
            if required & columns.keys()
        ]
        self.sums = {
            name: dtype for name, dtype in _AGGREGATE_TYPES.items() if name in required
        }
        self._formulas = {
            name: formula for name, formula in FORMULAS.items() if name in required
        }

    @property
    def step(self) -> BatchStep:
        """The batch step that replaces a cropped ``image`` with pixel aggregates, null if blank."""
        return mosaic_step(
            self._pixel_sums, ", ".join(map(" ".join, self.sums.items()))
        )

    def finish(self, df: DataFrame) -> DataFrame:
        """Replace the pixel aggregates with the features, omitting any consumed by a later step."""
        df = df.drop(*self._formulas.keys() & df.columns)
        passthrough_cols = [
            name for name in df.columns if name not in {*self.sums, "error"}
        ]
        derived = df.selectExpr(
            "*", *(f"{sql} as {name}" for name, sql in self._formulas.items())
        )
        available_cols = {*df.columns, *self._formulas}
        return derived.selectExpr(
            *map(identifier, passthrough_cols),
            "coalesce(error, if(n_pixels is null, 'blank', null)) as error",
            *(name for name in self._features if name in available_cols),
        )

    def _pixel_sums(self, mosaic: Mosaic) -> Columns:
        particles = Particles(Regions(mosaic))
        aggregates = {
            name: values
            for agg_fn in self._looks
            for name, values in agg_fn(particles).items()
        }
        is_blank = aggregates["n_pixels"] == 0
        return {name: pa.array(aggregates[name], mask=is_blank) for name in self.sums}


def measure_particles(
    rasters: DataFrame,
    settings: ImageSettings | Column = ImageSettings(),
    features: Sequence[str] = SHAPE_FEATURES,
) -> DataFrame:
    """Replace each ``image`` with an ``error`` column and the features of its largest region.

    Features are null when ``error`` is set. An image without foreground gets the error ``blank``.

    Args:
        settings: Settings shared by all rows, or a struct column of per-row settings.
        features: Any feature names supported by :class:`MeasurementPlan`.
    """
    plan = MeasurementPlan(features)
    return plan.finish(apply_steps(crop_images(rasters, settings), plan.step))


def particle_features(
    rasters: DataFrame,
    features: Sequence[str] = SHAPE_FEATURES,
    settings: ImageSettings = ImageSettings(),
) -> DataFrame:
    """Run :func:`measure_particles` and keep only the successfully measured images."""
    return (
        measure_particles(rasters, settings, features)
        .filter("error is null")
        .drop("error")
    )


def particle_regions(
    rasters: DataFrame, settings: ImageSettings = ImageSettings()
) -> DataFrame:
    """Return the area and bounding box of each 8-connected foreground region per ``objid``."""

    def extract_regions(batch: pa.RecordBatch) -> Iterator[Columns]:
        for group in compatible_groups(batch):
            regions = Regions(Mosaic(group))
            yield {"objid": group["objid"].take(regions.picture), **regions.table()}

    return map_batches(
        crop_images(rasters.select("objid", "image"), settings),
        extract_regions,
        "objid bigint, label int, area bigint,"
        " min_row int, min_col int, box_height int, box_width int",
    )


def threshold_sweep(
    rasters: DataFrame,
    objects: DataFrame,
    thresholds: Sequence[int],
    settings: ImageSettings = ImageSettings(),
) -> DataFrame:
    """Compute segmentation statistics per project and candidate threshold.

    Each image is sent to a Python worker once and segmented there at every threshold; only the
    resulting counts are joined to the objects.
    """
    count_cols = ("n_pixels", "n_regions", "n_foreground")

    def segment_at_thresholds(batch: pa.RecordBatch) -> Iterator[Columns]:
        for group in compatible_groups(batch):
            mosaic = Mosaic(group)
            for threshold in set(thresholds):
                mosaic.settings = replace(mosaic.settings, threshold=threshold)
                sizes = Particles(Regions(mosaic)).size()
                yield {
                    "objid": group["objid"],
                    "threshold": [threshold] * len(group),
                    **sizes,
                }

    valid_images = crop_images(rasters.select("objid", "image"), settings).filter(
        "error is null"
    )
    schema = "objid bigint, threshold int, " + ", ".join(
        f"{name} bigint" for name in count_cols
    )
    return (
        map_batches(valid_images, segment_at_thresholds, schema)
        .join(objects.select("objid", "project_id"), "objid")
        .groupBy("project_id", "threshold")
        .agg(
            count("*").alias("n_images"),
            expr("count_if(n_pixels = 0)").alias("n_blank"),
            F.sum("n_regions").alias("n_regions"),
            F.sum("n_foreground").alias("foreground_pixels"),
            F.sum("n_pixels").alias("particle_pixels"),
        )
    )
