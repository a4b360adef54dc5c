"""Transformations for DataFrames with one image per row.

Images are stored in the ``image`` column: a struct of ``height``, ``width``, ``channels`` and
``data``, with one byte per value, rows ordered top to bottom and channels interleaved. An invalid
image never fails a job. Its row is kept, with the reason in ``error``. None of these
transformations triggers a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, sha2
from pyspark.sql.types import StructType

from driftset.batches import BatchStep, Columns, apply_steps, batch_by_size
from driftset.pixels import png
from driftset.pixels.mosaic import WHITE, Mosaic, compatible_groups
from driftset.settings import ImageSettings

IMAGE_TYPE = "struct<height: int, width: int, channels: int, data: binary>"

# Compressed size is a poor estimate of memory usage, so batches are limited by pixel count.
_MAX_DECODED_PIXELS = 1 << 23

_IMAGE_ERROR_SQL = """
    case
        when (image.height >= 0 and image.width > 0 and image.channels > 0
              and length(image.data)
                  = try_multiply(bigint(image.height) * image.width, image.channels)) is not true
            then 'unreadable'
        when image.height <= settings.crop then 'too_short'
    end
"""
# Rows with an error get a single white pixel as a placeholder, so tasks need no separate code path.
_WHITE_PIXEL = np.full((1, 1, 1), WHITE, np.uint8)
_CROP_SQL = """
    if(error is null,
       struct(image.height - settings.crop as height, image.width, image.channels,
              left(image.data, (image.height - settings.crop) * image.width * image.channels)
                  as data),
       struct(1 as height, 1 as width, 1 as channels, X'FF' as data))
"""


def _to_image_array(images: Sequence[np.ndarray | None]) -> pa.StructArray:
    shapes = np.array(
        [(0, 0, 0) if img is None else img.shape for img in images], np.int32
    )
    data = pa.array(
        [None if img is None else img.tobytes() for img in images], pa.binary()
    )
    return pa.StructArray.from_arrays(
        [*shapes.T, data], ["height", "width", "channels", "data"], mask=data.is_null()
    )


def _decode_batch(
    batch: pa.RecordBatch,
    at_once: int = _MAX_DECODED_PIXELS,
    crops: Iterable[int] = repeat(0),
) -> tuple[list[np.ndarray | None], list[str | None]]:
    """Decode the leading rows that fit within the pixel limit; return their images and errors."""
    all_contents = (content.as_py() for content in batch["content"])
    contents = next(batch_by_size(all_contents, png.declared_pixels, at_once))
    images = png.decode_all(contents, crops)
    return images, [
        "missing" if content is None else "unreadable" if image is None else None
        for content, image in zip(contents, images)
    ]


def _decode_uncropped(batch: pa.RecordBatch, at_once: int) -> Columns:
    images, errors = _decode_batch(batch, at_once)
    return {"image": _to_image_array(images), "error": errors}


def _decode_cropped(batch: pa.RecordBatch) -> Columns:
    settings = pa.RecordBatch.from_struct_array(batch["settings"]).to_pandas(
        use_threads=False
    )
    is_grayscale = np.broadcast_to(
        settings.get("grayscale", ImageSettings.grayscale), len(batch)
    )
    images, errors = _decode_batch(batch, crops=settings["crop"].tolist())
    for i, image in enumerate(images):
        if errors[i] or not len(image):
            images[i], errors[i] = _WHITE_PIXEL, errors[i] or "too_short"
        elif image.shape[2] > 1 and is_grayscale[i]:
            # Drop unused channels so that a colour image can share a mosaic with grayscale ones.
            images[i] = image[:, :, :1]
    return {"image": _to_image_array(images), "error": errors}


def decode_step(at_once: int = _MAX_DECODED_PIXELS) -> BatchStep:
    """Build the step for :func:`decode_images`, decoding about ``at_once`` pixels at a time."""
    decode = partial(_decode_uncropped, at_once=at_once)
    return BatchStep(decode, f"image {IMAGE_TYPE}, error string", drop=["content"])


# Combines decode_images and crop_images in one Python step. Requires ``content`` and ``settings``.
DECODE_AND_CROP_STEP = replace(decode_step(), compute=_decode_cropped)


def decode_images(files_df: DataFrame) -> DataFrame:
    """Decode ``content``, replacing it with ``image`` and ``error`` columns.

    8-bit PNGs decode to their stored values, and palette images are expanded to RGB. ``error`` is
    ``missing`` for null content and ``unreadable`` for anything else that cannot be decoded.
    """
    return apply_steps(files_df, decode_step())


def settings_column(settings: ImageSettings | Column) -> Column:
    """Convert settings to a struct column.

    A column is assumed to be a struct already and is returned unchanged. Any fields it omits fall
    back to their defaults.
    """
    if isinstance(settings, Column):
        return settings
    fields = ", ".join(f"{value} as {name}" for name, value in asdict(settings).items())
    return expr(f"struct({fields})")


def crop_images(images_df: DataFrame, settings: ImageSettings | Column) -> DataFrame:
    """Validate each image, crop its bottom rows and add its ``settings`` column.

    An image whose dimensions do not match its data is marked ``unreadable``, and one with no rows
    left after cropping is marked ``too_short``. An existing ``error`` is preserved. Cropping runs
    in the JVM, so the scale bars are never serialized to Python.

    Args:
        settings: Settings shared by all rows, or a struct column of per-row settings.
    """
    error_sql = (
        f"coalesce(error, {_IMAGE_ERROR_SQL})"
        if "error" in images_df.columns
        else _IMAGE_ERROR_SQL
    )
    return (
        images_df.withColumn("settings", settings_column(settings))
        .withColumn("error", expr(error_sql))
        .withColumn("image", expr(_CROP_SQL))
    )


def mosaic_step(compute: Callable[[Mosaic], Columns], output_schema: str) -> BatchStep:
    """Build a step that replaces a cropped ``image`` with the columns returned by ``compute``."""
    return BatchStep(
        lambda batch: compute(Mosaic(batch)),
        output_schema,
        ["image", "settings"],
        compatible_groups,
    )


def _apply_mosaic_step(
    images_df: DataFrame,
    settings: ImageSettings,
    compute: Callable[[Mosaic], Columns],
    output_schema: str,
) -> DataFrame:
    """Crop the images and apply a :func:`mosaic_step`, nulling its output in rows with an error."""
    result_df = apply_steps(
        crop_images(images_df, settings), mosaic_step(compute, output_schema)
    )
    output_cols = StructType.fromDDL(output_schema).names
    return result_df.withColumns(
        {name: expr(f"if(error is null, {name}, null)") for name in output_cols}
    )


def _canvas_to_images(mosaic: Mosaic, canvas: np.ndarray) -> pa.StructArray:
    return _to_image_array(mosaic.cut(canvas[None], mosaic.frames))


def clean_images(
    images_df: DataFrame, settings: ImageSettings = ImageSettings()
) -> DataFrame:
    """Preprocess each ``image`` for segmentation.

    The image is cropped, cleared of dark corners, reduced to one channel and inverted. Adds
    ``n_whitened``, the number of values treated as dark corners, and the result's ``pixel_sum``.
    """

    def clean(mosaic: Mosaic) -> Columns:
        return {
            "image": _canvas_to_images(mosaic, mosaic.darkness),
            "n_whitened": sum(map(mosaic.totals, mosaic.whitened)),
            "pixel_sum": mosaic.totals(mosaic.darkness),
        }

    output_schema = f"image {IMAGE_TYPE}, n_whitened bigint, pixel_sum bigint"
    return _apply_mosaic_step(images_df, settings, clean, output_schema)


def compute_foreground_masks(
    images_df: DataFrame, settings: ImageSettings = ImageSettings()
) -> DataFrame:
    """Threshold each image and apply morphological closing to produce a binary (0/1) ``mask``.

    ``n_foreground``, ``n_dilated`` and ``n_closed`` count the foreground pixels after each step.
    They are equal when the closing radius is zero.
    """

    def segment(mosaic: Mosaic) -> Columns:
        foreground = mosaic.foreground()
        dilated = mosaic.dilate(foreground)
        closed = mosaic.erode(dilated)
        return {
            "mask": _canvas_to_images(mosaic, closed),
            "n_foreground": mosaic.totals(foreground),
            "n_dilated": mosaic.totals(dilated),
            "n_closed": mosaic.totals(closed),
        }

    output_schema = (
        f"mask {IMAGE_TYPE}, n_foreground bigint, n_dilated bigint, n_closed bigint"
    )
    return _apply_mosaic_step(images_df, settings, segment, output_schema)


def encode_whole_images(
    images_df: DataFrame, settings: ImageSettings = ImageSettings()
) -> DataFrame:
    """Encode each cropped image as ``png``, including blank ones, without particle detection."""

    def encode(mosaic: Mosaic) -> Columns:
        return {
            "png": [png.encode(img) for img in mosaic.cut(mosaic.planes, mosaic.frames)]
        }

    return _apply_mosaic_step(images_df, settings, encode, "png binary")


def image_fingerprint(
    image_col: str = "image", digest_col: str = "pixel_sha256"
) -> list[Column]:
    """Return columns for an image's ``height``, ``width`` and the SHA-256 of its pixel data."""
    return [
        col(f"{image_col}.height"),
        col(f"{image_col}.width"),
        sha2(f"{image_col}.data", 256).alias(digest_col),
    ]
