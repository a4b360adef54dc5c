"""Decode original JPEG files in the JVM with Spark's image data source.

The image source reads paths rather than columns and holds the full file listing in one process.
Each file is therefore staged by the task that first reads it, with small files packed into TIFF
stacks, and then decoded in rounds of bounded size.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from driftset.batches import BatchStep, Columns, batch_by_size, map_batches
from driftset.operators.joins import LookupTable
from driftset.runtime import task_count
from driftset.sources import jpeg_stacks
from driftset.sources.files import write_task_files
from driftset.sources.folders import Folder

# Session config key for the maximum number of files per round, and its default.
FILES_PER_ROUND = "spark.driftset.jpegsPerRound"
_DEFAULT_FILES_PER_ROUND = 100_000
# Key columns that locate a row's staged JPEG file; null for any other content.
STAGING_KEY_COLUMNS = ["_jpeg_folder", "_jpeg_number"]

_STAGING_KEY_SCHEMA = ", ".join(f"{name} bigint" for name in STAGING_KEY_COLUMNS)
_IMAGE_SCHEMA = "image struct<height: int, width: int, channels: int, data: binary>"
_DECODED_SCHEMA = f"{_STAGING_KEY_SCHEMA}, {_IMAGE_SCHEMA}"
_BATCH_BYTES = 4 << 20

# JPEG markers: start of image (SOI), start of scan (SOS) and end of image (EOI).
_START = b"\xff\xd8"
_SCAN = b"\xff\xda"
_END = b"\xff\xd9"


def _is_complete_jpeg(content: bytes) -> bool:
    """Check that the content starts with an SOI marker and has an EOI marker after its last scan.

    The decoder would otherwise silently fill the missing part of a truncated file with grey.
    """
    return content.startswith(_START) and content.rfind(_END) > content.rfind(_SCAN)


def stage_jpegs_step(staging: Folder) -> BatchStep:
    """Build a step that writes the complete JPEGs in ``content`` to one directory per batch."""

    def stage_batch(batch: pa.RecordBatch) -> Columns:
        contents = batch["content"].to_numpy(zero_copy_only=False)
        is_jpeg = np.array([_is_complete_jpeg(content or b"") for content in contents])
        # Folder IDs sort by partition, so each round's rows are contiguous in the stored table.
        folder_id = TaskContext.get().partitionId() << 40 | secrets.randbits(40)
        jpegs = {
            row_index: contents[row_index]
            for row_index in np.flatnonzero(is_jpeg).tolist()
        }
        write_task_files(staging / str(folder_id), jpeg_stacks.stack_jpegs(jpegs))
        key_arrays = np.full(len(batch), folder_id), np.arange(len(batch))
        return {
            name: pa.array(values, mask=~is_jpeg)
            for name, values in zip(STAGING_KEY_COLUMNS, key_arrays)
        }

    return BatchStep(stage_batch, _STAGING_KEY_SCHEMA)


def decode_in_rounds(rows: DataFrame, staging: Folder) -> Iterator[DataFrame]:
    """Yield the staged rows round by round with an ``image`` column, null where decoding fails.

    Channels are in BGR order; :data:`BGR_TO_RGB_STEP` converts them to RGB. Each round's narrow
    input rows are broadcast and joined to the images, so no pixel data is shuffled.

    Materialise each DataFrame before requesting the next. Stacks that fail because of a corrupt
    file are only detected on evaluation, and their files are then retried individually.
    """
    spark = rows.sparkSession
    for folder_ids in _rounds(rows):
        lookup = LookupTable(
            rows.filter(
                col(STAGING_KEY_COLUMNS[0]).between(folder_ids[0], folder_ids[-1])
            ),
            STAGING_KEY_COLUMNS,
        )
        retry_folder = staging / f"spoilt-{folder_ids[0]}"
        for root in (staging, retry_folder):
            if input_folders := [
                root / str(folder_id)
                for folder_id in folder_ids
                if (root / str(folder_id)).exists()
            ]:
                files_df = spark.read.format("image").load(
                    [folder.pattern for folder in input_folders]
                )
                # Spark estimates each file's open cost in megabytes, giving only a few dozen per task.
                files_df = files_df.coalesce(4 * task_count(spark)).select("image.*")
                decoded_df = map_batches(
                    files_df, partial(_unstack, staging, retry_folder), _DECODED_SCHEMA
                )
                yield lookup.join_to(decoded_df, "inner", STAGING_KEY_COLUMNS[1]).drop(
                    *STAGING_KEY_COLUMNS
                )


def _unstack(
    staging: Folder, retry_folder: Folder, files: pa.RecordBatch
) -> Iterator[Columns]:
    def get_image_size(row: tuple) -> int:
        return len(row[-1][-1]) if row[-1] else 0

    decoded_files = (file.as_py() for file in files.to_struct_array())
    rows = (
        row
        for file in decoded_files
        for row in _extract_images(staging, retry_folder, file)
    )
    for chunk in batch_by_size(rows, get_image_size, _BATCH_BYTES):
        yield dict(zip([*STAGING_KEY_COLUMNS, "image"], zip(*chunk)))


def _extract_images(
    staging: Folder, retry_folder: Folder, file: dict
) -> Iterator[tuple]:
    """Yield the images in a decoded file. A failed stack is unpacked into ``retry_folder``."""
    *_, folder_id, name = file["origin"].split("/")
    image = height, width, channels, data = itemgetter(
        "height", "width", "nChannels", "data"
    )(file)
    if not name.endswith(jpeg_stacks.SUFFIX):
        yield int(folder_id), int(name), image if height > 0 else None
        return
    strips = jpeg_stacks.read_strips(staging.read(f"{folder_id}/{name}"))
    if height <= 0:
        for strip in strips:
            retry_folder.write(f"{folder_id}/{strip.number}", strip.content)
        return
    strip_arrays = np.frombuffer(data, np.uint8).reshape(
        len(strips), -1, width, channels
    )
    for strip, strip_array in zip(strips, strip_arrays):
        pixels = strip_array[: strip.height, : strip.width].tobytes()
        yield int(folder_id), strip.number, (
            strip.height,
            strip.width,
            channels,
            pixels,
        )


def _rounds(rows: DataFrame) -> Iterator[list[int]]:
    """Group ascending folder IDs into rounds within the file limit; a folder holds at most one batch."""
    max_files = int(
        rows.sparkSession.conf.get(FILES_PER_ROUND, str(_DEFAULT_FILES_PER_ROUND))
    )
    folder_ids, n_files = [], 0
    for folder_id, count in (
        rows.groupBy(STAGING_KEY_COLUMNS[0])
        .count()
        .sort(STAGING_KEY_COLUMNS[0])
        .toLocalIterator()
    ):
        if folder_ids and n_files + count > max_files:
            yield folder_ids
            folder_ids, n_files = [], 0
        folder_ids.append(folder_id)
        n_files += count
    if folder_ids:
        yield folder_ids


def _bgr_to_rgb(batch: pa.RecordBatch) -> Columns:
    *shape, data = batch["image"].flatten()
    rgb_data = [
        (
            np.frombuffer(pixels, np.uint8).reshape(-1, 3)[:, ::-1].tobytes()
            if channels == 3
            else pixels
        )
        for channels, pixels in zip(shape[-1].to_pylist(), data.to_pylist())
    ]
    return {
        "image": pa.StructArray.from_arrays(
            [*shape, rgb_data], fields=batch["image"].type
        )
    }


BGR_TO_RGB_STEP = BatchStep(_bgr_to_rgb, _IMAGE_SCHEMA)
