"""Pack many small images onto one canvas so that array operations are vectorized across them.

Particle images are often only a few dozen pixels per side. If they were processed individually,
NumPy call overhead would dominate the run time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from driftset.pixels.runs import Runs, concat_ranges
from driftset.settings import ImageSettings

WHITE = 255
# Values below this are the shadow of the lens mount, not part of a particle.
CORNER_CUTOFF = 20
# A canvas of about this size fits in the CPU cache.
_MAX_CANVAS_PIXELS = 1 << 19


def size_bucket(length: np.ndarray | int) -> np.ndarray | int:
    """Return the bucket for a length. Lengths in a bucket are within 50%, which limits padding."""
    return np.frexp(length * length)[1]


def compatible_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into groups of rows that can share one mosaic."""
    heights, widths, channels = _get_dimensions(batch["image"])
    settings = (
        field.to_numpy(zero_copy_only=False) for field in batch["settings"].flatten()
    )
    pixel_counts = heights * widths
    groups = pd.Series(pixel_counts).groupby([size_bucket(widths), channels, *settings])
    for row_indices in groups.indices.values():
        canvas_ids = np.cumsum(pixel_counts[row_indices]) // _MAX_CANVAS_PIXELS
        for chunk_indices in np.split(
            row_indices, np.flatnonzero(np.diff(canvas_ids)) + 1
        ):
            yield batch.take(chunk_indices)


def _get_dimensions(images: pa.StructArray) -> list[np.ndarray]:
    names = ("height", "width", "channels")
    return [images.field(name).to_numpy().astype(np.int64) for name in names]


class Boxes(NamedTuple):
    """Rectangles in canvas coordinates."""

    top: np.ndarray
    left: np.ndarray
    height: np.ndarray
    width: np.ndarray


class Mosaic:
    """The images of one compatible group, stacked vertically with white padding around each.

    The batch must have ``image`` and ``settings`` columns, with the images already cropped. Corner
    removal and channel selection are applied here.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.settings = ImageSettings(**batch["settings"][0].as_py())
        self.count = len(batch)
        heights, widths, channels = _get_dimensions(batch["image"])
        # Cap the radius: once the disk spans a whole image, a larger one gives the same result.
        self._radius = min(
            self.settings.dilate_erode, int(heights.max() + widths.max())
        )
        padding = max(1, self._radius)
        tops = np.cumsum(heights + padding) - heights
        self.frames = Boxes(tops, np.ones_like(tops), heights, widths)
        self.shape = (
            int(tops[-1] + heights[-1]) + 1,
            int(widths.max()) + max(2, padding),
        )
        self.picture_of_row = np.repeat(np.arange(self.count), heights + padding)
        self.inside = self._cover(self.frames)

        data = b"".join(batch["image"].field("data").to_numpy(zero_copy_only=False))
        pixels = np.frombuffer(data, np.uint8).reshape(-1, channels[0])
        n_planes = 1 if self.settings.grayscale else channels[0]
        self.planes = np.full((n_planes, *self.shape), WHITE, np.uint8)
        for plane, values in zip(self.planes, pixels.T):
            plane[self.inside] = values
        self.colours = self.planes[: 3 if n_planes >= 3 else 1]
        self.whitened = self.colours < (CORNER_CUTOFF if self.settings.decorner else 0)
        self.colours[self.whitened] = WHITE

    @cached_property
    def darkness(self) -> np.ndarray:
        return WHITE - reduce(np.minimum, self.colours)

    def foreground(self) -> np.ndarray:
        return self.darkness > min(self.settings.threshold, WHITE)

    def dilate(self, mask: np.ndarray) -> np.ndarray:
        """Apply binary dilation with a disk kernel, treating pixels outside each image as unset."""
        # The padding is at least the disk radius, so the canvas can be shifted as a flat array.
        flat_mask = mask.ravel()
        dilated = np.zeros_like(flat_mask)
        row_dilated = flat_mask.copy()
        half_width = 0
        for dy in range(self._radius, -1, -1):
            while half_width < math.isqrt(self._radius**2 - dy**2):
                half_width += 1
                row_dilated[half_width:] |= flat_mask[:-half_width]
                row_dilated[:-half_width] |= flat_mask[half_width:]
            shift = dy * self.shape[1]
            dilated[shift:] |= row_dilated[: len(row_dilated) - shift]
            dilated[: len(row_dilated) - shift] |= row_dilated[shift:]
        return dilated.reshape(self.shape) & self.inside

    def erode(self, mask: np.ndarray) -> np.ndarray:
        """Apply binary erosion with a disk kernel, treating pixels outside each image as set."""
        return self.inside & ~self.dilate(self.inside & ~mask)

    def totals(self, canvas: np.ndarray) -> np.ndarray:
        """Sum the canvas values for each image. The canvas must be zero in the padding."""
        return np.add.reduceat(
            canvas.ravel(), self.frames.top * self.shape[1], dtype=np.int64
        )

    def cut(self, planes: np.ndarray, boxes: Boxes) -> list[np.ndarray]:
        """Extract one height x width x channels array per image from a stack of canvases."""
        box_mask = self._cover(boxes)
        pixels = np.column_stack([plane[box_mask] for plane in planes]).view(np.uint8)
        ends = np.cumsum(boxes.height * boxes.width).tolist()
        return [
            pixels[end - height * width : end].reshape(height, width, len(planes))
            for end, height, width in zip(
                ends, boxes.height.tolist(), boxes.width.tolist()
            )
        ]

    def _cover(self, boxes: Boxes) -> np.ndarray:
        rows = concat_ranges(boxes.top, boxes.height)
        starts = rows * self.shape[1] + np.repeat(boxes.left, boxes.height)
        return Runs(
            starts, starts + np.repeat(boxes.width, boxes.height), self.shape
        ).mask()
