"""Connected-component labelling on a mosaic, and pixel aggregates of each image's largest region.

Only computations that need pixel data run here. Features are derived from these aggregates as
column expressions; see :mod:`driftset.functions.shape`.
"""

from __future__ import annotations

from functools import cached_property, reduce

import numpy as np
from numpy.typing import ArrayLike

from driftset.pixels import png
from driftset.pixels.mosaic import WHITE, Boxes, Mosaic
from driftset.pixels.runs import Runs

Sums = dict[str, np.ndarray]

# Neighbourhood codes of border pixels, grouped by perimeter step type
# (Benkrid, Crookes and Benkrid 2000): 1, plus 2 per side and 10 per diagonal border neighbour.
_PERIMETER_CODES = {
    "n_straight": (5, 7, 15, 17, 25, 27),
    "n_diagonal": (21, 33),
    "n_bent": (13, 23),
}
_SENTINEL = 1 << 40


def _reduce_by_group(
    ufunc: np.ufunc, group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the minimum or maximum value of each group, or 0 for an empty group."""
    result = np.zeros(n_groups, values.dtype)
    result[group_ids] = values
    ufunc.at(result, group_ids, values)
    return result


def _bounding_boxes(runs: Runs, group_ids: np.ndarray, n_groups: int) -> Boxes:
    top = _reduce_by_group(np.minimum, group_ids, runs.rows, n_groups)
    left = _reduce_by_group(np.minimum, group_ids, runs.columns, n_groups)
    bottom = _reduce_by_group(np.maximum, group_ids, runs.rows + 1, n_groups)
    right = _reduce_by_group(
        np.maximum, group_ids, runs.columns + runs.lengths, n_groups
    )
    return Boxes(top, left, bottom - top, right - left)


class Regions:
    """All 8-connected foreground regions, in the row-major order of their first pixels."""

    def __init__(self, mosaic: Mosaic) -> None:
        self.mosaic = mosaic
        self.runs = Runs.of(mosaic.erode(mosaic.dilate(mosaic.foreground())))
        roots = self.runs.components()
        is_root = roots == np.arange(len(roots))
        self.region_of_run = (np.cumsum(is_root) - 1)[roots]
        self.picture = mosaic.picture_of_row[self.runs.rows[is_root]]
        self.label = (
            np.arange(len(self.picture))
            - np.searchsorted(self.picture, self.picture)
            + 1
        )
        self.area = np.bincount(self.region_of_run, self.runs.lengths).astype(np.int64)

    def table(self) -> Sums:
        """Return each region's label, area and bounding box relative to its own image."""
        boxes = _bounding_boxes(self.runs, self.region_of_run, len(self.area))
        return {
            "label": self.label,
            "area": self.area,
            "min_row": boxes.top - self.mosaic.frames.top[self.picture],
            "min_col": boxes.left - self.mosaic.frames.left[self.picture],
            "box_height": boxes.height,
            "box_width": boxes.width,
        }


class Particles:
    """The largest region of each image, with ties broken by the lowest label.

    Public methods return one value per image. Values for blank images are undefined.
    """

    def __init__(self, regions: Regions) -> None:
        self._regions = regions
        self._mosaic = regions.mosaic
        n_images = self._mosaic.count
        self._area = _reduce_by_group(
            np.maximum, regions.picture, regions.area, n_images
        )
        is_largest = regions.area == self._area[regions.picture]
        self._label = _reduce_by_group(
            np.minimum, regions.picture[is_largest], regions.label[is_largest], n_images
        )
        is_particle = regions.label == self._label[regions.picture]
        self._runs = regions.runs[np.flatnonzero(is_particle[regions.region_of_run])]
        self._picture = self._mosaic.picture_of_row[self._runs.rows]

    def size(self) -> Sums:
        regions = self._regions
        n_images = self._mosaic.count
        return {
            "label": self._label,
            "n_pixels": self._area,
            "n_regions": np.bincount(regions.picture, minlength=n_images),
            "n_foreground": np.bincount(regions.picture, regions.area, n_images),
        }

    def intensity(self) -> Sums:
        reducers = {
            "darkness_sum": np.add,
            "darkness_min": np.minimum,
            "darkness_max": np.maximum,
        }
        return {
            name: self._per_picture(self._darkness, ufunc)
            for name, ufunc in reducers.items()
        }

    def colour(self) -> Sums:
        """Sum darkness per colour channel. All three sums are equal for a greyscale image."""
        planes = np.broadcast_to(self._mosaic.colours, (3, *self._mosaic.shape))
        return {"channels": np.full(self._mosaic.count, len(self._mosaic.planes))} | {
            f"{name}_sum": self._per_picture(WHITE - plane.ravel()[self._pixels])
            for name, plane in zip(("red", "green", "blue"), planes)
        }

    def moments(self) -> Sums:
        return self._central_moments("mu", 1.0, self._runs.lengths)

    def weighted_moments(self) -> Sums:
        return self._central_moments(
            "weighted_mu", self._darkness, self._per_run(self._darkness)
        )

    def outline(self) -> Sums:
        """Count border pixels, in total and by perimeter step type."""
        width = self._mosaic.shape[1]
        sides = (-width, -1, 1, width)
        corners = (-width - 1, -width + 1, width - 1, width + 1)
        mask = self._mask.ravel()
        border = mask & ~reduce(
            np.logical_and, (np.roll(mask, offset) for offset in sides)
        )
        border_idx = np.flatnonzero(border)
        border_u8 = border.view(np.uint8)
        n_side, n_corner = (
            sum(np.roll(border_u8, offset) for offset in offsets)
            for offsets in (sides, corners)
        )
        code = (1 + 2 * n_side + 10 * n_corner)[border_idx]
        image_ids = self._mosaic.picture_of_row[border_idx // width]
        counts = np.bincount(
            image_ids * 50 + code, minlength=self._mosaic.count * 50
        ).reshape(-1, 50)
        step_counts = {
            name: counts[:, codes].sum(axis=1)
            for name, codes in _PERIMETER_CODES.items()
        }
        return {"n_border": counts.sum(axis=1), **step_counts}

    def holes(self) -> Sums:
        """Count holes, and background pixels that are not 8-connected to the exterior."""
        # Without holes the run adjacency graph is a tree; each extra edge encloses one hole.
        n_holes = self._total(self._runs.contacts()[1] - 1) + 1
        gaps = self._runs.gaps()
        enclosed = np.where(gaps.components() == 0, 0, gaps.lengths)
        return {"n_holes": n_holes, "n_enclosed": self._total(enclosed[1:])}

    def hull(self) -> Sums:
        """Count the pixel centres inside or on the convex hull of the pixel edge midpoints."""
        runs = self._runs
        first = np.flatnonzero(np.diff(runs.rows, prepend=-1) > 0)
        last = np.flatnonzero(np.diff(runs.rows, append=_SENTINEL) > 0)
        rightmost = _hull_right_bounds(
            runs.rows[last], (runs.columns + runs.lengths - 1)[last]
        )
        leftmost = -_hull_right_bounds(runs.rows[first], -runs.columns[first])
        spans = rightmost - leftmost + 1
        return {
            "n_in_hull": np.bincount(self._picture[first], spans, self._mosaic.count)
        }

    def saved_image(self) -> dict[str, np.ndarray | list[bytes | None]]:
        """Encode as PNG the cropped particle on white if ``save_particle``, else the whole image."""
        planes = self._mosaic.planes
        boxes = self._mosaic.frames
        if self._mosaic.settings.save_particle:
            planes = planes | ~self._mask * np.uint8(WHITE)
            boxes = self._boxes
        images = self._mosaic.cut(planes, boxes)
        encoded = [
            png.encode(image) if area else None
            for image, area in zip(images, self._area)
        ]
        return {"png": encoded, "saved_pixels": boxes.height * boxes.width}

    @cached_property
    def _boxes(self) -> Boxes:
        return _bounding_boxes(self._runs, self._picture, self._mosaic.count)

    @cached_property
    def _mask(self) -> np.ndarray:
        return self._runs.mask()

    @cached_property
    def _pixels(self) -> np.ndarray:
        return np.flatnonzero(self._mask)

    @cached_property
    def _columns(self) -> np.ndarray:
        origins = (
            self._runs.rows * self._mosaic.shape[1] + self._boxes.left[self._picture]
        )
        return (self._pixels - np.repeat(origins, self._runs.lengths)).astype(
            np.float64
        )

    @cached_property
    def _first_pixels(self) -> np.ndarray:
        return np.cumsum(self._runs.lengths) - self._runs.lengths

    @cached_property
    def _darkness(self) -> np.ndarray:
        return self._mosaic.darkness.ravel()[self._pixels].astype(np.float64)

    def _per_run(self, pixel_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(pixel_values, self._first_pixels, dtype=np.float64)

    def _per_picture(
        self, pixel_values: np.ndarray, ufunc: np.ufunc = np.add
    ) -> np.ndarray:
        result = np.zeros(self._mosaic.count)
        has_particle = self._area > 0
        offsets = np.cumsum(self._area) - self._area
        result[has_particle] = ufunc.reduceat(
            pixel_values, offsets[has_particle], dtype=np.float64
        )
        return result

    def _total(self, run_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._picture, run_values, self._mosaic.count)

    def _central_moments(
        self, prefix: str, weights: ArrayLike, run_mass: np.ndarray
    ) -> Sums:
        """Sum ``weight * dr**p * dc**q`` for p and q up to 3, about the weighted centroid.

        Coordinates are relative to the bounding box, so rounding does not depend on the position
        of the particle in its image or of the image in the mosaic.
        """
        runs, image_ids = self._runs, self._picture
        rows = runs.rows - self._boxes.top[image_ids]
        mass = np.maximum(self._total(run_mass), 1)
        dr = rows - (self._total(run_mass * rows) / mass)[image_ids]
        centroid_col = self._per_picture(weights * self._columns) / mass
        dc = self._columns - np.repeat(centroid_col, self._area)
        sums = {}
        for q in range(4):
            term = self._per_run(weights := weights * dc) if q else run_mass
            for p in range(4):
                sums[f"{prefix}_{p}_{q}"] = self._total(
                    term := term * dr if p else term
                )
        return sums


def _hull_right_bounds(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return each row's rightmost convex hull column, given its rightmost particle column.

    Coordinates are doubled so that edge midpoints are integers and pixel centres lying exactly
    on the hull are detected without rounding error.
    """
    if not len(rows):
        return rows
    max_x = np.full(2 * rows[-1] + 2, -_SENTINEL)
    max_x[2 * rows] = 2 * columns + 1
    max_x[2 * rows - 1] = 2 * columns
    max_x[2 * rows + 1] = np.maximum(max_x[2 * rows + 1], 2 * columns)
    y = np.flatnonzero(max_x > -_SENTINEL)
    x = max_x[y]
    # Margins separate the images, so each gap in y marks the boundary between two particles.
    is_endpoint = (np.diff(y, prepend=-_SENTINEL) > 1) | (
        np.diff(y, append=_SENTINEL) > 1
    )
    while True:
        dy = y[1:] - y[:-1]
        dx = x[1:] - x[:-1]
        is_vertex = is_endpoint.copy()
        is_vertex[1:-1] |= dx[:-1] * dy[1:] > dx[1:] * dy[:-1]
        if len(vertices := np.flatnonzero(is_vertex)) == len(y):
            break
        y = y[vertices]
        x = x[vertices]
        is_endpoint = is_endpoint[vertices]
    edge = np.repeat(np.arange(len(dy)), dy)[2 * rows - y[0]]
    return (x[edge] * dy[edge] + dx[edge] * (2 * rows - y[edge])) // (2 * dy[edge])
