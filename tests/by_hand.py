"""Naive per-pixel reference implementations used to verify the library's image processing.

Images are lists of rows of greyscale values, and masks are sets of ``(row, column)``.
"""

from __future__ import annotations

import math
import struct
import zlib
from fractions import Fraction
from itertools import product

import numpy as np

from driftset.settings import ImageSettings

EDGE_OFFSETS = [(-1, 0), (1, 0), (0, -1), (0, 1)]
DIAGONAL_OFFSETS = [(-1, -1), (-1, 1), (1, -1), (1, 1)]
# The Adam7 pass of each pixel in an 8 x 8 tile.
ADAM7 = (
    "16462646 77777777 56565656 77777777 36463646 77777777 56565656 77777777".split()
)


def image_from_ascii(*lines: str, ink: int = 100) -> list[list[int]]:
    """Build an image from ASCII art, mapping ``#`` to ``ink`` and anything else to white."""
    return [[ink if char == "#" else 255 for char in line] for line in lines]


def with_scale_bar(image: list[list[int]]) -> list[list[int]]:
    return image + [[0] * len(image[0])] * 31


def to_raster(image) -> dict:
    pixels = np.atleast_3d(np.array(image, np.uint8))
    return dict(
        zip(("height", "width", "channels"), pixels.shape), data=pixels.tobytes()
    )


def _filter_prediction(filter_type: int, left: int, up: int, upper_left: int) -> int:
    if filter_type == 4:
        return min(
            (left, up, upper_left),
            key=lambda value: abs(left + up - upper_left - value),
        )
    return (0, left, up, (left + up) // 2)[filter_type]


def png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(image, filters=(0,), palette=None, interlaced=False, depth=8) -> bytes:
    """Encode an image as PNG, cycling through the given scanline filters."""
    pixels = np.atleast_3d(np.array(image, np.uint8))
    height, width, channels = pixels.shape
    stream = bytearray()
    for pass_number in "1234567" if interlaced else [None]:
        prev_scanline = None
        for r in range(height):
            columns = [
                c for c in range(width) if pass_number in (None, ADAM7[r % 8][c % 8])
            ]
            if not columns:
                continue
            scanline = [0] * channels + pixels[r, columns].ravel().tolist()
            prev_scanline = prev_scanline or [0] * len(scanline)
            filter_type = filters[r % len(filters)]
            stream.append(filter_type)
            for i in range(channels, len(scanline)):
                prediction = _filter_prediction(
                    filter_type,
                    scanline[i - channels],
                    prev_scanline[i],
                    prev_scanline[i - channels],
                )
                stream.append((scanline[i] - prediction) % 256)
            prev_scanline = scanline
    colour_type = 3 if palette else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    header = struct.pack(
        ">IIBBBBB", width, height, depth, colour_type, 0, 0, interlaced
    )
    compressed = zlib.compress(stream)
    return (
        b"\x89PNG\r\n\x1a\n"
        + png_chunk(b"IHDR", header)
        + (
            png_chunk(b"PLTE", bytes(v for colour in palette for v in colour))
            if palette
            else b""
        )
        + png_chunk(b"IDAT", compressed[:5])
        + png_chunk(b"IDAT", compressed[5:])
        + png_chunk(b"IEND", b"")
    )


def decode_first_channel(content: bytes) -> list[list[int]] | None:
    """Decode the first channel of a non-interlaced PNG; return None unless complete and 8-bit."""
    if not content.startswith(b"\x89PNG") or not content.endswith(
        png_chunk(b"IEND", b"")
    ):
        return None
    chunks, offset = {}, 8
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + content[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    width, height, depth, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    if depth != 8:
        return None
    stream = zlib.decompress(chunks[b"IDAT"])
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour_type]
    rows = [[0] * (width + 1)]
    for start in range(0, len(stream), len(stream) // height):
        scanline = [0]
        for c in range(width):
            prediction = _filter_prediction(
                stream[start], scanline[c], rows[-1][c + 1], rows[-1][c]
            )
            scanline.append((stream[start + 1 + c * channels] + prediction) % 256)
        rows.append(scanline)
    red_lookup = chunks[b"PLTE"][::3] if colour_type == 3 else range(256)
    return [[red_lookup[value] for value in scanline[1:]] for scanline in rows[1:]]


def components(mask: set, offsets: list) -> list[set]:
    unvisited, regions = set(mask), []
    for seed in sorted(mask):
        if seed in unvisited:
            unvisited.remove(seed)
            members = [seed]
            for r, c in members:
                neighbours = {(r + dr, c + dc) for dr, dc in offsets} & unvisited
                unvisited -= neighbours
                members += neighbours
            regions.append(set(members))
    return regions


def segment(image: list[list[int]], settings: ImageSettings) -> tuple[dict, set]:
    """Return the grey values after cropping and corner removal, and the largest component."""
    grey = {
        (r, c): 255 if settings.decorner and value < 20 else value
        for r, row in enumerate(image[: max(0, len(image) - settings.crop)])
        for c, value in enumerate(row)
    }
    mask = {pixel for pixel, value in grey.items() if 255 - value > settings.threshold}
    if radius := settings.dilate_erode:
        span = range(-radius, radius + 1)
        disk = [
            (dr, dc)
            for dr, dc in product(span, span)
            if dr * dr + dc * dc <= radius * radius
        ]
        dilated = {(r + dr, c + dc) for r, c in mask for dr, dc in disk} & grey.keys()
        background = grey.keys() - dilated
        mask = {
            (r, c)
            for r, c in dilated
            if all((r + dr, c + dc) not in background for dr, dc in disk)
        }
    return grey, max(
        components(mask, EDGE_OFFSETS + DIAGONAL_OFFSETS), key=len, default=set()
    )


def _bounding_box(pixels, margin: int = 0) -> tuple[range, range]:
    return tuple(
        range(min(axis) - margin, max(axis) + margin + 1) for axis in zip(*pixels)
    )


def _perimeter(particle: set) -> float:
    def count_neighbours(pixels: set, pixel: tuple, offsets: list) -> int:
        return sum((pixel[0] + dr, pixel[1] + dc) in pixels for dr, dc in offsets)

    border = {
        pixel
        for pixel in particle
        if count_neighbours(particle, pixel, EDGE_OFFSETS) < 4
    }
    weights = dict.fromkeys((5, 7, 15, 17, 25, 27), 1.0)
    weights |= dict.fromkeys((21, 33), 2**0.5) | dict.fromkeys(
        (13, 23), (1 + 2**0.5) / 2
    )
    codes = (
        1
        + 2 * count_neighbours(border, pixel, EDGE_OFFSETS)
        + 10 * count_neighbours(border, pixel, DIAGONAL_OFFSETS)
        for pixel in border
    )
    return sum(weights.get(code, 0.0) for code in codes)


def _convex_area(particle: set) -> int:
    def cross_product(a, b, p):
        return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])

    points = sorted(
        {(2 * r + dr, 2 * c + dc) for r, c in particle for dr, dc in EDGE_OFFSETS}
    )
    hull_edges = []
    for ordered_points in (points, points[::-1]):
        chain = []
        for point in ordered_points:
            while len(chain) > 1 and cross_product(chain[-2], chain[-1], point) <= 0:
                chain.pop()
            chain.append(point)
        hull_edges += zip(chain, chain[1:])
    centres = ((2 * r, 2 * c) for r, c in product(*_bounding_box(particle)))
    return sum(
        all(cross_product(a, b, centre) >= 0 for a, b in hull_edges)
        for centre in centres
    )


def _moments(weights: dict, prefix: str) -> tuple[dict, dict]:
    """Return the central moments as exact fractions, and the normalised and Hu moment features."""
    mass = sum(weights.values())
    r_sum = sum(w * r for (r, _), w in weights.items())
    c_sum = sum(w * c for (_, c), w in weights.items())
    offsets = [(w, r * mass - r_sum, c * mass - c_sum) for (r, c), w in weights.items()]
    mu = {
        (p, q): Fraction(
            sum(w * dr**p * dc**q for w, dr, dc in offsets), mass ** (p + q)
        )
        for p, q in product(range(4), repeat=2)
    }
    nu = {
        pq: float(m) / mass ** (1 + sum(pq) / 2) if sum(pq) > 1 else None
        for pq, m in mu.items()
    }
    # Hu's invariants are products of complex moments.
    c20 = complex(nu[2, 0] - nu[0, 2], 2 * nu[1, 1])
    c21 = complex(nu[3, 0] + nu[1, 2], nu[2, 1] + nu[0, 3])
    c30 = complex(nu[3, 0] - 3 * nu[1, 2], 3 * nu[2, 1] - nu[0, 3])
    cubic_term = c30 * c21.conjugate() ** 3
    quadratic_term = c20 * c21.conjugate() ** 2
    hu = [nu[2, 0] + nu[0, 2], abs(c20) ** 2, abs(c30) ** 2, abs(c21) ** 2]
    hu += [cubic_term.real, quadratic_term.real, cubic_term.imag]
    features = {
        f"{prefix}moments_normalized_{p}_{q}": value for (p, q), value in nu.items()
    }
    return mu, features | {
        f"{prefix}moments_hu_{i}": value for i, value in enumerate(hu)
    }


def measure(
    image: list[list[int]] | None, settings: ImageSettings = ImageSettings()
) -> dict:
    """Return a dict with ``error`` and, on success, the 65 features and the ``saved`` image."""
    if image is None:
        return {"error": "unreadable"}
    grey, particle = segment(image, settings)
    if not particle:
        return {"error": "blank" if grey else "too_short"}

    area = len(particle)
    intensities = {pixel: 255 - grey[pixel] for pixel in particle}
    background = set(product(*_bounding_box(particle, margin=1))) - particle
    mu, unweighted_features = _moments(dict.fromkeys(particle, 1), "")
    a = mu[0, 2] / area
    b = -mu[1, 1] / area
    d = mu[2, 0] / area
    major = (a + d) / 2 + math.sqrt((a - d) ** 2 / 4 + b * b)
    minor = (a * d - b * b) / major if major else 0.0
    saved_pixels = particle if settings.save_particle else grey
    rows, columns = _bounding_box(saved_pixels)
    convex_area = _convex_area(particle)
    return {
        "error": None,
        "saved": [
            [grey[r, c] if (r, c) in saved_pixels else 255 for c in columns]
            for r in rows
        ],
        "area": area,
        "equivalent_diameter": math.sqrt(4 * area / math.pi),
        "min_intensity": min(intensities.values()),
        "mean_intensity": sum(intensities.values()) / area,
        "max_intensity": max(intensities.values()),
        "perimeter": _perimeter(particle),
        "euler_number": 2 - len(components(background, EDGE_OFFSETS)),
        "filled_area": area
        + sum(map(len, components(background, EDGE_OFFSETS + DIAGONAL_OFFSETS)[1:])),
        "convex_area": convex_area,
        "solidity": area / convex_area,
        "inertia_tensor_0_0": float(a),
        "inertia_tensor_0_1": float(b),
        "inertia_tensor_1_0": float(b),
        "inertia_tensor_1_1": float(d),
        "inertia_tensor_eigvals_0": major,
        "inertia_tensor_eigvals_1": minor,
        "major_axis_length": 4 * math.sqrt(major),
        "minor_axis_length": 4 * math.sqrt(minor),
        "eccentricity": math.sqrt(max(0, 1 - minor / major)) if major else 0.0,
        **unweighted_features,
        **(_moments(intensities, "weighted_")[1] if any(intensities.values()) else {}),
    }


def measure_file(
    content: bytes | None, settings: ImageSettings = ImageSettings()
) -> dict:
    return (
        {"error": "missing"}
        if content is None
        else measure(decode_first_channel(content), settings)
    )


def assert_features(row, expected: dict, feature_names) -> None:
    """Assert that a result row matches :func:`measure` within floating-point tolerance."""
    assert row["error"] == expected["error"], row
    for name in feature_names:
        tolerance = 1e-6 if name in ("eccentricity", "minor_axis_length") else 1e-12
        tolerance = 1e-16 if name.startswith("weighted") else tolerance
        if expected.get(name) is None:
            assert row[name] is None, (name, row)
        else:
            assert math.isclose(
                row[name], expected[name], rel_tol=1e-8, abs_tol=tolerance
            ), (name, row)
