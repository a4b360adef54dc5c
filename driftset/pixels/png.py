"""Encode and decode 8-bit PNGs in a binary column, which Spark's image source does not support."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable
from functools import cache, lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Channels stored by each PNG colour type: grey, RGB, palette, grey with alpha, RGBA.
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PALETTE_COLOUR_TYPE = 3
_COLOUR_TYPES = {
    channels: colour_type
    for colour_type, channels in _CHANNELS_BY_COLOUR_TYPE.items()
    if colour_type != _PALETTE_COLOUR_TYPE
}
# The passes of each interlace method: first row, first column, row step, column step.
_INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}
_HEADER = struct.Struct(">IIBBBBB")
_NUMBER = struct.Struct(">I")
# Maximum size in bytes of a single Spark or Arrow value.
_LARGEST_VALUE = (1 << 31) - 1
_PIECE_BYTES = 64 << 20
# Deflate cannot compress data by more than this factor.
_MAX_COMPRESSION_RATIO = 1032
_SHAPE_CACHE_SIZE = 4096


class _Pass(NamedTuple):
    """The row filter types of one interlace pass and the image view holding its filtered values."""

    filters: bytes
    target: np.ndarray


def encode(image: np.ndarray) -> bytes:
    """Encode a height x width x channels array as a PNG."""
    height, width, channels = image.shape
    scanlines = np.zeros((height, 1 + width * channels), np.uint8)
    scanlines[:, 1:] = image.reshape(height, -1)
    return _encode_chunk(b"IDAT" + zlib.compress(scanlines)).join(
        _encode_header_and_trailer(height, width, channels)
    )


def _encode_chunk(type_and_data: bytes) -> bytes:
    return (
        (len(type_and_data) - 4).to_bytes(4)
        + type_and_data
        + zlib.crc32(type_and_data).to_bytes(4)
    )


@lru_cache(_SHAPE_CACHE_SIZE)
def _encode_header_and_trailer(
    height: int, width: int, channels: int
) -> tuple[bytes, bytes]:
    header = _HEADER.pack(width, height, 8, _COLOUR_TYPES[channels], 0, 0, 0)
    return SIGNATURE + _encode_chunk(b"IHDR" + header), _encode_chunk(b"IEND")


def declared_pixels(content: bytes | None) -> int:
    """Return the pixel count from the header, capped at what a file of this size could contain."""
    if content is None or len(content) < 24 or not content.startswith(SIGNATURE):
        return 0
    width, height = struct.unpack_from(">II", content, 16)
    return min(width * height, _MAX_COMPRESSION_RATIO * len(content))


def decode_all(
    contents: Iterable[bytes | None], crops: Iterable[int] = repeat(0)
) -> list[np.ndarray | None]:
    """Decode files to height x width x channels arrays, or None if not a complete 8-bit PNG.

    Args:
        crops: Number of bottom rows to drop from each image. These rows are validated but not
            reconstructed.

    Raises:
        OverflowError: A file is valid, but its pixel data exceeds Spark's maximum value size.
    """
    parsed_images = []
    passes_by_size: dict[tuple[int, int], list[_Pass]] = defaultdict(list)
    for content, crop in zip(contents, crops):
        try:
            image, palette, passes = _parse_png(content or b"", crop)
        except (ValueError, KeyError, struct.error, zlib.error):
            image, palette, passes = None, None, []
        parsed_images.append((image, palette, crop))
        for image_pass in passes:
            height, width, _ = image_pass.target.shape
            passes_by_size[height.bit_length(), width.bit_length()].append(image_pass)
    for passes in passes_by_size.values():
        _unfilter(passes)
    return [_picture(*parsed) for parsed in parsed_images]


def _picture(
    values: np.ndarray | None, palette: np.ndarray | None, crop: int
) -> np.ndarray | None:
    if values is None or (palette is not None and values.max() >= len(palette)):
        return None
    cropped = values[: max(len(values) - crop, 0)]
    return cropped if palette is None else palette[cropped[:, :, 0]]


def _parse_chunks(content: bytes) -> dict[bytes, list[bytes]]:
    if not content.startswith(SIGNATURE):
        raise ValueError("not a PNG file")
    chunks: dict[bytes, list[bytes]] = {}
    offset = len(SIGNATURE)
    while b"IEND" not in chunks:
        end = offset + 8 + _NUMBER.unpack_from(content, offset)[0]
        type_and_data = content[offset + 4 : end]
        offset = end + 4
        if _NUMBER.unpack_from(content, end)[0] != zlib.crc32(type_and_data):
            raise ValueError("damaged chunk")
        chunks.setdefault(type_and_data[:4], []).append(type_and_data[4:])
    return chunks


def _decompress_pixel_data(compressed: bytes, expected_size: int) -> bytes:
    """Decompress incrementally so that a bad header cannot allocate more than the data needs."""
    decompressor = zlib.decompressobj()
    blocks = []
    size = 0
    while not decompressor.eof and size <= expected_size:
        if not (
            block := decompressor.decompress(
                compressed, min(expected_size + 1, _PIECE_BYTES)
            )
        ):
            break
        compressed = decompressor.unconsumed_tail
        size = size + len(block)
        if expected_size <= _LARGEST_VALUE:
            blocks.append(block)
    if size != expected_size or not decompressor.eof:
        raise ValueError("pixel data does not match the header")
    if expected_size > _LARGEST_VALUE:
        raise OverflowError(
            f"a picture of {expected_size} bytes is too large for one Spark value"
        )
    return b"".join(blocks)


@lru_cache(_SHAPE_CACHE_SIZE)
def _layout(header: bytes) -> tuple[tuple[int, int, int], bool, int, list[tuple]]:
    """Return the image shape, palette flag, decompressed size and layout of each pass."""
    width, height, bit_depth, colour_type, *methods, interlace = _HEADER.unpack(header)
    if bit_depth != 8 or any(methods) or not width * height:
        raise ValueError("unsupported header")
    channels = _CHANNELS_BY_COLOUR_TYPE[colour_type]
    size = 0
    passes = []
    for top, left, row_step, col_step in _INTERLACE_PASSES[interlace]:
        rows = range(top, height, row_step)
        n_columns = len(range(left, width, col_step))
        if rows and n_columns:
            stride = 1 + n_columns * channels
            filter_slice = slice(size, size := size + len(rows) * stride, stride)
            passes.append(
                (
                    np.s_[top::row_step, left::col_step],
                    rows,
                    filter_slice,
                    (stride, channels, 1),
                )
            )
    return (height, width, channels), colour_type == _PALETTE_COLOUR_TYPE, size, passes


def _parse_png(
    content: bytes, crop: int
) -> tuple[np.ndarray, np.ndarray | None, list[_Pass]]:
    """Return a file's stored values, its palette if it needs one, and the passes to unfilter."""
    chunks, palette = _parse_chunks(content), None
    shape, has_palette, size, layout = _layout(chunks[b"IHDR"][0])
    data = _decompress_pixel_data(b"".join(chunks[b"IDAT"]), size)
    if has_palette:
        # Unfilter all rows: an out-of-range palette index invalidates the file even if cropped out.
        palette = np.frombuffer(chunks[b"PLTE"][0], np.uint8).reshape(-1, 3)
        crop = 0

    image, passes = np.empty(shape, np.uint8), []
    for pixel_slices, rows, filter_slice, strides in layout:
        target = image[pixel_slices]
        filters = data[filter_slice]
        target[...] = np.ndarray(
            target.shape, np.uint8, data, filter_slice.start + 1, strides
        )
        if filters.translate(None, b"\0\1\2\3\4"):
            raise ValueError("unknown row filter")
        if filters := filters[
            : len(range(rows.start, shape[0] - crop, rows.step))
        ].rstrip(b"\0"):
            passes.append(_Pass(filters, target[: len(filters)]))
    return image, palette, passes


def _unfilter(passes: list[_Pass]) -> None:
    """Reverse the row filters of a batch of similarly sized passes in place.

    Each value is predicted from its left and upper neighbours, so all values on an anti-diagonal
    are independent. Each iteration reconstructs one diagonal across all channels and passes.
    """
    heights, widths, channels = zip(*(image_pass.target.shape for image_pass in passes))
    height = max(heights)
    width = max(widths)
    channel_offsets = np.cumsum([0, *channels]).tolist()
    planes = np.zeros((height, width, channel_offsets[-1]), np.uint8)
    filters = np.zeros((height, channel_offsets[-1]), np.int32)
    views = [
        planes[:h, :w, offset : offset + n]
        for h, w, n, offset in zip(heights, widths, channels, channel_offsets)
    ]
    for image_pass, view, start, stop in zip(
        passes, views, channel_offsets, channel_offsets[1:]
    ):
        view[...] = image_pass.target
        filters[: len(view), start:stop] = np.frombuffer(image_pass.filters, np.uint8)[
            :, None
        ]

    flat_pixels = planes.reshape(height * width, -1)
    is_filtered = filters > 0
    table_offsets = np.ravel_multi_index(
        (filters, 255, 255), _build_predictor_table().shape
    ).astype(np.int32)
    # The previous two diagonals, indexed by row and padded with a leading row of zeros.
    prev2_diag, prev_diag = np.zeros((2, height + 1, channel_offsets[-1]), np.int32)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        end = min(height, diagonal + 1)
        current = flat_pixels[diagonal + top * (width - 1) :: max(width - 1, 1)][
            : end - top
        ]
        left = prev_diag[top + 1 : end + 1]
        up = prev_diag[top:end]
        upper_left = prev2_diag[top:end]
        delta = _build_predictor_table().take(
            table_offsets[top:end] + ((left - upper_left) << 9) + (up - upper_left)
        )
        reconstructed = (
            current + (upper_left.astype(np.uint8) + delta) * is_filtered[top:end]
        )
        current[...] = prev2_diag[top + 1 : end + 1] = reconstructed
        prev2_diag, prev_diag = prev_diag, prev2_diag

    for image_pass, view in zip(passes, views):
        image_pass.target[...] = view


@cache
def _build_predictor_table() -> np.ndarray:
    """Build a lookup table of predictions indexed by filter type, left and upper neighbour.

    Neighbours and predictions are expressed as differences from the upper-left neighbour. The last
    filter (Paeth) picks the neighbour closest to ``left + up - upper_left``, breaking ties in that
    order.
    """
    left, up = np.indices((512, 512), np.int16) - 255
    dist_left = np.abs(up)
    dist_up = np.abs(left)
    dist_upper_left = np.abs(left + up)
    use_left = dist_left <= np.minimum(dist_up, dist_upper_left)
    paeth = np.where(use_left, left, up * (dist_up <= dist_upper_left))
    return np.array([0 * left, left, up, (left + up) >> 1, paeth]).astype(np.uint8)
