"""Pack JPEG files as strips of one TIFF file (a stack) for Spark's image source to decode at once.

The image source has milliseconds of overhead per file, far more than it takes to decode a small
image. A TIFF strip can be any complete JPEG stream, so files are packed unchanged and the same
decoder produces identical pixels. Each image is decoded into the top-left corner of its strip.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from driftset.batches import batch_by_size
from driftset.pixels.mosaic import size_bucket

SUFFIX = ".tif"

# A stack is flushed once it reaches this many files or pixel values.
_FILES, _VALUES = 128, 1 << 20
# JPEG markers: SOF0-SOF2 (baseline, extended and progressive frames), DHT, DQT, SOS and EOI.
_FRAMES = (0xC0, 0xC1, 0xC2)
_HUFFMAN = 0xC4
_QUANTISATION = 0xDB
_SCAN = 0xDA
_END = 0xD9
_MARKER = re.compile(rb"\xff[^\x00\xd0-\xd7\xff]")
_FRAME = struct.Struct(">BHHB")
_NO_FRAME = (0, 0, 0, 0)
# TIFF signature, image file directory (IFD) offset and strip count. The strip index follows.
_HEADER = struct.Struct("<4sII")
_INDEX_ROWS = 5


class Strip(NamedTuple):
    number: int
    height: int
    width: int
    content: bytes


def stack_jpegs(files: Mapping[int, bytes]) -> Iterator[tuple[str, bytes]]:
    """Pack numbered JPEGs into stacks and yield ``(name, content)`` pairs.

    Each file appears exactly once. Files that cannot be grouped with others are yielded unchanged.
    """
    groups = defaultdict(list)
    for number, content in files.items():
        (bit_depth, height, width, channels), layout = _parse_jpeg_header(content)
        if bit_depth == 8 and height and width and channels in (1, 3):
            strip = Strip(number, height, width, content)
            groups[layout, size_bucket(height), size_bucket(width), channels].append(
                strip
            )
        else:
            yield str(number), content
    for (*_, channels), strips in groups.items():
        max_pixels = _VALUES // channels
        for chunk in batch_by_size(
            strips, lambda s: max(s.height * s.width, max_pixels / _FILES), max_pixels
        ):
            if len(chunk) == 1:
                yield str(chunk[0].number), chunk[0].content
            else:
                yield f"{chunk[0].number}{SUFFIX}", _build_tiff_stack(chunk, channels)


def read_strips(stack: bytes) -> list[Strip]:
    """Return the strips in a stack, from top to bottom."""
    count = _HEADER.unpack_from(stack)[-1]
    index = np.frombuffer(stack, "<u4", _INDEX_ROWS * count, _HEADER.size).reshape(
        -1, count
    )
    return [
        Strip(*fields, stack[offset : offset + length])
        for offset, length, *fields in index.T.tolist()
    ]


def _parse_jpeg_header(content: bytes) -> tuple[tuple[int, int, int, int], tuple]:
    """Return a JPEG's bit depth, height, width and channels (zeros if invalid), and its layout.

    The layout lists the tables that the file defines and references, in order. The decoder retains
    tables between strips, so only files with the same layout can share a stack. Otherwise a file
    with a missing table could inherit it from an earlier strip.
    """
    offset, frame, layout = 2, _NO_FRAME, []
    while match := _MARKER.search(content, offset):
        marker, start = match[0][1], match.end()
        if marker == _END:
            return frame, tuple(layout)
        offset = start + int.from_bytes(content[start : start + 2])
        payload = content[start + 2 : offset]
        if marker in _FRAMES and len(payload) > _FRAME.size:
            frame = _FRAME.unpack_from(payload)
            layout.append((marker, payload[_FRAME.size :]))
        elif marker in (_HUFFMAN, _QUANTISATION):
            layout.append((marker, bytes(_parse_table_ids(marker, payload))))
        else:
            layout.append((marker, payload if marker == _SCAN else b""))
    return _NO_FRAME, ()


def _parse_table_ids(marker: int, payload: bytes) -> Iterator[int]:
    offset = 0
    while offset < len(payload):
        yield payload[offset]
        if marker == _HUFFMAN:
            offset += 17 + sum(payload[offset + 1 : offset + 17])
        else:
            offset += 129 if payload[offset] >> 4 else 65


def _build_tiff_stack(strips: list[Strip], channels: int) -> bytes:
    numbers, heights, widths, contents = zip(*strips)
    count = len(strips)
    lengths = list(map(len, contents))
    short, long = 3, 4
    tags = [
        (256, long, 1, max(widths)),  # ImageWidth
        (257, long, 1, max(heights) * count),  # ImageLength
        (258, short, 1, 8),  # BitsPerSample
        (259, short, 1, 7),  # Compression: JPEG
        (
            262,
            short,
            1,
            1 if channels == 1 else 2,
        ),  # PhotometricInterpretation: greyscale or RGB
        (273, long, count, _HEADER.size),  # StripOffsets: first row of the index
        (277, short, 1, channels),  # SamplesPerPixel
        (278, long, 1, max(heights)),  # RowsPerStrip
        (
            279,
            long,
            count,
            _HEADER.size + 4 * count,
        ),  # StripByteCounts: second row of the index
    ]
    entries = b"".join(struct.pack("<HHII", *tag) for tag in tags)
    ifd = struct.pack("<H", len(tags)) + entries + bytes(4)
    index_end = _HEADER.size + 4 * _INDEX_ROWS * count
    offsets = index_end + len(ifd) + np.cumsum(lengths) - lengths
    index = np.array([offsets, lengths, numbers, heights, widths], "<u4").tobytes()
    return b"".join([_HEADER.pack(b"II*\0", index_end, count), index, ifd, *contents])
