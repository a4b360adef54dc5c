import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from driftset.pixels import png
from tests.by_hand import png_chunk, decode_first_channel, encode_png

PICTURES = arrays(
    np.uint8, st.tuples(st.integers(1, 12), st.integers(1, 12), st.integers(1, 4))
)
FILTERS = st.lists(st.integers(0, 4), min_size=1, max_size=5)
VALID_PNG = encode_png([[1, 2], [3, 4]])


@given(st.lists(st.tuples(PICTURES, FILTERS, st.booleans()), max_size=6))
@settings(deadline=None, max_examples=60)
def test_decodes_mixed_sizes_filters_and_interlacing(cases):
    files = [
        encode_png(image, filters, interlaced=interlaced)
        for image, filters, interlaced in cases
    ]
    for decoded, (image, _, _) in zip(png.decode_all(files), cases, strict=True):
        assert np.array_equal(decoded, image)


@given(
    st.lists(
        st.tuples(PICTURES, FILTERS, st.booleans(), st.integers(0, 13)), max_size=6
    )
)
@settings(deadline=None, max_examples=60)
def test_decoding_with_crop_returns_top_rows(cases):
    files = [
        encode_png(image, filters, interlaced=interlaced)
        for image, filters, interlaced, _ in cases
    ]
    decoded = png.decode_all(files, [crop for *_, crop in cases])
    for cropped, (image, *_, crop) in zip(decoded, cases, strict=True):
        assert np.array_equal(cropped, image[: max(len(image) - crop, 0)])


def test_cropped_rows_are_validated_but_skip_unfiltering(monkeypatch):
    unfilter_inputs = []
    monkeypatch.setattr(png, "_unfilter", unfilter_inputs.extend)
    # The last two files are synthetic, with an invalid bottom row.
    files = [
        encode_png([[1, 2]] * 40, filters=[4]),
        _make_png_with_idat(1, 2, zlib.compress(b"\0\0\5\0")),
        encode_png([[0], [2]], filters=[0], palette=[(0, 0, 0)]),
    ]
    assert png.decode_all(files, [31, 1, 1])[1:] == [None, None]
    assert [scanlines.target.shape for scanlines in unfilter_inputs] == [(9, 2, 1)]


@given(PICTURES)
@settings(deadline=None)
def test_encoding_round_trips(image):
    content = png.encode(image)
    assert np.array_equal(png.decode_all([content])[0], image)
    assert decode_first_channel(content) == image[:, :, 0].tolist()


def test_palette_is_expanded_to_rgb():
    content = encode_png([[1, 0]], filters=[4], palette=[(1, 2, 3), (9, 8, 7)])
    assert png.decode_all([content])[0].tolist() == [[[9, 8, 7], [1, 2, 3]]]


def _make_png_with_idat(width, height, data):
    header = png_chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0))
    return png.SIGNATURE + header + png_chunk(b"IDAT", data) + png_chunk(b"IEND", b"")


# These files are synthetic and intentionally corrupt.
CORRUPT_FILES = {
    "null": None,
    "empty": b"",
    "error page": b"<html>Bad gateway</html>",
    "signature only": png.SIGNATURE,
    "no end": VALID_PNG[:-12],
    "cut off": VALID_PNG[:-1],
    "flipped bit": VALID_PNG[:42] + bytes([VALID_PNG[42] ^ 1]) + VALID_PNG[43:],
    "16 bits": encode_png([[1, 2]], depth=16),
    "index beyond palette": encode_png([[2]], palette=[(0, 0, 0)]),
    "no width": _make_png_with_idat(0, 1, zlib.compress(b"\0")),
    "too little data": _make_png_with_idat(2, 2, zlib.compress(b"\0\1\2")),
    "too much data": _make_png_with_idat(1, 1, zlib.compress(bytes(10**6))),
    "huge header": _make_png_with_idat(2**31, 2**31, zlib.compress(b"\0")),
    "unknown filter": _make_png_with_idat(1, 1, zlib.compress(b"\5\0")),
    "not compressed": _make_png_with_idat(1, 1, b"\0\0"),
}


@pytest.mark.parametrize("fault", CORRUPT_FILES)
def test_corrupt_file_does_not_affect_rest_of_batch(fault):
    before, corrupt, after = png.decode_all(
        [VALID_PNG, CORRUPT_FILES[fault], VALID_PNG]
    )
    assert corrupt is None
    assert before.ravel().tolist() == after.ravel().tolist() == [1, 2, 3, 4]


def test_decodes_image_larger_than_250_megapixels():
    image = np.zeros((16385, 16385, 1), np.uint8)
    image[-1, -1] = 7
    (decoded,) = png.decode_all([png.encode(image)])
    assert decoded.shape == image.shape
    assert (np.count_nonzero(decoded), decoded[-1, -1, 0]) == (1, 7)


def test_valid_image_over_size_limit_raises_overflow_error(monkeypatch):
    monkeypatch.setattr(png, "_LARGEST_VALUE", 5)
    assert png.decode_all([CORRUPT_FILES["too little data"]]) == [None]
    with pytest.raises(OverflowError, match="too large"):
        png.decode_all([VALID_PNG])
