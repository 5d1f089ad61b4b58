from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import length

from deckvision.imaging.resize import Preprocessing, resize
from deckvision.operators.pictures import decode_images
from deckvision.runtime import create_local_table
from tests.support.pictures import (
    encode_jpeg,
    encode_png,
    encode_with_imageio,
    noise,
    png_chunk,
    raw_png,
)


def make_files_df(spark, *contents):
    rows = [(str(i), content) for i, content in enumerate(contents)]
    return create_local_table(spark, rows, "path string, content binary")


def decode(spark, *contents) -> list[tuple[str, np.ndarray] | None]:
    return [
        row.file_format
        and (row.file_format, np.frombuffer(row.pixels, np.uint8).reshape(row[2:5]))
        for row in decode_images(make_files_df(spark, *contents)).collect()
    ]


def make_gradient_image(height: int, width: int, channels: int) -> np.ndarray:
    y, x, c = np.indices((height, width, channels))
    return (128 + 100 * np.sin(y / 19 + x / 23 + 2 * c)).astype(np.uint8)


def test_png_round_trips_with_all_filter_types(spark):
    filters = [(0,), (1,), (2,), (3,), (4,), (4, 3, 2, 1, 0)]
    cases = [
        (noise(*shape) // divisor, filter_types)
        for *shape, divisor, filter_types in product(
            (1, 2, 9), (1, 7), (1, 2, 3, 4), (1, 64), filters
        )
    ]
    actual = decode(spark, *(encode_png(*case) for case in cases))
    for (pixels, _), (file_format, decoded) in zip(cases, actual, strict=True):
        assert file_format == "png" and np.array_equal(decoded, pixels)


def test_decodes_palette_interlaced_1_bit_and_16_bit_pngs(spark):
    palette = noise(1, 256)[0]
    indexes = noise(4, 5, 1)
    rgb_pixels = noise(11, 13)
    interlaced = encode_with_imageio(spark, rgb_pixels, "png", in_passes=True)
    assert interlaced[28] == 1
    expected = {
        encode_png(indexes, palette=palette): palette[indexes[..., 0]],
        interlaced: rgb_pixels,
        raw_png(3, 1, 1, 0, bytes([0, 0b10100000])): [[[255], [0], [255]]],
        raw_png(1, 1, 16, 2, bytes([0, 1, 9, 128, 9, 255, 9])): [[[1, 128, 255]]],
    }
    for (_, decoded), pixels in zip(
        decode(spark, *expected), expected.values(), strict=True
    ):
        assert np.array_equal(decoded, pixels)


@pytest.mark.parametrize("shape", [(1, 1, 3), (16, 16, 3), (37, 50, 3), (21, 9, 1)])
def test_baseline_and_progressive_jpeg_round_trip_within_tolerance(spark, shape):
    pixels = make_gradient_image(*shape)
    progressive = encode_with_imageio(spark, pixels, "jpeg", in_passes=True)
    assert b"\xff\xc2" in progressive
    for file_format, decoded in decode(spark, encode_jpeg(spark, pixels), progressive):
        assert (file_format, decoded.shape) == ("jpeg", shape)
        assert abs(decoded.astype(int) - pixels).mean() < 3


def test_jpeg_restart_markers_reset_dc_prediction(spark):
    one_block = encode_jpeg(spark, noise(8, 8, 1))
    sof_offset = one_block.index(b"\xff\xc0")
    sos_offset = one_block.index(b"\xff\xda")
    widened_header = (
        one_block[: sof_offset + 7]
        + b"\x00\x10"
        + one_block[sof_offset + 9 : sos_offset]
    )
    block_data = one_block[sos_offset + 10 : -2]
    dri_segment = b"\xff\xdd\x00\x04\x00\x01"
    restart_marker = b"\xff\xd0"
    two_blocks = (
        widened_header
        + dri_segment
        + one_block[sos_offset:-2]
        + restart_marker
        + block_data
        + one_block[-2:]
    )
    (_, two_block_pixels), (_, one_block_pixels) = decode(spark, two_blocks, one_block)
    assert np.array_equal(two_block_pixels, np.tile(one_block_pixels, (1, 2, 1)))


def test_truncated_files_do_not_decode(spark):
    progressive = encode_with_imageio(spark, noise(9, 9), "jpeg", in_passes=True)
    for content in (
        encode_png(noise(5, 4), (4,)),
        encode_jpeg(spark, noise(9, 9)),
        progressive,
    ):
        assert not any(decode(spark, *(content[:end] for end in range(len(content)))))


def test_corrupt_files_do_not_raise(spark):
    # The files are deliberately corrupted, one byte at a time.
    png = encode_png(noise(5, 4), (3,))
    jpeg = encode_jpeg(spark, noise(9, 9))
    for content in (png, jpeg):
        corrupted = [
            content[:offset] + bytes([value]) + content[offset + 1 :]
            for offset in range(len(content))
            for value in {0, 255, content[offset] ^ 1} - {content[offset]}
        ]
        assert not any(decode(spark, *corrupted)) or content is jpeg


def test_non_image_content_and_bogus_dimensions_decode_to_null(spark):
    small_png = encode_png(noise(1, 1))
    oversized_png = (
        small_png[:8]
        + png_chunk(b"IHDR", b"\x7f\xff\xff\xff" * 2 + small_png[24:29])
        + small_png[33:]
    )
    assert (
        decode(spark, None, b"", b"text", b"longer text", oversized_png) == [None] * 5
    )


def make_blank_png(size: int) -> bytes:
    return raw_png(size, size, 1, 0, bytes(size * (1 + size // 8)))


def test_decodes_70_megapixel_image(spark):
    image_df = decode_images(make_files_df(spark, make_blank_png(8400)))
    assert image_df.select("height", "width", length("pixels")).first() == (
        8400,
        8400,
        8400**2,
    )


def test_image_too_large_for_memory_raises_with_path(spark):
    with pytest.raises(Exception, match="'0' does not fit in memory"):
        decode(spark, make_blank_png(46_400))


@pytest.mark.parametrize(
    ("values", "antialias", "wanted"),
    [
        ([0, 1], True, [0, 0.25, 0.75, 1]),
        ([0, 1, 2, 3], True, [5 / 7, 16 / 7]),
        ([0, 1, 2, 3], False, [0.5, 2.5]),
    ],
)
def test_resize_matches_known_values(values, antialias, wanted):
    resized = resize(np.array([[values]], float), 1, len(wanted), antialias).ravel()
    assert resized == pytest.approx(wanted)


def test_normalization_spans_minus_one_to_one():
    pixels = np.array([[[0, 255, 51]]], np.uint8)
    values = Preprocessing(1, is_normalized=True).apply(pixels).ravel()
    assert values == pytest.approx([-1, 1, -0.6])
