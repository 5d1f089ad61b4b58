"""Tests for image directory sources, tensor functions and the sample store."""

import os
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from deckvision.functions import tensors
from deckvision.imaging.resize import Preprocessing
from deckvision.operators import pictures
from deckvision.plans import scoring
from deckvision.runtime import create_local_table
from deckvision.sources import folders
from tests.support import brute_force
from tests.support.odd_tables import at
from tests.support.pictures import encode_png, noise, write_files
from tests.support.tables import append_rows, copy_tables, get_executed_plan, read_rows

EDGE_CASE_PATHS = [
    "a b/c+d%20.png",
    "_under/_score.png",
    ".hidden",
    "trèfle 札.jpg",
    "x/y/z/[a]*{b},c:d.gz",
]


def get_pixel_array(row) -> np.ndarray:
    return np.frombuffer(row.pixels, np.uint8).reshape(
        row.height, row.width, row.channels
    )


@pytest.fixture
def folder(tmp_path):
    """Create a directory of images with edge-case paths, plus empty, truncated and text files."""
    valid_images = {
        name: noise(3 + i, 5, [3, 1, 4][i % 3], seed=i)
        for i, name in enumerate(EDGE_CASE_PATHS)
    }
    invalid_files = {
        "empty.png": b"",
        "x/cut.png": encode_png(noise(4, 4))[:-20],
        "x/note.lnk": b"text",
    }
    (tmp_path / "pictures 100%/no files").mkdir(parents=True)
    contents = {
        name: encode_png(pixels) for name, pixels in valid_images.items()
    } | invalid_files
    return write_files(tmp_path / "pictures 100%", contents), valid_images, contents


def test_lists_flat_directory_in_bounded_memory(spark, tmp_path, monkeypatch):
    names = [f"{i:0100}" for i in range(25_000)]
    for name in names:
        (tmp_path / name).touch()
    files_df = folders.list_files(spark, str(tmp_path))
    assert sorted(files_df.select("path", "n_bytes").collect()) == [
        (name, 0) for name in names
    ]
    assert files_df.rdd.getNumPartitions() >= 12
    assert "EvalPython" not in get_executed_plan(files_df.select("path", "location"))

    monkeypatch.setattr(folders, "PAGE_ROWS", 100)
    pages = folders.name_pages([pa.record_batch({"location": [f"file://{tmp_path}"]})])
    tracemalloc.start()
    n_names, (_, peak_bytes) = sum(map(len, pages)), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_names == 25_000 and peak_bytes < sum(map(len, names)) / 10


def test_remote_listing_matches_local_listing(spark, tmp_path):
    root = write_files(tmp_path, {name: name.encode() for name in EDGE_CASE_PATHS[:-1]})
    for name in EDGE_CASE_PATHS[:-1]:
        os.utime(tmp_path / name, (0, 1_000_000 + len(name)))
    # Simulate a remote directory with a ViewFS mount, which only Hadoop clients can open.
    mount_key = "fs.viewfs.mounttable.pictures.link./set"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    local_rows, remote_rows = (
        sorted(folders.list_files(spark, directory).drop("location").collect())
        for directory in (root, "viewfs://pictures/set")
    )
    assert remote_rows == local_rows and [row.path for row in remote_rows] == sorted(
        EDGE_CASE_PATHS[:-1]
    )


def test_strict_read_error_includes_unreadable_path(spark, folder):
    root, _, _ = folder
    assert pictures.read_images(spark, [f"{root}/.hidden"], strict=True).count() == 1
    for name in ("x/cut.png", "gone.png"):
        expected_error = f"{name}' is missing or not a readable picture"
        with pytest.raises(SparkRuntimeException, match=expected_error):
            pictures.read_images(spark, [f"{root}/{name}"], strict=True).collect()


def test_splitting_large_batches_preserves_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "READ_BATCH_BYTES", 100)
    monkeypatch.setattr(pictures, "MEASURED_BATCH_ROWS", 2)
    contents = {
        str(i): encode_png(np.full((4, 4, 3), i, np.uint8)) for i in range(30) if i % 4
    }
    root = write_files(tmp_path, contents)
    files_df = folders.find_files(spark, [f"{root}/{i}" for i in range(30)]).coalesce(1)
    rows = pictures.compute_colour_sums(pictures.decode_images(files_df)).collect()
    red_sums = [(row.path, row.red_sum) for row in rows]
    assert red_sums == [(f"{root}/{i}", 16 * i if i % 4 else None) for i in range(30)]


def test_images_are_decoded_once_and_scored_in_single_arrow_operator(spark, tiny_data):
    plan = get_executed_plan(scoring.score_strided_cnn(spark, tiny_data))
    assert (plan.count("decode_picture("), plan.count("Arrow")) == (1, 1)


def test_chained_tensor_udfs_run_in_single_arrow_operator(spark):
    pixels = noise(5, 7)
    files_df = create_local_table(
        spark, [("a", encode_png(pixels)), ("b", None)], "path string, content binary"
    )
    mean_col = tensors.channel_means(
        tensors.normalize(tensors.resize(tensors.to_tensor(), 4, 4))
    )
    means_df = pictures.decode_images(files_df.coalesce(1)).select(
        mean_col.alias("mean")
    )
    assert get_executed_plan(means_df).count("ArrowEvalPython") == 1
    valid_mean, null_mean = (row["mean"] for row in means_df.collect())
    assert null_mean is None and valid_mean.shape == [4, 4]
    assert valid_mean.data == pytest.approx(
        brute_force.tensor(pixels, 4, True).mean(axis=0).ravel()
    )


def test_converts_images_of_any_shape_to_tensors_with_moments(spark):
    images = [noise(5, 70), None, noise(40, 3, 1), noise(1, 1, 4)]
    rows = [
        (str(i), None if p is None else encode_png(p)) for i, p in enumerate(images)
    ]
    files_df = create_local_table(spark, rows, "path string, content binary").coalesce(
        1
    )
    tensors_df = pictures.images_to_tensors(
        pictures.decode_images(files_df), Preprocessing(16, True)
    )
    y, x = np.indices((16, 16))
    for row, pixels in zip(tensors_df.collect(), images, strict=True):
        if pixels is None:
            assert row.tensor is row.moments is None
            continue
        expected = brute_force.tensor(pixels, 16, True)
        assert np.allclose(tensors.to_numpy(row.tensor), expected, atol=1e-6)
        expected_moments = np.mean(
            [expected, expected * expected, expected * y, expected * x], axis=(2, 3)
        ).T
        assert np.allclose(row.moments, expected_moments, rtol=0, atol=1e-12)


def test_photo_file_predictions_match_upload_predictions(spark, tiny_data, tmp_path):
    predictions_by_id = {
        row.upload_id: row
        for row in scoring.predict_photos_card(spark, tiny_data).collect()
    }
    latest_uploads = [
        u
        for u in read_rows(tiny_data, "photo_uploads")
        if u["upload_id"] in predictions_by_id
    ]
    root = write_files(
        tmp_path / "photos", {u["path"]: u["content"] or b"" for u in latest_uploads}
    )
    expected = sorted((row.path, *row[2:]) for row in predictions_by_id.values())
    assert (
        sorted(scoring.predict_photos_card(spark, tiny_data, photos=root).collect())
        == expected
    )
    predictions_df = scoring.predict_photos_card(
        spark, tiny_data, photos=[f"{root}/{path}" for path, *_ in expected]
    )
    assert [row[1:] for row in sorted(predictions_df.collect())] == [
        row[1:] for row in expected
    ]


def test_last_sample_lookup_skips_trailing_invalid_rows(spark, tiny_data, tmp_path):
    data_dir = copy_tables(tiny_data, tmp_path, "checkpoints", "checkpoint_tensors")
    append_rows(
        data_dir,
        "card_manifest",
        [(i, 0, f"{i}.png", "x", "ace", "valid") for i in range(100)],
    )
    append_rows(
        data_dir, "card_images", [("99.png", at(0), encode_png(noise(4, 4, 1)))]
    )
    assert scoring.feature_maps_last_sample(spark, data_dir).isEmpty()
    append_rows(
        data_dir,
        "card_images",
        [(f"{i}.png", at(0), encode_png(noise(4, 4))) for i in (1, 2)],
    )
    row_ids = (
        scoring.feature_maps_last_sample(spark, data_dir)
        .select("row_id")
        .distinct()
        .collect()
    )
    assert row_ids == [(2,)]


@pytest.mark.parametrize("is_normalized", [False, True])
def test_tensor_compression_is_lossless(spark, is_normalized):
    preprocessing = Preprocessing(256, is_normalized)
    images = [noise(4, 4).repeat(12, axis=0).repeat(9, axis=1), noise(300, 270)]
    rows = [(*pixels.shape[:2], pixels.tobytes()) for pixels in images]
    decoded_df = create_local_table(
        spark, rows, "height int, width int, pixels binary"
    ).coalesce(1)
    actual = [
        row.tensor
        for row in pictures.images_to_tensors(decoded_df, preprocessing).collect()
    ]
    expected = np.empty((3, 256, 256), "<f4")
    for tensor, pixels in zip(actual, images, strict=True):
        tensors._resize_into(expected, pixels, preprocessing)
        assert tensors.to_numpy(tensor).tobytes() == expected.tobytes()
    assert len(actual[0][1]) < expected.nbytes / 10
    uncompressed = {"shape": expected.shape, "float32": expected.tobytes()}
    assert np.array_equal(tensors.to_numpy(uncompressed), expected)
