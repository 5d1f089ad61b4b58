"""Operators for locating and decoding images and computing image statistics.

A files DataFrame has ``path`` and either ``content`` or the ``location`` to read it from. A decoded
images DataFrame has ``height``, ``width``, ``channels`` and 8-bit ``pixels``. Only these two forms
are joined, shuffled or persisted; float tensors exist only inside tasks.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    format_string,
    isnotnull,
    lit,
    max_by,
    raise_error,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deckvision.functions import tensors
from deckvision.functions.arrays import with_pushdown_barrier
from deckvision.imaging.codec import decode_image
from deckvision.imaging.resize import Preprocessing
from deckvision.networks.architectures import COLOUR_CHANNELS
from deckvision.networks.memory import reusing_memory
from deckvision.operators.joins import bloom_prefilter, salt_join_inputs
from deckvision.runtime import (
    broadcast_if_small,
    localize_if_small,
    map_batches,
    get_image_partition_count,
    repartition_small_scan,
    get_scan_partition_count,
)
from deckvision.sources.folders import find_files, with_content
from deckvision.sources.picture_tables import fetch_content, is_addressable, places

IMAGE_COLUMNS = ("height", "width", "pixels")

# Results can be much larger than small input images, so they are emitted in small batches.
MEASURED_BATCH_ROWS = 256


def attach_images(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Left-join the file columns onto each row by ``path``, and add a ``has_file`` flag.

    A small ``df`` is broadcast to the file scan, so only matching files are shuffled. A larger one
    is joined with hot paths salted. Image content in a folder or a Parquet table stays out of that
    join and is fetched afterwards by the tasks that need it. Content that cannot be fetched
    directly, because a query plan computes it or only Spark can open its source, goes through the
    shuffle. A Bloom filter on the paths in ``df`` drops unneeded files first.

    The partition count scales with the row count and, for the salted join, with the file splits.
    """
    df = localize_if_small(df)
    n_rows = df.count()
    n_partitions = get_image_partition_count(df.sparkSession, n_rows)
    if df.isLocal():
        return _attach_images_broadcast(df, files_df, n_partitions)
    n_partitions, join_keys = max(n_partitions, get_scan_partition_count(files_df)), [
        "path",
        "_salt",
    ]
    if is_addressable(files_df):
        left_df, right_df = salt_join_inputs(df, places(files_df), ["path"])
        located_df = left_df.join(right_df, join_keys, "left").withColumn(
            "has_file", isnotnull("_place")
        )
        missing_path = when(~col("has_file"), col("path"))
        return fetch_content(
            located_df, n_rows, n_partitions, xxhash64("_salt", missing_path)
        ).drop("_salt")
    candidates_df = bloom_prefilter(df, files_df, ["path"]).withColumn(
        "has_file", lit(True)
    )
    left_df, right_df = (
        side.repartition(n_partitions, *join_keys)
        for side in salt_join_inputs(df, candidates_df, ["path"])
    )
    return (
        left_df.hint("merge")
        .join(right_df, join_keys, "left")
        .drop("_salt")
        .fillna({"has_file": False})
    )


def _attach_images_broadcast(
    df: DataFrame, files_df: DataFrame, n_partitions: int
) -> DataFrame:
    matched_df = files_df.join(broadcast(df), "path").withColumn("has_file", lit(True))
    matched_paths_df = files_df.select("path").join(
        broadcast(df.select("path")), "path", "left_semi"
    )
    unmatched_df = df.join(broadcast(matched_paths_df), "path", "left_anti")
    joined_df = unmatched_df.withColumn("has_file", lit(False)).unionByName(
        matched_df, True
    )
    return joined_df.repartition(n_partitions, xxhash64(*df.columns))


def _replace_schema_column(
    df: DataFrame, dropped_col: str, added_ddl: str
) -> tuple[StructType, pa.Schema]:
    """Return the schema with one column replaced by new ones, and the new ones' Arrow schema."""
    added_schema = StructType.fromDDL(added_ddl)
    retained_fields = [field for field in df.schema if field.name != dropped_col]
    return StructType(retained_fields + added_schema.fields), to_arrow_schema(
        added_schema
    )


def _append_batch_columns(
    batch: pa.RecordBatch, rows: list[tuple | None], added_schema: pa.Schema
) -> pa.RecordBatch:
    for i, field in enumerate(added_schema):
        values = [None if row is None else row[i] for row in rows]
        batch = batch.append_column(field, pa.array(values, field.type))
    return batch


def decode_images(
    files_df: DataFrame, strict: bool = False, keep_pixels: bool = True
) -> DataFrame:
    """Decode PNG and JPEG files, detecting the format from the content, and add a ``status``.

    The status is 'ok' for three-channel images, otherwise 'wrong_channels' or 'unreadable'. After
    ``attach_images`` it can also be 'no_path' or 'missing'. With ``strict``, a file that fails to
    decode raises an error that includes its path.
    """
    image = decode_image(col("path"), col("content"))
    if strict:
        error_message = format_string(
            "'%s' is missing or not a readable picture", "path"
        )
        image = coalesce(image, raise_error(error_message))
    has_file = col("has_file") if "has_file" in files_df.columns else lit(True)
    status = (
        when(col("path").isNull(), "no_path")
        .when(~has_file, "missing")
        .when(col("channels").isNull(), "unreadable")
        .when(col("channels") != COLOUR_CHANNELS, "wrong_channels")
        .otherwise("ok")
    )
    decoded_df = with_content(files_df).withColumn(
        "_picture", with_pushdown_barrier(image)
    )
    flattened_df = decoded_df.select("*", "_picture.*").withColumn("status", status)
    return flattened_df.drop(
        "content", "_picture", "has_file", *[] if keep_pixels else ["pixels"]
    )


def read_images(
    spark: SparkSession, source: str | Sequence[str], strict: bool = False
) -> DataFrame:
    """Read and decode all files under a folder, or a list of files."""
    return decode_images(find_files(spark, source), strict)


def load_images(df: DataFrame, files_df: DataFrame, **options) -> DataFrame:
    """Add each row's decoded image and ``status``; ``options`` are passed to ``decode_images``."""
    return decode_images(attach_images(df, select_decode_columns(files_df)), **options)


def select_decode_columns(files_df: DataFrame) -> DataFrame:
    """Select only the columns required for decoding."""
    return files_df.select(
        "path", "content" if "content" in files_df.columns else "location"
    )


def is_valid_image() -> Column:
    return col("status") == "ok"


def set_aside(pictures: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of rows without a valid image, with their status as ``reason``."""
    return pictures.where(~is_valid_image()).select(
        *columns, col("status").alias("reason")
    )


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload for each path, breaking ties by the highest ``upload_id``.

    Superseded uploads are identified without reading content, and are filtered out at the scan
    unless there are too many to broadcast. Duplicate rows are kept, because it is cheaper to
    deduplicate a job's narrow results.
    """
    metadata_df = uploads_df.select("upload_id", "path", "uploaded_at").distinct()
    latest_id = max_by("upload_id", struct("uploaded_at", "upload_id")).alias(
        "upload_id"
    )
    superseded_df = metadata_df.join(
        metadata_df.groupBy("path").agg(latest_id), "upload_id", "left_anti"
    )
    latest_df = uploads_df.join(
        broadcast_if_small(superseded_df.select("upload_id")), "upload_id", "left_anti"
    )
    files_df = latest_df.select("path", "upload_id", "content")
    return repartition_small_scan(
        files_df, "upload_id", scan=uploads_df, n_rows=uploads_df.count()
    )


def batch_to_images(batch: pa.RecordBatch) -> list[np.ndarray | None]:
    """Convert a batch of decoded images to height x width x channel arrays, inside a task."""
    return tensors.to_pixel_arrays(batch["height"], batch["width"], batch["pixels"])


def map_images(
    pictures: DataFrame,
    func: Callable,
    columns: str,
    group: int = 256,
    colour_only: bool = True,
) -> DataFrame:
    """Replace ``pixels`` with ``columns``, computed by ``func`` as one tuple per image.

    ``func`` receives at most ``group`` images per call. Rows without an image get nulls, and with
    ``colour_only`` so do images that do not have exactly three channels.
    """
    schema, added_schema = _replace_schema_column(pictures, "pixels", columns)

    def is_eligible(pixels: np.ndarray | None) -> bool:
        return pixels is not None and (
            pixels.shape[2] == COLOUR_CHANNELS or not colour_only
        )

    @reusing_memory
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), MEASURED_BATCH_ROWS):
                batch = input_batch.slice(start, MEASURED_BATCH_ROWS)
                images, rows = batch_to_images(batch), [None] * len(batch)
                for indices in batched(
                    (i for i, p in enumerate(images) if is_eligible(p)), group
                ):
                    for i, row in zip(
                        indices, func([images[i] for i in indices]), strict=True
                    ):
                        rows[i] = row
                yield _append_batch_columns(
                    batch.drop_columns("pixels"), rows, added_schema
                )

    return map_batches(pictures, process_batches, schema)


def compute_colour_sums(pictures: DataFrame) -> DataFrame:
    """Compute per-image RGB sums. Greyscale counts towards all three channels; alpha is ignored."""

    def sum_channels(images):
        for pixels in images:
            totals = pixels.sum(axis=0, dtype=np.int64).sum(axis=0).tolist()
            yield totals[:3] if len(totals) >= 3 else totals[:1] * 3

    columns = "red_sum bigint, green_sum bigint, blue_sum bigint"
    return map_images(pictures, sum_channels, columns, colour_only=False)


def measure_antialias_effect(pictures: DataFrame, side: int) -> DataFrame:
    """Compare each image resized with antialiasing ('smooth') and without it ('plain')."""

    def compare_resizes(images):
        for pixels in images:
            smooth = Preprocessing(side, antialias=True).apply(pixels, np.float64)
            plain = Preprocessing(side, antialias=False).apply(pixels, np.float64)
            abs_diff = np.abs(smooth - plain)
            yield np.mean(smooth**2), np.mean(plain**2), abs_diff.mean(), abs_diff.max()

    names = "smooth_mean_square", "plain_mean_square", "mean_abs_diff", "max_abs_diff"
    return map_images(
        pictures, compare_resizes, ", ".join(f"{name} double" for name in names)
    )


def images_to_tensors(pictures: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    """Replace ``pixels`` with the network input ``tensor`` (``tensors.FLOAT_TENSOR_SCHEMA``) and
    its per-channel ``moments``. Both are computed in a single pass."""
    preprocessed = tensors.preprocess_with_moments(preprocessing)
    return (
        pictures.withColumn("_made", preprocessed)
        .select("*", "_made.*")
        .drop("pixels", "_made")
    )
