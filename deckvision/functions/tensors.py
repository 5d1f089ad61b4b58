"""Column functions over channel x height x width float tensors.

They are iterator Arrow UDFs, so Spark runs a nest of them in one Python worker, a few rows at
a time. ``channel_means(normalize(resize(to_tensor())))`` sends only its result to the JVM.
"""

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from deckvision.imaging import resize as resizing
from deckvision.imaging.resize import Preprocessing
from deckvision.runtime import ship_package

TENSOR_SCHEMA = "struct<shape: array<int>, data: array<double>>"

# A finished tensor holds all its 32-bit floats, compressed without loss. Spark and Parquet copy
# them in one piece, where they would handle an array value by value.
FLOAT_TENSOR_SCHEMA = "struct<shape: array<int>, compressed: binary>"
MOMENT_NAMES = ("mean_value", "mean_square", "row_moment", "col_moment")

# Tensors are handed on as soon as they hold this many values.
MAX_BATCH_VALUES = 2**17
COMPRESSED_BATCH_PIXELS = 2**20


def _apply_arrow_udf(function: Callable, return_type: str, column: Column) -> Column:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return function(batches)

    ship_package(SparkSession.active())
    apply.__name__ = function.__name__
    return arrow_udf(apply, return_type)(column)


def _unpack_tensors(batches: Iterator[pa.StructArray]) -> Iterator[np.ndarray | None]:
    for batch in batches:
        for shape, data in zip(*batch.flatten()):
            yield (
                data.values.to_numpy().reshape(shape.as_py()) if data.is_valid else None
            )


def _batch_tensors(
    tensors: Iterator[np.ndarray | None],
) -> Iterator[list[np.ndarray | None]]:
    held, size = [], 0
    for tensor in tensors:
        held.append(tensor)
        size += 1 if tensor is None else tensor.size
        if size >= MAX_BATCH_VALUES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _pack_tensors(tensors: Iterator[np.ndarray | None]) -> Iterator[pa.StructArray]:
    return map(_struct_array, _batch_tensors(tensors))


def _struct_array(tensors: list[np.ndarray | None]) -> pa.StructArray:
    filled = [np.empty(0) if tensor is None else tensor for tensor in tensors]
    offsets = np.cumsum([0] + [tensor.size for tensor in filled], dtype=np.int32)
    values = (
        filled[0].ravel() if len(filled) == 1 else np.concatenate(filled, axis=None)
    )
    shapes = pa.array([tensor.shape for tensor in filled], pa.list_(pa.int32()))
    is_null = [tensor is None for tensor in tensors]
    return pa.StructArray.from_arrays(
        [shapes, pa.ListArray.from_arrays(offsets, values)],
        ["shape", "data"],
        mask=pa.array(is_null) if any(is_null) else None,
    )


def _map_tensors(function: Callable, tensor: Column) -> Column:
    def apply(batches):
        return _pack_tensors(
            None if values is None else function(values)
            for values in _unpack_tensors(batches)
        )

    apply.__name__ = function.__name__
    return _apply_arrow_udf(apply, TENSOR_SCHEMA, tensor)


def to_tensor(height="height", width="width", pixels="pixels") -> Column:
    """The decoded 8-bit picture in these columns as channel-first values from 0 to 1."""

    def scaled(batches):
        return _pack_tensors(
            None if picture is None else resizing.to_planes(picture, np.float64)
            for batch in batches
            for picture in to_pixel_arrays(*batch.flatten())
        )

    return _apply_arrow_udf(scaled, TENSOR_SCHEMA, struct(height, width, pixels))


def to_pixel_arrays(
    height: pa.Array, width: pa.Array, pixels: pa.Array
) -> list[np.ndarray | None]:
    """Height x width x channel views of decoded pictures, inside a task."""
    return [
        (
            np.frombuffer(data.as_buffer(), np.uint8).reshape(rows, columns, -1)
            if data.is_valid
            else None
        )
        for rows, columns, data in zip(height.to_pylist(), width.to_pylist(), pixels)
    ]


def resize(
    tensor: Column, height: int = 256, width: int = 256, antialias: bool = True
) -> Column:
    """Bilinear resize that ignores the aspect ratio."""

    def resized(planes):
        return resizing.resize(planes, height, width, antialias)

    return _map_tensors(resized, tensor)


def normalize(
    tensor: Column, mean=resizing.NORMAL_MEAN, std=resizing.NORMAL_STD
) -> Column:
    """(value - mean) / std."""

    def normalized(planes):
        return (planes - mean) / std

    return _map_tensors(normalized, tensor)


def channel_means(tensor: Column) -> Column:
    """The height x width mean over all channels."""

    def mean_plane(planes):
        return planes.mean(axis=0)

    return _map_tensors(mean_plane, tensor)


@lru_cache(maxsize=256)
def _row_weights(
    n_rows: int, how: Preprocessing
) -> tuple[np.ndarray, np.ndarray, list]:
    """For a resize of ``n_rows``: its matrix, each row's weight in the sums of v and of v * row,
    and by their distance, the weight of two rows' product in the sum of v * v."""
    weights = resizing.axis_weights(n_rows, how.side, how.antialias, np.dtype(float))
    pairs = (weights @ weights.T) * (2 - np.eye(n_rows))
    bands = takewhile(
        np.any, (pairs.diagonal(distance).copy() for distance in range(n_rows))
    )
    linear = np.array([weights.sum(axis=1), weights @ np.arange(how.side)])
    return weights.T.astype(np.float32, order="C"), linear, list(bands)


def _resize_into(
    target: np.ndarray, pixels: np.ndarray, how: Preprocessing
) -> np.ndarray:
    """Fill a tensor of 32-bit floats with a picture, and return the moments of its channels.

    The picture is resized across and then down. The moments follow from what lies in between, so
    they have double precision although the larger, second product has not.
    """
    planes = resizing.to_planes(pixels, np.float64)
    side = how.side
    # Resizing takes weighted means, so normalizing before it gives the same values as after it.
    if how.is_normalized:
        planes = (planes - resizing.NORMAL_MEAN) / resizing.NORMAL_STD
    across = planes @ resizing.axis_weights(
        planes.shape[2], side, how.antialias, planes.dtype
    )
    down, linear, bands = _row_weights(len(pixels), how)
    np.matmul(down, across.astype(np.float32), out=target)
    plain, by_row = (linear @ across).swapaxes(0, 1)
    squares = sum(
        np.vecdot(across[:, : len(b)], across[:, -len(b) :]) @ b for b in bands
    )
    totals = (
        plain.sum(axis=1),
        squares,
        by_row.sum(axis=1),
        plain @ np.arange(side, dtype=float),
    )
    return np.array(totals) / side**2


def _compress_planes(planes: np.ndarray) -> bytes:
    """A zstandard frame of the floats' bits, each row as its difference from the row above.

    The differences are taken between little-endian integers, so they can be undone exactly.
    """
    bits = planes.view("<u4")
    steps = np.empty_like(bits)
    steps[:, 0] = bits[:, 0]
    np.subtract(bits[:, 1:], bits[:, :-1], out=steps[:, 1:])
    return pa.compress(steps, "zstd").to_pybytes()


def _preprocess_batch(
    pictures: list[np.ndarray | None], how: Preprocessing
) -> pa.StructArray:
    channels = np.array(
        [0 if pixels is None else pixels.shape[2] for pixels in pictures]
    )
    offsets = np.cumsum([0, *channels], dtype=np.int32)
    moments = np.empty((len(MOMENT_NAMES), offsets[-1]))
    frames = [None] * len(pictures)
    for i, pixels in enumerate(pictures):
        if pixels is not None:
            planes = np.empty((channels[i], how.side, how.side), "<f4")
            moments[:, offsets[i] : offsets[i + 1]] = _resize_into(planes, pixels, how)
            frames[i] = _compress_planes(planes)
    floats = pa.array(frames, pa.binary())
    shapes = pa.array([(n, how.side, how.side) for n in channels], pa.list_(pa.int32()))
    is_null = pa.array(channels == 0)
    by_channel = pa.StructArray.from_arrays(moments, MOMENT_NAMES)
    parts = (
        pa.StructArray.from_arrays(
            [shapes, floats], ["shape", "compressed"], mask=is_null
        ),
        pa.ListArray.from_arrays(offsets, by_channel, mask=is_null),
    )
    return pa.StructArray.from_arrays(parts, ["tensor", "moments"])


def preprocess_with_moments(
    how: Preprocessing, height="height", width="width", pixels="pixels"
) -> Column:
    """From a decoded picture, a struct of the ``tensor`` in 32-bit floats, as networks take it, and
    its ``moments``: per channel, the means of v, v * v, v * row and v * column.

    It equals ``normalize(resize(to_tensor()))``, but only compressed values leave the worker.
    """
    per_lot = max(1, COMPRESSED_BATCH_PIXELS // how.side**2)

    def finished(batches):
        for batch in batches:
            for lot in batched(to_pixel_arrays(*batch.flatten()), per_lot):
                yield _preprocess_batch(lot, how)

    fields = ", ".join(f"{name}: double" for name in MOMENT_NAMES)
    result = f"struct<tensor: {FLOAT_TENSOR_SCHEMA}, moments: array<struct<{fields}>>>"
    return _apply_arrow_udf(finished, result, struct(height, width, pixels))


def to_numpy(tensor) -> np.ndarray:
    """A ``FLOAT_TENSOR``, read as a row or a dict, as an array.

    Older tables, whose tensors hold their plain bytes as ``float32``, can be read too.
    """
    shape = tensor["shape"]
    if "float32" in tensor:
        return np.frombuffer(tensor["float32"], "<f4").reshape(shape)
    steps = np.frombuffer(
        pa.decompress(tensor["compressed"], 4 * math.prod(shape), "zstd"), "<u4"
    )
    return steps.reshape(shape).cumsum(axis=1, dtype=np.uint32).view(np.float32)
