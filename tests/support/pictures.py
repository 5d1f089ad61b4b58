"""Synthetic images and tiny networks for tests."""

import struct
import zlib
from dataclasses import replace
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from deckvision.imaging.resize import Preprocessing
from deckvision.networks.architectures import STAGE_BLOCKS, tensor_shapes
from deckvision.networks.model import AdamW, Model
from deckvision.presets import RANK_PRESET, Target
from deckvision.runtime import create_local_table

COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}

TINY_PRESET = replace(
    RANK_PRESET,
    name="tiny",
    target=Target("colour", 3),
    preprocessing=Preprocessing(24),
    widths={"conv1": 4, "conv2": 6, "conv3": 8, "conv4": 8, "linear": 3},
    optimizer=AdamW(rate=0.01),
    epochs=4,
    batch_size=8,
    workers=2,
    warmup_batches=0,
)


def png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(
    pixels: np.ndarray, filters=(0,), palette: np.ndarray | None = None
) -> bytes:
    """Encode a PNG with two IDAT chunks, cycling through the given filters by scanline."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), [(1, 0), (1, 0), (0, 0)])
    neighbours = left, up, upper_left = np.array(
        [padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]]
    )
    paeth = np.choose(
        abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
    )
    deltas = (
        (pixels - np.array([0 * up, left, up, (left + up) // 2, paeth])) % 256
    ).astype(np.uint8)
    filter_types = np.resize(filters, height).tolist()
    data = zlib.compress(
        b"".join(
            bytes([k]) + deltas[k, y].tobytes() for y, k in enumerate(filter_types)
        )
    )
    colour_type = COLOUR_TYPES[channels] if palette is None else 3
    chunks = [
        (b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0))
    ]
    chunks += [] if palette is None else [(b"PLTE", palette.tobytes())]
    chunks += [(b"IDAT", data[:9]), (b"IDAT", data[9:]), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(png_chunk(*chunk) for chunk in chunks)


def raw_png(
    width: int, height: int, bit_depth: int, colour_type: int, scanlines: bytes
) -> bytes:
    """Build a PNG from scanlines that are already prefixed with their filter byte."""
    header = struct.pack(">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, 0)
    chunks = [(b"IHDR", header), (b"IDAT", zlib.compress(scanlines)), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(png_chunk(*chunk) for chunk in chunks)


def encode_with_imageio(
    spark: SparkSession, pixels: np.ndarray, image_format: str, in_passes: bool
) -> bytes:
    """Encode an image with Java ImageIO; ``in_passes`` selects progressive JPEG or interlaced PNG."""
    jvm = spark._jvm
    imageio = spark._jvm.javax.imageio
    image = imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(encode_png(pixels)))
    writers = jvm.org.apache.commons.collections4.IteratorUtils.toList(
        imageio.ImageIO.getImageWritersByFormatName(image_format)
    )
    write_params = imageio.plugins.jpeg.JPEGImageWriteParam(None)
    write_params.setProgressiveMode(int(in_passes))
    output = jvm.java.io.ByteArrayOutputStream()
    stream = imageio.stream.MemoryCacheImageOutputStream(output)
    _invoke_writer_method(spark, writers[0], "setOutput", stream)
    _invoke_writer_method(
        spark,
        writers[0],
        "write",
        None,
        imageio.IIOImage(image, None, None),
        write_params,
    )
    stream.close()
    return bytes(output.toByteArray())


def _invoke_writer_method(spark: SparkSession, writer, method_name: str, *args) -> None:
    """Invoke a method via the base class, since concrete writer classes are closed to reflection."""
    gateway = spark.sparkContext._gateway
    (method,) = (
        method
        for method in writer.getClass().getSuperclass().getMethods()
        if method.getName() == method_name and method.getParameterCount() == len(args)
    )
    java_args = gateway.new_array(gateway.jvm.Object, len(args))
    for index, arg in enumerate(args):
        java_args[index] = arg
    method.invoke(writer, java_args)


def encode_jpeg(spark: SparkSession, pixels: np.ndarray) -> bytes:
    """Encode a baseline JPEG with chroma subsampling."""
    return encode_with_imageio(spark, pixels, "jpeg", in_passes=False)


def noise(height: int, width: int, channels: int = 3, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def make_tinted_image(label: int, seed: int) -> np.ndarray:
    """Generate a noise image with channel ``label`` brightest, so its class is easy to learn."""
    pixels = noise(10 + seed % 7, 12, seed=seed) // 2
    pixels[:, :, label] += 120
    return pixels


def make_tinted_dataset(
    spark: SparkSession, **split_sizes: int
) -> tuple[DataFrame, DataFrame]:
    """Return DataFrames of prepared rows and image files; keywords give each split's row count."""
    splits = [split for split, size in split_sizes.items() for _ in range(size)]
    rows = [(7 * i, split, f"{i}.png", i % 3) for i, split in enumerate(splits)]
    files = [
        (path, encode_png(make_tinted_image(label, row_id // 7)))
        for row_id, _, path, label in rows
    ]
    return (
        create_local_table(
            spark, rows, "row_id bigint, split string, path string, label int"
        ),
        create_local_table(spark, files, "path string, content binary"),
    )


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def resnet_widths(stem_width: int, num_classes: int) -> dict[str, int]:
    widths = {"conv1": stem_width, "fc": num_classes}
    for stage, num_blocks in enumerate(STAGE_BLOCKS):
        widths[f"layer{stage + 1}.0.downsample.0"] = stem_width * 4 << stage
        for block in range(num_blocks):
            for conv, factor in (("conv1", 1), ("conv2", 1), ("conv3", 4)):
                widths[f"layer{stage + 1}.{block}.{conv}"] = (
                    stem_width * factor << stage
                )
    return widths


def make_random_model(
    network: str, preprocessing: Preprocessing, widths: dict, dtype=np.float64
) -> Model:
    rng, tensors = np.random.default_rng(5), {}
    for param, shape in tensor_shapes(network, preprocessing.side, widths).items():
        if len(shape) > 1:
            tensors[param] = rng.normal(size=shape) / np.sqrt(np.prod(shape[1:]))
        elif param.endswith((".weight", ".running_var")):
            tensors[param] = rng.uniform(0.5, 1.5, shape)
        elif network != "resnet" or not ("conv" in param or "downsample.0" in param):
            tensors[param] = rng.normal(0.1, 0.1, shape)
    return Model.of(network, preprocessing, tensors, dtype)
