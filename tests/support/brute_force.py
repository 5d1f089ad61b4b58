"""Naive reference implementations of image and network operations, independent of library code."""

from collections import defaultdict
from functools import cache

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tests.support.tables import read_rows, run_sql


def decode(content: bytes | None) -> np.ndarray | None:
    """Decode an image with Java ImageIO, returning None if it is unreadable."""
    jvm = SparkSession.active()._jvm
    try:
        image = content and jvm.javax.imageio.ImageIO.read(
            jvm.java.io.ByteArrayInputStream(content)
        )
    except Py4JJavaError:
        return None
    if not image:
        return None
    height = image.getHeight()
    width = image.getWidth()
    data = image.getRaster().getDataElements(0, 0, width, height, None)
    return np.frombuffer(data, np.uint8).reshape(height, width, -1)


@cache
def stored_pictures(folder: str) -> dict[str, np.ndarray | None]:
    return {
        row["path"]: decode(row["content"]) for row in read_rows(folder, "card_images")
    }


def load_colour_images(folder: str) -> dict[str, np.ndarray]:
    return {
        p: x
        for p, x in stored_pictures(folder).items()
        if x is not None and x.shape[2] == 3
    }


def load_samples(folder: str, splits_sql: str, *splits: str) -> list[dict]:
    """Load prepared rows with an RGB image for the given splits (default all), sorted by row_id."""
    images = load_colour_images(folder)
    rows = run_sql(folder, splits_sql).sort_by("row_id")
    split_rows = (
        row for row in rows.to_pylist() if not splits or row["split"] in splits
    )
    return [
        row | {"pixels": images[row["path"]]}
        for row in split_rows
        if row["path"] in images
    ]


@cache
def _resize_weights(size: int, side: int, antialias: bool) -> np.ndarray:
    scale = size / side
    radius = max(scale, 1) if antialias else 1
    rows = [
        [max(0, 1 - abs(j + 0.5 - (i + 0.5) * scale) / radius) for j in range(size)]
        for i in range(side)
    ]
    return np.array([np.array(row) / sum(row) for row in rows])


def tensor(
    pixels, side: int, is_normalized: bool = False, antialias: bool = True
) -> np.ndarray:
    y_weights, x_weights = (
        _resize_weights(size, side, antialias) for size in pixels.shape[:2]
    )
    planes = np.array(
        [
            y_weights @ (pixels[:, :, c] / 255) @ x_weights.T
            for c in range(pixels.shape[2])
        ]
    )
    return (planes - 0.5) / 0.5 if is_normalized else planes


class ReferenceNetwork:
    """Double-precision forward pass over NCHW tensors, computed one kernel offset at a time."""

    def __init__(self, kind: str, side: int, is_normalized: bool, weights: dict):
        self.kind = kind
        self.side = side
        self.is_normalized = is_normalized
        self.weights = weights
        self.is_training, self.entering = False, {}

    @staticmethod
    def _taps(x, kernel, stride, pad, fill):
        x = np.pad(x, [(0, 0), (0, 0), (pad, pad), (pad, pad)], constant_values=fill)
        span = (x.shape[2] - kernel) // stride * stride + 1
        for i, j in np.ndindex(kernel, kernel):
            yield i, j, x[:, :, i : i + span : stride, j : j + span : stride]

    def conv(self, name, x, stride=1):
        w = self.weights[f"{name}.weight"]
        taps = self._taps(x, w.shape[2], stride, w.shape[2] // 2, 0)
        y = sum(
            np.tensordot(w[:, :, i, j], tap, (1, 1)) for i, j, tap in taps
        ).swapaxes(0, 1)
        return y + self.weights.get(f"{name}.bias", np.zeros(1))[:, None, None]

    def pool(self, x, kernel=2, pad=0):
        return np.max(
            [tap for _, _, tap in self._taps(x, kernel, 2, pad, -np.inf)], axis=0
        )

    def norm(self, name, x):
        self.entering[name] = x
        suffixes = "weight", "bias", "running_mean", "running_var"
        gamma, beta, mean, var = (
            self.weights[f"{name}.{suffix}"][:, None, None] for suffix in suffixes
        )
        if self.is_training:
            mean = x.mean((0, 2, 3), keepdims=True)
            var = x.var((0, 2, 3), keepdims=True)
        return gamma * (x - mean) / np.sqrt(var + 0.00001) + beta

    def dense(self, name, x):
        self.entering[name] = x = x.reshape(len(x), -1)
        return x @ self.weights[f"{name}.weight"].T + self.weights[f"{name}.bias"]

    def strided(self, x):
        x = self.conv("conv1", x, 2).clip(0)
        x = self.pool(self.conv("conv2", x, 2).clip(0))
        x = self.pool(self.conv("conv3", x, 2).clip(0))
        return self.dense("linear", self.conv("conv4", x, 2).clip(0))

    def batchnorm(self, x):
        for n in "123":
            x = self.pool(self.norm(f"bn{n}", self.conv(f"conv{n}", x)).clip(0))
        return self.dense("out", self.dense("lin1", x).clip(0))

    def resnet(self, x):
        x = self.pool(self.norm("bn1", self.conv("conv1", x, 2)).clip(0), 3, 1)
        for block in [
            f"layer{s}.{b}" for s, n in zip("1234", (3, 4, 6, 3)) for b in range(n)
        ]:
            stride = 2 if block in ("layer2.0", "layer3.0", "layer4.0") else 1
            y = self.norm(f"{block}.bn1", self.conv(f"{block}.conv1", x)).clip(0)
            y = self.norm(f"{block}.bn2", self.conv(f"{block}.conv2", y, stride)).clip(
                0
            )
            y = self.norm(f"{block}.bn3", self.conv(f"{block}.conv3", y))
            if block.endswith(".0"):
                x = self.norm(
                    f"{block}.downsample.1",
                    self.conv(f"{block}.downsample.0", x, stride),
                )
            x = (x + y).clip(0)
        return self.dense("fc", x.mean((2, 3)))

    def inputs(self, images) -> np.ndarray:
        return np.array(
            [tensor(pixels, self.side, self.is_normalized) for pixels in images]
        )

    def logits(self, images) -> np.ndarray:
        if self.side > 64 and len(images) > 1:
            return np.concatenate([self.logits([pixels]) for pixels in images])
        return getattr(self, self.kind)(self.inputs(images))

    def convolution_outputs(self, pixels):
        x = self.inputs([pixels])
        for layer_no in (1, 2, 3, 4):
            x = self.conv(f"conv{layer_no}", x, 2)
            yield layer_no, x[0]


def losses(logits: np.ndarray, labels) -> np.ndarray:
    return np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(logits)), labels]


def load_stored_tensors(
    folder: str, checkpoint_id: int
) -> dict[str, dict[str, np.ndarray]]:
    sql = f"""SELECT slot, param, any_value(shape) sizes, flatten(list(vals ORDER BY chunk_no)) v
              FROM checkpoint_tensors WHERE checkpoint_id = {checkpoint_id} GROUP BY ALL"""
    slots = defaultdict(dict)
    for row in run_sql(folder, sql).to_pylist():
        slots[row["slot"]][row["param"]] = np.array(row["v"]).reshape(row["sizes"])
    return slots


def get_best_header(folder: str, model_name: str) -> dict:
    headers = [
        row
        for row in read_rows(folder, "checkpoints")
        if row["model_name"] == model_name
    ]
    return min(
        headers,
        key=lambda h: (-(h["accuracy_pct"] or 0), h["epoch"], h["checkpoint_id"]),
    )


def load_network(folder: str, header: dict) -> ReferenceNetwork:
    weights = load_stored_tensors(folder, header["checkpoint_id"])["value"]
    return ReferenceNetwork(
        header["network"], header["input_side"], header["is_normalized"], weights
    )


def load_best_network(folder: str, model_name: str) -> ReferenceNetwork:
    return load_network(folder, get_best_header(folder, model_name))
