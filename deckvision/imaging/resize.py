"""Resizing and normalization of 8-bit images into network input tensors."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Normalization maps 0..1 to -1..1.
NORMAL_MEAN, NORMAL_STD = 0.5, 0.5

# Padding, in elements, between the tensors of a batch. A stride that is a multiple of a large power
# of two would cause CPU cache conflict misses while the tensors are interleaved.
TENSOR_GAP = 16


def to_planes(pixels: np.ndarray, dtype=np.float32) -> np.ndarray:
    """Convert height x width x channel bytes to channel x height x width floats in [0, 1]."""
    planes = pixels.transpose(2, 0, 1).astype(dtype, order="C")
    planes /= 255
    return planes


@lru_cache(maxsize=256)
def axis_weights(
    size: int, target: int, antialias: bool, dtype: np.dtype
) -> np.ndarray:
    """Return the size x target bilinear matrix. Antialiasing widens the kernel when downscaling."""
    scale = size / target
    support = max(scale, 1.0) if antialias else 1.0
    distance = np.abs(
        np.arange(size)[:, None] + 0.5 - (np.arange(target) + 0.5) * scale
    )
    weights = np.maximum(0.0, 1.0 - distance / support)
    return (weights / weights.sum(axis=0)).astype(dtype)


def resize(
    planes: np.ndarray, height: int, width: int, antialias: bool = True
) -> np.ndarray:
    """Resize channel x height x width floats, ignoring the aspect ratio and without rounding."""
    channels, n_rows, n_cols = planes.shape
    resized_x = planes.reshape(-1, n_cols) @ axis_weights(
        n_cols, width, antialias, planes.dtype
    )
    y_weights = axis_weights(n_rows, height, antialias, planes.dtype).T
    return y_weights @ resized_x.reshape(channels, n_rows, width)


@dataclass(frozen=True)
class Preprocessing:
    """A model's image preprocessing config. Saved with the weights so all jobs use the same one."""

    side: int
    is_normalized: bool = False
    antialias: bool = True

    def apply(self, pixels: np.ndarray, dtype=np.float32) -> np.ndarray:
        """Convert height x width x channel bytes to channel x side x side floats."""
        tensor = resize(to_planes(pixels, dtype), self.side, self.side, self.antialias)
        if self.is_normalized:
            tensor -= NORMAL_MEAN
            tensor /= NORMAL_STD
        return tensor

    def stack(self, images: Sequence[np.ndarray], dtype=np.float32) -> np.ndarray:
        """Preprocess and stack images into a channel x side x side x batch network input."""
        size = images[0].shape[2] * self.side**2
        rows = np.empty((len(images), size + TENSOR_GAP), dtype)[:, :size]
        for row, pixels in zip(rows, images):
            row[:] = self.apply(pixels, dtype).ravel()
        return np.ascontiguousarray(rows.T).reshape(
            -1, self.side, self.side, len(images)
        )
