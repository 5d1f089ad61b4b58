"""Layer implementations for the three networks.

Activations use the channel x height x width x batch (CHWN) layout. With the batch axis last, a
convolution is a matrix product and batch norm works on contiguous rows, even in very narrow
networks. ``apply`` runs the forward pass and returns the layer's output and its backward function.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import product

import numpy as np

NORM_EPSILON, NORM_MOMENTUM = 1e-5, 0.1
NORM_TENSORS = ("weight", "bias", "running_mean", "running_var")
DROPOUT_RATE = 0.2

# Convolutions are tiled into bands of output rows with about this many multiply-adds, so that their
# windows fit in the CPU cache. Wide layers still get enough columns to amortize loading weights.
BAND_PRODUCTS, BAND_COLUMNS_PER_OUTPUT = 10**6, 4

LayerOutput = tuple[np.ndarray, Callable]


@dataclass(frozen=True)
class ForwardContext:
    """State for one forward pass. Provide zeroed ``gradients`` to train, or none for inference."""

    values: dict[str, np.ndarray]
    gradients: dict[str, np.ndarray] | None = None
    dropout: np.random.Generator | None = None


class Layer:
    def plan(
        self, channels: int, side: int, widths: dict, shapes: dict
    ) -> tuple[int, int]:
        """Add the layer's tensors to ``shapes`` and return its output channels and side length."""
        return channels, side

    def apply(self, x: np.ndarray, ctx: ForwardContext) -> LayerOutput:
        raise NotImplementedError


def _allocate_padded(shape: tuple, pad: int, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return an uninitialized array of ``shape`` padded by ``pad``, and a view of its interior."""
    channels, side, _, batch_size = shape
    padded = np.empty((channels, side + 2 * pad, side + 2 * pad, batch_size), dtype)
    return padded, padded[:, pad : pad + side, pad : pad + side]


def _sliding_windows(
    x: np.ndarray, kernel: int, stride: int, pad: int = 0, fill: float = 0.0
):
    """Return a channel x kernel x kernel x height x width x batch view of all windows."""
    if pad or not x.flags.c_contiguous:
        padded, interior = _allocate_padded(x.shape, pad, x.dtype)
        for edge in (slice(pad), slice(pad + x.shape[1], None)):
            padded[:, edge] = padded[:, :, edge] = fill
        interior[...], x = x, padded
    side = (x.shape[1] - kernel) // stride + 1
    stride_c, stride_h, stride_w, stride_n = x.strides
    shape = (len(x), kernel, kernel, side, side, x.shape[3])
    return np.ndarray(
        shape,
        x.dtype,
        x,
        0,
        (stride_c, stride_h, stride_w, stride_h * stride, stride_w * stride, stride_n),
    )


def _rows_per_band(matrix: np.ndarray, row_size: int) -> int:
    n_columns = max(BAND_PRODUCTS // matrix.size, BAND_COLUMNS_PER_OUTPUT * len(matrix))
    return max(1, n_columns // row_size)


def _bands(
    windows: np.ndarray, matrix: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield the windows for each band of output rows, with its slice of the flattened output."""
    side = windows.shape[3]
    row_size = windows.shape[4] * windows.shape[5]
    band_rows = _rows_per_band(matrix, row_size)
    for top in range(0, side, band_rows):
        yield windows[:, :, :, top : top + band_rows], slice(
            top * row_size, (top + band_rows) * row_size
        )


def _pack_batch_axis(x: np.ndarray) -> np.ndarray:
    """Return a view that packs the batch axis into a single element at each position."""
    return x.view(f"V{x.itemsize * x.shape[-1]}")


def _windows_to_matrix(windows: np.ndarray, n_rows: int) -> np.ndarray:
    """Reshape a window view into a matrix. If striding makes the positions in a row
    non-contiguous, the batch at each position is copied as a single packed element."""
    position_bytes = windows.itemsize * windows.shape[-1]
    if (
        windows.shape[-1] == 1
        or windows.shape[-2] == 1
        or windows.strides[-2] == position_bytes
    ):
        return windows.reshape(n_rows, -1)
    return _pack_batch_axis(windows).copy().view(windows.dtype).reshape(n_rows, -1)


def _im2col(x: np.ndarray, kernel: int, stride: int) -> np.ndarray:
    """Zero-pad a small input and return all of its windows as the columns of one matrix."""
    if kernel == 1:
        return (x if stride == 1 else x[:, ::stride, ::stride]).reshape(len(x), -1)
    channels, side, _, batch_size = x.shape
    pad = kernel // 2
    padded = np.zeros((channels, side + 2 * pad, side + 2 * pad, batch_size), x.dtype)
    padded[:, pad:-pad, pad:-pad] = x
    return _windows_to_matrix(
        _sliding_windows(padded, kernel, stride), channels * kernel * kernel
    )


def _correlate(windows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    y = np.empty((len(matrix), *windows.shape[3:]), windows.dtype)
    y_flat = y.reshape(len(y), -1)
    for band, span in _bands(windows, matrix):
        np.matmul(
            matrix, _windows_to_matrix(band, matrix.shape[1]), out=y_flat[:, span]
        )
    return y


def _interleave_planes(planes: np.ndarray, shape: tuple) -> np.ndarray:
    """Interleave stride x stride planes of height x channel x width x batch into one CHWN array."""
    x = np.empty(shape, planes.dtype)
    stride = len(planes)
    for i, j in product(range(stride), repeat=2):
        target = _pack_batch_axis(x)[:, i::stride, j::stride]
        target[...] = _pack_batch_axis(planes[i, j]).swapaxes(0, 1)[
            :, : target.shape[1], : target.shape[2]
        ]
    return x


def _conv_input_gradient(
    dy: np.ndarray, weight: np.ndarray, stride: int, shape: tuple
) -> np.ndarray:
    """Compute a convolution's input gradient by summing over the windows covering each position.

    Positions a stride apart are accumulated in their own plane. Within a plane, each kernel tap
    adds one contiguous block of values per band, shifted by a few rows and columns.
    """
    (_, channels, kernel, _), (_, side, _, batch_size) = weight.shape, dy.shape
    weight_by_tap = weight.transpose(0, 2, 3, 1).reshape(len(weight), -1)
    shifts = [divmod(tap - kernel // 2, stride) for tap in range(kernel)]
    row_size = channels * side * batch_size
    band_rows = _rows_per_band(weight_by_tap, side * batch_size)
    margin = -shifts[0][0] * (row_size + batch_size)
    planes = np.zeros((stride, stride, side * row_size + 2 * margin), dy.dtype)
    for top in range(0, side, band_rows):
        tap_grads = weight_by_tap.T @ dy[:, top : top + band_rows].reshape(len(dy), -1)
        tap_grads = tap_grads.reshape(
            kernel, kernel, channels, -1, side, batch_size
        ).swapaxes(2, 3)
        tap_grads = np.ascontiguousarray(tap_grads)
        # Values shifted past the end of a row fall in the padding; zero them so they do not wrap.
        for tap, (col_shift, _) in enumerate(shifts):
            tap_grads[
                :,
                tap,
                :,
                :,
                slice(-col_shift, None) if col_shift > 0 else slice(-col_shift),
            ] = 0
        blocks = tap_grads.reshape(kernel * kernel, -1)
        for block, ((row_shift, i), (col_shift, j)) in zip(
            blocks, product(shifts, repeat=2)
        ):
            start = margin + (top + row_shift) * row_size + col_shift * batch_size
            target = planes[i, j, start : start + len(block)]
            target += block
    interior = planes[:, :, margin : margin + side * row_size]
    return _interleave_planes(
        interior.reshape(stride, stride, side, channels, side, batch_size), shape
    )


@dataclass(frozen=True)
class Conv(Layer):
    """Zero-padded convolution. Adds a bias if the model has one.

    A layer with ``is_first`` set skips the input gradient, since input images do not need one.
    """

    name: str
    kernel: int = 3
    stride: int = 1
    is_first: bool = False

    def plan(self, channels, side, widths, shapes):
        shapes[f"{self.name}.weight"] = (
            widths[self.name],
            channels,
            self.kernel,
            self.kernel,
        )
        shapes[f"{self.name}.bias"] = (widths[self.name],)
        return widths[self.name], (side - 1) // self.stride + 1

    @cached_property
    def _params(self) -> tuple[str, str]:
        return f"{self.name}.weight", f"{self.name}.bias"

    def apply(self, x, ctx):
        """If the layer fits in one band, run one matmul and reuse its columns for backprop."""
        weight_name, bias_name = self._params
        weight = ctx.values[weight_name]
        bias = ctx.values.get(bias_name)
        matrix = weight.reshape(len(weight), -1)
        shape = x.shape
        side = (shape[1] - 1) // self.stride + 1
        fits_one_band = matrix.size * side * side * shape[3] <= BAND_PRODUCTS
        if fits_one_band:
            columns = _im2col(x, self.kernel, self.stride)
            y = matrix.dot(columns).reshape(-1, side, side, shape[3])
        else:
            windows = _sliding_windows(x, self.kernel, self.stride, self.kernel // 2)
            y = _correlate(windows, matrix)
        if bias is not None:
            y += bias[:, None, None, None]

        def backward(dy):
            dy_flat = dy.reshape(len(dy), -1)
            d_weight = ctx.gradients[weight_name].reshape(matrix.shape)
            if fits_one_band:
                np.matmul(dy_flat, columns.T, out=d_weight)
            else:
                d_weight_t = np.zeros(matrix.shape[::-1], matrix.dtype)
                for band, span in _bands(windows, matrix):
                    d_weight_t += (
                        _windows_to_matrix(band, len(d_weight_t)) @ dy_flat[:, span].T
                    )
                d_weight[...] = d_weight_t.T
            if bias is not None:
                ctx.gradients[bias_name][:] = np.einsum("ij->i", dy_flat)
            return (
                None
                if self.is_first
                else self._input_gradient(dy, weight, shape, fits_one_band)
            )

        return y, backward

    def _input_gradient(self, dy, weight, shape, fits_one_band):
        """Correlate with the flipped kernel when cheaper; otherwise accumulate into each window."""
        if self.stride == 1 and (self.kernel == 1 or dy.size > len(dy) ** 2):
            flipped = weight[:, :, ::-1, ::-1].swapaxes(0, 1).reshape(shape[0], -1)
            if fits_one_band:
                return flipped.dot(_im2col(dy, self.kernel, 1)).reshape(shape)
            return _correlate(
                _sliding_windows(dy, self.kernel, 1, self.kernel // 2), flipped
            )
        return _conv_input_gradient(dy, weight, self.stride, shape)


@dataclass(frozen=True)
class Dense(Layer):
    """Fully connected layer. The input is flattened in channel, row, column order."""

    name: str

    def plan(self, channels, side, widths, shapes):
        shapes[f"{self.name}.weight"] = (widths[self.name], channels * side * side)
        shapes[f"{self.name}.bias"] = (widths[self.name],)
        return widths[self.name], 1

    def apply(self, x, ctx):
        weight = ctx.values[f"{self.name}.weight"]
        x_flat = x.reshape(-1, x.shape[-1])

        def backward(dy):
            np.matmul(dy, x_flat.T, out=ctx.gradients[f"{self.name}.weight"])
            ctx.gradients[f"{self.name}.bias"][:] = dy.sum(axis=1)
            return (weight.T @ dy).reshape(x.shape)

        return weight @ x_flat + ctx.values[f"{self.name}.bias"][:, None], backward


@lru_cache(maxsize=256)
def _norm_constants(n: int, dtype: np.dtype) -> tuple[np.ndarray, ...]:
    """Return the constants for a batch norm over ``n`` values as arrays. NumPy would convert Python
    scalars on every operation, which takes longer than the arithmetic on a few channels.
    """
    return tuple(
        np.array(c, dtype) for c in (n, n / max(n - 1, 1), NORM_MOMENTUM, NORM_EPSILON)
    )


@dataclass(frozen=True)
class BatchNorm(Layer):
    """Training uses batch statistics and updates the running statistics, which inference uses."""

    name: str

    def plan(self, channels, side, widths, shapes):
        shapes.update({f"{self.name}.{tensor}": (channels,) for tensor in NORM_TENSORS})
        return channels, side

    @cached_property
    def _params(self) -> tuple[str, ...]:
        return tuple(f"{self.name}.{tensor}" for tensor in NORM_TENSORS)

    def apply(self, x, ctx):
        weight, bias, running_mean, running_var = map(
            ctx.values.__getitem__, self._params
        )
        shape, x_flat = x.shape, x.reshape(len(x), -1)
        if ctx.gradients is None:
            scale = weight / np.sqrt(running_var + NORM_EPSILON)
            y = x_flat * scale[:, None]
            y += (bias - running_mean * scale)[:, None]
            return y.reshape(shape), None

        n, bessel_correction, momentum, epsilon = _norm_constants(
            x_flat.shape[1], x.dtype
        )
        mean = np.einsum("ij->i", x_flat) / n
        centred = x_flat - mean[:, None]
        variance = np.vecdot(centred, centred) / n
        running_mean += momentum * (mean - running_mean)
        running_var += momentum * (variance * bessel_correction - running_var)
        std = np.sqrt(variance + epsilon)
        scale = (weight / std)[:, None]
        y = centred * scale
        y += bias[:, None]

        def backward(dy):
            dy, dx = dy.reshape(centred.shape), centred
            d_weight = ctx.gradients[self._params[0]]
            d_bias = ctx.gradients[self._params[1]]
            np.einsum("ij->i", dy, out=d_bias)
            np.divide(np.vecdot(dy, centred), std, d_weight)
            dx *= (d_weight / (std * n))[:, None]
            np.subtract(dy, dx, dx)
            dx -= (d_bias / n)[:, None]
            dx *= scale
            return dx.reshape(shape)

        return y.reshape(shape), backward


def _backward_mask(
    ctx: ForwardContext, mask_fn: Callable, *args
) -> Callable[[], np.ndarray]:
    """Return a getter for a backward-pass mask. Training computes it eagerly to free ``args``."""
    if ctx.gradients is None:
        return partial(mask_fn, *args)
    mask = mask_fn(*args).view(np.uint8)
    return lambda: mask


def _first_max_mask(cells: np.ndarray, maxima: np.ndarray) -> np.ndarray:
    masks = cells == maxima
    is_unmatched = ~masks[0]
    for mask in masks[1:]:
        mask &= is_unmatched
        is_unmatched ^= mask
    return masks


@dataclass(frozen=True)
class MaxPool(Layer):
    """Max pooling with stride 2. On ties, the gradient goes to the first position."""

    kernel: int = 2

    def plan(self, channels, side, widths, shapes):
        return channels, (side + self.kernel % 2) // 2

    def apply(self, x, ctx):
        pad = (self.kernel - 1) // 2
        windows = _sliding_windows(x, self.kernel, 2, pad, -np.inf)
        cells = _windows_to_matrix(windows.transpose(1, 2, 0, 3, 4, 5), self.kernel**2)
        cells = cells.reshape(-1, len(x), *windows.shape[3:])
        y, shape = cells.max(axis=0), x.shape
        get_argmax_mask = _backward_mask(ctx, _first_max_mask, cells, y)

        def backward(dy):
            padded, dx = _allocate_padded(shape, pad, dy.dtype)
            if self.kernel > 2 or shape[1] % 2:
                padded.fill(0)
            dx_windows = _sliding_windows(padded, self.kernel, 2)
            for (i, j), is_argmax in zip(
                product(range(self.kernel), repeat=2), get_argmax_mask()
            ):
                grad = dy * is_argmax
                dx_windows[:, i, j] = (
                    dx_windows[:, i, j] + grad if self.kernel > 2 else grad
                )
            return dx

        return y, backward


class ChannelMean(Layer):
    """Global average pooling: the mean of each channel over all positions."""

    def plan(self, channels, side, widths, shapes):
        return channels, 1

    def apply(self, x, ctx):
        scale = np.full((*x.shape[1:3], 1), 1 / (x.shape[1] * x.shape[2]), x.dtype)
        return x.mean(axis=(1, 2)), lambda dy: dy[:, None, None] * scale


class Relu(Layer):
    def apply(self, x, ctx):
        get_positive_mask = _backward_mask(ctx, np.greater, x, 0)
        return np.maximum(x, 0), lambda dy: dy * get_positive_mask()


class Dropout(Layer):
    def apply(self, x, ctx):
        if ctx.dropout is None:
            return x, lambda dy: dy
        keep_mask = ctx.dropout.random(x.shape, np.float32) >= DROPOUT_RATE
        scaled_mask = keep_mask * x.dtype.type(1 / (1 - DROPOUT_RATE))
        return x * scaled_mask, lambda dy: dy * scaled_mask


class Chain(Layer):
    """Applies layers sequentially. Activations are not retained during inference."""

    def __init__(self, *layers: Layer):
        self.layers = layers

    def plan(self, channels, side, widths, shapes):
        for layer in self.layers:
            channels, side = layer.plan(channels, side, widths, shapes)
        return channels, side

    def apply(self, x, ctx):
        backward_fns = []
        for layer in self.layers:
            x, backward_fn = layer.apply(x, ctx)
            if ctx.gradients is not None:
                backward_fns.append(backward_fn)

        def backward(dy):
            while backward_fns:
                dy = backward_fns.pop()(dy)
            return dy

        return x, backward


@dataclass(frozen=True)
class ResidualBlock(Layer):
    """Applies the body and shortcut branches to the same input and sums their outputs."""

    body: Chain
    shortcut: Chain

    def plan(self, channels, side, widths, shapes):
        output_dims = self.body.plan(channels, side, widths, shapes)
        if output_dims != self.shortcut.plan(channels, side, widths, shapes):
            raise ValueError(
                f"the branches beside {self.body.layers[0].name} differ in width"
            )
        return output_dims

    def apply(self, x, ctx):
        body_out, body_backward = self.body.apply(x, ctx)
        shortcut_out, shortcut_backward = self.shortcut.apply(x, ctx)
        return body_out + shortcut_out, lambda dy: body_backward(
            dy
        ) + shortcut_backward(dy)
