"""Model classes that jobs broadcast, and the optimizer and state used to train them."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from deckvision.imaging.resize import Preprocessing
from deckvision.networks.architectures import (
    NETWORKS,
    Shapes,
    validate_shapes,
    get_head_name,
)
from deckvision.networks.layers import Chain, ForwardContext

# Adam's decay rates for the first and second moments, and the epsilon that avoids division by zero.
BETA1, BETA2, ADAM_EPSILON = 0.9, 0.999, 1e-8

# Weights are updated in blocks small enough to fit in the CPU cache.
UPDATE_BLOCK_SIZE = 2**14


def is_trained(param: str) -> bool:
    """Return True for trainable parameters (weights and biases), False for running statistics."""
    return param.endswith((".weight", ".bias"))


@dataclass(frozen=True, eq=False)
class ModelSpec:
    """A network, its preprocessing, and its tensor layout in a flat vector (trainable first)."""

    network: str
    preprocessing: Preprocessing
    shapes: Shapes

    @property
    def chain(self) -> Chain:
        return NETWORKS[self.network]

    @property
    def head(self) -> str:
        return get_head_name(self.network)

    @property
    def classes(self) -> int:
        return self.shapes[f"{self.head}.bias"][0]

    @property
    def size(self) -> int:
        return sum(map(math.prod, self.shapes.values()))

    @property
    def trained_size(self) -> int:
        return sum(
            math.prod(shape)
            for param, shape in self.shapes.items()
            if is_trained(param)
        )

    @cached_property
    def spans(self) -> dict[str, slice]:
        """The slice of the flat vector that each tensor occupies."""
        spans, start = {}, 0
        for param in sorted(
            self.shapes, key=lambda param: (not is_trained(param), param)
        ):
            spans[param] = slice(start, start := start + math.prod(self.shapes[param]))
        return spans

    def tensors(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Return named tensor views of a vector with this layout, such as a gradient or moment."""
        spans = (
            (param, span)
            for param, span in self.spans.items()
            if span.stop <= len(vector)
        )
        return {
            param: vector[span].reshape(self.shapes[param]) for param, span in spans
        }

    def with_values(self, values: np.ndarray) -> "Model":
        return Model(self.network, self.preprocessing, self.shapes, values)


@dataclass(frozen=True, eq=False)
class Model(ModelSpec):
    """A model spec with parameter values, whose dtype sets the precision of all computation."""

    values: np.ndarray

    @classmethod
    def of(
        cls, network: str, preprocessing: Preprocessing, tensors: dict, dtype=np.float32
    ):
        """The model with these named tensors; raises ValueError if they do not fit the network."""
        shapes = {param: tensor.shape for param, tensor in tensors.items()}
        validate_shapes(network, preprocessing.side, shapes)
        values = np.empty(sum(tensor.size for tensor in tensors.values()), dtype)
        model = cls(network, preprocessing, shapes, values)
        for param, view in model.weights.items():
            view[...] = tensors[param]
        return model

    @property
    def loaded(self) -> "Model":
        return self

    @property
    def weights(self) -> dict[str, np.ndarray]:
        return self.tensors(self.values)

    def inputs(self, images: Sequence[np.ndarray]) -> np.ndarray:
        return self.preprocessing.stack(images, self.values.dtype)

    def infer(self, inputs: np.ndarray, until: str | None = None) -> np.ndarray:
        """Run inference and return class x image logits, or the input to layer ``until``."""
        layers = self.chain.layers
        if until is not None:
            layers = layers[
                : [getattr(layer, "name", None) for layer in layers].index(until)
            ]
        return Chain(*layers).apply(inputs, ForwardContext(self.weights))[0]

    def copy(self) -> "Model":
        return replace(self, values=self.values.copy())


class GradientComputer:
    """Computes the gradient of a model's mean cross-entropy per batch, reusing one buffer.

    Batch norm layers update the model's running statistics in place, so pass a copy of the model.
    """

    def __init__(self, model: Model):
        self.model = model
        self.vector = np.zeros(model.trained_size, model.values.dtype)
        self._views = model.weights, model.tensors(self.vector)

    def compute(self, images, labels: np.ndarray, dropout=None) -> tuple[float, int]:
        """Write one batch's gradient to ``vector``; return the mean loss and the number correct."""
        self.vector.fill(0)
        context = ForwardContext(*self._views, dropout)
        logits, backward = self.model.chain.apply(self.model.inputs(images), context)
        shifted = logits - logits.max(axis=0)
        log_probs = shifted - np.log(np.exp(shifted).sum(axis=0))
        label_index = labels, np.arange(len(labels))
        grad_logits = np.exp(log_probs)
        grad_logits[label_index] -= 1
        backward(grad_logits / len(labels))
        return -float(log_probs[label_index].mean()), int(
            (logits.argmax(axis=0) == labels).sum()
        )


@dataclass(frozen=True, eq=False)
class TrainingState:
    """A model, Adam's first and second moments, and the optimizer step count."""

    model: Model
    m: np.ndarray
    v: np.ndarray
    step: int = 0

    @classmethod
    def start(cls, model: Model) -> "TrainingState":
        return cls(model, *np.zeros((2, model.trained_size), model.values.dtype))

    def copy(self) -> "TrainingState":
        return TrainingState(self.model.copy(), self.m.copy(), self.v.copy(), self.step)


@dataclass(frozen=True)
class AdamW:
    """Adam with decoupled weight decay (Loshchilov and Hutter 2019); plain Adam at decay 0."""

    rate: float = 0.001
    decay: float = 0.01

    def update(self, state: TrainingState, gradient: np.ndarray) -> TrainingState:
        """Apply one optimizer step, modifying the arrays of ``state`` in place."""
        step = state.step + 1
        bias_correction = math.sqrt(1 - BETA2**step)
        step_size = self.rate * bias_correction / (1 - BETA1**step)
        for start in range(0, len(gradient), UPDATE_BLOCK_SIZE):
            block = slice(start, min(start + UPDATE_BLOCK_SIZE, len(gradient)))
            g = gradient[block]
            m = state.m[block]
            v = state.v[block]
            w = state.model.values[block]
            delta = g - m
            delta *= 1 - BETA1
            m += delta
            np.square(g, delta)
            delta -= v
            delta *= 1 - BETA2
            v += delta
            if self.decay:
                w *= 1 - self.rate * self.decay
            denominator = np.sqrt(v)
            denominator += ADAM_EPSILON * bias_correction
            np.multiply(m, step_size, delta)
            delta /= denominator
            w -= delta
        return replace(state, step=step)
