"""Models loaded lazily from a weight table. Only the table's location is sent to executors."""

from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

from deckvision.networks.architectures import validate_shapes
from deckvision.networks.model import Model, ModelSpec
from deckvision.operators.weights import WEIGHT_COLUMNS, iter_complete_tensors
from deckvision.sources.folders import resolve


@dataclass(frozen=True, eq=False)
class StoredModel(ModelSpec):
    """A model that each Python worker loads directly from storage, so its size is limited only by
    worker memory. It can be used in place of a ``Model`` for scoring.

    ``location`` is the fully qualified path of a weight table. If the table contains several
    checkpoints, ``checkpoint_id`` selects one. The ``changed`` tensors are serialized with this
    object and override stored tensors of the same name, resetting their optimizer moments.
    """

    location: str
    checkpoint_id: int | None = None
    dtype: type = np.float32
    changed: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, spec: ModelSpec, location: str, **options) -> "StoredModel":
        return cls(spec.network, spec.preprocessing, spec.shapes, location, **options)

    def vectors(self, *slots: str) -> list[np.ndarray]:
        """Read each slot as a flat vector with the same layout as a model's values. Slots other
        than 'value' cover only trainable tensors and are zero-filled where data is missing.
        """
        filesystem, path = resolve(self.location)
        filters = [("slot", "in", slots)]
        if self.checkpoint_id is not None:
            filters.append(("checkpoint_id", "=", self.checkpoint_id))
        chunks = pq.read_table(
            path,
            filesystem=filesystem,
            columns=list(WEIGHT_COLUMNS),
            filters=filters,
            partitioning=None,
            use_threads=False,
        )
        sizes = {
            slot: self.size if slot == "value" else self.trained_size for slot in slots
        }
        vectors = {slot: np.zeros(size, self.dtype) for slot, size in sizes.items()}
        views = {slot: self.tensors(vector) for slot, vector in vectors.items()}
        for slot, param, _, tensor_chunks in iter_complete_tensors(chunks, by="slot"):
            if param in views[slot] and param not in self.changed:
                np.concatenate(tensor_chunks, out=views[slot][param].ravel())
        if "value" in slots:
            for param, tensor in self.changed.items():
                views["value"][param][...] = tensor
        return list(vectors.values())

    @cached_property
    def loaded(self) -> Model:
        """The in-memory model. When broadcast, it is loaded once per worker, not per task."""
        return self.with_values(*self.vectors("value"))


AnyModel = Model | StoredModel


def with_tensors(model: AnyModel, tensors: dict[str, np.ndarray]) -> AnyModel:
    """Return a copy of the model with the given tensors replaced.

    Raises ValueError if their shapes do not match the network. The input model is not modified,
    and a stored model is not loaded.
    """
    if isinstance(model, Model):
        weights = model.weights | tensors
        return Model.of(model.network, model.preprocessing, weights, model.values.dtype)
    shapes = model.shapes | {param: tensor.shape for param, tensor in tensors.items()}
    validate_shapes(model.network, model.preprocessing.side, shapes)
    return replace(model, shapes=shapes, changed=model.changed | tensors)
