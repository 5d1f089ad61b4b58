"""Tests for updating chunked weight tables: the sharded optimizer and tensor replacement."""

import pickle
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from deckvision.imaging.resize import Preprocessing
from deckvision.networks.model import AdamW, TrainingState
from deckvision.operators import weights
from deckvision.runtime import create_local_table, map_batches, shared_folder
from deckvision.sources.checkpoints import CheckpointStore
from deckvision.sources.stored_models import with_tensors
from deckvision.training import reduction
from deckvision.training.synchronous import DistributedState
from tests.support.pictures import TINY_PRESET, make_random_model


def make_multi_chunk_state(step: int) -> TrainingState:
    """Build a synthetic training state in which one tensor spans three chunks."""
    widths = TINY_PRESET.widths | {"conv3": 64, "conv4": 64}
    model = make_random_model("strided", Preprocessing(24), widths, np.float32)
    return TrainingState(model, model.values * 2, model.values**2, step)


def make_unevenly_chunked_weights(spark, state: TrainingState):
    """Build a state's weight table with different chunk boundaries per slot and some empty chunks."""
    rng, rows = np.random.default_rng(0), []
    for slot, vector in {
        "value": state.model.values,
        "m": state.m,
        "v": state.v,
    }.items():
        for param, tensor in state.model.tensors(vector).items():
            split_points = np.sort(rng.integers(tensor.size, size=2)).repeat([1, 2])
            for chunk_no, values in enumerate(np.split(tensor.ravel(), split_points)):
                rows.append((param, slot, tensor.shape, chunk_no, values))
    return create_local_table(spark, rows, weights.WEIGHTS_SCHEMA)


@pytest.mark.parametrize("step", [0, 7])
def test_sharded_update_matches_local_update(spark, monkeypatch, step):
    state = make_multi_chunk_state(step)
    model = state.model
    initial_state = DistributedState(
        state.model, make_unevenly_chunked_weights(spark, state), step
    )
    gradient = np.random.default_rng(1).normal(size=model.size)

    def compute_partial_gradients(batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return reduction.terms(model, gradient * sum(ids), len(ids), 0.25 * len(ids))

    def run_sharded_update():
        partials_df = map_batches(
            spark.range(100, numPartitions=5),
            compute_partial_gradients,
            reduction.PARTIAL_GRADIENT_SCHEMA,
        )
        updated_df = reduction.apply_gradients(
            partials_df, 5, initial_state.pieces(), model, AdamW(), step
        )
        return updated_df.toArrow().sort_by(
            [(c, "ascending") for c in ("slot", "param", "chunk_no")]
        )

    expected = TrainingState.start(model.with_values(model.values.astype(float)))
    if step:
        expected = replace(
            expected, m=state.m.astype(float), v=state.v.astype(float), step=step
        )
    AdamW().update(expected, gradient * 49.5)
    expected_slots = {"value": expected.model.values, "m": expected.m, "v": expected.v}
    actual = run_sharded_update()
    tensors = list(weights.iter_complete_tensors(actual, by="slot"))
    assert (
        len(tensors) == 3 * len(model.shapes)
        and max(actual["chunk_no"].to_pylist()) == 2
    )
    for slot, param, _, chunks in tensors:
        assert np.allclose(
            np.concatenate(chunks),
            expected_slots[slot][model.spans[param]],
            1e-12,
            1e-14,
        )
    assert set(actual["loss"].drop_null().to_pylist()) == {0.25}
    monkeypatch.setattr(reduction, "SUMMED_BYTES_PER_TASK", 2**19)
    assert run_sharded_update().equals(actual)


def test_tensor_replacement_is_consistent_across_model_representations(spark, out):
    model = make_random_model(
        "strided", Preprocessing(24), TINY_PRESET.widths, np.float32
    )
    store = CheckpointStore(spark, out)
    store.save_checkpoint(
        "a", TrainingState(model, model.values + 1, model.values**2, 7), 0
    )
    header = store.header("a")
    n_features = model.shapes["linear.weight"][1]
    new_head = {
        "linear.weight": np.arange(5.0 * n_features).reshape(-1, 5).T,
        "linear.bias": np.ones(5),
    }
    expected = with_tensors(model, new_head)
    stored_model = with_tensors(store.stored_model(header), new_head)
    assert len(pickle.dumps(stored_model)) < 2000 + 8 * new_head["linear.weight"].size
    weights_df = weights.replace_tensors(store.weights(header), new_head)
    assembled_model = weights.assemble_model(weights_df, "strided", model.preprocessing)

    assert all(
        np.array_equal(expected.weights[p], t)
        for p, t in (model.weights | new_head).items()
    )
    assert np.array_equal(
        [stored_model.loaded.values, assembled_model.values], [expected.values] * 2
    )
    moments = stored_model.tensors(*stored_model.vectors("m"))
    params_with_moments = {
        row.param for row in weights_df.filter("slot = 'm'").collect()
    }
    assert {param for param in moments if moments[param].any()} == params_with_moments
    assert params_with_moments == model.shapes.keys() - new_head.keys()
    for base_model in (model, stored_model):
        with pytest.raises(ValueError):
            with_tensors(base_model, {"linear.weight": np.ones((5, n_features + 1))})
