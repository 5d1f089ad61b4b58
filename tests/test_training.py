"""Tests for training epochs and full runs, using a tiny network and synthetic images."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from deckvision import runtime
from deckvision.networks.model import GradientComputer, TrainingState
from deckvision.presets import RANK_PRESET
from deckvision.training.synchronous import consecutive_batches
from tests.support.pictures import TINY_PRESET, make_random_model

TRAIN_SIZE = 61
DROPOUT_PRESET = replace(
    TINY_PRESET,
    network="batchnorm",
    widths={"conv1": 4, "conv2": 4, "conv3": 4, "lin1": 16, "out": 3},
)


def make_initial_state(preset) -> TrainingState:
    model = make_random_model(
        preset.network, preset.preprocessing, preset.widths, np.float32
    )
    return TrainingState.start(model)


def train_sequentially(state: TrainingState, batches) -> tuple[TrainingState, list]:
    state, metrics = state.copy(), []
    gradient = GradientComputer(state.model)
    for images, labels in batches:
        metrics.append(gradient.compute(images, labels))
        state = TINY_PRESET.optimizer.update(state, gradient.vector)
    return state, metrics


def vectors(state: TrainingState) -> list[np.ndarray]:
    return [state.model.values, state.m, state.v]


def test_worker_count_ramps_up_during_training():
    assert [RANK_PRESET.workers_after(n) for n in (0, 63, 64, 192, 1984, 10**9)] == [
        1,
        1,
        2,
        4,
        32,
        32,
    ]
    with pytest.raises(ValueError, match="momentum below 1"):
        replace(RANK_PRESET, momentum=1)


def test_synchronous_update_balances_tasks_across_cores(spark, monkeypatch):
    monkeypatch.setattr("deckvision.training.synchronous.MAX_BATCHES_PER_TASK", 10)
    n_rows = 80 * (runtime.get_parallelism(spark) + 1)
    columns = (
        "id AS ordinal",
        "0 AS label",
        "1 AS height",
        "1 AS width",
        "binary('rgb') AS pixels",
    )
    batches = consecutive_batches(spark.range(n_rows).selectExpr(*columns), n_rows, 8)
    assert (
        batches.tasks == 2 * runtime.get_parallelism(spark)
        and batches.rows.count() == n_rows
    )
