"""Presets for tests that train in separate 4- and 32-core sessions and inspect the event logs."""

from dataclasses import replace
from pathlib import Path

import numpy as np

from deckvision.presets import RANK_PRESET
from tests.support.pictures import TINY_PRESET

CLUSTER_PRESET = replace(
    RANK_PRESET, epochs=2, batch_size=8, workers=7, sync_every=2, warmup_batches=2
)
TRAIN_SIZE = 96

# Minimal layer widths keep the model state small relative to the samples' 40 KB of pixel data.
NARROW_PRESET = replace(
    TINY_PRESET, widths=dict.fromkeys(TINY_PRESET.widths, 1) | {"linear": 3}
)
