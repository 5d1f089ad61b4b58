"""Playing-card configuration: the three prediction targets and their training presets."""

from dataclasses import dataclass, field, replace

from deckvision.imaging.resize import Preprocessing
from deckvision.networks.model import AdamW

DEFAULT_SEED = 0

# The test split is used to select the best epoch; the validation split is used for final evaluation.
TRAIN, TEST, VALID = SPLITS = ("train", "test", "valid")

SUITS = ("clubs", "diamonds", "hearts", "spades")

# Regular expressions for paths excluded from training, keyed by the reported exclusion reason.
EXCLUDED_PATH_PATTERNS = {"output_path": "output", "link_path": ".lnk"}


@dataclass(frozen=True)
class Target:
    """A prediction target with class codes 0 to ``classes - 1``.

    ``dropped_codes`` lists codes that are recognized but deliberately filtered out.
    """

    name: str
    classes: int
    dropped_codes: tuple[int, ...] = ()


JOKER_CODE = 13
RANK_TARGET = Target("rank", 13, dropped_codes=(JOKER_CODE,))
CARD_TARGET = Target("card", 53)
SUIT_TARGET = Target("suit", len(SUITS))


@dataclass(frozen=True)
class Preset:
    """A training configuration.

    widths: output size of each convolutional and dense layer; empty if a backbone defines them.
    patience: epochs without test loss improvement before stopping; None disables early stopping.
    restore_best_weights: whether an early-stopped run restores the weights with the lowest test
        loss instead of keeping its last weights.
    workers: number of data-parallel model replicas, each trained on its own shard of the batches.
    sync_every: local updates per worker before the replicas are averaged and checkpointed. They
        are also averaged at the end of each epoch.
    warmup_batches: a run starts with one worker and adds another every ``warmup_batches`` trained
        batches. With 0, all workers are active from the start.
    momentum: fraction of the previous global update added to the averaged model; 0 gives plain
        averaging.

    Training results depend only on these settings and the samples, never on the cluster.
    """

    name: str
    target: Target
    network: str
    preprocessing: Preprocessing
    optimizer: AdamW
    epochs: int
    batch_size: int
    workers: int = 32
    sync_every: int = 64
    warmup_batches: int = 64
    momentum: float = 0.8
    widths: dict[str, int] = field(default_factory=dict)
    patience: int | None = None
    min_delta: float = 0.0
    restore_best_weights: bool = True
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if (
            min(self.batch_size, self.workers, self.sync_every) < 1
            or self.patience == 0
        ):
            raise ValueError(
                "batch_size, workers, sync_every and patience must be at least 1"
            )
        if self.warmup_batches < 0 or not 0 <= self.momentum < 1:
            raise ValueError(
                "warmup_batches and momentum must be at least 0, and momentum below 1"
            )

    def workers_after(self, batches_trained: int) -> int:
        """Return the worker count for a sync round starting after ``batches_trained`` batches."""
        if not self.warmup_batches:
            return self.workers
        return min(self.workers, 1 + batches_trained // self.warmup_batches)


RANK_PRESET = Preset(
    name="rank",
    target=RANK_TARGET,
    network="strided",
    preprocessing=Preprocessing(64),
    widths={
        "conv1": 16,
        "conv2": 32,
        "conv3": 64,
        "conv4": 64,
        "linear": RANK_TARGET.classes,
    },
    optimizer=AdamW(rate=0.001, decay=0.01),
    epochs=20,
    batch_size=32,
    patience=10,
)
CARD_PRESET = Preset(
    name="card",
    target=CARD_TARGET,
    network="batchnorm",
    preprocessing=Preprocessing(32, is_normalized=True),
    widths={
        "conv1": 8,
        "conv2": 8,
        "conv3": 8,
        "lin1": 128,
        "out": CARD_TARGET.classes,
    },
    optimizer=AdamW(rate=0.001, decay=0.0001),
    epochs=100,
    batch_size=12,
)
RESNET_PRESET = Preset(
    name="resnet",
    target=RANK_TARGET,
    network="resnet",
    preprocessing=Preprocessing(32, is_normalized=True),
    optimizer=AdamW(rate=0.001, decay=0.0),
    epochs=50,
    batch_size=12,
)
SUIT_PRESET = replace(
    CARD_PRESET,
    name="suit",
    target=SUIT_TARGET,
    widths={
        "conv1": 8,
        "conv2": 16,
        "conv3": 16,
        "lin1": 64,
        "out": SUIT_TARGET.classes,
    },
    epochs=12,
)

PRESETS = {
    preset.name: preset
    for preset in (RANK_PRESET, CARD_PRESET, RESNET_PRESET, SUIT_PRESET)
}

FULL_IMAGE_SIZE = 256
FULL_WIDTHS = {
    "strided": {"conv1": 64, "conv2": 128, "conv3": 256, "conv4": 256},
    "batchnorm": {"conv1": 64, "conv2": 64, "conv3": 64, "lin1": 512},
    "resnet": {},
}


def full_size(preset: Preset) -> Preset:
    """Return a copy of ``preset`` with 256-pixel inputs and full-width layers."""
    return replace(
        preset,
        preprocessing=replace(preset.preprocessing, side=FULL_IMAGE_SIZE),
        widths=preset.widths | FULL_WIDTHS[preset.network],
    )
