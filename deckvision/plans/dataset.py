"""Data access for jobs: the labelled dataset, logs and stored models in a data directory."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from deckvision.networks.model import ModelSpec
from deckvision.operators.pictures import (
    decode_images,
    select_decode_columns,
    is_valid_image,
    load_images,
)
from deckvision.operators.splits import Splits, prepare_splits
from deckvision.operators.weights import CheckpointError
from deckvision.presets import Target
from deckvision.runtime import run_in_parallel, repartition_small_scan
from deckvision.sources.checkpoints import CheckpointStore
from deckvision.sources.stored_models import AnyModel
from deckvision.sources.tables import read_table

# Model names expected in the data directory's checkpoints.
RANK_FULL = "rank_full"
RANK_SMALL = "rank_small"
CARD_SMALL = "card_small"
RESNET_SMALL = "resnet_small"
RESNET_BACKBONE = "resnet_backbone"


def check_classes[M: ModelSpec](model: M, model_name: str, target: Target) -> M:
    if model.classes != target.classes:
        raise CheckpointError(
            f"model '{model_name}' has {model.classes} outputs, but {target.name} needs {target.classes}"
        )
    return model


@dataclass(frozen=True)
class Dataset:
    """The tables in a data directory. Set ``store`` to read checkpoints from another directory."""

    spark: SparkSession
    folder: str
    store: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def manifest(self) -> DataFrame:
        return self.table("card_manifest")

    @property
    def images(self) -> DataFrame:
        return self.table("card_images")

    @property
    def checkpoints(self) -> CheckpointStore:
        return CheckpointStore(self.spark, self.store or self.folder)

    def splits(self, target: Target) -> Splits:
        return prepare_splits(self.manifest, target)

    def pictures(self, df: DataFrame) -> DataFrame:
        """Load each row's image, keeping only rows with a three-channel image."""
        return load_images(df, self.images).filter(is_valid_image())

    def all_pictures(self) -> DataFrame:
        """Return every stored three-channel image, including those not in the manifest."""
        return decode_images(
            repartition_small_scan(select_decode_columns(self.images), "path")
        ).filter(is_valid_image())

    def model_and_splits(
        self, model_name: str, target: Target, dtype=np.float32
    ) -> tuple[AnyModel, Splits]:
        """Load a model's best checkpoint and the dataset splits labelled for ``target``."""
        load_model = partial(self.checkpoints.load_checkpoint, model_name, dtype=dtype)
        model, splits = run_in_parallel(
            self.spark, load_model, partial(self.splits, target)
        )
        return check_classes(model, model_name, target), splits
