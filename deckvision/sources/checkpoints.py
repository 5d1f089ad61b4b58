"""Checkpoint storage: a header table and a chunked tensor table in one directory.

Each save writes its own ``save_id=.../model_name=.../epoch=...`` partitions, tensors first and
header last. Readers look up checkpoints by header, so an interrupted save is invisible, safe to
retry, and never affects other saves. Unpartitioned tables are read the same way.
"""

import secrets
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    col,
    count,
    desc,
    isnan,
    lit,
    size,
    when,
)

from deckvision.imaging.resize import Preprocessing
from deckvision.networks.model import Model, ModelSpec, TrainingState
from deckvision.operators.ordering import top_k_per_group
from deckvision.operators.weights import (
    WEIGHT_COLUMNS,
    CheckpointError,
    ModelTooLarge,
    build_model,
    assemble_state,
    infer_validated_spec,
    collect_tensors,
    state_to_chunks,
    summarize_tensors,
)
from deckvision.runtime import (
    broadcast_if_small,
    broadcasting,
    create_local_table,
    materialize,
    path_exists,
    repartition_small_scan,
)
from deckvision.sources.folders import qualify_path
from deckvision.sources.outputs import write_parquet
from deckvision.sources.stored_models import AnyModel, StoredModel
from deckvision.sources.tables import SCHEMAS

# Headers without the antialias column default to resizing with antialiasing.
HEADER_SCHEMA = f"{SCHEMAS['checkpoints']}, antialias boolean"
TENSOR_SCHEMA = SCHEMAS["checkpoint_tensors"]
SAVE_KEY = ["checkpoint_id", "save_id"]
MODEL_EPOCH_KEY = ["model_name", "epoch"]


def _best_checkpoint_order() -> list[Column]:
    accuracy = when(~isnan("accuracy_pct"), col("accuracy_pct"))
    return [accuracy.desc_nulls_last(), asc("epoch"), asc("checkpoint_id")]


def preprocessing_from_header(header: Row) -> Preprocessing:
    return Preprocessing(
        header.input_side, header.is_normalized, header.antialias is not False
    )


def _matches_header(header: Row) -> Column:
    return (col("checkpoint_id") == header.checkpoint_id) & (
        col("save_id") == header.save_id
    )


@contextmanager
def _checkpoint_error_context(*headers: Row) -> Iterator[None]:
    try:
        yield
    except CheckpointError as error:
        labels = (
            f"checkpoint {h.checkpoint_id} of model '{h.model_name}'" for h in headers
        )
        raise type(error)(f"{', '.join(labels)}: {error}") from None


class CheckpointStore:
    """Reads and writes checkpoints in a directory, which need not exist before the first save."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _read(self, table_name: str, base_schema: str) -> DataFrame:
        path = f"{self.folder}/{table_name}.parquet"
        schema = f"{base_schema}, save_id string"
        if not path_exists(self.spark, path):
            return create_local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path).fillna({"save_id": ""})

    def headers(self) -> DataFrame:
        return self._read("checkpoints", HEADER_SCHEMA)

    def tensors(self) -> DataFrame:
        """Return all tensor chunks, including orphaned chunks from saves without a header."""
        return self._read("checkpoint_tensors", TENSOR_SCHEMA).select(
            *SAVE_KEY, *WEIGHT_COLUMNS
        )

    def tensors_of(
        self, headers: DataFrame, carry: Sequence[str] = MODEL_EPOCH_KEY
    ) -> DataFrame:
        """Return the given checkpoints' chunks, joined with the ``carry`` header columns."""
        return self.tensors().join(
            broadcast_if_small(headers.select(*SAVE_KEY, *carry)), SAVE_KEY
        )

    def best_headers(self) -> DataFrame:
        """Return each model's most accurate checkpoint, breaking ties by lowest epoch, then ID."""
        return top_k_per_group(
            self.headers(), 1, _best_checkpoint_order(), ["model_name"]
        ).drop("place")

    def _first(
        self, model_name: str, order: list[Column], epoch: int | None = None
    ) -> Row | None:
        headers = self.headers().filter(col("model_name") == model_name)
        if epoch is not None:
            headers = headers.filter(col("epoch") == epoch)
        return headers.orderBy(*order).first()

    def header(self, model_name: str, epoch: int | None = None) -> Row:
        """Return the header of a model's best checkpoint, optionally restricted to one epoch."""
        header = self._first(model_name, _best_checkpoint_order(), epoch)
        if header is None:
            epoch_suffix = "" if epoch is None else f" of epoch {epoch}"
            raise CheckpointError(
                f"model '{model_name}' has no checkpoint{epoch_suffix} in {self.folder}"
            )
        return header

    def latest_header(self, model_name: str) -> Row | None:
        """Return the header of the checkpoint to resume training from, or None."""
        return self._first(model_name, [desc("epoch"), desc("checkpoint_id")])

    def weights(self, header: Row) -> DataFrame:
        """Return a checkpoint's weight table, scanning only its partition."""
        return self.tensors().filter(_matches_header(header)).select(*WEIGHT_COLUMNS)

    def spec(self, header: Row, with_moments: bool = False) -> ModelSpec:
        """Validate completeness and shapes and return the spec, without collecting the weights."""
        with _checkpoint_error_context(header):
            preprocessing = preprocessing_from_header(header)
            return infer_validated_spec(
                self.weights(header), header.network, preprocessing, with_moments
            )

    def stored_model(self, header: Row, dtype=np.float32) -> StoredModel:
        """Validate a checkpoint and return a reference that executors load from storage."""
        table_path = f"{self.folder}/checkpoint_tensors.parquet"
        save_path = (
            f"{table_path}/save_id={header.save_id}" if header.save_id else table_path
        )
        spec = self.spec(header)
        location = qualify_path(self.spark, save_path)
        return StoredModel.of(
            spec, location, checkpoint_id=header.checkpoint_id, dtype=dtype
        )

    def models(self, headers: Sequence[Row], dtype=np.float32) -> list[AnyModel]:
        """Return in-memory models if they can be broadcast together, otherwise stored models."""
        try:
            return self.fetch(headers, dtype)
        except ModelTooLarge:
            return [self.stored_model(header, dtype) for header in headers]

    def fetch(self, headers: Sequence[Row], dtype=np.float32) -> list[Model]:
        """Collect models to the driver, raising ``ModelTooLarge`` if they exceed the size limit."""
        predicate = reduce(or_, map(_matches_header, headers)) & (
            col("slot") == "value"
        )
        with _checkpoint_error_context(*headers):
            tensors_by_id = collect_tensors(
                self.tensors().filter(predicate), by="checkpoint_id"
            )
        models = []
        for header in headers:
            with _checkpoint_error_context(header):
                tensors = tensors_by_id[header.checkpoint_id]
                models.append(
                    build_model(
                        tensors,
                        header.network,
                        preprocessing_from_header(header),
                        dtype,
                    )
                )
        return models

    def in_lots(
        self, headers: DataFrame, max_values: int, max_models: int
    ) -> Iterator[list[Row]]:
        """Yield batches of headers within both limits; an oversized model gets its own batch."""
        grouped_chunks = (
            self.tensors().filter(col("slot") == "value").groupBy(*SAVE_KEY)
        )
        sizes = grouped_chunks.agg(F.sum(size("vals")).alias("n_values"))
        batch, n_values = [], 0
        for header in (
            headers.join(sizes, SAVE_KEY, "left")
            .fillna(0, "n_values")
            .toLocalIterator()
        ):
            if batch and (
                n_values + header.n_values > max_values or len(batch) == max_models
            ):
                yield batch
                batch, n_values = [], 0
            batch.append(header)
            n_values += header.n_values
        if batch:
            yield batch

    def model(self, header: Row, dtype=np.float32) -> AnyModel:
        return self.models([header], dtype)[0]

    def state(self, header: Row, dtype=np.float32) -> TrainingState:
        with _checkpoint_error_context(header):
            preprocessing = preprocessing_from_header(header)
            return assemble_state(
                self.weights(header), header.network, preprocessing, header.step, dtype
            )

    def load_checkpoint(
        self, model_name: str, epoch: int | None = None, dtype=np.float32
    ) -> AnyModel:
        """Load a model from its best checkpoint or the given epoch, in ``dtype`` precision."""
        return self.model(self.header(model_name, epoch), dtype)

    def _commit(self, headers: DataFrame, tensors: DataFrame) -> None:
        partition = f"save_id={uuid.uuid4()}"
        for name, df in (("checkpoint_tensors", tensors), ("checkpoints", headers)):
            write_parquet(
                df.drop("save_id"),
                f"{self.folder}/{name}.parquet/{partition}",
                MODEL_EPOCH_KEY,
            )

    def save_weights(
        self,
        model_name: str,
        spec: ModelSpec,
        weights: DataFrame,
        step: int,
        epoch: int,
        accuracy_pct: float | None = None,
        best_before_pct: float | None = None,
    ) -> int:
        """Save a weight table with its step, epoch accuracy and previous best accuracy.

        Returns the new checkpoint ID. IDs are time-ordered and need no coordination between runs.
        """
        checkpoint_id = (time.time_ns() // 10**6) << 20 | secrets.randbits(20)
        fields = {
            "checkpoint_id": checkpoint_id,
            "model_name": model_name,
            "network": spec.network,
            "input_side": spec.preprocessing.side,
            "is_normalized": spec.preprocessing.is_normalized,
            "epoch": epoch,
            "step": step,
            "accuracy_pct": accuracy_pct,
            "best_acc": best_before_pct,
            "saved_at": datetime.now(UTC),
            "antialias": spec.preprocessing.antialias,
        }
        header = create_local_table(self.spark, [fields.values()], HEADER_SCHEMA)
        key_columns = {
            name: lit(fields[name]) for name in ("checkpoint_id", *MODEL_EPOCH_KEY)
        }
        self._commit(header, weights.select(*WEIGHT_COLUMNS).withColumns(key_columns))
        return checkpoint_id

    def save_checkpoint(
        self,
        model_name: str,
        state: TrainingState,
        epoch: int,
        accuracy_pct: float | None = None,
        best_before_pct: float | None = None,
    ) -> int:
        """Save an in-memory training state (weights, moments and step) via ``save_weights``."""
        with broadcasting(self.spark, state) as broadcast_state:
            chunks = state_to_chunks(broadcast_state, self.spark)
            return self.save_weights(
                model_name,
                state.model,
                chunks,
                state.step,
                epoch,
                accuracy_pct,
                best_before_pct,
            )

    def copy_checkpoint(
        self, source: "CheckpointStore", header: Row, model_name: str
    ) -> int:
        """Copy a checkpoint from ``source``, which may be this store, under ``model_name``."""
        metadata = header.step, header.epoch, header.accuracy_pct, header.best_acc
        return self.save_weights(
            model_name, source.spec(header), source.weights(header), *metadata
        )

    def audit(self) -> DataFrame:
        """Return totals and an ``is_complete`` flag for every save with a header or tensors."""
        totals = (
            summarize_tensors(self.tensors(), SAVE_KEY)
            .groupBy(*SAVE_KEY)
            .agg(
                count("*").alias("tensors"),
                F.sum("n_values").alias("n_values"),
                F.sum("abs_sum").alias("abs_sum"),
                bool_and("is_whole").alias("is_complete"),
            )
        )
        saves = (
            self.headers()
            .select(*SAVE_KEY, *MODEL_EPOCH_KEY)
            .join(totals, SAVE_KEY, "full")
        )
        return saves.withColumn("has_header", col("model_name").isNotNull()).fillna(
            {"is_complete": False}
        )

    def publish(self, source: "CheckpointStore", saves: DataFrame) -> None:
        """Copy the given saves from another store, skipping checkpoints that already exist."""
        join_keys = ["checkpoint_id", *MODEL_EPOCH_KEY]
        requested = source.headers().join(
            saves.select(*SAVE_KEY), SAVE_KEY, "left_semi"
        )
        new_headers = materialize(
            requested.join(self.headers().select(*join_keys), join_keys, "left_anti")
        )
        if not new_headers.isEmpty():
            self._commit(
                new_headers,
                repartition_small_scan(
                    source.tensors_of(new_headers), "checkpoint_id", source.tensors()
                ),
            )
