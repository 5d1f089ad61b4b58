"""Exact data-parallel training: each update applies one gradient computed over all samples.

An update is a single Spark query that reads one weight table and writes the next:

    batches -> per-task gradients -> shuffle by chunk, with the state -> optimizer -> write

Only the loss and two norms per layer are collected to the driver.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sqrt

from deckvision.networks.memory import reusing_memory
from deckvision.networks.model import AdamW, GradientComputer
from deckvision.operators.weights import (
    MOMENT_SLOTS,
    WEIGHT_COLUMNS,
    align_chunks,
    layer_name,
)
from deckvision.presets import TRAIN, Preset
from deckvision.runtime import (
    broadcasting,
    cached,
    create_local_table,
    map_batches,
    get_image_partition_count,
    temporary_folder,
)
from deckvision.sources.folders import qualify_path
from deckvision.sources.outputs import write_table
from deckvision.sources.stored_models import AnyModel, StoredModel
from deckvision.training.reduction import (
    PARTIAL_GRADIENT_SCHEMA,
    apply_gradients,
    terms,
)
from deckvision.training.samples import SAMPLE_COLUMNS, Samples, minibatches

# Every task emits a full gradient, so fewer, longer tasks are cheaper. This cap limits the work
# that must be recomputed when an executor is lost.
MAX_BATCHES_PER_TASK = 2048

STEP_REPORT_SCHEMA = (
    "update_no int, layer string, n bigint, batches bigint, loss double, gradient_norm double, "
    "change_norm double"
)


@dataclass(frozen=True)
class PartitionedBatches:
    """Samples in ``tasks`` partitions, where every ``size`` consecutive rows form a batch."""

    rows: DataFrame
    size: int
    tasks: int


def _partition_batches(
    samples: DataFrame, size: int, num_batches: int
) -> PartitionedBatches:
    target_partitions = get_image_partition_count(
        samples.sparkSession, num_batches * size, MAX_BATCHES_PER_TASK * size
    )
    num_tasks = min(num_batches, target_partitions)
    partitioned_df = samples.repartitionById(
        num_tasks, (col("batch_no") % num_tasks).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions("batch_no", "ordinal")
    return PartitionedBatches(sorted_df.select(*SAMPLE_COLUMNS), size, num_tasks)


def consecutive_batches(samples: DataFrame, n: int, size: int) -> PartitionedBatches:
    """Batch all ``n`` numbered samples in order; the last batch may be incomplete."""
    batched_df = samples.withColumn("batch_no", expr(f"ordinal div {size}"))
    return _partition_batches(batched_df, size, math.ceil(n / size))


def interleaved_batches(samples: DataFrame, n: int, size: int) -> PartitionedBatches:
    """Assign samples round-robin to complete batches, dropping the remainder.

    Manifests are often sorted by class, and batch norm needs a mix of classes in every batch.
    """
    num_batches = n // size
    truncated_df = samples.filter(col("ordinal") < num_batches * size)
    return _partition_batches(
        truncated_df.withColumn("batch_no", col("ordinal") % num_batches),
        size,
        num_batches,
    )


@dataclass(frozen=True)
class DistributedState:
    """A model and the table of its values and optimizer moments after ``step`` updates."""

    model: AnyModel
    table: DataFrame
    step: int
    has_even_chunks: bool = False

    def pieces(self) -> DataFrame:
        """Return the state as aligned chunks for the optimizer. Moments are ignored at step 0."""
        slots = ["value", *MOMENT_SLOTS] if self.step else ["value"]
        state_df = self.table.filter(col("slot").isin(slots))
        return (
            state_df.withColumn("piece_no", lit(0))
            if self.has_even_chunks
            else align_chunks(state_df)
        )

    def weights(self) -> DataFrame:
        """Return the table cast to the 32-bit floats used in checkpoints."""
        float32_df = self.table.withColumn("vals", col("vals").cast("array<float>"))
        return float32_df.select(*WEIGHT_COLUMNS)


def synchronous_step(
    batches: PartitionedBatches,
    initial_state: DistributedState,
    optimizer: AdamW,
    path: str,
) -> tuple[DistributedState, DataFrame]:
    """Apply one update using the mean cross-entropy gradient over all samples, without dropout.

    Returns the new state, written to ``path`` in double precision, and for each ``layer`` the mean
    ``loss`` before the update and the Euclidean ``gradient_norm`` and ``change_norm``.

    Batch-norm layers use per-batch statistics, and their running statistics are updated once,
    towards the mean over all batches. The number of tasks affects only the summation order.
    """

    @reusing_memory
    def compute_partial_gradients(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        base_model = broadcast_model.value.loaded
        gradient = GradientComputer(base_model.copy())
        trained_size = base_model.trained_size
        running_stats = gradient.model.values[trained_size:]
        sums = np.zeros(base_model.size)
        n = 0
        loss_sum = 0.0
        for images, labels in minibatches(record_batches, size):
            running_stats[:] = base_model.values[trained_size:]
            loss, _ = gradient.compute(images, labels)
            sums[:trained_size] += gradient.vector * len(labels)
            sums[trained_size:] += running_stats * len(labels)
            n = n + len(labels)
            loss_sum = loss_sum + loss * len(labels)
        return terms(base_model, sums, n, loss_sum)

    spark = batches.rows.sparkSession
    size = batches.size
    model = initial_state.model
    with broadcasting(spark, model) as broadcast_model:
        gradients_df = map_batches(
            batches.rows, compute_partial_gradients, PARTIAL_GRADIENT_SCHEMA
        )
        updated_df = apply_gradients(
            gradients_df,
            batches.tasks,
            initial_state.pieces(),
            model,
            optimizer,
            initial_state.step,
        )
        saved_df = write_table(updated_df, path)
    report_df = saved_df.groupBy(layer_name(col("param")).alias("layer")).agg(
        F.max("loss").alias("loss"),
        sqrt(F.sum("gradient_squares")).alias("gradient_norm"),
        sqrt(F.sum("change_squares")).alias("change_norm"),
    )
    updated_model = StoredModel.of(model, qualify_path(spark, path), dtype=np.float64)
    return (
        DistributedState(
            updated_model, saved_df, initial_state.step + 1, has_even_chunks=True
        ),
        report_df,
    )


@contextmanager
def train_synchronously(
    samples: Samples, state: DistributedState, preset: Preset, updates: int
) -> Iterator[tuple[DistributedState, DataFrame]]:
    """Run updates over the full train split, yielding the final state and per-layer metrics.

    The final state stays in the shared temporary folder until the context exits; each earlier state
    is deleted once the next is written. Models with batch norm use only complete batches. For other
    models, batching only splits up the sum, so every sample is used. If there is nothing to train
    on, the state is unchanged and the report is empty.
    """
    train_df = samples.split(TRAIN)
    n = samples.size(TRAIN)
    size = preset.batch_size
    spark = train_df.sparkSession
    has_batch_norm = state.model.trained_size < state.model.size
    if n < (size if has_batch_norm else 1):
        yield state, create_local_table(spark, [], STEP_REPORT_SCHEMA)
        return
    batches = (interleaved_batches if has_batch_norm else consecutive_batches)(
        train_df, n, size
    )
    report_rows = []
    with (
        cached(batches.rows) if updates > 1 else nullcontext()
    ), ExitStack() as cleanup_stack:
        for update_no in range(1, updates + 1):
            with cleanup_stack.pop_all():
                path = f"{cleanup_stack.enter_context(temporary_folder(spark, 'update'))}/state"
                state, layer_metrics_df = synchronous_step(
                    batches, state, preset.optimizer, path
                )
            for layer, *metrics in sorted(layer_metrics_df.collect()):
                report_rows.append((update_no, layer, n, n // size, *metrics))
        yield state, create_local_table(
            spark, report_rows, STEP_REPORT_SCHEMA
        ).coalesce(1)
