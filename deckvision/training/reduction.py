"""Aggregate per-task gradients and apply the optimizer on the executors.

Adam updates each weight independently, so its state can be sharded across executors (Rajbhandari
et al. 2020). One shuffle co-locates a chunk's values, moments and partial gradients. No process
holds all of the moments, and nothing model-sized is collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deckvision.networks.model import AdamW, ModelSpec, TrainingState, is_trained
from deckvision.operators.weights import MOMENT_SLOTS, tensors_to_chunks
from deckvision.runtime import map_batches

# One row per task and chunk; piece_no is the task's partition id.
PARTIAL_GRADIENT_SCHEMA = "param string, chunk_no bigint, sums binary, piece_no bigint, n bigint, loss_sum double"

# A double-precision weight table. Only value rows of trainable tensors set the last three columns.
UPDATED_WEIGHTS_SCHEMA = (
    "param string, slot string, shape array<int>, chunk_no int, vals array<double>, "
    "loss double, gradient_squares double, change_squares double"
)

CHUNK_KEY = ("param", "chunk_no")
CHUNKS_PER_BATCH = 64
SUMMED_BYTES_PER_TASK = 64 * 2**20


def terms(
    spec: ModelSpec, sums: np.ndarray, n: int, loss_sum: float
) -> Iterator[pa.RecordBatch]:
    """Return a task's ``PARTIAL_GRADIENT_SCHEMA`` rows. ``sums`` has the layout of the model's values
    and holds the gradient and the post-batch running statistics, each summed over ``n`` samples.
    """
    task_fields = {
        "piece_no": TaskContext.get().partitionId(),
        "n": n,
        "loss_sum": loss_sum,
    }
    rows = (
        {
            "param": row["param"],
            "chunk_no": row["chunk_no"],
            "sums": row["vals"].tobytes(),
        }
        | task_fields
        for row in tensors_to_chunks("sums", spec.tensors(sums))
    )
    return map(pa.RecordBatch.from_pylist, batched(rows, CHUNKS_PER_BATCH))


def _update_chunk(
    param: str, rows: Iterator[dict], spec: ModelSpec, optimizer: AdamW, step: int
) -> list[dict]:
    """Compute a chunk's updated slots from its partial gradients and current state rows."""
    pieces_by_slot = defaultdict(list)
    total = 0.0
    n = 0
    loss_sum = 0.0
    for row in rows:
        if row["sums"] is None:
            pieces_by_slot[row["slot"]].append(row["vals"].values.to_numpy())
        else:
            total += np.frombuffer(row["sums"])
            n = n + row["n"]
            loss_sum = loss_sum + row["loss_sum"]
    mean = total / n
    if not is_trained(param):
        return [{"slot": "value", "vals": mean}]
    current_state = {
        slot: np.concatenate(pieces, dtype=np.float64)
        for slot, pieces in pieces_by_slot.items()
    }
    values = current_state["value"].copy()
    moments = [current_state.get(slot, np.zeros(len(values))) for slot in MOMENT_SLOTS]
    optimizer.update(TrainingState(spec.with_values(values), *moments, step), mean)
    metrics = {
        "loss": loss_sum / n,
        "gradient_squares": np.square(mean).sum(),
        "change_squares": np.square(values - current_state["value"]).sum(),
    }
    moment_rows = (
        {"slot": slot, "vals": moment} for slot, moment in zip(MOMENT_SLOTS, moments)
    )
    return [{"slot": "value", "vals": values} | metrics, *moment_rows]


def apply_gradients(
    gradients: DataFrame,
    num_tasks: int,
    state_chunks_df: DataFrame,
    model: ModelSpec,
    optimizer: AdamW,
    step: int,
) -> DataFrame:
    """Average the partial gradients of ``num_tasks`` tasks and apply one optimizer update.

    ``gradients`` has ``PARTIAL_GRADIENT_SCHEMA`` and the result has ``UPDATED_WEIGHTS_SCHEMA``.
    ``state_chunks_df`` is the state after ``step`` updates, chunked as by ``align_chunks``; missing
    moments default to zero. Running statistics are set to their mean. Partial sums are added
    sequentially in task order, so the result is bit-identical however the chunks are partitioned.
    """
    spec = ModelSpec(model.network, model.preprocessing, model.shapes)
    schema = to_arrow_schema(StructType.fromDDL(UPDATED_WEIGHTS_SCHEMA))

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row | {"vals": values}
            for batch in batches
            for row, values in zip(
                batch.drop_columns("vals").to_pylist(), batch["vals"]
            )
        )
        records = (
            {"param": param, "shape": spec.shapes[param], "chunk_no": chunk_no}
            | slot_row
            for (param, chunk_no), chunk_rows in groupby(rows, itemgetter(*CHUNK_KEY))
            for slot_row in _update_chunk(param, chunk_rows, spec, optimizer, step)
        )
        for batch_records in batched(records, CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch_records, schema)

    n_bytes = 8 * spec.size * (num_tasks + 1 + len(MOMENT_SLOTS))
    state_df = state_chunks_df.select(*CHUNK_KEY, "piece_no", "slot", "vals")
    combined_df = gradients.unionByName(state_df, allowMissingColumns=True)
    partitioned_df = combined_df.repartition(
        math.ceil(n_bytes / SUMMED_BYTES_PER_TASK), *CHUNK_KEY
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*CHUNK_KEY, "piece_no"),
        update_partition,
        UPDATED_WEIGHTS_SCHEMA,
    )
