"""Weight tables: ``param``, ``slot``, ``shape``, ``chunk_no`` and ``vals``, one row per chunk.

Concatenating a tensor's chunks gives its values in row-major order. Slot 'value' holds the tensor
itself; 'm' and 'v' hold its optimizer moments. Tables are created, validated and summarized chunk
by chunk, and a full model is only assembled for broadcasting.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    regexp_replace,
    sequence,
    sqrt,
    transform,
    try_multiply,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deckvision.functions.arrays import index_weighted_sum, total
from deckvision.functions.seeded import signed_uniform
from deckvision.imaging.resize import Preprocessing
from deckvision.networks.architectures import Shapes, validate_shapes
from deckvision.networks.model import Model, ModelSpec, TrainingState, is_trained
from deckvision.runtime import get_parallelism, create_local_table, map_batches

WEIGHTS_SCHEMA = (
    "param string, slot string, shape array<int>, chunk_no int, vals array<float>"
)
WEIGHT_COLUMNS = ("param", "slot", "shape", "chunk_no", "vals")
MOMENT_SLOTS = ("m", "v")
CHUNK_VALUES = 16_384
CHUNKS_PER_TASK = 1024

# Maximum number of values, including moments, to collect and broadcast: 512 MiB of floats.
MAX_MODEL_VALUES = 2**27


class CheckpointError(ValueError):
    """Raised when a checkpoint is missing or its tensors do not match its declared model."""


class ModelTooLarge(CheckpointError):
    """Raised when a checkpoint is too large to broadcast, even though it may be valid."""


def shape_num_elements(shape: Column) -> Column:
    return aggregate(
        shape, lit(1).cast("bigint"), lambda acc, dim: try_multiply(acc, dim)
    )


def format_shape(shape: Column) -> Column:
    """Format a shape as a string, e.g. '64x3x3x3' for [64, 3, 3, 3]."""
    return array_join(shape.cast("array<string>"), "x")


def layer_name(param: Column) -> Column:
    """Return a parameter's layer name, e.g. 'layer1.0.conv1' for 'layer1.0.conv1.weight'."""
    return regexp_replace(param, r"\.[^.]*\z", "")


def shapes_table(spark: SparkSession, shapes: Shapes) -> DataFrame:
    return create_local_table(spark, shapes.items(), "param string, shape array<int>")


def init_weights(shapes: DataFrame, seed: int, by: Sequence[str] = ()) -> DataFrame:
    """Initialize weights from a table of ``param`` and ``shape``, with one model per ``by`` group.

    Convolution and dense tensors are uniform within ``bound`` = 1 / sqrt(fan-in) of zero. Batch
    norm layers start as the identity and have a null bound. Each random value is a hash of the
    seed and its position, so the result does not depend on how the chunks are partitioned.
    """
    shape, param = col("shape"), col("param")
    layer_window = Window.partitionBy(*by, layer_name(param))
    fan_in = F.max(
        when(F.size(shape) > 1, shape_num_elements(F.slice(shape, 2, F.size(shape))))
    )
    tensors = shapes.withColumns(
        {
            "bound": 1 / sqrt(fan_in.over(layer_window)),
            "size": shape_num_elements(shape),
        }
    )
    offsets = sequence(lit(0).cast("bigint"), col("size") - 1, lit(CHUNK_VALUES))
    chunks = tensors.withColumn("start", explode(offsets))
    chunks = chunks.repartition(
        get_parallelism(shapes.sparkSession), *by, "param", "start"
    )
    chunks = chunks.withColumn("key", xxhash64(lit(seed).cast("bigint"), *by, param))

    indices = sequence("start", least(col("start") + CHUNK_VALUES, "size") - 1)
    random_values = transform(
        indices, lambda index: col("bound") * signed_uniform(col("key"), index)
    )
    constant_values = array_repeat(
        param.rlike(r"\.(weight|running_var)\z").cast("double"), F.size(indices)
    )
    values = when(col("bound").isNull(), constant_values).otherwise(random_values)
    return chunks.select(
        *by,
        param,
        lit("value").alias("slot"),
        shape,
        (col("start") / CHUNK_VALUES).cast("int").alias("chunk_no"),
        values.cast("array<float>").alias("vals"),
        "bound",
    )


def replace_head(
    weights: DataFrame, head: str, num_classes: int, seed: int
) -> DataFrame:
    """Reinitialize the last layer with ``num_classes`` outputs and drop all optimizer moments."""
    values = weights.where(col("slot") == "value").select(*WEIGHT_COLUMNS)
    is_head = col("param").isin(f"{head}.weight", f"{head}.bias")
    new_shape = concat(F.array(lit(num_classes)), F.slice("shape", 2, 1)).alias("shape")
    shapes = values.where(is_head & (col("chunk_no") == 0)).select("param", new_shape)
    return values.where(~is_head).union(
        init_weights(shapes, seed).select(*WEIGHT_COLUMNS)
    )


def tensors_to_chunks(slot: str, tensors: dict[str, np.ndarray]) -> Iterator[dict]:
    """Yield weight table rows for in-memory tensors."""
    for param, tensor in tensors.items():
        flat = tensor.ravel()
        for chunk_no, start in enumerate(range(0, len(flat), CHUNK_VALUES)):
            values = flat[start : start + CHUNK_VALUES]
            yield dict(
                zip(WEIGHT_COLUMNS, (param, slot, tensor.shape, chunk_no, values))
            )


def replace_tensors(weights: DataFrame, tensors: dict[str, np.ndarray]) -> DataFrame:
    """Overwrite a few tensors and drop their optimizer moments, leaving the others unchanged."""
    float_tensors = {
        param: tensor.astype(np.float32) for param, tensor in tensors.items()
    }
    rows = map(dict.values, tensors_to_chunks("value", float_tensors))
    unchanged = weights.where(~col("param").isin(list(tensors))).select(*WEIGHT_COLUMNS)
    return unchanged.union(
        create_local_table(weights.sparkSession, rows, WEIGHTS_SCHEMA).coalesce(1)
    )


def align_chunks(weights: DataFrame) -> DataFrame:
    """Realign a weight table to chunks of ``CHUNK_VALUES``, regardless of its input chunk sizes.

    An output chunk may span several rows, ordered by ``piece_no``.
    """
    join_keys = ["slot", "param", "chunk_no"]
    size = F.size("vals")
    window = Window.partitionBy("slot", "param").orderBy("chunk_no")
    sizes = weights.select(*join_keys, size.alias("size"))
    offsets = sizes.select(
        *join_keys, (F.sum("size").over(window) - col("size")).alias("start")
    )
    target_chunks_sql = f"sequence(start DIV {CHUNK_VALUES}, (start + size(vals) - 1) DIV {CHUNK_VALUES})"
    exploded = (
        weights.where(size > 0)
        .join(offsets, join_keys)
        .withColumn("to", explode(expr(target_chunks_sql)))
    )
    target_offset = (col("to") * CHUNK_VALUES - col("start")).cast("int")
    slice_start = greatest(target_offset, lit(0))
    return exploded.select(
        "param",
        "slot",
        "shape",
        col("to").cast("int").alias("chunk_no"),
        F.slice(
            "vals", slice_start + 1, target_offset + CHUNK_VALUES - slice_start
        ).alias("vals"),
        col("chunk_no").alias("piece_no"),
    )


def summarize_tensors(weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each tensor's ``shape``, ``n_values``, ``is_whole`` flag and two checksums.

    ``abs_sum`` is the sum of absolute values, and ``moment`` weights each by its index in the
    tensor. Chunks are reduced to scalars map-side, so their values are never shuffled.
    """
    tensor_keys = [*by, "param", "slot"]
    chunks = weights.select(
        *tensor_keys,
        "shape",
        "chunk_no",
        F.size("vals").alias("size"),
        total(col("vals"), F.abs).alias("abs_sum"),
        index_weighted_sum(col("vals"), F.abs).alias("moment"),
    )
    offset = F.sum("size").over(
        Window.partitionBy(*tensor_keys).orderBy("chunk_no")
    ) - col("size")
    return (
        chunks.withColumn("start", offset)
        .groupBy(*tensor_keys)
        .agg(
            min_by("shape", "chunk_no").alias("shape"),
            F.sum("size").alias("n_values"),
            _is_tensor_complete().alias("is_whole"),
            F.sum("abs_sum").alias("abs_sum"),
            F.sum(col("moment") + col("start") * col("abs_sum")).alias("moment"),
        )
    )


def _is_tensor_complete() -> Column:
    """Return an aggregate that checks a tensor's chunks are complete. Needs a ``size`` column."""
    return (
        (F.min("chunk_no") == 0)
        & (F.max("chunk_no") == count("*") - 1)
        & (F.min("shape") == F.max("shape"))
        & F.sum("size").eqNullSafe(shape_num_elements(F.min("shape")))
    )


def _incomplete_tensor_error(param: str, by: str, group) -> CheckpointError:
    return CheckpointError(
        f"chunks of {param} ({by} {group}) do not make a whole tensor"
    )


@contextmanager
def _wrap_tensor_mismatch() -> Iterator[None]:
    try:
        yield
    except ValueError as error:
        raise CheckpointError(f"the tensors do not fit the network: {error}") from None


def _check_moments(shapes: dict[str, Shapes]) -> None:
    """Check that each trainable tensor has matching moments. ``shapes`` is keyed by slot."""
    for slot in MOMENT_SLOTS:
        for param in filter(is_trained, shapes["value"]):
            if shapes.get(slot, {}).get(param) != shapes["value"][param]:
                raise CheckpointError(
                    f"{param} lacks a fitting optimizer moment '{slot}'"
                )


def infer_validated_spec(
    weights: DataFrame,
    network: str,
    preprocessing: Preprocessing,
    with_moments: bool = False,
) -> ModelSpec:
    """Infer the model spec from a weight table of any size, raising if the table is invalid.

    Chunks are validated on the executors. The driver collects one row per tensor and no values.
    """
    slots = ["value", *MOMENT_SLOTS] if with_moments else ["value"]
    size = when(~exists("vals", isnull), F.size("vals")).alias("size")
    chunks = weights.where(col("slot").isin(slots)).select("*", size)
    tensors = chunks.groupBy("slot", "param").agg(F.min("shape"), _is_tensor_complete())
    shapes = defaultdict(dict)
    for slot, param, shape, is_complete in tensors.collect():
        if not is_complete:
            raise _incomplete_tensor_error(param, "slot", slot)
        shapes[slot][param] = tuple(shape)
    with _wrap_tensor_mismatch():
        validate_shapes(network, preprocessing.side, shapes["value"])
    if with_moments:
        _check_moments(shapes)
    return ModelSpec(network, preprocessing, shapes["value"])


def iter_complete_tensors(
    chunks: pa.Table, by: str
) -> Iterator[tuple[object, str, tuple, list]]:
    """Yield (group, param, shape, chunk arrays) per ``by`` group and tensor; raise if incomplete."""
    chunks_by_tensor = defaultdict(dict)
    for row, values in zip(chunks.drop_columns("vals").to_pylist(), chunks["vals"]):
        chunks_by_tensor[row[by], row["param"]][row["chunk_no"]] = (
            tuple(row["shape"]),
            values.values,
        )
    for (group, param), tensor_chunks in chunks_by_tensor.items():
        shapes, arrays = zip(
            *(tensor_chunks[chunk_no] for chunk_no in sorted(tensor_chunks))
        )
        is_consistent = (
            sorted(tensor_chunks) == list(range(len(tensor_chunks)))
            and len(set(shapes)) == 1
        )
        has_nulls = any(array.null_count for array in arrays)
        if (
            not is_consistent
            or has_nulls
            or sum(map(len, arrays)) != math.prod(shapes[0])
        ):
            raise _incomplete_tensor_error(param, by, group)
        yield group, param, shapes[0], [array.to_numpy() for array in arrays]


def collect_tensors(chunks: DataFrame, by: str) -> dict[object, dict[str, np.ndarray]]:
    """Collect the tensors of each ``by`` group to the driver, after checking their total size."""
    num_values = chunks.agg(F.sum(F.size("vals"))).first()[0] or 0
    if num_values > MAX_MODEL_VALUES:
        raise ModelTooLarge(
            f"{num_values} values are too many to broadcast; the most is {MAX_MODEL_VALUES}"
        )
    table = chunks.select(by, "param", "shape", "chunk_no", "vals").toArrow()
    tensors = defaultdict(dict)
    for group, param, shape, arrays in iter_complete_tensors(table, by):
        tensors[group][param] = np.concatenate(arrays).reshape(shape)
    return tensors


def build_model(
    tensors: dict, network: str, preprocessing: Preprocessing, dtype
) -> Model:
    with _wrap_tensor_mismatch():
        return Model.of(network, preprocessing, tensors, dtype)


def assemble_model(
    weights: DataFrame, network: str, preprocessing: Preprocessing, dtype=np.float32
) -> Model:
    """Build a model from a weight table, checking its size and that it matches the network."""
    tensors = collect_tensors(weights.where(col("slot") == "value"), by="slot")["value"]
    return build_model(tensors, network, preprocessing, dtype)


def assemble_state(
    weights: DataFrame,
    network: str,
    preprocessing: Preprocessing,
    step: int,
    dtype=np.float32,
) -> TrainingState:
    """Like ``assemble_model``, but also load the optimizer moments, required unless ``step`` is 0."""
    slots = collect_tensors(weights, by="slot")
    state = TrainingState.start(
        build_model(slots["value"], network, preprocessing, dtype)
    )
    if step == 0:
        return state
    _check_moments(
        {
            slot: {p: t.shape for p, t in tensors.items()}
            for slot, tensors in slots.items()
        }
    )
    for slot, moment in zip(MOMENT_SLOTS, (state.m, state.v)):
        for param, view in state.model.tensors(moment).items():
            view[...] = slots[slot][param]
    return TrainingState(state.model, state.m, state.v, step)


def state_to_chunks(shared_state, spark: SparkSession) -> DataFrame:
    """Convert a broadcast ``TrainingState`` to a weight table, chunking it on the executors."""
    schema = to_arrow_schema(StructType.fromDDL(WEIGHTS_SCHEMA))
    num_tasks = 1 + 3 * shared_state.value.model.values.size // (
        CHUNK_VALUES * CHUNKS_PER_TASK
    )

    def iter_chunks(state: TrainingState) -> Iterator[dict]:
        slots = {"value": state.model.values} | (
            {"m": state.m, "v": state.v} if state.step else {}
        )
        for slot, vector in slots.items():
            float_vector = vector.astype(np.float32, copy=False)
            yield from tensors_to_chunks(slot, state.model.tensors(float_vector))

    def iter_task_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            task_chunks = list(iter_chunks(shared_state.value))[task_id::num_tasks]
            for rows in batched(task_chunks, CHUNKS_PER_TASK // 4):
                yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(
        spark.range(num_tasks, numPartitions=num_tasks),
        iter_task_batches,
        WEIGHTS_SCHEMA,
    )
