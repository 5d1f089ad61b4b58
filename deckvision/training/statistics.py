"""Batch-norm statistics over an image table, either exact or as training-mode moving averages."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, posexplode

from deckvision.networks.layers import NORM_MOMENTUM, BatchNorm, ForwardContext
from deckvision.networks.model import is_trained
from deckvision.operators.batching import assign_batches
from deckvision.operators.pictures import IMAGE_COLUMNS, batch_to_images
from deckvision.operators.scoring import get_inference_batch_size
from deckvision.runtime import (
    broadcasting,
    create_local_table,
    map_batches,
    materialize,
    get_scan_partition_count,
)
from deckvision.sources.stored_models import AnyModel, with_tensors

STATISTICS_SCHEMA = "layer string, channel int, n_values bigint, running_mean double, running_var double"


def compute_channel_statistics(
    images_df: DataFrame, broadcast_model: Broadcast, layer: str
) -> DataFrame:
    """Compute the count, mean and unbiased variance of each input channel of a layer."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.value.loaded
        (num_channels,) = model.shapes[f"{layer}.weight"]
        n = np.zeros(num_channels, np.int64)
        total = np.zeros(num_channels)
        sum_squares = np.zeros(num_channels)
        images = (image for batch in batches for image in batch_to_images(batch))
        for minibatch in batched(images, get_inference_batch_size(model)):
            activations = model.infer(model.inputs(minibatch), until=layer).reshape(
                num_channels, -1
            )
            n += activations.shape[1]
            total += activations.sum(axis=1)
            sum_squares += np.vecdot(activations, activations)
        channel = np.arange(num_channels, dtype=np.int32)
        yield pa.record_batch(
            {"channel": channel, "n": n, "total": total, "squares": sum_squares}
        )

    sums_df = map_batches(
        images_df,
        compute_partial_sums,
        "channel int, n bigint, total double, squares double",
    )
    n, total = F.sum("n"), F.sum("total")
    sum_squared_deviations = greatest(F.sum("squares") - total * total / n, lit(0.0))
    return (
        sums_df.filter(col("n") > 0)
        .groupBy(lit(layer).alias("layer"), "channel")
        .agg(
            n.alias("n_values"),
            (total / n).alias("running_mean"),
            (sum_squared_deviations / greatest(n - 1, lit(1))).alias("running_var"),
        )
    )


def recompute_batch_norm_statistics(
    images_df: DataFrame, model: AnyModel
) -> tuple[dict[str, np.ndarray], DataFrame]:
    """Recompute running statistics from the images, returned as named tensors and as a DataFrame.

    Takes one pass per batch-norm layer, since each depends on the updated statistics of earlier
    layers. Both results are empty if there are no images.
    """
    norm_layers = [
        layer.name for layer in model.chain.layers if isinstance(layer, BatchNorm)
    ]
    if len(norm_layers) != sum(
        param.endswith(".running_mean") for param in model.shapes
    ):
        raise ValueError(f"the {model.network} network has batch norms inside branches")
    spark = images_df.sparkSession
    tensors = {}
    all_rows = []
    images_df = images_df.select(*IMAGE_COLUMNS)
    for layer in norm_layers:
        with broadcasting(spark, with_tensors(model, tensors)) as broadcast_model:
            rows = sorted(
                compute_channel_statistics(images_df, broadcast_model, layer).collect()
            )
        if not rows:
            break
        for statistic in ("running_mean", "running_var"):
            tensors[f"{layer}.{statistic}"] = np.array([row[statistic] for row in rows])
        all_rows += rows
    return tensors, create_local_table(spark, all_rows, STATISTICS_SCHEMA).coalesce(1)


def score_in_training_mode(
    samples_df: DataFrame, num_samples: int, batch_size: int, model: AnyModel
) -> tuple[DataFrame, AnyModel]:
    """Score the complete batches of the numbered samples using per-batch batch-norm statistics.

    Returns ``row_id``, ``label`` and ``logits``, and the model with updated running statistics.

    The logits do not depend on the running statistics, which are an exponential moving average and
    can be computed as a weighted sum over batches. The batches can therefore be scored in parallel.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_model = broadcast_model.value.loaded
        local_model = base_model.copy()
        running_stats = local_model.values[local_model.trained_size :]
        training_context = ForwardContext(local_model.weights, gradients={})
        rows = (
            pair
            for batch in batches
            for pair in zip(
                batch.drop_columns(IMAGE_COLUMNS).to_pylist(), batch_to_images(batch)
            )
        )
        for minibatch in batched(rows, batch_size):
            keys, images = zip(*minibatch)
            # Only the first batch includes the decayed contribution of the initial statistics.
            running_stats[:] = (
                base_model.values[local_model.trained_size :]
                if keys[0]["batch_no"] == 0
                else 0
            )
            logits = local_model.chain.apply(
                local_model.inputs(images), training_context
            )[0].T.tolist()
            # Store the batch's contribution to the running statistics on its first row only.
            stat_updates = [running_stats.tolist()] + [[]] * (len(keys) - 1)
            scored_batch = pa.RecordBatch.from_pylist(keys).append_column(
                "logits", pa.array(logits)
            )
            yield scored_batch.append_column(
                "moves", pa.array(stat_updates, pa.list_(pa.float64()))
            )

    partitioned_df = (
        assign_batches(samples_df, batch_size, drop_last=True)
        .repartition(get_scan_partition_count(samples_df), "batch_no")
        .sortWithinPartitions("ordinal")
        .select("batch_no", "row_id", "label", *IMAGE_COLUMNS)
    )
    schema = "batch_no long, row_id long, label long, logits array<double>, moves array<double>"
    with broadcasting(samples_df.sparkSession, model) as broadcast_model:
        scored_df = materialize(map_batches(partitioned_df, score_partition, schema))

    decay_weight = F.pow(
        lit(1 - NORM_MOMENTUM), num_samples // batch_size - 1 - col("batch_no")
    )
    stat_updates_df = scored_df.select("batch_no", posexplode("moves"))
    totals = sorted(
        stat_updates_df.groupBy("pos").agg(F.sum(decay_weight * col("col"))).collect()
    )
    running_stats = np.array([total for _, total in totals])
    stats_offset = model.trained_size
    tensors = {
        param: running_stats[span.start - stats_offset : span.stop - stats_offset]
        for param, span in model.spans.items()
        if totals and not is_trained(param)
    }
    logits_df = scored_df.select("row_id", col("label").cast("int"), "logits")
    return logits_df, with_tensors(model, tensors)
