"""Jobs that publish and restore checkpoints, initialize weights and replace model heads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, min_by, size, when

from deckvision.functions.arrays import total
from deckvision.networks.architectures import get_head_name
from deckvision.operators import weights
from deckvision.plans.dataset import RESNET_BACKBONE, Dataset
from deckvision.presets import DEFAULT_SEED, RANK_TARGET, RESNET_PRESET
from deckvision.runtime import broadcast_if_small, run_in_parallel, materialize
from deckvision.sources.checkpoints import MODEL_EPOCH_KEY, SAVE_KEY, CheckpointStore
from deckvision.sources.outputs import Commits, JobOutputs

TRAINED_FROM_SCRATCH = ("strided", "batchnorm")
RESNET_HEAD = get_head_name(RESNET_PRESET.network)


def publish_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy complete checkpoints to the store in ``output_dir`` and return the status of each save.

    Totals are read back from the store. Tensors of rejected saves are written to ``quarantine``.
    The job is idempotent: rerunning it on the same directory adds only what is missing.
    """
    source = Dataset(spark, data_dir).checkpoints
    outputs = JobOutputs(spark, output_dir, "publish_checkpoints")
    store = CheckpointStore(spark, outputs.folder)
    status = when(~col("has_header"), "no_header").when(
        ~col("is_complete"), "incomplete"
    )
    saves = materialize(
        source.audit().select(
            *SAVE_KEY, *MODEL_EPOCH_KEY, status.otherwise("published").alias("status")
        )
    )
    is_published = col("status") == "published"

    def quarantine_rejected() -> None:
        rejected = broadcast_if_small(
            saves.filter(~is_published).select(*SAVE_KEY, "status")
        )
        Commits(spark, outputs.path("quarantine")).append(
            source.tensors().join(rejected, SAVE_KEY)
        )

    run_in_parallel(
        spark,
        lambda: store.publish(source, saves.filter(is_published)),
        quarantine_rejected,
    )
    join_keys = ["checkpoint_id", *MODEL_EPOCH_KEY]
    total_cols = ("tensors", "n_values", "abs_sum")
    return saves.join(
        store.audit().select(*join_keys, *total_cols), join_keys, "left"
    ).select(
        *join_keys,
        "status",
        *[when(is_published, col(name)).alias(name) for name in total_cols],
    )


def load_best_checkpoints(
    spark: SparkSession,
    data_dir: str,
    model_name: str | None = None,
    epoch: int | None = None,
) -> DataFrame:
    """Return the shape and checksums of every weight tensor in each model's best checkpoint.

    With ``model_name``, return only that model, at ``epoch`` if given, and raise if no matching
    checkpoint exists.
    """
    store = Dataset(spark, data_dir).checkpoints
    if model_name is None:
        headers = store.best_headers()
    else:
        checkpoint_id = store.header(model_name, epoch).checkpoint_id
        headers = store.headers().filter(col("checkpoint_id") == checkpoint_id)
    values = store.tensors_of(headers).filter(col("slot") == "value")
    shape = weights.format_shape(col("shape")).alias("shape")
    return weights.summarize_tensors(
        values, ["checkpoint_id", *MODEL_EPOCH_KEY]
    ).select(
        "model_name",
        "param",
        "checkpoint_id",
        "epoch",
        shape,
        "n_values",
        "abs_sum",
        "moment",
    )


def init_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write initial ``weights`` for each model trained from scratch and return per-tensor stats."""
    store = Dataset(spark, data_dir).checkpoints
    headers = store.best_headers().filter(col("network").isin(*TRAINED_FROM_SCRATCH))
    chunks = store.tensors_of(headers).filter(col("slot") == "value")
    shapes = chunks.groupBy("model_name", "param").agg(
        min_by("shape", "chunk_no").alias("shape")
    )
    initial_weights = weights.init_weights(shapes, seed, by=["model_name"])
    stored = JobOutputs(spark, output_dir, "init_weights").write(
        "weights", initial_weights, ["model_name"]
    )
    num_values = F.sum(size("vals"))
    values = col("vals")
    return stored.groupBy("model_name", "param").agg(
        num_values.alias("n_values"),
        F.max("bound").alias("bound"),
        F.min(array_min("vals")).cast("double").alias("min_value"),
        F.max(array_max("vals")).cast("double").alias("max_value"),
        (F.sum(total(values)) / num_values).alias("mean_value"),
        (F.sum(total(values, lambda value: value * value)) / num_values).alias(
            "mean_square"
        ),
    )


def replace_resnet_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the backbone's ``weights`` with a new rank classifier head and return per-tensor stats."""
    store = Dataset(spark, data_dir).checkpoints
    backbone = store.weights(store.header(RESNET_BACKBONE))
    updated_weights = weights.replace_head(
        backbone, RESNET_HEAD, RANK_TARGET.classes, seed
    )
    stored = JobOutputs(spark, output_dir, "replace_resnet_head").write(
        "weights", updated_weights
    )
    is_new = col("param").startswith(f"{RESNET_HEAD}.")
    return weights.summarize_tensors(stored).select(
        "param",
        weights.format_shape(col("shape")).alias("shape"),
        "n_values",
        is_new.alias("is_new"),
        when(~is_new, col("abs_sum")).alias("kept_abs_sum"),
        when(is_new, col("abs_sum") / col("n_values")).alias("new_abs_mean"),
    )
