"""Batch inference over DataFrames of decoded images, without shuffling the images.

Each model is broadcast once. If ``checkpoints`` found a model too large to broadcast, only its
location is sent, and the executors read its chunks directly.
"""

from collections.abc import Mapping

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from deckvision.functions.scores import top_class
from deckvision.networks.layers import Conv, ForwardContext
from deckvision.networks.model import ModelSpec
from deckvision.operators.pictures import decode_images, map_images
from deckvision.operators.vocabulary import ClassNames
from deckvision.sources.stored_models import AnyModel

# Small inputs are batched for efficient matrix multiplication; a large input is enough by itself.
STACKED_PICTURES, LARGE_SIDE = 32, 128


def get_inference_batch_size(*models: ModelSpec) -> int:
    is_large = any(model.preprocessing.side >= LARGE_SIDE for model in models)
    return 1 if is_large else STACKED_PICTURES


def score_with_models(
    images_df: DataFrame, models: Mapping[str, AnyModel | Broadcast]
) -> DataFrame:
    """Replace ``pixels`` with one logits column per model, named after its key in ``models``.

    Models with the same input format share one resize. Images without three channels get null.
    Callers in a loop can pass their own broadcasts and release them after consuming the result.
    """
    sc = images_df.sparkSession.sparkContext
    broadcasts = [
        m if isinstance(m, Broadcast) else sc.broadcast(m) for m in models.values()
    ]

    def compute_logits(images):
        input_cache, outputs = {}, []
        for model in (broadcast.value.loaded for broadcast in broadcasts):
            cache_key = model.preprocessing, model.values.dtype
            if cache_key not in input_cache:
                input_cache[cache_key] = model.inputs(images)
            outputs.append(model.infer(input_cache[cache_key]).T.tolist())
        return zip(*outputs)

    columns = ", ".join(f"`{name}` array<double>" for name in models)
    return map_images(
        images_df,
        compute_logits,
        columns,
        get_inference_batch_size(*(b.value for b in broadcasts)),
    )


def score_images(images_df: DataFrame, model: AnyModel | Broadcast) -> DataFrame:
    """Replace ``pixels`` with the model's raw ``logits``."""
    return score_with_models(images_df, {"logits": model})


def classify(
    images_df: DataFrame, model: AnyModel | Broadcast, names: ClassNames
) -> DataFrame:
    """Replace ``pixels`` with ``pred``, the class with the largest logit, and its ``pred_name``."""
    scored_df = score_images(images_df, model).withColumn(
        "pred", top_class(col("logits"))
    )
    return scored_df.withColumn("pred_name", names.name_of("pred")).drop("logits")


def predict_files(
    files_df: DataFrame, model: AnyModel | Broadcast, names: ClassNames
) -> DataFrame:
    """Replace each file's content with its ``status``, ``class_id`` and ``class_name``.

    Deduplication runs after scoring, so only the narrow result is shuffled.
    """
    key_columns = [
        name for name in files_df.columns if name not in ("content", "location")
    ]
    predictions_df = classify(decode_images(files_df), model, names).select(
        *key_columns,
        "status",
        col("pred").alias("class_id"),
        col("pred_name").alias("class_name"),
    )
    return predictions_df.dropDuplicates(key_columns)


def extract_features(images_df: DataFrame, model: AnyModel) -> DataFrame:
    """Replace ``pixels`` with ``features``, the input to the model's last layer."""
    broadcast_model = images_df.sparkSession.sparkContext.broadcast(model)

    def compute_features(images):
        model = broadcast_model.value.loaded
        pooled = model.infer(model.inputs(images), until=model.head)
        return zip(pooled.reshape(-1, len(images)).T.astype("float64", order="C"))

    return map_images(
        images_df,
        compute_features,
        "features array<double>",
        get_inference_batch_size(model),
    )


def feature_maps(images_df: DataFrame, model: AnyModel) -> DataFrame:
    """Return one row per image and convolution, with the output's mean over channels as ``map``.

    The convolutions are applied in sequence, without activations or pooling. Each map is flattened
    in row-major order, and ``channels``, ``height`` and ``width`` give the layer's output shape.
    """
    broadcast_model = images_df.sparkSession.sparkContext.broadcast(model)
    conv_layers = [layer for layer in model.chain.layers if isinstance(layer, Conv)]

    def compute_feature_maps(images):
        model = broadcast_model.value.loaded
        x, context, layer_maps = model.inputs(images), ForwardContext(model.weights), []
        for layer_no, layer in enumerate(conv_layers, start=1):
            x, _ = layer.apply(x, context)
            means = (
                x.mean(axis=0).reshape(-1, len(images)).T.astype("float64", order="C")
            )
            layer_maps.append(
                [(layer_no, layer.name, *x.shape[:3], mean) for mean in means]
            )
        return [(list(image_maps),) for image_maps in zip(*layer_maps)]

    layer_fields = (
        "layer_no: int, layer_name: string, channels: int, height: int, width: int"
    )
    column_ddl = f"layers array<struct<{layer_fields}, map: array<double>>>"
    maps_df = map_images(
        images_df, compute_feature_maps, column_ddl, get_inference_batch_size(model)
    ).drop("channels", "height", "width")
    return maps_df.select("*", inline("layers")).drop("layers")
