"""Batch inference jobs that compute logits, features, feature maps and predictions for images.

Jobs that return raw numeric outputs use double precision. Jobs that only need the predicted class
use single precision, which is about twice as fast. Pass ``store`` to load the model from another
checkpoint store, such as a training or fine-tuning run's directory, instead of the data directory.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    expr,
    floor,
    posexplode,
    size,
    sqrt,
    transform,
)

from deckvision.functions.arrays import index_weighted_sum, total
from deckvision.functions.scores import top_class
from deckvision.operators.pictures import (
    get_latest_uploads,
    decode_images,
    select_decode_columns,
    is_valid_image,
)
from deckvision.operators.scoring import (
    extract_features,
    feature_maps,
    predict_files,
    score_images,
    score_with_models,
)
from deckvision.plans.dataset import (
    CARD_SMALL,
    RANK_FULL,
    RANK_SMALL,
    RESNET_BACKBONE,
    RESNET_SMALL,
    Dataset,
)
from deckvision.presets import CARD_TARGET, RANK_TARGET, VALID, Target
from deckvision.runtime import materialize
from deckvision.sources.folders import find_files
from deckvision.sources.outputs import JobOutputs

PhotoSource = str | Sequence[str] | None

# Number of trailing rows to search for the last usable image before decoding all rows.
TAIL_CANDIDATE_ROWS = 64


def _score_all_images(dataset: Dataset, model_name: str) -> DataFrame:
    model = dataset.checkpoints.load_checkpoint(model_name, dtype=np.float64)
    scored_df = score_images(dataset.all_pictures(), model)
    return scored_df.select("path", posexplode("logits").alias("class_id", "logit"))


def score_strided_cnn(
    spark: SparkSession,
    data_dir: str,
    model_name: str = RANK_SMALL,
    store: str | None = None,
) -> DataFrame:
    """Compute rank logits for every stored image with the four-convolution strided CNN."""
    return _score_all_images(Dataset(spark, data_dir, store), model_name)


def score_batchnorm_cnn(
    spark: SparkSession,
    data_dir: str,
    model_name: str = CARD_SMALL,
    store: str | None = None,
) -> DataFrame:
    """Compute full-card logits for every stored image with the batch-norm CNN."""
    return _score_all_images(Dataset(spark, data_dir, store), model_name)


def score_resnet(
    spark: SparkSession,
    data_dir: str,
    model_name: str = RESNET_SMALL,
    store: str | None = None,
) -> DataFrame:
    """Compute rank logits for every stored image with the 50-layer ResNet."""
    return _score_all_images(Dataset(spark, data_dir, store), model_name)


def backbone_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each image's pooled ``features`` from the pretrained backbone and summarize them."""
    dataset = Dataset(spark, data_dir)
    backbone = dataset.checkpoints.load_checkpoint(RESNET_BACKBONE, dtype=np.float64)
    features_df = extract_features(dataset.all_pictures(), backbone).select(
        "path", "features"
    )
    written_df = JobOutputs(spark, output_dir, "backbone_features").write(
        "features", features_df
    )
    features = col("features")
    return written_df.select(
        "path",
        size(features).alias("dims"),
        total(features).alias("feature_sum"),
        sqrt(total(features, lambda value: value * value)).alias("l2_norm"),
        index_weighted_sum(features).alias("moment"),
    )


def feature_maps_valid_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``feature_maps`` for each validation image and conv layer, and summarize them."""
    dataset = Dataset(spark, data_dir)
    model, splits = dataset.model_and_splits(RANK_SMALL, RANK_TARGET, np.float64)
    layer_columns = "row_id", "layer_no", "layer_name", "channels", "height", "width"
    maps_df = feature_maps(dataset.pictures(splits.rows(VALID)), model).select(
        *layer_columns, "map"
    )
    written_df = JobOutputs(spark, output_dir, "feature_maps_valid_split").write(
        "feature_maps", maps_df
    )
    values = col("map")
    row_weighted_values = transform(
        values, lambda value, i: value * floor(i / col("width"))
    )
    return written_df.select(
        *layer_columns,
        array_min(values).alias("map_min"),
        array_max(values).alias("map_max"),
        (total(values) / size(values)).alias("map_mean"),
        (total(row_weighted_values) / size(values)).alias("row_moment"),
    )


def feature_maps_last_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-size rank network's feature maps for the last usable validation image."""
    dataset = Dataset(spark, data_dir)
    model, splits = dataset.model_and_splits(RANK_FULL, RANK_TARGET, np.float64)
    validation_df = splits.rows(VALID)
    row_id_desc = desc("row_id")
    for candidates in (
        validation_df.orderBy(row_id_desc).limit(TAIL_CANDIDATE_ROWS),
        validation_df,
    ):
        last_image_df = materialize(
            dataset.pictures(candidates).orderBy(row_id_desc).limit(1)
        )
        if not last_image_df.isEmpty():
            break
    activations = feature_maps(last_image_df, model).select(
        "*", posexplode("map").alias("place", "mean_value")
    )
    y = expr("int(place div width)").alias("y")
    x = expr("place % width").alias("x")
    return activations.select("layer_no", y, x, "row_id", "channels", "mean_value")


def _predict_photos(
    dataset: Dataset, model_name: str, target: Target, output_dir, photos: PhotoSource
):
    model, splits = dataset.model_and_splits(model_name, target)
    if photos is None:
        files = get_latest_uploads(dataset.table("photo_uploads"))
    else:
        files = select_decode_columns(find_files(dataset.spark, photos))
    outputs = JobOutputs(dataset.spark, output_dir, "predict_photos")
    return outputs.write("predictions", predict_files(files, model, splits.names))


def predict_photos_rank(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    photos: PhotoSource = None,
    store: str | None = None,
) -> DataFrame:
    """Predict the rank in each photo with the full-size rank network and write ``predictions``.

    ``photos`` is a directory or a list of files. It defaults to the latest upload for each path.
    """
    return _predict_photos(
        Dataset(spark, data_dir, store), RANK_FULL, RANK_TARGET, output_dir, photos
    )


def predict_photos_card(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    photos: PhotoSource = None,
    store: str | None = None,
) -> DataFrame:
    """Like ``predict_photos_rank``, but predict the full card with the batch-norm CNN."""
    return _predict_photos(
        Dataset(spark, data_dir, store), CARD_SMALL, CARD_TARGET, output_dir, photos
    )


def predict_photos_resnet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    photos: PhotoSource = None,
    store: str | None = None,
) -> DataFrame:
    """Like ``predict_photos_rank``, but use the fine-tuned ResNet."""
    return _predict_photos(
        Dataset(spark, data_dir, store), RESNET_SMALL, RANK_TARGET, output_dir, photos
    )


def photo_normalization_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare card predictions under the model's own preprocessing and with normalization toggled.

    This exposes training-serving skew: the predictions that change when a service preprocesses
    photos differently from training.
    """
    dataset = Dataset(spark, data_dir)
    model, splits = dataset.model_and_splits(CARD_SMALL, CARD_TARGET)
    mismatched_preprocessing = replace(
        model.preprocessing, is_normalized=not model.preprocessing.is_normalized
    )
    models = {
        "class_id": model,
        "mismatched_id": replace(model, preprocessing=mismatched_preprocessing),
    }
    photos = decode_images(get_latest_uploads(dataset.table("photo_uploads"))).filter(
        is_valid_image()
    )
    predictions = score_with_models(photos, models).withColumns(
        {column: top_class(col(column)) for column in models}
    )
    return predictions.dropDuplicates(["path", "upload_id"]).select(
        "path",
        "upload_id",
        "class_id",
        splits.names.name_of("class_id").alias("class_name"),
        "mismatched_id",
        splits.names.name_of("mismatched_id").alias("mismatched_name"),
        (col("class_id") != col("mismatched_id")).alias("is_changed"),
    )
