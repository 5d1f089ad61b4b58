"""Streaming jobs that process all available input files and return the updated table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. To run a stream
continuously, call the underlying function in ``deckvision.streaming`` with a different trigger.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deckvision.plans.dataset import CARD_SMALL, Dataset
from deckvision.presets import CARD_TARGET, RANK_PRESET, VALID
from deckvision.sources.outputs import JobOutputs
from deckvision.sources.tables import stream_table
from deckvision.streaming import deliveries, monitors


def stream_epoch_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update accuracy and loss per run, epoch and split from the score log."""
    job_dir = JobOutputs(spark, output_dir, "stream_epoch_metrics").folder
    return monitors.start_epoch_metrics_stream(
        stream_table(spark, data_dir, "score_log"), job_dir
    ).result()


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update validation confusion counts per run and epoch from the score log."""
    job_dir = JobOutputs(spark, output_dir, "stream_confusion_counts").folder
    validation_scores = stream_table(spark, data_dir, "score_log").filter(
        col("data_set") == VALID
    )
    return monitors.start_confusion_counts_stream(validation_scores, job_dir).result()


def stream_best_epochs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the registry of each run's best epoch from the epoch log."""
    job_dir = JobOutputs(spark, output_dir, "stream_best_epochs").folder
    return monitors.start_best_epochs_stream(
        stream_table(spark, data_dir, "epoch_log"), job_dir
    ).result()


def stream_early_stopping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each run's early-stopping counter and status from the epoch log."""
    job_dir = JobOutputs(spark, output_dir, "stream_early_stopping").folder
    epochs = stream_table(spark, data_dir, "epoch_log")
    return monitors.start_early_stopping_stream(
        epochs, job_dir, RANK_PRESET.patience, RANK_PRESET.min_delta
    ).result()


def stream_manifest_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert rows from incoming CSV files into the manifest, keyed by image path."""
    job_dir = JobOutputs(spark, output_dir, "stream_manifest_upsert").folder
    files = stream_table(spark, data_dir, "manifest_files")
    manifest = deliveries.start_manifest_stream(
        files, Dataset(spark, data_dir).manifest, job_dir
    ).result()
    return manifest.select(
        "filepaths",
        "class_index",
        "labels",
        "card_type",
        "data_set",
        "file_name",
        "line_no",
    )


def stream_photo_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the predicted card for the latest photo upload at each path."""
    job_dir = JobOutputs(spark, output_dir, "stream_photo_predictions").folder
    model, splits = Dataset(spark, data_dir).model_and_splits(CARD_SMALL, CARD_TARGET)
    uploads = stream_table(spark, data_dir, "photo_uploads")
    return deliveries.start_photo_predictions_stream(
        uploads, model, splits.names, job_dir
    ).result()
