"""Input table schemas and readers. Each table is a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from deckvision.runtime import get_parallelism

SCHEMAS = {
    # One row per line of the labelled dataset's manifest; row_id is unique and follows line order.
    "card_manifest": "row_id bigint, class_index int, filepaths string, labels string, "
    "card_type string, data_set string",
    # One row per image file; path is unique.
    "card_images": "path string, modified_at timestamp, content binary",
    # Unlabelled photos; a later upload supersedes earlier ones with the same path.
    "photo_uploads": "upload_id bigint, path string, uploaded_at timestamp, content binary",
    # Raw CSV manifests delivered after the initial load, one row per file; file_name is unique.
    "manifest_files": "file_name string, delivered_at timestamp, content string",
    "training_runs": "run_id bigint, preset string, started_at timestamp",
    # One row per scored sample, run and epoch; may contain duplicates from redelivery.
    "score_log": "run_id bigint, epoch int, data_set string, batch_no bigint, row_id bigint, "
    "label int, logits array<float>, scored_at timestamp",
    # One row per run and epoch; may contain duplicates from redelivery.
    "epoch_log": "run_id bigint, epoch int, train_loss double, train_accuracy_pct double, "
    "test_loss_sum double, test_batches int, test_accuracy_pct double, logged_at timestamp",
    # One header per checkpoint, written after its tensors.
    "checkpoints": "checkpoint_id bigint, model_name string, network string, input_side int, "
    "is_normalized boolean, epoch int, step bigint, accuracy_pct double, best_acc double, "
    "saved_at timestamp",
    # Chunked tensors; slot is 'value' or one of the optimizer moments 'm' and 'v'.
    "checkpoint_tensors": "checkpoint_id bigint, param string, slot string, shape array<int>, "
    "chunk_no int, vals array<float>",
}

# Limits micro-batches to this many bytes per core while a stream processes a backlog.
TRIGGER_BYTES_PER_CORE = 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.option(
        "maxBytesPerTrigger", get_parallelism(spark) * TRIGGER_BYTES_PER_CORE
    )
    # The file source treats a plain path as a directory; a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
