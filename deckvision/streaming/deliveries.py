"""Streaming upserts from delivered manifests and uploaded photos.

The row retained for each key depends only on row values, not arrival order, so both jobs are
stateless. Each stores its tables and streaming checkpoint in ``folder`` and resumes from there.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from deckvision.operators.pictures import set_aside
from deckvision.operators.scoring import predict_files
from deckvision.operators.vocabulary import ClassNames
from deckvision.runtime import cached, create_local_table, repartition_small_scan
from deckvision.sources.manifests import (
    HEADER_NAMES,
    get_invalid_lines,
    get_valid_lines,
    parse_manifests,
)
from deckvision.sources.stored_models import AnyModel
from deckvision.streaming.upserts import (
    AVAILABLE_NOW_TRIGGER,
    UpsertTable,
    StreamingTable,
    start_query,
)

PREDICTIONS_SCHEMA = (
    "path string, upload_id bigint, uploaded_at timestamp, status string, class_id int, "
    "class_name string"
)


def _get_latest_row_per_path(manifest: DataFrame) -> DataFrame:
    latest_row = max_by(struct(*HEADER_NAMES), "row_id").alias("row")
    return (
        manifest.dropna(subset="filepaths")
        .groupBy("filepaths")
        .agg(latest_row)
        .select("row.*")
    )


def start_manifest_stream(
    files: DataFrame,
    manifest: DataFrame,
    folder: str,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> StreamingTable:
    """Start a stream that upserts delivered CSV files into the manifest, keyed by image path.

    Any valid delivered line overrides the initial row. Conflicts resolve to the latest delivery,
    then the highest file name, then the highest line number. Invalid lines and headers are
    quarantined.
    """
    lines = parse_manifests(files, with_bad_headers=True)
    valid_lines = get_valid_lines(lines)
    precedence = struct("delivered_at", "file_name", "line_no")
    table = UpsertTable(f"{folder}/manifest", valid_lines, ["filepaths"], precedence)
    quarantine = UpsertTable(
        f"{folder}/quarantine", get_invalid_lines(lines), ["file_name", "line_no"]
    )
    if table.is_new():
        table.upsert(
            _get_latest_row_per_path(manifest).to(valid_lines.schema.toNullable())
        )

    def upsert_batch(batch: DataFrame) -> None:
        with cached(batch):
            table.upsert(get_valid_lines(batch))
            quarantine.upsert(get_invalid_lines(batch))

    query = start_query(lines, upsert_batch, f"{folder}/progress/manifest", trigger)
    return StreamingTable(table, [query], quarantine)


def start_photo_predictions_stream(
    uploads: DataFrame,
    model: AnyModel,
    names: ClassNames,
    folder: str,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> StreamingTable:
    """Start a stream that upserts the prediction for the latest upload of each path.

    Invalid uploads are quarantined.
    """
    spark = uploads.sparkSession
    id_cols = ("upload_id", "path", "uploaded_at")
    template_df = create_local_table(spark, [], PREDICTIONS_SCHEMA)
    table = UpsertTable(
        f"{folder}/predictions",
        template_df,
        ["path"],
        struct("uploaded_at", "upload_id"),
    )
    quarantine = UpsertTable(
        f"{folder}/quarantine", set_aside(template_df, *id_cols), ["upload_id"]
    )
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_batch(batch: DataFrame) -> None:
        with cached(
            predict_files(
                repartition_small_scan(batch, "upload_id"), broadcast_model, names
            )
        ) as predictions:
            table.upsert(predictions)
            quarantine.upsert(set_aside(predictions, *id_cols))

    query = start_query(
        uploads, predict_batch, f"{folder}/progress/predictions", trigger
    )
    return StreamingTable(table, [query], quarantine)
