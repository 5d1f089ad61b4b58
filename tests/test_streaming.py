"""Tests that streaming results are independent of batching, input order, restarts and replays."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from deckvision.plans import score_reports_sql, streams, streams_sql
from deckvision.runtime import create_local_table
from deckvision.sources.outputs import Commits
from deckvision.sources.tables import stream_table
from deckvision.streaming import monitors
from deckvision.streaming.upserts import (
    RETAINED_MERGES_CONF,
    STATE_STORE_DEFAULTS,
    UpsertTable,
)
from tests.support.odd_tables import at
from tests.support.pictures import encode_png, noise
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    copy_tables,
    read_rows,
    run_sql,
)


@pytest.fixture
def crash_after_next_upsert(monkeypatch):
    """Return a callable that fails the next micro-batch between its write and checkpoint commit."""
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, batch_df):
        monkeypatch.setattr(UpsertTable, "upsert", original_upsert)
        original_upsert(table, batch_df)
        raise RuntimeError("killed")

    return lambda: monkeypatch.setattr(UpsertTable, "upsert", upsert_then_fail)


@pytest.mark.parametrize(
    ("job", "source", "sql", "key"),
    [
        (
            streams.stream_epoch_metrics,
            "score_log",
            streams_sql.EPOCH_METRICS_SQL,
            "run_id epoch data_set",
        ),
        (
            streams.stream_confusion_counts,
            "score_log",
            score_reports_sql.CONFUSION_COUNTS_SQL,
            "run_id epoch label pred",
        ),
        (
            streams.stream_best_epochs,
            "epoch_log",
            streams_sql.BEST_EPOCH_REGISTRY_SQL,
            "run_id",
        ),
        (
            streams.stream_early_stopping,
            "epoch_log",
            streams_sql.RUN_STATES_SQL,
            "run_id",
        ),
        (
            streams.stream_manifest_upsert,
            "manifest_files",
            streams_sql.CURRENT_MANIFEST_SQL,
            "filepaths",
        ),
    ],
    ids=["metrics", "confusion", "best", "stopping", "manifest"],
)
def test_results_are_exactly_once_across_restarts_and_replays(
    spark, odd_data, tmp_path, out, crash_after_next_upsert, job, source, sql, key
):
    data_dir = copy_tables(odd_data, tmp_path / "data", "card_manifest")
    rows = read_rows(odd_data, source)
    for batch_index in range(3):
        append_rows(data_dir, source, rows[batch_index::3])
        if batch_index == 1:
            crash_after_next_upsert()
            with pytest.raises(StreamingQueryException, match="killed"):
                job(spark, data_dir, out)
        else:
            assert_same_rows(job(spark, data_dir, out), run_sql(data_dir, sql), key)
    assert_same_rows(job(spark, data_dir, out), run_sql(odd_data, sql), key)
    assert not spark.streams.active


def test_late_epoch_retracts_early_stop_in_running_stream(spark, tmp_path, out):
    def append_epoch_losses(*losses):
        rows = [
            {"run_id": 1, "epoch": epoch, "test_loss_sum": loss}
            for epoch, loss in losses
        ]
        return append_rows(tmp_path / "data", "epoch_log", rows)

    def process_and_collect():
        stream.queries[0].processAllAvailable()
        return stream.table.read().collect()

    epochs_df = stream_table(
        spark, append_epoch_losses((0, 1.0), (1, 2.0), (3, 2.0)), "epoch_log"
    )
    stream = monitors.start_early_stopping_stream(
        epochs_df, out, patience=2, trigger={"processingTime": "1 second"}
    )
    try:
        assert process_and_collect() == [(1, 3, True, 2, 0)]
        append_epoch_losses((2, 0.5))
        assert process_and_collect() == [(1, 3, False, 1, 2)]
    finally:
        stream.stop()


def test_quarantines_invalid_scores_once_and_uses_rocksdb_state_store(
    spark, odd_data, out
):
    stream = monitors.start_epoch_metrics_stream(
        stream_table(spark, odd_data, "score_log"), out
    )
    valid_count = sum(row.n for row in stream.result().collect())
    distinct_scores = run_sql(
        odd_data, "SELECT DISTINCT run_id, epoch, row_id FROM score_log"
    )
    assert valid_count + stream.quarantine.read().count() == len(distinct_scores)
    assert "rocksdb" in stream.queries[0].lastProgress.json
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_DEFAULTS)


def test_quarantines_malformed_lines_and_files(spark, odd_data, out):
    streams.stream_manifest_upsert(spark, odd_data, out)
    quarantined = (
        spark.read.parquet(f"{out}/quarantine")
        .select("file_name", "line_no", "status")
        .collect()
    )
    assert ("empty.csv", 1, "bad_header") in quarantined and (
        "lengths.csv",
        2,
        "malformed",
    ) in quarantined
    assert "only header.csv" not in {row.file_name for row in quarantined}


def test_late_upload_does_not_overwrite_newer_upload(spark, tiny_data, tmp_path, out):
    data_dir = copy_tables(
        tiny_data,
        tmp_path / "data",
        "card_manifest",
        "checkpoints",
        "checkpoint_tensors",
    )
    rgb_png = encode_png(noise(9, 9))
    greyscale_png = encode_png(noise(9, 9, 1))
    upload_batches = [
        [(5, "a", at(2), rgb_png), (6, "b", at(1), rgb_png), (7, "c", at(1), None)],
        [
            (9, "a", at(1), greyscale_png),
            (8, "b", at(1), greyscale_png),
            (5, "a", at(2), rgb_png),
            (7, "c", at(1), None),
        ],
    ]
    for uploads in upload_batches:
        predictions_df = streams.stream_photo_predictions(
            spark, append_rows(data_dir, "photo_uploads", uploads), out
        )
    actual = sorted(predictions_df.select("path", "upload_id", "status").collect())
    assert actual == [
        ("a", 5, "ok"),
        ("b", 8, "wrong_channels"),
        ("c", 7, "unreadable"),
    ]
    assert {
        row.upload_id for row in spark.read.parquet(f"{out}/quarantine").collect()
    } == {7, 8, 9}


@pytest.mark.parametrize(
    ("by_value", "wanted"), [(False, [(0, 4), (1, 1)]), (True, [(0, 8), (1, 9)])]
)
def test_compaction_bounds_input_files_and_preserves_rows(
    spark, out, monkeypatch, by_value, wanted
):
    monkeypatch.setattr(UpsertTable, "MAX_OPEN_COMMITS", 3)
    schema = "key int, value int"
    table = UpsertTable(
        out,
        create_local_table(spark, [], schema),
        ["key"],
        col("value") if by_value else None,
    )
    for value in (9, 8, 2, 7, 6, 3, 4, 1):
        table.upsert(create_local_table(spark, [(value % 2, value)], schema))
    assert sorted(table.read().collect()) == wanted
    assert len(table.read().inputFiles()) <= 3


def test_upsert_does_not_list_or_rewrite_old_commits(spark, out, monkeypatch):
    monkeypatch.setattr(UpsertTable, "MAX_OPEN_COMMITS", 2)
    session = spark.newSession()
    session.conf.set(RETAINED_MERGES_CONF, "0")
    batch_dfs = [
        create_local_table(session, [(key, key)], "key int, value int")
        for key in range(7)
    ]
    UpsertTable(out, batch_dfs[0], ["key"]).upsert(batch_dfs[0])
    table = UpsertTable(out, batch_dfs[0], ["key"])
    table.upsert(batch_dfs[1])
    with monkeypatch.context() as patch:
        patch.setattr(Commits, "markers", None)
        for batch_df in batch_dfs[2:]:
            table.upsert(batch_df)
    # Commit 0 was also compacted, but is retained because a previous writer created it.
    rows_per_commit = session.read.parquet(out).groupBy("commit").count().collect()
    assert sorted(rows_per_commit) == [(0, 1), (3, 3), (7, 3), (8, 1)]
    reader = UpsertTable(out, batch_dfs[0], ["key"])
    assert reader.versions().count() == reader.read().count() == 7
