"""Compare every job expressible in SQL with DuckDB on sample, edge-case and empty tables."""

import pytest

from deckvision.plans import (
    checkpoints,
    checkpoints_sql,
    manifests,
    manifests_sql,
    run_reports,
    run_reports_sql,
    score_reports,
    score_reports_sql,
    streams,
    streams_sql,
)
from tests.support.tables import assert_same_rows, run_sql

EPOCH = "run_id epoch"
SPLIT = "run_id epoch data_set"
CELL = "run_id epoch label pred"
LINE = "file_name line_no"

SQL_PARITY_CASES = [
    (manifests.read_manifest_files, manifests_sql.MANIFEST_LINES_SQL, LINE),
    (manifests.rank_vocabulary, manifests_sql.RANK_VOCABULARY_SQL, "class_id"),
    (manifests.card_vocabulary, manifests_sql.CARD_VOCABULARY_SQL, "class_id"),
    (manifests.encode_delivered_labels, manifests_sql.DELIVERED_RANK_CODES_SQL, LINE),
    (manifests.audit_class_names, manifests_sql.CLASS_NAME_AUDIT_SQL, "first_row_id"),
    (manifests.filter_funnel, manifests_sql.FILTER_FUNNEL_SQL, "target split outcome"),
    (
        manifests.preset_split_sizes,
        manifests_sql.PRESET_SPLIT_SIZES_SQL,
        "preset split",
    ),
    (manifests.split_class_counts, manifests_sql.SPLIT_CLASS_COUNTS_SQL, "split label"),
    (manifests.prepare_rank_splits, manifests_sql.RANK_SPLITS_SQL, "row_id"),
    (manifests.prepare_card_splits, manifests_sql.CARD_SPLITS_SQL, "row_id"),
    (manifests.prepare_suit_splits, manifests_sql.SUIT_SPLITS_SQL, "row_id"),
    (manifests.ordered_test_batches, manifests_sql.TEST_BATCHES_SQL, "preset row_id"),
    (
        checkpoints.publish_checkpoints,
        checkpoints_sql.PUBLISHED_CHECKPOINTS_SQL,
        "checkpoint_id",
    ),
    (
        checkpoints.load_best_checkpoints,
        checkpoints_sql.BEST_TENSORS_SQL,
        "model_name param",
    ),
    (score_reports.top_class, score_reports_sql.TOP_CLASSES_SQL, f"{EPOCH} row_id"),
    (score_reports.epoch_accuracy, score_reports_sql.EPOCH_ACCURACY_SQL, SPLIT),
    (score_reports.epoch_loss, score_reports_sql.EPOCH_LOSS_SQL, SPLIT),
    (score_reports.confusion_matrices, score_reports_sql.CONFUSION_MATRICES_SQL, CELL),
    (
        score_reports.class_reports,
        score_reports_sql.CLASS_REPORTS_SQL,
        f"{EPOCH} class_id",
    ),
    (
        score_reports.report_averages,
        score_reports_sql.REPORT_AVERAGES_SQL,
        f"{EPOCH} average",
    ),
    (
        score_reports.select_and_validate,
        score_reports_sql.SELECTED_AND_VALIDATED_SQL,
        "run_id",
    ),
    (
        score_reports.most_confused_pairs,
        score_reports_sql.MOST_CONFUSED_PAIRS_SQL,
        "preset place",
    ),
    (
        score_reports.hardest_valid_samples,
        score_reports_sql.HARDEST_VALID_SAMPLES_SQL,
        "row_id",
    ),
    (
        score_reports.rank_suit_breakdown,
        score_reports_sql.RANK_SUIT_BREAKDOWN_SQL,
        EPOCH,
    ),
    (run_reports.best_epochs, run_reports_sql.BEST_EPOCHS_SQL, EPOCH),
    (run_reports.early_stopping, run_reports_sql.EARLY_STOPPING_SQL, EPOCH),
    (run_reports.run_outcomes, run_reports_sql.RUN_OUTCOMES_SQL, "run_id"),
    (
        run_reports.early_stopping_sweep,
        run_reports_sql.EARLY_STOPPING_SWEEP_SQL,
        "patience min_delta",
    ),
    (run_reports.run_leaderboard, run_reports_sql.RUN_LEADERBOARD_SQL, "preset place"),
    (run_reports.learning_curves, run_reports_sql.LEARNING_CURVES_SQL, "preset epoch"),
    (streams.stream_epoch_metrics, streams_sql.EPOCH_METRICS_SQL, SPLIT),
    (streams.stream_confusion_counts, score_reports_sql.CONFUSION_COUNTS_SQL, CELL),
    (streams.stream_best_epochs, streams_sql.BEST_EPOCH_REGISTRY_SQL, "run_id"),
    (streams.stream_early_stopping, streams_sql.RUN_STATES_SQL, "run_id"),
    (streams.stream_manifest_upsert, streams_sql.CURRENT_MANIFEST_SQL, "filepaths"),
]


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
@pytest.mark.parametrize(
    ("job", "sql", "key"),
    SQL_PARITY_CASES,
    ids=[case[0].__name__ for case in SQL_PARITY_CASES],
)
def test_job_matches_reference_sql(spark, request, data, job, sql, key):
    folder = request.getfixturevalue(data)
    actual = job(spark, folder).toArrow()
    expected = run_sql(folder, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(expected) > 0 or data == "empty_data"
    assert_same_rows(actual, expected, key)
