import math
from math import inf, nan

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col

from deckvision.functions import scores
from deckvision.operators import metrics, selection, stopping
from deckvision.plans import (
    run_reports,
    run_reports_sql,
    score_reports,
    score_reports_sql,
)
from deckvision.runtime import create_local_table
from tests.support.tables import (
    assert_same_rows,
    get_executed_plan,
    to_records,
    run_sql,
)


def make_history_df(spark, losses=(), accuracies=()):
    rows = [(1, epoch, loss, None) for epoch, loss in enumerate(losses)]
    rows += [(1, epoch, None, accuracy) for epoch, accuracy in enumerate(accuracies)]
    return create_local_table(
        spark,
        rows,
        "run_id bigint, epoch int, test_loss_sum double, test_accuracy_pct double",
    )


@pytest.mark.parametrize(
    ("logits", "label", "pred", "problem", "loss"),
    [
        ([1, 2, 3], 2, 2, None, 0.407606),
        ([1000, 0], 1, 0, None, 1000),
        ([1, 3, 3], 3, 1, "label_out_of_range", None),
        ([1], None, 0, "no_label", None),
        ([inf, nan, nan], 0, 1, "non_finite_logit", None),
        ([-inf, 0], 0, 1, "non_finite_logit", None),
        ([1, None], 0, None, "null_logit", None),
        ([], 0, None, "no_logits", None),
        (None, 0, None, "no_logits", None),
    ],
)
def test_score_functions(spark, logits, label, pred, problem, loss):
    logits_col = col("logits")
    label_col = col("label")
    score_df = create_local_table(
        spark, [(logits, label)], "logits array<float>, label int"
    )
    actual = score_df.select(
        scores.top_class_or_null(logits_col),
        scores.invalid_score_reason(logits_col, label_col),
        scores.cross_entropy(logits_col, label_col),
    ).first()
    assert actual[:2] == (pred, problem)
    assert problem or actual[2] == pytest.approx(loss, abs=1e-6)


def test_percentages_round_half_to_even(spark):
    pairs = [
        (count, total)
        for total in (32, 160, 800, 4000, 20_000)
        for count in range(total + 1)
    ]
    pairs_df = create_local_table(spark, pairs, "part bigint, whole bigint")
    actual = pairs_df.select("*", scores.percent(col("part"), col("whole"))).collect()
    assert all(
        percent == scores.rounded_percent(count, total)
        for count, total, percent in actual
    )
    assert (scores.rounded_percent(1, 32), scores.rounded_percent(3, 32)) == (
        3.12,
        9.38,
    )


def test_confusion_matrix_and_classification_report(spark):
    predictions_df = create_local_table(
        spark, [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1), (2, 3)], "label int, pred int"
    )
    counts_df = metrics.confusion_counts(predictions_df)
    cells = metrics.confusion_matrix(counts_df).orderBy("label", "pred").collect()
    assert [cell.n for cell in cells] == [
        2,
        1,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
        1,
        0,
        1,
        0,
        0,
        0,
        0,
    ]
    report_df = metrics.class_report(counts_df)
    actual = report_df.toArrow().sort_by("class_id").to_pydict()
    assert (actual["prec"], actual["recall"]) == ([1, 1 / 3, 0, 0], [2 / 3, 1, 0, 0])
    assert (actual["f1"], actual["support"]) == ([0.8, 0.5, 0, 0], [3, 1, 2, 0])
    macro, weighted = metrics.report_averages(report_df).orderBy("average").collect()
    mllib_f1 = MulticlassClassificationEvaluator().evaluate(
        predictions_df.selectExpr("label", "double(pred) prediction")
    )
    assert (macro.f1, weighted.f1, weighted.recall) == pytest.approx(
        (0.325, mllib_f1, macro.accuracy)
    )


def test_every_score_is_counted_or_rejected_exactly_once(spark, odd_data, out):
    n_valid = sum(
        row.n for row in score_reports.epoch_accuracy(spark, odd_data, out).collect()
    )
    rejected_rows = spark.read.parquet(f"{out}/set_aside").collect()
    assert n_valid + len(rejected_rows) == len(
        run_sql(odd_data, "SELECT DISTINCT run_id, epoch, row_id FROM score_log")
    )
    assert len({row.reason for row in rejected_rows}) == 5


def test_class_reports_plan_prunes_loss_computation(spark, small_data):
    plan = get_executed_plan(score_reports.class_reports(spark, small_data))
    assert "EXP(" not in plan and "scored_at" not in plan and "Sort" not in plan


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_approximate_aggregates_are_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_losses = {
        tuple(row.values())[:3]: row["losses"]
        for row in to_records(run_sql(data_dir, score_reports_sql.SORTED_LOSSES_SQL))
    }
    quantiles = score_reports.approx_loss_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in quantiles) == sorted(exact_losses)
    for row in quantiles:
        losses = exact_losses[row[:3]]
        assert row.n == len(losses)
        for name, q in score_reports.QUANTILES.items():
            low = max(math.floor((q - 0.005) * row.n), 1)
            high = min(math.ceil((q + 0.005) * row.n), row.n)
            assert losses[low - 1] - 1e-6 <= row[name] <= losses[high - 1] + 1e-6

    expected = sorted(
        tuple(row.values())
        for row in to_records(run_sql(data_dir, score_reports_sql.DISTINCT_MISSES_SQL))
    )
    actual = sorted(score_reports.approx_distinct_misses(spark, data_dir).collect())
    for estimate, exact in zip(actual, expected, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.02, abs=1)


def test_only_strictly_better_epochs_are_saved(spark):
    saved_df = selection.best_epochs(
        make_history_df(spark, accuracies=[0, 50, 50, 75, 60])
    ).filter("is_saved")
    saved_epochs = sorted(
        (r.epoch, r.prev_best_pct, r.is_winner) for r in saved_df.collect()
    )
    assert saved_epochs == [(1, 0, False), (3, 50, True)]


@pytest.mark.parametrize(
    ("job", "sql", "key"),
    [
        (run_reports.best_epochs, run_reports_sql.BEST_EPOCHS_SQL, "run_id epoch"),
        (
            run_reports.early_stopping,
            run_reports_sql.EARLY_STOPPING_SQL,
            "run_id epoch",
        ),
        (run_reports.run_outcomes, run_reports_sql.RUN_OUTCOMES_SQL, "run_id"),
        (
            run_reports.early_stopping_sweep,
            run_reports_sql.EARLY_STOPPING_SWEEP_SQL,
            "patience min_delta",
        ),
    ],
    ids=["best", "stopping", "outcomes", "sweep"],
)
def test_results_match_sql_when_runs_span_many_pages(
    spark, odd_data, monkeypatch, job, sql, key
):
    monkeypatch.setattr(selection, "PAGE_BITS", 3)
    assert_same_rows(job(spark, odd_data), run_sql(odd_data, sql), key)


def test_early_stopping_handles_thousands_of_epochs(spark):
    losses = [-(epoch // 3) + epoch % 3 for epoch in range(7998)] + [0] * 100
    steps = (
        stopping.early_stop(make_history_df(spark, losses), patience=3)
        .orderBy("epoch")
        .collect()
    )
    assert [step.counter for step in steps] == [0, 1, 2] * 2666 + [3]
