"""Live metrics, best epochs and early stopping from streams of logged scores and epochs.

No watermarks are used: late rows are included and duplicates are counted once, however far apart
they arrive. Each function stores its tables and checkpoints in ``output_dir`` and resumes from it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from deckvision.operators import metrics, selection, stopping
from deckvision.runtime import broadcast_if_small, cached, create_local_table
from deckvision.streaming.upserts import (
    AVAILABLE_NOW_TRIGGER,
    UpsertTable,
    StreamingTable,
    start_query,
)

RUN_STATE_SCHEMA = (
    "run_id bigint, last_epoch int, is_stopped boolean, counter int, best_epoch int"
)


def start_epoch_metrics_stream(
    scores_df: DataFrame, output_dir: str, trigger: dict = AVAILABLE_NOW_TRIGGER
) -> StreamingTable:
    """Track accuracy and mean loss per run, epoch and split. Invalid scores are quarantined."""
    group_cols = ["run_id", "epoch", "data_set"]
    extra_aggs = avg("loss").alias("mean_loss"), F.max("scored_at").alias(
        "last_scored_at"
    )
    metrics_df = metrics.accuracy(
        metrics.get_valid_scores(scores_df), group_cols, *extra_aggs
    )
    invalid_df = metrics.get_invalid_scores(scores_df)
    table = UpsertTable(f"{output_dir}/epoch_metrics", metrics_df, group_cols)
    quarantine = UpsertTable(f"{output_dir}/quarantine", invalid_df, metrics.SCORE_KEY)
    queries = [
        start_query(
            metrics_df, table.upsert, f"{output_dir}/progress/epoch_metrics", trigger
        ),
        start_query(
            invalid_df, quarantine.upsert, f"{output_dir}/progress/quarantine", trigger
        ),
    ]
    return StreamingTable(table, queries, quarantine)


def start_confusion_counts_stream(
    scores_df: DataFrame, output_dir: str, trigger: dict = AVAILABLE_NOW_TRIGGER
) -> StreamingTable:
    """Track the non-zero cells of the confusion matrix for each run and epoch."""
    predictions_df = metrics.get_valid_scores(scores_df, with_loss=False)
    counts_df = metrics.confusion_counts(predictions_df, ["run_id", "epoch"])
    table = UpsertTable(
        f"{output_dir}/confusion_counts",
        counts_df,
        ["run_id", "epoch", "label", "pred"],
    )
    query = start_query(
        counts_df, table.upsert, f"{output_dir}/progress/confusion_counts", trigger
    )
    return StreamingTable(table, [query])


def start_best_epochs_stream(
    epochs_df: DataFrame, output_dir: str, trigger: dict = AVAILABLE_NOW_TRIGGER
) -> StreamingTable:
    """Track each run's best epoch. Only a better row replaces a row, so the query is stateless."""
    candidates_df = selection.candidate_epochs(epochs_df).select(
        "run_id", "best_epoch", "accuracy_pct", "logged_at"
    )
    table = UpsertTable(
        f"{output_dir}/best_epochs",
        candidates_df,
        ["run_id"],
        selection.epoch_ranking_key(),
    )

    def upsert_best_epochs(batch_df: DataFrame) -> None:
        table.upsert(selection.aggregate_best_epochs(batch_df, carry=["logged_at"]))

    query = start_query(
        epochs_df, upsert_best_epochs, f"{output_dir}/progress/best_epochs", trigger
    )
    return StreamingTable(table, [query])


def start_early_stopping_stream(
    epochs_df: DataFrame,
    output_dir: str,
    patience: int = 10,
    min_delta: float = 0.0,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> StreamingTable:
    """Track each run's early-stopping counter and whether the run should stop.

    A late epoch can change or reverse a stop decision, so a counter alone is not enough state. The
    loss history is stored in a table, and the runs in each micro-batch are recomputed from it.
    """
    loss = col("test_loss_sum")
    losses_df = epochs_df.filter(loss.isNotNull()).select("run_id", "epoch", loss)
    losses_table = UpsertTable(f"{output_dir}/losses", losses_df, ["run_id", "epoch"])
    template_df = create_local_table(epochs_df.sparkSession, [], RUN_STATE_SCHEMA)
    table = UpsertTable(f"{output_dir}/run_states", template_df, ["run_id"])

    def recompute_run_states(batch_df: DataFrame) -> None:
        with cached(batch_df):
            losses_table.upsert(batch_df)
            # Active runs have recent ids, so this range filter lets Parquet skip finished runs.
            in_range = col("run_id").between(
                *batch_df.agg(F.min("run_id"), F.max("run_id")).first()
            )
            affected_runs_df = broadcast_if_small(batch_df.select("run_id").distinct())
            history_df = (
                losses_table.versions()
                .filter(in_range)
                .join(affected_runs_df, "run_id", "left_semi")
            )
            table.upsert(
                stopping.stopping_outcomes(history_df, [(patience, min_delta)])
            )

    query = start_query(
        losses_df, recompute_run_states, f"{output_dir}/progress/run_states", trigger
    )
    return StreamingTable(table, [query])
