"""Best-checkpoint selection, replayed over the logged epochs of any number of runs.

A history DataFrame has ``run_id``, ``epoch`` and ``test_accuracy_pct``, and may contain duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bitwise_not,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    max_by,
    shiftright,
    sort_array,
    struct,
)

from deckvision.functions.scores import is_number

PAGE_BITS = 13


def epoch_page_column() -> Column:
    return shiftright("epoch", PAGE_BITS).alias("page")


def paginate_epochs(history_df: DataFrame, metric_col: str) -> DataFrame:
    """Split each run into pages of consecutive ``epochs``, sorted and deduplicated.

    Page size is bounded, so a run of any length can be distributed across tasks.
    """
    epochs = sort_array(collect_set(struct("epoch", metric_col)))
    return history_df.groupBy("run_id", epoch_page_column()).agg(epochs.alias("epochs"))


def _preceding_rows_window(*group: str, order: str):
    return (
        Window.partitionBy(*group)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def best_epochs(history_df: DataFrame) -> DataFrame:
    """Return each epoch with a valid accuracy, the previous best, and its saved and winner flags.

    An epoch is saved if its accuracy is strictly greater than 0 and than that of all earlier
    epochs. The last saved epoch is the run's winner.
    """
    accuracy = col("test_accuracy_pct")
    pages_df = paginate_epochs(
        history_df.filter(is_number(accuracy)), "test_accuracy_pct"
    )
    max_accuracy = F.max(array_max("epochs.test_accuracy_pct"))
    page_stats_df = pages_df.select(
        "run_id",
        "page",
        max_accuracy.over(_preceding_rows_window("run_id", order="page")).alias(
            "earlier_peak"
        ),
        max_accuracy.over(Window.partitionBy("run_id")).alias("run_peak"),
    )
    epochs_df = pages_df.join(page_stats_df, ["run_id", "page"]).select(
        *page_stats_df.columns, inline("epochs")
    )
    prev_best_in_page = F.max(accuracy).over(
        _preceding_rows_window("run_id", "page", order="epoch")
    )
    is_saved = accuracy > col("prev_best_pct")
    prev_best = greatest(lit(0.0), "earlier_peak", prev_best_in_page)
    return epochs_df.withColumn("prev_best_pct", prev_best).select(
        "run_id",
        "epoch",
        accuracy.alias("accuracy_pct"),
        "prev_best_pct",
        is_saved.alias("is_saved"),
        (is_saved & (accuracy == col("run_peak"))).alias("is_winner"),
    )


def candidate_epochs(history_df: DataFrame) -> DataFrame:
    """Return the epochs with a valid, positive accuracy, as ``best_epoch`` and ``accuracy_pct``."""
    accuracy = col("test_accuracy_pct")
    return history_df.filter(is_number(accuracy) & (accuracy > 0)).withColumnsRenamed(
        {"epoch": "best_epoch", "test_accuracy_pct": "accuracy_pct"}
    )


def epoch_ranking_key() -> Column:
    """Return the key that ranks ``candidate_epochs`` by highest accuracy, then earliest epoch."""
    return struct("accuracy_pct", bitwise_not("best_epoch"))


def aggregate_best_epochs(
    history_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return only the ``best_epochs`` winners and their ``carry`` columns, in one aggregation."""
    winner = max_by(
        struct("best_epoch", "accuracy_pct", *carry), epoch_ranking_key()
    ).alias("winner")
    return (
        candidate_epochs(history_df)
        .groupBy("run_id")
        .agg(winner)
        .select("run_id", "winner.*")
    )
