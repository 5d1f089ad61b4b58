"""Reports on the epoch logs of training runs. Duplicate epoch records are counted once."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_if,
    desc,
    lit,
    nanvl,
    struct,
    when,
    zeroifnull,
)

from deckvision.functions.scores import is_finite, is_number
from deckvision.operators import selection, stopping
from deckvision.operators.joins import lookup
from deckvision.operators.ordering import top_k_per_group
from deckvision.presets import RANK_PRESET
from deckvision.runtime import create_local_table
from deckvision.sources.tables import read_table

SWEEP_PATIENCES = (2, 5, 10)
SWEEP_MIN_DELTAS = (0.0, 0.125, 1.0)


def _read_epoch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epoch_log")


def _read_run_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs").select("run_id", "preset")


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay checkpoint selection to get the running best accuracy, saved epochs and best epoch."""
    return selection.best_epochs(_read_epoch_log(spark, data_dir))


def early_stopping(
    spark: SparkSession,
    data_dir: str,
    patience: int = RANK_PRESET.patience,
    min_delta: float = RANK_PRESET.min_delta,
) -> DataFrame:
    """Replay early stopping on each run's test loss, with one row per epoch until the run stops."""
    return stopping.early_stop(_read_epoch_log(spark, data_dir), patience, min_delta)


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's early-stopping epoch and whether loss and accuracy agree on the best epoch."""
    epochs = stopping.join_stopping_outcomes(
        _read_epoch_log(spark, data_dir),
        [(RANK_PRESET.patience, RANK_PRESET.min_delta)],
    )
    accuracy = col("test_accuracy_pct")
    sort_key = struct(accuracy, bitwise_not("epoch"), "epoch")
    best_by_accuracy = F.max(when(is_number(accuracy) & (accuracy > 0), sort_key))
    run_stats = (
        epochs.filter("is_reached")
        .groupBy("run_id")
        .agg(
            count("*").alias("epochs_run"),
            F.max(when(col("is_stopped"), col("last_epoch"))).alias("stop_epoch"),
            F.max("best_epoch").alias("loss_epoch"),
            best_by_accuracy["epoch"].alias("accuracy_epoch"),
            best_by_accuracy["test_accuracy_pct"].alias("accuracy_pct"),
        )
    )
    all_runs = (
        _read_run_presets(spark, data_dir)
        .join(run_stats, "run_id", "left")
        .fillna({"epochs_run": 0})
    )
    return all_runs.withColumn(
        "epochs_agree", col("loss_epoch") == col("accuracy_epoch")
    )


def early_stopping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the epochs each early-stopping setting would skip and the mean accuracy it would lose."""
    losses = _read_epoch_log(spark, data_dir).filter(col("test_loss_sum").isNotNull())
    settings = list(product(SWEEP_PATIENCES, SWEEP_MIN_DELTAS))
    epochs = stopping.join_stopping_outcomes(losses, settings)
    accuracy = zeroifnull(nanvl("test_accuracy_pct", lit(0.0)))
    run_stats = epochs.groupBy("patience", "min_delta", "run_id", "is_stopped").agg(
        count_if(~col("is_reached")).alias("saved"),
        (F.max(accuracy) - F.max(when(col("is_reached"), accuracy))).alias("lost"),
    )
    totals = run_stats.groupBy("patience", "min_delta").agg(
        count("*").alias("runs"),
        count_if("is_stopped").alias("stopped_runs"),
        F.sum("saved").alias("epochs_saved"),
        avg(when(col("is_stopped"), col("lost")).otherwise(0)).alias(
            "mean_accuracy_lost"
        ),
    )
    grid = create_local_table(spark, settings, "patience int, min_delta double")
    count_cols = ["runs", "stopped_runs", "epochs_saved"]
    return grid.join(totals, grid.columns, "left").fillna(0, count_cols)


def run_leaderboard(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top ``places`` runs per preset, ranked by best test accuracy."""
    best_per_run = selection.aggregate_best_epochs(
        _read_epoch_log(spark, data_dir)
    ).join(_read_run_presets(spark, data_dir), "run_id")
    top_runs = top_k_per_group(
        best_per_run, places, [desc("accuracy_pct"), "best_epoch", "run_id"], ["preset"]
    )
    return top_runs.select("preset", "place", "run_id", "best_epoch", "accuracy_pct")


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate losses and test accuracy by preset and epoch, ignoring non-finite values."""

    def finite_or_null(value: Column) -> Column:
        return when(is_finite(value), value)

    train_loss = col("train_loss")
    num_batches = col("test_batches")
    test_loss = when(num_batches > 0, col("test_loss_sum") / num_batches)
    accuracy = finite_or_null(col("test_accuracy_pct"))
    epochs = _read_epoch_log(spark, data_dir).dropDuplicates(["run_id", "epoch"])
    return (
        lookup(epochs, _read_run_presets(spark, data_dir), ["run_id"])
        .dropna(subset="preset")
        .groupBy("preset", "epoch")
        .agg(
            count("*").alias("runs"),
            count_if(~is_finite(train_loss)).alias("diverged_runs"),
            avg(finite_or_null(train_loss)).alias("mean_train_loss"),
            avg(finite_or_null(test_loss)).alias("mean_test_loss"),
            avg(accuracy).alias("mean_accuracy_pct"),
            F.min(accuracy).alias("min_accuracy_pct"),
            F.max(accuracy).alias("max_accuracy_pct"),
        )
    )
