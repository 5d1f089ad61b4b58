"""Evaluation reports on the scores logged by training runs.

Except for ``top_class``, the reports use only valid scores (finite logits and a label within the
logits' index range) and deduplicate scores that were delivered more than once.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    when,
)

from deckvision.functions import scores
from deckvision.operators import metrics
from deckvision.operators.joins import lookup
from deckvision.operators.ordering import top_k_per_group
from deckvision.operators.selection import aggregate_best_epochs
from deckvision.operators.vocabulary import (
    decode_labels,
    build_sorted_codes,
    build_vocab_from_codes,
)
from deckvision.plans.dataset import Dataset
from deckvision.presets import CARD_PRESET, RANK_PRESET, RESNET_PRESET, TEST, VALID
from deckvision.runtime import localize_if_small, materialize
from deckvision.sources.outputs import JobOutputs

RUN_EPOCH_KEY = ["run_id", "epoch"]
RUN_EPOCH_SPLIT_KEY = ["run_id", "epoch", "data_set"]

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Relative error is about 1 / QUANTILE_ACCURACY for quantile ranks and 0.6% for distinct counts.
QUANTILE_ACCURACY = 2000
SKETCH_BITS = 15


def _read_scores(dataset: Dataset, *splits: str) -> DataFrame:
    score_log_df = dataset.table("score_log")
    if splits:
        score_log_df = score_log_df.filter(col("data_set").isin(*splits))
    return metrics.get_valid_scores(score_log_df)


def _validation_confusion_counts(dataset: Dataset) -> DataFrame:
    return metrics.confusion_counts(_read_scores(dataset, VALID), RUN_EPOCH_KEY)


def _read_run_presets(dataset: Dataset) -> DataFrame:
    return dataset.table("training_runs").select("run_id", "preset")


def _class_names_by_preset(dataset: Dataset) -> DataFrame:
    """Return a lookup table of ``preset``, ``class_id`` and ``class_name``.

    Rank presets use card types as class names; the card preset uses full card names.
    """

    def explode_by_preset(vocab: DataFrame, *presets: str) -> DataFrame:
        return vocab.select(
            explode(lit(list(presets))).alias("preset"), "class_id", "class_name"
        )

    rank_names = explode_by_preset(
        build_sorted_codes(dataset.manifest, "card_type"),
        RANK_PRESET.name,
        RESNET_PRESET.name,
    )
    names = rank_names.union(
        explode_by_preset(
            build_vocab_from_codes(dataset.manifest, "class_index", "labels"),
            CARD_PRESET.name,
        )
    )
    return localize_if_small(names)


def _join_class_name(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    return lookup(
        df, names.toDF("preset", column, f"{column}_name"), ["preset", column]
    )


def top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class of each logged score and its name under the run's preset."""
    dataset = Dataset(spark, data_dir)
    pred = scores.top_class_or_null(col("logits")).alias("pred")
    predictions = dataset.table("score_log").select(*metrics.SCORE_KEY, pred).distinct()
    with_preset_df = lookup(predictions, _read_run_presets(dataset), ["run_id"])
    with_name_df = _join_class_name(
        with_preset_df, "pred", _class_names_by_preset(dataset)
    )
    return with_name_df.select(*metrics.SCORE_KEY, "pred", "pred_name")


def epoch_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute accuracy per run, epoch and split, and write invalid scores to ``set_aside``."""
    dataset = Dataset(spark, data_dir)
    invalid_df = metrics.get_invalid_scores(dataset.table("score_log")).distinct()
    JobOutputs(spark, output_dir, "epoch_accuracy").write("set_aside", invalid_df)
    return metrics.accuracy(_read_scores(dataset), RUN_EPOCH_SPLIT_KEY)


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and mean of batch cross-entropy losses per run, epoch and split."""
    return metrics.cross_entropy_loss(
        _read_scores(Dataset(spark, data_dir)), RUN_EPOCH_SPLIT_KEY
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the square validation confusion matrix for each run and epoch."""
    return metrics.confusion_matrix(
        _validation_confusion_counts(Dataset(spark, data_dir)), RUN_EPOCH_KEY
    )


def class_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation precision, recall, F1 and support per run, epoch and class."""
    return metrics.class_report(
        _validation_confusion_counts(Dataset(spark, data_dir)), RUN_EPOCH_KEY
    )


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation accuracy and macro and support-weighted averages per run and epoch."""
    return metrics.report_averages(class_reports(spark, data_dir), RUN_EPOCH_KEY)


def select_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best epoch by test accuracy and report its validation metrics."""
    counts = metrics.confusion_counts(
        _read_scores(Dataset(spark, data_dir), TEST, VALID), RUN_EPOCH_SPLIT_KEY
    )

    def metric_for_split(split: str, metric: str):
        return when(col("data_set") == split, col(metric))

    def accuracy_for_split(split: str):
        return scores.percent(
            F.sum(metric_for_split(split, "correct")),
            F.sum(metric_for_split(split, "support")),
        )

    validation_aggs = {
        "valid_n": F.sum(metric_for_split(VALID, "support").otherwise(0)),
        "valid_accuracy_pct": accuracy_for_split(VALID),
        "valid_macro_f1": avg(metric_for_split(VALID, "f1")),
    }
    epoch_metrics = (
        metrics.class_report(counts, RUN_EPOCH_SPLIT_KEY)
        .groupBy(*RUN_EPOCH_KEY)
        .agg(
            accuracy_for_split(TEST).alias("test_accuracy_pct"),
            *[expr.alias(name) for name, expr in validation_aggs.items()],
        )
    )
    best_epochs = aggregate_best_epochs(epoch_metrics, carry=list(validation_aggs))
    return best_epochs.withColumnRenamed("accuracy_pct", "test_accuracy_pct")


def most_confused_pairs(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top misclassifications per preset, using each run's last validated epoch."""
    dataset = Dataset(spark, data_dir)
    counts = materialize(_validation_confusion_counts(dataset))
    last_epochs = counts.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    last_epoch_counts = counts.join(
        last_epochs.join(_read_run_presets(dataset), "run_id"), RUN_EPOCH_KEY
    )
    preset_counts = last_epoch_counts.groupBy("preset", "label", "pred").agg(
        F.sum("n").alias("n")
    )
    share = col("n") / F.sum("n").over(Window.partitionBy("preset", "label"))
    misclassified_df = preset_counts.withColumn("share", share).filter(
        col("label") != col("pred")
    )
    top_pairs = top_k_per_group(
        misclassified_df, places, [desc("n"), "label", "pred"], ["preset"]
    )
    join_name = partial(_join_class_name, names=_class_names_by_preset(dataset))
    return join_name(join_name(top_pairs, "label"), "pred").select(
        "preset", "place", "label", "pred", "label_name", "pred_name", "n", "share"
    )


def hardest_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation images with an error rate above 50%, which are likely mislabeled."""
    dataset = Dataset(spark, data_dir)
    n_scores, n_errors = col("n"), col("wrong")
    sample_stats = (
        _read_scores(dataset, VALID)
        .groupBy("row_id")
        .agg(
            count("*").alias("n"),
            count_if(col("pred") != col("label")).alias("wrong"),
            count_distinct("run_id").alias("runs"),
        )
    )
    hard_samples = sample_stats.filter(2 * n_errors > n_scores).join(
        dataset.manifest, "row_id", "left"
    )
    return hard_samples.select(
        "row_id",
        "filepaths",
        "labels",
        n_scores,
        n_errors,
        "runs",
        (n_errors / n_scores).alias("error_rate"),
    )


def rank_suit_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct card, rank and suit validation predictions per epoch of each full-card run."""
    dataset = Dataset(spark, data_dir)
    counts = _validation_confusion_counts(dataset)
    names = localize_if_small(
        build_vocab_from_codes(dataset.manifest, "class_index", "labels")
    )
    for column in ("label", "pred"):
        counts = decode_labels(counts, column, names, f"{column}_name")
    is_correct = col("label") == col("pred")

    def name_part_matches(index: int):
        # 'ace of spades' splits into rank and suit; 'joker' has one part, which serves as both.
        label_parts, pred_parts = (
            F.split(f"{column}_name", " of ", 2) for column in ("label", "pred")
        )
        return element_at(label_parts, index) == element_at(pred_parts, index)

    match_conditions = {
        "card": is_correct,
        "rank": is_correct | name_part_matches(1),
        "suit": is_correct | name_part_matches(-1),
    }
    correct_count_aggs = [
        F.sum(when(condition, col("n")).otherwise(0)).alias(f"{level}_correct")
        for level, condition in match_conditions.items()
    ]
    epoch_counts = counts.groupBy(*RUN_EPOCH_KEY).agg(
        F.sum("n").alias("n"), *correct_count_aggs
    )
    return epoch_counts.join(
        _read_run_presets(dataset).filter(col("preset") == CARD_PRESET.name),
        "run_id",
        "left_semi",
    )


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 of per-sample loss for each run, epoch and split."""
    estimates = percentile_approx("loss", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        _read_scores(Dataset(spark, data_dir))
        .groupBy(*RUN_EPOCH_SPLIT_KEY)
        .agg(
            count("*").alias("n"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def approx_distinct_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct images scored and misclassified per preset and split.

    HyperLogLog sketches are unaffected by duplicates, so no deduplication is needed and only the
    per-run sketches are shuffled, not the score rows.
    """
    dataset = Dataset(spark, data_dir)
    logits = col("logits")
    label = col("label")
    row_id = col("row_id")
    misclassified_id = when(scores.top_class(logits) != label, row_id)
    run_sketches = (
        dataset.table("score_log")
        .filter(scores.invalid_score_reason(logits, label).isNull())
        .groupBy("run_id", "data_set")
        .agg(
            hll_sketch_agg(row_id, SKETCH_BITS).alias("scored"),
            hll_sketch_agg(misclassified_id, SKETCH_BITS).alias("missed"),
        )
    )
    n_scored, n_misclassified = (
        hll_sketch_estimate(hll_union_agg(name)) for name in ("scored", "missed")
    )
    return (
        run_sketches.join(_read_run_presets(dataset), "run_id")
        .groupBy("preset", "data_set")
        .agg(
            n_scored.alias("distinct_samples"),
            least(n_misclassified, n_scored).alias("distinct_missed"),
        )
    )
