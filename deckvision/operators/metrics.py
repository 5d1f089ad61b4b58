"""Accuracy, loss, confusion matrices and class reports, for any number of groups at once.

The reports start from ``confusion_counts``, which leaves at most classes x classes rows of a
group in each partition before anything is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    map_from_entries,
    map_keys,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from deckvision.functions.scores import (
    cross_entropy,
    percent,
    safe_divide,
    invalid_score_reason,
    top_class,
)

# Logged scores that agree in these columns are copies of one another.
SCORE_KEY = ("run_id", "epoch", "row_id")
REPORT_METRICS = ("prec", "recall", "f1")


def get_valid_scores(scores: DataFrame, with_loss: bool = True) -> DataFrame:
    """Each sound score once, with its ``pred`` and ``loss`` in place of the logits.

    Logits are reduced before copies are dropped, so only narrow rows are shuffled. Works on
    streams as well, where it remembers the key of every score.
    """
    logits, label = col("logits"), col("label")
    sound = scores.filter(invalid_score_reason(logits, label).isNull())
    reduced = sound.withColumn("pred", top_class(logits))
    if with_loss:
        reduced = reduced.withColumn("loss", cross_entropy(logits, label))
    # With the only string in the key, the other columns fit a hash aggregate and need no sort.
    return reduced.drop("logits").dropDuplicates([*SCORE_KEY, "data_set"])


def get_invalid_scores(scores: DataFrame) -> DataFrame:
    """The scores that ``usable_scores`` leaves out, copies included, with a ``reason``."""
    reason = invalid_score_reason(col("logits"), col("label"))
    return scores.withColumn("reason", reason).filter(col("reason").isNotNull())


def accuracy(predictions: DataFrame, by: Sequence[str] = (), *extra) -> DataFrame:
    """``n``, ``correct`` and ``accuracy_pct`` per group, and any extra aggregates."""
    n = count("*")
    correct = count_if(col("pred") == col("label"))
    return predictions.groupBy(*by).agg(
        n.alias("n"),
        correct.alias("correct"),
        percent(correct, n).alias("accuracy_pct"),
        *extra
    )


def cross_entropy_loss(losses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The sum and the mean of the batch means of ``loss``; batches weigh the same at any size."""
    batches = losses.groupBy(*by, "batch_no").agg(
        count("*").alias("n"), avg("loss").alias("loss")
    )
    return batches.groupBy(*by).agg(
        F.sum("n").alias("n"),
        count("*").alias("batches"),
        F.sum("loss").alias("loss_sum"),
        avg("loss").alias("loss_mean"),
    )


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``n`` for each pair of ``label`` and ``pred`` that occurs."""
    return predictions.groupBy(*by, "label", "pred").agg(count("*").alias("n"))


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The square matrix over the classes seen on either side, zeros included.

    Only the cells that occur are shuffled; zeros are filled in last. A matrix is as small as the
    model's number of classes makes it, however many rows its group has.
    """

    def by_class(key: str, value: str):
        return map_from_entries(collect_list(struct(key, value)))

    lines = counts.groupBy(*by, "label").agg(by_class("pred", "n").alias("line"))
    seen = array_union(collect_list("label"), flatten(collect_list(map_keys("line"))))
    matrices = lines.groupBy(*by).agg(
        by_class("label", "line").alias("lines"), seen.alias("seen")
    )
    return (
        matrices.withColumn("label", explode("seen"))
        .withColumn("line", try_element_at("lines", "label"))
        .withColumn("pred", explode("seen"))
        .select(
            *by, "label", "pred", zeroifnull(try_element_at("line", "pred")).alias("n")
        )
    )


def class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Support, precision, recall and F1 of each class seen; a zero divisor gives 0."""
    class_id, n = col("class_id"), col("n")
    is_true = col("label") == class_id
    is_called = col("pred") == class_id
    sides = counts.withColumn(
        "class_id", explode(array_distinct(array("label", "pred")))
    )
    totals = sides.groupBy(*by, "class_id").agg(
        F.sum(when(is_true, n).otherwise(0)).alias("support"),
        F.sum(when(is_called, n).otherwise(0)).alias("predicted"),
        F.sum(when(is_true & is_called, n).otherwise(0)).alias("correct"),
    )
    support = col("support")
    predicted = col("predicted")
    correct = col("correct")
    return totals.withColumns(
        {
            "prec": safe_divide(correct, predicted),
            "recall": safe_divide(correct, support),
            "f1": safe_divide(2 * correct, predicted + support),
        }
    )


def report_averages(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The footer of a ``class_report``: a 'macro' and a support-'weighted' row, with accuracy."""
    n = F.sum("support")
    macro = [avg(name).alias(name) for name in REPORT_METRICS]
    weighted = [
        safe_divide(F.sum(col(m) * col("support")), n).alias(m) for m in REPORT_METRICS
    ]
    footers = report.groupBy(*by).agg(
        array(
            struct(lit("macro").alias("average"), *macro),
            struct(lit("weighted").alias("average"), *weighted),
        ).alias("averages"),
        n.alias("n"),
        safe_divide(F.sum("correct"), n).alias("accuracy"),
    )
    return footers.filter(col("n") > 0).select(*by, inline("averages"), "n", "accuracy")
