"""Native Spark expressions for logit arrays and the counts derived from them."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_position,
    bround,
    coalesce,
    exp,
    get,
    isnan,
    lit,
    log,
    size,
    transform,
    try_divide,
    when,
)

from deckvision.functions.arrays import total


def is_finite(value: Column) -> Column:
    """Check that a value is finite. Spark sorts NaN above infinity, so one comparison suffices."""
    return F.abs(value) < math.inf


def is_number(value: Column) -> Column:
    return value.isNotNull() & ~isnan(value)


def _contains_null(logits: Column) -> Column:
    return size(array_compact(logits)) < size(logits)


def top_class(logits: Column) -> Column:
    """Return the 0-based argmax of the logits. Ties go to the first index; NaN ranks highest."""
    return (array_position(logits, array_max(logits)) - 1).cast("int")


def top_class_or_null(logits: Column) -> Column:
    """Return ``top_class``, or null if any logit is null and the argmax is therefore undefined."""
    return when(~_contains_null(logits), top_class(logits))


def invalid_score_reason(logits: Column, label: Column) -> Column:
    """Return the reason a score is invalid for metrics, or null if it is valid."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    has_neg_inf = array_contains(logits, lit(-math.inf).cast("float"))
    return (
        when(logits.isNull() | (size(logits) == 0), "no_logits")
        .when(has_neg_inf.isNull(), "null_logit")
        .when(has_neg_inf | ~is_finite(array_max(logits)), "non_finite_logit")
        .when(label.isNull(), "no_label")
        .when((label < 0) | (label >= size(logits)), "label_out_of_range")
    )


def cross_entropy(logits: Column, label: Column) -> Column:
    """Compute log-sum-exp minus the label's logit, shifting by the max logit for stability."""

    def compute_loss(max_logit: Column) -> Column:
        return log(total(logits, lambda logit: exp(logit - max_logit))) + (
            max_logit - get(logits, label)
        )

    # Wrap the max logit in a single-element array so it is evaluated once instead of per term.
    return transform(array(array_max(logits).cast("double")), compute_loss)[0]


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded half to even at two decimals, e.g. 1 of 32 is 3.12."""
    return bround(try_divide(100 * numerator, denominator), 2)


def rounded_percent(numerator: int, denominator: int) -> float:
    """Compute ``percent`` for two Python integers."""
    return float(round(Fraction(100 * numerator, denominator), 2))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator, or 0 if the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
