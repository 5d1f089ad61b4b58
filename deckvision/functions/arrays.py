"""Helper expressions for array columns. Sums use double precision."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, explode_outer, lit, transform


def _identity(value: Column) -> Column:
    return value


def total(values: Column, term_fn: Callable[[Column], Column] = _identity) -> Column:
    """Sum ``term_fn(value)`` over an array."""
    doubles = values.cast("array<double>")
    return aggregate(doubles, lit(0.0), lambda acc, value: acc + term_fn(value))


def index_weighted_sum(
    values: Column, term_fn: Callable[[Column], Column] = _identity
) -> Column:
    """Sum ``term_fn(value)`` over an array, weighting each term by its 0-based index."""
    doubles = values.cast("array<double>")
    return total(transform(doubles, lambda value, index: term_fn(value) * index))


def with_pushdown_barrier(value: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into downstream filters.

    This explodes a single-element array, so it must be a top-level column in a ``select``.
    """
    return explode_outer(array(value))
