"""Early stopping, replayed over the logged epochs of any number of runs.

A history has ``run_id``, ``epoch`` and ``test_loss_sum``; rows may be repeated, and those without
a loss count for nothing. A loss at least ``min_delta`` below the best replaces it and zeroes the
counter. Any other adds 1, and the run stops when the counter reaches ``patience``.

Each verdict depends on the one before it, so the rule is a fold over a page of a run's epochs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    expr,
    flatten,
    inline,
    isnan,
    lag,
    lead,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from deckvision.functions.arrays import with_pushdown_barrier
from deckvision.operators.joins import salted_join
from deckvision.operators.selection import paginate_epochs, epoch_page_column
from deckvision.runtime import broadcast_if_small, materialize

StoppingSettings = Sequence[tuple[int, float]]

INITIAL_STATE_SQL = (
    "struct(int(null) AS last_epoch, 0 AS counter, int(null) AS best_epoch, "
    "double(null) AS best_loss) AS state"
)

# Appending to an array copies it, so a trace is built in stretches of this many epochs.
TRACE_CHUNK_SIZE = 32


def _is_stopped(state: Column) -> Column:
    return state["counter"] >= col("patience")


def _is_final_page() -> Column:
    return col("next_page").isNull() | _is_stopped(col("state"))


def _next_state(state: Column, logged: Column) -> Column:
    """A run's state one epoch later. An equal loss improves at min_delta 0; NaN never does."""
    epoch = logged["epoch"]
    loss = logged["test_loss_sum"]
    gain = state["best_loss"] - loss
    improves = gain.isNull() | (~isnan(gain) & (gain >= col("min_delta")))

    def new_state(counter: Column, best_epoch: Column, best_loss: Column) -> Column:
        return struct(
            epoch.alias("last_epoch"),
            counter.alias("counter"),
            best_epoch.alias("best_epoch"),
            best_loss.alias("best_loss"),
        )

    waiting = new_state(state["counter"] + 1, state["best_epoch"], state["best_loss"])
    return when(improves, new_state(lit(0), epoch, loss)).otherwise(waiting)


def _process_page(pages: DataFrame, keep_trace: bool) -> DataFrame:
    """Move ``state`` through a page's epochs until the run stops; ``trace`` holds each step."""

    def advance(state: Column, logged: Column) -> Column:
        return when(_is_stopped(state), state).otherwise(_next_state(state, logged))

    def extend(states: Column, logged: Column) -> Column:
        last = element_at(states, -1)
        return when(_is_stopped(last), states).otherwise(
            array_append(states, _next_state(last, logged))
        )

    def skip(states: Column, stretch: Column) -> Column:
        return array_append(states, aggregate(stretch, element_at(states, -1), advance))

    def trace(stretch: Column, start: Column) -> Column:
        return F.slice(aggregate(stretch, array(start), extend), 2, TRACE_CHUNK_SIZE)

    if not keep_trace:
        folded = with_pushdown_barrier(aggregate("epochs", "state", advance))
        return pages.withColumn("state", folded).drop("epochs")
    firsts = sequence(lit(1), size("epochs"), lit(TRACE_CHUNK_SIZE))
    stretches = transform(
        firsts, lambda first: F.slice("epochs", first, TRACE_CHUNK_SIZE)
    )
    starts = aggregate(F.slice(stretches, 1, size(firsts) - 1), array("state"), skip)
    traced = pages.withColumn("trace", flatten(zip_with(stretches, starts, trace)))
    return traced.withColumn("state", element_at("trace", -1)).drop("epochs")


def _replay_early_stopping(
    history: DataFrame, settings: StoppingSettings, keep_trace: bool
) -> DataFrame:
    """One row per run, setting and page that the run reaches, with the ``state`` after it."""
    if any(patience < 1 for patience, _ in settings):
        raise ValueError("patience must be at least 1")
    options = [
        struct(
            lit(patience).alias("patience"), lit(float(min_delta)).alias("min_delta")
        )
        for patience, min_delta in settings
    ]
    start = inline(array(*options)), expr(INITIAL_STATE_SQL)
    losses = history.filter(col("test_loss_sum").isNotNull())
    pages = paginate_epochs(losses, "test_loss_sum")

    def at_once(whole_runs: DataFrame) -> DataFrame:
        unlinked = whole_runs.selectExpr(
            "*", "int(null) AS next_page", "int(null) AS previous"
        )
        return _process_page(unlinked.select("*", *start), keep_trace)

    spans_pages = (F.min(epoch_page_column()) < F.max(epoch_page_column())).alias(
        "spans_pages"
    )
    if not losses.agg(spans_pages).first().spans_pages:
        return at_once(pages)

    # Each job reads one more page of every run that spans several and has not stopped.
    long_runs = broadcast_if_small(
        losses.groupBy("run_id").agg(spans_pages).filter("spans_pages")
    )
    done = [at_once(pages.join(long_runs, "run_id", "left_anti"))]
    pages = pages.join(long_runs, "run_id", "left_semi")
    in_order = Window.partitionBy("run_id").orderBy("page")
    links = {
        "next_page": lead("page").over(in_order),
        "previous": lag("page").over(in_order),
    }
    keys = ["run_id", "page"]
    pages = materialize(pages.join(pages.select(*keys).withColumns(links), keys))
    due = pages.filter(col("previous").isNull()).select("*", *start)
    while True:
        done.append(materialize(_process_page(due, keep_trace)))
        going = done[-1].filter(~_is_final_page())
        if going.isEmpty():
            return reduce(DataFrame.unionByName, done)
        page = col("next_page").alias("page")
        due = going.select("run_id", page, "patience", "min_delta", "state").join(
            pages, keys
        )


def early_stop(
    history: DataFrame, patience: int = 10, min_delta: float = 0.0
) -> DataFrame:
    """Each epoch with a loss, up to the stop: its status, the counter and the best loss so far."""
    steps = _replay_early_stopping(history, [(patience, min_delta)], keep_trace=True)
    status = (
        when(col("previous").isNull() & (col("pos") == 0), "first")
        .when(col("counter") == 0, "improved")
        .when(col("counter") < patience, "waiting")
        .otherwise("stopped")
    )
    epochs = steps.select("run_id", "previous", posexplode_outer("trace")).select(
        "*", "col.*"
    )
    return epochs.select(
        "run_id",
        col("last_epoch").alias("epoch"),
        status.alias("status"),
        "counter",
        "best_epoch",
        when(~isnan("best_loss"), col("best_loss")).alias("best_loss"),
    )


def stopping_outcomes(history: DataFrame, settings: StoppingSettings) -> DataFrame:
    """How each run with a loss stands in the end, under each (patience, min_delta) setting."""
    ends = _replay_early_stopping(history, settings, keep_trace=False).filter(
        _is_final_page()
    )
    is_stopped = _is_stopped(col("state")).alias("is_stopped")
    return ends.select("run_id", "patience", "min_delta", "state.*", is_stopped)


def join_stopping_outcomes(history: DataFrame, settings: StoppingSettings) -> DataFrame:
    """Each epoch's accuracy beside its run's outcomes, and whether the epoch ``is_reached``.

    A run without any loss has null outcomes and reaches all its epochs.
    """
    epochs = history.select("run_id", "epoch", "test_accuracy_pct").distinct()
    joined = salted_join(epochs, stopping_outcomes(history, settings), ["run_id"])
    is_cut = col("is_stopped") & (col("epoch") > col("last_epoch"))
    return joined.withColumn("is_reached", ~is_cut.eqNullSafe(True))
