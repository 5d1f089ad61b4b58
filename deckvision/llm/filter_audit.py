"""Document filter overlap analysis: removals under every filter order, and unique contributions.

The rows a filter removes depend only on the set of filters applied before it, so k * 2^(k-1) set
differences cover all k! orders. Each part has one sorted posting list of failing ids per filter.
The lists are partitioned by id range, merged within each range, and the counts are summed. Skew is
not a problem: a part that holds most of the corpus simply has more ranges.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    factorial,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from deckvision.llm import postings, rows
from deckvision.llm.arrays import owners
from deckvision.llm.batches import balanced_slices
from deckvision.llm.staging import Stage, store, workspace
from deckvision.runtime import create_local_table, map_batches

RANGE_IDS = 2**16

# Id ranges are merged in chunks of about this many rows.
LOT_ROWS = 2**18

# Capped because the report has k * k! rows per part.
MAX_FILTERS = 7

_STEPS_SCHEMA = "filter_order string, step int, filter string, place long, earlier long"


def evaluate_filters(
    docs: DataFrame,
    part: Column,
    fail_conditions: Mapping[str, Column],
    dedup_filter: str,
    stage: Stage = store,
) -> DataFrame:
    """Return doc_id, part and one failure flag per filter for each row, scanning the texts once.

    ``fail_conditions`` maps each filter name to its failure condition. ``dedup_filter`` names the
    exact-duplicate filter, which fails a row if any row with a smaller doc_id has the same text.
    Null texts are treated as empty. Rows with the same id are not duplicates of each other, and
    rows with a null id are excluded from duplicate detection. Other columns are dropped, regardless
    of name.
    """
    fail_flags = struct(
        *(condition.alias(name) for name, condition in fail_conditions.items())
    )
    digest = unhex(sha2(rows.body(), 256)).alias("digest")
    flagged_df = stage(
        docs.select(
            rows.doc_id(), digest, part.alias("part"), fail_flags.alias("fails")
        )
    )
    first_ids_df = flagged_df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Include doc_id in the join key so that a heavily duplicated text does not skew one task.
    joined_df = flagged_df.join(
        first_ids_df.withColumn("is_first", lit(True)), ["doc_id", "digest"], "left"
    )
    is_duplicate = col("doc_id").isNotNull() & col("is_first").isNull()
    return joined_df.select(
        "doc_id", "part", "fails.*", is_duplicate.alias(dedup_filter)
    )


def audit_filters(
    flags_df: DataFrame,
    filters: Sequence[str],
    labels: Sequence[str] = (),
    separator: str = " > ",
) -> DataFrame:
    """Return one row per ``part``, filter_order and step, with the step's ``filter`` and counts.

    ``flags_df`` has one row per document, with its ``part`` and a boolean column for each of
    ``filters`` (true means it fails) and ``labels`` (such as 'good'). The following counts are
    reported per part, including zeros:

    - kept: rows remaining after this step.
    - removed: rows removed by this step.
    - redundant: rows that fail this filter but were removed by an earlier one.
    - unique_fails: rows that fail only this filter.
    - <label>_lost: removed rows that have the label.
    - shapley: this filter's removals summed over all orders, i.e. k! times its Shapley value.

    Null flags and labels are treated as false, and a null part as ''. Duplicate rows are all
    counted. Other columns are ignored, regardless of name. Empty input returns no rows.
    """
    if not 1 <= len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {MAX_FILTERS} different filters")
    with workspace(flags_df, "filter-audit") as stage:
        postings_df = build_posting_lists(flags_df, [*filters, *labels], stage)
        counts_df = store(_difference_sizes(postings_df, len(filters), len(labels)))

    filter_window = Window.partitionBy("part", "place")
    n_earlier = bit_count("earlier")
    n_later = len(filters) - 1 - n_earlier
    n_orders = factorial(n_earlier) * factorial(n_later)
    attribution_df = counts_df.select(
        "*",
        F.sum(when(n_later == 0, col("removed")))
        .over(filter_window)
        .alias("unique_fails"),
        F.sum(col("removed") * n_orders).over(filter_window).alias("shapley"),
    )
    steps_df = create_local_table(
        flags_df.sparkSession, _enumerate_steps(filters, separator), _STEPS_SCHEMA
    )
    lost_cols = [
        col(f"lost_{index}").alias(f"{label}_lost")
        for index, label in enumerate(labels)
    ]
    count_cols = "kept", "removed", "redundant", "unique_fails", *lost_cols, "shapley"
    report_df = attribution_df.join(broadcast(steps_df), ["place", "earlier"])
    return report_df.select("part", "filter_order", "step", *count_cols, "filter")


def build_posting_lists(
    flags_df: DataFrame, columns: Sequence[str], stage: Stage = store
) -> DataFrame:
    """Return n_rows and ``lists``, each column's sorted ids of true rows, per part and id_range.

    As in an inverted index, rows get dense surrogate ids relative to their range. This keeps ranges
    full and bounded even if document ids are hashes, duplicated or null. The ids are materialized
    before use so that they are stable across task retries.
    """
    part = coalesce(col("part").cast("string"), lit("")).alias("part")
    flags = array(*map(rows.column, columns)).alias("holds")
    indexed_df = stage(
        flags_df.select(part, flags, monotonically_increasing_id().alias("id"))
    )
    local_id = (col("id") % RANGE_IDS).cast("int")
    posting_lists = [
        sort_array(collect_list(when(col("holds")[index], local_id)))
        for index in range(len(columns))
    ]
    by_range = indexed_df.groupBy("part", expr(f"id div {RANGE_IDS}").alias("id_range"))
    return by_range.agg(
        count("*").alias("n_rows"), array(*posting_lists).alias("lists")
    )


def _enumerate_steps(filters: Sequence[str], separator: str) -> Iterator[tuple]:
    """Yield every step of every order, with its filter index and a bitmask of earlier filters."""
    for order in permutations(range(len(filters))):
        order_name = separator.join(filters[index] for index in order)
        for step, index in enumerate(order):
            yield order_name, step + 1, filters[index], index, sum(
                1 << earlier for earlier in order[:step]
            )


def _difference_sizes(
    postings_df: DataFrame, n_filters: int, n_labels: int
) -> DataFrame:
    """Aggregate counts by part, filter index (``place``) and ``earlier`` filter bitmask."""
    count_cols = [
        "kept",
        "removed",
        "redundant",
        *(f"lost_{index}" for index in range(n_labels)),
    ]

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in balanced_slices(batch["n_rows"].to_numpy(), LOT_ROWS):
                yield pa.concat_batches(
                    _merge_ranges(batch[chunk], n_filters, n_labels)
                )

    schema = ", ".join(
        ["part string", *(f"{name} long" for name in ("place", "earlier", *count_cols))]
    )
    by_step = map_batches(postings_df, merge_batches, schema).groupBy(
        "part", "place", "earlier"
    )
    return by_step.agg(*(F.sum(name).alias(name) for name in count_cols))


def _merge_ranges(
    ranges: pa.RecordBatch, n_filters: int, n_labels: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-range counts for each filter and each set of earlier filters.

    The ranges are concatenated into one id space so that a single merge covers all of them.
    """
    id_lists = ranges["lists"].flatten()
    range_idx, column_idx = np.divmod(
        owners(id_lists.value_lengths().to_numpy()), n_filters + n_labels
    )
    all_ids = range_idx << 32 | id_lists.flatten().to_numpy()
    posting_lists = [
        all_ids[column_idx == index] for index in range(n_filters + n_labels)
    ]

    def count_per_range(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids >> 32, minlength=len(ranges))

    for earlier_mask in range(2**n_filters - 1):
        applied_filters = {
            index for index in range(n_filters) if earlier_mask >> index & 1
        }
        already_removed = postings.union(
            [posting_lists[index] for index in applied_filters]
        )
        n_remaining = ranges["n_rows"].to_numpy() - count_per_range(already_removed)
        for index in set(range(n_filters)) - applied_filters:
            removed_ids = postings.difference(posting_lists[index], already_removed)
            n_removed = count_per_range(removed_ids)
            step_keys = {
                "place": np.full(len(ranges), index),
                "earlier": np.full(len(ranges), earlier_mask),
            }
            counts = {
                "kept": n_remaining - n_removed,
                "removed": n_removed,
                "redundant": count_per_range(posting_lists[index]) - n_removed,
            }
            for label_idx, labelled_ids in enumerate(posting_lists[n_filters:]):
                counts[f"lost_{label_idx}"] = count_per_range(
                    postings.intersection(removed_ids, labelled_ids)
                )
            yield pa.record_batch({"part": ranges["part"]} | step_keys | counts)
