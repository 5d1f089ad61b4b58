"""Skew-resistant join of rows with their per-key aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

# A key is hot if it covers more than 1 / MAX_HOT_KEYS of the rows, which bounds the hot key count.
MAX_HOT_KEYS = 2**14


def skew_join_totals(
    df: DataFrame, totals_df: DataFrame, key: str, n_rows: int
) -> DataFrame:
    """Inner join ``df``, which has ``n_rows`` rows, with ``totals_df`` on ``key``.

    ``totals_df`` must have one row per key, with a ``count`` of that key's rows in ``df``. Both
    inputs are read twice, so they should be materialized.

    Hot keys use a broadcast join and only the remaining rows are shuffled, so no single key sends a
    large share of the table to one task.
    """
    is_hot = col("count") > max(n_rows // MAX_HOT_KEYS, 1)
    hot_totals_df = broadcast(totals_df.filter(is_hot))
    cold_joined_df = df.join(hot_totals_df, key, "anti").join(
        totals_df.filter(~is_hot), key
    )
    return df.join(hot_totals_df, key).union(cold_joined_df).drop("count")
