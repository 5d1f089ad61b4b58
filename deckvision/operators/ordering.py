"""Consecutive row numbering without sorting a whole group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from deckvision.runtime import broadcast_if_small, materialize, get_scan_partition_count


def add_row_index(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``ordinal``, the row's 0-based index in its group, and the group size ``group_rows``.

    ``order_by`` must be unique within a group, and the ``by`` columns must not contain nulls. A
    large group spans as many range partitions as it needs.
    """
    return index_range_partitions(df.repartitionByRange(*by, *order_by), order_by, by)


def index_range_partitions(
    partitioned_df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Like ``add_row_index``, for a DataFrame that is already range-partitioned by ``order_by``.

    Each partition numbers its own rows, then offsets them by the group's row count in earlier
    partitions. Range boundaries are sampled, so the rows are materialized before they are counted:
    a retried task must not see different boundaries.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed_df = materialize_fn(
        partitioned_df.sortWithinPartitions(*by, *order_by).withColumns(id_columns)
    )
    partition_stats_df = indexed_df.groupBy(*by, "_range").agg(
        count("*").alias("rows"), F.max("_place").alias("last")
    )
    # These windows process one row per partition, not the full data. Without group columns, an
    # always-false partition key suppresses Spark's warning about unpartitioned windows.
    running_window = Window.partitionBy(*by or [col("_range") < 0]).orderBy("_range")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = partition_stats_df.select(
        *by,
        "_range",
        (F.sum("rows").over(running_window) - 1 - col("last")).alias("_shift"),
        F.sum("rows").over(group_window).alias("group_rows"),
    )
    return indexed_df.join(broadcast_if_small(offsets_df), [*by, "_range"]).select(
        *partitioned_df.columns,
        (col("_place") + col("_shift")).alias("ordinal"),
        "group_rows",
    )


def top_k_per_group(
    df: DataFrame, k: int, order_by: Sequence, by: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank as ``place``.

    Spark keeps only each partition's top ``k`` before the shuffle, so skewed groups stay small.
    That applies only up to a threshold. For larger ``k``, each group is first split into one hash
    bucket per scan partition, and each bucket is reduced to its top ``k``.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        bucket = pmod(xxhash64(*df.columns), lit(get_scan_partition_count(df)))
        bucket_rank = row_number().over(
            Window.partitionBy(*by, bucket).orderBy(*order_by)
        )
        df = df.withColumn("place", bucket_rank).filter(col("place") <= k)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)
