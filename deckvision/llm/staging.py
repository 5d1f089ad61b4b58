"""Staging of intermediate tables in the shared folder, so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from deckvision.runtime import get_parallelism, setting, shared_folder, temporary_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_results_folder: ContextVar[str | None] = ContextVar("results_folder", default=None)

# Materializes a DataFrame and returns the stored table.
Stage = Callable[[DataFrame], DataFrame]


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, by default to a new path in the shared folder, and read it back.

    The write's shuffle files are not needed afterwards, so Spark is configured to delete them
    immediately. A multi-step job then needs only enough local disk for its largest step.
    """
    spark = df.sparkSession
    path = (
        path
        or f"{_results_folder.get() or shared_folder(spark)}/table-{uuid.uuid4().hex}"
    )
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(
    df: DataFrame, purpose: str, n_files: int | None = None
) -> Iterator[Stage]:
    """Yield a function that stores tables in at most ``n_files`` files and delete them on exit."""
    with temporary_folder(df.sparkSession, purpose) as folder:
        paths = (f"{folder}/{table_id}" for table_id in count())
        yield lambda table: store(
            table.coalesce(n_files) if n_files else table, next(paths)
        )


@contextmanager
def discarding_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the result tables that operators stored inside the block.

    By default these tables remain in the shared folder, since there is no way to tell when a result
    is no longer in use. Write any output you need to keep to its own path before exiting.
    """
    with temporary_folder(spark, "results") as folder:
        token = _results_folder.set(folder)
        try:
            yield
        finally:
            _results_folder.reset(token)


def estimate_num_partitions(df: DataFrame, total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed for ``total_size``, with at least one per core."""
    return max(get_parallelism(df.sparkSession), -(-total_size // partition_size))
