"""Writers for job output tables. Existing data is never overwritten or deleted."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from deckvision.runtime import (
    resolve_hadoop_path,
    run_in_parallel,
    create_local_table,
    path_exists,
    new_scratch_path,
)

log = logging.getLogger(__name__)

# Spark decodes thousands of rows per row group at once, which uses too much memory for these columns.
WIDE_COLUMNS = {"pixels", "tensor", "vals", "features", "map"}
WIDE_ROW_OPTIONS = {
    "parquet.block.row.count.limit": 256,
    "parquet.enable.dictionary": False,
    # By default, page size is first checked after 100 rows, or up to 75 MB of full-size tensors.
    "parquet.page.size.row.check.min": 1,
    "parquet.column.statistics.enabled#tensor.compressed": False,
}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table, failing if the path already exists."""
    options = WIDE_ROW_OPTIONS if WIDE_COLUMNS & set(df.columns) else {}
    df.write.options(**options).partitionBy(*partition_by).parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back, so downstream steps avoid recomputing it."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class JobOutputs:
    """Writes a job's tables to ``folder``, or by default to a new directory in shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None, job_name: str):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, job_name)
        log.info("%s writes to %s", job_name, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return write_table(df, self.path(name), partition_by)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_in_parallel(self.spark, *writes)))


class Commits:
    """A single-writer, append-only table stored as ``commit=0``, ``commit=1``, ... directories.

    A commit becomes visible once it has a ``_SUCCESS`` marker, so readers never see partial
    output from an interrupted write, and the next write simply uses the next commit number.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._next: int | None = None

    def folder(self, commit_id: int) -> str:
        return f"{self.path}/commit={commit_id}"

    def markers(self, pattern: str) -> dict[int, str]:
        """Map commit numbers, oldest first, to the name of the file matching a glob pattern."""
        filesystem, location = resolve_hadoop_path(
            self.spark, f"{self.path}/commit=*/{pattern}"
        )
        paths = [
            status.getPath().toString()
            for status in filesystem.globStatus(location) or []
        ]
        parts = (path.rpartition("commit=")[2].partition("/") for path in paths)
        return dict(sorted((int(commit_id), name) for commit_id, _, name in parts))

    def numbers(self) -> list[int]:
        """Return the numbers of all completed commits, oldest first."""
        return list(self.markers("_SUCCESS"))

    def mark(self, folder: str, marker: str) -> None:
        filesystem, location = resolve_hadoop_path(self.spark, f"{folder}/{marker}")
        filesystem.createNewFile(location)

    @contextmanager
    def writing(self) -> Iterator[str]:
        """Yield the next commit's directory and mark it complete if the block exits cleanly."""
        if self._next is None or path_exists(self.spark, self.folder(self._next)):
            self._next = max(self.markers(""), default=-1) + 1
        folder = self.folder(self._next)
        self._next += 1
        yield folder
        self.mark(folder, "_SUCCESS")

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write a new commit and return its number. Only the first write lists existing commits."""
        with self.writing() as folder:
            write_parquet(df, folder, partition_by)
        return self._next - 1

    def read(self, schema: StructType, commit_ids: Sequence[int]) -> DataFrame:
        """Read the given commits, adding a ``commit`` column."""
        schema = StructType([*schema.fields, StructField("commit", LongType())])
        if not commit_ids:
            return create_local_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, commit_ids)).select(*schema.names)

    def latest(self, schema: StructType) -> DataFrame:
        """Read only the latest commit, for tables where each commit is a full snapshot."""
        return self.read(schema, self.numbers()[-1:]).drop("commit")
