"""Selective reads of images from a Parquet table, by file and row index.

A join on ``path`` would shuffle the ``content`` of every image, including unmatched ones. Instead,
the join uses only paths and row positions, which can be scanned without reading image data. The
joined rows are then range-partitioned by position, and each task reads only the row groups it needs.
"""

from bisect import bisect_right
from itertools import accumulate
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from deckvision.runtime import get_image_partition_count
from deckvision.sources.folders import ARROW_SCHEMES, add_content, resolve

# Approximate maximum number of requested rows per task. Each task reads one contiguous range.
STRETCH_ROWS = 4096

# Row groups are streamed, so a task holds only READ_ROWS images and one read buffer in memory.
READ_ROWS, READ_BUFFER_BYTES = 64, 4 * 2**20


def is_addressable(files: DataFrame) -> bool:
    """Check whether ``content`` comes unmodified from Parquet files that tasks can open."""
    if "content" not in files.columns:
        return False
    plan = files.select("content")._jdf.queryExecution().analyzed()
    scans = plan.collectLeaves()
    scan = scans.head()
    return (
        scans.size() == 1
        and scan.nodeName() == "LogicalRelation"
        and scan.relation().toString() == "parquet"
        and scan.outputSet().contains(plan.output().head())
        and not plan.metadataOutput().isEmpty()
        and scan.relation().location().rootPaths().head().toUri().getScheme()
        in ARROW_SCHEMES
    )


def places(files: DataFrame) -> DataFrame:
    """Replace an addressable table's ``content`` with ``_place``, its file path and row index."""
    metadata = files.metadataColumn("_metadata")
    position = struct(metadata.file_path.alias("file"), metadata.row_index.alias("row"))
    return files.withColumn("_place", position).drop("content")


def fetch_content(
    df: DataFrame, n_rows: int, min_tasks: int, salt: Column
) -> DataFrame:
    """Replace ``_place`` with the ``content`` at that position, or null if there is none.

    Range partitioning balances rows across tasks regardless of where they are in the table. Rows
    with the same position, or a null one, can go to different tasks if their ``salt`` differs.
    """
    n_partitions = max(
        min_tasks, get_image_partition_count(df.sparkSession, n_rows, STRETCH_ROWS)
    )
    sort_keys = "_place.file", "_place.row"
    sorted_df = df.repartitionByRange(
        n_partitions, *sort_keys, salt
    ).sortWithinPartitions(*sort_keys)
    return add_content(sorted_df, "_place", _SequentialContentReader)


class _SequentialContentReader:
    """Reads content at positions given in sorted order, scanning each row group at most once."""

    def __init__(self):
        self._uri = None

    def __call__(self, place: dict | None) -> bytes | None:
        if place is None:
            return None
        if place["file"] != self._uri:
            self._open(place["file"])
        row_group = bisect_right(self._group_starts, place["row"]) - 1
        if row_group != self._group:
            self._batches = self._file.iter_batches(
                READ_ROWS, [row_group], ["content"], False
            )
            self._group, self._start, self._held = (
                row_group,
                self._group_starts[row_group],
                [],
            )
        while place["row"] >= self._start + len(self._held):
            self._start += len(self._held)
            self._held = next(self._batches)["content"]
        return self._held[place["row"] - self._start].as_py()

    def _open(self, uri: str) -> None:
        parts = urlsplit(uri)
        filesystem, path = resolve(
            f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"
        )
        self._file = pq.ParquetFile(
            filesystem.open_input_file(path), buffer_size=READ_BUFFER_BYTES
        )
        row_groups = map(
            self._file.metadata.row_group, range(self._file.num_row_groups)
        )
        self._group_starts = [
            0,
            *accumulate(row_group.num_rows for row_group in row_groups),
        ]
        self._uri, self._group = uri, None
