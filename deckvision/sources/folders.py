"""Distributed listing and reading of image files as DataFrames.

Spark's built-in file sources skip empty files and names that start with '_' or '.', and interpret
glob characters in names as patterns. A labelled dataset must account for every file, so this
module does its own listing and reads through Arrow file systems (local, HDFS, S3, GCS, Azure).
"""

import io
import os
from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    substr,
    timestamp_micros,
)
from pyspark.sql.types import StructType

from deckvision.jvm import new_instance
from deckvision.runtime import (
    get_parallelism,
    resolve_hadoop_path,
    create_local_table,
    map_batches,
    materialize,
    ship_package,
)

ENTRY = "location string, is_folder boolean"
DETAILS = "n_bytes bigint, modified_us bigint"
PAGE_ROWS = 10_000
FILES_PER_TASK = 2_000

# A task emits a batch whenever its buffered file content reaches this size.
READ_BATCH_BYTES = 16 * 2**20

# Text files are split into byte ranges of this size, one task per range.
RANGE_BYTES = 32 * 2**20

# Maps the Hadoop URI schemes that Arrow supports to their Arrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return an unescaped ``scheme://authority/path`` that resolves the same on every executor."""
    uri = resolve_hadoop_path(spark, path)[1].toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath().rstrip('/')}"


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/")


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified location to an Arrow file system and a path within it."""
    scheme, _, remainder = location.partition("://")
    authority, _, path = remainder.partition("/")
    filesystem, base_path = _get_filesystem(scheme, authority)
    return filesystem, f"{base_path.rstrip('/')}/{path}"


def name_pages(folders: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List mounted directories in pages, without opening files or fetching their metadata."""

    def iter_entries() -> Iterator[dict]:
        for folder in (
            folder for batch in folders for folder in batch["location"].to_pylist()
        ):
            with os.scandir(resolve(folder)[1]) as entries:
                for entry in entries:
                    yield {
                        "location": f"{folder}/{entry.name}",
                        "is_folder": entry.is_dir(),
                    }

    return map(pa.RecordBatch.from_pylist, batched(iter_entries(), PAGE_ROWS))


def _stat_files(locations: pa.Array) -> pa.Array:
    def stat_file(location: str) -> tuple | None:
        filesystem, path = resolve(location)
        info = filesystem.get_file_info(path)
        return (info.size, info.mtime_ns // 1000) if info.is_file else None

    stat_type = pa.struct([("n_bytes", pa.int64()), ("modified_us", pa.int64())])
    return pa.array(map(stat_file, locations.to_pylist()), stat_type)


def _list_mounted_entries(folders: DataFrame) -> DataFrame:
    return map_batches(folders, name_pages, ENTRY)


def _list_remote_entries(folders: DataFrame) -> DataFrame:
    """List remote directories with Hadoop's clients, which paginate and include file metadata.

    Arrow would load a directory's entire listing at once.
    """
    spark = folders.sparkSession
    lister = new_instance(spark.sparkContext, __package__, "FolderLister")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    return DataFrame(
        lister.entriesOf(folders._jdf, hadoop_conf, f"{ENTRY}, {DETAILS}"), spark
    )


def _list_recursive(spark: SparkSession, root: str, entries_of: Callable) -> DataFrame:
    """List all files under ``root``, partitioned by location. Runs one Spark job per level."""
    folders = create_local_table(spark, [(root,)], "location string")
    levels = []
    n_files = 0
    while True:
        entries = materialize(entries_of(folders))
        n_entries, n_subfolders = entries.agg(count("*"), count_if("is_folder")).first()
        levels.append(entries)
        n_files += n_entries - n_subfolders
        if not n_subfolders:
            break
        folders = entries.filter("is_folder").select("location")
        folders = folders.repartition(
            min(n_subfolders, get_parallelism(spark)), "location"
        )
    files = reduce(DataFrame.union, levels).filter(~col("is_folder"))
    return files.repartition(
        max(get_parallelism(spark), n_files // FILES_PER_TASK), "location"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively as relative ``path``, ``location``, ``n_bytes`` and ``modified_at``.

    Listings are streamed to shared storage page by page, so a directory can hold any number of
    files. File systems list each directory through a single cursor, but all later steps are
    distributed. For mounted directories, executors fetch size and modification time only if a job
    uses them; both are null for a file that was deleted after it was listed.
    """
    root = qualify_path(spark, folder)
    if root.startswith("file:"):
        ship_package(spark)
        file_stats = arrow_udf(_stat_files, DETAILS)("location").alias("details")
        entries = _list_recursive(spark, root, _list_mounted_entries)
        files = entries.select("location", file_stats).select("location", "details.*")
    else:
        files = _list_recursive(spark, root, _list_remote_entries)
    return files.select(
        substr("location", lit(len(root) + 2)).alias("path"),
        "location",
        "n_bytes",
        timestamp_micros("modified_us").alias("modified_at"),
    )


def find_files(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Return ``path`` and ``location`` for each file under a directory or in a list of paths."""
    if isinstance(source, str):
        return list_files(spark, source)
    files = [(path, qualify_path(spark, path)) for path in dict.fromkeys(source)]
    return create_local_table(spark, files, "path string, location string")


def with_content(files: DataFrame) -> DataFrame:
    """Replace ``location`` with the file's ``content``, unless that column already exists."""
    if "content" in files.columns:
        return files
    return add_content(files, "location", lambda: _read_file)


def add_content(
    df: DataFrame, address_col: str, reader_factory: Callable[[], Callable]
) -> DataFrame:
    """Replace ``address_col`` with the ``content`` it points to, using one reader per task."""

    def load_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = reader_factory()
        for batch in batches:
            pending = batch.drop_columns(address_col)
            buffer = []
            n_bytes = 0
            for content in map(reader, batch[address_col].to_pylist()):
                buffer.append(content)
                n_bytes += len(content or b"")
                if n_bytes >= READ_BATCH_BYTES or len(buffer) == len(pending):
                    yield pending[: len(buffer)].append_column(
                        "content", pa.array(buffer, pa.binary())
                    )
                    pending = pending[len(buffer) :]
                    buffer = []
                    n_bytes = 0

    schema = StructType([*df.drop(address_col).schema]).add("content", "binary")
    return map_batches(df, load_content, schema)


def _read_file(location: str | None) -> bytes | None:
    """Read a file on an executor, or return None if missing. Other errors trigger a task retry."""
    if location is None:
        return None
    filesystem, path = resolve(location)
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.readall()
    except FileNotFoundError:
        return None


def read_file_lines(files: DataFrame) -> DataFrame:
    """Read the listed files as rows of ``path``, byte ``offset`` and ``line`` (without line feed).

    Files are split into byte ranges, and each line belongs to the range in which it starts.
    """
    offsets = sequence(lit(0).cast("bigint"), col("n_bytes") - 1, lit(RANGE_BYTES))
    splits = files.filter("n_bytes > 0").select(
        "path", "location", explode(offsets).alias("start")
    )
    ranges = materialize(splits.withColumn("stop", col("start") + RANGE_BYTES))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            {"path": row["path"], "offset": offset, "line": line}
            for batch in batches
            for row in batch.to_pylist()
            for offset, line in iter_lines_in_range(
                row["location"], row["start"], row["stop"]
            )
        )
        return map(pa.RecordBatch.from_pylist, batched(lines, PAGE_ROWS))

    n_ranges, n_files = ranges.agg(count("*"), count_if(col("start") == 0)).first()
    n_file_tasks = min(
        n_files, max(get_parallelism(files.sparkSession), n_files // FILES_PER_TASK)
    )
    repartitioned = ranges.repartition(max(n_ranges - n_files + n_file_tasks, 1))
    lines = map_batches(
        repartitioned, read_ranges, "path string, offset bigint, line binary"
    )
    return lines.withColumn("line", col("line").cast("string"))


def iter_lines_in_range(
    location: str, start: int, stop: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and full content of each line starting in the range. Runs on executors."""
    filesystem, path = resolve(location)
    with io.BufferedReader(filesystem.open_input_file(path), 2**20) as file:
        offset = 0
        if start:
            offset = file.seek(start - 1) + len(file.readline(stop - start + 1))
        while offset < stop and (line := file.readline()):
            yield offset, line.removesuffix(b"\n")
            offset += len(line)
