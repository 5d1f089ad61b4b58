"""Spark runtime utilities: shared scratch storage, partition sizing and size-checked broadcasts."""

import math
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources

import pyarrow as pa
from pyspark import Broadcast, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 * 2**20

# Size tasks by image count, since compressed size is a poor proxy for pixel count or compute cost.
PICTURES_PER_TASK = 4096

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="deckvision-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the checkpoint directory and delete it on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    filesystem, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    filesystem.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        filesystem.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints`` enabled, Spark deletes the files once
    the result is no longer referenced.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per Spark context.

    The archive is written to the ``SparkFiles`` root directory, from which Spark serves it to
    executors, including those that start later.
    """
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts:
            return
        path = f"{SparkFiles.getRootDirectory()}/{__package__}-{uuid.uuid4().hex}.zip"
        with zipfile.ZipFile(path, "x") as archive:
            _add_sources_to_archive(archive, resources.files(__package__), __package__)
        context.addPyFile(path)
        _shipped_contexts.add(context)


def _add_sources_to_archive(archive: zipfile.ZipFile, source_dir, name: str) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources_to_archive(archive, entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{name}/{entry.name}", entry.read_bytes())


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` after shipping this package to the workers so ``func`` can use it."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def get_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_scan_partition_count(scan: DataFrame) -> int:
    """Return the partition count for compute-heavy work: the larger of cores and input splits."""
    return max(get_parallelism(scan.sparkSession), scan.rdd.getNumPartitions())


def get_image_partition_count(
    spark: SparkSession, n_pictures: int, per_task: int | None = None
) -> int:
    """Return a partition count that allows at most ``per_task`` images per partition.

    The count is a multiple of the number of cores. ``per_task`` defaults to ``PICTURES_PER_TASK``.
    """
    n_cores = get_parallelism(spark)
    return n_cores * max(
        1, math.ceil(n_pictures / (per_task or PICTURES_PER_TASK) / n_cores)
    )


def repartition_small_scan(
    df: DataFrame, key: str, scan: DataFrame | None = None, n_rows: int = 0
) -> DataFrame:
    """Repartition ``df`` evenly across all cores if its source scan has too few partitions.

    Scoring an image costs far more than shuffling it, so even a few megabytes can justify using
    the whole cluster. Tables that already have several splits per core are not shuffled. If
    ``n_rows`` is given, partitions are also sized to stay within ``PICTURES_PER_TASK`` rows.
    """
    n_partitions = get_image_partition_count(df.sparkSession, n_rows)
    if (df if scan is None else scan).rdd.getNumPartitions() > 2 * n_partitions:
        return df
    # Hash the key, or Spark would reuse an earlier shuffle on it and coalesce its partitions.
    return df.repartition(n_partitions, xxhash64(key))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame that Spark can read without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame of primitive columns is small enough to broadcast.

    Only the row count and estimated byte size are collected to the driver.
    """
    column_sizes = [
        zeroifnull(octet_length(df[name].cast("string"))) for name in df.columns
    ]
    n_rows, n_bytes = df.agg(count("*"), F.sum(sum(column_sizes))).collect()[0]
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def localize_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df``, returning a local DataFrame (``isLocal()``) if it is broadcastable.

    Otherwise, return the checkpointed DataFrame.
    """
    checkpointed_df = materialize(df)
    if is_broadcastable(checkpointed_df):
        return df.sparkSession.createDataFrame(checkpointed_df.toArrow(), df.schema)
    return checkpointed_df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for a join: add a broadcast hint if small, else leave it to be shuffled."""
    materialized_df = localize_if_small(df)
    return broadcast(materialized_df) if materialized_df.isLocal() else materialized_df


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value. Only the caller that changed it restores it,
    so concurrent jobs cannot leak the override."""
    previous_value = spark.conf.get(name)
    if previous_value != value:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def broadcasting(spark: SparkSession, value) -> Iterator[Broadcast]:
    """Broadcast ``value`` and destroy it on exit, so loops do not accumulate stale weights."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def run_in_parallel(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
