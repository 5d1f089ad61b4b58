"""Parse CSV manifests by header name. Every record gets a status; none is repaired or dropped."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    col,
    get,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    url_decode,
    when,
)

from deckvision.functions.arrays import with_pushdown_barrier
from deckvision.functions.csv import parse_csv_line
from deckvision.operators.joins import lookup
from deckvision.operators.ordering import add_row_index
from deckvision.runtime import resolve_hadoop_path, create_local_table, materialize
from deckvision.sources.folders import list_files, qualify_path, read_file_lines

# Maps manifest column names to their CSV header names.
HEADER_NAMES = {
    "class_index": "class index",
    "filepaths": "filepaths",
    "labels": "labels",
    "card_type": "card type",
    "data_set": "data set",
}
BYTE_ORDER_MARK = r"\A\x{FEFF}"
FILE_LISTING_SCHEMA = "path string, location string, n_bytes bigint"
CLASS_INDEX_PATTERN = r"\A[0-9]{1,9}\z"


def _with_header_layout(files: DataFrame, header: Column) -> DataFrame:
    """Add a ``layout`` struct with the header's field count and each required column's index.

    The struct is null unless every required column appears exactly once in the header.
    """
    names = col("names")
    required_names = HEADER_NAMES.values()
    occurrences = [
        size(names) - size(array_remove(names, name)) for name in required_names
    ]
    column_indexes = [
        (array_position(names, name) - 1).cast("int").alias(column)
        for column, name in HEADER_NAMES.items()
    ]
    layout = when(
        array(*occurrences) == lit([1] * len(required_names)),
        struct(size(names).alias("size"), *column_indexes),
    )
    fields = parse_csv_line(regexp_replace(header, BYTE_ORDER_MARK, ""))
    parsed_headers = files.withColumn("names", with_pushdown_barrier(fields))
    return parsed_headers.withColumn("layout", layout).drop("names")


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``layout`` with ``status`` and the typed columns, which are null for invalid rows."""
    passthrough_cols = [name for name in lines.columns if name != "layout"]
    fields, layout = col("fields"), col("layout")
    values = {name: get(fields, layout[name]) for name in HEADER_NAMES}
    status = (
        when(layout.isNull(), "bad_header")
        .when(fields.isNull() | (size(fields) != layout["size"]), "malformed")
        .when(array_contains(array(*values.values()), ""), "missing_value")
        .when(~values["class_index"].rlike(CLASS_INDEX_PATTERN), "bad_index")
        .otherwise("ok")
    )
    values["class_index"] = values["class_index"].try_cast("int")
    records = lines.withColumn(
        "fields", with_pushdown_barrier(parse_csv_line(col("raw_line")))
    )
    typed_cols = [
        when(col("status") == "ok", value).alias(name) for name, value in values.items()
    ]
    return records.withColumn("status", with_pushdown_barrier(status)).select(
        *passthrough_cols, "status", *typed_cols
    )


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("raw_line") != "")


def parse_manifests(files: DataFrame, with_bad_headers: bool = False) -> DataFrame:
    """Parse the CSV files in the ``content`` column into one row per non-empty data line.

    Other input columns are preserved; ``line_no`` is 1-based and counts every line. The status is
    the first match among bad_header, malformed, missing_value and bad_index, otherwise ok. Lines
    are repartitioned before parsing so that one large file does not cause a straggler task.
    ``with_bad_headers`` adds line 1 of each file with a bad header, so empty files are reported.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    line_arrays = files.select(
        *passthrough_cols, split("content", r"\r?\n").alias("texts")
    )
    lines = _with_header_layout(line_arrays, col("texts")[0]).select(
        *passthrough_cols, "layout", posexplode_outer("texts")
    )
    lines = lines.select(
        *passthrough_cols,
        (col("pos") + 1).alias("line_no"),
        col("col").alias("raw_line"),
        "layout",
    )
    predicate = _is_data_line()
    if with_bad_headers:
        predicate |= (col("line_no") == 1) & col("layout").isNull()
    return _parse_lines(lines.filter(predicate).repartition("file_name", "line_no"))


def read_manifest_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or all files under a directory, in the format of ``parse_manifests``.

    ``file_name`` is the path relative to the directory. Spark's text source reads files in splits,
    so they can be of any size. Files that it skips, such as those whose names start with '_' or
    '.', are read separately, also in byte ranges.
    """
    filesystem, location = resolve_hadoop_path(spark, path)
    if (file_status := filesystem.getFileStatus(location)).isDirectory():
        root, files = location, list_files(spark, path)
    else:
        single_file = [
            (location.getName(), qualify_path(spark, path), file_status.getLen())
        ]
        root = location.getParent()
        files = create_local_table(spark, single_file, FILE_LISTING_SCHEMA)
    lines = _scan_lines(spark, path, root.toUri().getPath().rstrip("/"))
    scanned_paths = lines.filter(col("line_no") == 1).select(
        col("file_name").alias("path")
    )
    skipped_files = materialize(files.join(scanned_paths, "path", "left_anti"))
    if not skipped_files.isEmpty():
        lines = lines.union(
            _add_line_numbers(read_file_lines(skipped_files), ["offset"])
        )
    headers = lines.filter(col("line_no") == 1)
    layouts = _with_header_layout(headers, col("raw_line")).select(
        "file_name", "layout"
    )
    return _parse_lines(lookup(lines.filter(_is_data_line()), layouts, ["file_name"]))


def _add_line_numbers(lines: DataFrame, order_by: list[str]) -> DataFrame:
    """Number the lines of each ``path``, returning ``file_name``, ``line_no`` and ``raw_line``."""
    return add_row_index(lines, order_by, by=["path"]).select(
        col("path").alias("file_name"),
        (col("ordinal") + 1).alias("line_no"),
        regexp_replace("line", r"\r\z", "").alias("raw_line"),
    )


def _scan_lines(spark: SparkSession, path: str, root: str) -> DataFrame:
    glob_escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
    url_encoded_path = regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?", "")
    absolute_path = url_decode(replace(url_encoded_path, lit("+"), lit("%2B")))
    lines = spark.read.text(
        glob_escaped_path, lineSep="\n", recursiveFileLookup=True
    ).select(
        substr(absolute_path, lit(len(root) + 2)).alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("scan_order"),
        col("value").alias("line"),
    )
    return _add_line_numbers(lines, ["split_start", "scan_order"])


def get_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("status") == "ok").drop("status", "raw_line")


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("status") != "ok").drop(*HEADER_NAMES)


def lines_to_manifest(lines: DataFrame) -> DataFrame:
    """Build a manifest table from the valid lines, assigning ``row_id`` in file and line order."""
    indexed_lines = add_row_index(get_valid_lines(lines), ["file_name", "line_no"])
    return indexed_lines.select(col("ordinal").alias("row_id"), *HEADER_NAMES)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest from a CSV file or directory; ``read_manifest_lines`` shows rejected rows."""
    return lines_to_manifest(read_manifest_lines(spark, path))
