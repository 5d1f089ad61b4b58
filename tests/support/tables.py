"""Helpers for writing small input tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from deckvision.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}


def append_rows(folder, table_name: str, rows) -> str:
    """Append rows (tuples or dicts) to a table as a new Parquet file and return the data folder."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_writing")
    (table_dir / "_writing").rename(part_file)
    return str(folder)


def read_rows(folder, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def copy_tables(source, target, *names: str) -> str:
    Path(target).mkdir(parents=True, exist_ok=True)
    for name in names:
        pq.write_table(
            pq.read_table(f"{source}/{name}.parquet"), f"{target}/{name}.parquet"
        )
    return str(target)


def run_sql(folder, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {table_name} AS SELECT * FROM '{files}'"
                )
        return pa.table(connection.sql(sql))


def to_records(result) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual, expected, key_columns: str, tolerance: float = 1e-9
) -> None:
    """Assert the rows match in any order and are unique on the space-separated ``key_columns``."""
    actual, expected = to_records(actual), to_records(expected)
    by_key = [
        {tuple(row[c] for c in key_columns.split()): row for row in rows}
        for rows in (actual, expected)
    ]
    assert by_key[0].keys() == by_key[1].keys()
    assert len(actual) == len(expected) == len(by_key[0])
    for key, actual_row in by_key[0].items():
        expected_row = by_key[1][key]
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[c], expected_row[c], tolerance) for c in actual_row
        ), (actual_row, expected_row)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
