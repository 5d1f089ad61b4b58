"""Synthetic documents and helpers for testing the corpus operators."""

import random
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deckvision.runtime import create_local_table

SYLLABLES = "ka lo mi ne ru sa te vo zu ché bü ña".split()

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = "variant row_key place fingerprint score ids start runs data found gaps f c a.b".split()
COLLIDING_COLUMN_NAMES += (
    "digest part fails id A E good vector length pair cluster distance rank".split()
)


def prose(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_rows(long_text_words: int = 40_000) -> list[tuple]:
    """Return nulls, blanks, a long text, a duplicate row, an id with two texts, and extreme ids."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c "),
        (None, prose(60, 1)),
        (None, None),
        (1004, prose(long_text_words, 2)),
        (1005, prose(70, 3)),
        (1005, prose(70, 3)),
        (1005, prose(70, 4)),
        (-(2**63), "One"),
        (2**63 - 1, "É é x \x00 \U0001f0cf\x1c\x85 日本語"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build (doc_id, text) plus ``extra_schema`` and the colliding columns, in a few partitions."""
    df = create_local_table(
        spark, rows, f"doc_id bigint, text string, {extra_schema}".rstrip(", ")
    )
    return df.coalesce(3).withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("other"))
    )


def embeddings(
    spark: SparkSession, rows: list[tuple], element_type: str = "float"
) -> DataFrame:
    """Build (vec_id, embedding) plus the colliding columns, in a few partitions."""
    df = create_local_table(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )
    return df.coalesce(3).withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("other"))
    )


def invalid_vector_rows(dimension: int) -> list[tuple]:
    """Return rows that every embedding operator rejects. Their ids are divisible by 50."""
    invalid_values = [None, float("nan"), float("inf"), float("-inf")]
    vectors = [
        None,
        [],
        *([1.0] * (dimension - 1) + [value] for value in invalid_values),
    ]
    return [(5000 + 50 * i, vector) for i, vector in enumerate(vectors)]


def saved(data_dir: Path, **tables: DataFrame) -> str:
    """Write the tables to ``data_dir`` as Parquet and return its path."""
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str, *table_names: str) -> list[tuple]:
    """Run a DuckDB query over the named tables in ``data_dir``, excluding the colliding columns."""
    with duckdb.connect() as connection:
        for name in table_names:
            path = Path(data_dir, f"{name}.parquet")
            table = connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            )
            table.select(
                *(c for c in table.columns if c not in COLLIDING_COLUMN_NAMES)
            ).create_view(name)
        return connection.sql(sql).fetchall()


def count_row_occurrences(rows, *columns: str) -> Counter:
    """Count occurrences of each row. A DataFrame is first projected to ``columns``, if given."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or ["*"]).collect()
    return Counter(map(tuple, rows))
