"""Build vocabularies (``class_id``, ``class_name`` tables) and encode or decode labels with them.

Names are matched exactly, including case, whitespace and Unicode normalization form.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    min_by,
    nullifzero,
    raise_error,
    when,
)

from deckvision.operators.joins import lookup
from deckvision.operators.ordering import add_row_index
from deckvision.runtime import create_local_table

SHORT_VOCABULARY = 1000


@dataclass(frozen=True)
class ClassNames:
    """The class names a model can predict, indexed by code. Unnamed codes hold ``None``.

    There is at most one name per model output, so lookups use an array literal instead of a join.
    """

    names: tuple[str | None, ...]

    @classmethod
    def of(cls, names_by_code: Mapping[int, str], size: int) -> "ClassNames":
        return cls(tuple(names_by_code.get(code) for code in range(size)))

    def _literal(self) -> Column:
        return lit(list(self.names)).cast("array<string>")

    def name_of(self, code: str) -> Column:
        return get(self._literal(), code)

    def code_of(self, name: Column) -> Column:
        return nullifzero(array_position(self._literal(), name)).cast("int") - 1

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (code, name) for code, name in enumerate(self.names) if name is not None
        ]
        return create_local_table(spark, rows, "class_id int, class_name string")


def _assign_class_ids(names: DataFrame, order: str) -> DataFrame:
    class_id = col("ordinal").cast("int").alias("class_id")
    return add_row_index(names, [order]).select(class_id, *names.columns)


def _group_by_class_name(df: DataFrame, column: str):
    return df.filter(col(column).isNotNull()).groupBy(col(column).alias("class_name"))


def build_sorted_vocab(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values and their counts, indexed from 0 in code point order."""
    return _assign_class_ids(
        _group_by_class_name(df, column).agg(count("*").alias("n")), "class_name"
    )


def get_sorted_class_names(df: DataFrame, column: str, size: int) -> ClassNames:
    """Return the class names for codes 0 to ``size - 1`` of ``build_sorted_vocab``."""
    names = df.select(column).dropna().distinct().orderBy(column).take(size)
    return ClassNames(tuple(name for (name,) in names))


def build_sorted_vocab_fast(df: DataFrame, column: str) -> DataFrame:
    """Return the same rows as ``build_sorted_vocab``, in one Spark job for small vocabularies."""
    head = (
        _group_by_class_name(df, column)
        .count()
        .orderBy("class_name")
        .take(SHORT_VOCABULARY + 1)
    )
    if len(head) > SHORT_VOCABULARY:
        return build_sorted_vocab(df, column)
    rows = [(code, *row) for code, row in enumerate(head)]
    return create_local_table(
        df.sparkSession, rows, "class_id int, class_name string, n bigint"
    )


def build_sorted_codes(df: DataFrame, column: str) -> DataFrame:
    """Return the same rows as ``build_sorted_vocab``, without the count column."""
    return build_sorted_vocab_fast(df, column).drop("n")


def build_first_seen_vocab(
    df: DataFrame, column: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-null values and their counts, indexed in order of lowest ``row_id``.

    The ``carry`` columns are taken from each value's first row.
    """
    first_seen = _group_by_class_name(df, column).agg(
        F.min("row_id").alias("first_row_id"),
        count("*").alias("n"),
        *[min_by(name, "row_id").alias(name) for name in carry],
    )
    return _assign_class_ids(first_seen, "first_row_id")


def build_vocab_from_codes(df: DataFrame, code: str, name: str) -> DataFrame:
    """Build a vocabulary from existing codes, using each one's first non-null name by ``row_id``."""
    grouped = df.dropna(subset=[code, name]).groupBy(col(code).alias("class_id"))
    return grouped.agg(min_by(name, "row_id").alias("class_name"))


def stated_names(df: DataFrame, code: str, name: str, size: int) -> ClassNames:
    """Return the class names for codes 0 to ``size - 1`` of ``build_vocab_from_codes``."""
    vocab = build_vocab_from_codes(
        df.filter(col(code).between(0, size - 1)), code, name
    )
    return ClassNames.of(dict(vocab.collect()), size)


def _map_labels(
    df: DataFrame, mapping: DataFrame, column: str, output: str, strict: bool
):
    result: Column = col(output)
    if strict:
        display_value = coalesce(col(column).cast("string"), lit("null"))
        message = concat(
            lit(f"{column} '"), display_value, lit("' is not in the vocabulary")
        )
        result = when(result.isNull(), raise_error(message)).otherwise(result)
    return lookup(df, mapping.toDF(column, output), [column]).select(
        *df.columns, result.alias(output)
    )


def encode_labels(
    df: DataFrame,
    column: str,
    vocab: DataFrame,
    output: str = "label",
    strict: bool = False,
) -> DataFrame:
    """Add each name's code. An unknown name maps to null, or is reported as an error if ``strict``."""
    return _map_labels(
        df, vocab.select("class_name", "class_id"), column, output, strict
    )


def decode_labels(
    df: DataFrame,
    column: str,
    vocab: DataFrame,
    output: str = "class_name",
    strict: bool = False,
) -> DataFrame:
    """Add each code's name. An unknown code maps to null, or is reported as an error if ``strict``."""
    return _map_labels(
        df, vocab.select("class_id", "class_name"), column, output, strict
    )
