"""Row key and column helpers for documents tables, independent of any extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

# doc_id is not unique, so the key includes a text hash to distinguish texts that share an id.
KEY_COLUMNS = ["doc_id", "variant"]


def body() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def variant() -> Column:
    return F.hash(body()).alias("variant")


def row_key() -> Column:
    """Return ``KEY_COLUMNS`` as a struct, which keeps equality null-safe when the id is null."""
    return struct(doc_id(), variant())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select (doc_id, variant, text), replacing null text with an empty string."""
    return docs.select(doc_id(), variant(), body().alias("text"))


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``keys`` on ``KEY_COLUMNS``."""
    key_col = unique_column_name(docs, "row_key")
    return docs.join(
        keys.select(struct(*KEY_COLUMNS).alias(key_col)),
        row_key() == col(key_col),
        "anti",
    )
