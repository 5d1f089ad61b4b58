"""Project an embeddings table to the schema that operators expect, ignoring other columns."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall


def select_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return (vec_id, vector) for rows whose ``embedding`` has only finite, non-null values.

    Vectors of 32-bit floats keep their type; all others are cast to doubles.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vectors_df = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    # Spark orders NaN above infinity, so this comparison also filters out NaN.
    return vectors_df.filter(forall("vector", lambda value: F.abs(value) < math.inf))
