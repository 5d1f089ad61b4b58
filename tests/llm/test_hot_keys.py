"""Test skew joins against per-key totals when one hot key covers a third of all rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from deckvision.llm import hot_keys
from deckvision.llm.staging import setting, store
from tests.llm.corpus import count_row_occurrences


@pytest.mark.parametrize("max_hot_keys", [4, 2**14])
def test_skew_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", max_hot_keys)
    skewed_df = spark.range(0, 1200, 1, 4).selectExpr(
        "id", "IF(id % 3 = 0, -1, id DIV 2) AS key"
    )
    totals = store(
        skewed_df.groupBy("key").agg(
            F.min("id").alias("first"), count("*").alias("count")
        )
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined = hot_keys.skew_join_totals(skewed_df, totals, "key", 1200)
        actual = joined.withColumn("task", spark_partition_id()).collect()
    assert count_row_occurrences(row[:-1] for row in actual) == count_row_occurrences(
        skewed_df.join(totals, "key").drop("count")
    )
    assert len({row.task for row in actual if row.key == -1}) == 4
