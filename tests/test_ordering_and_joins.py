"""Test row numbering, shuffles and joins for correctness across partitionings and skew handling."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, spark_partition_id, udf

from deckvision import runtime
from deckvision.operators import joins
from deckvision.operators.ordering import add_row_index
from deckvision.operators.pictures import attach_images, get_latest_uploads
from deckvision.plans.manifests import shuffled_train_batches
from deckvision.plans.manifests_sql import RANK_SPLITS_SQL
from deckvision.runtime import create_local_table
from deckvision.sources import picture_tables
from deckvision.sources.outputs import write_table
from deckvision.sources.tables import read_table
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    get_executed_plan,
    to_records,
    read_rows,
    run_sql,
)


def get_max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_balanced_partition_fraction(spark) -> float:
    return 1 / runtime.get_parallelism(spark)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_row_index_is_contiguous_per_group(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabbc"), rng.getrandbits(64) - 2**63) for _ in range(3000)
    ] + [("d", 0)]
    expected = []
    for group in "abcd":
        keys = sorted(key for row_group, key in rows if row_group == group)
        expected += [
            {"g": group, "key": k, "ordinal": i, "group_rows": len(keys)}
            for i, k in enumerate(keys)
        ]
    # Disable AQE partition coalescing so that groups span multiple partitions.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_df = add_row_index(
        create_local_table(session, rows, "g string, key bigint"), ["key"], by=["g"]
    )
    assert_same_rows(indexed_df, expected, "key")
    assert get_max_partition_fraction(indexed_df) < 0.25 or not broadcast_rows


def is_uniform(values: np.ndarray, n_bins: int) -> bool:
    counts = np.bincount(values.ravel(), minlength=n_bins)
    chi_square = ((counts - counts.mean()) ** 2).sum() / counts.mean()
    return chi_square < n_bins + 5 * np.sqrt(2 * n_bins)


def test_train_batches_vary_by_epoch_but_not_by_file_layout(
    spark, small_data, tmp_path
):
    train_labels = {
        r["row_id"]: r["label"]
        for r in to_records(run_sql(small_data, RANK_SPLITS_SQL))
        if r["split"] == "train"
    }
    batch_rows = sorted(
        to_records(shuffled_train_batches(spark, small_data)),
        key=lambda row: row["ordinal"],
    )
    rows_by_epoch = [
        [row for row in batch_rows if row["epoch"] == epoch] for epoch in range(3)
    ]
    for rows in rows_by_epoch:
        assert [row["ordinal"] for row in rows] == list(
            range(len(train_labels) // 32 * 32)
        )
        assert len({row["row_id"] for row in rows}) == len(rows)
        assert all(
            (r["label"], r["batch_no"])
            == (train_labels[r["row_id"]], r["ordinal"] // 32)
            for r in rows
        )
    assert (
        len({frozenset(row["row_id"] for row in rows) for rows in rows_by_epoch}) == 3
    )

    manifest = read_rows(small_data, "card_manifest")[::-1]
    for part in range(5):
        append_rows(tmp_path, "card_manifest", manifest[part::5])
    assert_same_rows(
        shuffled_train_batches(spark, str(tmp_path)), batch_rows, "epoch ordinal"
    )


@pytest.mark.parametrize("broadcast_rows", [10, 1000])
def test_lookup_matches_left_join_when_broadcast_or_salted(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 200 END AS key"
    left_df = spark.range(6000).selectExpr("id", key_expr)
    lookup_df = spark.range(100).selectExpr("int(id) AS key", "-id AS v")
    joined_df = joins.lookup(left_df, lookup_df, ["key"])
    assert_same_rows(joined_df, left_df.join(lookup_df, "key", "left"), "id")
    assert ("_salt" in get_executed_plan(joined_df)) == (broadcast_rows == 10)


@pytest.mark.parametrize(
    ("max_words", "most_others"), [(2**21, 0.01), (42, 0.6), (1, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", max_words)
    build_df = spark.range(2000).selectExpr("id * 10 AS key")
    probe_df = spark.range(20_000).selectExpr("int(id) AS key", "-id AS value")
    filtered_df = joins.bloom_prefilter(build_df, probe_df, ["key"])
    assert filtered_df.columns == probe_df.columns
    keys = [row.key for row in filtered_df.collect()]
    assert sorted(key for key in keys if key % 10 == 0) == list(range(0, 20_000, 10))
    assert len(keys) - 2000 <= most_others * 18_000


def test_bloom_filter_handles_nulls_duplicate_keys_and_empty_input(spark):
    keys = [("a", 1), ("a", 1), ("a", None), (None, 2), ("", 0)]
    df = create_local_table(spark, keys, "name string, number int")
    filtered_df = joins.bloom_prefilter(df, df, df.columns)
    assert Counter(map(tuple, filtered_df.collect())) == Counter(keys)
    assert joins.bloom_prefilter(df.limit(0), df, df.columns).isEmpty()


def test_localize_if_small_checks_byte_size_before_collecting(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    narrow_df, wide_df = (
        spark.range(3).select(lit(bytes(size)).alias("v")) for size in (300, 400)
    )
    assert runtime.localize_if_small(narrow_df).isLocal()
    monkeypatch.setattr(type(wide_df), "toArrow", None)
    assert not runtime.localize_if_small(wide_df).isLocal()


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_localize_if_small_evaluates_input_once(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    udf_calls = spark.sparkContext.accumulator(0)
    df = spark.range(10).select(udf(lambda _: udf_calls.add(1))("id").alias("v"))
    assert len(runtime.localize_if_small(df).collect()) == udf_calls.value == 10


def test_attach_images_broadcasts_small_input(spark, small_data):
    paths_df = read_table(spark, small_data, "card_manifest").selectExpr(
        "row_id", "filepaths AS path"
    )
    plan = get_executed_plan(
        attach_images(paths_df, read_table(spark, small_data, "card_images"))
    )
    assert "Sort" not in plan and "card_manifest" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_attach_images_partition_count_matches_input_splits_without_broadcast(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    files_df = read_table(session, small_data, "card_images")
    n_splits = files_df.rdd.getNumPartitions()
    assert (
        attach_images(files_df.select("path"), files_df).rdd.getNumPartitions()
        == n_splits
        > 64
    )


def test_positional_lookup_applies_only_to_file_backed_content(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    content_expr = "if(id % 7 = 0, NULL, binary(repeat(string(id), id % 5))) AS content"
    source_df = spark.range(0, 3000, 1, 2).selectExpr(
        "string(id) AS path", content_expr, "id % 2 AS odd"
    )
    table_dir = str(tmp_path / "pictures +%20 #1?")
    source_df.write.option("parquet.block.row.count.limit", 170).partitionBy(
        "odd"
    ).parquet(table_dir)
    files_df = spark.read.parquet(table_dir)
    paths_df = spark.range(2000).selectExpr(
        "id", "string(nullif(id * id % 3500, 0)) AS path"
    )
    for images_df, is_file_backed in [
        (files_df, True),
        (files_df.filter("odd = 1 AND path LIKE '2%'").select("content", "path"), True),
        (files_df.withColumn("content", concat("content", "content")), False),
        (files_df.union(files_df).distinct(), False),
    ]:
        assert picture_tables.is_addressable(images_df) == is_file_backed
        expected_df = paths_df.join(
            images_df.withColumn("has_file", lit(True)), "path", "left"
        ).fillna(False)
        assert_same_rows(attach_images(paths_df, images_df), expected_df, "id")


@pytest.mark.parametrize("way", ["broadcast", "shuffled", "looked up"])
@pytest.mark.parametrize("hot_path", ["'7'", "string(NULL)"])
def test_skewed_join_key_is_balanced_across_partitions(
    spark, out, monkeypatch, hot_path, way
):
    monkeypatch.setattr(
        runtime, "MAX_BROADCAST_ROWS", 100_000 if way == "broadcast" else 0
    )
    monkeypatch.setattr(picture_tables, "STRETCH_ROWS", 128)
    paths_df = spark.range(90_000).selectExpr(
        "id AS row_id", f"if(id % 2 = 0, {hot_path}, string(id)) AS path"
    )
    files_df = spark.range(80_000).selectExpr(
        "string(id) AS path", "binary(string(id)) AS content"
    )
    joined_df = attach_images(
        paths_df, write_table(files_df, out) if way == "looked up" else files_df
    )
    assert joined_df.count() == 90_000
    assert joined_df.filter(
        "has_file <> coalesce(path < 80000, false) OR string(content) <> path"
    ).isEmpty()
    assert get_max_partition_fraction(
        joined_df
    ) < 1.5 * get_balanced_partition_fraction(spark)


def test_small_uploads_table_uses_full_parallelism(spark, small_data):
    uploads_df = get_latest_uploads(read_table(spark, small_data, "photo_uploads"))
    assert uploads_df.rdd.getNumPartitions() == runtime.get_parallelism(spark)


@pytest.mark.parametrize("way", ["broadcast", "shuffled", "looked up"])
def test_partition_count_scales_with_image_count_for_small_tables(
    spark, out, monkeypatch, way
):
    monkeypatch.setattr(
        runtime, "MAX_BROADCAST_ROWS", 100_000 if way == "broadcast" else 0
    )
    monkeypatch.setattr(runtime, "PICTURES_PER_TASK", 200)
    n_rows = 800 * runtime.get_parallelism(spark)
    paths_df = spark.range(n_rows).selectExpr("id AS row_id", "string(id) AS path")
    files_df = paths_df.selectExpr("path", "binary(path) AS content")
    joined_df = attach_images(
        paths_df, write_table(files_df, out) if way == "looked up" else files_df
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == n_rows and max(partition_sizes.values()) < 300


def test_contiguous_image_rows_are_balanced_across_partitions(spark, out, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    paths_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id AS row_id", "string(id) AS path"
    )
    files_df = write_table(paths_df.selectExpr("path", "binary(path) AS content"), out)
    joined_df = attach_images(paths_df.filter("row_id < 4000"), files_df)
    assert joined_df.filter("string(content) = path").count() == 4000
    assert get_max_partition_fraction(
        joined_df
    ) < 1.5 * get_balanced_partition_fraction(spark)


def test_partition_count_scales_with_upload_count(spark, monkeypatch):
    monkeypatch.setattr(runtime, "PICTURES_PER_TASK", 100)
    columns = (
        "id AS upload_id",
        "string(id) AS path",
        "id AS uploaded_at",
        "binary('') AS content",
    )
    uploads_df = get_latest_uploads(
        spark.range(300 * runtime.get_parallelism(spark)).selectExpr(*columns)
    )
    assert uploads_df.rdd.getNumPartitions() == 3 * runtime.get_parallelism(spark)
    assert uploads_df.count() == 300 * runtime.get_parallelism(spark)
