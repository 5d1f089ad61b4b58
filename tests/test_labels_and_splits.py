from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from deckvision import runtime
from deckvision.operators import vocabulary
from deckvision.operators.splits import exclude_paths, prepare_splits
from deckvision.plans import (
    manifests,
    manifests_sql,
    run_reports,
    run_reports_sql,
    score_reports,
    score_reports_sql,
)
from deckvision.presets import CARD_TARGET, RANK_TARGET
from deckvision.runtime import create_local_table
from deckvision.sources import folders
from deckvision.sources.manifests import read_manifest, read_manifest_lines
from deckvision.sources.tables import SCHEMAS, read_table
from tests.support import odd_tables
from tests.support.pictures import write_files
from tests.support.tables import assert_same_rows, to_records, run_sql


@pytest.fixture
def names(spark):
    values = ["two", "two", "ace", "xxx", "King", None, "", "🃏", "ｔｅｎ"]
    return create_local_table(spark, enumerate(values), "row_id bigint, name string")


def get_class_names_by_code(vocab_df) -> list[str]:
    rows = vocab_df.orderBy("class_id").collect()
    assert [row.class_id for row in rows] == list(range(len(rows)))
    return [row.class_name for row in rows]


def test_sorted_and_first_seen_vocabulary_order(names):
    assert get_class_names_by_code(vocabulary.build_sorted_vocab(names, "name")) == [
        "",
        "King",
        "ace",
        "two",
        "xxx",
        "ｔｅｎ",
        "🃏",
    ]
    first_seen = get_class_names_by_code(
        vocabulary.build_first_seen_vocab(names, "name")
    )[:4]
    assert first_seen == ["two", "ace", "xxx", "King"]


def test_decoding_inverts_encoding(names):
    vocab_df = vocabulary.build_sorted_vocab(names, "name")
    decoded_df = vocabulary.decode_labels(
        vocabulary.encode_labels(names, "name", vocab_df), "label", vocab_df
    )
    assert [row.name == row.class_name for row in decoded_df.collect()] == [True] * 9


def test_strict_encoding_raises_on_unseen_label(spark, odd_data):
    with pytest.raises(
        SparkRuntimeException, match="card_type '(Ace| )' is not in the vocabulary"
    ):
        manifests.encode_delivered_labels(spark, odd_data, strict=True).collect()


def test_exclude_paths_uses_case_sensitive_regex(spark):
    paths_df = create_local_table(
        spark, zip(["a.lnk", "a_xlnk.jpg", "lnk.jpg", "a.LNK"]), "path string"
    )
    assert {row.path for row in exclude_paths(paths_df, [".lnk"]).collect()} == {
        "lnk.jpg",
        "a.LNK",
    }


def test_vocabulary_is_fitted_before_filtering(spark):
    rows = [
        (1, 0, "output/a", "x", "King", "nowhere"),
        (2, 0, "b", "x", "ace", "train"),
    ]
    schema = SCHEMAS["card_manifest"]
    (valid_row,) = (
        prepare_splits(create_local_table(spark, rows, schema), RANK_TARGET)
        .numbered()
        .collect()
    )
    assert (valid_row.label, valid_row.class_name) == (1, "ace")


def test_split_and_label_filters_are_pushed_down(spark, small_data, capsys):
    splits = prepare_splits(read_table(spark, small_data, "card_manifest"), CARD_TARGET)
    splits.rows("valid").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(data_set,valid)" in plan and "LessThanOrEqual(class_index,52)" in plan
    )
    assert "card_type" not in plan


def test_split_preparation_accounts_for_every_row(spark, odd_data, out):
    valid_rows = manifests.prepare_rank_splits(spark, odd_data, out).collect()
    rejected_rows = spark.read.parquet(f"{out}/set_aside").collect()
    row_ids = sorted(row.row_id for row in valid_rows + rejected_rows)
    assert row_ids == sorted(row[0] for row in odd_tables.manifest())
    assert all(
        row.card_type is None for row in rejected_rows if row.reason == "no_label"
    )
    assert all(
        row.card_type > "xxx"
        for row in rejected_rows
        if row.reason == "label_out_of_range"
    )
    assert {"no_path", "no_label", "label_out_of_range"} <= {
        row.reason for row in rejected_rows
    }
    assert spark.read.parquet(f"{out}/splits/split=test").count() == sum(
        r.split == "test" for r in valid_rows
    )
    vocab_df = spark.read.parquet(f"{out}/vocabulary")
    assert get_class_names_by_code(vocab_df)[:15] == [
        *sorted(odd_tables.RANK_NAMES),
        "xxx",
        "xxx ",
    ]
    assert_same_rows(vocab_df, manifests.rank_vocabulary(spark, odd_data), "class_id")


@pytest.mark.parametrize(
    ("job", "sql", "key"),
    [
        (
            manifests.encode_delivered_labels,
            manifests_sql.DELIVERED_RANK_CODES_SQL,
            "file_name line_no",
        ),
        (
            score_reports.top_class,
            score_reports_sql.TOP_CLASSES_SQL,
            "run_id epoch row_id",
        ),
        (
            score_reports.rank_suit_breakdown,
            score_reports_sql.RANK_SUIT_BREAKDOWN_SQL,
            "run_id epoch",
        ),
        (
            run_reports.learning_curves,
            run_reports_sql.LEARNING_CURVES_SQL,
            "preset epoch",
        ),
    ],
    ids=["encode", "top_class", "breakdown", "curves"],
)
def test_results_match_sql_without_broadcast_joins(
    spark, odd_data, monkeypatch, job, sql, key
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(vocabulary, "SHORT_VOCABULARY", 2)
    assert_same_rows(job(spark, odd_data), run_sql(odd_data, sql), key)


def test_invalid_lines_are_quarantined_with_raw_text(spark, odd_data, out):
    lines = to_records(manifests.read_manifest_files(spark, odd_data, out))
    status_counts = Counter((line["file_name"], line["status"]) for line in lines)
    assert (
        status_counts["quotes.csv", "ok"],
        status_counts["quotes.csv", "malformed"],
    ) == (2, 4)
    assert (
        status_counts["indexes.csv", "ok"],
        status_counts["indexes.csv", "bad_index"],
    ) == (1, 6)
    assert (
        status_counts["twice.csv", "bad_header"]
        == status_counts["cased.csv", "bad_header"]
        == 1
    )
    assert 'c, "d".png' in {line["filepaths"] for line in lines}
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert ("lengths.csv", 2, "1,a,b,c", "malformed") in quarantine
    assert len(quarantine) + spark.read.parquet(f"{out}/manifest").count() == len(lines)


def test_csv_directory_input_matches_table_input(spark, odd_data, tmp_path):
    csv_dir = write_files(
        tmp_path, {name: text.encode() for name, _, text in odd_tables.manifest_files()}
    )
    actual_df = manifests.read_manifest_files(spark, odd_data, csv_dir=csv_dir)
    assert_same_rows(
        actual_df,
        run_sql(odd_data, manifests_sql.MANIFEST_LINES_SQL),
        "file_name line_no",
    )


def test_reads_every_file_in_directory_with_its_relative_path(spark, tmp_path):
    file_names = [
        "day=1/cards.csv",
        "_b.csv",
        "sub/.c.csv",
        "_sub/d é+%20.csv",
        "cards[1].csv",
        "{e}*",
    ]
    contents = {
        name: f"{odd_tables.MANIFEST_HEADER}\n1,{name},x,ace,train".encode()
        for name in file_names
    }
    reordered = b"labels,filepaths,class index,data set,card type\nx,two,1,test,ace"
    contents["day=2/cards.csv"] = reordered
    root = write_files(tmp_path / "in [box] +%", contents | {"empty.csv": b""})
    columns = "file_name", "line_no", "status", "filepaths"
    expected = [(name, 2, "ok", name) for name in file_names] + [
        ("day=2/cards.csv", 2, "ok", "two")
    ]
    assert sorted(
        read_manifest_lines(spark, root).select(*columns).collect()
    ) == sorted(expected)
    for name in ("cards[1].csv", "_b.csv"):
        single_file_df = read_manifest_lines(spark, f"{root}/{name}").select(*columns)
        assert single_file_df.collect() == [(name, 2, "ok", name)]


def test_large_csv_preserves_row_order_across_input_splits(spark, tmp_path: Path):
    lines = [odd_tables.MANIFEST_HEADER] + [
        f"1,{i}.png,ace of clubs,ace,train" for i in range(5000)
    ]
    (tmp_path / "a+b%20.csv").write_text("\r\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    manifest = read_manifest(session, str(tmp_path / "a+b%20.csv")).collect()
    paths = sorted((row.row_id, row.filepaths) for row in manifest)
    assert paths == [(i, f"{i}.png") for i in range(5000)]


@pytest.mark.parametrize("ending", [b"", b"\n"])
def test_byte_ranges_of_any_size_yield_each_line_once(tmp_path, ending):
    content = "\nab\r\n\n\ntrèfle and a long line\nx".encode() + ending
    (tmp_path / "_lines").write_bytes(content)
    for size in range(1, len(content) + 1):
        actual = [
            pair
            for start in range(0, len(content), size)
            for pair in folders.iter_lines_in_range(
                f"file://{tmp_path}/_lines", start, start + size
            )
        ]
        assert [line for _, line in actual] == content.removesuffix(b"\n").split(b"\n")
        assert all(content.startswith(line, offset) for offset, line in actual)


def test_large_hidden_file_is_read_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "RANGE_BYTES", 9000)
    records = [
        "" if i % 9 == 0 else f"1,{i} é.png,ace of clubs,ace,train"
        for i in range(2, 5000)
    ]
    content = "\r\n".join(["\ufeff" + odd_tables.MANIFEST_HEADER, *records]).encode()
    root = write_files(tmp_path, {"_cards.csv": content, "cards.csv": content})
    lines_df = folders.read_file_lines(
        folders.list_files(spark, root).filter("path = '_cards.csv'")
    )
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() == -(
        -len(content) // 9000
    )
    actual = (
        read_manifest_lines(spark, root)
        .select("file_name", "line_no", "filepaths")
        .collect()
    )
    line_numbers = [i for i in range(2, 5000) if i % 9]
    file_names = "_cards.csv", "cards.csv"
    assert sorted(actual) == [
        (name, i, f"{i} é.png") for name in file_names for i in line_numbers
    ]
