"""Test the pipeline end to end. The toxic words come from the test tables; the token is fake."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from deckvision import runtime
from deckvision.llm import queries, staging
from deckvision.llm.pieces import decode_pieces
from deckvision.llm.vocabularies import Vocabulary
from tests.llm.corpus import documents, edge_case_rows, prose, count_row_occurrences
from tests.support.tables import copy_tables, read_rows

EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark, small_data):
    benchmark_text = read_rows(small_data, "benchmark")[0]["text"]
    token = "0a1b9c7d3e" * 4
    test_texts = {
        1: f"{prose(20, 21)} stupid idiot, pathetic worthless clown",
        2: prose(200, 22),
        3: prose(200, 22).replace(" ", "\n"),
        4: f"{prose(99, 24)} {benchmark_text}",
        5: f'{prose(30, 25)} token = "{token}"',
    }
    rows = [
        (i, text, None, None, len(text or ""))
        for i, text in [*test_texts.items(), *edge_case_rows()]
    ]
    docs = documents(spark, rows, EXTRA_COLUMNS_SCHEMA)
    columns, remaining_ids = docs.columns, []
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, apply_stage in filters:
        docs = staging.store(apply_stage(spark, docs, small_data))
        assert docs.columns == columns
        remaining_ids.append(
            sorted(row.doc_id for row in docs.collect() if row.doc_id in test_texts)
        )
    assert remaining_ids == [[2, 3, 4, 5], [2, 4, 5], [2, 5], [2, 5]]

    output_rows = docs.collect()
    assert len(output_rows) == 9 and all(
        row.n_chars == len(row.text or "") for row in output_rows
    )
    assert test_texts[5].replace(token, "[REDACTED]") in [
        row.text for row in output_rows
    ]
    text = decode_pieces(col("ids"), Vocabulary.read(queries.PIECE_VOCABULARY))
    decoded = encode(spark, docs, small_data).select("doc_id", text)
    assert count_row_occurrences(decoded) == count_row_occurrences(
        (row.doc_id, row.text or "") for row in output_rows
    )


def test_empty_corpus_writes_single_empty_table(
    spark, tiny_data, tmp_path, monkeypatch
):
    data_dir = copy_tables(tiny_data, tmp_path, "labels", "benchmark")
    documents(spark, [], EXTRA_COLUMNS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    for module in (runtime, staging):
        monkeypatch.setattr(module, "shared_folder", lambda _: str(tmp_path / "shared"))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
    assert len(list((tmp_path / "shared").iterdir())) == 1


def test_workspace_deletes_tables_and_restores_config_on_error(spark):
    original_value = spark.conf.get(staging._SHUFFLE_CLEANUP_CONF)
    with pytest.raises(InterruptedError), staging.workspace(
        spark.range(1), "test"
    ) as stage:
        staged_path = Path(
            stage(spark.range(9).distinct()).inputFiles()[0].removeprefix("file:")
        )
        assert staged_path.exists()
        raise InterruptedError
    assert (
        not staged_path.exists()
        and spark.conf.get(staging._SHUFFLE_CLEANUP_CONF) == original_value
    )
