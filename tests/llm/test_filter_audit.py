"""Test the filter audit against Python sets and SQL, using synthetic verdicts and documents."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from deckvision.llm import filter_audit, postings, queries
from deckvision.llm.filter_audit import (
    audit_filters,
    evaluate_filters,
    build_posting_lists,
)
from deckvision.llm.queries_sql import FILTER_INTERACTIONS
from deckvision.runtime import create_local_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    saved,
    query_duckdb,
    count_row_occurrences,
)

ID_SETS = st.sets(st.integers(0, 400)) | st.builds(
    range, *[st.integers(1, 900)] * 2
).map(set)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@settings(database=None, deadline=None, max_examples=300)
@given(ID_SETS, st.lists(ID_SETS, max_size=4))
def test_galloping_merges_match_set_operations(id_set, other_sets):
    ids, *posting_lists = (np.array(sorted(s), np.int64) for s in (id_set, *other_sets))
    merged = postings.union(posting_lists)
    expected = set().union(*other_sets)
    assert merged.tolist() == sorted(expected)
    assert np.array_equal(
        postings.galloping_search(merged, ids), np.searchsorted(merged, ids)
    )
    assert postings.difference(ids, merged).tolist() == sorted(id_set - expected)
    assert postings.intersection(ids, merged).tolist() == sorted(id_set & expected)


def apply_filter_permutations(rows: list[dict], filters: list[str]) -> list[tuple]:
    """Apply the filters to one partition in every order and return the counts for each step."""
    steps, total_removed = [], Counter()
    for order in permutations(filters):
        remaining = rows
        for step, name in enumerate(order, 1):
            failing, removed = (
                [row for row in candidates if row[name]]
                for candidates in (rows, remaining)
            )
            remaining = [row for row in remaining if not row[name]]
            n_exclusive = sum(
                sum(bool(row[other]) for other in filters) == 1 for row in failing
            )
            n_good_removed = sum(bool(row["good"]) for row in removed)
            counts = (
                len(remaining),
                len(removed),
                len(failing) - len(removed),
                n_exclusive,
                n_good_removed,
            )
            steps.append((name, (" > ".join(order), step, *counts)))
            total_removed[name] += len(removed)
    return [(*row, total_removed[name], name) for name, row in steps]


@pytest.mark.parametrize(
    ("filters", "range_ids"), [(["id", "a.b", "never", "removed"], 37), (["id"], 2**16)]
)
def test_all_filter_permutations_match_reference(
    spark, monkeypatch, filters, range_ids
):
    monkeypatch.setattr(filter_audit, "RANGE_IDS", range_ids)
    monkeypatch.setattr(filter_audit, "LOT_ROWS", 200)
    rng = random.Random(0)
    flag_rates = {"id": 0.6, "a.b": 0.3, "never": 0, "removed": 0.02, "good": 0.5}
    rows = [
        {"part": rng.choice(["en"] * 9 + ["de", "", None])}
        | {
            name: rng.random() < flag_rates[name] or rng.choice([False, None])
            for name in flag_rates
        }
        for _ in range(1500)
    ]
    rows.append({"part": "clean"} | dict.fromkeys(flag_rates, False))
    schema = ", ".join(["part string", *(f"`{name}` boolean" for name in flag_rates)])
    actual = audit_filters(
        create_local_table(spark, map(dict.values, rows), schema), filters, ["good"]
    )
    expected = [
        (part, *step)
        for part in ("en", "de", "", "clean")
        for step in apply_filter_permutations(
            [row for row in rows if (row["part"] or "") == part], filters
        )
    ]
    assert count_row_occurrences(actual) == count_row_occurrences(expected)


def test_skewed_partition_is_split_into_bounded_posting_lists(spark):
    verdicts = spark.range(0, 200_000, 1, 1).selectExpr(
        "'en' AS part", "7 AS doc_id", "true AS a"
    )
    posting_lists = (
        build_posting_lists(verdicts, ["a"]).select(col("lists")[0]).collect()
    )
    assert sorted(ids for (ids,) in posting_lists) == [
        list(range(n)) for n in [3392] + [2**16] * 3
    ]


def numbered_words(n_words: int, n_distinct: int) -> str:
    return "\x0b".join(f"w\xa0{i % n_distinct}" for i in range(n_words))


EDGE_CASE_TEXTS = {
    numbered_words(99, 99): "A",
    numbered_words(100, 100): "",
    numbered_words(100, 80): "",
    numbered_words(100, 79): "B",
    "X" + "\U0001f0cf" * 9: "A",
    "X" + "É" * 8: "AC",
    "a | b": "AD",
    "a <b>": "A",
}


def test_filter_boundaries_and_cross_partition_duplicates(spark):
    rows = [(i, text, "en") for i, text in enumerate(EDGE_CASE_TEXTS)]
    expected = list(enumerate(EDGE_CASE_TEXTS.values()))
    rows += [
        (50, "a | b", "de"),
        (None, "a | b", "de"),
        (61, "", "de"),
        *[(60, None, None)] * 2,
    ]
    expected += [(50, "ADE"), (None, "AD"), (61, "AE"), (60, "A"), (60, "A")]
    docs = documents(spark, rows, "lang string")
    actual = evaluate_filters(docs, col("lang"), queries.text_filters(), "E").collect()
    assert count_row_occurrences(
        (r.doc_id, "".join(f for f in "ABCDE" if r[f])) for r in actual
    ) == count_row_occurrences(expected)


def test_filter_interactions_match_sql(spark, small_data, tmp_path):
    texts = edge_case_rows() + list(enumerate([*EDGE_CASE_TEXTS] * 3))
    rows = [(*row, [None, "", "en", "EN", "en"][i % 5]) for i, row in enumerate(texts)]
    labels = [(i, i % 2, [None, 0, 1][i % 3]) for i in (*range(20), 5, 1005, 9999)] + [
        (None, 1, 1)
    ]
    edge_case_dir = saved(
        tmp_path,
        documents=documents(spark, rows, "lang string"),
        labels=create_local_table(spark, labels, LABELS_SCHEMA),
    )
    for data_dir, n_parts in ((small_data, 4), (edge_case_dir, 3)):
        expected = query_duckdb(data_dir, FILTER_INTERACTIONS, "documents", "labels")
        assert len(expected) == n_parts * 600
        assert count_row_occurrences(
            queries.filter_interactions(spark, data_dir)
        ) == count_row_occurrences(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs = documents(spark, [], "lang string")
    labels = create_local_table(spark, [], LABELS_SCHEMA)
    data_dir = saved(tmp_path, documents=docs, labels=labels)
    assert queries.filter_interactions(spark, data_dir).collect() == []


@pytest.mark.parametrize("filters", ["", "aa", "abcdefgh"])
def test_rejects_empty_duplicate_or_too_many_filters(spark, filters):
    with pytest.raises(ValueError, match="from 1 to 7 different filters"):
        audit_filters(spark.range(1), filters)
