"""Test word-level and byte-level substring deduplication against brute-force references."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deckvision.llm import queries, suffix_arrays, suffix_trees
from deckvision.llm.queries_sql import REPEATED_PASSAGES
from deckvision.llm.suffix_arrays import remove_repeated_bytes
from deckvision.llm.suffix_trees import remove_repeated_passages
from deckvision.runtime import create_local_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    saved,
    query_duckdb,
    count_row_occurrences,
)


def repetitive_rows() -> list[tuple]:
    """Return rows built from a few shared passages, one of which starts a third of the texts."""
    rng = random.Random(0)
    passages = [prose(50, seed).split() for seed in range(10, 16)]
    rows = []
    for doc_id in rng.sample(range(900), 90):
        words = passages[0][:25] if len(rows) % 3 == 0 else []
        for passage in rng.choices(passages, k=3):
            start = rng.randrange(40)
            words = (
                words
                + passage[start : start + rng.randint(10, 20)]
                + [prose(2, doc_id)]
            )
        rows.append((doc_id, rng.choice([" ", " ", "\n "]).join(words)))
    periodic_rows = list(
        enumerate(["ha " * 900, "ha " * 13, "x" * 3000, f"{prose(15, 7)} " * 2], 901)
    )
    overlapping_rows = [
        (905, prose(60, 1)),
        (2000, prose(70, 4)),
        (2001, prose(40_000, 2)[-600:]),
    ]
    return rows + periodic_rows + overlapping_rows + edge_case_rows()


def positions_to_spans(covered: list[bool]) -> tuple:
    runs = [
        list(run)
        for is_covered, run in groupby(range(len(covered)), covered.__getitem__)
        if is_covered
    ]
    return tuple((run[0], run[-1] + 1) for run in runs)


def windows(symbols, width: int) -> list:
    return [symbols[start : start + width] for start in range(len(symbols) - width + 1)]


def coverage(symbols, width: int, is_repeated) -> list[bool]:
    covered = [False] * len(symbols)
    for start, window in enumerate(windows(symbols, width)):
        if is_repeated(window):
            covered[start : start + width] = [True] * width
    return covered


def results(df) -> Counter:
    return count_row_occurrences(
        (*row[:3], tuple(map(tuple, row[3])), row[4]) for row in df.collect()
    )


@pytest.mark.parametrize(
    ("min_words", "group_suffixes", "max_prefixes"),
    [(13, 100_000, 2**21), (13, 60, 2**21), (3, 40, 50)],
)
def test_removes_passages_seen_in_earlier_documents(
    spark, monkeypatch, min_words, group_suffixes, max_prefixes
):
    monkeypatch.setattr(suffix_trees, "MAX_CROWDED_PREFIXES", max_prefixes)
    rows = repetitive_rows()
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(pair for pair in tokenized if pair[0] is not None):
        for window in windows(words, min_words):
            first_doc_ids.setdefault(window, doc_id)
    expected = []
    for doc_id, words in tokenized:
        covered = coverage(
            words, min_words, lambda w: doc_id is not None and first_doc_ids[w] < doc_id
        )
        remaining_text = b" ".join(
            word for word, is_removed in zip(words, covered) if not is_removed
        ).decode()
        expected.append(
            (
                doc_id,
                len(words),
                sum(covered),
                positions_to_spans(covered),
                remaining_text,
            )
        )
    actual = remove_repeated_passages(documents(spark, rows), min_words, group_suffixes)
    assert results(actual) == count_row_occurrences(expected)


@pytest.fixture
def plans(monkeypatch) -> list[tuple]:
    """Record the suffix count of each passage removal, and whether any tree node was oversized."""
    recorded = []
    plan_prefixes = suffix_trees._plan_prefixes

    def spy_plan_prefixes(segments, min_words, n_suffixes, group_suffixes):
        plan = plan_prefixes(segments, min_words, n_suffixes, group_suffixes)
        recorded.append((n_suffixes, plan.has_crowded_nodes))
        return plan

    monkeypatch.setattr(suffix_trees, "_plan_prefixes", spy_plan_prefixes)
    return recorded


def test_later_duplicates_are_fully_removed_without_adding_suffixes(spark, plans):
    words = [f"w{i}" for i in range(212)]
    rows = [(doc_id, " \n"[doc_id % 2].join(words)) for doc_id in range(300)]
    actual = remove_repeated_passages(documents(spark, [*rows, (0, "\t".join(words))]))
    assert [row.n_removed for row in sorted(actual.collect())] == [0, 0] + [212] * 299
    assert plans == [(2 * 200, False)]


def test_hash_collision_with_frequent_passage_causes_no_false_removal(spark, plans):
    # These two words are crafted so that their hashes collide.
    colliding_words = ['R}"\x7f[\x7f_', "b\x1b\x03i\x00\x11\x03J"]
    assert len(set(suffix_trees._WordBatch(pa.array(colliding_words)).hashes)) == 1
    frequent_text, colliding_text = (
        f"{prose(12, 0)} {word}" for word in colliding_words
    )
    extended_texts = [f"{frequent_text} w{i}" for i in range(50)]
    docs = documents(
        spark,
        list(
            enumerate([frequent_text] * 50 + extended_texts * 2 + [colliding_text] * 2)
        ),
    )
    actual = (
        remove_repeated_passages(docs, 13, group_suffixes=40)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in actual] == [0] + [13] * 99 + [14] * 50 + [0, 13]
    assert plans == [(102, True)]


def test_prefixes_are_extended_until_group_sizes_are_bounded(spark):
    texts = [
        f"the the {prose(12, seed)}" if seed % 3 else prose(14, -1)
        for seed in range(3000)
    ]
    schema = "doc_id long, variant int, start int, n_windows int, text string"
    segments = create_local_table(
        spark, [(i, 0, 0, 2, text) for i, text in enumerate(texts)], schema
    )
    plan = suffix_trees._plan_prefixes(segments, 13, 6000, 400)
    (batch,) = segments.toArrow().combine_chunks().to_batches()
    group_sizes = Counter(plan.groups(suffix_trees._SuffixBatch(batch)).tolist())
    assert group_sizes.pop(-1) == 2000 and max(group_sizes.values()) < 800


def reference_byte_removal(rows: list[tuple], min_bytes: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        w for i, data in encoded if i is not None for w in windows(data, min_bytes)
    )
    expected = []
    for doc_id, data in encoded:
        covered = coverage(
            data, min_bytes, lambda w: doc_id is not None and counts[w] > 1
        )
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, covered) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(data),
                sum(covered),
                positions_to_spans(covered),
                remaining_bytes,
            )
        )
    return expected


@pytest.mark.parametrize("group_bytes", [2**21, 600])
def test_removes_all_occurrences_of_long_repeated_substrings(spark, group_bytes):
    actual = remove_repeated_bytes(documents(spark, repetitive_rows()), 48, group_bytes)
    assert results(actual) == count_row_occurrences(
        reference_byte_removal(repetitive_rows(), 48)
    )


def test_repeated_bytes_match_brute_force(spark, tmp_path):
    shared_text = sha256().hexdigest().join(map(str, range(9)))
    boundary_texts = [
        f"({shared_text[:400]})",
        f"[{shared_text[:400]}]",
        f"<{shared_text[:399]}>",
    ]
    rows = repetitive_rows() + list(enumerate(boundary_texts, 3000))
    expected = [
        (*counts, len(spans), sha256(remaining_bytes).hexdigest())
        for *counts, spans, remaining_bytes in reference_byte_removal(rows, 400)
    ]
    assert [row[2] for row in expected[-3:]] == [400, 400, 0]
    actual = queries.repeated_bytes(
        spark, saved(tmp_path, documents=documents(spark, rows))
    )
    assert count_row_occurrences(actual) == count_row_occurrences(expected)


def test_duplicate_texts_are_not_sorted_in_single_task(spark, monkeypatch):
    sort_and_compare = suffix_arrays._sort_and_compare
    max_group_sizes = []

    def spy_sort_and_compare(fragments, min_bytes):
        max_group_sizes.append(
            fragments.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0
        )
        return sort_and_compare(fragments, min_bytes)

    monkeypatch.setattr(suffix_arrays, "_sort_and_compare", spy_sort_and_compare)
    rows = [(i, prose(30, i if i % 3 else 0)) for i in range(900)]
    actual = remove_repeated_bytes(documents(spark, rows), 96)
    assert (
        results(actual) == count_row_occurrences(reference_byte_removal(rows, 96))
        and max_group_sizes[0] < 300
    )


def test_near_duplicates_are_not_split_into_one_fragment_per_substring(
    spark, monkeypatch
):
    build_fragments = suffix_arrays._fragments
    fragment_counts = []

    def spy_fragments(*args):
        fragments = build_fragments(*args)
        fragment_counts.append(fragments.count())
        return fragments

    monkeypatch.setattr(suffix_arrays, "_fragments", spy_fragments)
    rng = random.Random(0)
    shared_text = prose(120, 0)[:520]
    rows = [
        (i, f"{rng.getrandbits(32):x} {shared_text} {rng.getrandbits(32):x}")
        for i in range(900)
    ]
    rows += rows[:3]
    actual = remove_repeated_bytes(documents(spark, rows), 400, group_bytes=20_000)
    assert results(actual) == count_row_occurrences(reference_byte_removal(rows, 400))
    assert (
        len(fragment_counts) > 1 and max(fragment_counts) < 3 * fragment_counts[0]
    ), fragment_counts


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_repeated_passages_match_sql(spark, small_data):
    expected = query_duckdb(small_data, REPEATED_PASSAGES, "documents")
    assert count_row_occurrences(
        queries.repeated_passages(spark, small_data)
    ) == count_row_occurrences(expected)
