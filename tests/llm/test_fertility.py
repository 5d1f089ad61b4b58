"""Test quality rules against reference counts, and outlier bands on synthetic prose and junk."""

import random
import re
from collections import Counter
from itertools import batched
from math import log2

import numpy as np
import pytest
from pyspark.sql.functions import concat_ws, lit

from deckvision.llm.fertility import (
    ENTROPY_WINDOW_TOKENS,
    MIN_BAND_MARGINS,
    apply_quality_rules,
    compute_text_metrics,
)
from deckvision.llm.queries import FERTILITY_VOCABULARIES, quality_verdicts, read_table
from deckvision.llm.vocabularies import Vocabulary
from tests.llm.corpus import documents, edge_case_rows, prose, count_row_occurrences


@pytest.fixture(scope="module")
def vocabularies():
    return [Vocabulary.read(name) for name in FERTILITY_VOCABULARIES]


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, t in enumerate(trigrams)
            if trigram_counts[t] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_counts_match_reference(spark, vocabularies):
    half_repeated = " ".join(map(str, range(26))) + " x" * 26
    texts = [
        "a\n \na\n \na \n<#>",
        "a b c",
        "a b c",
        half_repeated,
        half_repeated + " x",
    ]
    rows = edge_case_rows() + list(enumerate(texts))
    actual = apply_quality_rules(documents(spark, rows), vocabularies)
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    expected = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert count_row_occurrences(actual, "doc_id", *columns) == count_row_occurrences(
        expected
    )
    assert actual.filter(
        "kept <> (NOT base_failed AND size(outside_bands) = 0)"
    ).isEmpty()


def test_fertility_matches_full_text_tokenization(spark, vocabularies):
    text = f"{prose(200, 0)} \U0001d11e\U0001d11e {prose(5, 1)}"
    (row,) = compute_text_metrics(documents(spark, [(1, text)]), vocabularies).collect()
    assert row.script == "Latin"
    for vocabulary, actual in zip(vocabularies, row.fertility, strict=True):
        tokenizer = vocabulary.load()
        (ids,) = tokenizer.encode(
            [text if tokenizer.adds_leading_space else f" {text}"]
        )
        windows = list(batched(ids, ENTROPY_WINDOW_TOKENS))
        entropy_bits = sum(
            n * log2(len(w) / n) for w in windows for n in Counter(w).values()
        )
        max_entropy_bits = sum(len(w) * log2(len(w)) for w in windows)
        expected = (
            row.word_chars / len(ids),
            tokenizer.byte_tokens()[ids].mean(),
            entropy_bits / max_entropy_bits,
        )
        assert (
            tuple(actual) == pytest.approx(expected) and actual.byte_fallback_share > 0
        )


def test_bands_reject_junk_and_differ_by_language(spark, vocabularies):
    rng = random.Random(0)

    def random_text(first_code_point: int, alphabet_size: int) -> str:
        alphabet = list(
            map(chr, range(first_code_point, first_code_point + alphabet_size))
        )
        return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(100))

    runic_rows = [(100 + i, random_text(0x16A0, 70), "runic") for i in range(25)]
    case_rows = [
        (200, random_text(0x16A0, 70), "xx"),
        (201, prose(100, 1).replace(" ", " | | | "), "xx"),
        (202, prose(100, 2).replace(" ", " | "), None),
        (203, prose(100, 3).replace(" ", " | "), "rare"),
        (204, prose(5000, 4), "xx"),
        (205, prose(50, 5), None),
        (206, random_text(0x430, 30), None),
    ]
    rows = [(i, prose(60 + 5 * i, i), "xx") for i in range(40)] + runic_rows + case_rows
    verdicts = apply_quality_rules(documents(spark, rows, "lang string"), vocabularies)
    rejected = {
        row.doc_id: row.outside_bands for row in verdicts.filter("NOT kept").collect()
    }
    assert rejected.keys() == {200, 201, 202, 203}
    scopes = [
        row.judged_by
        for row in verdicts.filter("doc_id >= 201").orderBy("doc_id").collect()
    ]
    assert scopes == ["lang", "script", "script", "lang", "script", "corpus"]
    assert f"{vocabularies[0].name}:byte_fallback_share" in rejected[200]
    assert f"{vocabularies[0].name}:token_entropy" in rejected[202]


def test_rare_script_falls_back_to_corpus_bands(spark, vocabularies):
    rng = random.Random(0)
    junk = " ".join("".join(rng.choices("жщыьэюяф", k=4)) for _ in range(100))
    rows = [(i, prose(80, i)) for i in range(9)] + [(9, junk)]
    verdicts = apply_quality_rules(documents(spark, rows), vocabularies)
    expected = [(i, "corpus", i < 9) for i in range(10)]
    assert count_row_occurrences(
        verdicts, "doc_id", "judged_by", "kept"
    ) == count_row_occurrences(expected)


@pytest.mark.parametrize("n_copies", [20, 60])
def test_duplicate_junk_does_not_shift_bands(spark, vocabularies, n_copies):
    # The junk is synthetic. Duplicates of one text make up a third, or most, of the table.
    duplicated_text, other_text = (
        prose(100, seed).replace(" ", " | ") for seed in (1, 3)
    )
    junk_rows = [(100 + i, duplicated_text, "xx") for i in range(n_copies)]
    junk_rows += [(98, other_text, "xx"), (99, other_text, None)]
    clean_rows = [(i, prose(60 + 5 * i, i), "xx") for i in range(38)]
    verdicts = apply_quality_rules(
        documents(spark, clean_rows + junk_rows, "lang string"), vocabularies
    )
    expected = [(row[0], False, row in clean_rows) for row in clean_rows + junk_rows]
    assert count_row_occurrences(
        verdicts, "doc_id", "base_failed", "kept"
    ) == count_row_occurrences(expected)


def test_bands_match_numpy_quartiles(spark, vocabularies, monkeypatch):
    # With no minimum margin, the byte fallback band is [0, 0], so every value is on its boundary.
    monkeypatch.setitem(MIN_BAND_MARGINS, "byte_fallback_share", 0.0)
    texts = [
        prose(90, i).replace(" ", " | | | | ", 9 * max(i - 70, 0)) for i in range(80)
    ]
    rows = [(i, text, ["xx", "yy"][i % 2]) for i, text in enumerate(texts)]
    actual = apply_quality_rules(
        documents(spark, rows, "lang string"), vocabularies[:1]
    ).collect()
    for lang in ("xx", "yy"):
        lang_rows = [row for row in actual if row.lang == lang]
        values = np.array([row.fertility[0] for row in lang_rows])
        lower, median, upper = np.percentile(values.round(3), [25, 50, 75], axis=0)
        is_outlier = abs(values - median) > np.maximum(
            5 * (upper - lower), [*MIN_BAND_MARGINS.values()]
        )
        assert [len(row.outside_bands) for row in lang_rows] == is_outlier.sum(
            axis=1
        ).tolist()
        assert is_outlier.any() and not is_outlier[:, 1].any()


def assert_verdicts_match_labels(spark, data_dir: str, verdicts) -> None:
    labels = read_table(spark, data_dir, "labels")
    counts = count_row_occurrences(
        verdicts.filter("NOT base_failed").join(labels, "doc_id"), "quality", "kept"
    )
    bad_reject_rate, good_reject_rate = (
        counts[q, False] / (counts[q, False] + counts[q, True]) for q in (0, 1)
    )
    assert bad_reject_rate > 0.95 and good_reject_rate < 0.01


def test_rejects_labelled_junk_despite_many_near_duplicates(
    spark, small_data, vocabularies
):
    verdicts = quality_verdicts(spark, small_data)
    docs = read_table(spark, small_data, "documents")
    assert_verdicts_match_labels(spark, small_data, verdicts)
    rejected = docs.join(
        verdicts.filter("NOT base_failed AND NOT kept"), "doc_id", "semi"
    )
    junk = rejected.filter("lang = 'en'").orderBy("doc_id").first().text
    for n_copies in (docs.count() // 2, docs.count() * 3 // 2):
        numbered_text = concat_ws(" ", lit(junk), "id")
        near_duplicates = spark.range(-n_copies, 0).select(
            "id", numbered_text, lit("en")
        )
        combined_df = docs.select("doc_id", "text", "lang").union(near_duplicates)
        verdicts = apply_quality_rules(combined_df, vocabularies)
        assert_verdicts_match_labels(spark, small_data, verdicts)
        assert verdicts.filter("doc_id < 0 AND kept").isEmpty()


def test_empty_input_returns_no_rows(spark, vocabularies):
    assert apply_quality_rules(documents(spark, []), vocabularies).collect() == []
