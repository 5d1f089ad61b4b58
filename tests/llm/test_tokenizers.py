"""Test BPE-dropout and token counts against the tokenizer libraries and a naive reference."""

from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from deckvision.llm import pieces, queries, token_counts
from deckvision.llm.arrays import mix64
from deckvision.llm.queries import COUNTING_VOCABULARY, PIECE_VOCABULARY
from deckvision.llm.vocabularies import Vocabulary
from deckvision.runtime import create_local_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    saved,
    count_row_occurrences,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'sé1.<İΣ日́  　\U0001d11e",
    "  ",
    "the",
    "ing",
    "<|endoftext|>",
]
VOCABULARIES = [
    COUNTING_VOCABULARY,
    PIECE_VOCABULARY,
    "byte_bpe_50k.json",
    "byte_bpe_50k.tiktoken",
]

hypothesis_settings = settings(database=None, deadline=None, max_examples=150)
read = cache(Vocabulary.read)
load = cache(lambda name: read(name).load())


def edge_case_texts(*extra_fragments: str):
    return st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, *extra_fragments]), max_size=25
        ).map("".join)
    )


def reference_bpe_dropout(model, text: str, key: int, dropout: float) -> list[int]:
    """Encode with naive BPE-dropout, rescanning the whole text for the best merge at each step."""
    processor = model.library
    symbols = list(enumerate(text and "▁" + text.replace(" ", "▁")))
    skipped = set()
    while True:
        candidates = [
            (-processor.get_score(processor[a + b]), position, index, a, b)
            for index, ((position, a), (_, b)) in enumerate(zip(symbols, symbols[1:]))
            if processor[a + b] != processor.unk_id()
            and (position, a, b) not in skipped
        ]
        if not candidates:
            break
        _, position, index, a, b = min(candidates)
        rule = model.rule_numbers[model.pair(processor[a], processor[b])]
        if (
            mix64(np.array([key + (position << 24) + rule], np.uint64))[0] / 2**64
            < dropout
        ):
            skipped.add((position, a, b))
        else:
            symbols[index : index + 2] = [(position, a + b)]
    piece_groups = [
        [s] if processor[s] else [f"<0x{byte:02X}>" for byte in s.encode()]
        for _, s in symbols
    ]
    return [processor[piece] for group in piece_groups for piece in group]


@hypothesis_settings
@given(edge_case_texts("a" * 70, " " * 70), st.sampled_from([0, 0.1, 0.5, 1]))
def test_bpe_dropout_matches_reference(texts, dropout):
    model = pieces._model(read(PIECE_VOCABULARY))
    ids, offsets = model.encode(
        texts, np.arange(len(texts), dtype=np.uint64) * 977, dropout
    )
    actual = [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]
    assert actual == [
        reference_bpe_dropout(model, text, 977 * i, dropout)
        for i, text in enumerate(texts)
    ]
    assert dropout or actual == [model.library.encode(text) for text in texts]
    assert model.decode(ids, offsets) == texts


def test_chunking_long_text_preserves_tokens(monkeypatch):
    model = pieces._model(read(PIECE_VOCABULARY))
    texts = ["", prose(90, 0), "a" * 99, ""]
    unchunked = model.encode(texts, np.arange(4, dtype=np.uint64), 0.2)
    monkeypatch.setattr(pieces, "_LOT_CHARACTERS", 20)
    chunked = model.encode(texts, np.arange(4, dtype=np.uint64), 0.2)
    assert all(map(np.array_equal, unchunked, chunked))


def test_encoding_with_dropout_round_trips(spark):
    vocabulary = read(PIECE_VOCABULARY)
    rows = edge_case_rows(150_000) + [
        (1, "▁a ▁ b▁"),
        (2, "ab" * 3000),
        (3, "<s> <0x41>"),
    ]
    encoded_df = pieces.encode_documents(
        documents(spark, rows), vocabulary, dropout=0.3
    )
    actual = encoded_df.withColumn(
        "text", pieces.decode_pieces(col("ids"), vocabulary)
    ).collect()
    assert count_row_occurrences(
        (r.doc_id, r.text) for r in actual
    ) == count_row_occurrences((i, text or "") for i, text in rows)
    processor = pieces._model(vocabulary).library
    assert all(r.is_lossless and r.n_tokens == len(r.ids) for r in actual)
    assert all(processor.decode(row.ids) == row.text for row in actual if row.ids)


def test_segmentation_depends_on_seed_and_doc_id_but_not_partitioning(spark):
    docs_df = documents(spark, [(doc_id, prose(80, 0)) for doc_id in range(6)])

    def encode(df, seed: int) -> set:
        encoded_df = pieces.encode_documents(df, read(PIECE_VOCABULARY), 0.1, seed)
        return {tuple(row.ids) for row in encoded_df.collect()}

    baseline = encode(docs_df, 1)
    assert (
        len(baseline) == 6
        and baseline == encode(docs_df.coalesce(1), 1)
        and not baseline & encode(docs_df, 2)
    )


def test_invalid_ids_decode_to_empty_string_or_replacement_character(spark):
    ids_df = create_local_table(
        spark, [(None,), ([1, None, -5, 10**6, 2],), ([258],)], "ids array<int>"
    )
    decoded_df = ids_df.select(pieces.decode_pieces(col("ids"), read(PIECE_VOCABULARY)))
    assert decoded_df.collect() == [("",), ("",), ("�",)]


@pytest.mark.parametrize("name", VOCABULARIES)
@hypothesis_settings
@given(edge_case_texts("▁", "\x85", "\x1c"))
def test_splitting_at_separators_preserves_token_counts(name, texts):
    counter = token_counts._get_segment_counter(read(name))
    assert counter._is_separator.any()
    expected = [len(load(name).encode([text])[0]) for text in texts]
    assert counter(pa.array(texts, pa.string())).tolist() == expected


@pytest.mark.parametrize("name", VOCABULARIES)
@hypothesis_settings
@given(
    edge_case_texts(
        *',;!/+="、。，', "://", "...", "本語", "\N{COMBINING LONG SOLIDUS OVERLAY}"
    )
)
def test_splitting_before_punctuation_preserves_token_counts(name, texts):
    counter = token_counts._get_segment_counter(read(name))
    expected = [len(load(name).encode([text])[0]) for text in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "STRETCH_LENGTH", 1)
        assert counter(pa.array(texts, pa.string())).tolist() == expected


def test_long_text_without_spaces_is_tokenized_in_short_segments():
    tokenizer, lengths = load(COUNTING_VOCABULARY), []

    def encode(texts: list[str]) -> list[list[int]]:
        lengths.extend(map(len, texts))
        return tokenizer.encode(texts)

    counter = token_counts._SegmentCounter(replace(tokenizer, encode=encode), b" ", "")
    texts = ["これは試験です。" * 9000, "", "a " + "f(x);k=12," * 9000 + " b"]
    assert counter(pa.array(texts)).tolist() == list(map(len, tokenizer.encode(texts)))
    assert max(lengths) < 2 * token_counts.STRETCH_LENGTH


def test_counts_every_row_without_truncation(spark):
    rows = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    encoded = load(COUNTING_VOCABULARY).encode([text for _, text in rows])
    expected = [
        (i, len(text.encode()), len(ids)) for (i, text), ids in zip(rows, encoded)
    ]
    docs_df = documents(spark, edge_case_rows() + [(1, "the end. " * 400_000)])
    actual_df = token_counts.count_tokens(docs_df, read(COUNTING_VOCABULARY))
    assert count_row_occurrences(actual_df) == count_row_occurrences(
        expected + [(1, 3_600_000, 1_200_000)]
    )


@pytest.mark.parametrize(
    "operator", [token_counts.count_tokens, pieces.encode_documents]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, []), read(PIECE_VOCABULARY)).collect() == []


def test_queries_count_and_encode_without_truncation(spark, tmp_path):
    rows = edge_case_rows(3000) + [(1, " the" * 2048), (2, " the" * 2049)]
    folder = saved(tmp_path, documents=documents(spark, rows))
    texts = [t or "" for _, t in rows]
    counts = list(map(len, load(COUNTING_VOCABULARY).encode(texts)))
    expected = [
        (row[0], len(t.encode()), n, n > 2048) for row, t, n in zip(rows, texts, counts)
    ]
    assert counts[-2:] == [2048, 2049]
    assert count_row_occurrences(
        queries.token_counts(spark, folder)
    ) == count_row_occurrences(expected)
    decoded_col = pieces.decode_pieces(col("ids"), read(PIECE_VOCABULARY))
    actual_df = queries.piece_encodings(spark, folder).select(
        "doc_id", decoded_col, "is_lossless"
    )
    assert count_row_occurrences(actual_df) == count_row_occurrences(
        (doc_id, text or "", True) for doc_id, text in rows
    )
