"""Test the array helpers against plain Python reference implementations."""

from itertools import accumulate
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deckvision.llm import anchors, arrays, batches
from deckvision.llm.prefix_free import PrefixFreeParse, sort_corpus_suffixes

hypothesis_settings = settings(database=None, deadline=None, max_examples=200)
byte_fragments = st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abab", b"a" * 9])
repetitive_bytes = st.lists(byte_fragments).map(b"".join)


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_spans_merge_into_maximal_runs(spans):
    group_ids, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(
        zip(*arrays.merge_spans(group_ids, starts, starts + lengths), strict=True)
    )
    covered = {(g, i) for g, s, n in spans for i in range(s, s + n)}
    assert [(g, i) for g, a, b in merged for i in range(a, b)] == sorted(covered)
    assert not any((g, b) in covered for g, _, b in merged)


@hypothesis_settings
@given(repetitive_bytes, repetitive_bytes)
def test_common_prefix_lengths_match_reference(a, b):
    data = np.frombuffer(a + b, np.uint8)
    limit = min(len(a), len(b))
    actual = arrays.common_prefix_lengths(data, *np.array([[0], [len(a)], [limit]]))
    assert actual.tolist() == [len(commonprefix([a, b]))]


@hypothesis_settings
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c abé")))
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = batches.Words.of(pa.array(texts, pa.string()))
    expected = [text.encode().split() for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    data, offsets = batches.byte_view(pa.array(texts, pa.string()))
    assert batches.extract_byte_spans(data, *batches.word_spans(data, offsets)) == sum(
        expected, []
    )


@hypothesis_settings
@given(st.lists(repetitive_bytes.filter(len)))
def test_span_hashes_are_equal_for_equal_bytes_only(words):
    data, offsets = batches.byte_view(pa.array(words * 2, pa.binary()))
    hashes = arrays.span_hashes(data, offsets[:-1], offsets[1:]).tolist()
    assert len(set(hashes)) == len(set(zip(hashes, words * 2))) == len(set(words))


@hypothesis_settings
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatch_by_key_never_splits_a_group(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    key_batches = [
        b["key"].to_pylist()
        for b in batches.rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert sum(key_batches, []) == sorted(keys) and sum(
        len(set(b)) for b in key_batches
    ) == len(set(keys))


def test_batches_are_balanced_by_bytes():
    slices = batches.balanced_slices(np.array([4, 4, 4, 30, 1, 9]), 10)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 4), (4, 6)]


@hypothesis_settings
@given(st.lists(repetitive_bytes, min_size=1), st.integers(1, 6), st.integers(0, 8))
def test_equal_windows_have_equal_anchors(texts, anchor_size, extra_size):
    window_size = anchor_size + extra_size
    keys = pa.record_batch({"row": range(len(texts))})
    runs = anchors.find_anchor_runs(
        keys, *batches.byte_view(pa.array(texts)), window_size, anchor_size
    )
    positions, anchor_by_window = [], {}
    for run in (run for batch in runs for run in batch.to_pylist()):
        starts = range(run["start"], run["start"] + run["n_windows"])
        windows = [texts[run["row"]][start : start + window_size] for start in starts]
        assert all(
            anchor_by_window.setdefault(window, run["anchor"]) == run["anchor"]
            for window in windows
        )
        assert run["is_periodic"] or len(set(windows)) == len(windows)
        positions += [(run["row"], start) for start in starts]
    assert positions == [
        (r, i) for r, t in enumerate(texts) for i in range(len(t) - window_size + 1)
    ]


@hypothesis_settings
@given(st.randoms(use_true_random=True), st.sampled_from([1, 5, 12, 60, 150]))
def test_prefix_free_parse_sorts_all_suffixes(rng, depth):
    blocks = [rng.randbytes(rng.randint(1, 120)) for _ in range(3)] + [
        b"\0" * 170,
        b"ab" * 40,
    ]
    texts = [b"".join(rng.choices(blocks, k=6))[rng.randrange(5) :] for _ in range(4)]
    texts = [text.ljust(depth, b".") for text in texts]
    corpus = b"".join(texts)
    offsets = [0, *accumulate(map(len, texts))]
    positions, is_equal = sort_corpus_suffixes(
        np.frombuffer(corpus, np.uint8), np.array(offsets), depth
    )
    expected_positions = [
        i for a, b in zip(offsets, offsets[1:]) for i in range(a, b - depth + 1)
    ]
    prefixes = [corpus[i : i + depth] for i in positions]
    assert sorted(positions) == expected_positions and prefixes == sorted(prefixes)
    assert is_equal.tolist() == [a == b for a, b in zip(prefixes, prefixes[1:])]


def test_dictionary_is_small_for_repetitive_text():
    text = np.random.default_rng(0).bytes(2000)
    parse = PrefixFreeParse(*batches.byte_view(pa.array([text] * 100)))
    assert sum(map(len, parse.dictionary.to_pylist())) < 2 * len(text)
    assert len(parse.phrases) < 100 * len(text) / 16
