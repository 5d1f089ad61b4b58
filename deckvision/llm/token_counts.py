"""Exact token counts, computed by batch encoding in an Arrow UDF that returns only lengths.

Texts are split at boundaries that no token can span: between a visible character and the
whitespace after it. A text's count is then the sum over its segments. This lets texts of any
length be encoded in small batches of equal byte size, and repeated segments be encoded only once.
Long runs without whitespace, as in Chinese or minified code, are split before punctuation.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from deckvision.llm import rows
from deckvision.llm.arrays import sums
from deckvision.llm.batches import (
    StringCache,
    to_binary_array,
    byte_view,
    make_text_udf,
)
from deckvision.llm.vocabularies import Tokenizer, Vocabulary

# The second-to-last UTF-8 byte of all non-ASCII whitespace and of SentencePiece's "▁".
_SPACE_FINAL_BYTES = [0x80, 0x81, 0x96, 0x9A, 0xC2]

# Runs without whitespace are split at about this interval, at punctuation after a word or number.
STRETCH_LENGTH = 2**14
_WORD_END = regex.compile(r'(?<=[\p{L}\p{N}])[,.;:!?/+="、。，；：！？]')

# Such a split is accepted only if no token changes within this many characters on either side.
_SPLIT_CONTEXT = 64

# Covers every boundary type that tokenizers are known to merge across or treat as a text start.
_PROBE_TEXT = (
    "One of the best, in the end.\nIt's 12 345 km:\n\n  x = f(y);\r\n\treturn  {\n}\n"
    "  é ́a 日本語 です。\nΟΔΟΣ ( ) ... ' s ' \n end "
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each row of ``docs``, without a shuffle.

    Counts match the tokenizer library's output for the whole text, without added special tokens,
    truncation or padding. Null and empty texts count as 0. Duplicate rows and null ids pass through
    unchanged, and empty input returns no rows. Only runs with no safe boundary are encoded in one
    piece. Other columns are ignored, regardless of their names.
    """
    return docs.select(
        rows.doc_id(),
        octet_length(rows.body()).cast("long").alias("n_bytes"),
        token_count(rows.body(), vocabulary).alias("n_tokens"),
    )


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    return make_text_udf(
        lambda texts: pa.array(_get_segment_counter(vocabulary)(texts)), "long"
    )(text)


class _SegmentCounter:
    """Count tokens by splitting texts into segments before ``separators``.

    Some tokenizers treat the start of a text specially. For those, every segment after the first is
    encoded with ``dummy_prefix`` prepended, and the prefix's token count is then subtracted.
    """

    def __init__(self, tokenizer: Tokenizer, separators: bytes, dummy_prefix: str):
        def make_length_cache(prefix: str) -> StringCache:
            n_prefix_tokens = len(tokenizer.encode([prefix])[0])
            return StringCache(
                lambda segments: [
                    len(ids) - n_prefix_tokens
                    for ids in tokenizer.encode([prefix + s for s in segments])
                ]
            )

        self._tokenizer = tokenizer
        self._lead = dummy_prefix
        self._is_separator = np.isin(np.arange(256), list(separators))
        self._opening = make_length_cache("")
        self._following = (
            make_length_cache(dummy_prefix) if dummy_prefix else self._opening
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        data, offsets = byte_view(texts)
        splits = (
            np.flatnonzero(self._is_separator[data[1:]] & (data[:-1] > ord(" "))) + 1
        )
        is_unsafe = (data[splits - 1] >= 0x80) & np.isin(
            data[splits - 2], _SPACE_FINAL_BYTES
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[splits[~is_unsafe]] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        for idx in np.flatnonzero(np.diff(boundaries) > STRETCH_LENGTH)[::-1]:
            long_segment = (
                data[boundaries[idx] : boundaries[idx + 1]].tobytes().decode()
            )
            inner_splits = np.fromiter(self._cuts_within(long_segment), np.int64)
            boundaries = np.insert(boundaries, idx + 1, boundaries[idx] + inner_splits)
        segments = to_binary_array(data, boundaries).cast(pa.large_string())

        first_segments = np.searchsorted(boundaries, offsets)
        is_first = np.isin(np.arange(len(segments)), first_segments)
        lengths = np.zeros(len(segments), np.int64)
        for mask, cache in ((is_first, self._opening), (~is_first, self._following)):
            encoded = segments.filter(mask).dictionary_encode()
            lengths[mask] = np.array(cache(encoded.dictionary), np.int64)[
                encoded.indices.to_numpy()
            ]
        return sums(lengths, first_segments)

    def _cuts_within(self, segment: str) -> Iterator[int]:
        """Yield byte offsets to split at. Yields nothing if the tokenizer merges across words."""
        start, n_bytes, search_from = 0, 0, STRETCH_LENGTH
        while self._is_separator.any() and (
            match := _WORD_END.search(segment, search_from)
        ):
            split = match.start()
            left = segment[max(split - _SPLIT_CONTEXT, 0) : split]
            right = segment[split : split + _SPLIT_CONTEXT]
            joined_ids, left_ids, prefix_ids, right_ids = self._tokenizer.encode(
                [left + right, left, self._lead, self._lead + right]
            )
            if joined_ids == left_ids + right_ids[len(prefix_ids) :]:
                start, n_bytes = split, n_bytes + len(segment[start:split].encode())
                yield n_bytes
            search_from = split + STRETCH_LENGTH


@lru_cache(maxsize=1)
def _get_segment_counter(vocabulary: Vocabulary) -> _SegmentCounter:
    """Return the finest-grained counter that matches the tokenizer on every probe text suffix."""
    tokenizer = vocabulary.load()
    probes = [_PROBE_TEXT[start:] for start in range(len(_PROBE_TEXT))]
    probes += [f"a {special} b{special}\nc" for special in tokenizer.special_strings]
    expected = [len(ids) for ids in tokenizer.encode(probes)]
    for separators, dummy_prefix in (
        (b" \n", ""),
        (b" \n", "a"),
        (b" ", ""),
        (b" ", "a"),
    ):
        counter = _SegmentCounter(tokenizer, separators, dummy_prefix)
        if counter(pa.array(probes)).tolist() == expected:
            return counter
    return _SegmentCounter(tokenizer, b"", "")
