"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al. 2020), and decoding.

BPE starts from single characters and keeps a priority queue of the adjacent pairs that form a
piece, ordered by best score and then leftmost position. When a candidate is popped, a hash of the
seed, document, position and pair decides whether the merge is skipped. Each seed therefore gives a
different segmentation, task retries are deterministic, and without dropout the ids match the
SentencePiece library's.
"""

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, size, xxhash64

from deckvision.llm import rows
from deckvision.llm.arrays import lengths_to_offsets, owners, concat_ranges, mix64
from deckvision.llm.batches import (
    balanced_slices,
    byte_view,
    extract_byte_spans,
    lists,
    to_struct_array,
    make_text_udf,
)
from deckvision.llm.vocabularies import Vocabulary
from deckvision.runtime import ship_package

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_PROBE_TEXT = "  Two  spaces,\ttabs\nand 12 ﬁne ① \U0001d11e signs. "
_NO_CANDIDATE = np.iinfo(np.int32).max

# Queue entries pack the position into their low bits. Dropout hash inputs pack the merge rule into
# their low bits, with the position above it.
_PLACE_BITS, _RULE_BITS = 6, 24

# Merging uses about 100 bytes of memory per character, so it runs in chunks of this many characters.
_LOT_CHARACTERS = 2**19


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each row of ``docs`` into (doc_id, ids, n_tokens, is_lossless), without a shuffle.

    ``vocabulary`` must be a BPE .model with byte fallback and no text normalization. is_lossless is
    true if the ids decode back to the original text. Unlike in the SentencePiece library, a literal
    U+2581 also round-trips, because it is encoded as bytes. Null and empty texts produce no ids,
    and long texts are not truncated. Rows with the same id, or with null ids, share their dropout
    hashes, so duplicate rows get the same token ids. Empty input returns no rows. Other columns are
    ignored, regardless of name.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    _model(vocabulary).check()

    def encode(texts: pa.Array, doc_seeds: pa.Array) -> pa.Array:
        model = _model(vocabulary)
        strings = texts.to_pylist()
        ids, offsets = model.encode(
            strings, doc_seeds.to_numpy().view(np.uint64), dropout
        )
        is_lossless = [
            a == b for a, b in zip(model.decode(ids, offsets), strings, strict=True)
        ]
        return to_struct_array(
            ids=lists(ids, offsets), is_lossless=pa.array(is_lossless, pa.bool_())
        )

    encode_udf = make_text_udf(encode, "struct<ids: array<int>, is_lossless: boolean>")
    doc_seed = xxhash64(lit(seed).cast("long"), rows.doc_id())
    return docs.select(
        rows.doc_id(), encode_udf(rows.body(), doc_seed).alias("encoded")
    ).select(
        "doc_id",
        "encoded.ids",
        size("encoded.ids").cast("long").alias("n_tokens"),
        "encoded.is_lossless",
    )


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode each array of token ids to text.

    A null array is treated as empty. Null ids, control tokens and out-of-vocabulary ids are
    skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    ship_package(SparkSession.active())

    def decode(id_arrays: pa.Array) -> pa.Array:
        lengths = id_arrays.value_lengths().fill_null(0).to_numpy()
        texts = []
        for chunk in balanced_slices(lengths, 2**20):
            flat_ids = id_arrays[chunk].flatten().fill_null(-1).to_numpy()
            texts += _model(vocabulary).decode(
                flat_ids, lengths_to_offsets(lengths[chunk])
            )
        return pa.array(texts, pa.string())

    return arrow_udf(decode, "string")(ids)


class _PieceModel:
    """Lookup tables for a BPE model. A merge rule is a pair of pieces that forms another piece."""

    def __init__(self, vocabulary: Vocabulary):
        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
        self.name = vocabulary.name
        self.library = processor
        self.unknown = len(processor)
        self.byte_ids = np.full(256, processor.unk_id(), np.int32)
        token_bytes = [b""] * (self.unknown + 1)
        piece_ids = {}
        for token in range(len(processor)):
            piece = processor.id_to_piece(token).replace(SPACE_MARK, " ")
            if processor.is_byte(token):
                token_bytes[token] = bytes.fromhex(piece[3:5])
                self.byte_ids[token_bytes[token][0]] = token
            elif not (processor.is_control(token) or processor.is_unknown(token)):
                token_bytes[token], piece_ids[piece] = piece.encode(), token
        self.spellings = pa.array(token_bytes, pa.large_binary())

        char_ids = {
            piece: token for piece, token in piece_ids.items() if len(piece) == 1
        }
        self.letter_ids = np.full(0x110000, self.unknown, np.int32)
        self.letter_ids[list(map(ord, char_ids))] = list(char_ids.values())
        bigrams = {
            pair
            for piece in piece_ids
            for pair in pairwise(piece)
            if {*pair} <= char_ids.keys()
        }
        self.neighbours = pd.Index(
            [self.pair(piece_ids[a], piece_ids[b]) for a, b in bigrams]
        )
        self.joinable = set(map("".join, bigrams))

        merges = {
            self.pair(piece_ids[piece[:split]], piece_ids[piece[split:]]): token
            for piece, token in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        }
        self.rules = pd.Index(list(merges))
        self.rule_numbers = {pair: index for index, pair in enumerate(merges)}
        self.merged = np.array(list(merges.values()), np.int32)
        negated_scores = [-processor.get_score(token) for token in merges.values()]
        self.priority = np.unique(negated_scores, return_inverse=True)[1].astype(
            np.int32
        )

    def pair(self, left, right):
        return left * (self.unknown + 1) + right

    def check(self) -> None:
        ids, _ = self.encode([_PROBE_TEXT], np.zeros(1, np.uint64), 0)
        if ids.tolist() != self.library.encode(_PROBE_TEXT):
            raise ValueError(
                f"{self.name} is not a lossless merge-type SentencePiece model"
            )

    def encode(
        self, texts: list[str], seeds: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the token ids of all texts, and each text's offset into it."""
        split_texts = [list(self._parts(text and f" {text}")) for text in texts]
        parts = [part for split in split_texts for part in split]
        n_parts = np.array(list(map(len, split_texts)), int)
        lengths = np.array(list(map(len, parts)), np.int64)
        char_offsets = lengths_to_offsets(lengths)
        part_offsets = lengths_to_offsets(n_parts)
        positions = char_offsets[:-1] - np.repeat(
            char_offsets[part_offsets[:-1]], n_parts
        )
        seeds = np.repeat(seeds, n_parts) + (positions << _RULE_BITS).view(np.uint64)
        ids = [np.zeros(0, np.int32)]
        n_tokens = np.zeros(len(parts), np.int64)
        for chunk in balanced_slices(lengths, _LOT_CHARACTERS):
            chunk_ids, n_tokens[chunk] = self._encode_parts(
                parts[chunk], seeds[chunk], dropout
            )
            ids.append(chunk_ids)
        return np.concatenate(ids), lengths_to_offsets(n_tokens)[part_offsets]

    def _parts(self, text: str) -> Iterator[str]:
        """Split text into parts of about ``_LOT_CHARACTERS``, at boundaries no piece can span."""
        start = 0
        while start < len(text):
            stop = start + _LOT_CHARACTERS
            while text[stop - 1 : stop + 1] in self.joinable:
                stop += 1
            yield text[start:stop]
            start = stop

    def _encode_parts(
        self, parts: list[str], seeds: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(parts)
        lengths = np.array(list(map(len, parts)), np.int64)
        symbols = self.letter_ids[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        position_seeds = np.repeat(seeds, lengths) + (
            concat_ranges(0, lengths) << _RULE_BITS
        ).view(np.uint64)
        merger = _BpeMerger(self, symbols.astype(np.int64), position_seeds, dropout)
        merger.run(lengths_to_offsets(lengths))

        utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
        byte_offsets = np.append(
            np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes)
        )
        ids = self.byte_ids[utf8_bytes]
        is_token = np.repeat(symbols == self.unknown, np.diff(byte_offsets))
        piece_starts = np.flatnonzero((merger.sizes > 0) & (symbols != self.unknown))
        ids[byte_offsets[piece_starts]] = merger.symbols[piece_starts]
        is_token[byte_offsets[piece_starts]] = True
        token_starts = np.flatnonzero(is_token)
        return ids[token_starts], np.diff(
            np.searchsorted(token_starts, byte_offsets[lengths_to_offsets(lengths)])
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        safe_ids = np.where((ids >= 0) & (ids < self.unknown), ids, self.unknown)
        data, byte_offsets = byte_view(self.spellings.take(safe_ids))
        texts = extract_byte_spans(
            data, byte_offsets[offsets[:-1]], byte_offsets[offsets[1:]]
        )
        return [text.removeprefix(b" ").decode(errors="replace") for text in texts]


@lru_cache(maxsize=1)
def _model(vocabulary: Vocabulary) -> _PieceModel:
    return _PieceModel(vocabulary)


class _BpeMerger:
    """Applies BPE merges to a batch of texts.

    A merge cannot span a character bigram that occurs in no piece, so the text splits into
    independent segments, mostly words, each with its own priority queue. ``symbols`` and ``sizes``
    hold the id and length of the piece starting at each character; the size is 0 inside a piece.
    """

    def __init__(
        self,
        model: _PieceModel,
        symbols: np.ndarray,
        position_seeds: np.ndarray,
        dropout: float,
    ):
        self.model = model
        self.symbols = symbols
        self.places = position_seeds
        self.skip_below = round(dropout * 2**32)
        self.sizes = np.ones(len(symbols), np.int32)
        self.previous = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        self.offered = np.full(len(symbols), -1, np.int32)

    def run(self, text_offsets: np.ndarray) -> None:
        is_boundary = np.ones(len(self.symbols) + 1, bool)
        pairs = self.model.pair(self.symbols[:-1], self.symbols[1:])
        is_boundary[1:-1] = self.model.neighbours.get_indexer(pairs) < 0
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for prev_max_length, max_length in pairwise([1, 6, 12, 24, 2**_PLACE_BITS]):
            in_bucket = (lengths > prev_max_length) & (lengths <= max_length)
            self._merge_side_by_side(starts[in_bucket], lengths[in_bucket], max_length)
        for segment in np.flatnonzero(lengths > 2**_PLACE_BITS):
            self._merge_by_heap(int(boundaries[segment]), int(boundaries[segment + 1]))

    def _is_skipped(self, left: np.ndarray | list[int]) -> np.ndarray:
        hashes = mix64(self.places[left] + self.offered[left].astype(np.uint64))
        return hashes >> 32 < self.skip_below

    def _merge_side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, max_length: int
    ) -> None:
        """Merge short segments with vectorized steps.

        Each segment's queue is one column of a matrix, and each iteration pops the best candidate
        from every queue.
        """
        model = self.model
        symbols = self.symbols
        sizes = self.sizes
        queues = np.full((max_length, len(starts)), _NO_CANDIDATE, np.int32)
        stops = starts + lengths

        def push_candidates(
            segment: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            rule = model.rules.get_indexer(model.pair(symbols[left], symbols[right]))
            self.offered[left] = rule
            position = left - starts[segment]
            entry = model.priority[rule] << _PLACE_BITS | position
            queues[position, segment] = np.where(rule < 0, _NO_CANDIDATE, entry)

        left = concat_ranges(starts, lengths - 1)
        push_candidates(owners(lengths - 1), left, left + 1)
        while len(
            segment := np.flatnonzero((best := queues.min(axis=0)) != _NO_CANDIDATE)
        ):
            position = best[segment] % 2**_PLACE_BITS
            queues[position, segment] = _NO_CANDIDATE
            left = starts[segment] + position
            should_merge = ~self._is_skipped(left)
            segment, left = segment[should_merge], left[should_merge]

            right = left + sizes[left]
            next_start = right + sizes[right]
            queues[right - starts[segment], segment] = _NO_CANDIDATE
            symbols[left] = model.merged[self.offered[left]]
            sizes[left], sizes[right] = next_start - left, 0

            in_bounds = np.flatnonzero(next_start < stops[segment])
            self.previous[next_start[in_bounds]] = left[in_bounds]
            push_candidates(segment[in_bounds], left[in_bounds], next_start[in_bounds])
            in_bounds = np.flatnonzero(left > starts[segment])
            push_candidates(
                segment[in_bounds], self.previous[left[in_bounds]], left[in_bounds]
            )

    def _merge_by_heap(self, start: int, stop: int) -> None:
        """Merge one long segment in the same order, using a heap to keep the cost near linear."""
        model = self.model
        symbols = self.symbols
        sizes = self.sizes
        heap: list[tuple[int, int, int]] = []

        def push_candidate(left: int, right: int) -> None:
            pair = model.pair(symbols.item(left), symbols.item(right))
            self.offered[left] = rule = model.rule_numbers.get(pair, -1)
            if rule >= 0:
                heapq.heappush(heap, (model.priority.item(rule), left, rule))

        for left in range(start, stop - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, rule = heapq.heappop(heap)
            is_stale = not sizes[left] or self.offered[left] != rule
            if is_stale or self._is_skipped([left])[0]:
                continue
            right = left + sizes.item(left)
            next_start = right + sizes.item(right)
            symbols[left], self.offered[left] = model.merged[rule], -1
            sizes[left], sizes[right] = next_start - left, 0
            if next_start < stop:
                self.previous[next_start] = left
                push_candidate(left, next_start)
            if left > start:
                push_candidate(self.previous.item(left), left)
