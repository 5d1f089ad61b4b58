"""Helpers for Arrow batches of text: rebatching by size, and byte- and word-level access."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from deckvision.llm.arrays import lengths_to_offsets, run_offsets
from deckvision.runtime import ship_package

# Spark sizes batches by row count. Tasks split them again by byte size, which drives memory usage.
BATCH_BYTES = 2 * 2**20


def balanced_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slices_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    return balanced_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most about ``max_bytes`` bytes of ``column``."""
    for batch in batches:
        for row_slice in slices_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition sorted by ``key`` so that no key is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_run_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` on batches split by byte size.

    Null texts are passed as empty strings.
    """
    ship_package(SparkSession.active())

    def run(*columns: pa.Array) -> pa.Array:
        texts = columns[0].fill_null("")
        row_slices = list(slices_by_bytes(texts)) or [slice(0, 0)]
        return pa.concat_arrays(
            [
                func(texts[row_slice], *(column[row_slice] for column in columns[1:]))
                for row_slice in row_slices
            ]
        )

    return arrow_udf(run, return_type)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that has no nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data bytes and offsets; the inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_spans(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[bytes]:
    raw_bytes = data.tobytes()
    return [
        raw_bytes[start:stop]
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Words:
    """A batch of texts split on ASCII whitespace, dictionary-encoded as codes into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of ASCII-whitespace-delimited words in the texts."""
    is_space = np.ones(len(data) + 2, bool)
    is_space[1:-1] = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    space_before = is_space[:-1]
    space_after = is_space[1:]
    return np.flatnonzero((space_before | is_boundary) & ~space_after), np.flatnonzero(
        ~space_before & (space_after | is_boundary)
    )


class StringCache:
    """Memoizes an expensive batch function per string, so frequent words are computed only once.

    The cache is cleared when full, and long strings are never cached.
    """

    MAX_ENTRIES = 500_000
    MAX_LENGTH = 64

    def __init__(
        self, compute: Callable[[list[str]], Sequence], max_entries: int | None = None
    ):
        self._compute, self._max_entries = compute, max_entries or self.MAX_ENTRIES
        self._known: dict = {}

    def __call__(self, distinct: pa.Array) -> list:
        strings = distinct.to_numpy(zero_copy_only=False)
        results = list(map(self._known.get, strings))
        misses = [index for index, result in enumerate(results) if result is None]
        if len(self._known) + len(misses) > self._max_entries:
            self._known.clear()
        for chunk in slices_by_bytes(
            distinct.take(pa.array(misses, pa.int64())), 2**16
        ):
            uncached = strings[misses[chunk]].tolist()
            for index, string, result in zip(
                misses[chunk], uncached, self._compute(uncached), strict=True
            ):
                results[index] = result
                if len(string) <= self.MAX_LENGTH:
                    self._known[string] = result
        return results


def expand_words(
    words: Words, packed_values: list[bytes], dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each word to its dictionary entry's packed integers; return them with text offsets."""
    data, offsets = byte_view(
        pa.array(packed_values, pa.large_binary()).take(words.codes)
    )
    return data.view(dtype), offsets[words.offsets] // np.dtype(dtype).itemsize
