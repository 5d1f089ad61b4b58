"""Suffix sorting by prefix-free parsing (Boucher et al. 2019), for the fragments in one task.

A trigger is a short window whose rolling hash is below a threshold. A phrase runs from one trigger
to the end of the next, so no phrase suffix longer than a trigger is a proper prefix of another. Two
text suffixes are therefore ordered by their leading phrase suffixes, with ties broken by the
phrases that follow. The first order comes from the suffix array of the dictionary and the second
from that of the parse. Both are small when the text is repetitive.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deckvision.llm.arrays import (
    common_prefix_lengths,
    uint64_prefix_keys,
    owners,
    concat_ranges,
    rolling_hashes,
    run_offsets,
)
from deckvision.llm.batches import byte_view, extract_byte_spans

TRIGGER_BYTES = 8
MEAN_PHRASE_BYTES = 32


class PrefixFreeParse:
    """Fragments parsed into phrases, each encoded as its rank in the sorted ``dictionary``.

    Phrase i is ``data[starts[i] : stops[i]]``. It ends with the trigger that starts phrase i + 1,
    unless ``is_last[i]`` marks it as the last phrase of its fragment, which ends at ``limits[i]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        hashes = rolling_hashes(data + np.uint32(1), TRIGGER_BYTES)
        triggers = np.flatnonzero(hashes < 2**32 // MEAN_PHRASE_BYTES)
        in_bounds = (
            triggers + TRIGGER_BYTES
            <= offsets[np.searchsorted(offsets, triggers, "right")]
        )
        is_start = np.zeros(len(data), bool)
        is_start[triggers[in_bounds]] = is_start[offsets[:-1]] = True

        self.data = data
        self.starts = np.flatnonzero(is_start)
        self.offsets = np.searchsorted(self.starts, offsets)
        self.limits = np.repeat(offsets[1:], np.diff(self.offsets))
        self.nexts = np.append(self.starts[1:], len(data))
        self.is_last = self.nexts == self.limits
        self.stops = np.where(self.is_last, self.nexts, self.nexts + TRIGGER_BYTES)

        encoded = pa.array(
            extract_byte_spans(data, self.starts, self.stops), pa.binary()
        ).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        self.dictionary = encoded.dictionary.take(order)
        self.phrases = _invert_permutation(order)[encoded.indices.to_numpy()]


def sort_corpus_suffixes(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes, skipping those with fewer left in their fragment.
    Return the sorted positions and, for each adjacent pair, whether those bytes are equal.
    """
    parse = PrefixFreeParse(data, offsets)
    counts = np.maximum(
        np.minimum(parse.nexts, parse.limits - depth + 1) - parse.starts, 0
    )
    used_phrases, entry_idx = np.unique(parse.phrases[counts > 0], return_inverse=True)
    dictionary_ranks, entry_offsets = _dictionary_ranks(
        parse.dictionary.take(used_phrases), depth
    )
    parse_order = np.argsort(_suffix_ranks(parse.phrases, parse.offsets, 1, depth))
    # The successor of a fragment's last phrase is irrelevant: its suffixes already span depth bytes.
    successor_ranks = np.roll(_invert_permutation(parse_order), -1)

    positions = concat_ranges(parse.starts, counts)
    phrase_idx = owners(counts)
    suffix_ranks = dictionary_ranks[
        concat_ranges(entry_offsets[entry_idx], counts[counts > 0])
    ]
    order = np.argsort(suffix_ranks << 32 | successor_ranks[phrase_idx])
    positions = positions[order]
    phrase_idx = phrase_idx[order]
    suffix_ranks = suffix_ranks[order]

    is_equal = suffix_ranks[1:] == suffix_ranks[:-1]
    ties = np.flatnonzero(is_equal)
    ties = ties[parse.stops[phrase_idx[ties]] - positions[ties] < depth]
    left = phrase_idx[ties]
    right = phrase_idx[ties + 1]
    lcp_bytes = _range_minimum(
        _adjacent_lcp_bytes(parse, parse_order, depth),
        successor_ranks[left],
        successor_ranks[right],
    )
    is_equal[ties] = parse.nexts[left] - positions[ties] + lcp_bytes >= depth
    return positions, is_equal


def _dictionary_ranks(phrases: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Rank all phrase suffixes by their first ``depth`` bytes; return the ranks and phrase offsets."""
    data, offsets = byte_view(phrases)
    prefix_len = min(7, depth)
    key_lengths = np.minimum(_suffix_lengths(offsets), prefix_len).astype(np.uint64)
    unused_bits = 64 - 8 * key_lengths
    keys = uint64_prefix_keys(data)[:-1] >> unused_bits << unused_bits | key_lengths
    return _suffix_ranks(keys, offsets, prefix_len, depth), offsets


def _suffix_ranks(
    keys: np.ndarray, offsets: np.ndarray, prefix_len: int, depth: int
) -> np.ndarray:
    """Build the inverse suffix array of several strings by prefix doubling, up to ``depth`` symbols.

    ``keys`` must sort like the first ``prefix_len`` symbols of each suffix. Equal suffixes share a rank.
    """
    suffix_lengths = _suffix_lengths(offsets)
    ranks = np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        old_runs = run_offsets(ranks[tied])
        new_runs = run_offsets(keys[order])
        run_sizes = np.diff(new_runs)
        ranks[tied] += np.repeat(new_runs[:-1], run_sizes) - np.repeat(
            old_runs[:-1], np.diff(old_runs)
        )
        if prefix_len >= depth:
            break
        tied = tied[np.repeat(run_sizes > 1, run_sizes)]
        tied = tied[suffix_lengths[tied] >= prefix_len]
        step = min(prefix_len, depth - prefix_len)
        next_ranks = np.where(
            suffix_lengths[tied] > step, ranks.take(tied + step, mode="clip") + 1, 0
        )
        keys = ranks[tied] << 32 | next_ranks
        prefix_len += step
    return ranks


def _adjacent_lcp_bytes(
    parse: PrefixFreeParse, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP array of the parse's suffix array in bytes, exact up to ``depth``."""
    left, right = order[:-1].copy(), order[1:].copy()
    initial_starts = parse.starts[left]
    active = np.arange(len(left))
    while len(active):
        a, b = left[active], right[active]
        can_extend = (
            (parse.phrases[a] == parse.phrases[b])
            & ~parse.is_last[a]
            & ~parse.is_last[b]
        )
        active = active[can_extend & (parse.starts[a] - initial_starts[active] < depth)]
        left[active] += 1
        right[active] += 1
    matched = parse.starts[left] - initial_starts
    remaining = parse.limits - parse.starts
    limits = np.minimum(
        np.minimum(remaining[left], remaining[right]), np.maximum(depth - matched, 0)
    )
    return matched + common_prefix_lengths(
        parse.data, parse.starts[left], parse.starts[right], limits
    )


def _range_minimum(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return ``min(values[start:stop])`` for each range. Ranges must be non-empty."""
    minima, width = values[starts], 1
    active = np.flatnonzero(stops - starts > 1)
    while len(active):
        values = np.minimum(values[:-width], values[width:])
        width *= 2
        minima[active] = np.minimum(
            values[starts[active]], values[stops[active] - width]
        )
        active = active[stops[active] - starts[active] >= 2 * width]
    return minima


def _suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.arange(len(order))
    return inverse
