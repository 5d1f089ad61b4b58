"""Index arithmetic on the flat arrays that hold a batch of texts inside a task."""

import numpy as np

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each run, or 0 for an empty run."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each group's overlapping or adjacent half-open spans into sorted (id, start, stop)."""
    if not len(group_ids):
        return group_ids, starts, stops
    order = np.lexsort((starts, group_ids))
    group_ids = group_ids[order]
    starts = starts[order]
    stops = stops[order]
    group_shift = owners(np.diff(run_offsets(group_ids))) << 32
    max_stops = np.maximum.accumulate(stops + group_shift)
    is_first = np.append(True, (starts + group_shift)[1:] > max_stops[:-1])
    is_last = np.append(is_first[1:], True)
    return (
        group_ids[is_first],
        starts[is_first],
        (max_stops - group_shift)[is_last].astype(stops.dtype),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each ``width``-symbol window, wrapping in the unsigned dtype."""
    if len(symbols) < width:
        return symbols[:0]
    modulus = 256**symbols.itemsize

    def multiplier_power(exponent: int):
        return symbols.dtype.type(pow(_HASH_MULTIPLIER, exponent, modulus))

    hashes, current_width = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * multiplier_power(current_width)
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * multiplier_power(1) + symbols[current_width:]
            current_width += 1
    return hashes * multiplier_power(1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    if len(values) < width:
        return values[:0]
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def uint64_prefix_keys(data: np.ndarray) -> np.ndarray:
    """Return the next eight bytes at each position, including the end, as a big-endian sort key."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=1)


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span in eight-byte blocks. Spans must be non-empty."""
    prefix_keys = uint64_prefix_keys(data)

    def hash_block(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        remaining = (stop - start).view(np.uint64)
        return mix64(
            (prefix_keys[start] >> 64 - 8 * np.minimum(remaining, 8))
            + remaining * np.uint64(_HASH_MULTIPLIER)
        )

    hashes = hash_block(starts, stops)
    long_spans = np.flatnonzero(stops - starts > 8)
    n_extra_blocks = (stops[long_spans] - starts[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_blocks)
    np.add.at(
        hashes,
        span_idx,
        hash_block(
            starts[span_idx] + 8 * concat_ranges(1, n_extra_blocks), stops[span_idx]
        ),
    )
    return hashes


def common_prefix_lengths(
    data: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, capped at its limit."""
    block_size = 64
    padded = np.concatenate([data, np.zeros(block_size, np.uint8)])
    blocks = np.ndarray(len(data) + 1, f"V{block_size}", padded, strides=1)
    lengths = limits.copy()
    active_pairs, offset = np.flatnonzero(limits > 0), 0
    while len(active_pairs):
        left, right = (
            blocks[starts[active_pairs] + offset].view(np.uint8)
            for starts in (left_starts, right_starts)
        )
        is_mismatch = (left != right).reshape(-1, block_size)
        first_mismatch = is_mismatch.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | is_mismatch[:, 0]
        lengths[active_pairs[has_mismatch]] = offset + first_mismatch[has_mismatch]
        offset += block_size
        active_pairs = active_pairs[~has_mismatch & (limits[active_pairs] > offset)]
    return np.minimum(lengths, limits)
