"""Winnowing (Schleimer et al. 2003) to find duplicate substring candidates with no false negatives.

A window's anchor (minimizer) is the smallest hash among its shorter, fixed-length substrings.
Identical windows have identical anchors, so a window with a unique anchor cannot be a duplicate.
Adjacent windows usually share an anchor, and each such run is stored as one compact row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from deckvision.llm.arrays import (
    owners,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    sliding_minimum,
)

RUN_COLUMNS = "start int, n_windows int, anchor long, is_periodic boolean"
MAX_RUN_WINDOWS = 1024

_WINDOWS_PER_CHUNK = 2**15


def find_anchor_runs(
    keys: pa.RecordBatch,
    symbols: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    anchor_size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield ``keys`` and ``RUN_COLUMNS`` for each run of windows that share an anchor.

    Text i is ``symbols[offsets[i] : offsets[i + 1]]``, and each of its windows belongs to exactly
    one run of at most ``MAX_RUN_WINDOWS`` windows. A run can contain duplicate windows only if
    is_periodic is set, meaning that its anchor occurs in it more than once.
    """
    last_starts = offsets[1:] - window_size
    text_bounds = np.union1d(offsets, last_starts + 1)
    chunk_runs = [
        _find_runs_in_chunk(symbols, chunk_start, text_bounds, window_size, anchor_size)
        for chunk_start in range(0, len(symbols) - window_size + 1, _WINDOWS_PER_CHUNK)
    ]
    if not chunk_runs:
        return
    starts, run_lengths, anchors, is_periodic = map(
        np.concatenate, zip(*chunk_runs, strict=True)
    )
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    n_splits = np.where(
        starts <= last_starts[text_idx], -(-run_lengths // MAX_RUN_WINDOWS), 0
    )
    run_idx = owners(n_splits)
    split_offsets = concat_ranges(0, n_splits) * MAX_RUN_WINDOWS
    run_columns = {
        "start": ((starts - offsets[text_idx])[run_idx] + split_offsets).astype(
            np.int32
        ),
        "n_windows": np.minimum(
            run_lengths[run_idx] - split_offsets, MAX_RUN_WINDOWS
        ).astype(np.int32),
        "anchor": anchors[run_idx].view(np.int64),
        "is_periodic": is_periodic[run_idx],
    }
    yield pa.record_batch(
        {name: keys[name].take(text_idx[run_idx]) for name in keys.schema.names}
        | run_columns
    )


def _find_runs_in_chunk(
    symbols: np.ndarray,
    chunk_start: int,
    text_bounds: np.ndarray,
    window_size: int,
    anchor_size: int,
):
    chunk = symbols[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window_size - 1]
    hashes = rolling_hashes(chunk + np.uint64(1), anchor_size)
    anchors = sliding_minimum(hashes, window_size - anchor_size + 1)
    bounds_in_chunk = text_bounds[
        np.searchsorted(text_bounds, chunk_start) : np.searchsorted(
            text_bounds, chunk_start + len(anchors)
        )
    ]
    run_bounds = np.union1d(run_offsets(anchors), bounds_in_chunk - chunk_start)
    # If a hash is still the anchor after its substring leaves the window, it must occur again.
    repeat_positions = np.flatnonzero(hashes[: len(anchors) - 1] == anchors[1:])
    is_periodic = np.diff(np.searchsorted(repeat_positions, run_bounds)) > 0
    return (
        run_bounds[:-1] + chunk_start,
        np.diff(run_bounds),
        anchors[run_bounds[:-1]],
        is_periodic,
    )
