"""Set operations on sorted posting lists within a task, using galloping search (Demaine et al. 2000)."""

from collections.abc import Sequence

import numpy as np

# Number of consecutive probes searched as one vectorized block, starting from the first one's position.
_LANE = 16


def galloping_search(ids: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Return the left insertion index of each sorted probe in the sorted ``ids``.

    Each search doubles its stride until it overshoots, then halves it. The cost depends on the
    distance from an earlier probe, so merging a short list with a very long one is cheap.
    """
    if len(probes) > _LANE:
        positions = np.repeat(galloping_search(ids, probes[::_LANE]), _LANE)[
            : len(probes)
        ]
    else:
        positions = np.zeros(len(probes), np.int64)

    def advance(active: np.ndarray, stride: int) -> np.ndarray:
        active = active[positions[active] + stride <= len(ids)]
        active = active[ids[positions[active] + stride - 1] < probes[active]]
        positions[active] += stride
        return active

    active_by_level = [advance(np.arange(len(probes)), 1)]
    while len(active_by_level[-1]):
        active_by_level.append(advance(active_by_level[-1], 1 << len(active_by_level)))
    for level in reversed(range(len(active_by_level) - 1)):
        advance(active_by_level[level], 1 << level)
    return positions


def _locate(ids: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the insertion indices of ``ids`` in ``other`` and a mask of the ids missing from it."""
    positions = galloping_search(other, ids)
    if not len(other):
        return positions, np.ones(len(ids), bool)
    return positions, other[np.minimum(positions, len(other) - 1)] != ids


def difference(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    return ids[_locate(ids, other)[1]]


def intersection(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    return ids[~_locate(ids, other)[1]]


def union(posting_lists: Sequence[np.ndarray]) -> np.ndarray:
    """Return the union of any number of sorted lists by merging the shorter ones into the longest."""
    merged, *others = sorted(posting_lists, key=len, reverse=True) or [
        np.zeros(0, np.int64)
    ]
    for ids in others:
        positions, is_new = _locate(ids, merged)
        merged = np.insert(merged, positions[is_new], ids[is_new])
    return merged
