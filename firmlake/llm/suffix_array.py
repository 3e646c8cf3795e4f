"""Compute longest previous factors (LPF) using a suffix array.

A suffix's longest match with an earlier suffix comes from one of two candidates: its nearest
predecessor or successor in suffix order that starts earlier in the text (Crochemore and Ilie,
"Computing Longest Previous Factor in Linear Time and Applications", 2008).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from firmlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_COMPARISON_BATCH_ROWS = 2048


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source index of the longest earlier match for each suffix.

    "Earlier" refers to the index in ``starts``. Suffixes are sorted and compared on their first
    ``depth`` bytes and must be at least that long. The source is undefined where the length is 0.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable").astype(
        np.int32
    )
    lcp = _compute_lcp_array(prefixes, suffix_array)
    prev_smaller, prev_lcp = _find_previous_smaller(suffix_array, lcp[:-1])
    next_smaller, next_lcp = map(
        np.flip, _find_previous_smaller(suffix_array[::-1], lcp[:0:-1])
    )

    lengths, sources = np.empty((2, len(starts)), np.int32)
    lengths[suffix_array] = np.maximum(prev_lcp, next_lcp)
    sources[suffix_array] = np.where(prev_lcp >= next_lcp, prev_smaller, next_smaller)
    return lengths, sources


def _compute_lcp_array(prefixes: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) array, padded with a zero at each end."""
    lcp = np.zeros(len(suffix_array) + 1, np.int32)
    for start in range(1, len(suffix_array), _COMPARISON_BATCH_ROWS):
        rows = prefixes.take(
            suffix_array[start - 1 : start + _COMPARISON_BATCH_ROWS], axis=0
        )
        differs = rows[1:] != rows[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[start : start + len(first_diff)] = np.where(
            (first_diff > 0) | differs[:, 0], first_diff, rows.shape[1]
        )
    return lcp


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's previous smaller value and the minimum ``lcp`` between the two."""
    positions = np.concatenate([[-1], positions], dtype=np.int32)
    lcp = np.concatenate([[0], lcp], dtype=np.int32)
    prev_smaller = positions[:-1].copy()
    match_lengths = lcp[1:].copy()

    # Sparse tables of minima over the 1, 2, 4... entries ending at each index vectorise the search.
    levels = [(1, positions, lcp)]
    while 2 * (span := levels[-1][0]) < len(positions):
        next_tables = [table.copy() for table in levels[-1][1:]]
        for table, prev_table in zip(next_tables, levels[-1][1:]):
            np.minimum(prev_table[span:], prev_table[:-span], out=table[span:])
        levels.append((2 * span, *next_tables))

    pending = np.flatnonzero(prev_smaller > positions[1:])
    targets = positions[1:][pending]
    running_min = match_lengths[pending]
    cursor = pending.copy()
    for span, min_position, min_lcp in reversed(levels):
        advancing = np.flatnonzero(min_position.take(cursor) > targets)
        running_min[advancing] = np.minimum(
            running_min[advancing], min_lcp[cursor[advancing]]
        )
        cursor[advancing] -= span
    prev_smaller[pending], match_lengths[pending] = positions[cursor], running_min
    return prev_smaller, match_lengths
