"""Build the suffix, longest-common-prefix (LCP) and longest-previous-factor arrays for a block of suffixes.

A block is a byte grid with one text slice per row. Suffixes start in its leading columns and are
compared on their first ``depth`` bytes. Rows are aligned so that equal suffixes start in the same column.
"""

import numpy as np


def sort_suffixes(
    grid: np.ndarray, start_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for the cells in ``start_mask``, sorted within each column.

    Entries are flat indices into ``start_mask``; ``lcp[i]`` is the common prefix length of entries i and
    i - 1. Only the last column needs a comparison sort. Each earlier column is derived from the next by
    a stable sort on one byte, and its LCP values are range minima of the next column's, plus one.
    """
    n_rows, n_columns = start_mask.shape
    depth = grid.shape[1] - n_columns + 1
    order = np.empty((n_columns, n_rows), np.int32)
    lcp = np.zeros((n_columns, n_rows + 1), np.min_scalar_type(depth + 1))

    last_suffixes = np.ascontiguousarray(grid[:, -depth:])
    order[-1] = np.argsort(last_suffixes.view(f"S{depth}").ravel(), kind="stable")
    mismatches = last_suffixes[order[-1, 1:]] != last_suffixes[order[-1, :-1]]
    lcp[-1, 1:-1] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)

    columns = np.ascontiguousarray(grid[:, :n_columns].T)
    for column in reversed(range(n_columns - 1)):
        first_bytes = columns[column].take(order[column + 1])
        permutation = np.argsort(first_bytes, kind="stable")
        order[column], first_bytes = order[column + 1].take(
            permutation
        ), first_bytes.take(permutation)
        tail_lcp = np.minimum.reduceat(lcp[column + 1], permutation + 1)[:-1]
        lcp[column, 1:-1] = np.minimum(tail_lcp + 1, depth) * (
            first_bytes[1:] == first_bytes[:-1]
        )

    positions = (
        order * n_columns + np.arange(n_columns, dtype=np.int32)[:, None]
    ).ravel()
    selected_indices = np.flatnonzero(start_mask.take(positions))
    flat_lcp = lcp[:, :-1].ravel()[: selected_indices[-1] + 1]
    return positions[selected_indices], np.minimum.reduceat(
        flat_lcp, np.r_[0, selected_indices[:-1] + 1]
    )


def longest_previous_factors(
    suffixes: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and position of the longest earlier match for each suffix array entry.

    That match starts at the previous or the next smaller position in suffix order (Crochemore and
    Ilie, 2008). The position is undefined where the length is 0.
    """
    prev_lengths, prev_positions = _find_previous_smaller(suffixes, lcp)
    reversed_matches = _find_previous_smaller(
        suffixes[::-1].copy(), np.roll(lcp[::-1], 1)
    )
    next_lengths, next_positions = (values[::-1] for values in reversed_matches)
    return np.maximum(prev_lengths, next_lengths), np.where(
        prev_lengths >= next_lengths, prev_positions, next_positions
    )


def _find_previous_smaller(
    suffixes: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each entry's previous smaller position by pointer jumping. Return match lengths and positions."""
    pointers = np.arange(-1, len(suffixes) - 1)
    match_lengths = lcp.copy()
    active_indices = np.flatnonzero(
        (match_lengths > 0) & (np.roll(suffixes, 1) > suffixes)
    )
    while len(active_indices):
        skipped_indices = pointers[active_indices]
        new_lengths = np.minimum(
            match_lengths[active_indices], match_lengths[skipped_indices]
        )
        new_pointers = pointers[skipped_indices]
        match_lengths[active_indices], pointers[active_indices] = (
            new_lengths,
            new_pointers,
        )
        active_indices = active_indices[
            (new_lengths > 0) & (suffixes[new_pointers] > suffixes[active_indices])
        ]
    return match_lengths, suffixes[pointers]
