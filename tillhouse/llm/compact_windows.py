"""Compact windows (Peng, Wang and Deng, 2023) and exact Jaccard similarity over sliding windows.

In the Cartesian tree of a hash sequence, each node is the minimum of the range covered by its subtree. Every subrange
that includes the node has it as its min-hash, so a single (left, centre, right) triple represents all of them.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import RaggedArray, concat_ranges

_POSITION_BITS = 31


def find_compact_windows(
    hashes: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, left, centre, right) for the Cartesian tree nodes that span at least ``width`` hashes.

    Hashes must be positive. On ties, the leftmost hash is the ancestor. Only the minimum of a sliding window of
    ``width`` hashes can qualify (about one in ``width / 2``), and a qualifying node's ancestors also qualify, so the
    tree is built from these minima only.
    """
    starts = concat_ranges(
        hashes.offsets[:-1], np.maximum(hashes.lengths - width + 1, 0)
    )
    minima = np.zeros(len(hashes.values) + width - 1, hashes.values.dtype)
    minima[starts + width - 1] = _sliding_extreme(np.minimum, hashes.values, width)[
        starts
    ]
    centre = np.flatnonzero(
        _sliding_extreme(np.maximum, minima, width) == hashes.values
    )

    values = hashes.values[centre]
    row = np.searchsorted(hashes.offsets, centre, side="right") - 1
    right_bound = np.append(centre, len(hashes.values))[
        _next_failing_index(np.greater_equal, values)
    ]
    left_bound = np.append(centre[::-1], -1)[
        _next_failing_index(np.greater, values[::-1])
    ][::-1]
    left = np.maximum(left_bound + 1, hashes.offsets[row])
    right = np.minimum(right_bound, hashes.offsets[row + 1]) - 1
    is_wide_enough = right - left + 1 >= width
    return row[is_wide_enough], *(
        (position - hashes.offsets[row])[is_wide_enough]
        for position in (left, centre, right)
    )


def count_interval_coverage(
    rows: np.ndarray, first: np.ndarray, last: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a matrix counting the inclusive ``[first, last]`` intervals that cover each position of each row."""
    deltas = np.zeros((shape[0], shape[1] + 1), np.int8)
    np.add.at(deltas.ravel(), rows * deltas.shape[1] + first, np.int8(1))
    np.subtract.at(deltas.ravel(), rows * deltas.shape[1] + last + 1, np.int8(1))
    return deltas.cumsum(axis=1, dtype=np.int8)[:, :-1]


def find_similar_spans(
    target: RaggedArray, source: RaggedArray, width: int, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and first and last position of each ``target`` span similar to the aligned ``source`` span.

    Both inputs hold 32-bit shingles and have the same row lengths. A span is a run of consecutive windows of ``width``
    shingles with a Jaccard similarity of at least ``threshold_pct``, with unshared shingles trimmed from both ends.
    """
    size = len(target.values)
    position, row = np.arange(size), target.owners
    row_start = target.offsets[row]
    row_end = target.offsets[row + 1]
    shingle_bits = target.values.astype(np.int64) << _POSITION_BITS
    target_keys = np.sort(shingle_bits | position)
    source_keys = np.sort(source.values.astype(np.int64) << _POSITION_BITS | position)

    union = _distinct_counts(
        np.sort(np.concatenate([target_keys, source_keys])), size, width
    )
    intersection = (
        _distinct_counts(target_keys, size, width)
        + _distinct_counts(source_keys, size, width)
        - union
    )
    is_similar = (100 * intersection >= threshold_pct * union) & (
        position + width <= row_end
    )
    run_start, run_end = (
        np.flatnonzero(np.diff(is_similar, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )

    is_shared = target.values == source.values
    mismatches = np.flatnonzero(~is_shared)
    lower = np.maximum(mismatches - width + 1, row_start[mismatches])
    upper = np.minimum(mismatches + width, row_end[mismatches])
    is_shared[mismatches] = source_keys.searchsorted(
        shingle_bits[mismatches] | lower
    ) < source_keys.searchsorted(shingle_bits[mismatches] | upper)
    shared_positions = np.flatnonzero(is_shared)
    first = shared_positions[shared_positions.searchsorted(run_start)]
    last = shared_positions[shared_positions.searchsorted(run_end + width - 1) - 1]
    return row[first], first - row_start[first], last - row_start[first]


def count_distinct_shingles(
    shingles: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Count the distinct 32-bit ``shingles`` in the window at each start, considering only those at ``positions``."""
    return _distinct_counts(
        np.sort(shingles[positions].astype(np.int64) << _POSITION_BITS | positions),
        len(shingles),
        width,
    )


def shingle_count_bounds(
    shingles: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum distinct count over the windows that contain each 32-bit shingle."""
    starts = concat_ranges(
        shingles.offsets[:-1], np.maximum(shingles.lengths - width + 1, 0)
    )
    counts = count_distinct_shingles(
        shingles.values, np.arange(len(shingles.values)), width
    )[starts]
    min_counts, max_counts = (
        np.full(len(shingles.values) + width - 1, fill_value, np.int16)
        for fill_value in (width, 0)
    )
    min_counts[starts + width - 1] = max_counts[starts + width - 1] = counts
    return _sliding_extreme(np.minimum, min_counts, width), _sliding_extreme(
        np.maximum, max_counts, width
    )


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``width`` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _next_failing_index(predicate: np.ufunc, values: np.ndarray) -> np.ndarray:
    """For each value, return the index of the next one that fails ``predicate(later, value)``, or ``len(values)``."""
    sparse_table = [np.pad(values, (0, 1))]
    while 2 * (step := 1 << len(sparse_table) - 1) <= len(values):
        sparse_table.append(
            np.minimum(
                sparse_table[-1],
                np.concatenate([sparse_table[-1][step:], np.zeros(step, values.dtype)]),
            )
        )
    index = np.arange(1, len(values) + 1)
    for level in reversed(range(len(sparse_table))):
        index += predicate(sparse_table[level][index], values) * (1 << level)
    return index


def _distinct_counts(packed_keys: np.ndarray, size: int, width: int) -> np.ndarray:
    """Count the distinct shingles in the window at each start, given sorted, bit-packed (shingle, position) keys."""
    shingle = packed_keys >> _POSITION_BITS
    position = packed_keys & (1 << _POSITION_BITS) - 1
    first_window = np.maximum(position - width + 1, 0)
    first_window[1:] = np.maximum(
        first_window[1:], np.where(shingle[1:] == shingle[:-1], position[:-1] + 1, 0)
    )
    return np.cumsum(
        np.bincount(first_window, minlength=size + 1)
        - np.bincount(position + 1, minlength=size + 1)
    )[:size]
