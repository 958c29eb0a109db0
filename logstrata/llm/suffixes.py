"""Vectorized helpers for substring deduplication: anchor-based segmentation and longest previous factors.

A *window* is a fixed-length substring. Its *anchor* is its minimizer: the shorter substring with the lowest hash, taking
the leftmost on ties. Identical windows therefore have the same anchor at the same offset. A *segment* is a run of
consecutive windows that share one anchor occurrence, so all windows in a segment are distinct.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from logstrata.llm.arrays import sliding_uint64

# Scan text in chunks small enough to fit in the CPU cache and be indexed with 16 bits.
MAX_WINDOW = _CHUNK = 2**15
MIN_ANCHOR = 8

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Parallel arrays holding each segment's row index, window range ``[start, stop)`` and anchor hash."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Segments:
    """Group the windows of each text into segments. Windows never cross text boundaries."""
    n_windows = max(0, len(data) - window + 1)
    forced_splits = np.sort(np.concatenate([offsets, offsets - window + 1]))
    positions = np.arange(_CHUNK + window, dtype=np.uint32)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, n_windows, _CHUNK):
        hashes = _string_hashes(
            data[chunk_start : chunk_start + _CHUNK + window - 1], anchor_bytes
        )
        minimizers = (hashes >> 48).astype(np.uint32) << 16 | positions[: len(hashes)]
        for step in _doubling_steps(1, window - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        is_start = np.ones(len(minimizers), bool)
        np.not_equal(minimizers[1:], minimizers[:-1], out=is_start[1:])
        is_start[
            forced_splits[
                slice(
                    *forced_splits.searchsorted(
                        [chunk_start, chunk_start + len(is_start)]
                    )
                )
            ]
            - chunk_start
        ] = True
        local_starts = np.flatnonzero(is_start)
        starts.append(chunk_start + local_starts)
        anchors.append(hashes[minimizers[local_starts] & 0xFFFF])

    bounds = np.concatenate([*starts, [n_windows]])
    row = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] + window <= offsets[row + 1]
    columns = (
        row,
        bounds[:-1] - offsets[row],
        bounds[1:] - offsets[row],
        np.concatenate(anchors).view(np.int64),
    )
    return Segments(*[column[in_bounds] for column in columns])


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any earlier input suffix, capped at ``max_length``.

    ``starts`` must be in precedence order, each with at least ``max_length`` bytes remaining. In the suffix array, the
    best earlier match is the nearest suffix with a smaller position on either side (Crochemore and Ilie, 2008).
    """
    if not len(starts):
        return np.empty(0, np.int64)
    prefixes = sliding_window_view(data, max_length)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(max_length), len(starts), [None, pa.py_buffer(prefixes)]
    )
    suffix_array = pc.sort_indices(keys).to_numpy().astype(np.int64)
    prefixes = prefixes[suffix_array]
    mismatches = np.ones((len(starts) - 1, max_length + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[:, :max_length])
    lcp = mismatches.argmax(axis=1)

    factors = np.empty(len(starts), np.int64)
    left_lcp = _lcp_with_previous_smaller(suffix_array, lcp)
    right_lcp = _lcp_with_previous_smaller(suffix_array[::-1], lcp[::-1])[::-1]
    factors[suffix_array] = np.maximum(left_lcp, right_lcp)
    return factors


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding entry that has a smaller position, by pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    min_lcp = np.concatenate([[0], lcp])
    active = np.arange(1, len(positions))
    while len(
        active := active[
            (min_lcp[active] > 0) & (positions[pointers[active]] > positions[active])
        ]
    ):
        skipped = pointers[active]
        min_lcp[active], pointers[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            pointers[skipped],
        )
    return min_lcp


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = sliding_uint64(data)[:-7] * np.uint64(_HASH_MULTIPLIER)
    hashes ^= hashes >> 32
    for level, step in enumerate(_doubling_steps(8, length), 2):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 2**level + 1, 2**64))
            + hashes[step:]
        )
    return hashes


def _doubling_steps(span: int, target_span: int) -> list[int]:
    """Return the shifts that extend a sliding aggregate from ``span`` to ``target_span`` elements by doubling."""
    steps = []
    while span < target_span:
        steps.append(min(span, target_span - span))
        span += steps[-1]
    return steps
