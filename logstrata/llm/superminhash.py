"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logstrata.llm.arrays import (
    sliding_uint64,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    mix64,
)

SIGNATURE_SLOTS = 160

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, and the row offsets.

    Only ASCII letters are lowercased. A text shorter than ``width`` words yields one shingle, or none if it has no words.
    """
    word_hashes, offsets = _word_hashes(texts)
    counts = np.diff(offsets)
    # Zero-pad each text so that shingles never cross text boundaries and short texts still form a full shingle.
    padded_offsets = offsets + (width - 1) * np.arange(len(offsets))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = word_hashes
    combined = padded[: len(padded) - width + 1]
    for step in range(1, width):
        combined = combined * _GOLDEN_GAMMA + padded[step : step + len(combined)]
    counts = np.maximum(counts - width + 1, counts > 0)
    shingles = mix64(combined[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)

    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(row_sums(is_first[:-1], offsets))


def compute_signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``SIGNATURE_SLOTS`` bytes per set. The fraction of matching slots approximates Jaccard similarity.

    Each element generates its own permutation of the slots and a candidate value ``rank + fraction`` for the slot at
    each rank. Each slot keeps its minimum. No element ranks two slots first, so slots are negatively correlated and the
    estimate has lower variance than MinHash. A set terminates early once all its slots are filled, because later ranks
    cannot lower a minimum. The signature stores one random byte of each minimum.
    """
    min_values = np.full((len(offsets) - 1, SIGNATURE_SLOTS), _EMPTY, np.uint64)
    signature_offsets = offsets_to_row_indices(offsets) * SIGNATURE_SLOTS
    active_sets = np.flatnonzero(np.diff(offsets))
    sizes = np.diff(offsets)
    swaps = np.empty((0, len(elements)), np.uint8)
    for rank, salt in enumerate(
        _GOLDEN_GAMMA * np.arange(1, SIGNATURE_SLOTS + 1, dtype=np.uint64)
    ):
        if not len(active_sets):
            break
        hashes = mix64(elements + salt)
        swap_indices = (
            ((hashes >> 40) * np.uint64(SIGNATURE_SLOTS - rank)) >> 24
        ).astype(np.uint8) + np.uint8(rank)
        values = (hashes & np.uint64(2**40 - 1)) | np.uint64(rank << 40)
        np.minimum.at(
            min_values.reshape(-1),
            signature_offsets + _permuted_values_at(swap_indices, swaps),
            values,
        )
        swaps = np.vstack([swaps, swap_indices])

        has_empty_slots = min_values[active_sets].max(axis=1) == _EMPTY
        if not has_empty_slots.all():
            keep_mask = np.repeat(has_empty_slots, sizes[active_sets])
            active_sets = active_sets[has_empty_slots]
            elements = elements[keep_mask]
            signature_offsets = signature_offsets[keep_mask]
            swaps = swaps.compress(keep_mask, axis=1)
    return min_values.astype(np.uint8)


def _permuted_values_at(indices: np.ndarray, swaps: np.ndarray) -> np.ndarray:
    """Return the values at ``indices`` in a partial Fisher-Yates shuffle by replaying its swaps in reverse."""
    indices = indices.copy()
    for rank in reversed(range(len(swaps))):
        indices[indices == swaps[rank]] = rank
    return indices


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), "", " ")
    )
    boundaries = np.flatnonzero(
        np.diff((data != 0x20) & (data - 0x09 >= 5), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    # Read words in 8-byte blocks; the shift discards any bytes past the end of the word.
    n_blocks = (ends - starts + 7) // 8
    block_offsets = lengths_to_offsets(n_blocks)
    byte_positions = np.repeat(starts - 8 * block_offsets[:-1], n_blocks) + np.arange(
        0, 8 * block_offsets[-1], 8
    )
    remaining = (np.repeat(ends, n_blocks) - byte_positions).astype(np.uint64)
    blocks = sliding_uint64(data)[byte_positions] << (64 - 8 * np.minimum(remaining, 8))
    return row_sums(
        mix64(blocks + remaining * _GOLDEN_GAMMA), block_offsets
    ), np.searchsorted(starts, offsets)
