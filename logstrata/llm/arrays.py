"""Executor-side helpers for ragged arrays, stored as flat values and ``offsets`` (row starts plus the total length)."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row; 0 for an empty row. For boolean input, count the true values."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window starting at each position as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string or binary array without nulls."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), list_offsets(lists)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the row offsets into ``lists.flatten()``."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def binary_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow binary or string array from bytes and offsets."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_bounds(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` row bounds for chunks of up to ``max_size`` values. A longer row gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def rebatch_by_text_size(
    batches: Batches, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``text``, to bound a task's memory usage."""
    for batch in batches:
        for start, stop in chunk_bounds(flatten_bytes(batch["text"])[1], target_bytes):
            yield batch[start:stop]


def rebatch_by_group(
    batches: Batches,
    key_columns: Sequence[str],
    target_size: int,
    weight_column: str | None = None,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by a numeric key without splitting groups, yielding each batch with its group offsets.

    Each batch has a row count, or sum of ``weight_column`` if given, of about ``target_size``. This lets many small
    groups be processed together.
    """

    def get_group_offsets(rows: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*[rows[name].to_numpy() for name in key_columns])

    def split_batch(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        cumulative_sizes = (
            lengths_to_offsets(rows[weight_column].to_numpy())[offsets]
            if weight_column
            else offsets
        )
        for start, stop in chunk_bounds(cumulative_sizes, target_size):
            yield rows[offsets[start] : offsets[stop]], offsets[
                start : stop + 1
            ] - offsets[start]

    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = get_group_offsets(rows)
        pending = [rows[offsets[-2] :]]
        yield from split_batch(rows, offsets[:-1])
    for rows in pending:
        yield from split_batch(rows, get_group_offsets(rows))
