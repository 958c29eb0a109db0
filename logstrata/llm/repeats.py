"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

A global suffix array would be many times the size of the corpus. Identical windows have identical anchors (see
``suffixes``), so suffixes can be partitioned by anchor into many small suffix arrays without missing a match:

1. Count anchors. A segment with a unique anchor cannot be a duplicate, so its text skips the comparison.
2. Shuffle the remaining segments by anchor, keeping only the earliest of any identical segments.
3. Split hot anchors, such as those from boilerplate lines, by re-segmenting with longer anchors.
4. Sort the suffixes in each task. A window is a first occurrence if its LPF is shorter than the window.
5. Remove the windows that are not first occurrences from each document.

Hashes are only used for partitioning and matching compares the actual bytes, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.llm.arrays import (
    Batches,
    binary_array,
    flatten_bytes,
    flatten_values,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    chunk_bounds,
    concat_ranges,
    row_sums,
    run_offsets,
    rebatch_by_text_size,
    rebatch_by_group,
)
from logstrata.llm.corpus import dedup_by_id, text_or_empty
from logstrata.llm.suffixes import (
    MAX_WINDOW,
    MIN_ANCHOR,
    find_segments,
    longest_previous_factors,
)
from logstrata.llm.workspace import workspace
from logstrata.operators.lookup import lookup_join
from logstrata.operators.relational import union_all
from logstrata.sources.scratch import Scratch, materialize

SEGMENTS_PER_ANCHOR = 1024

_TEXT_BYTES = 2**20
_SORTED_BYTES = 2**17
_RUNS_PER_BATCH = 2**16

_RUNS = "doc_id bigint, start int, stop int"
_SEGMENTS = "anchor bigint, doc_id bigint, start int, text binary"
_CUT = {
    "n_bytes": "bigint",
    "n_removed": "bigint",
    "spans": "array<struct<start:int, end:int>>",
    "kept": "binary",
}


def find_repeats(
    docs: DataFrame, min_bytes: int = 100, anchor_bytes: int = 32
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, the removed byte ``spans`` and the ``kept`` bytes per document.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also starts earlier, either
    in the same document or in one with a lower id. Matches may overlap but never cross document boundaries.
    ``anchor_bytes`` does not affect the result; increase it if substrings of that length often match by chance.

    Null text is treated as empty, and rows are deduplicated by id (see ``dedup_by_id``). Rows with a null id cannot be
    ordered, so they are left intact and excluded from matching. Other columns are ignored, and empty input returns
    no rows.
    """
    docs = dedup_by_id(docs.select("doc_id", "text"))
    return _remove_repeated_spans(
        docs.select(*_id_and_bytes()), min_bytes, anchor_bytes, whole_characters=False
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, anchor_bytes: int = 32
) -> DataFrame:
    """Remove the duplicate spans reported by ``find_repeats`` from ``text``, preserving all other columns.

    A character is only removed if all its bytes are in a duplicate span, so the text remains valid UTF-8. Null text
    stays null. Documents that become empty or whitespace-only as a result of the removal are dropped.
    """
    docs = dedup_by_id(docs)
    # Truncate the text in the passthrough struct; it is only needed to preserve nulls.
    passthrough = (
        F.struct("*").withField("text", F.substring("text", 1, 0)).alias("row")
    )
    deduped = _remove_repeated_spans(
        docs.select(*_id_and_bytes(), passthrough),
        min_bytes,
        anchor_bytes,
        whole_characters=True,
    )
    text = F.concat("row.text", F.col("kept").cast("string"))
    remaining = deduped.filter(
        (F.col("n_removed") == 0) | (F.btrim(text, F.lit(" \t\n\v\f\r")) != "")
    )
    return remaining.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _id_and_bytes() -> list:
    return [F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")]


def _remove_repeated_spans(
    rows: DataFrame, window: int, anchor: int, whole_characters: bool
) -> DataFrame:
    if not MIN_ANCHOR <= window <= MAX_WINDOW:
        raise ValueError(
            f"repeats must have between {MIN_ANCHOR} and {MAX_WINDOW} bytes"
        )
    anchor = min(max(anchor, MIN_ANCHOR), window)
    texts = rows.filter(F.isnotnull("doc_id")).select("doc_id", "text")
    with workspace(rows.sparkSession) as scratch:
        by_anchor = texts.mapInArrow(
            partial(_extract_anchors, window, anchor), f"{_RUNS}, anchor bigint"
        ).groupBy("anchor")
        unique_runs = by_anchor.agg(
            F.count("*").alias("n"),
            *[F.min(name).alias(name) for name in ("doc_id", "start", "stop")],
        )
        unique_runs = scratch.store(
            _merge_runs_by_document(unique_runs.filter("n = 1"))
        )

        candidates = texts.join(unique_runs, "doc_id", "left").mapInArrow(
            partial(_extract_candidate_segments, window, anchor), _SEGMENTS
        )
        segments = _split_hot_anchors(
            scratch, candidates, window, [(anchor + 3 * window) // 4, window]
        )
        segments = segments.repartition("anchor").sortWithinPartitions("anchor")
        first_occurrences = segments.mapInArrow(
            partial(_find_first_occurrences, window), _RUNS
        )
        first_occurrences = materialize(
            _merge_runs_by_document(
                first_occurrences.union(
                    unique_runs.select(
                        "doc_id", F.inline(F.arrays_zip("start", "stop"))
                    )
                )
            )
        )

    schema = (
        rows.drop("text")
        .withColumns({name: F.lit(None).cast(dtype) for name, dtype in _CUT.items()})
        .schema
    )
    # Salt the join key so that rows with a null id do not all land in one partition.
    salted = rows.withColumn("spread", F.coalesce("doc_id", F.xxhash64("text")))
    joined = salted.join(
        first_occurrences.withColumn("spread", F.col("doc_id")),
        ["doc_id", "spread"],
        "left",
    ).drop("spread")
    return joined.mapInArrow(
        partial(_remove_repeats_from_batches, window, whole_characters), schema
    )


def _split_hot_anchors(
    scratch: Scratch, segments: DataFrame, window: int, anchor_lengths: list[int]
) -> DataFrame:
    """Keep the earliest copy of each segment and split anchors with more than ``SEGMENTS_PER_ANCHOR`` segments.

    The limit can always be met because an anchor as long as the window has only one distinct segment.
    """
    earliest = segments.groupBy("anchor", "text").agg(
        F.min(F.struct("doc_id", "start")).alias("place")
    )
    segments = scratch.store(earliest.select("anchor", "place.*", "text"))
    if not anchor_lengths:
        return segments
    counts = segments.groupBy("anchor").count()
    hot_anchors, n_hot_anchors = scratch.store_counted(
        counts.filter(F.col("count") > SEGMENTS_PER_ANCHOR)
    )
    if not n_hot_anchors:
        return segments
    flagged = lookup_join(
        segments, hot_anchors, ["anchor"], spread_by=["doc_id", "start"]
    )
    resegmented = flagged.filter("count IS NOT NULL").mapInArrow(
        partial(_extract_segments, window, anchor_lengths[0]), _SEGMENTS
    )
    split_segments = _split_hot_anchors(
        scratch, resegmented, window, anchor_lengths[1:]
    )
    return union_all(flagged.filter("count IS NULL").drop("count"), split_segments)


def _merge_runs_by_document(runs: DataFrame) -> DataFrame:
    """Sort and merge window runs, returning one row per ``doc_id`` with ``start`` and ``stop`` arrays."""

    def merge_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, ["doc_id"], _RUNS_PER_BATCH):
            rows = offsets_to_row_indices(offsets)
            starts = batch["start"].to_numpy()
            stops = batch["stop"].to_numpy()
            order = np.argsort(rows << 32 | starts)
            rows, starts, stops = _merged(rows, starts[order], stops[order])
            bounds = run_offsets(rows)
            list_columns = {
                "start": list_array(starts, bounds),
                "stop": list_array(stops, bounds),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(offsets[:-1]), **list_columns}
            )

    partitioned = (
        runs.select("doc_id", "start", "stop")
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return partitioned.mapInArrow(
        merge_partition, "doc_id bigint, start array<int>, stop array<int>"
    )


def _extract_anchors(
    window: int, anchor: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES):
        segments = find_segments(*flatten_bytes(batch["text"]), window, anchor)
        runs = _build_runs_batch(
            batch["doc_id"].take(segments.row), segments.start, segments.stop
        )
        yield runs.append_column("anchor", pa.array(segments.anchor))


def _extract_candidate_segments(
    window: int, anchor: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield segments for the windows outside each document's unique-anchor runs."""
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES):
        rows, starts, stops = _find_gaps(batch, window)
        gap_texts = _substrings(batch["text"], rows, starts, stops + window - 1)
        columns = {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "text": gap_texts,
        }
        yield from _extract_segments(window, anchor, [pa.record_batch(columns)])


def _extract_segments(
    window: int, anchor: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield segments and their bytes from text fragments, each located at offset ``start`` in its document."""
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES):
        segments = find_segments(*flatten_bytes(batch["text"]), window, anchor)
        for chunk_start, chunk_stop in chunk_bounds(
            lengths_to_offsets(segments.stop - segments.start + window), _TEXT_BYTES
        ):
            rows, starts, stops, anchors = (
                column[chunk_start:chunk_stop] for column in segments
            )
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "doc_id": batch["doc_id"].take(rows),
                    "start": (batch["start"].to_numpy()[rows] + starts).astype(
                        np.int32
                    ),
                    "text": _substrings(
                        batch["text"], rows, starts, stops + window - 1
                    ),
                }
            )


def _find_first_occurrences(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows whose longest previous factor is shorter than ``window``."""
    sized_batches = (
        batch.append_column("size", pa.array(np.diff(flatten_bytes(batch["text"])[1])))
        for batch in batches
    )
    for batch, group_offsets in rebatch_by_group(
        sized_batches, ["anchor"], _SORTED_BYTES, "size"
    ):
        corpus_order = np.lexsort([batch["start"], batch["doc_id"]])
        batch = batch.take(corpus_order)
        data, offsets = flatten_bytes(batch["text"])
        n_windows = np.diff(offsets) - window + 1
        suffixes = concat_ranges(offsets[:-1], n_windows)
        # Skip the suffix sort for anchors with a single segment, since there is nothing to compare against.
        is_first = np.repeat(
            np.diff(group_offsets)[offsets_to_row_indices(group_offsets)[corpus_order]]
            == 1,
            n_windows,
        )
        is_first[~is_first] = (
            longest_previous_factors(data, suffixes[~is_first], window) < window
        )
        rows = offsets_to_row_indices(lengths_to_offsets(n_windows))[is_first]
        starts = suffixes[is_first] + (batch["start"].to_numpy() - offsets[:-1])[rows]
        rows, starts, stops = _merged(rows, starts, starts + 1)
        yield _build_runs_batch(batch["doc_id"].take(rows), starts, stops)


def _remove_repeats_from_batches(
    window: int, whole_characters: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        rows, starts, stops = _find_gaps(batch, window)
        rows, starts, ends = _merged(rows, starts, stops + window - 1)
        starts, ends = offsets[rows] + starts, offsets[rows] + ends
        if whole_characters:
            is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
            for _ in range(3):
                starts, ends = (
                    starts + is_continuation_byte[starts],
                    ends - is_continuation_byte[ends],
                )

        # These boundaries split the batch's bytes into alternating kept and removed ranges.
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        kept_bytes = data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        n_removed = row_sums(ends - starts, span_offsets)
        spans = [
            (positions - offsets[rows]).astype(np.int32) for positions in (starts, ends)
        ]
        spans = list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
        )
        passthrough = batch.drop_columns(["text", "start", "stop"])
        new_columns = [
            np.diff(offsets),
            n_removed,
            spans,
            binary_array(kept_bytes, offsets - lengths_to_offsets(n_removed)),
        ]
        yield pa.record_batch(
            [*passthrough.columns, *new_columns], [*passthrough.column_names, *_CUT]
        )


def _find_gaps(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and stop of each window range not covered by the input runs, skipping null ids."""
    (run_starts, bounds), (run_stops, _) = flatten_values(
        batch["start"]
    ), flatten_values(batch["stop"])
    n_windows = np.where(
        batch["doc_id"].is_valid(),
        np.diff(flatten_bytes(batch["text"])[1]) - window + 1,
        0,
    )
    starts = np.insert(run_stops, bounds[:-1], 0)
    stops = np.insert(run_starts, bounds[1:], n_windows)
    rows = offsets_to_row_indices(bounds + np.arange(len(bounds)))
    non_empty = starts < stops
    return rows[non_empty], starts[non_empty], stops[non_empty]


def _merged(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping runs. Within each row, both starts and stops must be in ascending order."""
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > stops[:-1])
    return rows[is_boundary[:-1]], starts[is_boundary[:-1]], stops[is_boundary[1:]]


def _substrings(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    return binary_array(
        data[concat_ranges(offsets[rows] + starts, stops - starts)],
        lengths_to_offsets(stops - starts),
    )


def _build_runs_batch(
    doc_ids: pa.Array, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
        }
    )
