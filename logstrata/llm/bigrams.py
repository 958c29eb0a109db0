"""Count bigrams in a corpus of word IDs and build each word's context from its neighbours.

Most bigrams are rare, so map-side aggregation barely reduces their number, and one row per bigram would cost far more
than the two integers it holds. They are therefore shuffled as one row per batch and bucket, with arrays of pairs and
counts. Each pair is packed into one integer, with the first word ID in the upper 32 bits.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logstrata.llm import arrays

BIGRAM_BUCKET_SCHEMA = (
    "bucket int, size bigint, pairs array<bigint>, counts array<bigint>"
)

# A word's context is a packed array of these records. Predecessor IDs are offset by n_words, so they follow successors.
NEIGHBOUR_DTYPE = np.dtype([("word", "<i4"), ("count", "<i8")])

_LEAST_BUCKETS, _PAIRS_PER_BUCKET = 1024, 2**19


def estimate_bucket_count(n_tokens: int) -> int:
    """Estimate the number of buckets needed for each one to fit in task memory, regardless of corpus size."""
    return max(_LEAST_BUCKETS, n_tokens // _PAIRS_PER_BUCKET)


def count_bigrams(word_ids: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Count bigrams in a circular sequence of word IDs, bucketing on both words to avoid skew from frequent words."""
    word_ids = word_ids.astype(np.int64, copy=False)
    pairs, counts = np.unique(np.roll(word_ids, 1) << 32 | word_ids, return_counts=True)
    return _bucket_bigrams(
        pairs, counts, arrays.mix64(pairs.view(np.uint64)), n_buckets
    )


def build_word_contexts(bigrams: DataFrame, n_words: int, n_buckets: int) -> DataFrame:
    """Return each ``word`` with its packed ``context`` of at most ``2 * n_words`` neighbours."""
    bidirectional = _partition_by_bucket(bigrams).mapInArrow(
        partial(_emit_both_directions, n_words, n_buckets), BIGRAM_BUCKET_SCHEMA
    )
    return _partition_by_bucket(bidirectional).mapInArrow(
        _pack_contexts, "word int, context binary"
    )


def _partition_by_bucket(bigrams: DataFrame) -> DataFrame:
    return bigrams.repartition("bucket").sortWithinPartitions("bucket")


def _bucket_bigrams(
    pairs: np.ndarray, counts: np.ndarray, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    # NumPy sorts narrow integer types in linear time.
    buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    offsets = arrays.run_offsets(buckets[order])
    return pa.record_batch(
        {
            "bucket": buckets[order[offsets[:-1]]].astype(np.int32),
            "size": np.diff(offsets),
            "pairs": arrays.list_array(pairs[order], offsets),
            "counts": arrays.list_array(counts[order], offsets),
        }
    )


def _sum_bigram_counts(
    batches: arrays.Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted distinct pairs and their total counts, a few complete buckets at a time."""
    for batch, _ in arrays.rebatch_by_group(
        batches, ["bucket"], _PAIRS_PER_BUCKET, "size"
    ):
        pairs, counts = (
            batch[name].flatten().to_numpy() for name in ("pairs", "counts")
        )
        order = np.argsort(pairs)
        offsets = arrays.run_offsets(pairs[order])
        yield pairs[order[offsets[:-1]]], arrays.row_sums(counts[order], offsets)


def _emit_both_directions(
    n_words: int, n_buckets: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for pairs, counts in _sum_bigram_counts(batches):
        bidirectional = np.concatenate([pairs, pairs << 32 | ((pairs >> 32) + n_words)])
        yield _bucket_bigrams(
            bidirectional, np.tile(counts, 2), bidirectional >> 32, n_buckets
        )


def _pack_contexts(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for pairs, counts in _sum_bigram_counts(batches):
        word_ids = (pairs >> 32).astype(np.int32)
        neighbours = np.empty(len(pairs), NEIGHBOUR_DTYPE)
        neighbours["word"], neighbours["count"] = pairs.astype(np.int32), counts
        offsets = arrays.run_offsets(word_ids)
        contexts = arrays.binary_array(
            neighbours.view(np.uint8), offsets * NEIGHBOUR_DTYPE.itemsize
        )
        yield pa.record_batch({"word": word_ids[offsets[:-1]], "context": contexts})
