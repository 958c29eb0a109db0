"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. Compute a signature for each document in one pass. Documents with identical shingle sets collapse into one node.
2. Connect documents that share a band and have enough matching signature slots into candidate groups.
3. Shuffle texts by candidate group, verify edges on the full shingle sets and find the connected components.

Buckets and candidate groups have no size cap; ``linking`` distributes large ones across tasks. A large group of pages
that only share a template is split by prefix filtering on their rarest shingles, which avoids comparing all its pairs.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstrata.llm import arrays
from logstrata.llm.corpus import select_id_and_text, dedup_by_id
from logstrata.llm.linking import build_similarity_edges, build_candidate_edges
from logstrata.llm.superminhash import SIGNATURE_SLOTS, shingle_sets, compute_signatures
from logstrata.llm.union_find import find_connected_components
from logstrata.llm.workspace import workspace
from logstrata.operators.lookup import lookup_join
from logstrata.operators.relational import union_all
from logstrata.sources.scratch import Scratch, materialize

# Maximum false-negative rate of banding for a pair exactly at the threshold. The signature check allows a tenth of this.
MISS_PROBABILITY = 1e-5

SIGNATURES_PER_BLOCK = 512
TEXT_BYTES_PER_BLOCK = 2**17

_TEXT_BYTES = 4 * 2**20
_SKETCH = "doc_id bigint, n_shingles bigint, fingerprint binary, signature binary"
_SHINGLES = "node bigint, size bigint, shingle bigint"


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents match if the Jaccard similarity of their word shingle sets is at least ``threshold``; shingles are compared
    by 64-bit hashes. ``component_id`` is the lowest id in the connected component, and that document is ``kept``.

    ASCII letters are lowercased, and full texts are compared. A text with too few words forms a single shingle. Null
    and empty texts never match. Rows with the same id count as one document (see ``dedup_by_id``). A row with a null id
    never matches, has a null component and is kept. Other columns are ignored, and empty input produces no rows.
    """
    return _find_duplicate_groups(
        dedup_by_id(docs.select("doc_id", "text")), shingle_words, threshold
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` keeps, with all their columns."""
    docs = dedup_by_id(docs)
    duplicates = (
        _find_duplicate_groups(docs, shingle_words, threshold)
        .filter("NOT kept")
        .select("doc_id", "kept")
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    return (
        lookup_join(rows, duplicates, ["doc_id"], spread_by=["row.text"])
        .filter("kept IS NULL")
        .select("row.*")
    )


def choose_rows_per_band(threshold: float) -> int:
    """Return the largest band size whose false-negative rate at the threshold is within ``MISS_PROBABILITY``, or 1."""
    valid_sizes = (
        rows
        for rows in range(1, SIGNATURE_SLOTS + 1)
        if (1 - threshold**rows) ** (SIGNATURE_SLOTS // rows) <= MISS_PROBABILITY
    )
    return max(valid_sizes, default=1)


def min_signature_matches(threshold: float) -> int:
    """Return a high-probability lower bound on the number of matching signature slots for a pair at the threshold."""
    binomial_pmf = (
        comb(SIGNATURE_SLOTS, n)
        * threshold**n
        * (1 - threshold) ** (SIGNATURE_SLOTS - n)
        for n in range(SIGNATURE_SLOTS + 1)
    )
    return sum(cdf <= MISS_PROBABILITY / 10 for cdf in accumulate(binomial_pmf))


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    docs = select_id_and_text(docs)
    with workspace(docs.sparkSession) as scratch:
        sketches = scratch.store(
            docs.mapInArrow(partial(_compute_sketches, shingle_words), _SKETCH)
        )
        distinct_sets = sketches.dropna(subset=["fingerprint"]).groupBy(
            "fingerprint", "signature"
        )
        distinct_sets = scratch.store(
            distinct_sets.agg(
                F.min("doc_id").alias("node"), F.count("*").alias("copies")
            )
        )

        candidate_groups = _find_candidate_groups(
            scratch, distinct_sets, threshold
        ).toDF("node", "group")
        texts = docs.dropna(subset="doc_id").toDF("node", "text")
        candidates = lookup_join(
            texts, candidate_groups, ["node"], spread_by=["node"]
        ).dropna(subset="group")
        verified = _verify_candidates(
            scratch,
            candidates,
            shingle_words,
            Fraction(threshold).limit_denominator(10**6),
        )

        duplicate_groups = distinct_sets.join(verified, "node", "left").filter(
            "copies > 1 OR component < node"
        )
        duplicate_groups = scratch.store(
            duplicate_groups.select(
                "fingerprint", F.coalesce("component", "node").alias("component")
            )
        )
        component = F.coalesce("component", "doc_id")
        result_columns = component.alias("component_id"), component.eqNullSafe(
            F.col("doc_id")
        ).alias("kept")
        sizes = sketches.drop("signature")
        is_unmatchable = F.isnull("fingerprint")
        assigned = union_all(
            lookup_join(
                sizes.filter(~is_unmatchable), duplicate_groups, ["fingerprint"]
            ),
            sizes.filter(is_unmatchable),
        )
        return materialize(assigned.select("doc_id", "n_shingles", *result_columns))


def _compute_sketches(
    shingle_words: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    """Compute each shingle set's size, signature and 128-bit fingerprint (null for an empty set or a null id)."""
    for batch in arrays.rebatch_by_text_size(batches, _TEXT_BYTES):
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        sizes = np.diff(offsets)
        row_indices = np.arange(len(offsets))
        hash_sums = np.column_stack(
            [
                arrays.row_sums(hashes, offsets)
                for hashes in (shingles, arrays.mix64(shingles))
            ]
        )
        is_unmatchable = (sizes == 0) | np.array(batch["doc_id"].is_null())
        fingerprints = arrays.binary_array(hash_sums, 16 * row_indices).take(
            pa.array(row_indices[:-1], mask=is_unmatchable)
        )
        signatures = arrays.binary_array(
            compute_signatures(shingles, offsets), SIGNATURE_SLOTS * row_indices
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": fingerprints,
                "signature": signatures,
            }
        )


def _find_candidate_groups(
    scratch: Scratch, distinct_sets: DataFrame, threshold: float
) -> DataFrame:
    band_size = choose_rows_per_band(threshold)
    bands = [
        F.xxhash64(F.lit(pos), F.substring("signature", pos, band_size))
        for pos in range(1, SIGNATURE_SLOTS - band_size + 2, band_size)
    ]
    members = distinct_sets.select(
        F.explode(F.array(*bands)).alias("group"), "node", F.lit(1).alias("weight")
    )
    comparer = partial(_signature_comparer, min_signature_matches(threshold))
    edges = build_candidate_edges(
        scratch,
        members,
        distinct_sets.select("node", "signature"),
        comparer,
        SIGNATURES_PER_BLOCK,
    )
    return find_connected_components(scratch, edges)


def _verify_candidates(
    scratch: Scratch, candidates: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``node`` and ``component`` for candidates (``node``, ``text``, ``group``) that pass the exact Jaccard check."""
    # The fixed per-row overhead limits the number of very short texts in a block.
    candidates = scratch.store(
        candidates.withColumn("weight", F.octet_length("text") + 512)
    )
    members = candidates.drop("text")
    texts = candidates.select("node", "text")

    def regroup(large_groups: DataFrame) -> DataFrame:
        shingles = texts.join(large_groups, "node", "left_semi").mapInArrow(
            partial(_explode_shingles, shingle_words), _SHINGLES
        )
        subgroups = find_connected_components(
            scratch, _prefix_filter_edges(scratch, scratch.store(shingles), threshold)
        )
        return large_groups.join(subgroups.toDF("node", "group"), "node")

    comparer = partial(_jaccard_comparer, shingle_words, threshold)
    return find_connected_components(
        scratch,
        build_similarity_edges(
            scratch, members, texts, comparer, TEXT_BYTES_PER_BLOCK, regroup
        ),
    )


def _explode_shingles(
    shingle_words: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches, _TEXT_BYTES):
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        row_indices = arrays.offsets_to_row_indices(offsets)
        columns = [
            batch["node"].take(row_indices),
            np.diff(offsets)[row_indices],
            shingles.view(np.int64),
        ]
        yield pa.record_batch(columns, ["node", "size", "shingle"])


def _prefix_filter_edges(
    scratch: Scratch, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build edges that keep every similar pair connected, using the prefix filter of Xiao, Wang, Lin and Yu (2008).

    Each set's shingles are ranked by descending frequency. In both sets of a pair, the rank of the rarest shared shingle
    is at least the overlap size, which for a similar pair is at least t of the larger set and 2t / (1 + t) of the smaller.
    """
    shared_shingles = scratch.store(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("count"), "shingle"))
        .cast("long")
    )
    ranked = (
        lookup_join(shingles, shared_shingles, ["shingle"])
        .dropna(subset="count")
        .withColumn("rank", rank)
    )

    def is_in_prefix(min_overlap: Fraction) -> Column:
        return (
            F.col("rank") * min_overlap.denominator
            >= F.col("size") * min_overlap.numerator
        )

    probe_prefix = scratch.store(ranked.filter(is_in_prefix(threshold)))
    prefix_index = (
        probe_prefix.filter(is_in_prefix(2 * threshold / (1 + threshold)))
        .groupBy("shingle")
        .agg(F.min("node").alias("target"))
    )
    edges = lookup_join(
        probe_prefix, scratch.store(prefix_index), ["shingle"]
    ).selectExpr("node AS source", "target")
    return edges.filter("source != target")


def _signature_comparer(least: int, batch: pa.RecordBatch) -> Callable:
    slots = arrays.flatten_bytes(batch["signature"])[0].reshape(-1, SIGNATURE_SLOTS)
    return (
        lambda left, right: (slots[left] == slots[right]).sum(axis=1, dtype=np.uint8)
        >= least
    )


def _jaccard_comparer(
    shingle_words: int, threshold: Fraction, batch: pa.RecordBatch
) -> Callable:
    shingles, offsets = shingle_sets(batch["text"], shingle_words)
    sizes = np.diff(offsets)
    shingle_ids = np.unique(shingles, return_inverse=True)[1]
    index_keys = arrays.offsets_to_row_indices(offsets) * len(shingle_ids) + shingle_ids

    # Each shingle flips one bit of its set's bitmap, so Hamming distance is a lower bound on the symmetric difference.
    width = 1 + len(shingles) // (16 * len(sizes))
    bitmaps = np.zeros(len(sizes) * width, np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        arrays.offsets_to_row_indices(offsets) * width + shingle_ids % width,
        np.uint64(1) << (shingles & 63),
    )
    bitmaps = bitmaps.reshape(-1, width)

    def meets_threshold(diff_size: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (total_size - diff_size) * threshold.denominator >= (
            total_size + diff_size
        ) * threshold.numerator

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        total_size = sizes[left] + sizes[right]
        is_match = meets_threshold(
            np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
                axis=1, dtype=np.int64
            ),
            total_size,
        )
        left = left[is_match]
        right = right[is_match]
        total_size = total_size[is_match]
        probe_keys = (
            np.repeat(left * len(shingle_ids), sizes[right])
            + shingle_ids[arrays.concat_ranges(offsets[right], sizes[right])]
        )
        is_shared = (
            index_keys.take(np.searchsorted(index_keys, probe_keys), mode="clip")
            == probe_keys
        )
        is_match[is_match] = meets_threshold(
            total_size
            - 2 * arrays.row_sums(is_shared, arrays.lengths_to_offsets(sizes[right])),
            total_size,
        )
        return is_match

    return is_similar
