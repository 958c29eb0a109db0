"""A class-based bigram language model (Brown et al., 1992) for scoring documents by perplexity.

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

A text is tokenized into ASCII-lowercased words plus one end token, represented by the empty string. Every training
token is counted. Frequent words are clustered individually. Rare words have too few neighbours for that, so they are
hashed into suffix buckets (column ``pool``) that are clustered with the words; this also gives unseen words a class.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.llm import arrays
from logstrata.llm.bigrams import (
    BIGRAM_BUCKET_SCHEMA,
    estimate_bucket_count,
    count_bigrams,
    build_word_contexts,
)
from logstrata.llm.corpus import select_id_and_text
from logstrata.llm.exchange import exchange_classes
from logstrata.llm.workspace import workspace
from logstrata.operators.lookup import salted_lookup_join
from logstrata.operators.relational import union_all
from logstrata.sources.scratch import materialize

# Broadcast counts for all clustered words, plus short words up to this total. The remaining counts are joined.
BROADCAST_WORDS, _BROADCAST_WORD_BYTES = 2**19, 64

# Clustering operates on word IDs. Each ID represents the end token (ID 0), a suffix bucket or a frequent word.
_POOLS, _ENDING_BYTES = 1024, 3
_TEXT_BYTES = 8 * 2**20

_PARTIAL_SCORES = """
doc_id bigint, n_tokens bigint, n_known bigint, count_term double, class_term double,
other_words array<struct<word:string, times:bigint>>
"""


@dataclass(frozen=True)
class ClassModel:
    """A model returned by ``train_class_model``. Its materialized ``counts`` persist until the application ends."""

    counts: DataFrame
    frequent: Broadcast
    n_clustered: int
    classes: np.ndarray
    transitions: np.ndarray
    words_per_class: np.ndarray
    smoothing: float

    @property
    def train_tokens(self) -> int:
        """The number of tokens that the model was trained on."""
        return round(self.transitions.sum())

    def transition_probabilities(self) -> np.ndarray:
        """Return P(column class | row class), smoothing each row with one pseudocount per class, distributed by class size."""
        sizes = self.transitions.sum(axis=1)
        n_classes = len(self.transitions)
        priors = (sizes + 1) / (sizes.sum() + n_classes)
        return (self.transitions + n_classes * priors) / (sizes + n_classes)[:, None]

    def word_classes(self) -> DataFrame:
        """Return every training ``word`` with its ``count`` and ``word_class``."""
        frequent = self.frequent
        n_clustered = self.n_clustered
        classes = self.classes

        def classify(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word_ids = _assign_word_ids(
                    batch["word"], _ranks(batch["word"], frequent.value), n_clustered
                )
                yield batch.append_column(
                    "word_class", pa.array(classes[word_ids], pa.int32())
                )

        return self.counts.select("word", "count").mapInArrow(
            classify, "word string, count bigint, word_class int"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and three scores per row, including duplicates and null IDs.

        ``score`` is the log10 probability of the whole text and ``perplexity`` is per token. ``base_score`` is the score
        of a unigram model with the same smoothing. Null or empty text consists of just the end token. Within a class,
        ``smoothing`` is added to each word's count, and the same pseudocount is reserved for one unseen word. Other
        columns are ignored, and empty input returns no rows.
        """
        # A token's log probability is the sum of a word count term and a class transition term.
        class_totals = self.transitions.sum(axis=1) + self.smoothing * (
            self.words_per_class + 1
        )
        class_terms = np.log10(self.transition_probabilities() / class_totals)
        scorer = partial(
            _compute_partial_scores,
            self.frequent,
            self.n_clustered,
            self.classes,
            class_terms,
            self.smoothing,
        )
        scored = select_id_and_text(docs).mapInArrow(scorer, _PARTIAL_SCORES)
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

        # Hot keys are still possible here: words too long to broadcast, or words that were rare only in training.
        other_counts = salted_lookup_join(
            scored.select("row", F.inline("other_words")),
            self.counts,
            ["word"],
            spread_by=["row"],
        )
        count_term = (F.col("times") * F.log10(F.col("count") + self.smoothing)).alias(
            "count_term"
        )
        known = other_counts.filter("count IS NOT NULL").select(
            "row", F.col("times").alias("n_known"), count_term
        )
        partial_scores = union_all(scored.drop("other_words"), known)
        sums = [
            F.sum(name).alias(name)
            for name in ("n_tokens", "n_known", "count_term", "class_term")
        ]
        totals = partial_scores.groupBy("row").agg(
            F.max("doc_id").alias("doc_id"), *sums
        )

        n_tokens = F.col("n_tokens")
        count_term = F.col("count_term") + (n_tokens - F.col("n_known")) * math.log10(
            self.smoothing
        )
        unigram_total = self.train_tokens + self.smoothing * (
            self.words_per_class.sum() + 1
        )
        score = count_term + F.col("class_term")
        return totals.select(
            "doc_id",
            "n_tokens",
            "n_known",
            (count_term - n_tokens * math.log10(unigram_total)).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )


def train_class_model(
    docs: DataFrame,
    n_classes: int = 48,
    clustered_words: int | None = None,
    min_count: int = 20,
    sweeps: int = 3,
    smoothing: float = 0.1,
) -> ClassModel:
    """Train a model on all texts, including duplicate rows. With empty input, the model treats all tokens as unseen.

    Words seen at least ``min_count`` times are clustered individually, limited to the top ``clustered_words`` if set.
    """
    if n_classes < 2 or smoothing <= 0:
        raise ValueError("a model needs two classes and some smoothing")
    texts = select_id_and_text(docs).select("text")
    with workspace(docs.sparkSession) as scratch:
        counts = texts.mapInArrow(
            _count_words, "word string, pool int, count bigint"
        ).groupBy("word", "pool")
        counts = materialize(counts.agg(F.sum("count").alias("count")))
        top_words, n_clustered = _select_frequent_words(
            counts, min_count, clustered_words
        )
        frequent = docs.sparkSession.sparkContext.broadcast(top_words)
        n_word_ids = _POOLS + n_clustered

        suffix_stats = (
            counts.groupBy("pool")
            .agg(F.count("*").alias("count"), F.sum("count").alias("tokens"))
            .toArrow()
        )
        n_buckets = estimate_bucket_count(sum(suffix_stats["tokens"].to_pylist()))
        bigrams = texts.mapInArrow(
            partial(_count_batch_bigrams, frequent, n_clustered, n_buckets),
            BIGRAM_BUCKET_SCHEMA,
        )
        contexts = build_word_contexts(bigrams, n_word_ids, n_buckets)
        classes, transitions = exchange_classes(
            scratch, contexts, n_word_ids, n_classes, sweeps
        )

    suffix_bucket_sizes = np.bincount(
        suffix_stats["pool"], suffix_stats["count"], _POOLS
    ) - np.bincount(top_words["pool"][:n_clustered], None, _POOLS)
    words_per_id = np.concatenate([suffix_bucket_sizes, np.ones(n_clustered)])
    # The end token has ID 0 even if it is among the frequent words.
    classes[_POOLS:][top_words["pool"].to_numpy()[:n_clustered] == 0] = 0
    words_per_class = np.bincount(classes, words_per_id, n_classes)
    return ClassModel(
        counts, frequent, n_clustered, classes, transitions, words_per_class, smoothing
    )


def _select_frequent_words(
    counts: DataFrame, min_count: int, clustered_words: int | None
) -> tuple[pa.Table, int]:
    """Return the words to broadcast, most frequent first, and the number to cluster individually.

    Rarer words fill the rest of ``BROADCAST_WORDS``. The cutoff comes from a histogram to avoid a large sort. Long
    words are keyed by a space followed by their digest, which cannot collide with a real word.
    """
    is_short = F.octet_length("word") <= _BROADCAST_WORD_BYTES
    is_frequent = F.col("count") >= min_count
    key = F.when(is_short, F.col("word")).otherwise(
        F.concat(F.lit(" "), F.sha2("word", 256))
    )
    candidates = counts.filter(is_short | is_frequent).withColumn("word", key)
    count_bin = F.floor(16 * F.log2("count"))
    histogram = sorted(
        candidates.groupBy(count_bin)
        .agg(F.count("*"), F.count_if(is_frequent))
        .collect(),
        reverse=True,
    )
    n_frequent = sum(n for _, _, n in histogram)
    n_clustered = (
        n_frequent if clustered_words is None else min(clustered_words, n_frequent)
    )
    n_selected, cutoff_bin = 0, -1
    for bin_id, n_words, _ in histogram:
        if n_selected >= n_clustered and n_selected + n_words > BROADCAST_WORDS:
            cutoff_bin = bin_id
            break
        n_selected += n_words
    top_words = candidates.filter(count_bin > cutoff_bin).toArrow()
    return (
        top_words.sort_by([("count", "descending"), ("word", "ascending")]),
        n_clustered,
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into ASCII-lowercased words. Appending a space produces a final empty string, the end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(words)
    lengths = np.diff(offsets)
    suffixes = np.zeros(len(words), np.uint64)
    for i in range(1, _ENDING_BYTES + 1):
        long_enough = lengths >= i
        suffixes[long_enough] = (
            suffixes[long_enough] << 8 | data[offsets[1:][long_enough] - i]
        )
    return np.where(lengths > 0, 1 + arrays.mix64(suffixes) % (_POOLS - 1), 0).astype(
        np.int32
    )


def _ranks(words: pa.Array, frequent: pa.Table) -> np.ndarray:
    """Return each word's index in ``frequent``, or ``len(frequent)`` if it is absent."""
    is_long = pc.greater(pc.binary_length(words), _BROADCAST_WORD_BYTES)
    digests = [
        f" {hashlib.sha256(word.as_buffer()).hexdigest()}"
        for word in words.filter(is_long)
    ]
    keys = (
        pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
        if digests
        else words
    )
    return (
        pc.index_in(keys, frequent["word"].cast(words.type))
        .fill_null(len(frequent))
        .to_numpy()
    )


def _assign_word_ids(
    words: pa.Array, ranks: np.ndarray, n_clustered: int
) -> np.ndarray:
    suffix_buckets = _suffix_buckets(words)
    return np.where(
        (ranks < n_clustered) & (suffix_buckets > 0), _POOLS + ranks, suffix_buckets
    )


def _count_words(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches, _TEXT_BYTES):
        words, counts = _tokenize(batch["text"]).flatten().value_counts().flatten()
        yield pa.record_batch(
            {"word": words, "pool": _suffix_buckets(words), "count": counts}
        )


def _count_batch_bigrams(
    frequent: Broadcast, n_clustered: int, n_buckets: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    """Count bigrams per batch. Each text's end token also serves as the start token of the next."""
    for batch in arrays.rebatch_by_text_size(batches, _TEXT_BYTES):
        tokens = _tokenize(batch["text"]).flatten().dictionary_encode()
        ranks = _ranks(tokens.dictionary, frequent.value[:n_clustered])
        yield count_bigrams(
            _assign_word_ids(tokens.dictionary, ranks, n_clustered)[tokens.indices],
            n_buckets,
        )


def _compute_partial_scores(
    frequent: Broadcast,
    n_clustered: int,
    classes: np.ndarray,
    class_terms: np.ndarray,
    smoothing: float,
    batches: arrays.Batches,
) -> Iterator[pa.RecordBatch]:
    """Compute all score terms except the counts of non-broadcast words, which are listed once per text for a join."""
    count_terms = np.append(np.log10(frequent.value["count"].to_numpy() + smoothing), 0)
    for batch in arrays.rebatch_by_text_size(batches, _TEXT_BYTES):
        token_lists = _tokenize(batch["text"])
        tokens = token_lists.flatten().dictionary_encode()
        offsets = arrays.list_offsets(token_lists)
        ranks = _ranks(tokens.dictionary, frequent.value)
        token_classes = classes[
            _assign_word_ids(tokens.dictionary, ranks, n_clustered)
        ][tokens.indices]
        ranks = ranks[tokens.indices]
        other_indices = np.flatnonzero(ranks == len(frequent.value))
        other_offsets = np.searchsorted(other_indices, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(offsets - other_offsets),
                "count_term": arrays.row_sums(count_terms[ranks], offsets),
                "class_term": arrays.row_sums(
                    class_terms[np.roll(token_classes, 1), token_classes], offsets
                ),
                "other_words": _count_words_per_row(
                    tokens.take(other_indices), other_offsets
                ),
            }
        )


def _count_words_per_row(
    words: pa.DictionaryArray, offsets: np.ndarray
) -> pa.ListArray:
    """Return each row's distinct words with their occurrence counts (``times``)."""
    pairs, counts = np.unique(
        arrays.offsets_to_row_indices(offsets) << 32 | words.indices.to_numpy(),
        return_counts=True,
    )
    word_counts = pa.StructArray.from_arrays(
        [words.dictionary.take(pairs.astype(np.int32)), counts], ["word", "times"]
    )
    return arrays.list_array(
        word_counts, np.searchsorted(pairs >> 32, np.arange(len(offsets)))
    )
