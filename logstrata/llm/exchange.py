"""Exchange clustering (Kneser and Ney, 1993): find word classes that maximize a class bigram model's likelihood.

Each word is evaluated in every class and moved to the best one. As in Uszkoreit and Brants (2008), words are
distributed across tasks and one subset moves per round, after which the moved words' class bigrams are recounted.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.llm.arrays import Batches, flatten_values
from logstrata.llm.bigrams import NEIGHBOUR_DTYPE
from logstrata.sources.scratch import Scratch

_ROUNDS_PER_SWEEP = 3
_MIN_GAIN = 1e-6


def exchange_classes(
    scratch: Scratch, contexts: DataFrame, n_words: int, n_classes: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the output of ``build_word_contexts``, returning each word's class and the class bigram counts.

    Word IDs start at 0. Word 0 marks text boundaries and is the only member of class 0. Moves that help individually
    can hurt when combined; in that case only the better half is retried, so the likelihood never decreases. The result
    is independent of input partitioning.
    """
    contexts = scratch.store(
        contexts.withColumn("turn", F.pmod(F.hash("word"), F.lit(_ROUNDS_PER_SWEEP))),
        split_by="turn",
    )

    classes = np.concatenate([[0], 1 + np.arange(n_words - 1) % (n_classes - 1)])
    transitions = _aggregate_transitions(
        contexts, partial(_count_class_bigrams, classes), n_classes
    )
    for round_index in range(sweeps * _ROUNDS_PER_SWEEP):
        candidates = contexts.filter(
            (F.col("word") > 0) & (F.col("turn") == round_index % _ROUNDS_PER_SWEEP)
        )
        moves = candidates.mapInArrow(
            partial(_find_best_moves, classes, transitions),
            "word long, target long, gain double",
        )
        moves = moves.toArrow().sort_by([("gain", "descending"), ("word", "ascending")])
        while len(moves):
            new_classes = classes.copy()
            new_classes[moves["word"].to_numpy()] = moves["target"].to_numpy()
            new_transitions = transitions + _aggregate_transitions(
                candidates,
                partial(_compute_bigram_deltas, classes, new_classes),
                n_classes,
            )
            if log_likelihood(new_transitions) > log_likelihood(transitions):
                classes = new_classes
                transitions = new_transitions
                break
            moves = moves[: len(moves) // 2]
    return classes, transitions


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood."""
    return _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()


def move_gains(
    transitions: np.ndarray,
    current_class: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the ``log_likelihood`` gain from moving one word from ``current_class`` to each class.

    ``next_counts`` and ``prev_counts`` count the word's successors and predecessors by class. Both include
    ``self_loops``, the number of times the word follows itself.
    """
    self_counts = self_loops * (np.arange(len(next_counts)) == current_class)
    count = next_counts.sum()
    next_counts = next_counts - self_counts
    prev_counts = prev_counts - self_counts
    sizes = transitions.sum(axis=1)
    base_counts = transitions.copy()
    sizes[current_class] -= count
    base_counts[current_class] -= next_counts
    base_counts[:, current_class] -= prev_counts + self_counts

    base_terms = _n_log_n(base_counts)
    row_gains = _n_log_n(base_counts + next_counts) - base_terms
    column_gains = _n_log_n(base_counts + prev_counts[:, None]) - base_terms
    diagonal_correction = (
        _n_log_n(base_counts.diagonal() + next_counts + prev_counts + self_loops)
        - (base_terms + row_gains + column_gains).diagonal()
    )
    gains = (
        row_gains.sum(axis=1)
        + column_gains.sum(axis=0)
        + diagonal_correction
        - 2 * (_n_log_n(sizes + count) - _n_log_n(sizes))
    )
    return gains - gains[current_class]


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _count_neighbour_classes(
    batches: Batches, next_classes: np.ndarray, prev_classes: np.ndarray, n_classes: int
) -> Iterator[tuple]:
    """Yield each word with its successor and predecessor counts by class, and its self-loop count."""
    class_bins = np.concatenate([next_classes, prev_classes + n_classes]).astype(
        np.min_scalar_type(2 * n_classes)
    )
    for batch in batches:
        for word, context in zip(batch["word"].to_pylist(), batch["context"]):
            neighbours = np.frombuffer(context.as_buffer(), NEIGHBOUR_DTYPE)
            next_counts, prev_counts = np.bincount(
                class_bins[neighbours["word"]], neighbours["count"], 2 * n_classes
            ).reshape(2, -1)
            yield word, next_counts, prev_counts, neighbours["count"][
                neighbours["word"] == word
            ].sum()


def _aggregate_transitions(
    contexts: DataFrame, count_fn: Callable[[int, Batches], np.ndarray], n_classes: int
) -> np.ndarray:
    """Sum the class bigram matrices that ``count_fn`` computes for each partition."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"cells": [count_fn(n_classes, batches).ravel()]})

    partial_counts = (
        contexts.mapInArrow(count_partition, "cells array<double>")
        .toArrow()["cells"]
        .combine_chunks()
    )
    return (
        flatten_values(partial_counts)[0].reshape(-1, n_classes, n_classes).sum(axis=0)
    )


def _count_class_bigrams(
    classes: np.ndarray, n_classes: int, batches: Batches
) -> np.ndarray:
    transitions = np.zeros((n_classes, n_classes))
    for word, next_counts, _, _ in _count_neighbour_classes(
        batches, classes, classes, n_classes
    ):
        transitions[classes[word]] += next_counts
    return transitions


def _compute_bigram_deltas(
    old: np.ndarray, new: np.ndarray, n_classes: int, batches: Batches
) -> np.ndarray:
    """Compute the change in class bigram counts between the ``old`` and ``new`` class assignments.

    Each bigram's second word is reassigned before its first, so the result is exact even when both words move.
    """
    has_moved = old != new
    deltas = np.zeros((n_classes, n_classes))
    moved_batches = (
        batch.filter(has_moved[batch["word"].to_numpy()]) for batch in batches
    )
    for word, next_counts, prev_counts, _ in _count_neighbour_classes(
        moved_batches, new, old, n_classes
    ):
        deltas[:, old[word]] -= prev_counts
        deltas[:, new[word]] += prev_counts
        deltas[old[word]] -= next_counts
        deltas[new[word]] += next_counts
    return deltas


def _find_best_moves(
    classes: np.ndarray, transitions: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    moves = []
    for word, *neighbour_counts in _count_neighbour_classes(
        batches, classes, classes, len(transitions)
    ):
        gains = move_gains(transitions, classes[word], *neighbour_counts)[1:]
        if gains.max() > _MIN_GAIN:
            moves.append(
                {"word": word, "target": gains.argmax() + 1, "gain": gains.max()}
            )
    if moves:
        yield pa.RecordBatch.from_pylist(moves)
