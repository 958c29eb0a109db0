"""Test the class-based language model against reference calculations and on held-out text."""

from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pytest

from logstrata.llm import class_model
from logstrata.llm.class_model import train_class_model
from logstrata.llm.exchange import log_likelihood, move_gains
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    STOPWORDS,
    EDGE_CASE_TEXTS,
    documents,
    lower_words,
    prose,
    with_conflicting_columns,
)

TRAINING_TEXTS = [
    *(prose(seed, 150, lang) for lang in STOPWORDS for seed in range(60)),
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
]
NUM_CLASSES = 6


def tokens(text: str | None) -> list[str]:
    return [*lower_words(text), ""]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with a low broadcast limit so that most word counts are looked up with a join."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(class_model, "BROADCAST_WORDS", 100)
        return train_class_model(
            documents(spark, TRAINING_TEXTS), NUM_CLASSES, clustered_words=40, sweeps=2
        )


def test_counts_and_unigram_scores_match_reference(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "never seen THE never",
        prose(100, 50_000),
        prose(101),
        prose(101),
    ]
    ids = [None, None, *range(len(texts) - 4), 99, 99]
    expected = [
        (
            doc_id,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            sum(log10((counts[t] + 0.1) / total) for t in doc_tokens),
        )
        for doc_id, doc_tokens in zip(ids, map(tokens, texts))
    ]
    scores_df = model.score(
        with_conflicting_columns(documents(spark, texts, doc_id=ids))
    )
    assert model.train_tokens == counts.total()
    assert_rows_equal(
        scores_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )


def test_scores_combine_transition_and_emission_probabilities(spark, model):
    vocab = collect_rows(model.word_classes())
    counts = {word: count for word, count, _ in vocab}
    classes = {word: class_id for word, _, class_id in vocab}
    sequences = [
        [classes[token] for token in ["", *tokens(text)]] for text in TRAINING_TEXTS
    ]
    bigrams = Counter(pair for sequence in sequences for pair in pairwise(sequence))
    assert model.transitions.tolist() == [
        [bigrams[a, b] for b in range(NUM_CLASSES)] for a in range(NUM_CLASSES)
    ]
    transition_probs = model.transition_probabilities()
    assert transition_probs.sum(axis=1) == pytest.approx(1)

    class_totals = [
        0.1
        + sum(count + 0.1 for _, count, word_class in vocab if word_class == class_id)
        for class_id in range(NUM_CLASSES)
    ]

    def score(text: str | None) -> float:
        pairs = pairwise(["", *tokens(text)])
        return sum(
            log10(
                transition_probs[classes[a], classes[b]]
                * (counts[b] + 0.1)
                / class_totals[classes[b]]
            )
            for a, b in pairs
        )

    assert_rows_equal(
        model.score(documents(spark, TRAINING_TEXTS)).select("doc_id", "score"),
        enumerate(map(score, TRAINING_TEXTS)),
    )


def test_classes_separate_languages_and_improve_held_out_scores(spark, model):
    classes = dict(collect_rows(model.word_classes().drop("count")))
    english_classes, german_classes = (
        {classes[word] for word in stopwords} for stopwords in STOPWORDS.values()
    )
    assert not english_classes & german_classes
    held_out_df = documents(
        spark,
        [prose(seed, 150, lang) for lang in STOPWORDS for seed in range(200, 210)],
    )
    assert all(
        row.score > row.base_score + 0.2 * row.n_tokens
        for row in model.score(held_out_df).collect()
    )


def test_all_frequent_words_are_clustered_individually(spark, monkeypatch):
    monkeypatch.setattr(class_model, "BROADCAST_WORDS", 100)
    # The synthetic words share a suffix, so pooling would assign them all to one class. The last pair uses long words.
    pairs = [(f"a{stem}ing", f"b{stem}ing") for stem in [*range(2500), "x" * 80]]
    docs_df = documents(
        spark, [f"the {first} of {second}" for first, second in pairs] * 20
    )
    trained_model = train_class_model(docs_df, NUM_CLASSES)
    assert trained_model.n_clustered == 2 * len(pairs) + 3
    classes = dict(collect_rows(trained_model.word_classes().drop("count")))
    assert not {classes[first] for first, _ in pairs} & {
        classes[second] for _, second in pairs
    }


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark):
    row = (
        train_class_model(documents(spark, []), sweeps=0)
        .score(documents(spark, ["a b"]))
        .first()
    )
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert row.score < 0


def test_move_gains_match_log_likelihood_change():
    rng = np.random.default_rng(0)
    word_ids = rng.integers(12, size=400)
    classes = rng.integers(4, size=12)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(word_ids, 1), word_ids), 1)

    def count_class_bigrams(assignment: np.ndarray) -> np.ndarray:
        return np.eye(5)[assignment].T @ bigrams @ np.eye(5)[assignment]

    for word, current_class in enumerate(classes):
        successor_counts = bigrams[word] @ np.eye(5)[classes]
        predecessor_counts = bigrams[:, word] @ np.eye(5)[classes]
        log_likelihoods = [
            log_likelihood(
                count_class_bigrams(np.where(np.arange(12) == word, target, classes))
            )
            for target in range(5)
        ]
        gains = move_gains(
            count_class_bigrams(classes),
            current_class,
            successor_counts,
            predecessor_counts,
            bigrams[word, word],
        )
        assert gains == pytest.approx(
            np.array(log_likelihoods) - log_likelihoods[current_class], abs=1e-8
        )
