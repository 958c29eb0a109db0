"""Test that bigrams are counted exactly without emitting one row per bigram."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from logstrata.llm import bigrams
from logstrata.llm.class_model import train_class_model
from tests.compare import collect_rows
from tests.llm.corpora import documents


@pytest.mark.parametrize("n_buckets", [1, 7, 100_000])
def test_word_contexts_match_reference_counts(spark, n_buckets):
    n_words, rng = 2**29, np.random.default_rng(0)
    cyclic_sequences = [
        rng.choice([*range(20), n_words - 1], size).tolist()
        for size in (1, 300, 300, 2)
    ]
    expected = Counter()
    for first, second in (
        pair for seq in cyclic_sequences for pair in pairwise([seq[-1], *seq])
    ):
        expected.update([(first, second), (second, first + n_words)])

    packed_counts = pa.Table.from_batches(
        [bigrams.count_bigrams(np.array(seq), n_buckets) for seq in cyclic_sequences]
    )
    contexts = bigrams.build_word_contexts(
        spark.createDataFrame(packed_counts), n_words, n_buckets
    ).collect()
    actual = [
        ((word, neighbour), n)
        for word, buffer in contexts
        for neighbour, n in np.frombuffer(buffer, bigrams.NEIGHBOUR_DTYPE)
    ]
    assert len(contexts) == 21
    assert sorted(actual) == sorted(expected.items())


def test_training_emits_far_fewer_rows_than_distinct_bigrams(spark, monkeypatch):
    # Use synthetic words in random order so that most bigrams occur only once.
    texts = [
        [f"w{word}" for word in text]
        for text in np.random.default_rng(0).integers(1000, size=(200, 1000))
    ]
    bigram_counts = Counter(
        pair for text in texts for pair in pairwise(["", *text, ""])
    )
    dataframe_cls = type(spark.range(0))
    emitted_rows = spark.sparkContext.accumulator(0)
    map_in_arrow = dataframe_cls.mapInArrow

    def counting_map_in_arrow(df, func, schema):
        def count_output_rows(batches):
            for batch in func(batches):
                emitted_rows.add(len(batch))
                yield batch

        return map_in_arrow(df, count_output_rows, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", counting_map_in_arrow)
    model = train_class_model(
        documents(spark, list(map(" ".join, texts))).coalesce(4), n_classes=4, sweeps=1
    )
    assert 0 < emitted_rows.value < len(bigram_counts) / 4

    classes = dict(collect_rows(model.word_classes().drop("count")))
    expected = np.zeros((4, 4))
    for (first, second), count in bigram_counts.items():
        expected[classes[first], classes[second]] += count
    assert model.transitions.tolist() == expected.tolist()
