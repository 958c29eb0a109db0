"""Test that source mixes meet their targets, are nested across budgets and match sampling in hash order."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from logstrata.llm import mixing
from logstrata.llm.mixing import SourceMixer, round_robin_weights, named_weights
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, with_conflicting_columns


def test_excess_budget_is_redistributed_from_capped_sources(spark):
    sizes = {"B": 10, "a": 1000, "é": 200, None: 500}
    docs_df = documents(
        spark, ["x " * size for size in sizes.values()], source=list(sizes)
    )
    # Of the 2565-word budget, "B" and "é" are capped at 20 and 400. The null source then hits its cap; "a" gets the rest.
    expected = [
        ("B", 10, 20.0),
        ("a", 1000, 1145.0),
        ("é", 200, 400.0),
        (None, 500, 1000.0),
    ]
    report_df = SourceMixer(docs_df, round_robin_weights([3, 1, 2]), [1.5]).report()
    assert_rows_equal(report_df.select("source", "source_size", "target"), expected)


def test_thresholds_select_nested_hash_order_prefixes_closest_to_target(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 5)
    rng, budgets = Random(0), [0.3, 0.8, 1.5]
    sources = rng.choices(["hot", "hot", "hot", "small", None, "unwanted"], k=1500)
    docs_df = documents(
        spark,
        [rng.choice([None, "", "x " * rng.randrange(90)]) for _ in sources],
        source=sources,
    )
    mixer = SourceMixer(
        with_conflicting_columns(docs_df),
        named_weights({"hot": 3, "unwanted": 0}, default=1),
        budgets,
    )
    rows = (
        mixer.report()
        .orderBy(F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4))
        .collect()
    )

    for key in {(row.source, row.budget) for row in rows}:
        group = [row for row in rows if (row.source, row.budget) == key]
        min_error = min(
            abs(total - group[0].target)
            for total in accumulate((row.size for row in group * 2), initial=0)
        )
        assert abs(sum(row.taken for row in group) - group[0].target) == pytest.approx(
            min_error
        )
        assert [row.copies for row in group] == sorted(
            (row.copies for row in group), reverse=True
        )
    copies = {(row.doc_id, row.budget): row.copies for row in rows}
    assert all(
        copies[doc_id, 0.3] <= copies[doc_id, 0.8] <= copies[doc_id, 1.5] <= 2
        for doc_id in range(len(sources))
    )
    expected = [
        row
        for row in collect_rows(with_conflicting_columns(docs_df))
        for _ in range(copies[row[0], 1.5])
    ]
    assert_rows_equal(mixer.documents(), expected)


def test_duplicate_rows_are_sampled_together_and_empty_sources_are_excluded(spark):
    texts = ["a b"] * 4 + ["c " * 50_000, None]
    sources = ["web"] * 4 + ["long", "blank"]
    docs_df = documents(spark, texts, doc_id=[1, 1, None, None, 2, 3], source=sources)
    report_df = SourceMixer(docs_df, round_robin_weights([1]), [9, 8 / 50_008]).report()
    large_budget_df = (
        report_df.filter("budget = 9").select("source", "copies").distinct()
    )
    assert_rows_equal(large_budget_df, [("web", 2), ("long", 2), ("blank", 0)])
    assert (
        len(sampled := collect_rows(report_df.filter("budget < 1 AND copies = 1"))) == 2
        and sampled[0] == sampled[1]
    )
