"""Test that a hot key (a word or ID in most rows) causes neither task skew nor incorrect results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.llm.class_model import train_class_model
from logstrata.llm.mixing import SourceMixer, round_robin_weights
from logstrata.llm.near_duplicates import drop_near_duplicates
from logstrata.llm.queries import SHARDS, balanced_shards
from logstrata.llm.repeats import remove_repeats
from logstrata.llm.sharding import SlotMapStore, assign_shards
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.plans import largest_join_tasks

NUM_ROWS = 1200


@pytest.fixture(scope="module")
def mostly_without_ids(spark) -> DataFrame:
    """Build documents whose IDs are all null, except for two documents with identical text."""
    texts = [prose(seed, 30) for seed in (0, *range(NUM_ROWS - 1))]
    return documents(spark, texts, doc_id=[1, 2, *[None] * (NUM_ROWS - 2)]).repartition(
        4
    )


def test_frequent_long_word_does_not_skew_scoring(spark):
    word = "x" * 100
    model = train_class_model(documents(spark, [f"{word} {word} seen"]), sweeps=0)
    with largest_join_tasks(spark) as max_task_rows:
        scores_df = model.score(
            documents(spark, [f"{word} unseen {word}"] * NUM_ROWS).repartition(4)
        )
    assert 0 < max(max_task_rows) < 0.8 * NUM_ROWS
    assert_rows_equal(scores_df.select("n_tokens", "n_known"), [(4, 3)] * NUM_ROWS)


@pytest.mark.parametrize("operator", [drop_near_duplicates, remove_repeats])
def test_null_ids_do_not_skew_joins(spark, mostly_without_ids, operator):
    with largest_join_tasks(spark) as max_task_rows:
        deduplicated_df = operator(mostly_without_ids)
    assert 0 < max(max_task_rows) < 0.8 * NUM_ROWS
    assert_rows_equal(
        deduplicated_df, mostly_without_ids.filter("doc_id IS DISTINCT FROM 2")
    )


def test_null_id_rows_are_sampled_individually(mostly_without_ids):
    mixer = SourceMixer(mostly_without_ids, round_robin_weights([1]), [0.5])
    assert mixer.documents().count() == pytest.approx(NUM_ROWS / 2, abs=1)
    assert mixer.report().agg(F.sum("copies")).first()[0] == mixer.documents().count()


def test_null_id_rows_are_balanced_across_shards(spark, mostly_without_ids, tmp_path):
    mostly_without_ids.write.parquet(str(tmp_path / "documents.parquet"))
    shard_sizes = [
        size
        for _, size in collect_rows(
            balanced_shards(spark, str(tmp_path)).groupBy("shard").sum("size")
        )
    ]
    assert len(shard_sizes) == SHARDS and max(shard_sizes) < 1.05 * min(shard_sizes)


def test_skewed_slots_are_numbered_across_multiple_tasks(spark, tmp_path):
    ids = [*[7] * 9000, *[None] * 2000, *range(10, 1010)]
    docs_df = with_conflicting_columns(
        documents(spark, ["same"] * len(ids), doc_id=ids).repartition(4)
    )
    sharded_df = assign_shards(
        docs_df, SlotMapStore(spark, str(tmp_path)), shards=2, slots=64
    )
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.doc_id == 7}) > 1
    assert sorted(row.doc_id or 0 for row in rows) == sorted(
        doc_id or 0 for doc_id in ids
    )
    for shard in range(2):
        shard_rows = sorted(
            (row.virtual_slot, row.doc_id or 0, row.position)
            for row in rows
            if row.shard == shard
        )
        assert [position for *_, position in shard_rows] == list(range(len(shard_rows)))
