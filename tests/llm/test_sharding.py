"""Test that shards are balanced, positions are contiguous and rebalancing moves little data."""

from random import Random

import pytest
from pyspark.sql import functions as F

from logstrata.llm.sharding import (
    SlotMap,
    SlotMapStore,
    assign_shards,
    build_initial_slot_map,
    rebalance,
    record_size,
    write_shards,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

SLOT_BYTES = Random(0).choices(range(2000), k=4096)


def spread(slot_map: SlotMap, slot_bytes: list[int]) -> float:
    shard_bytes = [0] * slot_map.shards
    for shard, size in zip(slot_map.shard_of, slot_bytes):
        shard_bytes[shard] += size
    return (max(shard_bytes) - min(shard_bytes)) * len(shard_bytes) / sum(shard_bytes)


def test_shards_are_balanced_and_contiguous_despite_duplicate_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "y" * 30_000,
        *["copy" * 50] * 500,
        *("x" * size for size in range(1000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[None, None, 2, 2, *range(4, len(texts))])
    )
    store = SlotMapStore(spark, str(tmp_path / "maps"))
    write_shards(assign_shards(docs, store, 8), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(
        written_df.select("doc_id", "text"), docs.select("doc_id", "text")
    )
    shard_stats = (
        written_df.groupBy("shard")
        .agg(F.sum(record_size()), F.sort_array(F.collect_list("position")))
        .collect()
    )
    assert sorted(shard for shard, _, _ in shard_stats) == list(range(8))
    assert max(size for _, size, _ in shard_stats) < 1.001 * min(
        size for _, size, _ in shard_stats
    )
    assert all(
        positions == list(range(len(positions))) for _, _, positions in shard_stats
    )

    assert assign_shards(docs, store, 8).first().map_version == 1
    assert assign_shards(docs, store, 9).first().map_version == 2
    assert (store.read(1).shards, store.read().shards) == (8, 9)
    with pytest.raises(FileExistsError):
        store.add(store.read(1))


@pytest.mark.parametrize("shards", [15, 17])
def test_adding_or_removing_shard_moves_about_one_shard_of_data(shards):
    old_map = build_initial_slot_map(SLOT_BYTES, 16)
    new_map = rebalance(old_map, SLOT_BYTES, shards)
    moved_bytes = sum(
        size
        for size, old, new in zip(SLOT_BYTES, old_map.shard_of, new_map.shard_of)
        if old != new
    )
    assert new_map.version == 2 and spread(new_map, SLOT_BYTES) <= 0.02
    assert moved_bytes < 1.2 * sum(SLOT_BYTES) / 16


def test_rebalance_handles_skewed_growth_and_isolates_oversized_slot():
    initial_map = build_initial_slot_map(SLOT_BYTES, 16)
    skewed_bytes = [
        size * (3 if shard == 0 else 1)
        for size, shard in zip(SLOT_BYTES, initial_map.shard_of)
    ]
    assert spread(rebalance(initial_map, skewed_bytes, 16), skewed_bytes) <= 0.02
    hot_slot_map = rebalance(initial_map, [10**9, *SLOT_BYTES[1:]], 16)
    assert not any(
        size
        for size, shard in zip(SLOT_BYTES[1:], hot_slot_map.shard_of[1:])
        if shard == hot_slot_map.shard_of[0]
    )
