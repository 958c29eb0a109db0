"""Find connected components of similar members within groups of any size.

A *member* is a (``group``, ``node``, ``weight``) row, and a *payload* is the data to compare, one row per ``node``.
Groups are split into blocks of bounded weight and compared within tasks. A task emits at most one edge per member
rather than every pair it compares.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.llm.arrays import Batches, concat_ranges, rebatch_by_group
from logstrata.llm.union_find import union_pairs
from logstrata.operators.lookup import lookup_join
from logstrata.operators.relational import union_all
from logstrata.sources.scratch import Scratch

# Takes a batch with the payload columns and returns a predicate that tests pairs of its rows for similarity.
Comparer = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]

TILE = ("group", "tile")

# Small blocks improve parallelism. When blocks are compared pairwise, larger ones reduce replication of each member.
_TILED_BLOCK_FACTOR = 8


def build_similarity_edges(
    scratch: Scratch,
    members: DataFrame,
    payloads: DataFrame,
    comparer: Comparer,
    block_weight: int,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build (``source``, ``target``) edges with the same connected components as an all-pairs comparison per group.

    A group spanning multiple blocks replicates one pivot to each block. Members connected to the pivot are marked
    ``settled`` and need not be compared with each other, so a group of near-duplicates takes linear time. The remaining
    members are compared with the whole group. If they span many blocks, ``regroup`` is called first to split the
    group's members into subgroups that keep all similar pairs together.
    """
    member_roots, n_unsettled = _compare_within_blocks(
        scratch, members, payloads, comparer, block_weight
    )
    edge_dfs = [member_roots.select("node", "root")]
    if n_unsettled:
        remaining = member_roots.filter("pivot IS NOT NULL").selectExpr(
            "group", "node", "weight", "root = pivot AS settled"
        )
        remaining = scratch.store(remaining.distinct())
        if regroup:
            unsettled_blocks = remaining.groupBy("group").agg(
                _block_count(~F.col("settled"), block_weight).alias("blocks")
            )
            oversized_groups, n_oversized = scratch.store_counted(
                unsettled_blocks.filter(F.col("blocks") > _TILED_BLOCK_FACTOR)
            )
            if n_oversized:
                flagged = lookup_join(remaining, oversized_groups, ["group"])
                regrouped = scratch.store(
                    regroup(
                        flagged.filter("blocks IS NOT NULL").select("node", "weight")
                    )
                )
                edge_dfs.append(
                    build_similarity_edges(
                        scratch, regrouped, payloads, comparer, block_weight
                    )
                )
                remaining = flagged.filter("blocks IS NULL")
        tiles = deal_into_tiles(scratch, remaining, payloads, block_weight)
        edge_dfs.append(_with_roots(tiles, ["node"], comparer, block_weight))
    return union_all(*[df.toDF("source", "target") for df in edge_dfs]).filter(
        "source != target"
    )


def build_candidate_edges(
    scratch: Scratch,
    members: DataFrame,
    payloads: DataFrame,
    comparer: Comparer,
    block_weight: int,
) -> DataFrame:
    """Build edges for candidate generation: like ``build_similarity_edges``, but treat multi-block groups as connected."""
    member_roots, _ = _compare_within_blocks(
        scratch, members, payloads, comparer, block_weight
    )
    return member_roots.selectExpr(
        "node AS source", "coalesce(pivot, root) AS target"
    ).filter("source != target")


def deal_into_tiles(
    scratch: Scratch, members: DataFrame, payloads: DataFrame, block_weight: int
) -> DataFrame:
    """Partition members and their payloads into tiles, sorted by ``TILE`` and ``block``.

    ``members`` must also have a ``settled`` column. A tile is a pair of blocks from one group, or a single block if it
    is ``diagonal``. Unless both are settled, any two members of a group either share a block, which has a diagonal
    tile, or fall in the two blocks of exactly one tile.
    """
    block_weight *= _TILED_BLOCK_FACTOR
    is_settled = F.col("settled")
    n_unsettled_blocks = F.col("open_blocks")
    n_settled_blocks = F.col("settled_blocks")
    block_counts = members.groupBy("group").agg(
        _block_count(~is_settled, block_weight).alias("open_blocks"),
        _block_count(is_settled, block_weight).alias("settled_blocks"),
    )
    candidates = lookup_join(
        members, scratch.store(block_counts.filter(n_unsettled_blocks > 0)), ["group"]
    ).filter(n_unsettled_blocks > 0)
    block = F.when(
        is_settled, n_unsettled_blocks + F.pmod(_member_hash(), n_settled_blocks)
    ).otherwise(F.pmod(_member_hash(), n_unsettled_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_settled, n_unsettled_blocks).otherwise(
            n_unsettled_blocks + n_settled_blocks
        )
        - 1,
    )
    replicated = candidates.join(payloads, "node").select(
        "*", block.alias("block"), F.explode(partner_blocks).alias("partner")
    )
    tile = (
        F.shiftleft(F.least("block", "partner"), 32) + F.greatest("block", "partner")
    ).alias("tile")
    tiles = replicated.select(
        "group",
        tile,
        "block",
        F.expr("block = partner AS diagonal"),
        "weight",
        *payloads.columns
    )
    return tiles.repartition(*TILE).sortWithinPartitions(*TILE, "block", "node")


def _compare_within_blocks(
    scratch: Scratch,
    members: DataFrame,
    payloads: DataFrame,
    comparer: Comparer,
    block_weight: int,
) -> tuple[DataFrame, int]:
    """Return members with a ``pivot`` or a ``root`` other than themselves, and the number not connected to their pivot."""
    n_blocks = _block_count(F.lit(True), block_weight)
    pivot = F.when(n_blocks > 1, F.min_by("node", _member_hash())).alias("pivot")
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"), n_blocks.alias("blocks"), pivot
    )
    # Most members are in singleton groups and are filtered out here.
    candidates = lookup_join(
        members, scratch.store(groups.filter("size > 1").drop("size")), ["group"]
    ).dropna(subset="blocks")
    own_block = F.array(F.pmod(_member_hash(), "blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    tile = F.explode(
        F.when(F.col("node") == F.col("pivot"), all_blocks).otherwise(own_block)
    ).alias("tile")
    tiles = (
        candidates.select("group", "node", "weight", "pivot", tile)
        .join(payloads, "node")
        .repartition(*TILE)
    )
    # Sort the pivot first in its tile so that it becomes the root of its connected component.
    tiles = tiles.sortWithinPartitions(*TILE, F.col("node") != F.col("pivot"), "node")

    member_roots = _with_roots(
        tiles, ["group", "node", "weight", "pivot"], comparer, block_weight
    )
    member_roots, metrics = scratch.store_measured(
        member_roots.filter("node != root OR pivot IS NOT NULL"),
        F.count_if(F.expr("root != pivot")).alias("unsettled"),
    )
    return member_roots, metrics["unsettled"]


def _member_hash() -> Column:
    return F.xxhash64("group", "node")


def _block_count(condition: Column, block_weight: int) -> Column:
    """Count the blocks needed for members matching ``condition``, capping each weight at a quarter of a block."""
    return F.ceil(
        F.sum(
            F.when(condition, F.least("weight", F.lit(block_weight / 4))).otherwise(0)
        )
        / block_weight
    )


def _with_roots(
    tiles: DataFrame, keep: list[str], comparer: Comparer, block_weight: int
) -> DataFrame:
    """Return the ``keep`` columns and ``root``, the first node of each member's connected component in its tile."""

    def find_roots(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(
            batches, TILE, 2 * _TILED_BLOCK_FACTOR * block_weight, "weight"
        ):
            yield batch.select(keep).append_column(
                "root", batch["node"].take(_find_roots(offsets, comparer(batch)))
            )

    return tiles.mapInArrow(
        find_roots, tiles.select(*keep, F.col("node").alias("root")).schema
    )


def _find_roots(
    offsets: np.ndarray, is_similar: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Find roots in all tiles at once by comparing each member with later members not yet in its component."""
    roots = np.arange(offsets[-1])
    probes = offsets[:-1]
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    while len(probes):
        n_remaining = tile_ends[probes] - probes - 1
        left = np.repeat(probes, n_remaining)
        right = concat_ranges(probes + 1, n_remaining)
        is_disconnected = roots[left] != roots[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        is_match = is_similar(left, right)
        roots = union_pairs(roots, left[is_match], right[is_match])
        probes = np.unique(left[roots[left] != roots[right]]) + 1
    return roots
