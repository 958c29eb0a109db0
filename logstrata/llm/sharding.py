"""Sharding with a fixed number of virtual slots.

Each record key always hashes to the same one of a few thousand slots. A small versioned map assigns slots to shards so
that shards are roughly equal in bytes. When the data or shard count changes, the map is rebalanced and only the
reassigned slots need to be rewritten. Only per-slot totals are collected to the driver.
"""

import heapq
import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata.functions.text import ColumnOrName, as_column
from logstrata.llm.expressions import nested_literal
from logstrata.operators.ordering import with_global_row_number
from logstrata.operators.relational import union_all
from logstrata.sources.files import Folder
from logstrata.sources.scratch import materialize

SLOTS = 4096

# A slot is skewed if its row count exceeds both this multiple of the mean and this absolute threshold.
_CROWDED_FACTOR, _CROWDED_ROWS = 4, 1000


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping. ``shard_of[slot]`` is the shard assigned to that slot."""

    version: int
    shards: int
    shard_of: list[int]


class SlotMapStore:
    """Stores slot map versions in a directory. Versions are published atomically and are immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read the given version. By default, return the latest version, or None if the store is empty."""
        name = (
            self._folder.last_name("map-*.json")
            if version is None
            else self._name(version)
        )
        return SlotMap(**json.loads(self._folder.read_text(name))) if name else None

    def add(self, slot_map: SlotMap) -> None:
        """Publish a new version. Fails if another job has already published that version."""
        self._folder.publish_text(
            self._name(slot_map.version), json.dumps(asdict(slot_map))
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"map-{version:08d}.json"


def record_size() -> Column:
    """Return the byte length of ``text`` plus one separator byte, or 1 if the text is null."""
    return F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + 1


def build_initial_slot_map(slot_bytes: Sequence[int], shards: int) -> SlotMap:
    """Greedily assign slots, largest first, to the least-loaded shard. Empty slots are assigned round-robin."""
    shard_of = [slot % shards for slot in range(len(slot_bytes))]
    load_heap = [(0, shard) for shard in range(shards)]
    for size, slot in sorted(
        ((size, slot) for slot, size in enumerate(slot_bytes) if size), reverse=True
    ):
        load, shard_of[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, shard_of[slot]))
    return SlotMap(1, shards, shard_of)


def rebalance(
    current_map: SlotMap,
    slot_bytes: Sequence[int],
    shards: int,
    tolerance: float = 0.02,
) -> SlotMap:
    """Return a rebalanced map with the next version number, or ``current_map`` if nothing changes.

    Slots from removed shards are reassigned first. Slots then move from the most-loaded shard to the least-loaded until
    their loads differ by at most ``tolerance`` times the mean, or no move can reduce the difference.
    """
    shard_of = [
        shard if shard < shards else slot % shards
        for slot, shard in enumerate(current_map.shard_of)
    ]
    shard_slots = [[] for _ in range(shards)]
    loads = [0] * shards
    for size, slot in sorted(
        (size, slot) for slot, size in enumerate(slot_bytes) if size
    ):
        shard_slots[shard_of[slot]].append((size, slot))
        loads[shard_of[slot]] += size

    mean = sum(loads) / shards
    while (imbalance := max(loads) - min(loads)) > tolerance * mean:
        source = loads.index(max(loads))
        target = loads.index(min(loads))
        # Pick the largest slot that moves neither shard past the mean, falling back to the smallest slot.
        index = max(
            0,
            bisect_left(
                shard_slots[source],
                (min(loads[source] - mean, mean - loads[target]), len(shard_of)),
            )
            - 1,
        )
        if shard_slots[source][index][0] >= imbalance:
            break
        size, slot = shard_slots[source].pop(index)
        insort(shard_slots[target], (size, slot))
        shard_of[slot], loads[source], loads[target] = (
            target,
            loads[source] - size,
            loads[target] + size,
        )
    unchanged = (shards, shard_of) == (current_map.shards, current_map.shard_of)
    return (
        current_map if unchanged else SlotMap(current_map.version + 1, shards, shard_of)
    )


def assign_shards(
    df: DataFrame,
    map_store: SlotMapStore,
    shards: int,
    size: Column | None = None,
    key: ColumnOrName = "doc_id",
    slots: int = SLOTS,
) -> DataFrame:
    """Create or rebalance the stored map, and add ``virtual_slot``, ``shard``, ``position`` and ``map_version``.

    ``position`` is a contiguous, zero-based index within each shard, ordered by slot and then key. Slots are numbered
    independently and offset by the preceding row count, so no task has to process a whole shard. ``size`` defaults to
    ``record_size``, and null sizes count as 0. ``slots`` only applies to the first map version. The input is read twice.

    Rows with the same key, including null, share a slot and get consecutive positions. A skewed slot is numbered in
    parallel but still belongs to one shard, so balanced shards require a high-cardinality ``key``. Existing columns
    with the output names are overwritten. Empty input returns no rows but still produces a valid map.
    """
    current_map = map_store.read()
    slots = len(current_map.shard_of) if current_map else slots
    if not 0 < shards <= slots:
        raise ValueError(f"{slots} slots cannot fill {shards} shards")
    # Hash the key as a string so that widening the column type does not change its slot.
    slot = F.pmod(F.xxhash64(as_column(key).cast("string")), F.lit(slots)).cast("int")

    slot_bytes, slot_rows = [0] * slots, [0] * slots
    totals = df.groupBy(slot).agg(
        F.sum(record_size() if size is None else size), F.count("*")
    )
    for slot_id, n_bytes, n_rows in totals.collect():
        slot_bytes[slot_id], slot_rows[slot_id] = n_bytes or 0, n_rows
    slot_map = (
        rebalance(current_map, slot_bytes, shards)
        if current_map
        else build_initial_slot_map(slot_bytes, shards)
    )
    if slot_map is not current_map:
        map_store.add(slot_map)

    packed = df.select(
        F.struct("*").alias("row"), slot.alias("slot"), as_column(key).alias("key")
    )
    output_row = (
        F.col("row")
        .withField("virtual_slot", F.col("slot"))
        .withField(
            "shard", nested_literal(slot_map.shard_of, "array<int>")[F.col("slot")]
        )
        .withField("position", F.col("position"))
        .withField("map_version", F.lit(slot_map.version))
    )
    return (
        _with_positions(packed, slot_map, slot_rows)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet directory, partitioned by shard and sorted by position."""
    ordered = df.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    ordered.write.parquet(path, partitionBy="shard")


def _with_positions(
    df: DataFrame, slot_map: SlotMap, slot_rows: Sequence[int]
) -> DataFrame:
    """Number each shard's rows by (``slot``, ``key``) using a window, or range partitioning for skewed slots."""
    slot_offsets = []
    shard_rows = [0] * slot_map.shards
    for shard, n_rows in zip(slot_map.shard_of, slot_rows):
        slot_offsets.append(shard_rows[shard])
        shard_rows[shard] += n_rows
    skew_threshold = max(
        _CROWDED_ROWS, _CROWDED_FACTOR * sum(slot_rows) / len(slot_rows)
    )
    skewed_slots = [
        slot for slot, n_rows in enumerate(slot_rows) if n_rows > skew_threshold
    ]

    rank = F.row_number().over(Window.partitionBy("slot").orderBy("key"))
    ranked = df.filter(~F.col("slot").isin(skewed_slots)).withColumn("rank", rank)
    if skewed_slots:
        # Materialize the nondeterministic tie-breaker so that recomputation cannot change it.
        skewed_rows = materialize(
            df.filter(F.col("slot").isin(skewed_slots)).withColumn(
                "tie", F.monotonically_increasing_id()
            )
        )
        ranked = union_all(
            ranked,
            with_global_row_number(skewed_rows, ["slot", "key", "tie"], "rank").drop(
                "tie"
            ),
        )
        # These ranks are global across skewed slots, so subtract the row counts of the preceding ones.
        for slot, n_preceding in zip(
            skewed_slots,
            accumulate((slot_rows[slot] for slot in skewed_slots), initial=0),
        ):
            slot_offsets[slot] -= n_preceding
    return ranked.withColumn(
        "position",
        nested_literal(slot_offsets, "array<bigint>")[F.col("slot")]
        + F.col("rank")
        - 1,
    )
