"""Near-duplicate embeddings by Euclidean p-stable hashing (Datar, Immorlica, Indyk and Mirrokni, 2004).

Between unit vectors a high cosine is a short distance. Each of several tables projects a vector on a few Gaussian
directions and rounds the results to a grid, so close vectors often share a bucket and distant ones hardly ever. Exact
cosines within the buckets give the groups, and exact cosines within the groups give each vector's number of links.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.llm import arrays
from logstrata.llm.corpus import dedup_by_id
from logstrata.llm.expressions import array_sum, with_columns_evaluated_once
from logstrata.llm.linking import TILE, build_similarity_edges, deal_into_tiles
from logstrata.llm.union_find import find_connected_components
from logstrata.llm.workspace import workspace
from logstrata.operators.lookup import lookup_join
from logstrata.operators.relational import union_all
from logstrata.sources.scratch import Scratch, materialize

VECTORS_PER_BLOCK = 64

_VECTORS_PER_PRODUCT = 1024


@dataclass(frozen=True)
class PStableLSH:
    """The hash tables. ``width`` is the grid's step as a multiple of the greatest distance between linked vectors.

    More ``projections`` per table make buckets smaller, and call for more tables. There are as many as it takes to
    miss a pair right at the threshold with at most ``miss_probability``.
    """

    projections: int = 12
    width: float = 5.0
    miss_probability: float = 1e-4
    seed: int = 0

    @property
    def tables(self) -> int:
        """The number of tables."""
        crossing = (
            math.sqrt(2 / math.pi) / self.width * (1 - math.exp(-(self.width**2) / 2))
        )
        same_cell = math.erf(self.width / math.sqrt(2)) - crossing
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-(same_cell**self.projections))
        )

    def buckets(self, vectors: np.ndarray, threshold: float) -> np.ndarray:
        """For each unit vector, a 64-bit bucket in each table."""
        random = np.random.default_rng(self.seed)
        count = self.tables * self.projections
        directions = random.standard_normal((vectors.shape[1], count))
        shifts = random.random(count)
        step = self.width * math.sqrt(max(2 - 2 * threshold, 1e-12))
        cells = (
            np.floor(vectors @ directions / step + shifts)
            .astype(np.int64)
            .view(np.uint64)
        )
        salted = arrays.mix64(
            cells + random.integers(2**64, size=count, dtype=np.uint64)
        )
        return salted.reshape(len(vectors), self.tables, -1).sum(axis=2).view(np.int64)


def vector_duplicate_groups(
    vectors: DataFrame, threshold: float = 0.98, hashing: PStableLSH = PStableLSH()
) -> DataFrame:
    """For each row (``vec_id``, ``embedding``, ``label``): ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal label and length are linked if their cosine, in double precision, reaches ``threshold``.
    ``n_links`` counts direct links, ``component_id`` is the lowest id that links lead to, and that vector is ``kept``.

    A vector that is null, empty or zero, or holds a null or non-finite number, is linked with nothing. So is a row
    with a null label, or with a null id, whose component is null. Rows that share an id are one vector. Other columns
    are ignored, and an empty table gives no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label"
    )
    with workspace(vectors.sparkSession) as scratch:
        rows = scratch.store(
            _normalize_vectors(dedup_by_id(vectors, "vec_id", "embedding"))
        )
        points = rows.dropna(subset=["fingerprint"]).groupBy(
            "fingerprint", "scope", "unit"
        )
        points = scratch.store(
            points.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )

        payloads = points.select("node", "scope", "unit")
        schema = "node bigint, scope bigint, buckets array<bigint>"
        hashed = scratch.store(
            payloads.mapInArrow(partial(_with_buckets, hashing, threshold), schema)
        )
        members = hashed.withColumn("bucket", F.explode("buckets"))
        members = members.select(
            F.xxhash64("scope", "bucket").alias("group"),
            "node",
            F.lit(1).alias("weight"),
        )
        links = build_similarity_edges(
            scratch,
            members,
            payloads,
            partial(_cosine_comparer, threshold),
            VECTORS_PER_BLOCK,
        )
        linked = find_connected_components(scratch, links)

        grouped = points.join(
            _count_links(scratch, points, linked, threshold), "node", "left"
        )
        grouped = grouped.filter("copies > 1 OR group IS NOT NULL").select(
            "fingerprint",
            F.coalesce("group", "node").alias("component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        )
        found = lookup_join(
            rows.select("vec_id", "fingerprint"),
            scratch.store(grouped),
            ["fingerprint"],
        )
        component = F.coalesce("component", "vec_id")
        verdict = component.alias("component_id"), component.eqNullSafe(
            F.col("vec_id")
        ).alias("kept")
        return materialize(
            found.select(
                "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), *verdict
            )
        )


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Each row's ``unit`` vector, the ``scope`` that it is compared in, and a ``fingerprint`` if it can be linked."""
    # Dividing by the largest number first keeps the squares from overflowing. NaN ranks above infinity.
    rows = with_columns_evaluated_once(
        vectors, peak=F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    )
    finite = (
        (F.col("peak") > 0)
        & (F.col("peak") < math.inf)
        & ~F.exists("embedding", lambda x: F.isnull(x))
    )
    usable = finite & F.isnotnull("label") & F.isnotnull("vec_id")
    rows = with_columns_evaluated_once(
        rows,
        scaled=F.when(usable, F.transform("embedding", lambda x: x / F.col("peak"))),
    )
    rows = with_columns_evaluated_once(
        rows, norm=F.sqrt(array_sum(F.transform("scaled", lambda x: x * x)))
    )
    halves = [F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2)]
    return rows.select(
        "vec_id",
        F.when(F.isnotnull("norm"), F.concat_ws(":", *halves)).alias("fingerprint"),
        F.xxhash64("label", F.size("embedding")).alias("scope"),
        F.transform("scaled", lambda x: x / F.col("norm")).alias("unit"),
    )


def _to_matrix(units: pa.ListArray) -> np.ndarray:
    return units.flatten().to_numpy().reshape(len(units), -1)


def _with_buckets(
    hashing: PStableLSH, threshold: float, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["unit"].value_lengths().to_numpy()
        for alike in (batch.filter(lengths == length) for length in np.unique(lengths)):
            for start in range(0, len(alike), _VECTORS_PER_PRODUCT):
                rows = alike.slice(start, _VECTORS_PER_PRODUCT)
                buckets = hashing.buckets(_to_matrix(rows["unit"]), threshold)
                lists = arrays.list_array(
                    buckets.ravel(), hashing.tables * np.arange(len(rows) + 1)
                )
                yield rows.drop_columns("unit").append_column("buckets", lists)


def _cosine_comparer(threshold: float, batch: pa.RecordBatch) -> Callable:
    (values, offsets), scopes = (
        arrays.flatten_values(batch["unit"]),
        batch["scope"].to_numpy(),
    )
    lengths = np.diff(offsets)
    units = np.zeros((len(batch), lengths.max()))
    units[np.arange(lengths.max()) < lengths[:, None]] = values
    close = (units @ units.T >= threshold) & (scopes[:, None] == scopes)
    return lambda left, right: close[left, right]


def _count_links(
    scratch: Scratch, points: DataFrame, linked: DataFrame, threshold: float
) -> DataFrame:
    """``node``, its ``group``, and its ``links`` to vectors other than its own copies.

    Vectors within half the threshold angle of their group's first one are all linked with each other. They are
    counted without being compared, which saves a tight group the square of its size.
    """
    members = points.join(linked.toDF("node", "group"), "node").select(
        "group", "node", "copies", "unit"
    )
    members = scratch.store(members)
    centres = members.filter("node = group").select(
        "group", F.col("unit").alias("centre")
    )
    near_centre = (
        array_sum(F.zip_with("unit", "centre", lambda x, y: x * y))
        > math.sqrt((1 + threshold) / 2) + 1e-9
    )
    marked = lookup_join(members, centres, ["group"], spread_by=["node"])
    marked = scratch.store(
        marked.select("group", "node", "copies", near_centre.alias("settled"))
    )

    cores = scratch.store(
        marked.filter("settled").groupBy("group").agg(F.sum("copies").alias("core"))
    )
    in_core = F.when(F.col("settled"), F.col("core") - F.col("copies")).alias("links")
    payloads = members.select("node", "copies", "unit")
    tiles = deal_into_tiles(
        scratch,
        marked.drop("copies").withColumn("weight", F.lit(1)),
        payloads,
        VECTORS_PER_BLOCK,
    )
    in_tiles = tiles.mapInArrow(
        partial(_count_links_in_tiles, threshold),
        "group bigint, node bigint, links bigint",
    )
    counts = union_all(
        lookup_join(marked, cores, ["group"]).select("group", "node", in_core), in_tiles
    )
    return counts.groupBy("node").agg(
        F.min("group").alias("group"), F.sum("links").alias("links")
    )


def _count_links_in_tiles(
    threshold: float, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for rows, offsets in arrays.rebatch_by_group(batches, TILE, _VECTORS_PER_PRODUCT):
        copies = rows["copies"].to_numpy()
        blocks = rows["block"].to_numpy()
        links = np.zeros(len(rows), np.int64)
        for start, stop in pairwise(offsets):
            units = _to_matrix(rows["unit"][start:stop])
            sides = (
                np.arange(start, stop)
                if rows["diagonal"][start].as_py()
                else blocks[start:stop]
            )
            links[start:stop] = (
                (units @ units.T >= threshold) & (sides[:, None] != sides)
            ) @ copies[start:stop]
        yield rows.select(["group", "node"]).append_column(
            "links", pa.array(links)
        ).filter(links > 0)
