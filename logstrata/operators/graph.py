"""Iterative graph algorithms on edge DataFrames.

Each iteration is materialized before the next begins, which truncates lineage and protects against executor loss.
Joins in which many rows can reference one node use skew-aware lookups (see ``lookup``), so a high-degree node does not
overload a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.operators.lookup import lookup_join
from logstrata.operators.relational import union_all
from logstrata.sources.scratch import Scratch, materialize

# ``hop_distances`` compacts its completed levels into one table whenever this many have accumulated.
_LEVELS_PER_UNION = 16


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from edges (``source``, ``target``, ``weight``).

    Initial scores are uniform. Dangling nodes distribute their score across all nodes, so scores always sum to 1.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.store(edges)
        endpoints = union_all(
            edges.selectExpr("source AS node", "weight"),
            edges.selectExpr("target AS node"),
        )
        nodes, num_nodes = scratch.store_counted(
            endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
        )
        transitions = lookup_join(
            edges.withColumnRenamed("source", "node"), nodes, ["node"]
        )
        transitions = scratch.store(
            transitions.select(
                "node", "target", (F.col("weight") / F.col("outgoing")).alias("share")
            )
        )

        # Each score is a base score shared by all nodes plus the damped inflow, so only inflows are materialized.
        base_score, inflows = 1 / max(num_nodes, 1), nodes.select(
            "node", F.lit(0.0).alias("inflow")
        )
        damped_inflow = damping * F.coalesce("inflow", F.lit(0.0))
        for _ in range(iterations if num_nodes else 0):
            contributions = lookup_join(transitions, inflows, ["node"]).groupBy(
                F.col("target").alias("node")
            )
            inflows, metrics = scratch.store_measured(
                contributions.agg(
                    F.sum(F.col("share") * (base_score + damped_inflow)).alias("inflow")
                ),
                F.sum("inflow").alias("linked"),
            )
            base_score = (1 - damping * metrics["linked"]) / num_nodes
        return materialize(
            nodes.join(inflows, "node", "left").select(
                "node", (base_score + damped_inflow).alias("score")
            )
        )


def hop_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes`` (``node``), with its ``depth``.

    Runs a breadth-first search over the edges (``source``, ``target``) until the frontier is empty.
    """
    with Scratch(edges.sparkSession) as scratch:
        frontier, frontier_size = scratch.store_counted(
            start_nodes.select("node", F.lit(0).alias("depth")).distinct()
        )
        levels = [frontier]
        while frontier_size:
            out_edges = lookup_join(
                edges, frontier.withColumnRenamed("node", "source"), ["source"]
            ).dropna(subset=["depth"])
            neighbours = out_edges.select(
                F.col("target").alias("node"), (F.col("depth") + 1).alias("depth")
            ).distinct()
            frontier, frontier_size = scratch.store_counted(
                neighbours.join(union_all(*levels), "node", "left_anti")
            )
            levels.append(frontier)
            if len(levels) == _LEVELS_PER_UNION:
                levels = [scratch.store(union_all(*levels))]
        return materialize(union_all(*levels))


def trace_roots(forest: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the root's ``label`` and the number of ``hops`` to it.

    ``forest`` has columns ``node``, ``parent`` and ``label``; roots have a null parent. Pointer jumping doubles the
    distance covered in each iteration, so a chain of n nodes takes log n iterations. Resolved nodes are not reprocessed.
    """
    is_root = F.isnull("parent")
    initial_pointers = forest.select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        F.when(is_root, F.col("label")).alias("label"),
        (~is_root).cast("long").alias("hops"),
        is_root.alias("arrived"),
    )
    with Scratch(forest.sparkSession) as scratch:
        resolved, pointers = [], initial_pointers
        while True:
            pointers, metrics = scratch.store_measured(
                pointers,
                F.count_if(~F.col("arrived")).alias("under_way"),
                split_by="arrived",
            )
            resolved.append(pointers.filter("arrived"))
            if not metrics["under_way"]:
                return materialize(union_all(*resolved).drop("arrived"))
            unresolved = pointers.filter("NOT arrived")
            ancestors = union_all(unresolved, *resolved).select(
                F.col("node").alias("root"), F.struct("*").alias("ahead")
            )
            pointers = lookup_join(unresolved, ancestors, ["root"]).select(
                "node",
                "ahead.root",
                "ahead.label",
                F.expr("hops + ahead.hops AS hops"),
                "ahead.arrived",
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in an undirected edge list (``source``, ``target``).

    A component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each
    node selects its neighbour with the lowest hash and merges into the lower of that neighbour and the neighbour's own
    selection. Each iteration shrinks any graph, even a long chain, by a constant factor, and contracts a star of any
    size to a single node.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, num_edges = scratch.store_counted(edges.select("source", "target"))
        mappings = []
        while num_edges or not mappings:
            mappings.append(_merge_step(scratch, edges, salt=len(mappings)))
            edges, num_edges = scratch.store_counted(
                _contract_edges(edges, mappings[-1])
            )

        # Compose in reverse, starting from the smallest graph, so that only the last join is large.
        components = mappings.pop()
        for mapping in reversed(mappings):
            components = _compose_merges(mapping, components)
        return materialize(components)


def _merge_step(scratch: Scratch, edges: DataFrame, salt: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(salt), node_col).alias("rank"),
            F.col(node_col).alias("name"),
        )

    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    min_neighbours = scratch.store(
        adjacency.groupBy("node").agg(
            F.min(sort_key("neighbour"))["name"].alias("component")
        )
    )
    representatives = min_neighbours.withColumn(
        "component", F.least(sort_key("node"), sort_key("component"))["name"]
    )
    return scratch.store(_compose_merges(min_neighbours, representatives))


def _compose_merges(first_mapping: DataFrame, second_mapping: DataFrame) -> DataFrame:
    """Return each node's ``component`` after applying two node-to-component mappings in order."""
    joined = lookup_join(
        first_mapping, second_mapping.toDF("component", "final"), ["component"]
    )
    return joined.select("node", F.coalesce("final", "component").alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = lookup_join(edges, mapping.toDF("source", "one"), ["source"])
    relabelled = lookup_join(relabelled, mapping.toDF("target", "other"), ["target"])
    endpoints = F.least("one", "other").alias("source"), F.greatest(
        "one", "other"
    ).alias("target")
    return (
        relabelled.filter(F.col("one") != F.col("other")).select(*endpoints).distinct()
    )
