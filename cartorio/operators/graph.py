"""Graph algorithms on edge lists (snapshot, source, target). Each snapshot is a separate graph.

Each iteration runs a few joins and aggregations and checkpoints the result to shared storage, so query plans stay
short and losing an executor only costs the current iteration. ``_join_on_node`` salts joins on high-degree nodes.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    stack,
    struct,
    when,
    xxhash64,
)

from cartorio.operators.joins import JoinSide, broadcast_if_small, salted_join
from cartorio.storage import Save, materialize, saved_steps


def _join_on_node(
    df: DataFrame,
    lookup_df: DataFrame,
    node_col: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a salted join on snapshot and ``node_col``.

    If ``df`` is not materialized, pass a materialized table with the same hot keys as ``like`` to sample instead.
    """
    sides = [
        JoinSide(df, row_id=df.columns, stored_like=like),
        JoinSide(lookup_df, how),
    ]
    return salted_join(sides, [node_col, "snapshot"])


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose a representative (``leader``) for each node.

    The candidates are the node's lowest-hash neighbour and that neighbour's own lowest-hash neighbour. The one
    with the lower hash is chosen. Hashes include the iteration number, giving a new node ordering each time.
    """

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(iteration), node_col)

    both_directions = stack(lit(2), "source", "target", "target", "source").alias(
        "node", "favourite"
    )
    neighbours = edges.select("snapshot", both_directions)
    first_hop = neighbours.groupBy("node", "snapshot").agg(
        min_by("favourite", hash_node("favourite")).alias("favourite")
    )
    second_hop = first_hop.select(
        "snapshot", col("node").alias("favourite"), col("favourite").alias("next")
    )
    representative = when(
        hash_node("next") < hash_node("favourite"), col("next")
    ).otherwise(col("favourite"))
    return _join_on_node(first_hop, second_hop, "favourite", like=neighbours).select(
        "node", "snapshot", representative.alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in ("source", "target"):
        endpoint_mapping = representatives.withColumnsRenamed(
            {"node": endpoint, "leader": f"{endpoint}_leader"}
        )
        relabelled = _join_on_node(relabelled, endpoint_mapping, endpoint, like=edges)
    endpoints = col("source_leader"), col("target_leader")
    contracted = relabelled.filter(endpoints[0] != endpoints[1])
    return contracted.select(
        "snapshot",
        least(*endpoints).alias("source"),
        greatest(*endpoints).alias("target"),
    ).distinct()


def connected_components(
    edges: DataFrame, save_result: Save = materialize
) -> DataFrame:
    """Return (snapshot, node, component, size) for each node in ``edges``. A component's id is its smallest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges nodes into their
    representatives and shrinks the graph by a constant factor, so even long chains take O(log n) iterations.
    ``save_result`` materializes the result.
    """
    with saved_steps(edges.sparkSession) as checkpoint:
        remaining_edges, mappings = checkpoint(edges), []
        while not mappings or not remaining_edges.isEmpty():
            mappings.append(
                checkpoint(_choose_representatives(remaining_edges, len(mappings)))
            )
            remaining_edges = checkpoint(_contract_edges(remaining_edges, mappings[-1]))

        members = mappings.pop()
        for mapping in reversed(mappings):
            roots = members.select(
                col("node").alias("leader"),
                "snapshot",
                col("leader").alias("last_leader"),
            )
            resolved = _join_on_node(mapping, roots, "leader", "left")
            members = resolved.select(
                "node", "snapshot", coalesce("last_leader", "leader").alias("leader")
            )
        members = checkpoint(members)
        components = members.groupBy("leader", "snapshot").agg(
            F.min("node").alias("component"), count("*").alias("size")
        )
        return save_result(
            _join_on_node(members, components, "leader").select(
                "snapshot", "node", "component", "size"
            )
        )


def _extend_paths(
    paths: DataFrame,
    extensions: DataFrame,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Extend each path (snapshot, source, target, depth) with the ``extensions`` that start at its target.

    ``next`` is the path that was appended, if any.
    """
    extensions = extensions.select(
        "snapshot", col("source").alias("target"), struct("*").alias("next")
    )
    return _join_on_node(paths, extensions, "target", how, like).select(
        "snapshot",
        "source",
        coalesce("next.target", "target").alias("target"),
        (col("depth") + coalesce("next.depth", lit(0))).alias("depth"),
        "next",
    )


def _compress_chains(edges: DataFrame, checkpoint: Save) -> DataFrame:
    """Given the edges of nodes with out-degree 1, extend each to the first sink or branching node.

    Uses pointer jumping, which doubles the distance covered in each iteration. Pointers that enter a cycle never
    resolve and are dropped.
    """
    is_resolved = col("settled")
    pointers = edges.withColumn("settled", lit(False))
    previous_unresolved_count = None
    while True:
        advanced = _extend_paths(pointers.filter(~is_resolved), pointers, "left")
        advanced = advanced.withColumn(
            "settled", coalesce("next.settled", lit(True))
        ).drop("next")
        pointers = checkpoint(advanced.unionByName(pointers.filter(is_resolved)))
        unresolved_count = pointers.filter(~is_resolved).count()
        if unresolved_count in (0, previous_unresolved_count):
            return pointers.filter(is_resolved).drop("settled")
        previous_unresolved_count = unresolved_count


def _compute_shortest_paths(
    weighted_edges: DataFrame, sinks: DataFrame, checkpoint: Save
) -> DataFrame:
    """Compute the shortest paths along ``weighted_edges`` to ``sinks``.

    Each iteration propagates and writes only the frontier: the paths that just improved. Once no path to a sink
    improves, its paths are final and are excluded from later iterations.
    """
    path_keys = ["source", "target", "snapshot"]
    min_depth = F.min("depth").alias("depth")
    reader = weighted_edges.sparkSession.read
    known_paths = sinks.limit(0)
    frontier = sinks
    checkpoint_dirs = []
    while True:
        active_sinks = broadcast_if_small(frontier.select(*path_keys[1:]).distinct())
        active_paths = known_paths.join(
            active_sinks, path_keys[1:], "left_semi"
        ).withColumn("known_depth", col("depth"))
        candidates = (
            _extend_paths(weighted_edges, frontier)
            .drop("next")
            .withColumn("known_depth", lit(None))
        )
        shortest = (
            candidates.unionByName(active_paths)
            .groupBy(*path_keys)
            .agg(min_depth, F.min("known_depth").alias("known_depth"))
        )
        frontier = checkpoint(
            shortest.filter(~col("known_depth").eqNullSafe(col("depth"))).drop(
                "known_depth"
            )
        )
        if frontier.isEmpty():
            return checkpoint(known_paths.groupBy(*path_keys).agg(min_depth))
        checkpoint_dirs.append(unquote(frontier.inputFiles()[0]).rpartition("/")[0])
        known_paths = reader.schema(frontier.schema).parquet(*checkpoint_dirs)


def find_reachable_sinks(edges: DataFrame) -> DataFrame:
    """Return (snapshot, source, target, depth) for each node and each sink (out-degree 0) it can reach.

    ``depth`` is the number of edges on the shortest path. Chains are compressed first, in O(log n) iterations, so
    the main search only visits branching nodes. Only (node, sink) pairs are tracked, not the full transitive closure.
    """
    unit_depth = lit(1).cast("bigint").alias("depth")
    out_degree = col("ways_out")
    with saved_steps(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.distinct())
        # Emit each edge plus a (target, null) row, so nodes without outgoing edges get an out-degree of 0.
        adjacency = edges.select(
            "snapshot",
            stack(lit(2), "source", "target", "target").alias("source", "target"),
        )
        nodes = checkpoint(
            adjacency.groupBy("source", "snapshot").agg(
                count("target").alias("ways_out"), F.min("target").alias("target")
            )
        )
        sinks = (
            nodes.filter(out_degree == 0)
            .drop("ways_out")
            .withColumns({"target": col("source"), "depth": lit(0)})
        )
        chains = _compress_chains(
            nodes.filter(out_degree == 1).select(*edges.columns, unit_depth), checkpoint
        )

        branch_edges = _join_on_node(
            edges, nodes.filter(out_degree > 1).select("source", "snapshot"), "source"
        )
        weighted_edges = checkpoint(
            _extend_paths(
                branch_edges.select("*", unit_depth), chains, "left", like=edges
            ).drop("next")
        )
        branch_paths = _compute_shortest_paths(weighted_edges, sinks, checkpoint)
        chain_paths = _extend_paths(chains, branch_paths.unionByName(sinks)).drop(
            "next"
        )
        return materialize(chain_paths.unionByName(branch_paths))
