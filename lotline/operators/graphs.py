"""Connected components and chain traversal in a logarithmic number of iterations.

Each iteration runs a few joins and is materialized to shared storage, so losing an executor costs one at most.
Connected components avoids broadcasting edges: they compress so well that Spark mistakes millions for a small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.skew import join_large_lookup, join_lookup
from lotline.session import materialize_as_table


def connected_components_by_key(
    keyed_nodes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run ``connected_components``, treating nodes with equal ``keys`` in ``keyed_nodes`` as connected.

    Nodes that share a key are linked to the smallest of them rather than pairwise. The components are
    the same, and the edge count stays below the row count no matter how many nodes share a key.
    """
    min_nodes = keyed_nodes.groupBy(*keys).agg(
        F.min("node").alias("other"), F.count("*").alias("nodes")
    )
    return connected_components(
        join_large_lookup(keyed_nodes, min_nodes.where(F.col("nodes") > 1), keys)
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each node's ``root``, the smallest node in its component, given undirected edges (``node``, ``other``).

    Root nodes have no output row. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
    """
    edges = input_edges.where(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    while True:
        edges = materialize_as_table(edges.distinct())
        edge_count, unconverged_count = _convergence_stats(edges)
        if not unconverged_count:
            return edges
        edges = _small_star(
            materialize_as_table(_large_star(edges, edge_count)), edge_count
        )


def _convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the edge count and the number of unconverged nodes, which have a root and at least one other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("has_root").alias("roots"), F.count("*").alias("degree")
    )
    return tuple(
        degrees.agg(
            F.sum("roots"), F.count_if((F.col("roots") > 0) & (F.col("degree") > 1))
        ).first()
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = join_large_lookup(edges, min_roots, ["root"], "left", edge_count)
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Link each node and all its other roots to the node's minimum root."""
    joined = join_large_lookup(
        edges, _min_root_per_node(edges), ["node"], row_count=edge_count
    )
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root"))


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Follow ``edges`` (one ``target`` per ``node``) to the first target with no outgoing edge.

    Returns ``node``, that ``target`` and the ``hops`` to it. The last two are null if the chain enters a cycle.
    Pointer jumping doubles the distance each iteration; once an iteration resolves no chain, only cycles remain.
    """
    state = materialize_as_table(
        edges.select(
            "node", "target", F.lit(1).alias("hops"), F.lit(False).alias("ended")
        )
    )
    pending_count = state.count()
    resolved_dfs: list[DataFrame] = []
    while pending_count:
        all_nodes = reduce(DataFrame.unionByName, resolved_dfs, state)
        jumps = all_nodes.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "ended").alias("onward"),
        )
        next_state = materialize_as_table(
            join_lookup(state, jumps, ["target"], "left", pending_count).select(
                "node",
                F.coalesce("onward.target", "target").alias("target"),
                (
                    F.col("hops").cast("bigint") + F.coalesce("onward.hops", F.lit(0))
                ).alias("hops"),
                F.coalesce("onward.ended", F.lit(True)).alias("ended"),
            )
        )
        resolved_dfs.append(next_state.where("ended"))
        state = next_state.where(~F.col("ended"))
        prev_pending_count = pending_count
        pending_count = state.count()
        if pending_count == prev_pending_count:
            break
    cycles = state.withColumns(
        {
            "target": F.lit(None).cast(edges.schema["target"].dataType),
            "hops": F.lit(None),
        }
    )
    return reduce(DataFrame.unionByName, resolved_dfs, cycles).select(
        "node", "target", F.col("hops").cast("bigint")
    )


def traverse_from_start_nodes(nodes: DataFrame) -> DataFrame:
    """Traverse from every ``node`` flagged ``is_start`` along ``target``, which is another node or null.

    Returns the visited nodes with the ``step`` of their first visit, so traversal terminates on cycles.
    Uses pointer jumping: each iteration advances all visited nodes by the current stride, then doubles it.
    """
    state = nodes.select(
        "node",
        "target",
        F.when(F.col("is_start"), F.lit(0).cast("bigint")).alias("step"),
    )
    stride = 1
    while True:
        state = materialize_as_table(state)
        node_count, max_step = state.agg(F.count("*"), F.max("step")).first()
        visited = state.where(F.col("step").isNotNull())
        if max_step is None or max_step < stride - 1:
            return visited.select("node", "step")
        reached = visited.groupBy(F.col("target").alias("node")).agg(
            (F.min("step") + stride).alias("arrival")
        )
        jumps = state.select(
            F.col("node").alias("target"), F.col("target").alias("onward")
        )
        joined = join_lookup(state, jumps, ["target"], "left", node_count).join(
            reached, "node", "left"
        )
        state = joined.select(
            "node",
            F.col("onward").alias("target"),
            F.coalesce("step", "arrival").alias("step"),
        )
        stride *= 2
