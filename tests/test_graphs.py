"""Test connected components and chain traversal against iterative Python reference implementations."""

from random import Random

import pytest

from lotline.operators import graphs
from lotline.session import session_setting
from tests.support import assert_same_rows, frame


@pytest.fixture
def passes(monkeypatch):
    """Record the intermediate DataFrames that a graph algorithm materializes."""
    materialized_dfs = []
    materialize = graphs.materialize_as_table

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialize_as_table", materialize_spy)
    return materialized_dfs


def make_random_graph() -> dict[int, int]:
    """Build a graph with a 70-edge chain, fan-in at its midpoint, a self-loop, and random trees and cycles."""
    rng = Random(3)
    targets = (
        {node: node + 1 for node in range(70)}
        | dict.fromkeys(range(100, 160), 35)
        | {99: 99}
    )
    return targets | {node: rng.randrange(200, 290) for node in range(200, 280)}


def traverse(targets: dict[int, int], node: int) -> tuple[list[int], int]:
    visited = []
    while node in targets and node not in visited:
        visited.append(node)
        node = targets[node]
    return visited, node


def test_connected_components(strained_spark, passes):
    rng = Random(0)
    path = rng.sample(range(1000, 1100), 100)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(450, 550)), (7, 7)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        {"node": node, "root": min(component)}
        for node, component in component_by_node.items()
        if node != min(component)
    ]

    edges_df = frame(
        strained_spark,
        "node bigint, other bigint",
        [{"node": a, "other": b} for a, b in edges],
    )
    assert_same_rows(graphs.connected_components(edges_df), expected)
    assert len(passes) < 20 and all(df.count() <= len(edges) for df in passes)


def test_resolve_chain_ends(strained_spark, passes):
    targets, expected = make_random_graph(), []
    for node in targets:
        visited, end = traverse(targets, node)
        terminates = end not in targets
        expected.append(
            {
                "node": node,
                "target": end if terminates else None,
                "hops": len(visited) if terminates else None,
            }
        )
    edges = [{"node": node, "target": target} for node, target in targets.items()]
    assert_same_rows(
        graphs.resolve_chain_ends(
            frame(strained_spark, "node bigint, target bigint", edges)
        ),
        expected,
    )
    assert len(passes) <= 10


def test_traverse_from_start_nodes(strained_spark, passes):
    targets = make_random_graph()
    start_nodes = (3, 99, 200)
    nodes = [
        {
            "node": node,
            "target": target if target in targets else None,
            "is_start": node in start_nodes,
        }
        for node, target in targets.items()
    ]
    expected = [
        {"node": node, "step": step}
        for start in start_nodes
        for step, node in enumerate(traverse(targets, start)[0])
    ]
    nodes_df = frame(
        strained_spark, "node bigint, target bigint, is_start boolean", nodes
    )
    assert_same_rows(graphs.traverse_from_start_nodes(nodes_df), expected)
    assert len(passes) <= 10


def test_connected_components_by_key_does_not_broadcast_edges(spark, monkeypatch):
    plans = []
    materialize = graphs.materialize_as_table

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize_as_table", materialize_spy)
    node_keys_df = frame(
        spark,
        "node bigint, clue bigint",
        [{"node": n + k, "clue": n} for n in range(4) for k in (0, 1)],
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10m"):
        roots_df = graphs.connected_components_by_key(
            materialize(node_keys_df), ["clue"]
        )
    assert_same_rows(roots_df, [{"node": n, "root": 0} for n in range(1, 5)])
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)
